"""A destination stored by a partition column, of which an upsert rewrites
only the partitions that change.

A partition that loses its last row keeps one row without a key, because a
partition that gets no rows would not be replaced; readers leave it out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidyload.operators.upsert import _later
from tidyload.session import stored


def write_partitions(rows: DataFrame, path: str, partition: str, key: str) -> None:
    """Write ``rows``, replacing the partitions they are in and no others.
    A large partition is split over several tasks."""
    (
        rows.repartitionByRange(partition, key)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)
    )


def read_partitions(spark: SparkSession, path: str, schema: StructType, key: str = "order_id") -> DataFrame:
    return spark.read.schema(schema).parquet(path).where(F.col(key).isNotNull()).select(*schema.names)


def upsert_partitions(
    path: str, schema: StructType, batch: DataFrame, out_dir: str,
    partition: str = "order_date", key: str = "order_id", version: str = "updated_at",
) -> DataFrame:
    """Put ``batch``, one row per key, into the table at ``path``.

    A row replaces the stored one of its key, in whatever partition that is,
    unless the stored ``version`` is later.  Returns what was ``written``:
    the key, its partition now and ``_before``, its partition until then.

    The search for stored keys reads three columns.  Changed partitions are
    completed in ``out_dir`` first and then moved in, so a load that stops
    while it writes is made whole by running it again.
    """
    spark = batch.sparkSession
    table = read_partitions(spark, path, schema, key)
    held = table.select(key, F.col(version).alias("_held"), F.col(partition).alias("_before"), F.lit(True).alias("_stored"))
    # a load that stopped half-way may have left a key in two partitions
    placed = batch.join(held, key, "left")
    stale = F.max(F.coalesce(_later(F.col("_held"), F.col(version)), F.lit(False))).alias("_stale")
    judged = placed.groupBy(key).agg(stale, F.array_compact(F.collect_set("_before")).alias("_partitions"))
    written = stored(
        batch.join(judged.where(~F.col("_stale")), key).select(*schema.names, "_partitions"), f"{out_dir}/written"
    )
    touched = F.explode(F.array_union(F.array(partition), F.col("_partitions")))
    changed = stored(written.select(touched.alias(partition)).distinct(), f"{out_dir}/changed_partitions")
    kept = table.join(changed, partition, "left_semi").join(written.select(key), key, "left_anti").select(*schema.names)
    new = kept.unionByName(written.select(*schema.names))
    blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields if f.name != partition]
    emptied = changed.join(new.select(partition).distinct(), partition, "left_anti").select(partition, *blank)
    complete = stored(new.unionByName(emptied), f"{out_dir}/complete_partitions")
    write_partitions(complete, path, partition, key)
    return written.select(key, partition, F.get("_partitions", F.lit(0)).alias("_before"))
