"""One complete run over every enabled order source."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.operators import checkpoints as cp
from tidyload.operators import dead_letters as dl
from tidyload.operators.orders import check_orders
from tidyload.operators.upsert import merge_latest, order_winners
from tidyload.plans import RUN_AT, RUN_ID
from tidyload.plans.feeds import accepted_versions, decoded_once, feed_outcomes
from tidyload.session import new_output_dir
from tidyload.sources import feeds
from tidyload.sources.tables import RESUME_POINTS, read_table

# Columns every source's checked records share, whatever they came as.
CHECKED = (
    "source_name", "order_id", "customer_id", "status", "total", "currency", "order_date", "updated_at",
    "extracted_at", "file_path", "line_no", "stage", "error_type", "error_message", "payload",
)


def checked_records(read: DataFrame) -> DataFrame:
    """Extracted order records, checked; failing ones carry their raw fields."""
    checked = check_orders(read)
    return checked.withColumn("payload", F.when(F.col("error_type").isNotNull(), dl.payload_json(F.col("_raw")))).select(*CHECKED)


def checked_files(read: DataFrame, sources: DataFrame, out_dir: str) -> DataFrame:
    """Records of partner files, checked; failing ones carry their raw line,
    and a file that cannot be decoded is one failure that carries its bytes."""
    decoded = decoded_once(feeds.decode_files(read, sources), out_dir)
    lines, _ = feed_outcomes(decoded)
    failed = lines.where(F.col("outcome") != "accepted").select(
        "source_name", F.col("received_at").alias("extracted_at"), F.col("path").alias("file_path"), "line_no",
        F.when(F.col("shape_error").isNotNull(), F.lit("extract")).otherwise(F.col("stage")).alias("stage"),
        F.col("outcome").alias("error_type"),
        F.when(F.col("shape_error").isNotNull(), F.concat(F.lit("unparsable line: "), F.col("shape_error")))
        .otherwise(F.col("error_message")).alias("error_message"),
        F.to_json(F.struct("path", "line_no", "line"), {"ignoreNullFields": "false"}).alias("payload"),
    )
    undecodable = decoded.where(F.col("text").isNull()).select(
        "source_name", F.col("received_at").alias("extracted_at"), F.col("path").alias("file_path"),
        F.lit("decode").alias("stage"), F.lit("DecodingError").alias("error_type"),
        F.lit("no configured encoding fits the file").alias("error_message"),
        F.to_json(F.struct("path", F.base64("content").alias("content_base64"))).alias("payload"),
    )
    found = accepted_versions(lines).unionByName(failed, allowMissingColumns=True)
    return found.unionByName(undecodable, allowMissingColumns=True).select(*CHECKED)


def load_all_sources(
    records: DataFrame, files: DataFrame, sources: DataFrame, points: DataFrame, target: DataFrame,
    out_dir: str, run_id: str, run_at: dt.datetime,
) -> DataFrame:
    """Load what every enabled source has delivered since its checkpoint.

    Writes under ``out_dir``: the destination with all sources' accepted
    records, a dead letter for every rejected one, and last the new
    checkpoints.  A run that stops earlier is simply run again.  Returns one
    row per source: records read, accepted and rejected, and how far it read.
    Sources are configuration, so their settings and checkpoints are read on
    Spark's driver.
    """
    spark = records.sparkSession
    old = cp.collect_points(points)
    parts, read_to, read_from = [], {}, {}
    tables = {"order_records": records, "feed_files": files}
    enabled = sources.where(F.col("enabled") & F.col("location").isin(*tables)).collect()
    cursors: dict[tuple[str, str], list[str]] = {}
    for s in enabled:
        cursors.setdefault((s["location"], s["cursor_column"]), []).append(s["source_name"])
        read_from[s["source_name"]] = cp.parse_timestamp_point(old[s["source_name"]]) if s["source_name"] in old else None
    for (location, cursor), names in sorted(cursors.items()):
        known = {n: read_from[n] for n in names if read_from[n] is not None}
        read = cp.extract_since(tables[location].where(F.col("source_name").isin(*names)), cursor, known)
        read_to.update({r["source_name"]: r["newest"] for r in cp.max_cursor_per_source(read, cursor).collect()})
        parts.append(
            checked_records(read) if location == "order_records" else checked_files(read, sources, f"{out_dir}/{location}-{cursor}")
        )
    checked = checked_records(records.limit(0))  # the shape, also when no source is enabled
    for part in parts:
        checked = checked.unionByName(part)
    checked.write.mode("overwrite").parquet(f"{out_dir}/checked")
    checked = spark.read.schema(checked.schema).parquet(f"{out_dir}/checked")
    ok = F.col("error_type").isNull()
    merge_latest(target, order_winners(checked.where(ok)), run_at).write.mode("overwrite").parquet(f"{out_dir}/destination")
    dl.write_run(dl.to_dead_letters(checked.where(~ok), run_id, run_at, payload=F.col("payload")), f"{out_dir}/dead_letters", run_id)
    new = cp.advance_points(old, read_to, {s["source_name"]: s["cursor_type"] for s in enabled})
    spark.createDataFrame(sorted(new.items()), RESUME_POINTS).write.mode("overwrite").parquet(f"{out_dir}/resume_points")

    reached = [(n, read_to.get(n) or start) for n, start in sorted(read_from.items())]
    counts = checked.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(ok).alias("accepted"), F.count_if(~ok).alias("rejected")
    )
    report = spark.createDataFrame(reached, "source_name string, read_to timestamp_ntz").join(counts, "source_name", "left")
    return report.fillna(0, ["records", "accepted", "rejected"]).select("source_name", "records", "accepted", "rejected", "read_to")


def ingest_all_sources(spark: SparkSession, base_dir: str, run_id: str = RUN_ID, run_at: dt.datetime = RUN_AT) -> DataFrame:
    """Run every enabled order source from its checkpoint and report it."""
    tables = [read_table(spark, base_dir, t) for t in ("order_records", "feed_files", "feed_sources", "resume_points", "target_orders")]
    return load_all_sources(*tables, new_output_dir(spark, "ingest_all_sources"), run_id, run_at)
