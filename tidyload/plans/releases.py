"""Hold orders back until their total agrees with the line items received."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyload.functions.text import as_bigint, as_money
from tidyload.operators.latest import latest_per_key
from tidyload.operators.lines import LINE_KEY, LINE_VERSION_ORDER
from tidyload.operators.orders import VERSION_ORDER, check_orders, passing
from tidyload.session import new_output_dir, stored
from tidyload.sources.tables import read_table

MONEY_SUM = "decimal(22,2)"


def _running(moments: DataFrame) -> DataFrame:
    """Add ``_now`` (greatest version so far), ``_sum`` and ``_items`` (amount
    and number of current lines so far) to each (order, moment).

    Values run inside each day first and then over the days, so an order with
    very many records is sorted in one task per day.
    """
    moments = moments.withColumn("_day", F.to_date("extracted_at"))
    days = moments.groupBy("order_id", "_day").agg(
        F.max("_version").alias("_version"), F.sum("_change").alias("_change"), F.sum("_new_items").alias("_new_items")
    )
    earlier = Window.partitionBy("order_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "order_id", "_day", F.max("_version").over(earlier).alias("_version_before"),
        F.sum("_change").over(earlier).alias("_sum_before"), F.sum("_new_items").over(earlier).alias("_items_before"),
    )
    so_far = Window.partitionBy("order_id", "_day").orderBy("extracted_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0)
    return (
        moments.withColumns({c: F.max(c).over(so_far) if c == "_version" else F.sum(c).over(so_far) for c in ("_version", "_change", "_new_items")})
        .join(days, ["order_id", "_day"])
        .withColumns(
            {
                "_now": F.greatest("_version", "_version_before"),
                "_sum": F.col("_change") + F.coalesce("_sum_before", zero),
                "_items": F.col("_new_items") + F.coalesce("_items_before", zero),
            }
        )
    )


def release_run(records: DataFrame, lines: DataFrame, out_dir: str, earlier: Sequence[str] = ()) -> DataFrame:
    """Release each order at the first moment when it has line items and they
    add up to its total; returns the orders released by this run.

    ``records`` and ``lines`` are raw.  A record is known from its
    ``extracted_at`` on, so a moment takes in all records pulled at that time.
    Records that cannot be accepted and lines without a readable order, item
    number and amount take no part.

    The run writes three tables to ``out_dir``, a new folder: ``released``, and
    the current version and current lines of everything still held, as
    ``held_orders`` and ``held_lines``.  A later run names the folders of all
    ``earlier`` runs, oldest first, and gets only the records pulled since; any
    such split releases the same orders at the same moments as one run.
    """
    spark = records.sparkSession
    totals = passing(check_orders(records)).select("order_id", "total", *VERSION_ORDER, F.col("extracted_at").alias("first_seen"), F.lit(True).alias("_fresh"))
    items = lines.select(
        as_bigint(F.trim("order_id")).alias("order_id"), as_bigint(F.trim("item_no")).alias("item_no"),
        as_money(F.trim("amount")).alias("amount"), *LINE_VERSION_ORDER, F.lit(True).alias("_fresh"),
    ).dropna(subset=["order_id", "item_no", "amount"])
    if earlier:
        gone = spark.read.parquet(*[f"{run}/released" for run in earlier]).select("order_id")
        held = [spark.read.parquet(f"{earlier[-1]}/{name}").withColumn("_fresh", F.lit(False)) for name in ("held_orders", "held_lines")]
        totals, items = (new.join(gone, "order_id", "left_anti").unionByName(old) for new, old in zip((totals, items), held, strict=True))

    # one row per order or line and moment: copies and hot orders shrink before anything is sorted
    version = F.struct(*VERSION_ORDER, "total")
    orders = stored(
        totals.groupBy("order_id", "extracted_at").agg(
            F.max(version).alias("_version"), F.min("first_seen").alias("first_seen"), F.max("_fresh").alias("_fresh")
        ),
        f"{out_dir}/order_moments",
    )
    items = stored(latest_per_key(items, [*LINE_KEY, "extracted_at"], LINE_VERSION_ORDER), f"{out_dir}/line_moments")
    before = F.lag("amount").over(Window.partitionBy(*LINE_KEY).orderBy("extracted_at"))
    changes = items.withColumn("_before", before).select(
        "order_id", "extracted_at", "_fresh", F.lit(None).cast(orders.schema["_version"].dataType).alias("_version"),
        (F.col("amount") - F.coalesce("_before", F.lit(0))).cast(MONEY_SUM).alias("_change"),
        F.col("_before").isNull().cast("int").alias("_new_items"),
    )
    events = orders.select("order_id", "extracted_at", "_fresh", "_version", F.lit(0).cast(MONEY_SUM).alias("_change"), F.lit(0).alias("_new_items"))
    moments = events.unionByName(changes).groupBy("order_id", "extracted_at").agg(
        F.max("_fresh").alias("_fresh"), F.max("_version").alias("_version"), F.sum("_change").alias("_change"), F.sum("_new_items").alias("_new_items")
    )
    # what an earlier run held is known only in its last state, which did not agree
    agrees = F.col("_fresh") & (F.col("_items") > 0) & (F.col("_now.total") == F.col("_sum"))
    first = _running(moments).where(agrees).groupBy("order_id").agg(
        F.min(F.struct(F.col("extracted_at").alias("at"), F.col("_now.total").alias("total"))).alias("_first")
    )
    seen = orders.groupBy("order_id").agg(F.min("first_seen").alias("first_seen"), F.max("_version").alias("_version"))
    released = stored(
        first.join(seen, "order_id").select("order_id", "first_seen", F.col("_first.at").alias("released_at"), F.col("_first.total").alias("released_total")),
        f"{out_dir}/released",
    )
    still_held = seen.join(released, "order_id", "left_anti").select("order_id", "_version.*", "first_seen")
    still_held.write.parquet(f"{out_dir}/held_orders")
    open_items = items.drop("_fresh").join(released, "order_id", "left_anti")
    latest_per_key(open_items, list(LINE_KEY), LINE_VERSION_ORDER).write.parquet(f"{out_dir}/held_lines")
    return released


def release_reconciled_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """When every accepted order could be released, its total agreeing with the
    line items received so far; without a release time it is still held."""
    out = new_output_dir(spark, "release_reconciled_orders")
    released = release_run(read_table(spark, base_dir, "order_records"), read_table(spark, base_dir, "order_line_records"), out)
    held = spark.read.parquet(f"{out}/held_orders").select("order_id", "first_seen")
    return released.unionByName(held, allowMissingColumns=True)
