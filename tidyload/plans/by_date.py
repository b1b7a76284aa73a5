"""Orders stored by order date, updated in place."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.functions.text import moment
from tidyload.operators import checkpoints as cp
from tidyload.operators.orders import check_orders, passing
from tidyload.operators.partitioned import read_partitions, upsert_partitions, write_partitions
from tidyload.operators.upsert import order_winners
from tidyload.plans import RUN_AT
from tidyload.plans.checkpoints import _distinct_sources, timestamp_points
from tidyload.session import new_output_dir, stored
from tidyload.sources.tables import TARGET_ORDERS, read_table


def update_orders_by_date(spark: SparkSession, base_dir: str, run_at: dt.datetime = RUN_AT) -> DataFrame:
    """Upsert new order records into a destination stored by order date, and
    report per date how many orders it holds, got and lost.  Files of dates
    without a change stay as they were."""
    out = new_output_dir(spark, "update_orders_by_date")
    path = f"{out}/orders_by_date"
    write_partitions(read_table(spark, base_dir, "target_orders"), path, "order_date", "order_id")
    before = stored(read_partitions(spark, path, TARGET_ORDERS).groupBy("order_date").count().select("order_date"), f"{out}/dates_before")

    records = read_table(spark, base_dir, "order_records")
    points = timestamp_points(cp.collect_points(read_table(spark, base_dir, "resume_points")), _distinct_sources(records))
    new = order_winners(passing(check_orders(cp.extract_since(records, "updated_at", points)))).withColumn("loaded_at", moment(run_at))
    written = upsert_partitions(path, TARGET_ORDERS, new.select(*TARGET_ORDERS.names), out)

    counts = [
        before.select("order_date", F.lit(0).alias("orders"), F.lit(0).alias("written"), F.lit(0).alias("moved_away")),
        read_partitions(spark, path, TARGET_ORDERS).select("order_date", F.lit(1), F.lit(0), F.lit(0)),
        written.select("order_date", F.lit(0), F.lit(1), F.lit(0)),
        written.where(F.col("_before") != F.col("order_date")).select("_before", F.lit(0), F.lit(0), F.lit(1)),
    ]
    every = counts[0]
    for more in counts[1:]:
        every = every.union(more)
    sums = every.groupBy("order_date").agg(*[F.sum(c).alias(c) for c in ("orders", "written", "moved_away")])
    return sums.withColumn("changed", (F.col("written") > 0) | (F.col("moved_away") > 0))
