"""Rules over the history of an order: which status may follow which."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.operators import dead_letters as dl
from tidyload.operators.latest import latest_per_key
from tidyload.operators.orders import check_orders, passing
from tidyload.plans import RUN_AT, RUN_ID
from tidyload.session import new_output_dir, stored
from tidyload.sources.tables import read_table

# An open order moves forward through these and never back.
PROGRESS = ("PENDING", "PAID", "SHIPPED", "DELIVERED")
# What each status forbids in all later versions of its order.
FORBIDS: Mapping[str, Sequence[str]] = {
    **{status: PROGRESS[:i] for i, status in enumerate(PROGRESS) if i},
    "CANCELLED": PROGRESS,
    "REFUNDED": PROGRESS,
}


def forbidden_versions(
    versions: DataFrame, out_dir: str, forbids: Mapping[str, Sequence[str]] = FORBIDS,
    key: str = "order_id", status: str = "status", at: str = "updated_at",
) -> DataFrame:
    """The rows of ``versions`` whose status an earlier version of the same
    key forbids, with ``forbidden_by`` and ``forbidden_since``: status and
    time of the earliest version that does.

    A version is forbidden exactly if a status that forbids its own was first
    seen before it.  So each key is reduced to the first time of each status,
    in every task before the shuffle, and its versions need no order: a key
    with very many of them is spread over the cluster.
    """
    firsts = [F.min(F.when(F.col(status) == by, F.col(at))).alias(f"_since_{i}") for i, by in enumerate(forbids)]
    # written, so that Spark can split the join of a key with very many versions
    seen = stored(versions.groupBy(F.col(key).alias("_key")).agg(*firsts), f"{out_dir}/first_times")

    def forbidding(i: int, by: str, others: Sequence[str]) -> Column:
        since = F.col(f"_since_{i}")
        return F.when(F.col(status).isin(*others) & (since < F.col(at)), F.struct(since.alias("since"), F.lit(by).alias("by")))

    earliest = F.array_min(F.array_compact(F.array(*[forbidding(i, by, others) for i, (by, others) in enumerate(forbids.items())])))
    found = versions.join(seen, F.col(key) == F.col("_key")).withColumn("_first", earliest).where(F.col("_first").isNotNull())
    return found.select(*versions.columns, F.col("_first.by").alias("forbidden_by"), F.col("_first.since").alias("forbidden_since"))


def check_status_order(spark: SparkSession, base_dir: str, run_id: str = RUN_ID, run_at: dt.datetime = RUN_AT) -> DataFrame:
    """Order versions whose status may not follow an earlier one, such as PAID
    after CANCELLED.  Each becomes a TransformError letter with its raw record."""
    out = new_output_dir(spark, "check_status_order")
    ok = passing(check_orders(read_table(spark, base_dir, "order_records"))).select(
        "order_id", "updated_at", "extracted_at", "file_path", "line_no", "status", "source_name",
        dl.payload_json(F.col("_raw")).alias("payload"),
    )
    versions = stored(latest_per_key(ok, ["order_id", "updated_at"], ["extracted_at", "file_path", "line_no"]), f"{out}/versions")
    breaches = stored(forbidden_versions(versions, out), f"{out}/breaches")
    letters = breaches.withColumns(
        {
            "stage": F.lit("transform"),
            "error_type": F.lit("TransformError"),
            "error_message": F.concat_ws(" ", "status", F.lit("after"), "forbidden_by"),
        }
    )
    dl.write_run(dl.to_dead_letters(letters, run_id, run_at, payload=F.col("payload")), f"{out}/dead_letters", run_id)
    return breaches.select("order_id", "updated_at", "status", "forbidden_by", "forbidden_since")
