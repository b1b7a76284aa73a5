"""Order totals kept current by a stream in which later versions replace earlier ones.

A table keeps the latest version of every order.  An order whose latest
version changes takes its amount out of its old group and puts it into its new
one; all other records change nothing.  What is stored are these changes,
summed per micro-batch, so results never have to be worked out anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.operators import changes
from tidyload.operators.orders import check_orders, passing
from tidyload.operators.upsert import loaded_rows, order_winners
from tidyload.session import new_output_dir, stored
from tidyload.sources.tables import ORDER_RECORDS, TARGET_ORDERS
from tidyload.streaming.orders import file_stream

GROUP = ["order_date", "status", "currency"]
CHANGES = "order_date date, status string, currency string, orders long, amount decimal(22,2)"


def total_changes(changed: DataFrame) -> DataFrame:
    """What ``changed`` orders, each with the version it had as ``_held``, change in the groups' totals."""
    sides = F.array(
        F.struct(*GROUP, F.lit(1).alias("orders"), F.col("total").cast("decimal(13,2)").alias("amount")),
        F.when(
            F.col("_held").isNotNull(),
            F.struct(*[F.col(f"_held.{c}").alias(c) for c in GROUP], F.lit(-1).alias("orders"), (-F.col("_held.total")).cast("decimal(13,2)").alias("amount")),
        ),
    )
    moved = changed.select(F.inline(F.array_compact(sides)))
    return moved.groupBy(*GROUP).agg(F.sum("orders").alias("orders"), F.sum("amount").cast("decimal(22,2)").alias("amount"))


def order_totals_stream(
    spark: SparkSession, landing_dir: str, changes_dir: str, state_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Read newly arrived order records and store how they change the totals.

    A restart goes on from ``checkpoint_dir``.  A micro-batch that is delivered
    again is compared with the orders in ``state_dir`` as they were before it
    and replaces its own changes.  No record is too late.
    """
    changes.start(spark.createDataFrame([], TARGET_ORDERS), state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        work, number = new_output_dir(spark, "order_totals_stream"), batch_id + 1
        latest = stored(loaded_rows(order_winners(passing(check_orders(batch))), None), f"{work}/latest")
        changed = stored(changes.replacing(latest, state_dir, number, [*GROUP, "total"]), f"{work}/changed")
        total_changes(changed).write.mode("overwrite").parquet(f"{changes_dir}/batch={batch_id}")
        changes.add_rows(changed.drop("_held"), state_dir, number)

    query = (
        file_stream(spark, ORDER_RECORDS, landing_dir, max_files_per_trigger).writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def order_totals(spark: SparkSession, changes_dir: str) -> DataFrame:
    """Orders and amount per date, status and currency, as of the last micro-batch."""
    sums = spark.read.schema(CHANGES).parquet(changes_dir).groupBy(*GROUP).agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))
    return sums.where(F.col("orders") > 0).select(*GROUP, "orders", F.col("amount").cast("decimal(22,2)").alias("amount"))
