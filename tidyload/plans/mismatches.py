"""Explain order totals that disagree with their line items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.functions.text import as_bigint, as_money
from tidyload.operators.latest import latest_per_key
from tidyload.operators.lines import LINE_KEY, LINE_VERSION_ORDER
from tidyload.operators.orders import VERSION_ORDER, check_orders, passing
from tidyload.session import new_output_dir, stored
from tidyload.sources.tables import read_table

MONEY_SUM = "decimal(22,2)"
# Explanations in the order they are tried.
EXPLANATIONS = ("outdated", "unread", "doubled", "surplus")


def _value(amount: Column, explanation: str) -> list[Column]:
    return [amount.cast(MONEY_SUM).alias("value"), F.lit(EXPLANATIONS.index(explanation)).alias("_tried")]


def explain_differences(totals: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """One row per order whose ``total`` differs from the sum of its current
    line amounts: ``order_id``, ``difference`` (total minus sum) and
    ``explanation``.

    ``lines`` are raw line records.  Every single line that could account for
    a difference is turned into the difference it would make, and those are
    joined by order and amount.  A difference made by two lines is found by
    joining what the first leaves with the amounts of the order, so no pairs
    of lines are formed.

    * ``outdated``: the total was made with an older amount of one line;
    * ``unread``: it contains a line whose item number or amount cannot be read;
    * ``doubled``: it contains one or two current amounts twice;
    * ``surplus``: it lacks one or two current amounts.
    """
    read = lines.select(
        as_bigint(F.trim("order_id")).alias("order_id"), as_bigint(F.trim("item_no")).alias("item_no"),
        as_money(F.trim("amount")).alias("amount"), F.trim("quantity").alias("quantity"), F.trim("unit_price").alias("unit_price"),
        *LINE_VERSION_ORDER,
    ).where(F.col("order_id").isNotNull())
    whole = F.col("item_no").isNotNull() & F.col("amount").isNotNull()
    readable = read.where(whole)
    current = stored(
        latest_per_key(readable.select(*LINE_KEY, "amount", *LINE_VERSION_ORDER), list(LINE_KEY), LINE_VERSION_ORDER).select(*LINE_KEY, "amount"),
        f"{out_dir}/current_lines",
    )
    sums = current.groupBy("order_id").agg(F.sum("amount").cast(MONEY_SUM).alias("_lines"))
    difference = (F.col("total") - F.col("_lines")).cast(MONEY_SUM)
    wrong = stored(
        totals.join(sums, "order_id").select("order_id", difference.alias("difference")).where(F.col("difference") != 0),
        f"{out_dir}/differences",
    )
    orders = wrong.select("order_id")

    older = readable.join(orders, "order_id", "left_semi").select(*LINE_KEY, F.col("amount").alias("_older")).join(current, list(LINE_KEY))
    product = F.try_multiply(F.col("quantity").try_cast("decimal(18,3)"), F.col("unit_price").try_cast("decimal(18,3)"))
    # an amount with a fraction of a cent equals no difference
    unread = read.where(~whole).join(orders, "order_id", "left_semi").withColumn("_product", product).where(
        F.col("_product") == F.round("_product", 2)
    )
    amounts = current.join(orders, "order_id", "left_semi").groupBy("order_id", "amount").agg(F.count(F.lit(1)).alias("_times"))
    amounts = amounts.select("order_id", F.col("amount").cast(MONEY_SUM).alias("amount"), "_times")

    def two(sign: int) -> DataFrame:
        """Differences that are two amounts of different lines, added."""
        rest = wrong.join(amounts.select("order_id", F.col("amount").alias("_first")), "order_id").select(
            "order_id", "difference", "_first", (sign * F.col("difference") - F.col("_first")).cast(MONEY_SUM).alias("amount")
        )
        return rest.join(amounts, ["order_id", "amount"]).where((F.col("amount") != F.col("_first")) | (F.col("_times") > 1))

    made = [
        older.select("order_id", *_value(F.col("_older") - F.col("amount"), "outdated")),
        unread.select("order_id", *_value(F.col("_product"), "unread")),
        amounts.select("order_id", *_value(F.col("amount"), "doubled")),
        two(1).select("order_id", *_value(F.col("difference"), "doubled")),
        amounts.select("order_id", *_value(-F.col("amount"), "surplus")),
        two(-1).select("order_id", *_value(F.col("difference"), "surplus")),
    ]
    every = made[0]
    for more in made[1:]:
        every = every.unionByName(more)
    tried = every.groupBy("order_id", F.col("value").alias("difference")).agg(F.min("_tried").alias("_tried"))
    name = F.coalesce(F.get(F.array(*map(F.lit, EXPLANATIONS)), F.col("_tried")), F.lit("unexplained"))
    return wrong.join(tried, ["order_id", "difference"], "left").select("order_id", "difference", name.alias("explanation"))


def explain_total_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why the latest total of an order disagrees with its line items."""
    ok = passing(check_orders(read_table(spark, base_dir, "order_records"))).select("order_id", "total", *VERSION_ORDER)
    totals = latest_per_key(ok, ["order_id"], VERSION_ORDER).select("order_id", "total")
    return explain_differences(totals, read_table(spark, base_dir, "order_line_records"), new_output_dir(spark, "explain_total_mismatches"))
