"""Turn dated values into periods: what a key held, from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_periods(rows: DataFrame, key: str, value: str, at: str) -> DataFrame:
    """One row per run of equal ``value`` of a ``key`` in ``at`` order, with
    ``valid_from``, ``valid_to`` (start of the key's next period, NULL for the
    last) and ``versions`` (rows in it).

    ``rows`` holds one row per (``key``, ``at``) and no NULL value.  A row
    without a time comes before all others of its key.

    Runs are numbered day by day, so a key with very many rows is sorted in
    one task per day it was active.  Only one row per key and day, with the
    day's first and last value and its number of changes, meets the others.
    """
    day = F.coalesce(F.to_date(at), F.to_date(F.lit("0001-01-01")))
    in_day = Window.partitionBy(key, "_day").orderBy(at)
    dated = rows.select(key, value, at, day.alias("_day")).withColumn("_before", F.lag(value).over(in_day))
    days = dated.groupBy(key, "_day").agg(
        F.min_by(value, F.struct(at)).alias("_first"),
        F.max_by(value, F.struct(at)).alias("_last"),
        F.count_if(F.col(value) != F.col("_before")).alias("_changes"),
    )
    by_day = Window.partitionBy(key).orderBy("_day")
    days = days.withColumn("_opens", F.coalesce(F.col("_first") != F.lag("_last").over(by_day), F.lit(True)))
    runs_before = F.sum(F.col("_changes") + F.col("_opens").cast("int")).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select(key, "_day", "_opens", F.coalesce(runs_before, F.lit(0)).alias("_runs_before"))

    starts = F.coalesce(F.col(value) != F.col("_before"), F.col("_opens"))
    runs = (
        dated.join(days, [key, "_day"])
        .withColumn("_starts", starts)
        .withColumn("_run", F.col("_runs_before") + F.sum(F.col("_starts").cast("int")).over(in_day))
    )
    # The row that starts a period also ends the one before it.
    nothing = F.lit(None)
    own = F.struct(F.col("_run").alias("run"), F.col(value).alias("value"), F.col(at).alias("since"),
                   nothing.cast("timestamp_ntz").alias("until"), F.lit(1).alias("rows"))
    ends = F.struct((F.col("_run") - 1).alias("run"), nothing.cast("string").alias("value"),
                    nothing.cast("timestamp_ntz").alias("since"), F.col(at).alias("until"), F.lit(0).alias("rows"))
    parts = runs.select(key, F.explode(F.when(F.col("_starts") & (F.col("_run") > 1), F.array(own, ends)).otherwise(F.array(own))).alias("_p"))
    periods = parts.groupBy(key, "_p.run").agg(
        F.max("_p.value").alias(value), F.min("_p.since").alias("valid_from"), F.max("_p.until").alias("valid_to"),
        F.sum("_p.rows").alias("versions"),
    )
    return periods.select(key, value, "valid_from", "valid_to", "versions")
