"""Runs of events per key where each event follows the previous one within a
gap: exact, and safe for a key that holds a large share of all events.

Events are range-partitioned by (key, time), so one busy key is spread over
many tasks in time order.  Each task finds the runs inside its own range, batch
by batch.  A run can only continue across a task boundary through the first or
last run of a task, so only those (at most two per task) are merged, in a
table whose size is bounded by the number of tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _label_local_runs(gap_us: int):
    """Number the runs of a task's events, which arrive in order, a batch at a
    time; only the last event and run number are carried along."""

    def label(batches):
        part = TaskContext.get().partitionId()
        last_key, last_time, run = None, None, -1
        for pdf in batches:
            if pdf.empty:
                continue
            key, t = pdf["_key"].to_numpy(), pdf["_t"].to_numpy()
            new = np.ones(len(pdf), dtype=bool)
            new[1:] = (key[1:] != key[:-1]) | ((t[1:] - t[:-1]) > gap_us)
            new[0] = run < 0 or key[0] != last_key or t[0] - last_time > gap_us
            pdf["_part"] = part
            pdf["_run"] = run + np.cumsum(new)
            last_key, last_time, run = key[-1], t[-1], int(pdf["_run"].iloc[-1])
            yield pdf

    return label


def gap_runs(df: DataFrame, key: str, ts: str, gap_us: int, tasks: int | None = None) -> DataFrame:
    """Add ``_run_id``: the same value for events of one run of ``key``, where
    each event is at most ``gap_us`` microseconds after the previous one."""
    spark = df.sparkSession
    tasks = tasks or max(spark.sparkContext.defaultParallelism * 2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    events = df.withColumn("_key", F.col(key)).withColumn(
        "_t", F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts))
    )
    out_schema = T.StructType(
        events.schema.fields
        + [T.StructField("_part", T.IntegerType()), T.StructField("_run", T.LongType())]
    )
    ranges = events.repartitionByRange(tasks, "_key", "_t").sortWithinPartitions("_key", "_t")
    labelled = ranges.mapInPandas(_label_local_runs(gap_us), out_schema)
    # Written once, so the labels cannot change between the two reads below.
    from tidyload.session import new_output_dir

    path = new_output_dir(spark, "gap_runs")
    labelled.write.parquet(path)
    labelled = spark.read.parquet(path)
    last = labelled.groupBy("_part").agg(F.max("_run").alias("_last"))
    runs = labelled.groupBy("_key", "_part", "_run").agg(F.min("_t").alias("_start"), F.max("_t").alias("_end"))
    edges = runs.join(last, "_part").where((F.col("_run") == 0) | (F.col("_run") == F.col("_last"))).drop("_last")
    w = Window.partitionBy("_key").orderBy("_start", "_part", "_run")
    chained = edges.withColumn(
        "_brk",
        F.when(F.lag("_end").over(w).isNull() | (F.col("_start") - F.lag("_end").over(w) > gap_us), 1).otherwise(0),
    ).withColumn("_chain", F.sum("_brk").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    heads = chained.withColumn(
        "_head", F.first(F.struct("_part", "_run")).over(
            Window.partitionBy("_key", "_chain").orderBy("_start", "_part", "_run")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
    ).select("_part", "_run", F.col("_head._part").alias("_hp"), F.col("_head._run").alias("_hr"))
    joined = labelled.join(heads, ["_part", "_run"], "left")
    run_id = F.struct(F.coalesce("_hp", "_part").alias("p"), F.coalesce("_hr", "_run").alias("r"))
    return joined.withColumn("_run_id", run_id).drop("_key", "_t", "_part", "_run", "_hp", "_hr")
