"""Load a full-history export of orders that arrives as one large text file."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.functions.text import as_timestamp
from tidyload.operators import dead_letters as dl
from tidyload.operators.orders import ORDER_RAW_FIELDS, check_orders, failing, passing
from tidyload.operators.upsert import merge_latest, order_winners
from tidyload.session import settings, stored
from tidyload.sources.exports import SPLIT_BYTES, numbered_lines

_RECORD = ", ".join(f"{f} string" for f in ORDER_RAW_FIELDS)
SHUFFLE_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# What a task of the upsert reads, compressed.  It sorts these rows, which take
# about ten times as much memory, so a longer export needs more tasks, not larger ones.
TASK_BYTES = 1 << 24


def load_export(
    spark: SparkSession, path: str, target: DataFrame, out_dir: str, run_id: str, run_at: dt.datetime,
    source_name: str = "export", split_bytes: int | None = None,
) -> DataFrame:
    """Load the JSON lines at ``path`` and return ``line_no``, ``order_id`` (as
    written in the file) and ``accepted`` for every line.

    Accepted records are upserted into ``target``, written to ``destination``
    under ``out_dir``: the latest change time of an order wins, the later line
    on a tie.  Every other line becomes a letter with its number and text.
    """
    lines = numbered_lines(spark, path, out_dir, split_bytes)
    record = lines.withColumn("_record", F.from_json("line", _RECORD))
    fields = {f: F.col(f"_record.{f}") for f in ORDER_RAW_FIELDS} | {"updated_at": as_timestamp(F.col("_record.updated_at"))}
    records = record.select("file_path", "line_no", "line", *[c.alias(f) for f, c in fields.items()]).withColumns(
        {"source_name": F.lit(source_name), "extracted_at": F.lit(None).cast("timestamp_ntz"), "format": F.lit("jsonl")}
    )
    checked = stored(check_orders(records), f"{out_dir}/checked_lines")
    letters = dl.to_dead_letters(failing(checked), run_id, run_at, payload=dl.line_payload(path="file_path"))
    with settings(spark, {SPLIT_BYTES: TASK_BYTES, SHUFFLE_BYTES: TASK_BYTES}):
        merge_latest(target, order_winners(passing(checked)), run_at).write.parquet(f"{out_dir}/destination")
        dl.write_run(letters, f"{out_dir}/dead_letters", run_id)
    return checked.select("line_no", F.col("_raw.order_id").alias("order_id"), F.col("error_type").isNull().alias("accepted"))
