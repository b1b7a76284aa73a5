"""Keep partner lines that could not be loaded, and load them later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyload.functions.text import as_timestamp, moment
from tidyload.operators import dead_letters as dl
from tidyload.operators import versions
from tidyload.operators.orders import ORDER_RAW_FIELDS, check_orders
from tidyload.operators.upsert import as_state, merge_versioned, order_winners
from tidyload.plans.feeds import accepted_versions, decoded_once, feed_outcomes
from tidyload.session import stored


def load_lines(
    decoded: DataFrame, target: DataFrame, write_fails: Column, out_dir: str, run_id: str, run_at: dt.datetime
) -> DataFrame:
    """Load partner files as far as they can be written, and keep every other
    record line as a letter with its format.

    ``write_fails`` marks the lines whose write did not succeed; they become
    LoadError letters.  Writes the first version of the destination and the
    letter store under ``out_dir`` and returns the letters.
    """
    lines, _ = feed_outcomes(decoded_once(decoded, out_dir))
    lines = stored(lines.withColumn("_unwritten", F.coalesce(write_fails, F.lit(False))), f"{out_dir}/checked_lines")
    winners = order_winners(accepted_versions(lines.where(~F.col("_unwritten"))))
    versions.write_version(merge_versioned(as_state(target), winners, run_at), f"{out_dir}/destination", 1)

    accepted = F.col("outcome") == "accepted"
    failed = lines.where(~accepted | F.col("_unwritten")).withColumns(
        {
            "stage": F.when(accepted, F.lit("load")).when(F.col("shape_error").isNotNull(), F.lit("extract")).otherwise(F.col("stage")),
            "error_type": F.when(accepted, F.lit("LoadError")).otherwise(F.col("outcome")),
            "error_message": F.coalesce(F.col("error_message"), F.concat(F.lit("unparsable line: "), F.col("shape_error")), F.lit("write failed")),
        }
    )
    letters = dl.to_dead_letters(failed, run_id, run_at, payload=dl.line_payload())
    dl.write_store(letters, f"{out_dir}/dead_letters")
    return dl.read_dead_letters(letters.sparkSession, f"{out_dir}/dead_letters", "parquet")


def replay_lines(
    letters: DataFrame, files: DataFrame, out_dir: str, run_id: str, run_at: dt.datetime, more_fields: bool = False
) -> DataFrame:
    """Run letters of partner lines again and load those that pass now.

    A record counts by its change time and by its file's arrival, taken from
    ``files``, as it would have in the first load, so the next version of the
    destination is the one that a load without faults leaves.  The next store
    drops loaded letters and gives the others one more attempt.  Returns one
    row per letter: ``path``, ``line_no``, ``write_failed`` and ``loaded``.
    ``more_fields`` accepts csv lines with fields beyond the declared ones.
    """
    spark = letters.sparkSession
    place = F.from_json("payload", "path string, line_no int")
    parsed = dl.with_payload_fields(letters.withColumns({"path": place["path"], "line_no": place["line_no"]}), more_fields=more_fields)
    keep = [*dl.DEAD_LETTER_COLUMNS, "path", "line_no", "is_object"]
    records = parsed.select(
        *[F.col(c).alias(f"l_{c}") if c in ("stage", "error_type", "error_message") else F.col(c) for c in keep],
        *[F.col(f"p_{f}").alias(f) for f in ORDER_RAW_FIELDS],
    )
    checked = check_orders(records)
    passed = F.coalesce(F.col("is_object"), F.lit(False)) & F.col("error_type").isNull()
    judged = stored(checked.withColumn("loaded", passed), f"{out_dir}/judged_letters")

    arrivals = files.select("path", F.col("received_at").alias("extracted_at"))
    again = judged.where("loaded").join(arrivals, "path").withColumns(
        {"file_path": F.col("path"), "updated_at": as_timestamp(F.trim("updated_at"))}
    )
    root = f"{out_dir}/destination"
    number = versions.complete_versions(spark, root)[-1]
    state = spark.read.parquet(versions.version_path(root, number))
    versions.write_version(merge_versioned(state, order_winners(again), run_at), root, number + 1)

    unreadable = F.lit("line is not a record")
    left = judged.where(~F.col("loaded")).withColumns(
        {
            "stage": F.coalesce("stage", F.lit("extract")),
            "error_type": F.when(F.col("is_object"), F.col("error_type")).otherwise(F.lit("ValidationError")),
            "error_message": F.when(F.col("is_object"), F.col("error_message")).otherwise(unreadable),
            "attempts": F.col("attempts") + 1,
            "run_id": F.lit(run_id),
            "failed_at": moment(run_at),
        }
    )
    dl.write_store(left, f"{out_dir}/dead_letters_after_replay")
    return judged.select("path", "line_no", (F.col("l_error_type") == "LoadError").alias("write_failed"), "loaded")
