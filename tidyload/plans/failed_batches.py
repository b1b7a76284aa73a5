"""Keep a load going when the write of some batches fails.

Records of a batch that could not be written become ``LoadError`` dead
letters that hold the whole record.  Replaying them later gives the same
destination as a load without faults, because versions are compared, not
arrival order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyload.functions.keys import digits_key
from tidyload.operators import dead_letters as dl
from tidyload.operators import versions
from tidyload.operators.orders import check_orders, passing
from tidyload.operators.upsert import as_state, merge_versioned, order_winners
from tidyload.sources.tables import ORDER_RECORDS

# What a loaded row remembers of its way in.
WRITTEN = {"batch_no": "int", "written_by": "string"}

# Times in payloads are written as in every other order payload.
_JSON = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def _merged(state: DataFrame, records: DataFrame, written_by: str, run_at: dt.datetime) -> DataFrame:
    ok = passing(check_orders(records)).withColumn("written_by", F.lit(written_by))
    return merge_versioned(state, order_winners(ok, extra=list(WRITTEN)), run_at, extra=list(WRITTEN))


def load_letters(records: DataFrame, run_id: str, run_at: dt.datetime) -> DataFrame:
    """``LoadError`` letters of records that passed every check but were not
    written: the whole record as payload, and the key its load would have used."""
    whole = F.to_json(F.struct(*[F.col(c) for c in ORDER_RECORDS.names]), _JSON)
    ok = passing(check_orders(records.withColumn("_whole", whole))).withColumns(
        {
            "stage": F.lit("load"),
            "error_type": F.lit("LoadError"),
            "error_message": F.concat(F.lit("write failed for batch "), F.col("batch_no").cast("string")),
        }
    )
    return dl.to_dead_letters(ok, run_id, run_at, payload=F.col("_whole"), key=digits_key(F.col("order_id").cast("string")))


def replay_load_letters(state: DataFrame, letters: DataFrame, run_at: dt.datetime) -> DataFrame:
    """``state`` after loading the records kept in ``letters``.  Doing it
    again changes nothing."""
    records = letters.select(F.from_json("payload", ORDER_RECORDS, _JSON).alias("r")).select("r.*")
    return _merged(state, records, "replay", run_at)


def load_around_failures(
    records: DataFrame, target: DataFrame, failed: Column, out_dir: str, run_id: str, run_at: dt.datetime,
    replay_at: dt.datetime,
) -> DataFrame:
    """Load order records whose batch can be written, keep those of ``failed``
    batches as letters, then replay the letters.

    Writes two destination versions (before and after the replay), the letters
    of the run and the store left after the replay.  Returns the rows that
    came from ``records``, with their batch and whether load or replay wrote them.
    """
    spark = records.sparkSession
    failed = F.coalesce(failed, F.lit(False))
    root = f"{out_dir}/destination"
    versions.write_version(_merged(as_state(target, WRITTEN), records.where(~failed), "load", run_at), root, 1)
    dl.write_run(load_letters(records.where(failed), run_id, run_at), f"{out_dir}/dead_letters", run_id)

    store = dl.read_dead_letters(spark, f"{out_dir}/dead_letters")
    due = store.where(F.col("error_type") == "LoadError")
    versions.write_version(replay_load_letters(versions.read_latest(spark, root), due, replay_at), root, 2)
    dl.write_store(store.join(due.select("dead_letter_id"), "dead_letter_id", "left_anti"), f"{out_dir}/dead_letters_after_replay")
    return versions.read_latest(spark, root).where(F.col("written_by").isNotNull())
