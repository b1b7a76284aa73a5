import datetime as dt
import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidyload.functions.text import moment
from tidyload.operators import checkpoints as cp
from tidyload.operators import dead_letters as dl
from tidyload.plans import REPLAY_RUN_AT, dead_letters
from tidyload.session import shared_dir
from tidyload.sources.tables import DEAD_LETTERS, FEED_SOURCES

AS_OF = dt.datetime(2025, 4, 1)


def letter(i, error_type, attempts, failed_at, source="s"):
    return (f"id{i}", "r", source, "load", error_type, "m", "{}", None, attempts, failed_at)


def test_backoff_boundary_and_classes(spark):
    rows = [
        letter(1, "LoadError", 1, AS_OF - dt.timedelta(seconds=1)),  # due exactly at as_of
        letter(2, "LoadError", 1, AS_OF - dt.timedelta(microseconds=999_999)),  # one microsecond short
        letter(3, "LoadError", 3, AS_OF - dt.timedelta(days=9)),  # exhausted at the default of 3
        letter(4, "ValidationError", 1, AS_OF - dt.timedelta(days=9)),
        letter(5, "validationerror", 1, AS_OF - dt.timedelta(days=9)),
        letter(6, None, 1, AS_OF - dt.timedelta(days=9)),
        letter(7, "LoadError", 2, AS_OF - dt.timedelta(seconds=4), source="slow"),  # 2.0 * 2 = 4 s
        letter(8, "LoadError", 4, AS_OF - dt.timedelta(days=1), source="slow"),  # max 5: not exhausted
    ]
    dead = spark.createDataFrame(rows, DEAD_LETTERS)
    sources = spark.createDataFrame(
        [("slow", "records", "t", "c", "timestamp", ["k"], ["utf-8"], True, 5, 2.0),
         ("s", "records", "t", "c", "timestamp", ["k"], ["utf-8"], True, 0, -1.0)],
        FEED_SOURCES,
    )
    out = {r["dead_letter_id"]: r["status"] for r in dl.replay_status(dl.latest_attempt(dead), sources, AS_OF).collect()}
    assert out == {"id1": "due", "id2": "waiting", "id3": "exhausted", "id4": "permanent", "id5": "unclassified",
                   "id6": "unclassified", "id7": "due", "id8": "due"}


def test_latest_attempt_collapses_copies(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [letter(1, "LoadError", 1, t), letter(1, "LoadError", 2, t + dt.timedelta(hours=1)),
            letter(1, "LoadError", 2, t + dt.timedelta(hours=1))]
    out = dl.latest_attempt(spark.createDataFrame(rows, DEAD_LETTERS)).collect()
    assert len(out) == 1 and out[0]["attempts"] == 2 and out[0]["attempt_rows"] == 2 and out[0]["first_failed_at"] == t


def test_points_parse_strictly():
    assert cp.parse_timestamp_point("2025-03-15 06:30:00.5") == dt.datetime(2025, 3, 15, 6, 30, 0, 500000)
    assert cp.parse_bigint_point("9") == 9
    for bad in ("2025-03-15", "9", "2025-03-15T06:30:00", "2025-03-15 06:30:00.1234567"):
        with pytest.raises(ValueError):
            cp.parse_timestamp_point(bad)


def test_numeric_cursor_compares_as_number(spark):
    df = spark.createDataFrame([(9,), (10,), (2,)], "batch_no int")
    got = sorted(r[0] for r in cp.extract_since(df, "batch_no", {"x": 9}, source_col=None).collect())
    assert got == [10]


def test_missing_point_reads_everything(spark):
    df = spark.createDataFrame([("a", 1), ("b", 1), ("b", 5)], "source_name string, c int")
    got = sorted(tuple(r) for r in cp.extract_since(df, "c", {"b": 2}).collect())
    assert got == [("a", 1), ("b", 5)]


def test_advance_never_moves_back_and_keeps_text():
    old = {"a": "2025-01-01 00:00:00.5", "b": "9", "c": "2025-02-01 00:00:00"}
    new = cp.advance_points(
        old,
        {"a": dt.datetime(2025, 1, 2, 3, 4, 5, 120000), "b": 10, "c": dt.datetime(2025, 1, 1), "d": None},
        {"a": "timestamp", "b": "bigint", "c": "timestamp"},
    )
    assert new == {"a": "2025-01-02 03:04:05.12", "b": "10", "c": "2025-02-01 00:00:00"}


def test_cursor_filter_reaches_the_scan(spark, sf_dir):
    from tidyload.sources.tables import read_table

    df = cp.extract_since(read_table(spark, sf_dir, "order_records"), "updated_at",
                          {"shop_api": dt.datetime(2025, 3, 10)})
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "updated_at" in plan.split("PushedFilters")[1][:400]


def test_replay_store_keeps_history_and_drops_loaded_letters(spark, sf_dir):
    from tidyload.plans import dead_letters as plans
    from tidyload.session import new_output_dir
    from tidyload.sources.tables import read_table

    store = read_table(spark, sf_dir, "dead_letters")
    status = plans._latest_with_status(spark, sf_dir, plans.AS_OF)
    out = new_output_dir(spark, "replay_test")
    fates = plans.replay(store, status, read_table(spark, sf_dir, "target_orders"), out, "replay-test", AS_OF)
    loaded = {r[0] for r in fates.where("status = 'loaded'").select("dead_letter_id").collect()}
    rejected = {r[0] for r in fates.where("status = 'rejected'").select("dead_letter_id").collect()}
    after = dl.read_dead_letters(spark, f"{out}/dead_letters", fmt="parquet")
    ids = {r[0] for r in after.select("dead_letter_id").distinct().collect()}
    assert loaded and not (loaded & ids)
    kept_rows = store.dropDuplicates().join(spark.createDataFrame([(i,) for i in loaded], "dead_letter_id string"),
                                            "dead_letter_id", "left_anti").count()
    assert after.where("run_id <> 'replay-test'").count() == kept_rows
    assert after.where("run_id = 'replay-test'").count() == len(rejected)
    keys = spark.read.parquet(f"{out}/loaded_keys").collect()
    assert {r["dead_letter_id"] for r in keys} == loaded and all(len(r["idempotency_key"]) == 64 for r in keys)


def test_replay_report_adds_up_to_the_replay(spark, tables):
    report = {r.source_name: r for r in dead_letters.replay_load_report(spark, tables).collect()}
    fates = Counter((r.source_name, r.status) for r in dead_letters.replay_dead_letters(spark, tables).collect())
    assert report
    for name, row in report.items():
        assert (row.loaded, row.rejected) == (fates[name, "loaded"], fates[name, "rejected"])
        assert row.due == row.loaded + row.rejected and row.rows_changed <= row.loaded
    # rows of the new destination that carry the replay's load time
    folders = sorted(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/tidyload/replay_load_report/*"), key=os.path.getmtime)
    loaded = spark.read.parquet(f"{folders[-1]}/destination").filter(F.col("loaded_at") == moment(REPLAY_RUN_AT))
    assert Counter(r.source_name for r in loaded.collect()) == Counter({n: r.rows_changed for n, r in report.items() if r.rows_changed})
