"""Complete runs and the dead-letter store, on small rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tidyload.operators import dead_letters as dl
from tidyload.operators.periods import value_periods
from tidyload.plans import all_sources, dead_letters, failed_batches
from tidyload.sources import tables as t

AT = dt.datetime(2025, 4, 1)


def day(n, hour=0):
    return dt.datetime(2025, 1, n, hour)


def record(line, order_id="1", source="shop", updated_at=None, status="paid", total="5.00", batch=1):
    at = updated_at or day(1)
    return (source, "f", line, batch, order_id, "7", status, total, "EUR", "2025-01-01", at, at, {"ref": "a|b"})


def letter(i, source="s", run="r", error_type="LoadError", attempts=1, payload="{}"):
    return (f"id{i}", run, source, "load", error_type, "m", payload, None, attempts, day(1))


def ids(df):
    return sorted(r["dead_letter_id"] for r in df.collect())


def test_rerun_replaces_every_letter_of_its_run(spark, tmp_path):
    path = str(tmp_path / "letters")
    dl.write_run(spark.createDataFrame([letter(9, run="other")], t.DEAD_LETTERS), path, "other")
    dl.write_run(spark.createDataFrame([letter(1, "a"), letter(2, "b")], t.DEAD_LETTERS), path, "r:1/x")
    dl.write_run(spark.createDataFrame([letter(3, "a")], t.DEAD_LETTERS), path, "r:1/x")
    assert ids(dl.read_dead_letters(spark, path)) == ["id3", "id9"]
    assert {r["run_id"] for r in dl.read_dead_letters(spark, path).collect()} == {"r:1/x", "other"}
    dl.write_run(spark.createDataFrame([], t.DEAD_LETTERS), path, "r:1/x")
    assert ids(dl.read_dead_letters(spark, path)) == ["id9"]


def test_rerun_that_dies_leaves_the_earlier_letters(spark, tmp_path):
    path = str(tmp_path / "letters")
    dl.write_run(spark.createDataFrame([letter(1)], t.DEAD_LETTERS), path, "r")
    broken = spark.createDataFrame([letter(2), letter(3)], t.DEAD_LETTERS).withColumn(
        "payload", F.when(F.col("dead_letter_id") == "id3", F.raise_error(F.lit("stopped"))).otherwise(F.col("payload"))
    )
    with pytest.raises(Exception, match="stopped"):
        dl.write_run(broken, path, "r")
    assert ids(dl.read_dead_letters(spark, path)) == ["id1"]
    dl.write_run(spark.createDataFrame([letter(2)], t.DEAD_LETTERS), path, "r")
    assert ids(dl.read_dead_letters(spark, path)) == ["id2"]


def test_compaction_becomes_the_current_store(spark, tmp_path):
    root = str(tmp_path / "store")
    rows = spark.createDataFrame([letter(1), letter(1), letter(2)], t.DEAD_LETTERS)
    dead_letters.compact_store(rows, root)
    assert ids(dead_letters.current_store(spark, root)) == ["id1", "id2"]
    dead_letters.compact_store(dead_letters.current_store(spark, root).where("dead_letter_id = 'id2'"), root)
    assert ids(dead_letters.current_store(spark, root)) == ["id2"]


def test_periods_join_over_days_and_keep_undated_rows_first(spark):
    rows = [("a", "new", day(1)), ("a", "new", day(3)), ("a", "paid", day(3, 5)), ("a", "paid", day(4)), ("a", "new", day(9)),
            ("b", "new", None), ("b", "paid", day(2))]
    df = spark.createDataFrame(rows, "k string, v string, at timestamp_ntz")
    got = {(r[0], r[2]): (r[1], r[3], r[4]) for r in value_periods(df, "k", "v", "at").collect()}
    assert got == {
        ("a", day(1)): ("new", day(3, 5), 2), ("a", day(3, 5)): ("paid", day(9), 2), ("a", day(9)): ("new", None, 1),
        ("b", None): ("new", day(2), 1), ("b", day(2)): ("paid", None, 1),
    }
    assert value_periods(df.limit(0), "k", "v", "at").count() == 0


def test_second_run_over_all_sources_reads_nothing(spark, tmp_path):
    sources = spark.createDataFrame(
        [("shop", "records", "order_records", "updated_at", "timestamp", ["order_id"], ["utf-8"], True, None, None),
         ("csv", "csv", "feed_files", "received_at", "timestamp", ["order_id"], ["utf-8"], True, None, None),
         ("idle", "csv", "feed_files", "received_at", "timestamp", ["order_id"], ["utf-8"], True, None, None),
         ("off", "csv", "feed_files", "received_at", "timestamp", ["order_id"], ["utf-8"], False, None, None)],
        t.FEED_SOURCES,
    )
    records = spark.createDataFrame(
        [record(1, "1", updated_at=day(1)), record(2, "1", updated_at=day(3)), record(3, "x", updated_at=day(4))], t.ORDER_RECORDS
    )
    text = b"order_id,customer_id,status,total,currency,order_date,updated_at,note\n1,,paid,9.00,EUR,2025-01-01,2025-01-05 00:00:00,\nbad\n"
    files = spark.createDataFrame(
        [("p1", "csv", day(5), text), ("p2", "csv", day(6, 1), b"\x81"), ("p3", "off", day(6), text)], t.FEED_FILES
    )
    target = spark.createDataFrame([], t.TARGET_ORDERS)
    points = spark.createDataFrame([("shop", "2025-01-01 00:00:00"), ("gone", "5")], t.RESUME_POINTS)
    first = str(tmp_path / "first")
    report = all_sources.load_all_sources(records, files, sources, points, target, first, "r1", AT)
    assert sorted(map(tuple, report.collect())) == [
        ("csv", 3, 1, 2, day(6, 1)), ("idle", 0, 0, 0, None), ("shop", 2, 1, 1, day(4))
    ]
    loaded = spark.read.parquet(f"{first}/destination")
    assert [(r["order_id"], str(r["total"]), r["source_name"]) for r in loaded.collect()] == [(1, "9.00", "csv")]
    payloads = [r["payload"] for r in dl.read_dead_letters(spark, f"{first}/dead_letters").collect()]
    assert len(payloads) == 3 and any("gQ==" in p for p in payloads) and any('"bad"' in p for p in payloads)

    again = all_sources.load_all_sources(
        records, files, sources, spark.read.parquet(f"{first}/resume_points"), loaded, str(tmp_path / "again"), "r2", AT
    )
    assert sorted(map(tuple, again.collect())) == [("csv", 0, 0, 0, day(6, 1)), ("idle", 0, 0, 0, None), ("shop", 0, 0, 0, day(4))]


def test_failed_batches_end_as_a_faultless_load(spark, tmp_path):
    records = spark.createDataFrame(
        [record(1, "1", updated_at=day(2), batch=1), record(2, "1", updated_at=day(3, 1), total="6.50", batch=2),
         record(3, "2", updated_at=day(4), batch=2), record(4, "2", updated_at=day(5), batch=3), record(5, "x", batch=2)],
        t.ORDER_RECORDS,
    )
    target = spark.createDataFrame([], t.TARGET_ORDERS)
    out = str(tmp_path / "run")
    got = failed_batches.load_around_failures(records, target, F.col("batch_no") == 2, out, "r", AT, AT)
    assert sorted((r["order_id"], str(r["total"]), r["batch_no"], r["written_by"]) for r in got.collect()) == [
        (1, "6.50", 2, "replay"), (2, "5.00", 3, "load")
    ]
    letters = dl.read_dead_letters(spark, f"{out}/dead_letters")
    assert letters.count() == 2 and letters.where("idempotency_key IS NULL OR payload NOT LIKE '%a|b%'").count() == 0
    assert dl.read_dead_letters(spark, f"{out}/dead_letters_after_replay", fmt="parquet").count() == 0
    state = spark.read.parquet(f"{out}/destination/v00000002")
    replayed = failed_batches.replay_load_letters(state, letters, AT)
    assert sorted(map(str, replayed.collect())) == sorted(map(str, state.collect()))


def test_reprocessing_keeps_what_still_fails(spark, tmp_path):
    good = '{"order_id": "1", "status": "on_hold", "total": "5.00", "order_date": "2025-01-01", "updated_at": "2025-01-02 00:00:00"}'
    rows = [letter(1, error_type="TransformError", payload=good), letter(2, error_type="ValidationError", attempts=2),
            letter(3, error_type="LoadError"), letter(4, error_type="odd")]
    for i, row in enumerate(rows):
        assert row[0] == f"id{i + 1}"
    folder = str(tmp_path / "tables")
    spark.createDataFrame(rows, t.DEAD_LETTERS).write.parquet(f"{folder}/dead_letters.parquet")
    spark.createDataFrame([], t.TARGET_ORDERS).write.parquet(f"{folder}/target_orders.parquet")
    out = dead_letters.reprocess_permanent_letters(spark, folder)
    assert sorted(map(tuple, out.collect())) == [("id1", "s", "TransformError", "loaded"), ("id2", "s", "ValidationError", "ValidationError")]
    status = dl.classify(dl.latest_attempt(spark.createDataFrame(rows, t.DEAD_LETTERS))).withColumn(
        "status", F.when(F.col("failure_class") == "permanent", "due").otherwise("left")
    )
    run = str(tmp_path / "run")
    dead_letters.replay(spark.createDataFrame(rows, t.DEAD_LETTERS), status, spark.createDataFrame([], t.TARGET_ORDERS), run, "again", AT, ("ON_HOLD",))
    store = dl.read_dead_letters(spark, f"{run}/dead_letters", fmt="parquet")
    assert sorted((r["dead_letter_id"], r["attempts"]) for r in store.collect()) == [("id2", 2), ("id2", 3), ("id3", 1), ("id4", 1)]
    assert [r["order_id"] for r in spark.read.parquet(f"{run}/destination").collect()] == [1]
