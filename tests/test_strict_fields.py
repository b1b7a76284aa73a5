"""Values that end in a line break, unreadable times and session time zones."""

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidyload.functions import text
from tidyload.functions.keys import key_column
from tidyload.operators import checkpoints
from tidyload.operators import dead_letters as dl
from tidyload.operators.upsert import DESTINATION_COLUMNS
from tidyload.plans import feeds as feed_plans
from tidyload.sources import feeds


def test_a_final_line_break_fails_every_field_kind(spark):
    values = {
        "as_bigint": "123", "as_int": "123", "as_money": "12.50", "as_date": "2025-01-31", "as_timestamp": "2025-01-31 10:00:00.5",
    }
    for name, value in values.items():
        convert = getattr(text, name)
        good, bad = spark.createDataFrame([(value,), (value + "\n",)], "t string").select(convert(F.col("t"))).collect()
        assert good[0] is not None and bad[0] is None, name
    for parse, value in ((checkpoints.parse_bigint_point, "9\n"), (checkpoints.parse_timestamp_point, "2025-01-31 10:00:00\n")):
        with pytest.raises(ValueError):
            parse(value)


def test_a_source_without_encodings_cannot_be_decoded(spark):
    files = spark.createDataFrame([("a", "s", bytearray(b"x"))], "path string, source_name string, content binary")
    sources = spark.createDataFrame([("s", "csv", True, [])], "source_name string, format string, enabled boolean, encodings array<string>")
    row = feeds.decode_files(files, sources).first()
    assert row.text is None and row.error_type == "DecodingError"


def test_times_do_not_depend_on_the_session_zone(spark, tmp_path):
    # a time that Berlin's clocks skipped
    moment = dt.datetime(2025, 3, 30, 2, 30, 0, 123456)
    found = []
    try:
        for zone in ("UTC", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = spark.createDataFrame([(moment, "2025-03-30 02:30:00.123456")], "at timestamp_ntz, t string")
            key = rows.select(key_column(rows, ["at"]), text.as_timestamp(F.col("t")), text.timestamp_text(F.col("at"))).first()
            letters = rows.select(
                F.lit("s").alias("source_name"), F.lit("load").alias("stage"), F.lit("e").alias("error_type"),
                F.lit("m").alias("error_message"), F.lit("{}").alias("p"),
            )
            path = str(tmp_path / zone.replace("/", "-"))
            dl.write_run(dl.to_dead_letters(letters, "r", moment, payload=F.col("p")), path, "r")
            found.append((*key, dl.read_dead_letters(spark, path).first().failed_at))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1] == (hashlib.sha256(str(moment).encode()).hexdigest(), moment, str(moment), moment)


def test_keys_write_numbers_as_python_does(spark):
    rows = [(1.5, Decimal("1E-8")), (1e7, Decimal("0E-10")), (1.231e-05, Decimal("12.5")), (float("nan"), None), (1e16, Decimal("0.000001"))]
    table = spark.createDataFrame(rows, "rate double, share decimal(38,10)")
    for row in table.withColumn("key", key_column(table, ["rate", "share"])).collect():
        assert row.key == hashlib.sha256(f"{row.rate}|{row.share}".encode()).hexdigest()


def test_accepted_records_without_a_readable_time_are_loaded(spark, tmp_path):
    old = dt.datetime(2025, 1, 1)
    target = spark.createDataFrame(
        [(1, 1, "PAID", Decimal("1.00"), "EUR", old.date(), old, old, "s")],
        "order_id long, customer_id long, status string, total decimal(12,2), currency string, order_date date, "
        "updated_at timestamp_ntz, loaded_at timestamp_ntz, source_name string",
    ).select(*DESTINATION_COLUMNS)
    lines = spark.createDataFrame(
        [(i, None, "PAID", Decimal("2.00"), "EUR", old.date(), at, "s", old, "f", i, "accepted", None, None, None, None, "csv", "raw")
         for i, at in ((1, "2025-01-02T10:00:00Z"), (2, None), (3, "2025-01-02 10:00:00"))],
        "order_id long, customer_id long, status string, total decimal(12,2), currency string, order_date date, updated_at string, "
        "source_name string, received_at timestamp_ntz, path string, line_no int, outcome string, shape_error string, stage string, "
        "error_type string, error_message string, format string, line string",
    )
    feed_plans.load_feed_lines(lines, lines.limit(0), target, str(tmp_path), "r", old)
    loaded = {r.order_id: r.total for r in spark.read.parquet(f"{tmp_path}/destination").collect()}
    # order 1 keeps its dated version; the others are new
    assert loaded == {1: Decimal("1.00"), 2: Decimal("2.00"), 3: Decimal("2.00")}


def test_nested_totals_that_do_not_read_are_unparsable(spark, tmp_path):
    # made-up partner lines: a match, a mismatch, no total, an amount out of range
    lines = [
        '{"order_id":"1","total":"3.00","lines":[{"amount":"1.00"},{"amount":"2.00"}]}',
        '{"order_id":"2","total":"4.00","lines":[{"amount":"1.00"}]}',
        '{"order_id":"3","lines":[{"amount":"1.00"}]}',
        '{"order_id":"4","total":"4.00","lines":[{"amount":"12345678901.00"}]}',
    ]
    at = dt.datetime(2025, 1, 1)
    spark.createDataFrame(
        [("f", "p", at, bytearray("\n".join(lines).encode()))],
        "path string, source_name string, received_at timestamp_ntz, content binary",
    ).write.parquet(f"{tmp_path}/feed_files.parquet")
    spark.createDataFrame(
        [("p", "jsonl", "feed_files", "updated_at", "timestamp", ["order_id"], ["utf-8"], True, 3, 1.0)],
        "source_name string, format string, location string, cursor_column string, cursor_type string, "
        "key_fields array<string>, encodings array<string>, enabled boolean, max_attempts int, base_delay_s double",
    ).write.parquet(f"{tmp_path}/feed_sources.parquet")
    found = {r.order_id: r.status for r in feed_plans.reconcile_nested_lines(spark, str(tmp_path)).collect()}
    assert found == {"1": "match", "2": "mismatch", "3": "unparsable", "4": "unparsable"}
