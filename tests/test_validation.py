import datetime as dt

from pyspark.sql import functions as F

from tidyload.operators.orders import check_orders
from tidyload.sources.tables import ORDER_RECORDS

TS = dt.datetime(2025, 1, 5, 10, 0, 0)


def rows(spark, records):
    full = [
        ("shop_api", "f", i, 1, *r, TS, TS, {}) for i, r in enumerate(records)
    ]
    return spark.createDataFrame(full, ORDER_RECORDS)


def test_field_checks_and_messages(spark):
    # Raw values below are made up for the test, with the dirt the feeds carry.
    recs = [
        (" 007 ", "", " paid ", "12.5", "eur", "2025-01-02"),
        ("ORD-1", "12", "paid", "1,234.50", "EUR", "2025-02-30"),
        ("1", "x1", None, "n/a", "EUR", "02.01.2025"),
        (None, None, "paid", None, None, None),
        ("2", None, "on_hold", "-1.00", None, "2025-01-02"),
        ("3", "9", "Shipped", "0.00", "usd", "2025-12-31"),
        ("99999999999999999999", "1", "paid", "12345678901.00", "EUR", "2025-01-02"),
    ]
    out = check_orders(rows(spark, recs)).orderBy("line_no").collect()
    assert out[0]["order_id"] == 7 and out[0]["customer_id"] is None and out[0]["error_type"] is None
    assert out[0]["status"] == "PAID" and out[0]["currency"] == "EUR" and str(out[0]["total"]) == "12.50"
    assert out[1]["error_message"] == "order_id: not a bigint; total: not a decimal(12,2); order_date: not a date"
    assert out[2]["error_message"] == (
        "customer_id: not a bigint; status: required field is null; total: not a decimal(12,2); order_date: not a date"
    )
    assert out[3]["error_message"] == (
        "order_id: required field is null; total: required field is null; order_date: required field is null"
    )
    assert out[4]["error_type"] == "TransformError" and out[4]["failed_rules"] == ["known_status", "total_positive"]
    assert out[5]["error_type"] == "TransformError" and out[5]["failed_rules"] == ["total_positive"]
    assert out[6]["error_message"] == "order_id: not a bigint; total: not a decimal(12,2)"
    assert [r["stage"] for r in out] == [None, "validate", "validate", "validate", "transform", "transform", "validate"]


def test_passing_and_failing_partition_the_input(spark, sf_dir):
    from tidyload.sources.tables import read_table

    checked = check_orders(read_table(spark, sf_dir, "order_records"))
    total = checked.count()
    ok = checked.where(F.col("error_type").isNull()).count()
    bad = checked.where(F.col("error_type").isNotNull()).count()
    assert ok + bad == total
