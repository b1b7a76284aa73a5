"""Order totals of a stream, on records made up for the tests."""

import datetime as dt
import os
from collections import Counter

from tidyload.sources.tables import ORDER_RECORDS
from tidyload.streaming.totals import CHANGES, order_totals, order_totals_stream

START = dt.datetime(2025, 1, 1)


def record(order_id, status, total, changed, line_no, currency="EUR"):
    at = START + dt.timedelta(hours=changed)
    return ("a", "f", line_no, 1, str(order_id), None, status, total, currency, "2025-01-01", at, START, {})


def test_later_versions_move_orders_between_totals(spark, tmp_path):
    parts = [
        [record(1, "PAID", "5.00", 1, 1), record(2, "PAID", "7.25", 1, 2), record(3, "PAID", "1.00", 5, 3, None), record(4, "PAID", "n/a", 1, 4)],
        [record(1, "SHIPPED", "6.00", 2, 5), record(3, "SHIPPED", "9.00", 4, 6), record(2, "PAID", "7.25", 1, 2)],
    ]
    out = str(tmp_path)

    def run():
        order_totals_stream(spark, f"{out}/landing/*", f"{out}/changes", f"{out}/state", f"{out}/checkpoint")
        return Counter((r.status, r.currency, r.orders, str(r.amount)) for r in order_totals(spark, f"{out}/changes").collect())

    spark.createDataFrame(parts[0], ORDER_RECORDS).write.parquet(f"{out}/landing/0")
    assert run() == Counter([("PAID", "EUR", 2, "12.25"), ("PAID", None, 1, "1.00")])
    spark.createDataFrame(parts[1], ORDER_RECORDS).write.parquet(f"{out}/landing/1")
    after = Counter([("PAID", "EUR", 1, "7.25"), ("SHIPPED", "EUR", 1, "6.00"), ("PAID", None, 1, "1.00")])
    assert run() == after
    # only order 1 has a new latest version
    second = spark.read.schema(CHANGES).parquet(f"{out}/changes/batch=1").collect()
    assert sorted((r.status, r.orders) for r in second) == [("PAID", -1), ("SHIPPED", 1)]
    # stopped before the micro-batch was committed, so it is delivered again
    for name in ("1", ".1.crc"):
        os.rename(f"{out}/checkpoint/commits/{name}", f"{out}/{name}-lost")
    assert run() == after
