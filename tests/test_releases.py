"""Orders held until their line items add up, on records made up for the tests."""

import datetime as dt
import random

from tidyload.plans.releases import release_run
from tidyload.sources.tables import ORDER_LINE_RECORDS, ORDER_RECORDS

START = dt.datetime(2025, 1, 1)


def hours(n):
    return START + dt.timedelta(hours=n)


def order(order_id, total, pulled, line_no=1, changed=None):
    return ("s", "f", line_no, 1, str(order_id), None, "paid", total, "EUR", "2025-01-01", hours(pulled if changed is None else changed), hours(pulled), {})


def item(order_id, item_no, amount, pulled, row_no=1):
    return ("l", row_no, 1, str(order_id), str(item_no), "x", "1", amount, amount, hours(pulled))


def released(df):
    return {r.order_id: (r.first_seen, r.released_at, str(r.released_total)) for r in df.collect()}


def test_an_order_waits_for_its_lines(spark, tmp_path):
    orders = [
        order(1, "5.00", 0), order(2, "5.00", 0), order(3, "5.00", 9), order(4, "5.00", 0), order(5, "n/a", 0),
        order(6, "9.00", 0), order(6, "5.00", 3, 2), order(7, "5.00", 0), order(7, "5.00", 0),
    ]
    items = [
        item(1, 1, "2.00", 1), item(1, 2, "3.00", 30, 2),  # complete on the second day
        item(3, 1, "5.00", 1),  # lines before the order
        item(4, 1, "5.00", 2), item(4, "02", "1.00", 2, 2),  # both become known at once: never equal
        item(5, 1, "5.00", 1), item(6, 1, "5.00", 1),
        item(7, 1, "5.00", 4), item(7, "01", "5.00", 4), item(7, 1, "6.00", 5, 2),  # agrees before it is corrected
    ]
    found = release_run(spark.createDataFrame(orders, ORDER_RECORDS), spark.createDataFrame(items, ORDER_LINE_RECORDS), f"{tmp_path}/run")
    assert released(found) == {
        1: (hours(0), hours(30), "5.00"), 3: (hours(9), hours(9), "5.00"), 6: (hours(0), hours(3), "5.00"), 7: (hours(0), hours(4), "5.00"),
    }
    held = spark.read.parquet(f"{tmp_path}/run/held_orders").collect()
    assert {r.order_id for r in held} == {2, 4}


def test_runs_in_parts_release_what_one_run_does(spark, tmp_path):
    rng = random.Random(5)
    orders = [order(rng.randint(1, 40), rng.choice(["2.00", "3.00", "4.00"]), rng.randrange(72), i, rng.randrange(72)) for i in range(120)]
    items = [item(rng.randint(1, 40), rng.randint(1, 2), rng.choice(["1.00", "2.00"]), rng.randrange(72), i) for i in range(160)]

    def run(name, since, until, earlier=()):
        part = [r for r in orders if hours(since) <= r[11] < hours(until)], [r for r in items if hours(since) <= r[9] < hours(until)]
        frames = [spark.createDataFrame(rows, schema) for rows, schema in zip(part, (ORDER_RECORDS, ORDER_LINE_RECORDS), strict=True)]
        return released(release_run(*frames, f"{tmp_path}/{name}", earlier))

    whole = run("whole", 0, 72)
    parts, folders = {}, []
    for since, until in ((0, 20), (20, 41), (41, 41), (41, 72)):
        found = run(f"part-{len(folders)}", since, until, folders)
        assert not parts.keys() & found.keys()
        parts |= found
        folders.append(f"{tmp_path}/part-{len(folders)}")
    assert parts == whole and 10 < len(whole) < 40
