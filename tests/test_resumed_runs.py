"""Loads that go on where the last one ended, on records made up for the tests."""

import datetime as dt
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tidyload.operators import dead_letters as dl
from tidyload.operators import versions
from tidyload.operators.orders import DESTINATION_COLUMNS, check_orders, passing
from tidyload.operators.partitioned import read_partitions, upsert_partitions, write_partitions
from tidyload.operators.upsert import merge_latest, order_winners, winner_outcomes
from tidyload.plans import dead_letters, feeds
from tidyload.plans.daily_runs import resumed_run
from tidyload.sources.exports import numbered_lines
from tidyload.sources.tables import FEED_FILES, FEED_SOURCES, ORDER_RECORDS, TARGET_ORDERS

START = dt.datetime(2025, 1, 1)


def hours(n):
    return START + dt.timedelta(hours=n)


def target_row(order_id, updated_at, date=START.date(), status="PAID"):
    return (order_id, None, status, Decimal("5.00"), "EUR", date, updated_at, START, "t")


def records(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        changed = rng.randrange(0, 70)
        pulled = changed + rng.choice([1, 1, 1, 40])  # some arrive late
        total = rng.choice(["10.00", "12.50", "n/a"])
        rows.append((rng.choice("ab"), "f", i, 1, str(rng.randint(1, 12)), None, "paid", total, "EUR", "2025-01-01", hours(changed), hours(pulled), {}))
    return rows + rows[:5]


def test_resumed_runs_end_as_one_load(spark, tmp_path):
    rows = records(120, 3)
    table = spark.createDataFrame(rows, ORDER_RECORDS)
    target = spark.createDataFrame([target_row(1, hours(30)), target_row(99, hours(1))], TARGET_ORDERS)
    out, seen = str(tmp_path), []
    for day in range(1, 6):
        if day == 3:  # the second run stopped before it saved its positions
            os.rename(f"{out}/positions/v00000002", f"{tmp_path}/lost")
            again = resumed_run(table, target, hours(48), out, "run-2")
            assert sorted(again) == sorted(seen[1])
        seen.append(resumed_run(table, target, hours(24 * day), out, f"run-{day}"))
    assert resumed_run(table, target, hours(24 * 9), out, "run-9") == []
    assert sum(r.records for run in seen for r in run) == 120
    newest, late = {}, 0
    for day in range(5):
        part = [r for r in rows[:120] if hours(24 * day) <= r[11] < hours(24 * day + 24)]
        late += sum(r[0] in newest and r[10] <= newest[r[0]] for r in part)
        for r in part:
            newest[r[0]] = max(newest.get(r[0], r[10]), r[10])
    assert late and sum(r.late for run in seen for r in run) == late
    whole = merge_latest(target, order_winners(passing(check_orders(table))), START)
    columns = [c for c in DESTINATION_COLUMNS if c != "loaded_at"]
    final = versions.read_latest(spark, f"{out}/destination")
    assert sorted(map(str, final.select(*columns).collect())) == sorted(map(str, whole.select(*columns).collect()))
    letters = dl.read_dead_letters(spark, f"{out}/dead_letters")
    assert letters.count() == sum(r.rejected for run in seen for r in run)


def test_rows_without_a_change_time_are_older_than_any(spark):
    held = spark.createDataFrame([target_row(1, None), target_row(2, None), target_row(3, hours(1)), target_row(4, hours(1))], TARGET_ORDERS)
    new = spark.createDataFrame(
        [target_row(1, hours(0), status="SHIPPED"), target_row(2, None, status="SHIPPED"), target_row(3, None, status="SHIPPED"),
         target_row(4, hours(2), status="SHIPPED"), target_row(5, None, status="SHIPPED")],
        TARGET_ORDERS,
    )
    merged = {r.order_id: (r.status, r.outcome) for r in merge_latest(held, new, START, with_outcome=True).collect()}
    assert merged == {1: ("SHIPPED", "updated"), 2: ("SHIPPED", "updated"), 3: ("PAID", "superseded"), 4: ("SHIPPED", "updated"), 5: ("SHIPPED", "inserted")}
    assert {r.order_id: r.outcome for r in winner_outcomes(new, held).collect()} == {i: outcome for i, (_, outcome) in merged.items()}


def files_of(path):
    return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns for folder, _, names in os.walk(path) for f in names if f.startswith("part-")}


def test_only_changed_partitions_are_rewritten(spark, tmp_path):
    days = [dt.date(2025, 1, 1 + i) for i in range(6)]
    path = f"{tmp_path}/orders"
    write_partitions(spark.createDataFrame([target_row(i, hours(5), days[i % 5]) for i in range(4, 20)], TARGET_ORDERS), path, "order_date", "order_id")
    single = spark.createDataFrame([target_row(1, hours(5), days[5])], TARGET_ORDERS)
    upsert_partitions(path, TARGET_ORDERS, single, f"{tmp_path}/first")
    before = files_of(path)
    # 1 leaves its date empty, 5 stays where it is, 6 is older than what is stored, 30 is new
    batch = spark.createDataFrame([target_row(1, hours(6), days[0]), target_row(5, hours(6), days[0]), target_row(6, hours(1), days[3]), target_row(30, hours(1), days[0])], TARGET_ORDERS)
    for attempt in range(2):  # again, as after a stop
        written = upsert_partitions(path, TARGET_ORDERS, batch, f"{tmp_path}/second-{attempt}")
        assert {r.order_id for r in written.collect()} == {1, 5, 30}
        stored = {r.order_id: r for r in read_partitions(spark, path, TARGET_ORDERS).collect()}
        assert sorted(stored) == [1, *range(4, 20), 30] and read_partitions(spark, path, TARGET_ORDERS).count() == 18
        assert stored[1].order_date == days[0] and stored[6].updated_at == hours(5)
        if not attempt:
            kept = {f for f in before if f"order_date={days[0]}" not in f and f"order_date={days[5]}" not in f}
            assert kept and {f: t for f, t in files_of(path).items() if f in kept} == {f: before[f] for f in kept}


def test_line_numbers_do_not_depend_on_where_a_file_is_cut(spark, tmp_path):
    lines = [("é語" * (i % 9)) + ("\r" if i % 5 == 0 else "") + str(i) for i in range(300)]
    (tmp_path / "text").mkdir()
    (tmp_path / "text" / "a.txt").write_bytes("\n".join(lines).encode())
    (tmp_path / "text" / "b.txt").write_bytes(b"one\n\nthree\n")
    for size in (7, 64, 1000, None):
        found = numbered_lines(spark, f"{tmp_path}/text", f"{tmp_path}/cut-{size}", size).collect()
        by_file = {name: sorted((r.line_no, r.line) for r in found if r.file_path.endswith(name)) for name in ("a.txt", "b.txt")}
        assert by_file == {"a.txt": list(enumerate(lines, 1)), "b.txt": [(1, "one"), (2, ""), (3, "three")]}


def test_letters_of_partner_lines_are_replayed(spark, tmp_path):
    """An order on hold comes from a csv line and from a JSON line, and loads once the rule allows it."""
    csv = b"order_id,customer_id,status,total,currency,order_date,updated_at,note\n7,1,on_hold,5.00,EUR,2025-01-01,2025-01-02 00:00:00.000000,\n"
    json_line = b'{"order_id": 8, "status": "ON_HOLD", "total": 5.50, "order_date": "2025-01-01", "updated_at": "2025-01-02 00:00:00"}\nnot json'
    files = spark.createDataFrame([("a", "c", START, bytearray(csv)), ("b", "j", START, bytearray(json_line))], FEED_FILES)
    sources = spark.createDataFrame(
        [(name, fmt, "feed_files", "received_at", "timestamp", ["order_id"], ["utf-8"], True, None, None) for name, fmt in (("c", "csv"), ("j", "jsonl"))], FEED_SOURCES
    )
    lines, failures = feeds.feed_outcomes(feeds.feeds.decode_files(files, sources))
    target = spark.createDataFrame([], TARGET_ORDERS)
    feeds.load_feed_lines(lines, failures, target, f"{tmp_path}/load", "r", START)
    store = dl.read_dead_letters(spark, f"{tmp_path}/load/dead_letters")
    status = dl.latest_attempt(store).withColumn("status", F.lit("due"))
    fates = dead_letters.replay(store, status, target, f"{tmp_path}/replay", "again", START, ("ON_HOLD",))
    assert sorted(r.status for r in fates.collect()) == ["loaded", "loaded", "rejected"]
    loaded = spark.read.parquet(f"{tmp_path}/replay/destination").orderBy("order_id").collect()
    assert [(r.order_id, r.total, r.updated_at) for r in loaded] == [(7, Decimal("5.00"), hours(24)), (8, Decimal("5.50"), hours(24))]
