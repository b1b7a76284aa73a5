import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tidyload.operators.orders import DESTINATION_COLUMNS, check_orders, passing
from tidyload.operators.upsert import as_state, load_outcomes, merge_latest, merge_versioned, order_winners
from tidyload.sources.tables import ORDER_RECORDS, TARGET_ORDERS, read_table

RUN_AT = dt.datetime(2025, 4, 1)


def _sorted(df):
    return sorted(tuple(r) for r in df.select(*DESTINATION_COLUMNS).collect())


def test_second_load_changes_nothing(spark, sf_dir):
    records = read_table(spark, sf_dir, "order_records")
    target = read_table(spark, sf_dir, "target_orders")
    winners = order_winners(passing(check_orders(records)))
    once = merge_latest(target, winners, RUN_AT)
    twice = merge_latest(once, winners, RUN_AT)
    assert _sorted(once) == _sorted(twice)


def test_outcomes_add_up_to_the_input(spark, sf_dir):
    records = read_table(spark, sf_dir, "order_records")
    out = load_outcomes(check_orders(records), read_table(spark, sf_dir, "target_orders"))
    assert out.agg(F.sum("rows")).first()[0] == records.count()


def test_results_ignore_partitioning(spark, sf_dir):
    records = read_table(spark, sf_dir, "order_records")
    target = read_table(spark, sf_dir, "target_orders")
    a = merge_latest(target, order_winners(passing(check_orders(records))), RUN_AT)
    b = merge_latest(target, order_winners(passing(check_orders(records.repartition(13, "line_no")))), RUN_AT)
    assert _sorted(a) == _sorted(b)


def _rec(order_id, updated, extracted, line, total="10.00"):
    t0 = dt.datetime(2025, 1, 1)
    return ("s", "f", line, 1, order_id, None, "paid", total, "EUR", "2025-01-01",
            t0 + dt.timedelta(minutes=updated), t0 + dt.timedelta(minutes=extracted), {})


def test_any_split_into_steps_equals_one_load(spark):
    rng = random.Random(7)
    # Made-up versions of a few orders, with ties and late older versions.
    recs = [_rec(str(rng.randint(1, 5)), rng.randint(0, 5), rng.randint(0, 9), i, f"{rng.randint(1, 99)}.00")
            for i in range(60)]
    target = spark.createDataFrame(
        [(1, None, "PAID", Decimal("5.00"), "EUR", dt.date(2025, 1, 1), dt.datetime(2025, 1, 1, 0, 3), dt.datetime(2024, 1, 1), "t"),
         (9, None, "PAID", Decimal("5.00"), "EUR", dt.date(2025, 1, 1), dt.datetime(2025, 1, 1), dt.datetime(2024, 1, 1), "t")],
        TARGET_ORDERS,
    )
    whole = merge_latest(target, order_winners(passing(check_orders(spark.createDataFrame(recs, ORDER_RECORDS)))), RUN_AT)
    for _ in range(3):
        rng.shuffle(recs)
        cut = sorted(rng.sample(range(1, len(recs)), 3))
        state = as_state(target)
        for part in (recs[:cut[0]], recs[cut[0]:cut[1]], recs[cut[1]:cut[2]], recs[cut[2]:]):
            batch = order_winners(passing(check_orders(spark.createDataFrame(part, ORDER_RECORDS))))
            state = spark.createDataFrame(merge_versioned(state, batch, RUN_AT).collect(), state.schema)
        assert _sorted(state) == _sorted(whole)


def test_merge_statements_never_let_older_rows_win():
    from tidyload.operators.jdbc import merge_statement

    pg = merge_statement("orders", "stage", ["order_id", "status", "updated_at"], ["order_id"])
    assert "ON CONFLICT (order_id)" in pg and "WHERE NOT (orders.updated_at > EXCLUDED.updated_at)" in pg
    ansi = merge_statement("orders", "stage", ["order_id", "status", "updated_at"], ["order_id"], dialect="ansi")
    assert "WHEN MATCHED AND NOT (t.updated_at > s.updated_at)" in ansi and "WHEN NOT MATCHED THEN INSERT" in ansi
