"""What loads write as their input grows, on rows made up for the tests."""

import datetime as dt
import json
import os
from tidyload.operators import dead_letters as dl
from tidyload.plans import exports
from tidyload.plans.daily_runs import resumed_run
from tidyload.session import settings
from tidyload.sources.tables import DEAD_LETTERS, ORDER_RECORDS, TARGET_ORDERS

START = dt.datetime(2025, 1, 1)


def test_a_source_without_change_times_gets_a_position(spark, tmp_path):
    rows = [("a", "f", 1, 1, "1", None, "PAID", "5.00", "EUR", "2025-01-01", None, START, {})]
    records, target = spark.createDataFrame(rows, ORDER_RECORDS), spark.createDataFrame([], TARGET_ORDERS)
    until = START + dt.timedelta(days=1)
    assert [r.written for r in resumed_run(records, target, until, str(tmp_path), "run-1")] == [1]
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/positions/v00000001").collect()] == [("a", START, None)]


def test_a_store_of_many_runs_has_few_files(spark, tmp_path):
    letters = [(f"{i}", f"run-{i}", "a", "load", "LoadError", "m", "{}", None, 1, START) for i in range(60)]
    dl.write_store(spark.createDataFrame(letters + letters[:3], DEAD_LETTERS), f"{tmp_path}/store")
    parts = [name for _, _, names in os.walk(f"{tmp_path}/store") for name in names if name.startswith("part-")]
    assert len(parts) <= 8
    assert sorted(map(tuple, dl.read_dead_letters(spark, f"{tmp_path}/store", "parquet").collect())) == sorted(letters)


def test_tasks_that_read_a_store_only_pass_its_letters_on(spark, capsys):
    rows = [(f"{i % 9}", "run-1", "a", "load", "LoadError", "m", "{}", None, i, START) for i in range(30)]
    latest = dl.latest_attempt(spark.createDataFrame(rows, DEAD_LETTERS))
    latest.explain()
    compared, *shuffled = capsys.readouterr().out.split("Exchange ")
    assert len(shuffled) == 1 and "Aggregate" in compared and "Aggregate" not in shuffled[0]
    assert {r.dead_letter_id: (r.attempts, r.attempt_rows) for r in latest.collect()} == {
        f"{i % 9}": (i, 4 if i % 9 < 3 else 3) for i in range(21, 30)
    }


def test_each_payload_goes_to_python_once(spark, capsys):
    line = '{"path": "f", "line_no": 1, "format": "jsonl", "line": "{\\"order_id\\": 7}"}'
    found = dl.with_payload_fields(spark.createDataFrame([('{"order_id": "5"}',), (line,), ("no",)], "payload string"))
    found.explain()
    assert capsys.readouterr().out.count("EvalPython") == 1
    assert [(r.is_object, r.p_order_id) for r in found.collect()] == [(True, "5"), (True, "7"), (False, None)]


def test_larger_exports_are_upserted_by_more_tasks_not_larger_ones(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exports, "TASK_BYTES", 4096, raising=False)
    (tmp_path / "export").mkdir()
    order = {"status": "PAID", "total": "5.00", "currency": "EUR", "order_date": "2025-01-01", "updated_at": "2025-01-02 00:00:00"}
    (tmp_path / "export" / "all.txt").write_text("\n".join(json.dumps({"order_id": str(i), **order}) for i in range(4000)))
    target = spark.createDataFrame([], TARGET_ORDERS)
    # small tables may have small tasks, and idle cores are no reason for more of them
    names = ("spark.sql.adaptive.coalescePartitions.minPartitionSize", "spark.sql.adaptive.coalescePartitions.parallelismFirst")
    with settings(spark, dict(zip(names, (1024, "false")))):
        before = spark.conf.get(exports.SPLIT_BYTES)
        lines = exports.load_export(spark, f"{tmp_path}/export", target, f"{tmp_path}/out", "run", START)
        assert spark.conf.get(exports.SPLIT_BYTES) == before
    assert lines.where("accepted").count() == 4000
    found = spark.read.parquet(f"{tmp_path}/out/destination")
    assert found.count() == 4000 and len(found.inputFiles()) == 8
