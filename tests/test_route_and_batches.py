import json
import os
from tidyload.sources.tables import read_table


def test_restart_after_stop_equals_one_clean_run(spark, sf_dir):
    from tidyload.operators import checkpoints as cp
    from tidyload.operators import versions
    from tidyload.plans import checkpoints
    from tidyload.session import new_output_dir

    counts = {r["table_name"]: r["rows"] for r in checkpoints.ingest_restart_after_stop(spark, sf_dir).collect()}
    clean = new_output_dir(spark, "clean_run")
    points = cp.collect_points(read_table(spark, sf_dir, "resume_points"))
    checkpoints.incremental_order_load(
        read_table(spark, sf_dir, "order_records"), read_table(spark, sf_dir, "target_orders"), points,
        checkpoints.ORDER_SOURCES, clean, checkpoints.RUN_ID, checkpoints.RUN_AT,
    )
    from tidyload.operators import dead_letters as dl

    assert counts["destination"] == versions.read_latest(spark, f"{clean}/destination").count()
    assert counts["dead_letters_new"] == dl.read_dead_letters(spark, f"{clean}/dead_letters").count()
    assert counts["resume_points"] == spark.read.parquet(f"{clean}/resume_points/{checkpoints.RUN_ID}").count()
    dest = versions.read_latest(spark, f"{clean}/destination")
    assert dest.count() == dest.select("order_id").distinct().count()
