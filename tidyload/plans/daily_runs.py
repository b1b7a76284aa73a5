"""Order loads that resume after one another without losing late records.

The position of a source is the time up to which its records were extracted,
not the latest change time seen: a record whose change became known late is
still extracted later, so the next run reads it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidyload.functions.text import moment
from tidyload.operators import dead_letters as dl
from tidyload.operators import changes, versions
from tidyload.operators.orders import check_orders, failing, passing
from tidyload.operators.upsert import loaded_rows, order_winners
from tidyload.plans.checkpoints import point_column
from tidyload.session import new_output_dir, stored
from tidyload.sources.tables import read_table

# Records equal in these are one record, delivered again.
COPY_KEY = ["extracted_at", "file_path", "line_no"]
POSITIONS = "source_name string, extracted_until timestamp_ntz, changed_until timestamp_ntz"
REPORT = "run_day date, source_name string, records long, late long, rejected long, written long"


def resumed_run(records: DataFrame, target: DataFrame, until: dt.datetime, out_dir: str, run_id: str, whole_after: int = 1) -> list[Row]:
    """Load what was extracted before ``until`` and not read by an earlier run.

    ``out_dir`` keeps the destination, the letters and the positions between
    runs; the first run starts from ``target`` and reads from the beginning.
    Returns for each source how many ``records`` were read, how many of them
    were ``late`` (changed no later than what earlier runs had seen),
    ``rejected`` and how many orders were ``written``; nothing if there was
    nothing to read.

    Every ``whole_after`` runs the destination is written whole, and between
    them only the orders that changed; see :mod:`tidyload.operators.changes`.

    Destination and letters are written before the positions.  Each can be
    written again, so a run that stopped in between is simply repeated.
    """
    spark = records.sparkSession
    positions_root, root = f"{out_dir}/positions", f"{out_dir}/destination"
    done = versions.complete_versions(spark, positions_root)
    number = done[-1] + 1 if done else 1
    # one row per source, as all that reaches the driver here
    known = spark.read.schema(POSITIONS).parquet(versions.version_path(positions_root, done[-1])).collect() if done else []
    positions = {r.source_name: r for r in known}
    unread = F.col("extracted_at") < moment(until)
    for name, position in positions.items():
        unread &= (F.col("source_name") != name) | (F.col("extracted_at") > moment(position.extracted_until))
    changed_until = point_column({name: position.changed_until for name, position in positions.items()})

    checked = check_orders(records.where(unread).dropDuplicates(COPY_KEY))
    work = new_output_dir(spark, "resumed_run")
    checked = stored(checked, f"{work}/checked")
    read = checked.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("updated_at") <= changed_until).alias("late"),
        F.count_if(F.col("error_type").isNotNull()).alias("rejected"),
        F.max("extracted_at").alias("extracted_until"), F.max("updated_at").alias("changed_until"),
    ).collect()
    if not read:
        return []
    changes.start(target, root)
    latest = loaded_rows(order_winners(passing(checked)), until)
    changed = stored(changes.replacing(latest, root, number).drop("_held"), f"{work}/changed")
    changes.add_rows(changed, root, number, whole_after)
    dl.write_run(dl.to_dead_letters(failing(checked), run_id, until), f"{out_dir}/dead_letters", run_id)
    written = dict(changed.groupBy("source_name").count().collect())

    for r in read:
        before = positions.get(r.source_name)
        changed = max(r.changed_until, before.changed_until) if before else r.changed_until
        positions[r.source_name] = Row(source_name=r.source_name, extracted_until=r.extracted_until, changed_until=changed)
    reached = F.array(*[
        F.struct(F.lit(p.source_name).cast("string"), *[moment(t) if t else F.lit(None).cast("timestamp_ntz") for t in (p.extracted_until, p.changed_until)])
        for p in positions.values()
    ])
    versions.write_version(spark.range(1).select(F.inline(reached).alias("source_name", "extracted_until", "changed_until")), positions_root, number)
    return [Row(source_name=r.source_name, records=r.records, late=r.late, rejected=r.rejected, written=written.get(r.source_name, 0)) for r in read]


def daily_runs(records: DataFrame, target: DataFrame, out_dir: str) -> DataFrame:
    """One resumed run for each day on which records were extracted, in order.

    Records are first stored by day, so that each run opens its own day only.
    """
    spark = records.sparkSession
    by_day = f"{out_dir}/records_by_day"
    day = F.to_date("extracted_at")
    # a busy day is split over several tasks
    records.withColumn("_day", day).repartitionByRange("_day", "file_path", "line_no").write.partitionBy("_day").parquet(by_day)
    found = spark.read.schema(records.schema).parquet(by_day)
    days = sorted(r[0] for r in spark.read.parquet(by_day).select("_day").distinct().collect())
    report = []
    for one in days:
        end = dt.datetime.combine(one + dt.timedelta(days=1), dt.time())
        arrived = spark.read.schema(found.schema).parquet(f"{by_day}/_day={one}")
        report += [(one, *row) for row in resumed_run(arrived, target, end, out_dir, f"day-{one}", changes.WHOLE_AFTER)]
    return spark.createDataFrame(report, REPORT)


def daily_runs_with_late_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each daily load of order records read, rejected and wrote."""
    return daily_runs(
        read_table(spark, base_dir, "order_records"), read_table(spark, base_dir, "target_orders"),
        new_output_dir(spark, "daily_runs_with_late_records"),
    )
