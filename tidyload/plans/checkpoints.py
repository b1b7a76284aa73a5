"""Checkpoint jobs: resume from stored points, advance them, and measure lag.

Points are configuration (one row per source), so they are read on the
driver, parsed strictly, and turned into literal filters that Spark pushes
into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.functions.text import moment, seconds_between
from tidyload.operators import checkpoints as cp
from tidyload.operators import dead_letters as dl
from tidyload.operators import versions
from tidyload.operators.orders import check_orders, failing, passing
from tidyload.operators.upsert import merge_latest, order_winners
from tidyload.plans import RUN_AT, RUN_ID
from tidyload.session import new_output_dir
from tidyload.sources.tables import RESUME_POINTS, read_table

# Sources the incremental order load reads.
ORDER_SOURCES = ("shop_api", "marketplace")


def _distinct_sources(df: DataFrame) -> list[str]:
    rows = df.select("source_name").distinct().collect()
    return [r[0] for r in rows if r[0] is not None]


def timestamp_points(points: dict[str, str], sources) -> dict[str, dt.datetime]:
    """Points of ``sources`` read as timestamps; a bad value raises."""
    return {s: cp.parse_timestamp_point(points[s]) for s in sources if s in points}


def point_column(points: dict[str, object], source_col: str = "source_name") -> Column:
    """The point of each row's source as a column, NULL when it has none."""
    expr = None
    for name, value in sorted(points.items()):
        lit = moment(value) if isinstance(value, dt.datetime) else F.lit(value)
        expr = (F.when(F.col(source_col) == F.lit(name), lit) if expr is None
                else expr.when(F.col(source_col) == F.lit(name), lit))
    return expr if expr is not None else F.lit(None).cast("timestamp_ntz")


def extract_since_resume_point(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order records after their source's checkpoint; all rows of a source
    without one."""
    rec = read_table(spark, base_dir, "order_records")
    points = timestamp_points(cp.collect_points(read_table(spark, base_dir, "resume_points")), _distinct_sources(rec))
    return cp.extract_since(rec, "updated_at", points).select(
        "source_name", "file_path", "line_no", "extracted_at", "order_id", "updated_at"
    )


def _source_config(spark: SparkSession, base_dir: str) -> dict[str, dict]:
    rows = read_table(spark, base_dir, "feed_sources").collect()
    return {r["source_name"]: r.asDict() for r in rows}


def extract_since_numeric_cursor(spark: SparkSession, base_dir: str, source: str = "shop_lines") -> DataFrame:
    """Rows per batch of the line source read after its numeric checkpoint."""
    conf = _source_config(spark, base_dir)[source]
    points = cp.collect_points(read_table(spark, base_dir, "resume_points"))
    lines = read_table(spark, base_dir, conf["location"])
    cursor = conf["cursor_column"]
    point = {source: cp.parse_point(points[source], conf["cursor_type"])} if source in points else {}
    read = cp.extract_since(lines, cursor, point, source_col=None)
    return read.groupBy(F.col(cursor).alias(cursor)).agg(F.count(F.lit(1)).alias("rows"))


def _newest_per_source(spark: SparkSession, base_dir: str, conf: dict[str, dict], points: dict[str, str]) -> dict:
    """Greatest cursor read per enabled source, reading each location once."""
    by_location: dict[tuple[str, str], list[str]] = {}
    for name, c in conf.items():
        if c["enabled"]:
            by_location.setdefault((c["location"], c["cursor_column"]), []).append(name)
    newest: dict[str, object] = {}
    for (location, cursor), names in sorted(by_location.items()):
        table = read_table(spark, base_dir, location)
        parsed = {n: cp.parse_point(points[n], conf[n]["cursor_type"]) for n in names if n in points}
        if "source_name" in table.columns:
            rows = cp.extract_since(table.where(F.col("source_name").isin(*names)), cursor, parsed)
            agg = rows.groupBy("source_name").agg(F.max(cursor).alias("newest")).collect()
            newest.update({r["source_name"]: r["newest"] for r in agg})
        else:
            # A location without a source column belongs wholly to each source named on it.
            for n in names:
                rows = cp.extract_since(table, cursor, {n: parsed[n]} if n in parsed else {}, source_col=None)
                newest[n] = rows.agg(F.max(cursor)).collect()[0][0]
    return newest


def advance_resume_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every configured source's checkpoint after reading all it has."""
    conf = _source_config(spark, base_dir)
    points = cp.collect_points(read_table(spark, base_dir, "resume_points"))
    newest = _newest_per_source(spark, base_dir, conf, points)
    types = {n: c["cursor_type"] for n, c in conf.items()}
    new = cp.advance_points(points, newest, types)
    return spark.createDataFrame(sorted(new.items()), RESUME_POINTS)


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records extracted after their source's checkpoint had already passed
    their change time: a strict cursor never reads them."""
    rec = read_table(spark, base_dir, "order_records")
    points = timestamp_points(cp.collect_points(read_table(spark, base_dir, "resume_points")), _distinct_sources(rec))
    if not points:
        return rec.limit(0).select("source_name", "file_path", "line_no", "order_id", "updated_at", "extracted_at",
                                   F.lit(None).cast("double").alias("lag_seconds"))
    point = point_column(points)
    late = rec.where(F.col("source_name").isin(*sorted(points))).where(
        (F.col("updated_at") <= point) & (F.col("extracted_at") > point)
    )
    return late.select(
        "source_name", "file_path", "line_no", "order_id", "updated_at", "extracted_at",
        seconds_between(F.col("extracted_at"), F.col("updated_at")).alias("lag_seconds"),
    )


def resume_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each order source's checkpoint trails its newest record."""
    rec = read_table(spark, base_dir, "order_records")
    raw_points = cp.collect_points(read_table(spark, base_dir, "resume_points"))
    points = timestamp_points(raw_points, _distinct_sources(rec))
    point = point_column(points)
    pending = point.isNull() | (F.col("updated_at") > point)
    out = rec.withColumn("_point", point).groupBy("source_name").agg(
        F.max("updated_at").alias("max_updated_at"),
        F.count(F.when(pending, F.lit(1))).alias("pending_rows"),
        F.count_distinct(F.when(pending, F.trim("order_id"))).alias("pending_orders"),
        F.first("_point").alias("_point"),
    )
    value = F.lit(None).cast("string")
    for name, text in sorted(raw_points.items()):
        value = F.when(F.col("source_name") == F.lit(name), F.lit(text)).otherwise(value)
    return out.select(
        "source_name", value.alias("resume_value"), "max_updated_at", "pending_rows", "pending_orders",
        seconds_between(F.col("max_updated_at"), F.col("_point")).alias("lag_seconds"),
    )


def new_feed_files_since(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partner files received after their source's checkpoint."""
    files = read_table(spark, base_dir, "feed_files").select("path", "source_name", "received_at")
    points = timestamp_points(cp.collect_points(read_table(spark, base_dir, "resume_points")), _distinct_sources(files))
    return cp.extract_since(files, "received_at", points)


def incremental_order_load(
    records: DataFrame,
    target: DataFrame,
    points_text: dict[str, str],
    sources,
    out_dir: str,
    run_id: str,
    run_at: dt.datetime,
    save_checkpoint: bool = True,
) -> dict[str, str]:
    """Load the order records after each source's checkpoint.

    The destination lives as numbered versions under ``out_dir``: a run
    starts from the latest complete version (``target`` when there is none)
    and writes the next one, so no run overwrites what it reads.  Writes, in
    order: the new destination version, the dead letters (replacing this
    run's partition), then the checkpoint table.  Each write can be repeated
    without duplicates, so a run that stops before the checkpoint is made
    whole by running it again.  Returns the new checkpoint values.
    """
    spark = records.sparkSession
    dest_root = f"{out_dir}/destination"
    existing = versions.complete_versions(spark, dest_root)
    base = spark.read.parquet(versions.version_path(dest_root, existing[-1])) if existing else target
    points = timestamp_points(points_text, sources)
    read = cp.extract_since(records.where(F.col("source_name").isin(*sources)), "updated_at", points)
    checked = check_orders(read)
    merged = merge_latest(base, order_winners(passing(checked)), run_at)
    versions.write_version(merged, dest_root, (existing[-1] + 1) if existing else 1)
    dl.write_run(dl.to_dead_letters(failing(checked), run_id, run_at), f"{out_dir}/dead_letters", run_id)
    newest = {r["source_name"]: r["newest"] for r in cp.max_cursor_per_source(read, "updated_at").collect()}
    new = cp.advance_points(points_text, newest, {s: "timestamp" for s in sources})
    if save_checkpoint:
        spark.createDataFrame(sorted(new.items()), RESUME_POINTS).write.mode("overwrite").parquet(
            f"{out_dir}/resume_points/{run_id}"
        )
    return new


def ingest_orders_incremental(spark: SparkSession, base_dir: str, run_id: str = RUN_ID, run_at: dt.datetime = RUN_AT) -> DataFrame:
    """Resume each order source from its checkpoint, load, and return the new
    checkpoint table as written."""
    out = new_output_dir(spark, "ingest_orders_incremental")
    points = cp.collect_points(read_table(spark, base_dir, "resume_points"))
    incremental_order_load(
        read_table(spark, base_dir, "order_records"), read_table(spark, base_dir, "target_orders"),
        points, ORDER_SOURCES, out, run_id, run_at,
    )
    return spark.read.schema(RESUME_POINTS).parquet(f"{out}/resume_points/{run_id}")


def ingest_restart_after_stop(spark: SparkSession, base_dir: str, run_id: str = RUN_ID, run_at: dt.datetime = RUN_AT) -> DataFrame:
    """An incremental load that stops after its destination and dead-letter
    writes, then runs again from the unchanged checkpoints: row counts of the
    final tables."""
    out = new_output_dir(spark, "ingest_restart_after_stop")
    points = cp.collect_points(read_table(spark, base_dir, "resume_points"))
    records = read_table(spark, base_dir, "order_records")
    target = read_table(spark, base_dir, "target_orders")
    incremental_order_load(records, target, points, ORDER_SOURCES, out, run_id, run_at, save_checkpoint=False)
    # The rerun starts from what the stopped run left: its destination version and letters.
    incremental_order_load(records, target, points, ORDER_SOURCES, out, run_id, run_at)
    counts = [
        ("destination", versions.read_latest(spark, f"{out}/destination")),
        ("dead_letters_new", dl.read_dead_letters(spark, f"{out}/dead_letters")),
        ("resume_points", spark.read.parquet(f"{out}/resume_points/{run_id}")),
    ]
    parts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")) for name, df in counts]
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df
