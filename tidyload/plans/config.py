"""Configuration jobs: resolve source names and check source settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.functions.text import SIGNED_INT, as_timestamp
from tidyload.sources.extract import unknown_source_message
from tidyload.sources.tables import read_table

FORMATS = ("csv", "jsonl", "records")
CURSOR_TYPES = ("timestamp", "bigint")


def extract_source_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every source name in the raw inputs resolved against the configured
    extractors: its format, or the error listing the known names."""
    sources = read_table(spark, base_dir, "feed_sources")
    known = [r[0] for r in sources.select("source_name").collect()]
    names = (
        read_table(spark, base_dir, "feed_files").select("source_name")
        .unionByName(read_table(spark, base_dir, "order_records").select("source_name"))
        .where(F.col("source_name").isNotNull())
        .distinct()
    )
    j = names.join(sources.select("source_name", "format", "enabled", F.lit(True).alias("_k")), "source_name", "left")
    is_known = F.coalesce(F.col("_k"), F.lit(False))
    return j.select(
        "source_name",
        is_known.alias("known"),
        "format",
        "enabled",
        F.when(~is_known, unknown_source_message(F.col("source_name"), known)).alias("message"),
    )


def validate_source_config(spark: SparkSession, base_dir: str) -> DataFrame:
    """Problems of each source's settings and stored checkpoint."""
    fs = read_table(spark, base_dir, "feed_sources").withColumn("_conf", F.lit(True))
    rp = read_table(spark, base_dir, "resume_points").select("source_name", F.col("value").alias("_point"))
    j = fs.join(rp, "source_name", "full_outer")
    conf = F.coalesce(F.col("_conf"), F.lit(False))
    point = F.col("_point")
    bad_point = point.isNotNull() & conf & (
        ((F.col("cursor_type") == "timestamp") & as_timestamp(point).isNull())
        | ((F.col("cursor_type") == "bigint") & ~point.rlike(SIGNED_INT))
    )
    checks = {
        "bad_max_attempts": conf & F.col("max_attempts").isNotNull() & (F.col("max_attempts") <= 0),
        "bad_base_delay": conf & F.col("base_delay_s").isNotNull() & (F.col("base_delay_s") <= 0),
        "bad_format": conf & ~F.coalesce(F.col("format").isin(*FORMATS), F.lit(False)),
        "bad_cursor_type": conf & ~F.coalesce(F.col("cursor_type").isin(*CURSOR_TYPES), F.lit(False)),
        "no_key_fields": conf & (F.coalesce(F.size("key_fields"), F.lit(0)) <= 0),
        "no_encodings": conf & (F.coalesce(F.size("encodings"), F.lit(0)) <= 0),
        "unknown_source": ~conf & point.isNotNull(),
        "bad_resume_point": bad_point,
    }
    problems = F.filter(
        F.array(*[F.when(c, F.lit(n)) for n, c in sorted(checks.items())]), lambda x: x.isNotNull()
    )
    return j.select("source_name", problems.alias("problems")).select(
        "source_name", "problems", (F.size("problems") == 0).alias("valid")
    )
