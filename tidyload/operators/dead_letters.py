"""Dead letters: build, store, classify and replay failed records.

A dead letter keeps the record as delivered (``payload``, JSON with nulls
kept), the stage and error type that failed it, and an attempt counter.
``dead_letter_id`` hashes the source name and payload, so every attempt of
one letter, in any run, has the same id.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.functions.failures import (
    DEFAULT_BASE_DELAY_S,
    DEFAULT_MAX_ATTEMPTS,
    failure_class,
    is_transient,
)
from tidyload.functions.jsonrec import json_payload
from tidyload.functions.text import moment, timestamp_micros_text
from tidyload.operators import versions
from tidyload.operators.orders import ORDER_RAW_FIELDS
from tidyload.sources.feeds import FEED_FIELDS, csv_fields
from tidyload.sources.tables import DEAD_LETTERS

# Times in JSON stores keep their microseconds.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Folders of a run's successive writes.
WRITE = "write="

DEAD_LETTER_COLUMNS = tuple(f.name for f in DEAD_LETTERS.fields)


def payload_json(raw: Column, fields: Sequence[str] = ORDER_RAW_FIELDS) -> Column:
    """The raw record as a JSON object; NULL fields are written as null and
    timestamps as yyyy-MM-dd HH:mm:ss.ffffff."""
    members = []
    for name in fields:
        c = raw[name]
        if name == "updated_at":
            c = timestamp_micros_text(c)
        members.append(c.alias(name))
    return F.to_json(F.struct(*members), {"ignoreNullFields": "false"})


def dead_letter_id(source_name: Column, payload: Column) -> Column:
    """32 hex characters, equal exactly for equal source name and payload."""
    return F.substring(F.sha2(F.to_json(F.array(source_name, payload)), 256), 1, 32)


def to_dead_letters(
    failed: DataFrame,
    run_id: str,
    failed_at: dt.datetime,
    payload: Column | None = None,
    key: Column | None = None,
) -> DataFrame:
    """Dead-letter rows for checked rows that failed (stage, error_type and
    error_message set; ``_raw`` holding the delivered fields)."""
    payload = payload if payload is not None else payload_json(F.col("_raw"))
    rows = failed.withColumn("payload", payload)
    return rows.select(
        dead_letter_id(F.col("source_name"), F.col("payload")).alias("dead_letter_id"),
        F.lit(run_id).alias("run_id"),
        F.col("source_name"),
        F.col("stage"),
        F.col("error_type"),
        F.col("error_message"),
        F.col("payload"),
        (key if key is not None else F.lit(None).cast("string")).alias("idempotency_key"),
        F.lit(1).alias("attempts"),
        moment(failed_at).alias("failed_at"),
    )


def write_run(letters: DataFrame, path: str, run_id: str) -> None:
    """Store the letters of one run, partitioned by run and source.

    A repeated run replaces its letters as a whole, so it adds no copies and
    leaves no letter of a source that has stopped failing.  Each time is
    written to a folder of its own, and readers move to it once it is
    complete: a repeated run that dies half-way leaves the earlier letters.
    """
    folder = f"{path}/run_id={quote(run_id, safe='')}"
    earlier = versions.complete_versions(letters.sparkSession, folder, WRITE)
    (
        # a folder for each source only, so Spark may choose as many tasks as the letters need
        letters.select(*DEAD_LETTER_COLUMNS).dropDuplicates()
        .drop("run_id")
        .write.mode("overwrite")
        .partitionBy("source_name")
        .option("timestampNTZFormat", TIME_FORMAT)
        .json(versions.version_path(folder, earlier[-1] + 1 if earlier else 1, WRITE))
    )


def write_store(letters: DataFrame, path: str) -> None:
    """Write a whole store, all runs included, into a new folder.

    Letters lie in order of source and run, so a reader of one run skips most
    files.  The number of files follows the amount of letters, however many
    runs they come from; the store is complete once ``_SUCCESS`` exists.
    """
    distinct = letters.select(*DEAD_LETTER_COLUMNS).dropDuplicates()
    distinct.repartitionByRange("source_name", "run_id", "dead_letter_id").sortWithinPartitions("source_name", "run_id").write.parquet(path)


def read_dead_letters(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """The letters of a store: by default one that ``write_run`` wrote, of
    which the last complete write of every run counts; with ``parquet`` one
    that ``write_store`` wrote."""
    reader = spark.read.schema(DEAD_LETTERS).format(fmt).option("timestampNTZFormat", TIME_FORMAT)
    if fmt == "json":
        folders = versions.latest_of_each(spark, path, f"run_id=*/{WRITE}*")
        if not folders:
            return spark.createDataFrame([], DEAD_LETTERS)
        letters = reader.option("basePath", path).load(folders)
    else:
        letters = reader.load(path)
    return letters.select(*DEAD_LETTER_COLUMNS)


def classify(dead: DataFrame) -> DataFrame:
    return dead.withColumn("failure_class", failure_class(F.col("error_type")))


def latest_attempt(dead: DataFrame) -> DataFrame:
    """One row per letter: its row with the most attempts, the number of
    distinct attempts stored and its first failure time."""
    values = [c for c in DEAD_LETTER_COLUMNS if c != "dead_letter_id"]
    rank = F.struct(F.col("attempts"), F.xxhash64(*[F.col(c) for c in values]))
    # attempts meet by letter before they are compared: tasks that read files only
    # pass rows on, however many of them one file brings
    out = dead.repartition("dead_letter_id").groupBy("dead_letter_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), rank).alias("_w"),
        F.count_distinct("attempts").alias("attempt_rows"),
        F.min("failed_at").alias("first_failed_at"),
    )
    return out.select("dead_letter_id", *[F.col(f"_w.{c}").alias(c) for c in values], "attempt_rows", "first_failed_at")


def retry_settings(sources: DataFrame) -> DataFrame:
    """Per source: max_attempts and base_delay_s, defaults replacing values
    that are NULL or not positive."""
    return sources.select(
        "source_name",
        F.when(F.col("max_attempts") > 0, F.col("max_attempts"))
        .otherwise(F.lit(DEFAULT_MAX_ATTEMPTS))
        .alias("max_attempts"),
        F.when(F.col("base_delay_s") > 0, F.col("base_delay_s"))
        .otherwise(F.lit(DEFAULT_BASE_DELAY_S))
        .alias("base_delay_s"),
    )


def replay_status(latest: DataFrame, sources: DataFrame, as_of: dt.datetime | Column) -> DataFrame:
    """Add failure_class, next_due_at and status (due, waiting, exhausted,
    permanent or unclassified) to one row per letter.

    A transient letter waits ``base_delay_s * 2^(attempts - 1)`` seconds after
    its last failure, and is exhausted at ``attempts >= max_attempts``.
    """
    # The settings table has one row per configured source; Spark's own
    # size check (autoBroadcastJoinThreshold) decides whether to broadcast it.
    j = latest.join(retry_settings(sources), "source_name", "left")
    max_attempts = F.coalesce(F.col("max_attempts"), F.lit(DEFAULT_MAX_ATTEMPTS))
    base_delay = F.coalesce(F.col("base_delay_s"), F.lit(DEFAULT_BASE_DELAY_S))
    delay = (base_delay * F.pow(F.lit(2.0), F.col("attempts") - 1)).cast("decimal(18,6)")
    due_at = F.col("failed_at") + F.make_dt_interval(secs=delay)
    klass = failure_class(F.col("error_type"))
    exhausted = F.col("attempts") >= max_attempts
    as_of_col = as_of if isinstance(as_of, Column) else moment(as_of)
    return (
        j.withColumn("failure_class", klass)
        .withColumn(
            "next_due_at",
            F.when((klass == F.lit("transient")) & ~exhausted, due_at),
        )
        .withColumn(
            "status",
            F.when(klass == F.lit("permanent"), F.lit("permanent"))
            .when(klass == F.lit("unclassified"), F.lit("unclassified"))
            .when(exhausted, F.lit("exhausted"))
            .when(F.col("next_due_at") <= as_of_col, F.lit("due"))
            .otherwise(F.lit("waiting")),
        )
        .drop("max_attempts", "base_delay_s")
    )


def line_payload(path: str = "path", line_no: str = "line_no", fmt: str = "format", line: str = "line") -> Column:
    """The payload of a letter for a line of a file: where it stood, the
    format that says how to parse it, and the line as delivered."""
    return F.to_json(F.struct(F.col(path).alias("path"), F.col(line_no).alias("line_no"), F.col(fmt).alias("format"), F.col(line).alias("line")), {"ignoreNullFields": "false"})


def with_payload_fields(df: DataFrame, fields: Sequence[str] = ORDER_RAW_FIELDS, more_fields: bool = False) -> DataFrame:
    """Add is_object, ``_members`` (all members as text) and ``p_<field>`` for
    each field: the member's text, NULL when null or missing.

    A payload is either the record itself or, from :func:`line_payload`, a
    line of a csv or jsonl file, which is parsed by its format; ``is_object``
    then says whether the line is a record.  ``more_fields`` accepts csv lines
    with fields beyond the declared ones.
    """
    obj = df.withColumn("_obj", json_payload(F.col("payload")))
    outer = F.col("_obj.members")
    is_line = F.coalesce(F.map_contains_key(outer, "format") & F.map_contains_key(outer, "line"), F.lit(False))
    corrupt, cells = csv_fields(F.when(is_line & (outer["format"] == "csv"), outer["line"]), more=more_fields)
    record = F.when(~corrupt, F.map_from_arrays(F.array(*map(F.lit, FEED_FIELDS)), F.array(*cells)))
    found = obj.withColumn("_found", F.when(is_line, F.coalesce(F.col("_obj.line_members"), record)).otherwise(outer))
    return found.select(
        *df.columns,
        F.when(is_line, F.col("_found").isNotNull()).otherwise(F.col("_obj.is_object")).alias("is_object"),
        F.col("_found").alias("_members"),
        *[F.col("_found")[f].alias(f"p_{f}") for f in fields],
    )
