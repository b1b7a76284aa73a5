"""Partner-file jobs: decode, split, parse, quarantine and load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.functions.text import as_money, as_timestamp
from tidyload.operators import dead_letters as dl
from tidyload.operators.latest import latest_per_key
from tidyload.operators.orders import DESTINATION_COLUMNS, check_orders
from tidyload.operators.upsert import merge_latest, order_winners
from tidyload.plans import RUN_AT, RUN_ID
from tidyload.session import new_output_dir
from tidyload.sources import feeds
from tidyload.sources.tables import read_table


def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_files", spread_small=True)


def _sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_sources")


def _decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.decode_files(_files(spark, base_dir), _sources(spark, base_dir))


def _decoded_once(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """The decoded files, written so that every later step reads their text
    instead of decoding them again."""
    return decoded_once(_decoded(spark, base_dir), out_dir)


ROWS_AT_ONCE = "spark.sql.execution.arrow.maxRecordsPerBatch"
FILES_AT_ONCE = 100


def decoded_once(decoded: DataFrame, out_dir: str) -> DataFrame:
    """``decoded`` as written to ``out_dir``, raw bytes kept only where no text was read.

    Python helpers get FILES_AT_ONCE whole files at a time, not as many as of short rows.
    """
    kept = decoded.withColumn("content", F.when(F.col("text").isNull(), F.col("content")))
    conf = decoded.sparkSession.conf
    before = conf.get(ROWS_AT_ONCE)
    conf.set(ROWS_AT_ONCE, str(min(int(before), FILES_AT_ONCE) if int(before) > 0 else FILES_AT_ONCE))
    try:
        kept.write.mode("overwrite").parquet(f"{out_dir}/decoded")
    finally:
        conf.set(ROWS_AT_ONCE, before)
    return decoded.sparkSession.read.schema(kept.schema).parquet(f"{out_dir}/decoded")


def decode_feed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every partner file decoded with its source's fallback encodings."""
    return _decoded(spark, base_dir).select("path", "source_name", "encoding", "bom", "text", "error_type")


def split_feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every decodable partner file as numbered lines."""
    return feeds.split_lines(_decoded(spark, base_dir))


def _lines_of_format(spark: SparkSession, base_dir: str, fmt: str, utf8_only: bool) -> DataFrame:
    files = _files(spark, base_dir).join(
        _sources(spark, base_dir).where(F.col("format") == F.lit(fmt)).select("source_name", "encodings", "format", "enabled"),
        "source_name",
    )
    if utf8_only:
        decoded = feeds.decode_utf8(files)
    else:
        decoded = feeds.decode_files(files.drop("encodings", "format", "enabled"), _sources(spark, base_dir))
    return feeds.split_lines(decoded, keep=("path", "source_name", "received_at"))


def parse_csv_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """CSV partner lines split into their eight text fields, wrong field
    counts flagged instead of dropped."""
    lines = _lines_of_format(spark, base_dir, "csv", utf8_only=False)
    recs = lines.where((F.col("line_no") != F.lit(1)) & (F.col("line") != F.lit("")))
    corrupt, fields = feeds.csv_fields(F.col("line"))
    return recs.select("path", "line_no", *fields, corrupt)


def parse_jsonl_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON-lines partner records as text fields, missing apart from null."""
    lines = _lines_of_format(spark, base_dir, "jsonl", utf8_only=True).where(F.col("line") != F.lit(""))
    p = feeds.parsed_json(lines)
    c = feeds.json_columns(F.col("_obj"))
    return p.select(
        "path", "line_no", c["is_object"].alias("is_object"), *[c[n].alias(n) for n in feeds.FEED_FIELDS],
        c["customer_id_present"].alias("customer_id_present"), c["line_count"].alias("line_count"),
        c["extra_keys"].alias("extra_keys"),
    )


def reconcile_nested_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """For JSON records with a nested lines array: does the total equal the
    sum of the line amounts?"""
    lines = _lines_of_format(spark, base_dir, "jsonl", utf8_only=True)
    p = feeds.parsed_json(lines.where(F.col("line") != F.lit("")))
    c = feeds.json_columns(F.col("_obj"))
    nested = p.select("path", "line_no", c["order_id"].alias("order_id"), c["total"].alias("_total"),
                      c["_items"].alias("_items")).where(F.col("_items").isNotNull())
    amounts = F.transform("_items", lambda m: m["amount"])
    readable = as_money(F.col("_total")).isNotNull() & F.forall(amounts, lambda a: as_money(a).isNotNull())
    total = F.when(readable, as_money(F.col("_total")))
    lines_total = F.when(
        readable,
        F.aggregate(amounts, F.lit(0).cast("decimal(22,2)"), lambda acc, a: (acc + as_money(a)).cast("decimal(22,2)")),
    )
    status = F.when(~readable, F.lit("unparsable")).when(total == lines_total, F.lit("match")).otherwise(F.lit("mismatch"))
    return nested.select("path", "line_no", "order_id", total.alias("total"), lines_total.alias("lines_total"),
                         status.alias("status"))


def _enabled(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("configured") & F.col("enabled"))


def malformed_feed_lines(spark: SparkSession, base_dir: str, run_id: str = RUN_ID, run_at: dt.datetime = RUN_AT) -> DataFrame:
    """Partner files and lines that cannot be parsed at all, quarantined as
    dead letters at stage extract and returned with a reason."""
    path = new_output_dir(spark, "malformed_feed_lines")
    decoded = _enabled(_decoded_once(spark, base_dir, path))
    bad_files = decoded.where(F.col("text").isNull()).select(
        "path", "source_name", F.lit(None).cast("int").alias("line_no"), F.lit("decoding").alias("reason"),
        F.lit(None).cast("string").alias("raw"),
    )
    recs = feeds.feed_records(decoded)
    bad_lines = recs.where(F.col("shape_error").isNotNull()).select(
        "path", "source_name", "line_no", F.col("shape_error").alias("reason"), F.col("line").alias("raw")
    )
    out = bad_files.unionByName(bad_lines)
    letters = out.select(
        "source_name", F.lit("extract").alias("stage"),
        F.when(F.col("reason") == "decoding", F.lit("DecodingError")).otherwise(F.lit("ValidationError")).alias("error_type"),
        F.concat(F.lit("unparsable input: "), F.col("reason")).alias("error_message"),
        F.to_json(F.struct("path", "line_no", "raw"), {"ignoreNullFields": "false"}).alias("_payload"),
    )
    dl.write_run(dl.to_dead_letters(letters, run_id, run_at, payload=F.col("_payload")), f"{path}/dead_letters", run_id)
    return out


def duplicate_feed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files delivered again with byte-identical content under another path.

    Files group by the SHA-256 digest and length of their content, so the
    contents themselves never cross the shuffle.
    """
    files = _files(spark, base_dir).select(
        "path", "source_name", "received_at", F.sha2("content", 256).alias("_digest"), F.length("content").alias("_len")
    )
    groups = files.groupBy("_digest", "_len").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by("path", F.struct("received_at", "path")).alias("first_path"),
    ).where(F.col("copies") >= 2)
    # written first, so that a content delivered very often is a skewed join that Spark can split
    path = new_output_dir(spark, "duplicate_feed_files")
    groups.write.parquet(path)
    groups = spark.read.schema(groups.schema).parquet(path)
    return files.join(groups, ["_digest", "_len"]).select("path", "source_name", "received_at", "first_path", "copies")


def encoding_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files and bytes per source by detected encoding."""
    d = _decoded(spark, base_dir)
    return d.groupBy("source_name", F.coalesce("encoding", F.lit("failed")).alias("encoding"), "bom").agg(
        F.count(F.lit(1)).alias("files"), F.sum(F.length("content")).cast("bigint").alias("bytes")
    )


def feed_outcomes(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One outcome per file-level failure and per record line.

    Unconfigured sources give one UnknownExtractorError per file, disabled
    ones nothing, undecodable files one DecodingError; record lines get
    ValidationError, TransformError or accepted, with the checked fields.
    """
    unknown = decoded.where(~F.col("configured")).select(
        "path", "source_name", "received_at", F.lit(None).cast("int").alias("line_no"),
        F.lit("UnknownExtractorError").alias("outcome"), F.lit(None).cast("string").alias("line"),
    )
    live = _enabled(decoded)
    undecodable = live.where(F.col("text").isNull()).select(
        "path", "source_name", "received_at", F.lit(None).cast("int").alias("line_no"),
        F.lit("DecodingError").alias("outcome"), F.lit(None).cast("string").alias("line"),
    )
    recs = feeds.feed_records(live)
    checked = check_orders(recs)
    outcome = (
        F.when(F.col("shape_error").isNotNull(), F.lit("ValidationError"))
        .when(F.col("error_type").isNotNull(), F.col("error_type"))
        .otherwise(F.lit("accepted"))
    )
    lines = checked.withColumn("outcome", outcome)
    return lines, unknown.unionByName(undecodable)


def ingest_feed_files(spark: SparkSession, base_dir: str, run_id: str = RUN_ID, run_at: dt.datetime = RUN_AT) -> DataFrame:
    """Full batch run over partner files: one outcome per record line, with
    accepted records upserted and every failure dead-lettered."""
    out_dir = new_output_dir(spark, "ingest_feed_files")
    lines, file_failures = feed_outcomes(_decoded_once(spark, base_dir, out_dir))
    # Parsing runs in Python; write its result once so the letters, the load
    # and the report all read it instead of redoing it.
    lines.write.mode("overwrite").parquet(f"{out_dir}/checked_lines")
    file_failures.write.mode("overwrite").parquet(f"{out_dir}/file_failures")
    lines = spark.read.parquet(f"{out_dir}/checked_lines")
    file_failures = spark.read.parquet(f"{out_dir}/file_failures")
    load_feed_lines(lines, file_failures, read_table(spark, base_dir, "target_orders"), out_dir, run_id, run_at)
    per_line = lines.select(
        "path", "line_no", F.when(F.col("shape_error").isNull(), F.col("order_id")).alias("order_id"), "outcome"
    )
    files_part = file_failures.select("path", "line_no", F.lit(None).cast("bigint").alias("order_id"), "outcome")
    return per_line.unionByName(files_part)


def load_feed_lines(lines: DataFrame, file_failures: DataFrame, target: DataFrame, out_dir: str, run_id: str, run_at: dt.datetime) -> None:
    """Dead letters for every failure (keeping the raw line), then accepted
    records upserted into the destination, the latest updated_at winning.  A
    record without a readable change time counts as older than any other, so
    it is loaded only if the order has no other version."""
    failed = lines.where(F.col("outcome") != "accepted").select(
        "source_name", F.when(F.col("shape_error").isNotNull(), F.lit("extract")).otherwise(F.col("stage")).alias("stage"),
        F.col("outcome").alias("error_type"),
        F.coalesce(F.col("error_message"), F.concat(F.lit("unparsable line: "), F.col("shape_error"))).alias("error_message"),
        dl.line_payload().alias("_payload"),
    )
    whole = file_failures.select(
        "source_name", F.lit("extract").alias("stage"), F.col("outcome").alias("error_type"),
        F.col("outcome").alias("error_message"),
        F.to_json(F.struct("path", "line_no", "line"), {"ignoreNullFields": "false"}).alias("_payload"),
    )
    letters = dl.to_dead_letters(failed.unionByName(whole), run_id, run_at, payload=F.col("_payload"))
    dl.write_run(letters, f"{out_dir}/dead_letters", run_id)
    winners = order_winners(accepted_versions(lines))
    merge_latest(target, winners, run_at).write.mode("overwrite").parquet(f"{out_dir}/destination")


def accepted_versions(lines: DataFrame) -> DataFrame:
    """Accepted record lines as order versions, comparable with other order
    records: the file's arrival counts as the extraction time."""
    return lines.where(F.col("outcome") == "accepted").select(
        "order_id", "customer_id", "status", "total", "currency", "order_date",
        as_timestamp(F.trim("updated_at")).alias("updated_at"), F.col("received_at").alias("extracted_at"),
        F.col("path").alias("file_path"), "line_no", "source_name",
    )


# Where a destination row came from and the daily load that wrote it.
ROW_LINEAGE = {"path": "string", "line_no": "int", "load_day": "date"}


def load_with_lineage(target: DataFrame, lines: DataFrame, run_at: dt.datetime) -> DataFrame:
    """The destination after loading accepted partner lines, each row with the
    file and line it came from and its load day; NULL for rows that stay.

    Days load in order and a later version always wins, so all days are merged
    at once: the row that stands is the one that loading day by day leaves.
    """
    winners = order_winners(accepted_versions(lines)).withColumns(
        {"path": F.col("file_path"), "load_day": F.to_date("extracted_at")}
    )
    before = target.select("*", *[F.lit(None).cast(t).alias(c) for c, t in ROW_LINEAGE.items()])
    return merge_latest(before, winners, run_at, columns=(*DESTINATION_COLUMNS, *ROW_LINEAGE))


def feed_file_lineage(spark: SparkSession, base_dir: str, run_at: dt.datetime = RUN_AT) -> DataFrame:
    """The file, line and daily load behind every destination row that came
    from a partner file, written together with the rows themselves."""
    out = new_output_dir(spark, "feed_file_lineage")
    lines, _ = feed_outcomes(_decoded_once(spark, base_dir, out))
    load_with_lineage(read_table(spark, base_dir, "target_orders"), lines, run_at).write.parquet(f"{out}/destination")
    loaded = spark.read.parquet(f"{out}/destination").where(F.col("path").isNotNull())
    return loaded.select("order_id", "source_name", *ROW_LINEAGE)


def latest_partner_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest accepted version of every partner order, with its file."""
    lines, _ = feed_outcomes(_decoded_once(spark, base_dir, new_output_dir(spark, "latest_partner_orders")))
    accepted = lines.where(F.col("outcome") == "accepted").select(
        "order_id", "customer_id", "status", "total", "currency", "order_date",
        as_timestamp(F.trim("updated_at")).alias("updated_at"), "received_at", "path", "line_no",
    ).where(F.col("updated_at").isNotNull())
    latest = latest_per_key(accepted, ["order_id"], ["updated_at", "received_at", "path", "line_no"])
    return latest.select("order_id", "customer_id", "status", "total", "currency", "order_date", "updated_at", "path")
