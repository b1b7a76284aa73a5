"""Dead-letter jobs: store, classify, inspect and replay failed records."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.functions.failures import BREAKER_COOLDOWN_S, BREAKER_THRESHOLD, failure_class
from tidyload.functions.keys import digits_key
from tidyload.functions.text import as_bigint, as_timestamp, moment
from tidyload.operators import dead_letters as dl
from tidyload.operators import versions
from tidyload.operators.latest import latest_per_key
from tidyload.operators.profile import row_digest
from tidyload.operators.sessions import gap_runs
from tidyload.operators.orders import KNOWN_STATUSES, ORDER_RAW_FIELDS, check_orders, failing
from tidyload.operators.upsert import merge_latest, winner_outcomes
from tidyload.plans import AS_OF, REPLAY_RUN_AT, RUN_AT, RUN_ID
from tidyload.session import new_output_dir
from tidyload.sources.tables import read_table

# Member names of a stored order payload.
PAYLOAD_SCHEMA = ", ".join(f"{f} string" for f in ORDER_RAW_FIELDS)


def dead_letters(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "dead_letters")


def _latest_with_status(spark: SparkSession, base_dir: str, as_of: dt.datetime) -> DataFrame:
    latest = dl.latest_attempt(dead_letters(spark, base_dir))
    return dl.replay_status(latest, read_table(spark, base_dir, "feed_sources"), as_of)


def write_dead_letters(spark: SparkSession, base_dir: str, run_id: str = RUN_ID, run_at: dt.datetime = RUN_AT) -> DataFrame:
    """Store one load's letters twice and read the store back: the rewrite
    replaces the run's partition, so the store holds each letter once."""
    letters = dl.to_dead_letters(failing(check_orders(read_table(spark, base_dir, "order_records"))), run_id, run_at)
    path = new_output_dir(spark, "write_dead_letters")
    dl.write_run(letters, path, run_id)
    dl.write_run(letters, path, run_id)
    back = dl.read_dead_letters(spark, path)
    fields = F.from_json("payload", PAYLOAD_SCHEMA)
    return back.select(
        "source_name",
        *[fields[f].alias(f) for f in ORDER_RAW_FIELDS if f != "updated_at"],
        as_timestamp(fields["updated_at"]).alias("updated_at"),
        "stage", "error_type", "run_id", "attempts", "failed_at",
    )


def classify_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored failure labelled by its error type alone."""
    return dl.classify(dead_letters(spark, base_dir)).select(
        "dead_letter_id", "attempts", "error_type", "failure_class"
    )


def replay_status(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Due, waiting, exhausted, permanent or unclassified for every letter."""
    return _latest_with_status(spark, base_dir, as_of).select(
        "dead_letter_id", "source_name", "error_type", "failure_class", "attempts", "failed_at",
        "next_due_at", "status",
    )


def latest_dead_letter_attempt(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each letter's latest attempt, with its attempt count and first failure."""
    return dl.latest_attempt(dead_letters(spark, base_dir)).select(*dl.DEAD_LETTER_COLUMNS, "attempt_rows", "first_failed_at")


def _payload_columns(df: DataFrame, fields=ORDER_RAW_FIELDS) -> DataFrame:
    return dl.with_payload_fields(df, fields)


def parse_dead_letter_payload(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw record fields of each letter's latest payload."""
    latest = dl.latest_attempt(dead_letters(spark, base_dir)).select("dead_letter_id", "payload")
    p = _payload_columns(latest)
    obj = F.col("is_object")
    declared = F.array(*[F.lit(f) for f in ORDER_RAW_FIELDS])
    return p.select(
        "dead_letter_id",
        F.coalesce(obj, F.lit(False)).alias("is_object"),
        *[F.when(obj, F.col(f"p_{f}")).alias(f) for f in ("order_id", "customer_id")],
        F.when(obj, F.map_contains_key("_members", "customer_id")).alias("customer_id_present"),
        *[F.when(obj, F.col(f"p_{f}")).alias(f) for f in ("status", "total", "currency", "order_date", "updated_at")],
        F.when(obj, F.array_sort(F.array_except(F.map_keys("_members"), declared))).alias("extra_keys"),
    )


def _due_payloads(spark: SparkSession, base_dir: str, as_of: dt.datetime) -> DataFrame:
    due = _latest_with_status(spark, base_dir, as_of).where(F.col("status") == "due")
    return _payload_columns(due)


def build_replay_batch(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Due transient letters whose payload is an object, as raw order records."""
    p = _due_payloads(spark, base_dir, as_of).where(F.col("is_object"))
    return p.select(
        "dead_letter_id", "source_name", "attempts", *[F.col(f"p_{f}").alias(f) for f in ORDER_RAW_FIELDS]
    )


def _judge_payloads(p: DataFrame, statuses: Sequence[str] = KNOWN_STATUSES) -> DataFrame:
    """Run due payloads through the order checks: ``passed`` and the error
    type a failing payload is stored again with."""
    letter_cols = [c for c in p.columns if c not in (*ORDER_RAW_FIELDS, "error_type", "error_message", "stage")]
    records = p.select(
        *letter_cols, *[F.col(f"p_{f}").alias(f) for f in ORDER_RAW_FIELDS if f != "updated_at"],
        as_timestamp(F.col("p_updated_at")).alias("updated_at"),
    )
    checked = check_orders(records, statuses)
    ok = F.coalesce(F.col("is_object"), F.lit(False)) & F.col("error_type").isNull()
    return checked.withColumn("passed", ok).withColumn(
        "new_error_type",
        F.when(ok, F.lit(None))
        .when(F.coalesce(F.col("is_object"), F.lit(False)) & (F.col("error_type") == "TransformError"), F.lit("TransformError"))
        .otherwise(F.lit("ValidationError")),
    )


def next_dead_letter_table(
    spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF, run_at: dt.datetime = REPLAY_RUN_AT
) -> DataFrame:
    """The store after one replay: loaded letters removed, re-failed letters
    with one more attempt, all others unchanged."""
    status = _latest_with_status(spark, base_dir, as_of)
    due = _judge_payloads(_payload_columns(status.where(F.col("status") == "due")))
    refailed = due.where(~F.col("passed")).select(
        "dead_letter_id", (F.col("attempts") + 1).alias("attempts"), F.col("new_error_type").alias("error_type"),
        moment(run_at).alias("failed_at"),
    )
    others = status.where(F.col("status") != "due").select("dead_letter_id", "attempts", "error_type", "failed_at")
    return others.unionByName(refailed)


def _distinct_rows(dead: DataFrame, keep: list[str]) -> DataFrame:
    """Distinct rows of the store, carrying only ``keep`` columns: rows are
    told apart by a digest of the whole row, so the wide payload and message
    columns never cross the shuffle."""
    return dead.select(*keep, row_digest(dead).alias("_row")).dropDuplicates(["_row"]).drop("_row")


def dead_letter_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, letters and highest attempt per source, stage, type and class."""
    keep = ["source_name", "stage", "error_type", "dead_letter_id", "attempts"]
    d = dl.classify(_distinct_rows(dead_letters(spark, base_dir), keep))
    return d.groupBy("source_name", "stage", "error_type", "failure_class").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("dead_letter_id").alias("letters"),
        F.max("attempts").alias("max_attempts"),
    )


def run_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: failures stored, letters, classes, retries and time range."""
    keep = ["run_id", "error_type", "dead_letter_id", "attempts", "failed_at"]
    d = dl.classify(_distinct_rows(dead_letters(spark, base_dir), keep))
    klass = F.col("failure_class")
    return d.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("dead_letter_id").alias("letters"),
        *[F.count(F.when(klass == k, F.lit(1))).alias(k) for k in ("transient", "permanent", "unclassified")],
        F.count(F.when(F.col("attempts") > 1, F.lit(1))).alias("retries"),
        F.min("failed_at").alias("first_failed_at"),
        F.max("failed_at").alias("last_failed_at"),
    )


def dead_letter_key_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Do stored load-failure keys equal the key a replay computes?"""
    latest = dl.latest_attempt(dead_letters(spark, base_dir)).where(F.col("idempotency_key").isNotNull())
    p = _payload_columns(latest.select("dead_letter_id", "idempotency_key", "payload"))
    oid = as_bigint(F.trim(F.col("p_order_id")))
    expected = F.when(F.col("is_object") & oid.isNotNull(), digits_key(oid.cast("string")))
    return p.select(
        "dead_letter_id",
        F.col("idempotency_key").alias("stored_key"),
        expected.alias("expected_key"),
        F.coalesce(F.col("idempotency_key") == expected, F.lit(False)).alias("matches"),
    )


def failure_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of transient failures per source, each within the breaker
    cooldown of the previous one, long enough to trip the breaker.

    Runs are found with :func:`tidyload.operators.sessions.gap_runs`, which
    spreads a busy source over many tasks in time order.
    """
    # Copies share their error type, so filtering first drops no distinct row.
    transient = dead_letters(spark, base_dir).where(dl.is_transient(F.col("error_type")))
    t = _distinct_rows(transient, ["source_name", "failed_at", "dead_letter_id"])
    runs = gap_runs(t, "source_name", "failed_at", BREAKER_COOLDOWN_S * 1_000_000)
    bursts = runs.groupBy("source_name", "_run_id").agg(
        F.min("failed_at").alias("burst_start"),
        F.max("failed_at").alias("burst_end"),
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("dead_letter_id").alias("letters"),
    )
    return bursts.where(F.col("failures") >= BREAKER_THRESHOLD).select(
        "source_name", "burst_start", "burst_end", "failures", "letters"
    )


def resolve_dead_letters_against_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Letters whose order the destination already holds at the same or a
    newer version."""
    latest = dl.latest_attempt(dead_letters(spark, base_dir)).select("dead_letter_id", "payload")
    p = _payload_columns(latest).select(
        "dead_letter_id",
        F.when(F.col("is_object"), as_bigint(F.trim(F.col("p_order_id")))).alias("order_id"),
        F.when(F.col("is_object"), as_timestamp(F.col("p_updated_at"))).alias("payload_updated_at"),
    ).where(F.col("order_id").isNotNull() & F.col("payload_updated_at").isNotNull())
    t = read_table(spark, base_dir, "target_orders").select("order_id", F.col("updated_at").alias("target_updated_at"))
    j = p.join(t, "order_id", "left")
    return j.select(
        "dead_letter_id", "order_id", "payload_updated_at", "target_updated_at",
        F.coalesce(F.col("target_updated_at") >= F.col("payload_updated_at"), F.lit(False)).alias("resolved"),
    )


def dead_letter_backlog_age(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Letters per source, class and age bucket, with the oldest first failure."""
    latest = dl.latest_attempt(dead_letters(spark, base_dir))
    age = moment(as_of) - F.col("first_failed_at")
    bucket = (
        F.when(age < F.expr("INTERVAL 1 HOUR"), F.lit("under_1h"))
        .when(age < F.expr("INTERVAL 1 DAY"), F.lit("under_1d"))
        .when(age < F.expr("INTERVAL 7 DAYS"), F.lit("under_7d"))
        .otherwise(F.lit("older"))
    )
    return (
        latest.select("source_name", failure_class(F.col("error_type")).alias("failure_class"),
                      bucket.alias("bucket"), "first_failed_at")
        .groupBy("source_name", "failure_class", "bucket")
        .agg(F.count(F.lit(1)).alias("letters"), F.min("first_failed_at").alias("oldest_failed_at"))
    )


def compact_dead_letters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite the store without rows stored twice and read it back."""
    root = new_output_dir(spark, "compact_dead_letters")
    compact_store(dead_letters(spark, base_dir), root)
    return current_store(spark, root)


def compact_store(store: DataFrame, root: str) -> None:
    """Write ``store`` without repeated rows as the next version under
    ``root``.  Readers of the current version move to it once it is complete."""
    existing = versions.complete_versions(store.sparkSession, root)
    dl.write_store(store, versions.version_path(root, existing[-1] + 1 if existing else 1))


def current_store(spark: SparkSession, root: str) -> DataFrame:
    """The latest complete version of a store kept under ``root``."""
    newest = versions.complete_versions(spark, root)[-1]
    return dl.read_dead_letters(spark, versions.version_path(root, newest), fmt="parquet")


def _replay_rounds(status: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Hour-rounds in which each due-able letter first becomes due."""
    wait_s = F.timestamp_diff("MICROSECOND", moment(as_of), F.col("next_due_at")) / 1e6
    return status.withColumn(
        "_first_round",
        F.when(F.col("next_due_at").isNotNull(), F.greatest(F.lit(0), F.ceil(wait_s / 3600.0)).cast("int")),
    )


def replay_until_settled(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Replay rounds hour after hour until a round changes nothing.

    A replayed letter either loads or becomes permanent, so it changes only
    once: a letter settles in the first round at which its backoff has run
    out.  Rounds stop at the first round number no letter falls in.
    """
    status = _replay_rounds(_latest_with_status(spark, base_dir, as_of), as_of)
    # The first round number that no letter falls in; only that number reaches the driver.
    rounds = status.select(F.col("_first_round").alias("round")).dropna().distinct()
    following = rounds.select((F.col("round") + 1).alias("round")).unionByName(spark.range(1).select(F.lit(0).alias("round")))
    last = following.join(rounds, "round", "left_anti").agg(F.min("round")).first()[0]
    judged = _judge_payloads(_payload_columns(status.where(F.col("_first_round") < F.lit(last))))
    replayed = judged.select(
        "dead_letter_id",
        F.when(F.col("passed"), F.lit("loaded")).otherwise(F.lit("permanent")).alias("status"),
        F.col("_first_round").alias("round"),
    )
    rest = status.where(F.col("_first_round").isNull() | (F.col("_first_round") >= F.lit(last))).select(
        "dead_letter_id",
        F.when(F.col("status").isin("due", "waiting"), F.lit("waiting")).otherwise(F.col("status")).alias("status"),
        F.lit(None).cast("int").alias("round"),
    )
    return replayed.unionByName(rest)


def _replay_winners(loaded: DataFrame) -> DataFrame:
    """The latest version of each order among loaded letters."""
    return latest_per_key(
        loaded.select("order_id", "customer_id", "status", "total", "currency", "order_date", "updated_at",
                      "source_name", "failed_at", "dead_letter_id"),
        ["order_id"], ["updated_at", "failed_at", "dead_letter_id"],
    )


def replay(
    store: DataFrame,
    status: DataFrame,
    target: DataFrame,
    out_dir: str,
    run_id: str,
    run_at: dt.datetime,
    statuses: Sequence[str] = KNOWN_STATUSES,
) -> DataFrame:
    """Retry due letters and report every letter's fate.

    Loaded payloads are upserted into the destination, and the idempotency
    key of each loaded order is written to ``loaded_keys``; it is the key the
    first attempt would have written, so a replay cannot add a duplicate.
    The next store drops every row of a loaded letter, keeps every other row
    (attempt history included) and adds one row per re-failed letter with
    one more attempt.  ``status`` holds one row per letter (its latest
    attempt) with its replay status; ``store`` is the store it came from.
    Orders may have any of ``statuses``.
    """
    # how many attempts are stored plays no part in a replay, and counting them costs a sort
    due = _judge_payloads(_payload_columns(status.drop("attempt_rows").where(F.col("status") == "due")), statuses)
    # Payload parsing runs in Python; write the judged letters once so the
    # load, the next store and the report read them instead of redoing it.
    due.write.mode("overwrite").parquet(f"{out_dir}/judged")
    due = status.sparkSession.read.parquet(f"{out_dir}/judged")
    loaded = due.where(F.col("passed"))
    keyed = loaded.withColumn("idempotency_key", digits_key(F.col("order_id").cast("string")))
    keyed.select("dead_letter_id", "order_id", "idempotency_key").write.mode("overwrite").parquet(
        f"{out_dir}/loaded_keys"
    )
    merge_latest(target, _replay_winners(loaded), run_at).write.mode("overwrite").parquet(f"{out_dir}/destination")
    refailed = due.where(~F.col("passed")).select(
        "dead_letter_id", F.lit(run_id).alias("run_id"), "source_name", F.coalesce("stage", F.lit("validate")).alias("stage"),
        F.col("new_error_type").alias("error_type"),
        F.coalesce(F.col("error_message"), F.lit("payload is not a JSON object")).alias("error_message"),
        "payload", F.lit(None).cast("string").alias("idempotency_key"),
        (F.col("attempts") + 1).alias("attempts"), moment(run_at).alias("failed_at"),
    )
    kept = store.select(*dl.DEAD_LETTER_COLUMNS).join(loaded.select("dead_letter_id"), "dead_letter_id", "left_anti")
    dl.write_store(kept.unionByName(refailed), f"{out_dir}/dead_letters")
    fates = due.select(
        "dead_letter_id", "source_name",
        F.when(F.col("passed"), F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"), "attempts",
    )
    rest = status.where(F.col("status") != "due").select("dead_letter_id", "source_name", "status", "attempts")
    return fates.unionByName(rest)


def replay_dead_letters(
    spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF, run_at: dt.datetime = REPLAY_RUN_AT,
    run_id: str = "replay-20250401T0100",
) -> DataFrame:
    """Retry due transient letters and report each letter's fate."""
    out = new_output_dir(spark, "replay_dead_letters")
    status = _latest_with_status(spark, base_dir, as_of)
    fates = replay(dead_letters(spark, base_dir), status, read_table(spark, base_dir, "target_orders"), out, run_id, run_at)
    fates.write.mode("overwrite").parquet(f"{out}/fates")
    return spark.read.parquet(f"{out}/fates")


def replay_load_report(
    spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF, run_at: dt.datetime = REPLAY_RUN_AT,
    run_id: str = "replay-20250401T0100",
) -> DataFrame:
    """Replay due letters and report per source how many were due, loaded and
    rejected again, and how many destination rows they changed."""
    out = new_output_dir(spark, "replay_load_report")
    status = _latest_with_status(spark, base_dir, as_of)
    target = read_table(spark, base_dir, "target_orders")
    replay(dead_letters(spark, base_dir), status, target, out, run_id, run_at)
    due = spark.read.parquet(f"{out}/judged")
    counts = due.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("due"), F.count_if("passed").alias("loaded"), F.count_if(~F.col("passed")).alias("rejected")
    )
    written = winner_outcomes(_replay_winners(due.where(F.col("passed"))), target).where("outcome != 'superseded'")
    changed = written.groupBy("source_name").agg(F.count(F.lit(1)).alias("rows_changed"))
    return counts.join(changed, "source_name", "left").fillna(0, ["rows_changed"])


def reprocess_permanent_letters(
    spark: SparkSession, base_dir: str, accepted_statuses: Sequence[str] = (*KNOWN_STATUSES, "ON_HOLD"),
    run_at: dt.datetime = REPLAY_RUN_AT, run_id: str = "reprocess-20250401T0100",
) -> DataFrame:
    """Run every permanent letter again after the rules were changed to accept
    ``accepted_statuses``, and say what became of each.

    Orders that pass now are loaded and their letters leave the store; the
    others stay with one more attempt and their new error.  Letters that are
    not permanent are left alone.
    """
    out = new_output_dir(spark, "reprocess_permanent_letters")
    latest = dl.classify(dl.latest_attempt(dead_letters(spark, base_dir)))
    status = latest.withColumn("old_error_type", F.col("error_type")).withColumn(
        "status", F.when(F.col("failure_class") == "permanent", F.lit("due")).otherwise(F.col("failure_class"))
    )
    replay(dead_letters(spark, base_dir), status, read_table(spark, base_dir, "target_orders"), out, run_id, run_at, accepted_statuses)
    return spark.read.parquet(f"{out}/judged").select(
        "dead_letter_id", "source_name", "old_error_type", F.coalesce("new_error_type", F.lit("loaded")).alias("outcome")
    )


def replay_due_forecast(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Replay capacity planning: per source and hour, how many transient
    letters still backing off at ``as_of`` become due in that hour."""
    waiting = _latest_with_status(spark, base_dir, as_of).where(F.col("status") == "waiting")
    return (
        waiting.groupBy("source_name", F.date_trunc("hour", F.col("next_due_at")).alias("due_hour"))
        .agg(F.count(F.lit(1)).alias("letters"), F.max("attempts").alias("max_attempts"))
        .select("source_name", F.col("due_hour").cast("timestamp_ntz").alias("due_hour"), "letters", "max_attempts")
    )
