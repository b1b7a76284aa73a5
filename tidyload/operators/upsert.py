"""Upsert a batch of latest versions into a destination, and count outcomes.

Both inputs of the merge hold one row per key, so the full outer join has no
hot key even when the raw records do: skew is absorbed earlier by the map-side
combine of :func:`tidyload.operators.latest.latest_per_key`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyload.functions.text import moment
from tidyload.operators.latest import latest_per_key
from tidyload.operators.orders import DESTINATION_COLUMNS, VERSION_ORDER


def _ts(value: dt.datetime | Column | None) -> Column:
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, Column):
        return value
    return moment(value)


def _later(held: Column, other: Column) -> Column:
    """Is the version held later than the other?  None is earlier than any."""
    return held.isNotNull() & (other.isNull() | (held > other))


def order_winners(
    passing_rows: DataFrame, order_by: Sequence[str] = VERSION_ORDER, extra: Sequence[str] = ()
) -> DataFrame:
    """Latest passing version per order_id, with the columns the merge needs
    and any ``extra`` ones."""
    cols = ["order_id", "customer_id", "status", "total", "currency", "order_date",
            "updated_at", "extracted_at", "file_path", "line_no", "source_name", *extra]
    return latest_per_key(passing_rows.select(*cols), ["order_id"], order_by)


def merge_latest(
    target: DataFrame,
    batch: DataFrame,
    run_at: dt.datetime | Column | None,
    key: str = "order_id",
    version: str = "updated_at",
    columns: Sequence[str] = DESTINATION_COLUMNS,
    with_outcome: bool = False,
) -> DataFrame:
    """New destination: ``batch`` rows replace target rows unless the target's
    ``version`` is later; new keys are added; other target rows stay.

    A row without a ``version`` is older than any with one; of two without,
    the batch's row stays.  ``batch`` holds one row per key.  Rows taken from the batch get
    ``loaded_at = run_at``.  Nothing is ever deleted.
    """
    t = target.select(*columns).alias("t")
    b = batch.withColumn("loaded_at", _ts(run_at)).select(*columns).alias("b")
    joined = t.join(b, F.col(f"t.{key}").eqNullSafe(F.col(f"b.{key}")), "full_outer")
    has_b = F.col(f"b.{key}").isNotNull()
    has_t = F.col(f"t.{key}").isNotNull()
    take_b = has_b & (~has_t | ~_later(F.col(f"t.{version}"), F.col(f"b.{version}")))
    out = [F.when(take_b, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in columns]
    if with_outcome:
        out.append(
            F.when(take_b & ~has_t, F.lit("inserted"))
            .when(take_b, F.lit("updated"))
            .when(has_b, F.lit("superseded"))
            .otherwise(F.lit("kept"))
            .alias("outcome")
        )
    return joined.select(*out)


def winner_outcomes(winners: DataFrame, target: DataFrame) -> DataFrame:
    """``inserted``, ``updated`` or ``superseded`` for each winner against the
    target's version of the same key.  A winner without a change time is older
    than any version."""
    t = target.select(F.col("order_id"), F.col("updated_at").alias("_t_updated_at"), F.lit(True).alias("_held"))
    j = winners.join(t, "order_id", "left")
    return j.withColumn(
        "outcome",
        F.when(F.col("_held").isNull(), F.lit("inserted"))
        .when(_later(F.col("_t_updated_at"), F.col("updated_at")), F.lit("superseded"))
        .otherwise(F.lit("updated")),
    )


def load_outcomes(checked: DataFrame, target: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Outcome counts of one load: one row per ``by`` + outcome.

    Every input row gets exactly one outcome: ``inserted`` or ``updated`` for
    the single winning row of a key, ``superseded`` for every other passing
    row, else its error type.  Columns: ``by``, outcome, rows, amount_cents
    (the sum of parseable totals in cents).

    The per-row outcome of passing rows is never materialized: superseded
    counts are passing counts minus written counts, summed over a signed
    union, so no row is joined back to its key's winner and no join is
    needed.  The records are aggregated twice: once per row class, once per
    key for the winners.
    """
    from tidyload.operators.orders import raw_total_cents

    by = list(by)
    passing_class = "_passing"
    rows = checked.withColumn("_cents", raw_total_cents(F.col("_raw.total")))
    per_class = rows.groupBy(*by, F.coalesce(F.col("error_type"), F.lit(passing_class)).alias("outcome")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("_cents").alias("amount_cents")
    )
    failed = per_class.where(F.col("outcome") != F.lit(passing_class))
    ok = rows.where(F.col("error_type").isNull())
    cols = ["order_id", "updated_at", "extracted_at", "file_path", "line_no", "total", *by]
    winners = latest_per_key(ok.select(*dict.fromkeys(cols)), ["order_id"], VERSION_ORDER)
    judged = winner_outcomes(winners.withColumn("_cents", (F.col("total") * 100).cast("bigint")), target)
    written = (
        judged.where(F.col("outcome") != F.lit("superseded"))
        .groupBy(*by, "outcome")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("_cents").alias("amount_cents"))
    )
    signed = per_class.where(F.col("outcome") == F.lit(passing_class)).select(*by, "rows", "amount_cents").unionByName(
        written.select(*by, (-F.col("rows")).alias("rows"), (-F.col("amount_cents")).alias("amount_cents"))
    )
    superseded = (
        signed.groupBy(*by)
        .agg(F.sum("rows").alias("rows"), F.sum("amount_cents").alias("amount_cents"))
        .where(F.col("rows") > 0)
        .select(*by, F.lit("superseded").alias("outcome"), F.col("rows").cast("bigint"),
                F.col("amount_cents").cast("bigint"))
    )
    return failed.unionByName(written).unionByName(superseded)


# Version key of a loaded row, kept in the state of an incremental load so a
# later batch replaces it only with a greater version.  Rows that came from
# the destination before the first batch carry NULLs here.
STATE_VERSION_COLUMNS = ("_v_extracted_at", "_v_file_path", "_v_line_no")


def as_state(destination: DataFrame, extra: Mapping[str, str] | None = None) -> DataFrame:
    """A destination table as the state of an incremental load.  ``extra``
    names further columns, with their types, that loaded rows will carry."""
    return destination.select(
        *DESTINATION_COLUMNS,
        F.lit(None).cast("timestamp_ntz").alias("_v_extracted_at"),
        F.lit(None).cast("string").alias("_v_file_path"),
        F.lit(None).cast("int").alias("_v_line_no"),
        *[F.lit(None).cast(t).alias(c) for c, t in (extra or {}).items()],
    )


def merge_versioned(
    state: DataFrame, winners: DataFrame, run_at: dt.datetime | Column | None, extra: Sequence[str] = ()
) -> DataFrame:
    """One incremental upsert step on a state table.

    ``winners`` holds one row per order_id with the destination columns and
    extracted_at, file_path, line_no.  A row loaded by an earlier step is
    replaced only by a greater (updated_at, extracted_at, file_path, line_no);
    a row that predates the first step is replaced unless its updated_at is
    later.  Both rules are one maximum over (updated_at, loaded, extracted_at,
    file_path, line_no), where ``loaded`` ranks loaded rows above older rows
    of equal updated_at, so the step is a union and an aggregate that
    combines on the map side, with no join.  Applying the same batch twice
    changes nothing, and any split of the records into steps ends in the same
    table as one load of them all.  ``extra`` columns travel with their row.
    """
    cols = [*DESTINATION_COLUMNS, *STATE_VERSION_COLUMNS, *extra]
    return latest_state(state.select(*cols).unionByName(loaded_rows(winners, run_at, extra)))


def loaded_rows(winners: DataFrame, run_at: dt.datetime | Column | None, extra: Sequence[str] = ()) -> DataFrame:
    """``winners`` as rows of the state of an incremental load."""
    return winners.select(
        *[c for c in DESTINATION_COLUMNS if c != "loaded_at"],
        _ts(run_at).alias("loaded_at"),
        F.col("extracted_at").alias("_v_extracted_at"),
        F.col("file_path").alias("_v_file_path"),
        F.col("line_no").alias("_v_line_no"),
        *extra,
    ).select(*DESTINATION_COLUMNS, *STATE_VERSION_COLUMNS, *extra)


def state_rank(prefix: str = "") -> Column:
    """What :func:`merge_versioned` compares two state rows of an order by."""
    updated_at, extracted_at, file_path, line_no = (F.col(prefix + c) for c in ("updated_at", *STATE_VERSION_COLUMNS))
    return F.struct(updated_at, file_path.isNotNull(), extracted_at, file_path, line_no)


def latest_state(rows: DataFrame) -> DataFrame:
    """The latest of the state ``rows`` of every order, as ranked by :func:`merge_versioned`."""
    values = [c for c in rows.columns if c != "order_id"]
    out = rows.groupBy("order_id").agg(F.max_by(F.struct(*[F.col(c) for c in values]), state_rank()).alias("_w"))
    return out.select("order_id", *[F.col(f"_w.{c}").alias(c) for c in values])
