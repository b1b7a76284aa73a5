"""Validate raw text fields against a declared schema.

A bad value never raises: every field is checked with a ``try_`` expression
and the failures become one message that names each bad field in schema
order.  Typed values are NULL where their field failed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyload.functions import text as tx

REQUIRED = "required field is null"

# Kind of a declared field: how its trimmed text converts, and the reason
# given when a present value does not.
_KINDS = {
    "bigint": (tx.as_bigint, "not a bigint"),
    "int": (tx.as_int, "not an int"),
    "money": (tx.as_money, "not a decimal(12,2)"),
    "date": (tx.as_date, "not a date"),
    "timestamp": (tx.as_timestamp, "not a timestamp"),
    "positive_whole": (
        lambda t: F.when(t.rlike(r"^[0-9]+(\.0+)?\z"), F.regexp_extract(t, r"^([0-9]+)", 1).try_cast("bigint")),
        "not a positive whole number",
    ),
    "text": (None, None),
}


@dataclass(frozen=True)
class Field:
    """One declared field: its column, kind and whether it must be present."""

    name: str
    kind: str = "text"
    required: bool = True

    def __post_init__(self):
        if self.kind not in _KINDS:
            raise ValueError(f"unknown field kind {self.kind!r}")


def _present(field: Field) -> Column:
    return tx.blank_to_null(tx.trimmed(F.col(field.name)))


def _typed(field: Field, present: Column) -> Column | None:
    convert, _ = _KINDS[field.kind]
    if convert is None:
        return None
    typed = convert(present)
    if field.kind == "positive_whole":
        typed = F.when(typed > 0, typed)
    return typed


def _failure(field: Field, present: Column, typed: Column | None) -> Column:
    _, reason = _KINDS[field.kind]
    failure = F.when(present.isNull(), F.lit(REQUIRED) if field.required else F.lit(None))
    if typed is not None:
        failure = failure.when(typed.isNull(), F.lit(reason))
    return failure


def _staged(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Trimmed and typed values of each field as their own columns, so each
    trim, pattern test and cast runs once per row however often it is used."""
    present = df.withColumns({f"_p_{f.name}": _present(f) for f in fields})
    return present.withColumns(
        {f"_v_{f.name}": _typed(f, F.col(f"_p_{f.name}")) for f in fields if _KINDS[f.kind][0] is not None}
    )


def _staged_failure(field: Field) -> Column:
    typed = F.col(f"_v_{field.name}") if _KINDS[field.kind][0] is not None else None
    return _failure(field, F.col(f"_p_{field.name}"), typed)


def validate(df: DataFrame, fields: Sequence[Field], message: str = "error_message") -> DataFrame:
    """Replace each checked field by its typed value and add ``message``.

    ``message`` is NULL for a valid row, else ``field: reason`` items joined by
    ``'; '`` in field order.  Text fields keep their raw value.  Columns not
    declared are left alone.
    """
    staged = _staged(df, fields)
    items = [F.concat(F.lit(f.name + ": "), _staged_failure(f)) for f in fields]
    joined = F.concat_ws("; ", *items)
    typed = {f.name: F.col(f"_v_{f.name}") for f in fields if _KINDS[f.kind][0] is not None}
    helpers = [f"_p_{f.name}" for f in fields] + [f"_v_{f.name}" for f in fields if _KINDS[f.kind][0] is not None]
    out = staged.withColumn(message, F.when(joined != F.lit(""), joined)).withColumns(typed)
    return out.drop(*helpers)


def failures_long(df: DataFrame, fields: Sequence[Field], keep: Sequence[str]) -> DataFrame:
    """One row per failing field of each input row: ``keep`` columns, field, reason."""
    staged = _staged(df, fields)
    entries = [F.struct(F.lit(f.name).alias("field"), _staged_failure(f).alias("reason")) for f in fields]
    exploded = staged.select(*keep, F.explode(F.array(*entries)).alias("_f"))
    return exploded.where(F.col("_f.reason").isNotNull()).select(*keep, "_f.field", "_f.reason")


def check_rules(df: DataFrame, rules: Mapping[str, Column], out: str = "failed_rules") -> DataFrame:
    """Add ``out``: the sorted names of broken rules; a NULL result is broken."""
    names = sorted(rules)
    broken = [F.when(~F.coalesce(rules[n], F.lit(False)), F.lit(n)) for n in names]
    return df.withColumn(out, F.filter(F.array(*broken), lambda x: x.isNotNull()))
