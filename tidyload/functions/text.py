"""Checks of raw text fields, all as JVM-side column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end with \z: $ would also match before a final line break.
DIGITS = r"^[0-9]+\z"
# An optional minus, digits, then optionally a point with one or two digits.
MONEY = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# yyyy-MM-dd HH:mm:ss with an optional fraction of one to six digits.
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
SIGNED_INT = r"^-?[0-9]+\z"


def moment(value: dt.datetime) -> Column:
    """A naive time as a timestamp_ntz literal, whatever the session's zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def blank_to_null(c: Column) -> Column:
    """NULL for NULL or empty text."""
    return F.when(c != F.lit(""), c)


def trimmed(c: Column) -> Column:
    """Trim ASCII spaces on both ends (Spark's ``trim`` removes spaces only)."""
    return F.trim(c)


def as_bigint(text: Column) -> Column:
    """Digits-only text as bigint; NULL when not digits or out of range."""
    return F.when(text.rlike(DIGITS), text.try_cast("bigint"))


def as_int(text: Column) -> Column:
    return F.when(text.rlike(DIGITS), text.try_cast("int"))


def as_money(text: Column) -> Column:
    """Money text as decimal(12,2); NULL when it does not have the money shape."""
    return F.when(text.rlike(MONEY), text.try_cast("decimal(12,2)"))


def as_date(text: Column) -> Column:
    """A real calendar date written yyyy-MM-dd, else NULL."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def as_timestamp(text: Column) -> Column:
    """yyyy-MM-dd HH:mm:ss[.ffffff] as timestamp_ntz, else NULL."""
    return F.when(text.rlike(ISO_TIMESTAMP), text.try_cast("timestamp_ntz"))


def timestamp_text(ts: Column) -> Column:
    """yyyy-MM-dd HH:mm:ss, plus a point and the fraction only when it is not
    zero, with trailing zeros removed.  Times have no zone, so no session
    setting shifts them."""
    return ts.cast("timestamp_ntz").cast("string")


def timestamp_micros_text(ts: Column) -> Column:
    """yyyy-MM-dd HH:mm:ss.ffffff, always with six digits."""
    text = timestamp_text(ts)
    return F.when(F.contains(text, F.lit(".")), F.rpad(text, 26, "0")).otherwise(F.concat(text, F.lit(".000000")))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with microsecond precision, as double."""
    micros = F.timestamp_diff("MICROSECOND", earlier, later)
    return micros.cast("double") / F.lit(1_000_000.0)
