"""Resume points: read only what follows a source's checkpoint, and advance it.

A checkpoint is one text value per source.  It is read as the type of the
source's cursor (a timestamp compares as time, a number as a number, never as
text) and becomes a literal in the scan filter, so Spark pushes it into the
Parquet reader and skips row groups that lie wholly before it.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyload.functions.text import moment


_TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?$")
_INT = re.compile(r"^-?\d+$")


def parse_timestamp_point(value: str) -> dt.datetime:
    """yyyy-MM-dd HH:mm:ss with an optional fraction of up to six digits."""
    m = _TS.fullmatch(value or "")
    if not m:
        raise ValueError(f"checkpoint value {value!r} is not a timestamp yyyy-MM-dd HH:mm:ss[.ffffff]")
    y, mo, d, h, mi, s, frac = m.groups()
    micros = int((frac or "").ljust(6, "0")) if frac else 0
    return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros)


def parse_bigint_point(value: str) -> int:
    if not _INT.fullmatch(value or ""):
        raise ValueError(f"checkpoint value {value!r} is not a whole number")
    return int(value)


def parse_point(value: str, cursor_type: str):
    if cursor_type == "timestamp":
        return parse_timestamp_point(value)
    if cursor_type == "bigint":
        return parse_bigint_point(value)
    raise ValueError(f"unknown cursor type {cursor_type!r}")


def point_text(value) -> str:
    """Text of a new checkpoint value."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
        if value.microsecond:
            text += ("." + f"{value.microsecond:06d}").rstrip("0")
        return text
    return str(value)


def collect_points(points: DataFrame) -> dict[str, str]:
    """The checkpoint table as a dict; it is configuration, one row per source."""
    rows = points.select("source_name", "value").collect()
    return {r["source_name"]: r["value"] for r in rows}


def _literal(value) -> Column:
    if isinstance(value, dt.datetime):
        return moment(value)
    return F.lit(value)


def since_filter(
    points: Mapping[str, object],
    cursor: str,
    source_col: str | None = "source_name",
    inclusive: bool = False,
) -> Column:
    """Rows after each source's point; every row of a source without one.

    ``points`` maps source names to parsed values.  ``inclusive`` uses ``>=``,
    safe for non-unique cursors because the upsert is idempotent.
    """
    if not points:
        return F.lit(True)
    c = F.col(cursor)
    if source_col is None:
        (value,) = points.values()
        return (c >= _literal(value)) if inclusive else (c > _literal(value))
    cond = None
    for name, value in sorted(points.items()):
        after = (c >= _literal(value)) if inclusive else (c > _literal(value))
        term = (F.col(source_col) == F.lit(name)) & after
        cond = term if cond is None else cond | term
    return cond | F.col(source_col).isNull() | ~F.col(source_col).isin(*sorted(points))


def extract_since(
    df: DataFrame,
    cursor: str,
    points: Mapping[str, object],
    source_col: str | None = "source_name",
    inclusive: bool = False,
) -> DataFrame:
    return df.where(since_filter(points, cursor, source_col, inclusive))


def advance_points(
    old: Mapping[str, str],
    read_max: Mapping[str, object],
    cursor_types: Mapping[str, str],
) -> dict[str, str]:
    """New checkpoint text per source.

    A source that read rows moves to the greatest cursor read, never back
    past its old point; a source that read nothing keeps its old text.
    """
    out = dict(old)
    for name, newest in read_max.items():
        if newest is None:
            continue
        previous = old.get(name)
        if previous is not None:
            prev_value = parse_point(previous, cursor_types.get(name, "timestamp"))
            if not newest > prev_value:
                continue
        out[name] = point_text(newest)
    return out


def max_cursor_per_source(df: DataFrame, cursor: str, source_col: str = "source_name") -> DataFrame:
    return df.groupBy(source_col).agg(F.max(cursor).alias("newest"))
