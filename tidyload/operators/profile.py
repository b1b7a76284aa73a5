"""Profiling helpers: whole-row identity and field unpivoting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def groupable(df: DataFrame) -> list[Column]:
    """Every column in a form Spark can group on: a map becomes its entries
    sorted by key, so two maps compare equal exactly when they are equal."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.MapType):
            c = F.array_sort(F.map_entries(c))
        out.append(c.alias(f.name))
    return out


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a whole row, equal exactly for rows equal in every column.

    Every column is written as text (timestamps keep their microseconds),
    maps as their entries sorted by key, NULLs as JSON null, and the JSON
    encoding escapes every separator, so different rows give different
    text.  Grouping by the digest sends 32 bytes per row through a shuffle
    instead of the whole row.
    """
    parts = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.MapType):
            c = F.to_json(F.array_sort(F.map_entries(c)))
        elif not isinstance(f.dataType, T.StringType):
            c = c.cast("string")
        parts.append(c.alias(f.name))
    return F.sha2(F.to_json(F.struct(*parts), {"ignoreNullFields": "false"}), 256)


def unpivot_fields(df: DataFrame, fields: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per input row and field: ``keep`` columns, field, value."""
    entries = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields])
    return df.select(*keep, F.inline(entries))
