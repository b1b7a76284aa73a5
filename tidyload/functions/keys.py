"""Idempotency keys.

A key is the SHA-256 digest, as 64 lowercase hex characters, of the UTF-8
bytes of the identity fields rendered as Python's ``str()`` would render them
and joined by one vertical bar with no escaping.  Field names never enter the
key, so only the identity fields decide it, in the caller's order.  The digest
is stable across processes, which is what lets a replay in another job find
the row the first attempt wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyload.functions.text import timestamp_micros_text

KEY_SEPARATOR = "|"


@F.arrow_udf(returnType=T.StringType())
def _python_text(values: pa.Array) -> pa.Array:
    return pa.array([None if v is None else str(v) for v in values.to_pylist()], pa.string())


def render_key_part(c: Column, dtype: T.DataType) -> Column:
    """Text of one identity field as Python's ``str()`` writes it.

    Doubles and decimals of more than six places are written by Python itself,
    in Arrow batches; all other types stay in the JVM.  Floats, binaries,
    arrays, maps, structs and zoned timestamps must be cast by the caller first.
    """
    if isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("True")).when(~c, F.lit("False"))
    elif isinstance(dtype, (T.StringType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DateType)):
        text = c.cast("string")
    elif isinstance(dtype, T.DoubleType) or (isinstance(dtype, T.DecimalType) and dtype.scale > 6):
        text = _python_text(c)
    elif isinstance(dtype, T.DecimalType):
        text = c.cast("string")
    elif isinstance(dtype, T.TimestampNTZType):
        text = F.regexp_replace(timestamp_micros_text(c), r"\.000000\z", "")
    else:
        raise TypeError(f"key fields of type {dtype.simpleString()} must be cast to a plain type first")
    return F.coalesce(text, F.lit("None"))


def key_text(df: DataFrame, key_fields: Sequence[str]) -> Column:
    """The joined key text for ``key_fields`` of ``df``."""
    if not key_fields:
        raise ValueError("an idempotency key needs at least one identity field")
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for name in key_fields:
        if name not in types:
            raise KeyError(
                f"no column {name!r} to build the key from; the key needs {', '.join(key_fields)} "
                f"and the table has {', '.join(types)}"
            )
        parts.append(render_key_part(F.col(name), types[name]))
    return F.concat_ws(KEY_SEPARATOR, *parts)


def key_column(df: DataFrame, key_fields: Sequence[str]) -> Column:
    """SHA-256 hex digest of :func:`key_text`."""
    return F.sha2(key_text(df, key_fields), 256)


def with_idempotency_key(df: DataFrame, key_fields: Sequence[str], name: str = "idempotency_key") -> DataFrame:
    return df.withColumn(name, key_column(df, key_fields))


def digits_key(*digit_texts: Column) -> Column:
    """Key of identity fields that are already canonical decimal text."""
    return F.sha2(F.concat_ws(KEY_SEPARATOR, *digit_texts), 256)
