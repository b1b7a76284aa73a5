"""Declared schemas of the ingestion tables and a reader for a folder of them.

Tables are read with their declared schema so that a drifted file fails the
read instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _TS = T.StringType(), T.IntegerType(), T.LongType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


ORDER_RECORDS = _schema(
    ("source_name", _S), ("file_path", _S), ("line_no", _I), ("batch_no", _I),
    ("order_id", _S), ("customer_id", _S), ("status", _S), ("total", _S), ("currency", _S),
    ("order_date", _S), ("updated_at", _TS), ("extracted_at", _TS),
    ("attrs", T.MapType(_S, _S)),
)
ORDER_LINE_RECORDS = _schema(
    ("file_path", _S), ("row_no", _I), ("batch_no", _I), ("order_id", _S), ("item_no", _S),
    ("sku", _S), ("quantity", _S), ("unit_price", _S), ("amount", _S), ("extracted_at", _TS),
)
FEED_FILES = _schema(("path", _S), ("source_name", _S), ("received_at", _TS), ("content", T.BinaryType()))
TARGET_ORDERS = _schema(
    ("order_id", _L), ("customer_id", _L), ("status", _S), ("total", T.DecimalType(12, 2)),
    ("currency", _S), ("order_date", T.DateType()), ("updated_at", _TS), ("loaded_at", _TS),
    ("source_name", _S),
)
DEAD_LETTERS = _schema(
    ("dead_letter_id", _S), ("run_id", _S), ("source_name", _S), ("stage", _S), ("error_type", _S),
    ("error_message", _S), ("payload", _S), ("idempotency_key", _S), ("attempts", _I),
    ("failed_at", _TS),
)
FEED_SOURCES = _schema(
    ("source_name", _S), ("format", _S), ("location", _S), ("cursor_column", _S), ("cursor_type", _S),
    ("key_fields", T.ArrayType(_S)), ("encodings", T.ArrayType(_S)), ("enabled", T.BooleanType()),
    ("max_attempts", _I), ("base_delay_s", T.DoubleType()),
)
RESUME_POINTS = _schema(("source_name", _S), ("value", _S))

SCHEMAS = {
    "order_records": ORDER_RECORDS,
    "order_line_records": ORDER_LINE_RECORDS,
    "feed_files": FEED_FILES,
    "target_orders": TARGET_ORDERS,
    "dead_letters": DEAD_LETTERS,
    "feed_sources": FEED_SOURCES,
    "resume_points": RESUME_POINTS,
}


# Configuration tables: one row per source, read whole and never spread.
CONFIG_TABLES = ("feed_sources", "resume_points")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, spread_small: bool = False) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema.

    ``spread_small`` spreads a table that arrives in fewer splits than the
    cluster has cores (see :func:`tidyload.session.spread`), at the price of a
    shuffle; it suits small tables that feed expensive steps.
    """
    from tidyload.session import spread

    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(base_dir, name))
    return spread(df) if spread_small and name not in CONFIG_TABLES else df
