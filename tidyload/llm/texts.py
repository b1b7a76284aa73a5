"""Helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.session import new_output_dir

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Texts handed to Python at a time, so that a batch of very long ones stays small.
SLICE = 64


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def utf8(column: pa.Array) -> Iterator[bytes | None]:
    """The values of a string column as UTF-8 bytes, a few at a time."""
    raw = column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary())
    for start in range(0, len(raw), SLICE):
        yield from raw.slice(start, SLICE).to_pylist()


def text_function(function: Callable[[bytes | None], tuple], returns: str) -> Callable[[Column], Column]:
    """A column function from a text's UTF-8 bytes to a struct of ``returns``.

    Texts travel to Python in Arrow batches and only the struct comes back.
    The function counts as nondeterministic so that Spark runs it once a row
    instead of copying it into filters.
    """
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import _parse_datatype_string

    schema = to_arrow_type(_parse_datatype_string(returns))

    def run(texts: pa.Array) -> pa.Array:
        rows = [function(t) for t in utf8(texts)]
        columns = list(zip(*rows, strict=True)) or [[] for _ in schema]
        return pa.StructArray.from_arrays(
            [pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)], fields=list(schema)
        )

    return F.arrow_udf(run, returnType=returns).asNondeterministic()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the cluster's shared folder and read it back.

    The written table cuts the lineage, survives lost executors and gives
    Spark its true size to plan joins with.
    """
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Apart:
    """A table whose columns stand apart from any that an operator adds.

    ``rows`` has the columns of ``docs`` under plain numbered names, so that
    work columns never clash with them; ``docs`` names are looked up with
    ``[]`` and come back with ``restore``.
    """

    def __init__(self, docs: DataFrame):
        self.names = docs.columns
        self.rows = docs.toDF(*[f"in{i}" for i in range(len(self.names))])

    def __getitem__(self, name: str) -> Column:
        return F.col(f"in{[n.lower() for n in self.names].index(name.lower())}")

    def restore(self, rows: DataFrame, added: dict[str, Column] | None = None) -> DataFrame:
        """The original columns, and ``added`` in place of those of the same name."""
        added = added or {}
        taken = {name.lower() for name in added}
        kept = {f"in{i}": name for i, name in enumerate(self.names) if name.lower() not in taken}
        # renamed last, so that no expression mistakes an original column for a work column
        return rows.select(*kept, *added.values()).toDF(*kept.values(), *added)
