"""Keep the latest version of each key.

The winner per key is chosen with an aggregate (``max_by`` over an ordering
struct), not a window: an aggregate combines on the map side, so a key that
holds a third of all rows is reduced in every task before the shuffle instead
of being sorted inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyload.session import new_output_dir


def _hashable(df: DataFrame, cols: Sequence[str]) -> list[Column]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [F.col(c) for c in cols if not isinstance(types[c], T.MapType)]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_by``.

    Rows equal in ``order_by`` are broken by a hash of the whole row, so the
    winner never depends on partitioning.  ``count_as`` adds the number of
    rows of the key, copies included.
    """
    values = [c for c in df.columns if c not in keys]
    types = {f.name: f.dataType for f in df.schema.fields}
    rank = [*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)], F.xxhash64(*_hashable(df, values)).alias("_h")]
    if any(isinstance(types[c], T.MapType) for c in values):
        # Maps cannot be compared, so they ride along as the max_by value.
        aggs = [F.max_by(F.struct(*[F.col(c) for c in values]), F.struct(*rank)).alias("_w")]
    else:
        # One comparable struct, rank first: the same winner, and a little
        # cheaper to aggregate than max_by.
        aggs = [F.max(F.struct(*rank, *[F.col(c) for c in values])).alias("_w")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, *[F.col(f"_w.{c}").alias(c) for c in values]]
    if count_as:
        cols.append(count_as)
    return out.select(*cols)


def losing_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_id: Sequence[str],
    winner_cols: Sequence[str] = (),
    prefix: str = "win_",
) -> DataFrame:
    """Every row except the single winner of its key.

    ``row_id`` names columns that tell physical rows apart (for a table read
    from files: the file and the row index), so one copy of the winner wins
    and its other copies lose.  ``winner_cols`` of the winner are attached
    with ``prefix``.
    """
    rank = F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in row_id])
    win = df.groupBy(*keys).agg(
        F.max(rank).alias("_win_rank"),
        F.max_by(F.struct(*[F.col(c) for c in winner_cols]), rank).alias("_win") if winner_cols else F.lit(None).cast("string").alias("_win"),
    )
    # The winners are written first.  Both sides of the join are then plain
    # shuffles, so Spark can split the versions of a key that has very many.
    path = new_output_dir(df.sparkSession, "winners")
    win.write.parquet(path)
    win = df.sparkSession.read.schema(win.schema).parquet(path)
    joined = df.join(win, list(keys), "inner").where(rank != F.col("_win_rank"))
    extra = [F.col(f"_win.{c}").alias(prefix + c) for c in winner_cols]
    return joined.select(*[F.col(c) for c in df.columns], *extra)
