"""Balanced shards: contiguous runs of a global document order, cut where the
running byte size passes equal targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyload.llm.texts import Apart, read_table

#: Slices of the document order that are summed and sorted on their own.
CELLS = 1 << 14


def assign_shards(
    docs: DataFrame, shards: int, text: str = "text", id_column: str = "doc_id", overhead: int = 8, seed: int = 0
) -> DataFrame:
    """Give every row its shard and its place there.

    Adds ``size`` (UTF-8 bytes of the text plus ``overhead``), ``shard`` (0 to
    ``shards`` - 1) and ``slot`` (0, 1, 2 ... within the shard); columns of
    the same names are replaced.  Documents are ordered by a seeded hash, so
    a shard mixes all sources.  Shard sizes differ by at most about one
    document.

    The order is sliced into CELLS cells by the leading bits of the hash.
    Only the total of each cell meets in one place; running sums inside a
    cell start from the totals before it.

    A null text has the size ``overhead``.  Rows that repeat an id are placed
    one by one.  An empty table gives an empty result.
    """
    bits = CELLS.bit_length() - 1
    apart = Apart(docs)
    rows = apart.rows.withColumns(
        {
            "size": F.coalesce(F.octet_length(apart[text]), F.lit(0)).cast("long") + overhead,
            "spot": F.xxhash64(F.lit(seed), apart[id_column], apart[text]),
        }
    ).withColumn("cell", F.shiftrightunsigned("spot", 64 - bits))

    # one row per cell, CELLS at most
    before = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = (
        rows.groupBy("cell")
        .agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
        .select(
            "cell",
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("first_byte"),
            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_row"),
            F.ceil(F.sum("bytes").over(everything) / shards).alias("target"),
        )
    )

    def placed(part: DataFrame) -> DataFrame:
        inside = Window.partitionBy("cell").orderBy("spot", "size")
        running = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        middle = F.expr("first_byte + running - size + size div 2")
        return (
            part.join(F.broadcast(starts), "cell")
            .withColumns({"running": running, "rank": F.row_number().over(inside) + F.col("first_row") - 1})
            .withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle / F.col("target"))).cast("int"))
        )

    # one row per shard
    firsts = placed(rows.select("cell", "spot", "size")).groupBy("shard").agg(F.min("rank").alias("first_rank"))
    slotted = placed(rows).join(F.broadcast(firsts), "shard")
    return apart.restore(
        slotted, {"size": F.col("size"), "shard": F.col("shard"), "slot": F.col("rank") - F.col("first_rank")}
    )


def shard_documents(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, with its size and the CRC-32 of its text."""
    docs = read_table(spark, folder, "documents")
    text_crc32 = F.crc32(F.coalesce("text", F.lit("")))
    placed = assign_shards(docs.select("doc_id", "text", text_crc32.alias("text_crc32")), shards)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
