"""Text files too large for one task, read in parallel with exact line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyload.session import stored

SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"


def numbered_lines(spark: SparkSession, path: str, out_dir: str, split_bytes: int | None = None) -> DataFrame:
    """Every line of the uncompressed text files at ``path``: ``file_path``,
    ``line_no`` from 1 within its file, and ``line``.

    Lines end at LF alone.  Spark cuts a file into blocks and hands each line
    to the block it begins in.  Lines are counted within their block first; a
    line's number is its place there plus the lines of all blocks before it.
    Only one count per block meets in one place.

    ``split_bytes`` sets the size of a block instead of the session's setting.
    """
    before = spark.conf.get(SPLIT_BYTES)
    if split_bytes:
        spark.conf.set(SPLIT_BYTES, str(split_bytes))
    try:
        # written, so that counting and numbering see the same blocks
        lines = stored(
            spark.read.option("lineSep", "\n").text(path).select(
                F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("_block"),
                F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line"),
            ),
            f"{out_dir}/lines",
        )
    finally:
        spark.conf.set(SPLIT_BYTES, before)
    blocks = lines.groupBy("file_path", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(
        blocks.select("file_path", "_block", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset")),
        f"{out_dir}/blocks",
    )
    return lines.join(starts, ["file_path", "_block"]).select("file_path", (F.col("_row") + F.col("_offset")).alias("line_no"), "line")
