"""Pick a reader by a source's configured name.

A source name resolves through the extractor configuration table to a
format: ``records`` sources are tables of already-extracted rows, ``csv``
and ``jsonl`` sources are partner files parsed line by line.  An unknown name
is an error that lists the known names in sorted order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidyload.sources import feeds
from tidyload.sources.tables import read_table


class UnknownExtractorError(LookupError):
    """A source name that no configured extractor carries."""


def known_names_text(known: Sequence[str]) -> str:
    names = sorted(n for n in known if n is not None)
    return ", ".join(names) if names else "(none registered)"


def unknown_source_message(name: Column, known: Sequence[str]) -> Column:
    """The unknown-name message for a column of source names."""
    return F.concat(
        F.lit("No extractor registered as '"), name, F.lit(f"'. Available: {known_names_text(known)}.")
    )


def source_config(sources: DataFrame, source_name: str) -> Row:
    """The configuration of one source; an unknown name is an error."""
    rows = sources.where(F.col("source_name") == F.lit(source_name)).limit(2).collect()
    if not rows:
        known = [r[0] for r in sources.select("source_name").collect()]
        raise UnknownExtractorError(
            f"No extractor registered as '{source_name}'. Available: {known_names_text(known)}."
        )
    return rows[0]


def extract(spark: SparkSession, base_dir: str, source_name: str, sources: DataFrame | None = None) -> DataFrame:
    """Raw records of one configured source.

    ``records`` sources read their location table filtered to the source;
    ``csv`` and ``jsonl`` sources decode and parse their partner files into
    record lines with text fields.
    """
    sources = sources if sources is not None else read_table(spark, base_dir, "feed_sources")
    conf = source_config(sources, source_name)
    table = read_table(spark, base_dir, conf["location"])
    if "source_name" in table.columns:
        table = table.where(F.col("source_name") == F.lit(source_name))
    if conf["format"] == "records":
        return table
    if conf["format"] in ("csv", "jsonl"):
        return feeds.feed_records(feeds.decode_files(table, sources))
    raise UnknownExtractorError(f"source '{source_name}' has unknown format {conf['format']!r}")


def partner_source(files: DataFrame, sources: DataFrame, source_name: str | None = None) -> DataFrame:
    """Records of partner files, a table or a stream of them, whatever their
    format and encoding: those of the source configured as ``source_name``, or
    of every enabled source.  See :func:`tidyload.sources.feeds.partner_records`.
    A disabled source gives no rows."""
    if source_name is not None:
        source_config(sources, source_name)
        files = files.where(F.col("source_name") == F.lit(source_name))
    decoded = feeds.decode_files(files, sources)
    return feeds.partner_records(decoded.where(F.col("configured") & F.col("enabled")))
