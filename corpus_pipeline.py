"""From raw documents to balanced training shards.

``STAGES`` names the steps in order.  Each takes the documents that the one
before it kept, works on all of them and returns a DataFrame with the columns
of ``documents``; the last adds each document's shard and place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyload.llm import decontaminate, line_quality, mixing, shards, simhash
from tidyload.llm.texts import read_table, written


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and boilerplate documents."""
    return line_quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontaminate.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source in its share, large ones in part and small ones up to twice."""
    return mixing.mixed_copies(docs, (3, 1, 2), 1.5)


def balanced_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document a shard of equal byte size and a place in it."""
    return shards.assign_shards(docs, 24)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mix", source_mix),
    ("balanced shards", balanced_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written out before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
