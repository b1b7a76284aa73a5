"""Fingerprints on small texts, against a plain search for the same runs of words."""

import random

import pytest
from pyspark.sql import functions as F

from tidyload.llm import syncmers


def chosen(hashes):
    """Places of the runs whose smallest pair is at an edge."""
    last = syncmers.WORDS - 2
    runs = [hashes[i : i + last + 1] for i in range(len(hashes) - last)]
    return [i for i, run in enumerate(runs) if min(run) in (run[0], run[-1])]


def texts(spark, n=60):
    rng = random.Random(8)
    words = "a an the of and in it on at by for with but or as if so no".split()
    rows = [" ".join(rng.choices(words, k=rng.randrange(0, 60))) for _ in range(n)]
    rows += [None, "", " \n ", "one", "  two\twords ", "same same same same same same same", "语言是人类最重要的交际工具", rows[0]]
    return spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")


def test_anchors_are_the_closed_syncmers(spark):
    docs = texts(spark).withColumn("anchors", F.lit("of the table"))
    spaced = F.when(F.col("text").startswith("语"), F.array_join(F.split("text", ""), " ")).otherwise(F.col("text"))
    words = F.array_remove(F.split(F.coalesce(spaced, F.lit("")), r"\s+"), "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    indexes = F.expr("CASE WHEN size(h) > 1 THEN transform(sequence(0, size(h) - 2), i -> xxhash64(h[i], h[i + 1])) ELSE array() END")
    rows = syncmers.add_anchors(docs).withColumn("h", hashes).withColumn("pairs", indexes).collect()
    assert len(rows) == 68
    for row in rows:
        expected = chosen(row.pairs) or [0] * bool(row.h)
        assert [a.at for a in row.anchors] == expected, row.text
        assert len(row.fingerprint) == 8 * len(expected)
    by_text = {row.text: row.fingerprint for row in rows}
    assert all(by_text[row.text] == row.fingerprint for row in rows)


def test_a_passage_has_its_anchors_in_every_text(spark):
    rng = random.Random(9)
    passage = " ".join(f"w{rng.randrange(1000)}" for _ in range(60))
    found = spark.createDataFrame([(f"before it {passage} and after", f"{passage} alone"), ("nothing", None)], "text string, other string")
    rows = {row.text: row.passages for row in syncmers.matching_passages(found).collect()}
    assert rows["nothing"] == []
    (match,) = rows[f"before it {passage} and after"]
    assert match.at - match.other_at == 2 and match.at >= 2 and match.words >= 60 - 2 * (syncmers.WORDS - 2)


@pytest.mark.parametrize(("left", "right", "expected"), [([1, 2, 2], [2, 3], 0.5), ([], [], 1.0), ([], [1], 0.0), ([5, 6], [6, 5], 1.0)])
def test_likeness(spark, left, right, expected):
    row = spark.createDataFrame([(left, right)], "a array<int>, b array<int>")
    assert row.select(syncmers.likeness(F.col("a"), F.col("b"))).first()[0] == expected


def test_empty_table(spark):
    assert syncmers.add_anchors(spark.createDataFrame([], "text string")).collect() == []
