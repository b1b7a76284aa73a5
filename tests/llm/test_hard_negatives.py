"""Hard negatives against scores of all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidyload.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def mined(rows, is_anchor, positives=5, negatives=5):
    """Every hard negative, from the scores of all pairs."""
    found, kept = [], {}
    for i, vector, label in rows:
        if label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        kept[i] = min(kept.get(i, (label, vector)), (label, vector))
    items = [(i, label, np.array([math.floor(256 * float(np.float32(x))) for x in v])) for i, (label, v) in kept.items()]
    for anchor, label, query in items:
        if not is_anchor(anchor):
            continue
        scored = [(-int(v @ query), i, other) for i, other, v in items if len(v) == len(query) and i != anchor]
        for s, positive, _ in sorted(x for x in scored if x[2] == label)[:positives]:
            window = [x for x in scored if x[2] != label and 80 * -s <= 100 * -x[0] <= 100 * -s]
            found += [(anchor, positive, rank + 1, i, -s, -score) for rank, (score, i, _) in enumerate(sorted(window)[:negatives])]
    return sorted(found)


def vectors(n, seed, size=6):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(4)]
    rows = [(i, [round(c + rng.gauss(0, 0.3), 2) for c in rng.choice(centres)], rng.randrange(3)) for i in range(n)]
    rows += [(n + i, centres[0], i % 3) for i in range(n // 3)]  # one vector of a quarter of the rows
    rows += [(-1, None, 1), (-2, [1.0] * size, None), (-3, [1.0, None] * (size // 2), 1), (-4, [math.inf] * size, 1), (-5, [math.nan] * size, 1)]
    rows += [(-6, [1.0, 2.0], 1), (-7, [1.0, 2.0], 1), (-8, [1.0, 1.9], 2), (-9, [], 1), (-10, [0.0] * size, 2), (-11, [-1.0] * size, 7), rows[0], (1, rows[2][1], 0)]
    return rows


@pytest.mark.parametrize("small", [True, False])
def test_all_negatives_are_found(spark, monkeypatch, small):
    if small:  # several blocks on both sides, and searches that end early
        for name, value in {"BLOCK": 40, "SMALL": 20, "SCORED": 4, "FITTED": 16}.items():
            monkeypatch.setattr(hard_negatives, name, value)
    rows = vectors(240, 4)
    df = spark.createDataFrame(rows, SCHEMA).withColumns({"id": F.lit("x"), "size": F.lit(1)})
    found = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 3 == 0)
    expected = mined(rows, lambda i: i % 3 == 0)
    assert expected and sorted(map(tuple, found.collect())) == expected


def test_searches_end_before_all_cells(monkeypatch):
    monkeypatch.setattr(hard_negatives, "SCORED", 8)
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 300, (16, 8)).round()
    index = hard_negatives.Index((centres[rng.integers(0, 16, 4000)] + rng.normal(0, 3, (4000, 8))).round())
    query = centres[3]
    at, scores = index.search(query, lambda _, s: np.partition(s, -5)[-5] if len(s) >= 5 else -np.inf)
    every = np.sort(index.vectors @ query)[::-1]
    assert len(at) < 2000 and np.sort(scores)[::-1][:5].tolist() == every[:5].tolist()


def test_empty_table(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
