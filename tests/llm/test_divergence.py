"""Sources compared by their words, against plain arithmetic over all terms."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tidyload.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string"


def compared(rows, least_docs=3, top=200):
    """Every part of the comparison, term by term."""
    found = []
    texts = [tuple(x or "" for x in (r[1], r[2], r[3])) for r in rows]
    terms = [(lang, source, re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))) for text, lang, source in texts]
    for lang in {x[1] for x in texts}:
        docs = Counter(t for x, _, some in terms if x == lang for t in set(some))
        kept = [t for t, n in docs.items() if n >= least_docs]
        sources = sorted({s for _, x, s in texts if x == lang})
        counts = {s: Counter(t for x, y, some in terms if (x, y) == (lang, s) for t in some if docs[t] >= least_docs) for s in sources}
        counts[None] = sum(counts.values(), Counter())

        def shares(group):
            total = counts[group].total() + len(kept)
            return {t: 1 + 10**9 * (counts[group][t] + 1) // total for t in kept}

        p = {group: shares(group) for group in counts}
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in sources if o != s]
            more = [(-((p[s][t] - p[None][t]) ** 2 // p[None][t]), t.encode()) for t in kept if counts[s][t] and p[s][t] > p[None][t]]
            found += [(lang, s, "pair", o, -v, i + 1) for i, (v, o) in enumerate(sorted(pairs))]
            found += [(lang, s, "term", t.decode(), -v, i + 1) for i, (v, t) in enumerate(sorted(more)[:top])]
    return sorted(found)


def documents(spark, size, seed=5):
    rng = random.Random(seed)
    words = ["Über", "naïve", "语言", "x", *(f"{a}{b}" for a in "abcdefghij" for b in "KLMNOP")]
    rows = []
    for i in range(size):
        some = words[: rng.choice([5, 20, len(words)])]
        text = rng.choice([" ", "-", "1"]).join(rng.choices(some, k=rng.randrange(0, 60)))
        rows.append((i, rng.choice([text, text, text, None, ""]), rng.choice(["en", "en", "de", None]), rng.choice(["a", "a", "b", "c", "", None])))
    rows += [(size, "only once here", "fr", "a"), (size + 1, None, "fr", "b"), (0, "aK aK", "en", "a"), (0, "aK aK", "en", "a")]
    return rows, spark.createDataFrame(rows, SCHEMA).withColumns({"term": F.lit(1), "n": F.lit("x"), "block": F.lit(None)})


def test_comparison_equals_plain_arithmetic(spark):
    rows, docs = documents(spark, 150)
    assert sorted(map(tuple, divergence.compare_sources(docs).collect())) == compared(rows)


def test_many_blocks_and_a_short_list_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(divergence, "CELLS", 16)
    monkeypatch.setattr(divergence, "HELD", 5)
    rows, docs = documents(spark, 60, seed=6)
    assert sorted(map(tuple, divergence.compare_sources(docs, 2, 3).collect())) == compared(rows, 2, 3)


def test_equal_subtrees_are_one_node():
    trees = divergence.grow_trees(np.array([[1, 2, 1, 2, 0, 0, 0, 0], [1, 2, 1, 2, 0, 0, 1, 2]]))
    assert [len(left) for left, _ in trees.joins] == [2, 3, 2]
    walk = divergence.walk_trees(trees, np.array([0]), np.array([1]))
    assert sorted(zip(walk.left.tolist(), walk.right.tolist(), walk.times.tolist())) == [(0, 0, 2), (0, 1, 1), (0, 2, 1), (1, 1, 2), (2, 2, 2)]


def test_shares_are_exact_for_very_large_counts():
    count, total = np.array([7 * 10**14, 0]), np.array([9 * 10**14 + 7, 3])
    assert divergence.share(count, total).tolist() == [1 + 10**9 * (c + 1) // t for c, t in zip(count.tolist(), total.tolist())]


def test_empty_table(spark):
    assert divergence.compare_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_terms_do_not_depend_on_the_pieces_of_a_long_text(monkeypatch):
    monkeypatch.setattr(divergence, "PIECE", 7)
    text = "Über-lang, x y z. averyverylongterm 123 end".encode()
    assert [t for terms in divergence.term_pieces(text) for t in terms] == ["Über".encode(), b"lang", b"x", b"y", b"z", b"averyverylongterm", b"end"]
