"""Sharding, mixing and near-duplicate grouping on rows made up for the tests."""

import heapq
import random
from fractions import Fraction

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tidyload.llm import components, mixing, shards, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()


def documents(spark, n=300, seed=1):
    rng = random.Random(seed)
    rows = [
        (i, " ".join(rng.choices(WORDS, k=rng.randrange(1, 400))), "en", rng.choice(["a", "a", "a", "b", "c", None]), 0)
        for i in range(n)
    ]
    rows += [(n, None, None, None, None), (n + 1, "", "en", "b", 0), (n + 2, "same words", "en", "a", 0), (n + 2, "same words", "en", "a", 0)]
    return spark.createDataFrame(rows, SCHEMA)


def test_shards_are_balanced_and_slots_have_no_gaps(spark):
    docs = documents(spark).withColumns({"shard": F.lit("mine"), "cell": F.lit(1), "size": F.lit(2)})
    placed = shards.assign_shards(docs, 5)
    assert sorted(placed.columns) == sorted([*docs.columns, "slot"])
    rows = placed.collect()
    assert len(rows) == 304
    by_shard = {}
    for row in rows:
        assert row.size == len((row.text or "").encode()) + 8
        by_shard.setdefault(row.shard, []).append(row)
    assert sorted(by_shard) == [0, 1, 2, 3, 4]
    assert all(sorted(r.slot for r in some) == list(range(len(some))) for some in by_shard.values())
    sizes = [sum(r.size for r in some) for some in by_shard.values()]
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in rows)


def test_shards_do_not_depend_on_partitions(spark):
    docs = documents(spark)
    assert sorted(shards.assign_shards(docs.repartition(7), 5).collect(), key=str) == sorted(shards.assign_shards(docs.coalesce(1), 5).collect(), key=str)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert shards.assign_shards(empty, 4).collect() == []
    assert mixing.mix_sources(empty, (1,), 1.0).collect() == []
    assert simhash.near_duplicates(empty).collect() == []


def test_apportion_deals_each_block_to_the_highest_quotient():
    rng = random.Random(3)
    for _ in range(40):
        targets = [rng.choice([0, 1, 5, 5, 40, 1000]) + rng.random() for _ in range(rng.randrange(1, 8))]
        held = [0] * len(targets)
        for blocks in range(60):
            assert mixing.apportion(targets, blocks) == held
            best = max(range(len(targets)), key=lambda i: (Fraction(targets[i]) / (2 * held[i] + 1), -i))
            held[best] += 1


def test_apportion_gives_small_targets_beside_a_large_one_their_blocks():
    targets = [3_000_000.0, *[200_000.0] * 10, *[75.0 + i % 3 for i in range(2000)]]
    queue = [(-Fraction(t), i, 0) for i, t in enumerate(targets)]
    heapq.heapify(queue)
    held = [0] * len(targets)
    for blocks in range(40_001):
        if blocks % 8000 == 0:
            assert mixing.apportion(targets, blocks) == held
        _, i, n = queue[0]
        held[i] += 1
        heapq.heapreplace(queue, (-Fraction(targets[i]) / (2 * n + 3), i, n + 1))
    assert min(held) == 1


def test_capped_targets_share_again_what_a_capped_source_leaves():
    assert mixing.capped_targets([10, 100, 100], [1, 1, 1], 150, 2) == [20, 65, 65]
    assert mixing.capped_targets([0, 0], [3, 1], 0, 2) == [0, 0]
    assert sum(mixing.capped_targets([10, 10], [1, 1], 100, 2)) == 40


def test_mix_meets_the_targets_of_all_sources(spark):
    docs = documents(spark).withColumns({"taken": F.lit("mine"), "start": F.lit(0)})
    mixed = mixing.mix_sources(docs, (3, 1, 2), 1.5, block=16, shards=3)
    rows = mixed.collect()
    assert len(rows) == 304 and "start" in mixed.columns
    total = sum(r.size for r in rows)
    by_source = {}
    for row in rows:
        assert row.size == len((row.text or "").split()) and 0 <= row.taken <= 2 * row.size
        by_source.setdefault(row.source, []).append(row)
    targets = [by_source[s][0].target for s in ("a", "b", "c", None)]
    assert abs(sum(targets) - 1.5 * total) < 1e-6
    for some in by_source.values():
        assert some[0].source_size == sum(r.size for r in some)
        assert abs(sum(r.taken for r in some) - some[0].target) <= 16
    assert {s for r in rows for s in r.mix_shards} == {0, 1, 2}
    again = mixing.mix_sources(docs.repartition(5), (3, 1, 2), 1.5, block=16, shards=3).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_mixed_copies_hold_whole_documents(spark):
    docs = documents(spark)
    mixed = mixing.mixed_copies(docs, (3, 1, 2), 1.5)
    assert mixed.schema.names == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert max(counts.values()) <= 4 and set(counts) <= set(range(303))
    assert mixed.subtract(docs).count() == 0


def slow_fingerprint(text, shingle):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lowered.replace("\n", " ").split(" ") if w]
    grams = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_a_bit_by_bit_count(monkeypatch):
    texts = ["", None, "One", "One two", "One TWO three", "É one\ntwo  three four", " ".join(WORDS * 9)]
    for chunk in (simhash.CHUNK, 7):
        monkeypatch.setattr(simhash, "CHUNK", chunk)
        for text in texts:
            made = simhash.fingerprint(None if text is None else text.encode(), 3)
            assert made % 2**64 == slow_fingerprint(text, 3)


def test_links_join_all_codes_within_two_bits(spark, monkeypatch):
    rng = random.Random(5)
    codes = {rng.getrandbits(64) for _ in range(60)}
    for center in list(codes)[:6]:  # groups of near copies, one of them large
        for _ in range(60 if center == min(codes) else 8):
            codes.add(center ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 4))))
    codes = sorted(codes)
    label = {c: c for c in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if (a ^ b).bit_count() <= 2 and label[b] < label[a]:
                    label[a], changed = label[b], True
    groups = {}
    for code, root in label.items():
        groups.setdefault(root, set()).add(code)
    expected = {frozenset(g) for g in groups.values() if len(g) > 1}
    nodes = spark.createDataFrame([(int(np.uint64(c).view(np.int64)),) for c in codes], "code long")
    for cell in (simhash.CELL, 4):
        monkeypatch.setattr(simhash, "CELL", cell)
        found = {}
        for node, root in components.component_labels(simhash.near_links(nodes)).collect():
            found.setdefault(root, set()).add(node % 2**64)
        assert {frozenset(g) for g in found.values()} == expected


def test_near_duplicates_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(500))
    rows = [(7, long), (3, long + " more"), (5, long), (9, "other text here"), (1, None), (2, ""), (4, " \n"), (None, "other text here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("code", F.lit("clash"))
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found[7] == found[5] and found[1] == found[2] == found[4] == 1 and found[None] == found[9] == 9
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= {1, 9}
    assert not {2, 4, 7, None} & {r.doc_id for r in kept.collect()}


def test_one_of_each_tells_rows_with_equal_or_no_ids_apart(spark):
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in "abcd"]
    rows = [(1, texts[0]), (2, texts[0]), (2, texts[1]), (3, texts[2]), (3, texts[2]), (None, texts[3]), (None, texts[3])]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [(texts[0], 1), (texts[1], 2), (texts[2], 3), (texts[3], None)]
