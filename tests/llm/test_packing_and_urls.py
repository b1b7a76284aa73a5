"""Packed token rows and dated URL lists."""

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidyload.llm import packing, url_lists

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")


def test_packing_takes_the_tightest_row():
    rng = random.Random(1)
    for _ in range(50):
        capacity = rng.randrange(5, 40)
        lengths = [rng.randrange(1, capacity + 1) for _ in range(rng.randrange(30))]
        rooms, rows = [], []
        for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
            fitting = [room for room in rooms if room >= lengths[i]]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else capacity) - lengths[i])
        rows = packing.best_fit_decreasing(lengths, capacity)
        assert sorted(i for row in rows for i in row) == list(range(len(lengths)))
        assert sorted(capacity - sum(lengths[i] for i in row) for row in rows) == sorted(rooms)


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs the vocabulary files in TOKENIZER_DIR")
def test_packed_rows_give_back_every_token(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECE", 50)
    rng = random.Random(2)
    texts = {i: " ".join(rng.choices(["the", "Bär,", "x1", "\n", " ", "42"], k=rng.randrange(200))) for i in range(40)} | {50: "", 51: "a" * 300}
    docs = spark.createDataFrame([*texts.items(), (60, None)], "doc_id long, text string").withColumn("token_ids", F.lit(1))
    segments = {}
    for row in packing.pack_tokens(docs, VOCABULARY, row_length=64).collect():
        assert len(row.token_ids) == len(row.position_ids) == 64 and row.segment_ends[-1] == row.n_tokens
        for n, (doc, offset) in enumerate(zip(row.doc_ids, row.doc_offsets, strict=True)):
            a, b = row.segment_ends[n : n + 2]
            assert row.position_ids[a:b] == list(range(b - a))
            segments.setdefault(doc, {})[offset] = row.token_ids[a:b]
    encoder = packing.encoder(VOCABULARY)
    assert set(segments) == set(texts)
    for doc, text in texts.items():
        ids = [t for _, part in sorted(segments[doc].items()) for t in part]
        assert ids == [*encoder.encode_ordinary(text), 50256]
    assert packing.pack_tokens(docs.limit(0), VOCABULARY).count() == 0


def test_binary_files_give_back_the_packed_rows(spark, tmp_path):
    rows = [([5, 6, 7, 9, 9], [0, 1, 3], [0, 0, 1, 0, 1]), ([1, 2, 3, 4, 8], [0, 5], [0, 1, 2, 3, 4])] * 4
    packed = spark.createDataFrame(rows, "token_ids array<int>, segment_ends array<int>, position_ids array<int>").repartition(3)
    manifest = packing.write_packed(packed, f"{tmp_path}/packed").collect()
    assert sum(r.rows for r in manifest) == 8 and sum(r.segments for r in manifest) == 4 * 3 + 4
    found = []
    for part in manifest:
        name = f"{tmp_path}/packed/part-{part.part:05d}"
        ids, positions = (np.fromfile(f"{name}.{kind}", "<i4").reshape(part.rows, 5) for kind in ("ids", "positions"))
        ends = np.fromfile(f"{name}.ends", "<i8")
        assert len(ends) == part.segments + 1 and ends[-1] == ids.size
        assert np.concatenate([np.arange(n) for n in np.diff(ends)]).tolist() == positions.ravel().tolist()
        found += ids.tolist()
    assert sorted(found) == sorted(row[0] for row in rows)


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_captures_meet_the_lists_of_their_time(spark):
    entries = [
        ("spam", "Bad.example", day(10), True),
        ("spam", "bad.example", day(12), True),
        ("spam", "bad.example", day(20), False),
        ("spam", "bad.example", day(30), True),
        ("adult", "www.bad.example", day(15), True),
        ("spam", "off.example", day(5), False),
        ("spam", "tie.example", day(5), False),
        ("spam", "tie.example", day(5), True),
        (None, "bad.example", day(1), True),
        ("spam", None, day(1), True),
    ]
    captures = [
        (1, "http://bad.example/a", day(9)),
        (2, "https://user@WWW.bad.example:80/a", day(10)),
        (3, "http://www.bad.example", day(16)),
        (4, "http://bad.example/", day(20)),
        (5, "http://bad.example/", day(40)),
        (5, "http://bad.example/", day(40)),
        (6, "http://notbad.example/", day(40)),
        (7, None, day(40)),
        (8, "http://bad.example", None),
        (9, "http://tie.example", day(6)),
        (10, "http://off.example", day(6)),
    ]
    table = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp_ntz").withColumn("time", F.lit("clash"))
    lists = spark.createDataFrame(entries, "list_name string, domain string, at timestamp_ntz, listed boolean")
    rows = url_lists.filter_urls(table, lists).collect()
    found = sorted((r.page_id, [(x.list_name, x.domain, x.since) for x in r.lists]) for r in rows)
    spam, again = ("spam", "bad.example", day(10)), ("spam", "bad.example", day(30))
    assert found == [
        (1, []),
        (2, [spam]),
        (3, [("adult", "www.bad.example", day(15)), spam]),
        (4, []),
        (5, [again]),
        (5, [again]),
        (6, []),
        (7, []),
        (8, []),
        (9, [("spam", "tie.example", day(5))]),
        (10, []),
    ]
    assert all(r.blocked == bool(r.lists) and r.time == "clash" for r in rows)
    assert url_lists.filter_urls(table, lists.limit(0)).filter("blocked").count() == 0
