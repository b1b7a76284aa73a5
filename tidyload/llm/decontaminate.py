"""Benchmark decontamination with spaced seeds."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.llm.texts import Apart, read_table, text_function, written

#: Token positions that a seed compares (1) or ignores (0).  Each inner
#: position is ignored by some mask, so one substitution never hides a
#: nine-token overlap.
MASKS = ("110101101", "101110011", "111001101")
SPAN = len(MASKS[0])

#: Tokens of an overlap that are compared around a seed hit.
OVERLAP = 13

#: Bits of the filter that documents are held against before the join: 2 MB at any size of the benchmark.
FILTER_BITS = 24

#: Lower-cases A-Z and turns other ASCII characters but digits into spaces.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

#: UTF-8 characters of scripts that set no spaces between words: Thai, Lao, Tibetan, Burmese, Khmer,
#: Tai, Balinese, Javanese, Chinese and Japanese ones.
UNSPACED = re.compile(
    rb"\xe0[\xb8-\xbf][\x80-\xbf]|\xe1(?:[\x80\x81\x9e\x9f\xa5-\xaa\xac\xad][\x80-\xbf]|\x82[\x80-\x9f])"
    rb"|[\xe3-\xe9][\x80-\xbf]{2}|\xea[\xa6\xa7][\x80-\xbf]|\xef[\xa4-\xab\xbc-\xbe][\x80-\xbf]|\xf0[\xa0-\xbf][\x80-\xbf]{2}"
)

#: Multiplier of each position under each mask.
FACTORS = np.array(
    [[(0x9E3779B97F4A7C15 * (2 * i + 1 + 32 * m)) % 2**64 * int(mask[i]) for m, mask in enumerate(MASKS)] for i in range(SPAN)],
    np.uint64,
)
#: Multipliers for whole items of fewer than SPAN tokens, by their number.
WHOLE = [np.array([(0x9E3779B97F4A7C15 * (2 * i + 1 + 32 * (len(MASKS) + n))) % 2**64 for i in range(n)], np.uint64) for n in range(SPAN)]
SIDE = OVERLAP - SPAN

#: Columns that tell passages of the benchmark apart.
PASSAGE = ("seed", "item_around", "width")

SEEDS = "hits array<struct<seed long, at int, around array<long>>>, n_tokens int"


def token_hashes(text: bytes | None) -> np.ndarray:
    """Hashes of a text's runs of letters and digits, A-Z in lower case.

    In scripts without spaces each character is a token.
    """
    plain = (text or b"").translate(PLAIN)
    tokens = (plain if plain.isascii() else UNSPACED.sub(rb" \g<0> ", plain)).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def seeds(text: bytes | None, known: np.ndarray | None, outside: int, short: Sequence[int] = ()) -> tuple:
    """Seed hashes at every position of a text with the tokens around them.

    With ``known``, a bitmap of seed hashes, only those that it holds, and
    also those of whole items with as many tokens as ``short`` lists.  Without
    it the text is an item, and one under SPAN tokens is one seed as a whole.
    ``outside`` stands for tokens beyond the text's ends.
    """
    tokens = token_hashes(text)
    if known is None and 0 < len(tokens) < SPAN:
        short = [len(tokens)]
    windows = np.lib.stride_tricks.sliding_window_view
    rows = list((windows(tokens, SPAN) @ FACTORS).T) if len(tokens) >= SPAN else []
    rows += [windows(tokens, n) @ WHOLE[n] for n in short if n <= len(tokens)]
    padded = np.concatenate([np.full(SIDE, outside, np.uint64), tokens, np.full(SIDE + SPAN, outside, np.uint64)]).view(np.int64)
    hits = []
    for mixed in rows:
        found = range(len(mixed))
        if known is not None:
            slot = mixed >> np.uint64(64 - FILTER_BITS)
            found = np.flatnonzero((known[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1)).tolist()
        signed = mixed.view(np.int64)
        hits += [{"seed": int(signed[i]), "at": i, "around": padded[i : i + SPAN + 2 * SIDE].tolist()} for i in found]
    return hits, len(tokens)


def seed_rows(
    texts: DataFrame, id_column: str, text: Column, known: np.ndarray | None, outside: int, short: Sequence[int] = ()
) -> DataFrame:
    found = text_function(lambda t: seeds(t, known, outside, short), SEEDS)(text)
    rows = texts.select(F.col(id_column).alias("id"), found.alias("found"))
    return rows.select("id", "found.n_tokens", F.explode("found.hits").alias("hit")).select("id", "n_tokens", "hit.*")


def item_seeds(benchmark: DataFrame) -> DataFrame:
    """Every seed of the benchmark items with the item's tokens around it."""
    items = benchmark.select("item_id", "text").distinct()
    return written(
        seed_rows(items, "item_id", F.col("text"), None, 1).withColumnsRenamed(
            {"id": "item_id", "n_tokens": "item_tokens", "around": "item_around", "at": "item_at"}
        ),
        "benchmark-seeds",
    )


def find_overlaps(docs: DataFrame, items: DataFrame, agreeing: float) -> DataFrame:
    """Seed hits of ``docs`` that lie in an overlap with an item, one row for
    each place ``at`` and PASSAGE, however many items share that passage."""
    slot = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    bits = (
        items.select(F.shiftright(slot, 6).alias("word"), F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(seed, {64 - FILTER_BITS}) & 63 AS INT))").alias("bit"))
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
        .collect()
    )
    known = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for word, value in bits:
        known[word] = value
    short = sorted(n for (n,) in items.filter(F.col("item_tokens") < SPAN).select("item_tokens").distinct().collect())
    hits = seed_rows(docs, "doc_id", F.col("text"), known.view(np.uint64), 0, short).join(passages(items).distinct(), "seed")
    equal = F.zip_with("around", "item_around", lambda a, b: (a == b).cast("int"))
    starts = F.sequence(F.lit(1), F.lit(SPAN + 2 * SIDE + 1) - F.col("width"))
    overlapping = F.exists(
        starts,
        lambda at: F.aggregate(F.slice("equal", at, F.col("width")), F.lit(0), lambda n, e: n + e) >= F.col("width") * agreeing,
    )
    return hits.withColumn("equal", equal).filter(overlapping).select(F.col("id").alias("doc_id"), "at", *PASSAGE)


def passages(items: DataFrame, *more: str) -> DataFrame:
    """What decides about a hit: the seed, the tokens around it and how many of them must be compared."""
    return items.select("seed", "item_around", F.least("item_tokens", F.lit(OVERLAP)).alias("width"), *more)


def find_leaks(docs: DataFrame, benchmark: DataFrame, agreeing: float = 0.8) -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    One row per ``doc_id`` and ``item_id`` with ``first_token`` and
    ``last_token`` of the overlap in the document and ``n_hits``.  A seed hit
    counts if it lies in OVERLAP successive tokens of the item (the whole
    item if it is shorter) of which at least ``agreeing`` equal the
    document's at the same places.  Items under SPAN tokens match where the
    document holds all of their tokens in a row.  Null texts and texts without
    tokens never match.
    """
    items = item_seeds(benchmark)
    verified = find_overlaps(docs, items, agreeing).join(passages(items, "item_id"), list(PASSAGE))
    return verified.groupBy("doc_id", "item_id").agg(
        F.min("at").alias("first_token"),
        F.max(F.col("at") + F.least("width", F.lit(SPAN)) - 1).alias("last_token"),
        F.count(F.lit(1)).alias("n_hits"),
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, least_tokens: int = SPAN, agreeing: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, unchanged.

    Items under ``least_tokens`` tokens remove nothing: a name or a short
    phrase stands in many documents that never saw the benchmark.  Each row is
    judged by itself, whatever its id.
    """
    apart = Apart(docs)
    tokens = text_function(lambda t: (len(token_hashes(t)),), "n int")(F.col("text")).getField("n")
    items = benchmark.select("item_id", "text", tokens.alias("tokens")).filter(F.col("tokens") >= least_tokens)
    # written out, so that the numbers of the rows stay the same
    rows = written(apart.rows.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    leaks = find_overlaps(rows.select(F.col("row").alias("doc_id"), apart["text"].alias("text")), item_seeds(items), agreeing)
    leaking = written(leaks.select(F.col("doc_id").alias("row")).distinct(), "leaking-documents")
    return apart.restore(rows.join(leaking, "row", "left_anti"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the place."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
