"""Language identification by rank-order n-gram profiles."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyload.llm.texts import read_table, text_function, utf8

#: N-grams in a profile, of a language or of a document.
PROFILE = 400

#: Characters counted at a time, so that very long texts take bounded memory.
CHUNK = 1 << 20

#: The answer for texts without a letter.
UNKNOWN = "und"


@cache
def letters() -> np.ndarray:
    """Every code point's own number if it is a letter, else 0 for a word's edge."""
    points = range(sys.maxunicode + 1)
    return np.fromiter((p if chr(p).isalpha() else 0 for p in points), np.int64, sys.maxunicode + 1)


def counted(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(grams, return_counts=True)


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts of the same n-gram."""
    if len(parts) == 1:
        return parts[0]
    grams, places = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(places, np.concatenate([c for _, c in parts])).astype(np.int64)


def ngrams(text: bytes) -> Iterator[np.ndarray]:
    """One to three successive letters of a text's lower-cased words, word
    edges included, each packed into 63 bits."""
    lowered = text.decode("utf-8", "replace").lower()
    before = np.zeros(2, np.int64)  # the last two points, for the n-grams across a cut
    for start in range(0, len(lowered) + 1, CHUNK):
        points = letters()[np.frombuffer(lowered[start : start + CHUNK].encode("utf-32-le", "replace"), np.uint32)]
        ending = [0] if start + CHUNK > len(lowered) else []
        points = np.concatenate([before, points, ending]).astype(np.int64)
        points = points[np.r_[True, True, (points[2:] != 0) | (points[1:-1] != 0)]]
        one, two = points[2:], (points[1:-1] << 21) | points[2:]
        three = (points[:-2] << 42) | two
        yield np.concatenate([one[one != 0], two, three[points[1:-1] != 0]])
        before = points[-2:]


def count_ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    parts = [counted(grams) for grams in ngrams(text)]
    return merged(parts) if parts else (np.empty(0, np.int64), np.empty(0, np.int64))


def most_frequent(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The PROFILE most frequent n-grams in order, ties by the n-gram itself."""
    if len(grams) > PROFILE:
        least = np.partition(counts, -PROFILE)[-PROFILE]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.lexsort((grams, -counts))][:PROFILE]


def learn_profiles(docs: DataFrame) -> dict[str, list[int]]:
    """The most frequent n-grams of each ``lang`` over all rows of ``docs``.

    Each task sums the counts of a batch before they are shuffled.  What comes
    to the driver is PROFILE numbers per language.  Rows with a null text or
    lang teach nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list] = {}
            for lang, text in zip(batch["lang"].to_pylist(), utf8(batch["text"])):
                parts = by_lang.setdefault(lang, [])
                parts.append(count_ngrams(text))
                if len(parts) > 255:
                    by_lang[lang] = [merged(parts)]
            for lang, parts in by_lang.items():
                grams, counts = merged(parts)
                langs = pa.array([lang]).take(pa.array(np.zeros(len(grams), np.int32)))
                yield pa.RecordBatch.from_arrays([langs, pa.array(grams), pa.array(counts)], names=["lang", "gram", "n"])

    taught = docs.select("lang", "text").dropna().mapInArrow(count, "lang string, gram long, n long")
    totals = taught.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    best = totals.withColumn("place", place).filter(F.col("place") <= PROFILE).orderBy("lang", "place")
    profiles: dict[str, list[int]] = {}
    for lang, gram in best.select("lang", "gram").collect():
        profiles.setdefault(lang, []).append(gram)
    return profiles


def identify_language(text: Column, profiles: dict[str, list[int]]) -> Column:
    """Struct of ``lang``, the profile at the smallest out-of-place distance,
    and ``score``, its lead over the next one from 0 to 1.

    The distance adds up how far each of the document's most frequent n-grams
    is from its place in the profile; one that the profile lacks counts as
    PROFILE places.  On a tie the first language in code point order wins.
    A null text or one without letters gives ``und`` and 0, as does an empty
    set of profiles.
    """
    langs = sorted(profiles)
    ranked = []
    for lang in langs:
        grams = np.array(profiles[lang], np.int64)
        order = np.argsort(grams)
        ranked.append((grams[order], order))

    def guess(text: bytes | None) -> tuple[str, float]:
        own = most_frequent(*count_ngrams(text or b""))
        if not langs or not (own > 0).any():
            return UNKNOWN, 0.0
        distances = []
        for grams, places in ranked:
            at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            apart = np.where(grams[at] == own, np.abs(places[at] - np.arange(len(own))), PROFILE)
            distances.append(int(apart.sum()))
        best, *others = sorted(distances)
        worst = PROFILE * len(own)
        lead = (others[0] - best) / others[0] if others and others[0] else 1 - best / worst
        return langs[distances.index(best)], float(min(1.0, max(0.0, lead)))

    return text_function(guess, "lang string, score double")(text)


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document.  A quarter of the documents,
    chosen by a checksum of the id, is held out of the profiles."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    profiles = learn_profiles(docs.filter(~held_out))
    guessed = docs.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text"), profiles).alias("guess"))
    return guessed.select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score")
