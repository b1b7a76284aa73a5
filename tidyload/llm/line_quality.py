"""Quality rules: a linear-chain CRF marks lines as content or boilerplate."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.llm.texts import Apart, read_table, text_function

SYMBOLS = b"#*$%&|<>"
UPPER, LOWER, DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789"
#: Deleting these bytes leaves one byte for every code point that is not white space.
NOT_COUNTED = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

#: Yes-or-no features of a line, one bit each; see ``line_features``.
FEATURES = 12

#: Longest run of lines in training; longer documents train as several runs.
RUN = 64


def line_features(line: bytes, seen: bool) -> int:
    """The features of a line that has a word, as a bit mask."""
    size = len(line)
    words = line.count(b" ") + 1
    symbols = size - len(line.translate(None, SYMBOLS))
    upper = size - len(line.translate(None, UPPER))
    lower = size - len(line.translate(None, LOWER))
    digits = size - len(line.translate(None, DIGITS))
    facts = (
        True,
        seen,
        symbols * 50 > size,
        symbols * 10 > size,
        upper > lower,
        upper * 4 > lower,
        line.count(b"!") * 10 > words,
        line.rstrip().endswith((b".", b"!", b"?", b'"', b":", b";")),
        words < 4,
        words > 15,
        digits * 5 > size,
        b"://" in line or b"@" in line,
    )
    return sum(1 << i for i, fact in enumerate(facts) if fact)


class Tagger(NamedTuple):
    """Scores of a two-label chain, label 1 being content."""

    content: list[float]  # of each feature mask, against boilerplate
    moves: list[list[float]]  # from label to label


def tag_lines(masks: Sequence[int], tagger: Tagger) -> list[int]:
    """The most likely labels of successive lines (Viterbi)."""
    if not masks:
        return []
    (stay0, to1), (to0, stay1) = tagger.moves
    score0, score1 = 0.0, tagger.content[masks[0]]
    back = []
    for mask in masks[1:]:
        from0, from1 = score0 + to1 > score1 + stay1, score0 + stay0 >= score1 + to0
        back.append((0 if from1 else 1, 0 if from0 else 1))
        score0, score1 = (
            max(score0 + stay0, score1 + to0),
            max(score0 + to1, score1 + stay1) + tagger.content[mask],
        )
    labels = [int(score1 >= score0)]
    for choice in reversed(back):
        labels.append(choice[labels[-1]])
    return labels[::-1]


def train_tagger(documents: Sequence[tuple[Sequence[int], bool]], steps: int = 300, penalty: float = 1.0) -> Tagger:
    """Fit the chain to the line masks of good and bad documents by maximum
    conditional likelihood, with forward and backward sums over all runs at once.

    All lines of a good document are content.  A line of a bad one is
    boilerplate if lines like it are more common in bad documents than in
    good ones.  Without examples of both kinds every line is content.
    """
    good, bad = Counter(), Counter()
    for masks, is_good in documents:
        (good if is_good else bad).update(masks)
    if not good or not bad:
        return Tagger([1.0] * (1 << FEATURES), [[0.0, 0.0], [0.0, 0.0]])
    n_good, n_bad = good.total(), bad.total()
    runs = [
        (masks[i : i + RUN], [is_good or good[m] * n_bad >= bad[m] * n_good for m in masks[i : i + RUN]])
        for masks, is_good in documents
        for i in range(0, len(masks), RUN)
    ]
    length = max(len(masks) for masks, _ in runs)
    masks, truth, there = (np.zeros((length, len(runs)), kind) for kind in (np.int64, np.int64, bool))
    for i, (m, y) in enumerate(runs):
        masks[: len(m), i], truth[: len(m), i], there[: len(m), i] = m, y, True
    bits = ((np.arange(1 << FEATURES)[:, None] >> np.arange(FEATURES)) & 1).astype(float)
    facts = bits[masks] * there[..., None]
    both = there[1:]
    seen_moves = np.array([[((truth[:-1] == a) & (truth[1:] == b) & both).sum() for b in (0, 1)] for a in (0, 1)])

    weights, moves = np.zeros(FEATURES), np.zeros((2, 2))
    speed_w, speed_m = np.full(FEATURES, 1e-6), np.full((2, 2), 1e-6)
    for _ in range(steps):
        local = np.stack([np.ones_like(masks, float), np.exp(np.clip(bits @ weights, -20, 20))[masks]], -1)
        local[~there] = 1.0
        step = np.exp(np.clip(moves, -20, 20))
        ahead, behind = np.empty_like(local), np.ones_like(local)
        ahead[0] = local[0] / local[0].sum(-1, keepdims=True)
        for t in range(1, length):
            ahead[t] = np.where(there[t][:, None], (ahead[t - 1] @ step) * local[t], ahead[t - 1])
            ahead[t] /= ahead[t].sum(-1, keepdims=True)
        for t in range(length - 2, -1, -1):
            behind[t] = np.where(there[t + 1][:, None], (behind[t + 1] * local[t + 1]) @ step.T, 1.0)
            behind[t] /= behind[t].sum(-1, keepdims=True)
        marginal = ahead * behind
        marginal /= marginal.sum(-1, keepdims=True)
        pairs = ahead[:-1, :, :, None] * step * (local[1:] * behind[1:])[:, :, None, :]
        pairs /= pairs.sum((-1, -2), keepdims=True)
        slope_w = np.einsum("tn,tnf->f", truth - marginal[..., 1], facts) - penalty * weights
        slope_m = seen_moves - pairs[both].sum(0) - penalty * moves
        speed_w += slope_w**2
        speed_m += slope_m**2
        weights += 0.5 * slope_w / np.sqrt(speed_w)
        moves += 0.5 * slope_m / np.sqrt(speed_m)
    return Tagger((bits @ weights).tolist(), moves.tolist())


def worded_lines(text: bytes) -> tuple[list[bytes], list[int], int]:
    """Lines with a word, their feature masks, and how many repeat an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\v\f\r")]
    seen: set[bytes] = set()
    masks = []
    for line in lines:
        masks.append(line_features(line, line in seen))
        seen.add(line)
    return lines, masks, len(lines) - len(seen)


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words inside word windows that occur at least twice."""
    if len(words) <= window:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    size = len(words) - window + 1
    grams = np.zeros(size, np.uint64)
    for i in range(window):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + size]
    order = np.argsort(grams)
    equal = np.diff(grams[order]) == 0
    if not equal.any():
        return 0
    starts = np.zeros(len(words), bool)
    starts[order[1:][equal]] = starts[order[:-1][equal]] = True
    covered = starts.copy()
    for i in range(1, window):
        covered[i:] |= starts[:-i]
    return int(covered.sum())


def assess(text: bytes | None, tagger: Tagger, least_words: int, most_repeated: float, content_share: float) -> tuple:
    text = text or b""
    words = text.split()
    lines, masks, duplicates = worded_lines(text)
    repeated = repeated_words(words)
    failed = len(words) < least_words or repeated > most_repeated * len(words)
    content = sum(len(line.split()) for line, label in zip(lines, tag_lines(masks, tagger), strict=True) if label)
    share = content / len(words) if words else 0.0
    return (
        len(words),
        len(text.translate(None, NOT_COUNTED)),
        len(text) - len(text.translate(None, SYMBOLS)),
        duplicates,
        repeated,
        failed,
        share,
        not failed and share >= content_share,
    )


ASSESSED = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, content_share double, kept boolean"
)


def line_quality(
    text: Column,
    tagger: Tagger,
    least_words: int = 50,
    most_repeated: float = 0.5,
    content_share: float = 0.5,
) -> Column:
    """Counts and verdict of a text as a struct.

    Fields: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words``
    (words in three-word windows that occur twice), ``base_failed`` (under
    ``least_words`` words, or over ``most_repeated`` of them repeated),
    ``content_share`` (share of words in lines tagged as content) and
    ``kept``: not failed, and enough content.  A null or empty text has
    counts of 0 and fails.
    """
    return text_function(lambda t: assess(t, tagger, least_words, most_repeated, content_share), ASSESSED)(text)


def fit_tagger(docs: DataFrame, labels: DataFrame, sample: int = 4000, most_runs: int = 20_000) -> Tagger:
    """Train on ``sample`` labelled documents at most, chosen by a hash of
    their id.  ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for
    bad; rows with nulls don't train.

    If their lines make up more than ``most_runs`` runs of RUN lines, as with
    very long texts, that many runs train, again chosen by a hash.  So what
    reaches Spark's driver is bounded in lines too.
    """
    chosen = labels.filter("quality IN (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)

    def cut(text: bytes | None) -> tuple:
        masks = worded_lines(text or b"")[1]
        return ([masks[i : i + RUN] for i in range(0, len(masks), RUN)],)

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # ``sample`` small rows
    runs = rows.select("doc_id", "quality", F.posexplode(text_function(cut, "runs array<array<int>>")(F.col("text")).getField("runs")).alias("at", "masks"))
    examples = runs.orderBy(F.xxhash64("doc_id", "at"), "doc_id", "at", "quality", "masks").limit(most_runs).collect()
    return train_tagger([(r.masks, bool(r.quality)) for r in sorted(examples, key=lambda r: (r.doc_id, r.quality, r.at, r.masks))])


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes the rules, unchanged."""
    apart = Apart(docs)
    judged = apart.rows.withColumn("verdict", line_quality(apart["text"], fit_tagger(docs, labels)))
    return apart.restore(judged.filter("verdict.kept"))


def assess_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    docs = read_table(spark, folder, "documents")
    tagger = fit_tagger(docs, read_table(spark, folder, "labels"))
    return docs.select("doc_id", line_quality(F.col("text"), tagger).alias("verdict")).select("doc_id", "verdict.*")
