"""Hard negatives: vectors nearly as close to an anchor as its positives are, but with another label.

Vectors are dealt out in blocks.  Each block is searched through an inverted
multi-index: one codebook for each half of the vectors, whose pairs of entries
form cells.  A heap visits the cells from the highest score that any of their
vectors can reach, and a search ends once no cell left can change its result.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyload.llm.texts import written

#: Vectors of a block, and anchors that search it together, at most or nearly so.
BLOCK = 1 << 14

#: Vectors of a block that more tasks are not worth.
SMALL = 1 << 11

#: Entries of each codebook.
CODES = 8

#: Vectors of a block that its codebooks are fitted to.  All vectors are indexed.
FITTED = 1 << 11

#: Vectors that are scored at a time.
SCORED = 1 << 9


class Index:
    """An inverted multi-index over whole-numbered vectors (one a row)."""

    def __init__(self, vectors: np.ndarray):
        half = vectors.shape[1] // 2
        self.halves = (slice(0, half), slice(half, None))
        self.codes, self.radii, entries = [], [], []
        for part in self.halves:
            points = vectors[:, part]
            codes = fit_codes(points[:: -(-len(points) // FITTED)])
            apart = distances(points, codes)
            entry = apart.argmin(1)
            radius = np.zeros(len(codes))
            np.maximum.at(radius, entry, np.linalg.norm(points - codes[entry], axis=1))
            self.codes.append(codes)
            self.radii.append(radius)
            entries.append(entry)
        cell = entries[0] * len(self.codes[1]) + entries[1]
        self.order = np.argsort(cell, kind="stable")
        self.edges = np.searchsorted(cell[self.order], np.arange(len(self.codes[0]) * len(self.codes[1]) + 1))
        self.vectors = vectors[self.order]

    def visit(self, query: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """The cells by falling bound on their vectors' scores, as ranges of ``order``.

        A half of the query scores at most its product with the codebook entry
        plus its length times the radius around the entry.  The two lists of
        half scores are sorted, so the next best pair always lies beside a
        visited one.
        """
        sides = []
        for part, codes, radii in zip(self.halves, self.codes, self.radii, strict=True):
            bounds = codes @ query[part] + np.linalg.norm(query[part]) * radii
            order = np.argsort(-bounds)
            sides.append((bounds[order].tolist(), order.tolist()))
        (first, rows), (second, columns) = sides
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(second):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if not j and i + 1 < len(first):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
            cell = rows[i] * len(columns) + columns[j]
            start, end = self.edges[cell], self.edges[cell + 1]
            if end > start:
                # a little more than rounding can take away
                yield -bound * (1 + 1e-9 * np.sign(-bound)) + 1e-3, start, end

    def search(self, query: np.ndarray, least: Callable[[np.ndarray, np.ndarray], float]) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of vectors, complete down to the score that
        ``least`` asks for when it is shown what has been found so far."""
        at, scores, waiting, needed = [], [], [], -np.inf
        for bound, start, end in self.visit(query):
            if sum(e - s for s, e in waiting) >= SCORED:
                at += [self.order[s:e] for s, e in waiting]
                scores += [self.vectors[s:e] @ query for s, e in waiting]
                at, scores, waiting = [np.concatenate(at)], [np.concatenate(scores)], []
                needed = least(at[0], scores[0])
            if bound < needed:
                break
            waiting.append((start, end))
        at += [self.order[s:e] for s, e in waiting]
        scores += [self.vectors[s:e] @ query for s, e in waiting]
        return np.concatenate(at), np.concatenate(scores).astype(np.int64)


def distances(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Squared distances, but for a part that is the same for all codes."""
    return (codes**2).sum(1) - 2 * (points @ codes.T)


def fit_codes(points: np.ndarray, rounds: int = 8) -> np.ndarray:
    """k-means with CODES centres at most, started from points far apart."""
    codes = points[:1]
    nearest = ((points - codes[0]) ** 2).sum(1)
    while len(codes) < CODES and nearest.max() > 0:
        codes = np.vstack([codes, points[nearest.argmax()]])
        nearest = np.minimum(nearest, ((points - codes[-1]) ** 2).sum(1))
    for _ in range(rounds):
        entry = distances(points, codes).argmin(1)
        sums, counts = np.zeros_like(codes), np.bincount(entry, minlength=len(codes))
        np.add.at(sums, entry, points)
        codes = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], codes)
    return codes


def first(keys: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores, ties by smaller key."""
    if len(scores) > count:
        some = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    else:
        some = np.arange(len(scores))
    return some[np.lexsort((keys[some], -scores[some]))][:count]


def read_items(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors; of rows that repeat an id the first by label and vector."""
    rows = table.combine_chunks()
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    vectors = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype(np.float64)
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*vectors.T[::-1], labels, ids))
        order = order[np.r_[True, np.diff(ids[order]) != 0]]
        ids, labels, vectors = ids[order], labels[order], vectors[order]
    return ids, labels, vectors


def find_positives(items: pa.Table, anchors: pa.Table, count: int) -> Iterator[tuple]:
    """Each anchor's ``count`` best vectors of its own label in one block: (anchor id, id, score)."""
    ids, labels, vectors = read_items(items)
    by_label = {}
    for anchor, label, query in zip(*read_items(anchors)):
        if label not in by_label:
            own = np.flatnonzero(labels == label)
            by_label[label] = own, Index(vectors[own]) if len(own) else None
        own, index = by_label[label]
        if index is None:
            continue

        def least(at: np.ndarray, scores: np.ndarray) -> float:
            # one more, as the anchor itself may be among them
            return np.partition(scores, -count - 1)[-count - 1] if len(scores) > count else -np.inf

        at, scores = index.search(query, least)
        other = ids[own[at]] != anchor
        at, scores = own[at][other], scores[other]
        for i in first(ids[at], scores, count):
            yield anchor, ids[at[i]], scores[i]


def find_negatives(items: pa.Table, anchors: pa.Table, positives: dict, count: int, low: int, high: int) -> Iterator[tuple]:
    """For each anchor and positive the ``count`` best vectors of another label
    in one block whose scores lie in the positive's window."""
    ids, labels, vectors = read_items(items)
    index = Index(vectors)
    for anchor, label, query in zip(*read_items(anchors)):
        windows = [(i, score, -(-low * score // 100), high * score // 100) for i, score in positives[anchor]]
        windows = [w for w in windows if w[2] <= w[3]]
        if not windows:
            continue

        def inside(scores: np.ndarray, window: tuple) -> np.ndarray:
            return np.flatnonzero((scores >= window[2]) & (scores <= window[3]))

        def least(at: np.ndarray, scores: np.ndarray) -> float:
            scores = scores[labels[at] != label]
            needed = []
            for window in windows:
                held = scores[inside(scores, window)]
                needed.append(np.partition(held, -count)[-count] if len(held) >= count else window[2])
            return min(needed)

        at, scores = index.search(query, least)
        other = labels[at] != label
        at, scores = at[other], scores[other]
        for window in windows:
            held = inside(scores, window)
            for i in held[first(ids[at[held]], scores[held], count)]:
                yield anchor, window[0], window[1], ids[at[i]], scores[i]


def whole_numbers(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null if a component is null or not finite,
    or if a score with the vector might not fit in 53 bits."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).try_cast("int"))
    length = F.aggregate(vector, F.lit(0.0), lambda total, x: total + (x.cast("double") * scale) ** 2)
    # null, infinite and NaN components make the length null, infinite or NaN
    return F.when(length < float(1 << 52), scaled)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    window: Sequence[int] = (80, 100),
    scale: int = 256,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """The hard negatives of every row for which ``is_anchor`` holds.

    Components times ``scale`` are rounded down, so that scores, the inner
    products, are whole and exact.  Higher scores come first and ties go by
    smaller id.  An anchor's positives are its first ``positives`` other rows
    with the same label.  The negatives of a positive are the first
    ``negatives`` rows with another label whose score is from ``window[0]`` to
    ``window[1]`` percent of the positive's.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, or with a null or infinite component
    or NaN, take no part, nor do vectors without components or so long that
    their scores are no exact doubles (about 2^26 after scaling).  Vectors of
    different lengths never meet.  Of rows that repeat an id, the first by
    label and vector counts.  An empty table gives no rows.

    Each block of vectors meets each block of anchors in a task of its own, so
    memory is bounded, and one vector or label that very many rows share is
    spread over all blocks.
    """
    session = vectors.sparkSession
    numbers = whole_numbers(F.col(vector), scale)
    chosen = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label).cast("int").alias("label"), numbers.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")
    )
    items = written(chosen.dropna().filter(F.size("vector") > 0).withColumn("size", F.size("vector")), "negative-items")
    count, anchors = items.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    cores = session.sparkContext.defaultParallelism
    blocks = max(-(-count // BLOCK), min(cores, -(-count // SMALL)), 1)
    turns = max(-(-anchors // BLOCK), 1)

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row in the block of its id, once for each block of the other side."""
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        )

    where = ["size", "block", "turn"]
    searched = dealt(items.select("id", "label", "vector", "size"), "block", blocks, "turn", turns).groupBy(*where)

    def table(rows: Iterator[tuple], names: Sequence[str]) -> pa.Table:
        columns = list(zip(*rows, strict=True)) or [[]] * len(names)
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns, strict=True)})

    def positives_of(rows: pa.Table, asking: pa.Table) -> pa.Table:
        found = find_positives(rows, asking, positives) if len(rows) and len(asking) else ()
        return table(found, ["anchor_id", "positive_id", "positive_score"])

    def negatives_of(rows: pa.Table, asking: pa.Table) -> pa.Table:
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        if not len(rows) or not len(asking):
            return table((), names)
        held = {i: [(p["id"], p["score"]) for p in some] for i, some in zip(asking["id"].to_pylist(), asking["positives"].to_pylist())}
        return table(find_negatives(rows, asking, held, negatives, *window), names)

    asking = items.filter("anchor").select("id", "label", "vector", "size")
    near = searched.cogroup(dealt(asking, "turn", turns, "block", blocks).groupBy(*where)).applyInArrow(
        positives_of, "anchor_id long, positive_id long, positive_score long"
    )
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    best = near.withColumn("place", place).filter(F.col("place") <= positives)
    lists = best.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")
    )
    known = written(asking.join(lists, "id"), "negative-anchors")
    hard = searched.cogroup(dealt(known, "turn", turns, "block", blocks).groupBy(*where)).applyInArrow(
        negatives_of, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    )
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    ranked = hard.withColumn("rank", rank).filter(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
