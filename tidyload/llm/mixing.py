"""Mixing sources to target weights by whole token blocks."""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyload.llm.texts import Apart, read_table, word_count, written

#: Slices of each source's document order that are summed on their own.
CELLS = 1024


def capped_targets(sizes: Sequence[int], weights: Sequence[float], total: float, repeats: float) -> list[float]:
    """Split ``total`` by weight, but give no source over ``repeats`` times its
    size; what a capped source leaves is shared again among the others."""
    targets = [0.0] * len(sizes)
    open_ = set(range(len(sizes)))
    left = total
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > repeats * sizes[i]}
        for i in full or open_:
            targets[i] = repeats * sizes[i] if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def apportion(targets: Sequence[float], blocks: int) -> list[int]:
    """Deal ``blocks`` equal blocks to the targets by Sainte-Laguë: each next
    block goes to the highest quotient target / (2 * blocks held + 1), the
    first of the list on a tie.

    All targets start from their quotients by one common divisor, rounded.
    With n targets, the divisor total / (blocks - n / 2) gives at most
    ``blocks`` in sum and at least ``blocks`` - n, so these are blocks that go
    to the highest quotients and at most n are left to deal one by one.
    """
    total = sum(map(Fraction, targets))
    if not total:
        return [0] * len(targets)
    doubled = max(0, 2 * blocks - sum(t > 0 for t in targets))
    held = [int((Fraction(t) * doubled / total + 1) / 2) for t in targets]
    queue = [(-Fraction(t) / (2 * n + 1), i) for i, (t, n) in enumerate(zip(targets, held, strict=True)) if t]
    heapq.heapify(queue)
    for _ in range(blocks - sum(held)):
        _, i = queue[0]
        held[i] += 1
        heapq.heapreplace(queue, (-Fraction(targets[i]) / (2 * held[i] + 1), i))
    return held


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    share: float,
    repeats: int = 2,
    block: int = 128,
    shards: int = 24,
    seed: int = 0,
) -> DataFrame:
    """Say how many words of every document the mix takes.

    Sources, in code point order with null last, take ``weights`` in turn and
    share ``share`` times all words; no source gives over ``repeats`` times
    its own.  The mix is dealt out in blocks of ``block`` words: each of the
    ``shards`` shards gets a whole number of blocks from each source, and
    the quotas of the first k shards always are the best whole-block fit.
    Each source fills its blocks from its documents in a seeded order,
    starting over when they run out, so only the document at the end of the
    quota is cut.

    Adds ``size`` (words; null text: 0), ``source_size``, ``target``,
    ``taken`` and ``mix_shards``, the shard where each copy of the document
    begins; columns of the same names are replaced.  Reruns give the same
    rows.  Rows that repeat an id count one by one.

    The totals per source pass through the driver: one row per source.
    """
    bits = CELLS.bit_length() - 1
    apart = Apart(docs)
    rows = apart.rows.withColumns(
        {
            # a null source has a key of its own
            "key": F.coalesce(F.concat(F.lit("="), apart["source"]), F.lit("")),
            "size": word_count(apart["text"]),
            "spot": F.xxhash64(F.lit(seed), apart["doc_id"], apart["text"]),
        }
    ).withColumn("cell", F.shiftrightunsigned("spot", 64 - bits))

    cells = written(rows.groupBy("key", "cell").agg(F.sum("size").alias("words")), "mix-cells")
    sources = sorted(
        ((r.key, r.words) for r in cells.groupBy("key").agg(F.sum("words").alias("words")).collect()),
        key=lambda r: (r[0] == "", r[0].encode()),
    )
    sizes = [words for _, words in sources]
    own = [weights[i % len(weights)] for i in range(len(sources))]
    targets = capped_targets(sizes, own, share * sum(sizes), repeats)
    blocks = round(sum(targets) / block)
    quotas = [apportion(targets, blocks * (s + 1) // shards) for s in range(shards)]
    plan = docs.sparkSession.createDataFrame(
        [
            (k, size, float(t), [min(q[i] * block, repeats * size) for q in quotas])
            for i, ((k, size), t) in enumerate(zip(sources, targets, strict=True))
        ],
        "key string, source_size long, target double, ends array<long>",
    )

    earlier = Window.partitionBy("key").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select("key", "cell", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("first")).join(
        plan, "key"
    )
    inside = Window.partitionBy("key", "cell").orderBy("spot", "size")
    running = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = rows.join(starts, ["key", "cell"]).withColumn("start", F.col("first") + running - F.col("size"))
    # where each copy begins in its source's endless stream, and how much of it lies before the quota's end
    copies = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda p: F.col("start") + p * F.col("source_size"))
    quota = F.element_at("ends", -1)
    copies = F.filter(copies, lambda at: (at < quota) & (F.col("size") > 0))
    taken = F.aggregate(copies, F.lit(0).cast("long"), lambda sum_, at: sum_ + F.least(F.col("size"), quota - at))
    shard = F.transform(copies, lambda at: F.size(F.filter("ends", lambda end: end <= at)))
    return apart.restore(
        placed,
        {
            "size": F.col("size"),
            "source_size": F.col("source_size"),
            "target": F.col("target"),
            "taken": taken,
            "mix_shards": shard,
        },
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with source weights 3, 1, 2 takes of every document,
    with one and a half times all words in total."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, (3, 1, 2), 1.5).select("doc_id", "size", "source_size", "target", "taken", "mix_shards")


def mixed_copies(docs: DataFrame, weights: Sequence[float], share: float, repeats: int = 2) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mix takes it, with
    the columns of ``docs``.  Documents stay whole; the one that a quota cuts
    is in if at least half of it is taken.  Documents without words are in no mix.
    """
    apart = Apart(docs)
    inner = apart.rows.select(
        F.struct("*").alias("row"), *[apart[name].alias(name) for name in ("doc_id", "source", "text")]
    )
    mixed = mix_sources(inner, weights, share, repeats)
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return apart.restore(mixed.select("row.*", F.explode(F.array_repeat(F.lit(1), copies))))
