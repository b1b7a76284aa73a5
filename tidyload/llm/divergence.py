"""How far the sources of a language differ in the words they use.

Word counts are compared in segment trees over the terms.  Trees are
hash-consed: equal subtrees are one node, whichever sources they come from, so
two trees are walked together and every pair of nodes is priced once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyload.llm.texts import read_table, utf8, written

#: Lower-cases A-Z and turns all other ASCII characters but a-z into spaces.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()

#: Bytes of a text that are split into terms at a time.
PIECE = 1 << 20

#: Different terms and groups that a task counts before it hands the counts on.
HELD = 1 << 19

#: Counts (terms times groups) whose trees one task builds at a time.
CELLS = 1 << 17

#: Parts of a whole that shares are measured in.
UNIT = 1_000_000_000


def term_pieces(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, PIECE bytes or so at a time."""
    plain = text.translate(LETTERS)
    start = 0
    while start < len(plain):
        end = plain.find(b" ", start + PIECE)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


def count_terms(docs: DataFrame) -> DataFrame:
    """Columns ``lang``, ``source``, ``term``, ``n`` (occurrences) and ``docs``
    (documents with the term), summed within tasks as far as memory allows."""

    def rows(counts: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, documents) in counts.items():
            terms = list(n)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.repeat(pa.scalar(lang, pa.string()), len(terms)),
                    pa.repeat(pa.scalar(source, pa.string()), len(terms)),
                    pa.array(terms, pa.binary()).cast(pa.string()),
                    pa.array(n.values(), pa.int64()),
                    pa.array([documents[t] for t in terms], pa.int64()),
                ],
                names=["lang", "source", "term", "n", "docs"],
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple, tuple[Counter, Counter]] = {}
        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), utf8(batch["text"])):
                n, documents = counts.setdefault((lang, source), (Counter(), Counter()))
                seen: set[bytes] = set()
                for terms in term_pieces(text):
                    n.update(terms)
                    seen.update(terms)
                documents.update(seen)
            if sum(len(n) for n, _ in counts.values()) > HELD:
                yield from rows(counts)
                counts = {}
        yield from rows(counts)

    return docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")


class Trees(NamedTuple):
    """Hash-consed segment trees over the same terms."""

    leaves: np.ndarray  # the count of each different leaf; -1 fills trees up beyond the last term
    joins: list[tuple[np.ndarray, np.ndarray]]  # from the leaves up: left and right child of each different node
    roots: np.ndarray  # the root of each tree


def grow_trees(counts: np.ndarray) -> Trees:
    """One tree for each row of a table of counts by group and term."""
    groups, terms = counts.shape
    filled = np.full((groups, 1 << max(0, terms - 1).bit_length()), -1, np.int64)
    filled[:, :terms] = counts
    leaves, nodes = np.unique(filled, return_inverse=True)
    nodes, joins = nodes.reshape(filled.shape), []
    while nodes.shape[1] > 1:
        size = nodes.max() + 1
        pairs, above = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
        joins.append((pairs // size, pairs % size))
        nodes = above.reshape(groups, -1)
    return Trees(leaves, joins, nodes[:, 0])


class Walk(NamedTuple):
    """Pairs of trees walked together down to their leaves.

    Each level lists the different pairs of nodes that meet there; ``below``
    leads from those of one level to their left and right ones in the next.
    """

    pair: np.ndarray  # which two trees each pair of leaves is from
    left: np.ndarray  # count in the first tree
    right: np.ndarray  # count in the second tree
    times: np.ndarray  # terms at which this pair of leaves meets
    below: list[np.ndarray]


def walk_trees(trees: Trees, first: np.ndarray, second: np.ndarray) -> Walk:
    """Walk each tree of ``first`` together with the one of ``second`` at the same place."""
    a, b = trees.roots[first], trees.roots[second]
    pair, times, below = np.arange(len(a)), np.ones(len(a), np.int64), []
    for left, right in reversed(trees.joins):
        a, b = np.concatenate([left[a], right[a]]), np.concatenate([left[b], right[b]])
        size = max(a.max(), b.max()) + 1
        met, places = np.unique((np.tile(pair, 2) * size + a) * size + b, return_inverse=True)
        times = np.bincount(places, np.tile(times, 2)).astype(np.int64)
        pair, a, b = met // (size * size), met // size % size, met % size
        below.append(places.reshape(2, -1))
    return Walk(pair, trees.leaves[a], trees.leaves[b], times, below)


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(UNIT * (count + 1) / total) in whole numbers, three digits at a time."""
    found, rest = np.zeros_like(count), count + 1
    for _ in range(3):
        rest = rest * 1000
        found, rest = found * 1000 + rest // total, rest % total
    return found + 1


def excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def price_pairs(trees: Trees, totals: np.ndarray, terms: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """First group, second group and the summed excess of the first over the
    second, for all ordered pairs of trees but the last, which is the language's."""
    groups = len(totals) - 1
    width = 1 << max(0, terms - 1).bit_length()
    some = max(1, (1 << 20) // width)
    firsts, seconds = np.triu_indices(groups, 1)
    for start in range(0, len(firsts), some):
        a, b = firsts[start : start + some], seconds[start : start + some]
        walk = walk_trees(trees, a, b)
        real = walk.left >= 0
        pair, times = walk.pair[real], walk.times[real]
        p, q = share(walk.left[real], totals[a][pair]), share(walk.right[real], totals[b][pair])
        forth, back = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
        np.add.at(forth, pair, excess(p, q) * times)
        np.add.at(back, pair, excess(q, p) * times)
        yield a, b, forth
        yield b, a, back


def top_terms(trees: Trees, totals: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, term and excess over the language, the last tree, of the terms
    that a group uses more; the ``limit`` largest of each group, ties by term.

    The walk prices each pair of leaves once.  Only ways down to pairs that
    are among the largest are then followed to their terms.
    """
    groups = np.arange(len(totals) - 1)
    walk = walk_trees(trees, groups, np.full(len(groups), len(groups)))
    real = walk.left > 0
    value = np.full(len(walk.pair), -1, np.int64)
    p, q = share(walk.left[real], totals[walk.pair[real]]), share(walk.right[real], totals[-1:])
    value[real] = np.where(p > q, excess(p, q), -1)

    order = np.lexsort((-value, walk.pair))
    before = np.cumsum(walk.times[order]) - walk.times[order]
    first = np.searchsorted(walk.pair[order], groups)
    within = before - before[first][walk.pair[order]] < limit
    least = np.full(len(groups), np.iinfo(np.int64).max)
    np.minimum.at(least, walk.pair[order][within], value[order][within])
    least = np.maximum(least, 0)

    best = [value]
    for places in reversed(walk.below):
        best.append(np.maximum(best[-1][places[0]], best[-1][places[1]]))
    at = group = groups
    term = np.zeros(len(groups), np.int64)
    at, group, term = (x[best[-1] >= least] for x in (at, group, term))
    for places, values in zip(walk.below, best[-2::-1], strict=True):
        at, group, term = np.concatenate([places[0][at], places[1][at]]), np.tile(group, 2), np.concatenate([2 * term, 2 * term + 1])
        kept = values[at] >= least[group]
        at, group, term = at[kept], group[kept], term[kept]
    order = np.lexsort((term, -value[at], group))
    group, term, found = group[order], term[order], value[at][order]
    kept = np.arange(len(group)) - np.searchsorted(group, groups)[group] < limit
    return group[kept], term[kept], found[kept]


COMPARED = "lang string, source string, part string, item string, value long"


def compare_block(rows: pa.Table, language: pa.Table, limit: int) -> pa.Table:
    """Partial sums of all pairs of sources and the top terms over one block of terms."""
    lang, sources, totals = (language[name][0].as_py() for name in ("lang", "sources", "totals"))
    names, totals = pa.array(sources, pa.string()), np.array(totals, np.int64)
    terms = pc.unique(rows["term"]).cast(pa.binary()).sort()
    counts = np.zeros((len(totals), len(terms)), np.int64)
    group = pc.index_in(rows["source"], names).to_numpy()
    np.add.at(counts, (group, pc.index_in(rows["term"].cast(pa.binary()), terms).to_numpy()), rows["n"].to_numpy())
    counts[-1] = counts.sum(0)
    trees = grow_trees(counts)
    found = [(names.take(pa.array(a)), "pair", names.take(pa.array(b)), value) for a, b, value in price_pairs(trees, totals, len(terms))]
    group, term, value = top_terms(trees, totals, limit)
    found.append((names.take(pa.array(group)), "term", terms.take(pa.array(term)).cast(pa.string()), value))
    return pa.concat_tables(
        pa.table(
            {
                "lang": pa.repeat(pa.scalar(lang, pa.string()), len(value)),
                "source": source,
                "part": pa.repeat(pa.scalar(part, pa.string()), len(value)),
                "item": item,
                "value": pa.array(value, pa.int64()),
            }
        )
        for source, part, item, value in found
    )


def compare_sources(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """What sets each source apart within its language.

    ``docs`` has ``text``, ``lang`` and ``source``; a null in any of them
    counts as an empty string.  Terms are runs of letters A-Z and non-ASCII
    characters, A-Z in lower case, that ``least_docs`` documents of the
    language have.  With a count of n, a total of N over V terms, a term's
    share is 1 + floor(10^9 * (n + 1) / (N + V)).  A share p exceeds a share q
    by floor((p - q)^2 / q).

    For each ``lang`` and ``source``, ``part`` is

    * ``pair``: ``item`` is another source of the language and ``value`` the
      excess over that source, summed over all terms; 0 without terms;
    * ``term``: ``item`` is a term that the source uses more than the whole
      language does and ``value`` its excess; the ``top`` largest.

    ``rank`` counts from 1 within each part, larger values first, then by
    item.  An empty table gives an empty result.

    The result has a row for every pair of sources in a language, so sources
    should be named collections rather than single websites.  Terms are dealt
    out in blocks; a task holds the counts of one block.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # one shuffle serves both sums
    by_term = count_terms(texts).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    in_lang = F.sum("docs").over(Window.partitionBy("lang", "term"))
    kept = written(by_term.withColumn("in_lang", in_lang).filter(F.col("in_lang") >= least_docs).select("lang", "term", "source", "n"), "source-terms")

    used = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = texts.select("lang", "source").distinct().join(used, ["lang", "source"], "left").fillna(0, ["n"])
    listed = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("groups"), F.sum("n").alias("n"))
    size = kept.groupBy("lang").agg(F.count_distinct("term").alias("v"))
    languages = written(
        listed.join(size, "lang", "left")
        .fillna(0, ["v"])
        .select(
            "lang",
            F.col("groups.source").alias("sources"),
            F.concat(F.transform("groups.n", lambda n: n + F.col("v")), F.array(F.col("n") + F.col("v"))).alias("totals"),
            F.ceil(F.col("v") * (F.size("groups") + 1) / CELLS).cast("int").alias("blocks"),
        ),
        "source-languages",
    )

    block = F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block")
    dealt = kept.join(languages.select("lang", "blocks"), "lang").select("lang", block, "term", "source", "n")
    heads = languages.filter("blocks > 0").select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "sources", "totals")

    def compare(rows: pa.Table, head: pa.Table) -> pa.Table:
        return compare_block(rows, head, top) if len(rows) else pa.table({n: pa.array([], t) for n, t in kinds.items()})

    kinds = {name: pa.int64() if kind == "long" else pa.string() for name, kind in (c.split() for c in COMPARED.split(", "))}
    parts = dealt.groupBy("lang", "block").cogroup(heads.groupBy("lang", "block")).applyInArrow(compare, COMPARED)
    # pairs without terms add nothing
    source, item = (F.explode("sources").alias(name) for name in ("source", "item"))
    nothing = languages.select("lang", source, "sources").select("lang", "source", F.lit("pair").alias("part"), item, F.lit(0).cast("long").alias("value"))
    summed = parts.unionByName(nothing.filter("source != item")).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    pairs = summed.filter("part = 'pair'").withColumn("rank", rank)
    terms = summed.filter("part = 'term'").withColumn("rank", rank).filter(F.col("rank") <= top)
    return pairs.unionByName(terms)


def compare_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How each source of the documents differs from others of its language and from the language."""
    return compare_sources(read_table(spark, folder, "documents"))
