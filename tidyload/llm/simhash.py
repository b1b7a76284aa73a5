"""Near-duplicates by SimHash fingerprints, paired with a binary trie self-join."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.llm.components import component_labels
from tidyload.llm.texts import Apart, read_table, text_function, written

#: Shingles hashed at a time, so that very long texts take bounded memory.
CHUNK = 1 << 16

#: Bits in which linked fingerprints may differ.
MAX_DIFFERING = 2

#: Fingerprints of a trie cell that one task walks; fuller cells are paired by shared one-bit neighbours.
CELL = 256


def fingerprint(text: bytes | None, shingle: int, seed: int = 42) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number.

    A-Z are lower-cased and words stand apart by ASCII white space.  Repeated
    shingles count each time; a text with fewer words is one shingle and one
    without words, or null, gives 0.  A bit is 1 if more than half of the
    shingles' XXH64 hashes have it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for first in range(0, count, CHUNK):
        part = words[first : first + CHUNK + shingle - 1]
        joined = b" ".join(part)
        ends = np.cumsum([len(w) + 1 for w in part])
        starts = [0, *ends[:-1].tolist()]
        last = (ends[shingle - 1 :] - 1).tolist() or [len(joined)]
        hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, last)], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(ones * 2 > count, bitorder="little")
    return int(bits.view(np.int64)[0])


def simhash(text: Column, shingle: int) -> Column:
    """Column form of ``fingerprint``."""
    return text_function(lambda t: (fingerprint(t, shingle),), "fingerprint long")(text).getField("fingerprint")


def trie_pairs(codes: np.ndarray, exact_bits: int, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of ``codes`` that agree in their first
    ``exact_bits`` bits and differ in ``budget`` bits at most.

    ``codes`` are sorted, distinct and unsigned, so a node of their binary
    trie is a range of positions.  Node pairs descend together one bit at a
    time, starting from each shared prefix paired with itself.  Children on
    different sides add a differing bit; a pair over the budget is pruned
    with everything below it.
    """
    prefix = codes >> np.uint64(64 - exact_bits)
    edges = np.flatnonzero(np.r_[True, prefix[1:] != prefix[:-1], True])
    low, high = edges[:-1], edges[1:]
    full = high - low > 1
    a0, a1 = low[full], high[full]
    b0, b1, differing = a0, a1, np.zeros(len(a0), np.int8)
    for bit in range(63 - exact_bits, -1, -1):
        ones = np.r_[0, np.cumsum((codes >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)]
        a, b = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        crossing = differing < budget
        mirrored = crossing & (a0 != b0)  # a node paired with itself crosses once
        a0, a1, b0, b1, differing = (
            np.concatenate(x)
            for x in (
                (a0, a, a0[crossing], a[mirrored]),
                (a, a1, a[crossing], a1[mirrored]),
                (b0, b, b[crossing], b0[mirrored]),
                (b, b1, b1[crossing], b[mirrored]),
                (differing, differing, differing[crossing] + 1, differing[mirrored] + 1),
            )
        )
        alive = (a1 > a0) & (b1 > b0) & ((a0 != b0) | (a1 - a0 > 1))
        a0, a1, b0, b1, differing = a0[alive], a1[alive], b0[alive], b1[alive], differing[alive]
    return a0, b0


def fronted(code: Column, front: tuple[int, int]) -> Column:
    """``code`` with two of its four 16-bit blocks moved to the front."""
    blocks = [*front, *(i for i in range(4) if i not in front)]
    moved = [
        F.shiftleft(F.shiftrightunsigned(code, 48 - 16 * block).bitwiseAND(F.lit(0xFFFF)), 48 - 16 * place)
        for place, block in enumerate(blocks)
    ]
    return moved[0].bitwiseOR(moved[1]).bitwiseOR(moved[2]).bitwiseOR(moved[3])


def near_links(nodes: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints (column ``code``)
    differing in at most MAX_DIFFERING bits.

    Two codes that differ in two bits agree in at least two of their four
    16-bit blocks.  The trie is therefore built six times, with each pair of
    blocks in front, and searched below shared 32-bit prefixes only; such a
    prefix is a cell, and cells are spread over the cluster.

    A crowded cell, as a large group of near copies makes one, is not walked
    in one task.  Its codes meet at codes one bit away: any two codes that
    differ in two bits have such a neighbour in common, and at most 65 codes
    share one.
    """
    turns = F.array(
        *[F.struct(F.lit(i).alias("turn"), fronted(F.col("code"), f).alias("key")) for i, f in enumerate(combinations(range(4), 2))]
    )
    keyed = nodes.select("code", F.explode(turns).alias("at")).select(
        "code", "at.turn", "at.key", F.shiftrightunsigned("at.key", 32).alias("cell")
    )
    shared = written(keyed.groupBy("turn", "cell").count().filter("count > 1"), "simhash-cells")
    paired = keyed.join(shared, ["turn", "cell"])

    sparse = paired.filter(F.col("count") <= CELL).select("turn", "cell", "key", "code")
    by_trie = sparse.repartition("turn", "cell").sortWithinPartitions("turn", "cell").mapInArrow(walk_cells, "a long, b long")

    crowded = paired.filter(F.col("count") > CELL).select("code").distinct()
    one_bit_away = F.array("code", *[F.col("code").bitwiseXOR(F.lit(int(np.int64(np.uint64(1 << i).view(np.int64))))) for i in range(64)])
    met = crowded.select("code", F.explode(one_bit_away).alias("at")).groupBy("at").agg(F.collect_list("code").alias("codes"))
    by_neighbour = met.filter(F.size("codes") > 1).select(F.array_min("codes").alias("a"), F.explode("codes").alias("b"))
    return by_trie.unionByName(by_neighbour.filter("a != b").distinct())


def walk_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trie pairs of rows sorted by ``turn`` and ``cell``, a batch at a time;
    a cell that may go on in the next batch waits for it."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        turn, cell = rows["turn"].to_numpy(), rows["cell"].to_numpy()
        whole = len(rows) - int(((turn == turn[-1]) & (cell == cell[-1])).sum()) if len(rows) else 0
        yield from linked(rows.slice(0, whole))
        held = next(iter(rows.slice(whole).to_batches()), None)
    if held is not None:
        yield from linked(pa.Table.from_batches([held]))


def linked(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    turn, key, code = (rows[c].to_numpy() for c in ("turn", "key", "code"))
    for t in np.unique(turn):
        keys = key[turn == t].view(np.uint64)
        order = np.argsort(keys)
        codes = code[turn == t][order]
        a, b = trie_pairs(keys[order], 32, MAX_DIFFERING)
        yield pa.RecordBatch.from_arrays([pa.array(codes[a]), pa.array(codes[b])], names=["a", "b"])


def near_duplicates(docs: DataFrame, shingle: int = 3, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (long) and
    ``component_id``, the smallest id reachable over fingerprints that differ
    in at most MAX_DIFFERING bits, the row's own included.

    Equal fingerprints are one trie entry, so exact copies cost nothing more.
    Null and wordless texts share the fingerprint 0 and are linked like any
    other.  A null id never is the smallest; an empty table gives no rows.
    """
    prints = written(docs.select(F.col(id_column).alias("id"), simhash(F.col(text), shingle).alias("code")), "simhash-prints")
    nodes = written(prints.groupBy("code").agg(F.min("id").alias("first")), "simhash-codes")
    labels = component_labels(near_links(nodes.select("code")))
    joined = nodes.join(labels, F.col("code") == F.col("node"), "left").select("code", "first", F.coalesce("label", "code").alias("label"))
    smallest = joined.groupBy("label").agg(F.min("first").alias("component_id"))
    groups = written(joined.join(smallest, "label").select("code", "component_id"), "simhash-groups")
    return prints.join(groups, "code").select(F.col("id").alias(id_column), F.col("code").alias("fingerprint"), "component_id")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def one_of_each(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group one row
    stays, unchanged, the one with the smallest id.  Rows that repeat an id
    count one by one, and rows without an id come last."""
    apart = Apart(docs)
    # written out, so that the numbers of the rows stay the same
    rows = written(apart.rows.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    key = F.struct(apart["doc_id"].isNull().alias("missing"), apart["doc_id"].alias("doc_id"), "row")
    groups = near_duplicates(rows.select(key.alias("key"), apart["text"].alias("text")), shingle, id_column="key")
    dropped = written(groups.filter("key.row != component_id.row").select("key.row"), "near-duplicates")
    return apart.restore(rows.join(dropped, "row", "left_anti"))
