"""Token ids packed into fixed-length training rows."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.llm.texts import read_table, utf8, written

#: How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Tokens gathered before they are packed together; this bounds a task's memory.
GATHERED = 1 << 22

#: Characters that the tokenizer takes at a time; longer texts are cut at white space.
PIECE = 1 << 16


@cache
def encoder(vocabulary: str):
    """The byte-level tokenizer of a rank file, loaded once per Python process."""
    import tiktoken

    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into rows of ``capacity``: the longest first, each into the
    fullest row that still has room, or a new one.

    A segment tree over the free space 0 to ``capacity`` holds how many rows
    have that much left, so the tightest fit is found in logarithmic time.
    """
    leaves = 1 << capacity.bit_length()
    tree = [0] * (2 * leaves)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rows: list[list[int]] = []

    def change(room: int, by: int) -> None:
        node = leaves + room
        while node:
            tree[node] += by
            node >>= 1

    def tightest(room: int) -> int | None:
        """The least free space of at least ``room`` that some row has."""
        node = leaves + room
        if tree[node]:
            return room
        while node > 1:
            if not node & 1 and tree[node + 1]:
                node += 1
                while node < leaves:
                    node = 2 * node if tree[2 * node] else 2 * node + 1
                return node - leaves
            node >>= 1
        return None

    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        size = lengths[item]
        room = tightest(size)
        if room is None:
            row, room = len(rows), capacity
            rows.append([])
        else:
            row = by_room[room].pop()
            change(room, -1)
        rows[row].append(item)
        by_room[room - size].append(row)
        change(room - size, 1)
    return rows


PACKED = (
    "token_ids array<int>, segment_ends array<int>, position_ids array<int>, "
    "doc_ids array<long>, doc_offsets array<long>, n_tokens int"
)


def pack_tokens(docs: DataFrame, vocabulary: str, row_length: int = 2048, end: int = 50256) -> DataFrame:
    """Tokenize whole texts and pack them into rows of ``row_length`` ids.

    Every text ends with the id ``end``.  One row of the result is one row of
    the training matrix: ``token_ids``, filled up with ``end``;
    ``segment_ends``, the cumulative lengths of its segments from 0;
    ``position_ids``, which start again at 0 in every segment and in the
    filling; ``doc_ids`` and ``doc_offsets``, the document of each segment
    and the segment's first token there; ``n_tokens`` without the filling.

    A document longer than a row becomes several segments and no token is
    lost: its segments by offset give back its ids.  An empty text is its end
    id alone, a null text is left out.  Documents are packed within their
    input partition, GATHERED tokens at a time, so nothing is shuffled.
    """

    def tokens(text: str) -> np.ndarray:
        parts, start = [], 0
        encode = encoder(vocabulary).encode_ordinary
        while len(text) - start > PIECE:
            # before a single space between other characters, where a token always begins
            cut = next((i for i in range(start + PIECE, start, -1) if text[i] == " " and text[i - 1].isalnum() and text[i + 1 : i + 2].isalnum()), 0)
            if not cut:
                break
            parts.append(encode(text[start:cut]))
            start = cut
        parts.append(encode(text[start:]))
        parts.append([end])
        return np.concatenate([np.array(p, np.int32) for p in parts])

    def pack(segments: list[tuple[int, int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        rows = best_fit_decreasing([len(s[2]) for s in segments], row_length)
        for first in range(0, len(rows), 256):
            made = []
            for row in rows[first : first + 256]:
                held = [segments[i] for i in row]
                sizes = [len(ids) for _, _, ids in held]
                filling = row_length - sum(sizes)
                made.append(
                    (
                        np.concatenate([*(ids for _, _, ids in held), np.full(filling, end, np.int32)]),
                        np.cumsum([0, *sizes], dtype=np.int32),
                        np.concatenate([np.arange(n, dtype=np.int32) for n in (*sizes, filling)]),
                        [doc for doc, _, _ in held],
                        [offset for _, offset, _ in held],
                        sum(sizes),
                    )
                )
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*made), kinds, strict=True)], names=names
            )

    ints, longs = pa.list_(pa.int32()), pa.list_(pa.int64())
    kinds = [ints, ints, ints, longs, longs, pa.int32()]
    names = [field.split()[0] for field in PACKED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments, gathered = [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), utf8(batch["text"])):
                ids = tokens(text.decode("utf-8", "replace"))
                for offset in range(0, len(ids), row_length):
                    segments.append((doc, offset, ids[offset : offset + row_length]))
                gathered += len(ids)
                if gathered >= GATHERED:
                    yield from pack(segments)
                    segments, gathered = [], 0
        if segments:
            yield from pack(segments)

    return docs.select(F.col("doc_id").cast("long"), "text").filter("text IS NOT NULL").mapInArrow(run, PACKED)


def write_packed(packed: DataFrame, folder: str) -> DataFrame:
    """Write packed rows as binary files that training code can map into memory.

    Every task writes three files of little-endian numbers to ``folder``, a
    path or address that all workers reach:

    * ``part-N.ids``: the matrix of token ids, 32 bits each, row by row;
    * ``part-N.ends``: the cumulative lengths of all segments over the whole
      matrix from 0, 64 bits each; the filling of a row is a segment too;
    * ``part-N.positions``: the matrix of position ids, 32 bits each, which
      start again at 0 in every segment.

    Returns a row for each part: ``part``, ``rows``, ``row_length`` and
    ``segments``.  A repeated task writes the same files again; a file has its
    name only once it is complete.  Tasks without rows write nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs
        from pyspark import TaskContext

        task = TaskContext.get()
        store, base = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        store.create_dir(base, recursive=True)
        name = f"{base}/part-{task.partitionId():05d}"
        kinds = ("ids", "ends", "positions")
        hidden = [f"{base}/.{kind}-{task.taskAttemptId()}" for kind in kinds]
        files = [store.open_output_stream(path) for path in hidden]
        rows = segments = length = done = 0
        files[1].write(np.zeros(1, "<i8").tobytes())
        for batch in batches:
            for ids, ends, positions in zip(batch["token_ids"], batch["segment_ends"], batch["position_ids"]):
                ids, ends, positions = (x.values.to_numpy() for x in (ids, ends, positions))
                length = len(ids)
                ends = np.unique(np.append(ends[1:], length)).astype("<i8")
                for file, values in zip(files, (ids.astype("<i4"), ends + done, positions.astype("<i4"))):
                    file.write(values.tobytes())
                rows, segments, done = rows + 1, segments + len(ends), done + length
        for file, path, kind in zip(files, hidden, kinds):
            file.close()
            if rows:
                store.move(path, f"{name}.{kind}")
            else:
                store.delete_file(path)
        if rows:
            values = {"part": task.partitionId(), "rows": rows, "row_length": length, "segments": segments}
            yield pa.RecordBatch.from_pydict({k: pa.array([v], pa.int64()) for k, v in values.items()})

    made = packed.select("token_ids", "segment_ends", "position_ids").mapInArrow(run, "part long, rows long, row_length long, segments long")
    return written(made, "packed-files")


def pack_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """All documents as packed rows of token ids.

    ``vocabulary`` is a rank file that every machine of the cluster has; by
    default the byte-level one for many languages in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return pack_tokens(read_table(spark, folder, "documents"), vocabulary)
