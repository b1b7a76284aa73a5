"""Text that was once read in the wrong encoding.

Two such accidents are undone: UTF-8 bytes read as windows-1252 (``é`` turned
into ``Ã©``) and windows-1252 bytes read as cp850 (``é`` turned into ``Ú``).  Both
leave valid text, so what is right is decided by how often each reading's
characters follow each other in good text.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Mapping

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ship this helper's code with the UDF, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NON_ASCII = r"[^\x00-\x7F]"


def _charset(codec: str) -> str:
    """The character of each byte; a byte without one is the control character of its number."""
    return "".join(bytes([b]).decode(codec, "ignore") or chr(b) for b in range(256))


WINDOWS, DOS = _charset("cp1252"), _charset("cp850")
_BYTES = {name: {c: b for b, c in enumerate(chars)} for name, chars in (("windows", WINDOWS), ("dos", DOS))}
# Only characters of the two charsets are counted, so there are under 100,000 pairs in any amount of text.
_COUNTED = frozenset(WINDOWS + DOS)


def _bytes_of(text: str, charset: str) -> bytes | None:
    table = _BYTES[charset]
    return bytes(table[c] for c in text) if all(c in table for c in text) else None


def readings(text: str) -> list[str]:
    """The text as it is, then what it was if either accident happened to it."""
    found = [text]
    once = _bytes_of(text, "windows")
    if once is not None:
        try:
            found.append(once.decode("utf-8"))
        except UnicodeDecodeError:
            pass
    once = _bytes_of(text, "dos")
    if once is not None:
        found.append("".join(WINDOWS[b] for b in once))
    return found


def pairs(text: str) -> Iterator[str]:
    """Each non-ASCII character with the one before it, which is left out if
    there is none or if it belongs to neither charset."""
    before = ""
    for c in text:
        if c > "\x7f":
            yield before + c
        before = c if c in _COUNTED else ""


def _counted_pairs(text: str | None) -> list[str]:
    return [p for p in pairs(text or "") if p[-1] in _COUNTED]


def count_pairs(good: DataFrame, text: str) -> dict[str, int]:
    """How often each pair of characters occurs in the column ``text`` of
    ``good``, a table of text known to be read rightly.  Pairs without a
    non-ASCII character say nothing and are left out."""
    found = F.udf(_counted_pairs, "array<string>", useArrow=True)(F.col(text))
    counts = good.where(F.col(text).rlike(NON_ASCII)).select(F.explode(found).alias("pair")).groupBy("pair").count()
    return {r["pair"]: r["count"] for r in counts.collect()}


class Judge:
    """Chooses between readings by the pairs counted in good text."""

    #: Weight of a character's own frequency beside that of its pair.
    ALONE = 4.0
    #: Occurrences that a character never seen counts for.
    UNSEEN = 0.01

    def __init__(self, counts: Mapping[str, int]):
        self.pairs = dict(counts)
        self.total = sum(counts.values())
        self.single: dict[str, int] = {}
        for pair, n in counts.items():
            self.single[pair[-1]] = self.single.get(pair[-1], 0) + n

    def score(self, text: str) -> float:
        """Logarithm of how likely the non-ASCII characters of ``text`` are."""
        found = 0.0
        for pair in pairs(text):
            alone = (self.single.get(pair[-1], 0) + self.UNSEEN) / (self.total + 1)
            found += math.log((self.pairs.get(pair, 0) + self.ALONE * alone) / (self.total + self.ALONE))
        return found

    def repaired(self, text: str | None) -> str | None:
        if text is None:
            return None
        # the first of equals, so that text without evidence stays as it is
        return max(readings(text), key=self.score)


def repaired(text: Column, counts: Mapping[str, int]) -> Column:
    """``text`` with a wrong reading undone, judged by ``counts`` of
    :func:`count_pairs`.  Text in which the characters as they stand are the
    likeliest stays as it is, and so does ASCII text, which no wrong reading changes."""
    judge = Judge(counts)
    undo = F.udf(lambda t: judge.repaired(t), "string", useArrow=True)
    return F.coalesce(undo(F.when(text.rlike(NON_ASCII), text)), text)
