"""Document fingerprints from closed syncmers of words.

A closed syncmer is a run of WORDS words whose smallest pair of neighbouring
words, by hash, is its first or its last one.  Whether a run is chosen depends
on its own words alone, so a passage has the same anchors in every document
that holds it.  Any WORDS - 2 successive runs hold one at least.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyload.llm.texts import Apart, let

#: Words of a run.
WORDS = 5

#: Characters of scripts that set no spaces between words: from Thai to Burmese, Khmer, Chinese and Japanese.
UNSPACED = r"[฀-႟ក-៿぀-鿿豈-﫿\x{20000}-\x{3FFFF}]"

#: What lies between words: ASCII white space, and nothing around a character of these scripts.
BETWEEN = rf"[\x20\x09-\x0D]+|(?<={UNSPACED})|(?={UNSPACED})"


def anchors(text: Column) -> Column:
    """The closed syncmers of a text in order: ``at``, the place of the first
    word from 0, and ``hash``, of all their words.

    A text without any, as most of fewer than WORDS words are, has one anchor
    at 0 for all its words.  A null text or one without words has none.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN), "")

    def chosen(pairs: Column) -> Column:
        inner = range(1, WORDS - 2)
        last = WORDS - 2

        def at_edge(i: Column) -> Column:
            inside = F.least(*[F.get(pairs, i + n) for n in inner])
            return F.least(F.get(pairs, i), F.get(pairs, i + last)) <= inside

        # every other pair and the last one cover all words
        covering = [*range(0, last, 2), last]
        runs = F.when(F.size(pairs) > last, F.sequence(F.lit(0), F.size(pairs) - WORDS + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(
            F.filter(runs, at_edge),
            lambda i: F.struct(i.alias("at"), F.hash(*[F.get(pairs, i + n) for n in covering]).alias("hash")),
        )

    def of(hashes: Column) -> Column:
        pairs = F.zip_with(F.slice(hashes, 1, F.greatest(F.size(hashes) - 1, F.lit(0))), F.slice(hashes, 2, F.size(hashes)), lambda a, b: F.xxhash64(a, b))
        everything = F.array(F.struct(F.lit(0).alias("at"), F.hash(hashes).alias("hash")))
        found = let(pairs, chosen)
        return let(found, lambda some: F.when((F.size(some) == 0) & (F.size(hashes) > 0), everything).otherwise(some))

    return let(F.transform(words, lambda word: F.xxhash64(word)), of)


def fingerprint(hashes: Column) -> Column:
    """The hashes of a text's anchors as one string, eight hexadecimal digits each."""
    return F.array_join(F.transform(hashes, lambda h: F.substring(F.hex(F.lit(1 << 32) + h.bitwiseAND(F.lit((1 << 32) - 1))), 2, 8)), "")


def likeness(hashes: Column, others: Column) -> Column:
    """How much two texts share, from 0 to 1: twice the number of different
    hashes that both have, over the sum of those that each has.  Two texts
    without words are alike."""
    both = F.size(F.array_distinct(hashes)) + F.size(F.array_distinct(others))
    return F.when(both == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(hashes, others)) / both)


def add_anchors(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``anchors`` and ``fingerprint`` to each row; columns of the same
    names are replaced.  Equal texts have equal fingerprints."""
    apart = Apart(docs)
    found = apart.rows.withColumn("anchors", anchors(apart[text]))
    return apart.restore(found, {"anchors": F.col("anchors"), "fingerprint": fingerprint(F.col("anchors.hash"))})


def matching_passages(pairs: DataFrame, left: str = "text", right: str = "other") -> DataFrame:
    """Where the two texts of each row agree, by their anchors.

    Adds ``passages``, sorted by place: ``at``, the first word in the left
    text, ``other_at``, the same in the right text, and ``words``, from the
    first to the last anchor at this distance between the two places.  Anchors
    that repeat within a text count where they first stand.  A column of the
    same name is replaced.
    """
    apart = Apart(pairs)
    rows = apart.rows.withColumn("row", F.monotonically_increasing_id())
    sides = F.array(
        *[F.struct(F.lit(side).alias("side"), anchors(apart[name]).alias("anchors")) for side, name in enumerate((left, right))]
    )
    each = rows.select("row", F.explode(sides).alias("at")).select("row", "at.side", F.explode("at.anchors").alias("anchor"))
    first = [F.min(F.when(F.col("side") == side, F.col("anchor.at"))).alias(name) for side, name in enumerate(("at", "other_at"))]
    met = each.groupBy("row", "anchor.hash").agg(*first).dropna()
    runs = met.groupBy("row", (F.col("other_at") - F.col("at")).alias("shift")).agg(F.min("at").alias("start"), F.max("at").alias("end"))
    passage = F.struct(F.col("start").alias("at"), (F.col("start") + F.col("shift")).alias("other_at"), (F.col("end") - F.col("start") + WORDS).alias("words"))
    found = runs.groupBy("row").agg(F.sort_array(F.collect_list(passage)).alias("passages"))
    none = F.array().cast(found.schema["passages"].dataType)
    return apart.restore(rows.join(found, "row", "left"), {"passages": F.coalesce("passages", none)})
