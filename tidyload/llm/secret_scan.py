"""Secret scans that search a trigram index before running any pattern."""

from __future__ import annotations

from re import _parser as regex  # the parse tree of Python's own patterns
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.llm.texts import Apart, let, read_table, written


class Rule(NamedTuple):
    """A kind of secret: ``pattern`` matches it, if ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: The rules of the base report.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

#: Rules beyond the base report.
MORE_RULES = (
    Rule("private_key", r"BEGIN [A-Z ]*PRIVATE KEY"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)


def trigram_query(pattern: str) -> list[set[str]] | None:
    """The trigrams that any match of ``pattern`` must contain, as alternatives
    that each name a set; None if some match needs none.

    Trigrams are in lower case.  The walk over the pattern's parse tree keeps
    every way to match so far as its runs of known characters; an open part,
    such as a repeat or a large character class, ends a run.  The trigrams of
    a run are those that cover it end to end: the ones between add little.
    """
    start = {(frozenset(), "")}

    def after(ways: set, nodes) -> set:
        for kind, value in nodes:
            if kind is regex.LITERAL:
                ways = {add(way, chr(value).lower()) for way in ways}
            elif kind is regex.IN and len(value) <= 8 and all(k is regex.LITERAL for k, _ in value):
                ways = {add(way, chr(v).lower()) for way in ways for _, v in value}
            elif kind is regex.BRANCH:
                ways = set().union(*(after(ways, branch) for branch in value[1]))
            elif kind is regex.SUBPATTERN:
                ways = after(ways, value[-1])
            elif kind in (regex.MAX_REPEAT, regex.MIN_REPEAT):
                least, most, part = value
                if least:
                    ways = after(ways, part) if most == 1 else ended(after(ways, part))
                else:
                    one_letter = most == 1 and len(part) == 1 and part[0][0] is regex.LITERAL
                    ways = ways | after(ways, part) if one_letter else ended(ways)
            elif kind is not regex.AT:
                ways = ended(ways)
        return ways

    def add(way: tuple, letter: str) -> tuple:
        runs, run = way
        return runs, run + letter

    def ended(ways: set) -> set:
        return {(runs | {run}, "") for runs, run in ways}

    def grams(runs: frozenset) -> frozenset:
        places = ((run, i) for run in runs for i in (*range(0, len(run) - 2, 3), len(run) - 3) if i >= 0)
        return frozenset(run[i : i + 3] for run, i in places)

    found = {grams(runs) for runs, _ in ended(after(start, regex.parse(pattern)))}
    needed = [set(g) for g in found if not any(other < g for other in found)]
    return sorted(needed, key=sorted) if all(needed) else None


def trigram_postings(docs: DataFrame, grams: list[str], id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The inverted index: a row of ``gram`` and ``id`` for each of ``grams`` that a text has."""
    lowered = docs.select(F.col(id_column).alias("id"), F.lower(text).alias("lowered"))
    present = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(g)), F.lit(g)) for g in grams]))
    return lowered.select("id", F.explode(present).alias("gram"))


def candidates(postings: DataFrame, queries: dict[str, list[set[str]]]) -> DataFrame:
    """Columns ``id`` and ``kinds``: the rules whose trigram query a document
    meets, found by intersecting the postings of each alternative."""
    wanted = [
        (kind, number, gram, len(grams))
        for kind, alternatives in queries.items()
        for number, grams in enumerate(alternatives)
        for gram in sorted(grams)
    ]
    wanted_rows = postings.sparkSession.createDataFrame(wanted, "kind string, number int, gram string, needed int")
    return (
        postings.join(F.broadcast(wanted_rows), "gram")  # a few rows a rule
        .groupBy("id", "kind", "number", "needed")
        .agg(F.count_distinct("gram").alias("met"))
        .filter("met = needed")
        .groupBy("id")
        .agg(F.collect_set("kind").alias("kinds"))
    )


SPAN = "array<struct<start: int, place: int, end: int, kind: string>>"

#: Matches that are placed one after another; longer lists are placed in such runs, so that time grows with their length.
RUN = 128


def spans(text: Column, rule: Rule, place: int) -> Column:
    """All matches of a rule, left to right and without overlap, in code points.

    The text between matches and the matches themselves take turns, so their
    lengths add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    lengths = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    checked = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    steps = F.arrays_zip(between.alias("gap"), lengths.alias("width"), checked.alias("checked"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        end = start + F.coalesce(part["width"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        found = F.when(part["checked"] >= rule.least, F.concat(done["found"], F.array(span))).otherwise(done["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    def placed(run: Column, start: Column) -> Column:
        nothing = F.struct(start.alias("at"), F.array().cast(SPAN).alias("found"))
        return F.aggregate(run, nothing, step, lambda done: done["found"])

    def width(run: Column) -> Column:
        return F.aggregate(run, F.lit(0), lambda total, part: total + part["gap"] + F.coalesce(part["width"], F.lit(0)))

    def joined(runs: Column) -> Column:
        starts = F.aggregate(runs, F.array(F.lit(0)), lambda done, run: F.concat(done, F.array(F.element_at(done, -1) + width(run))))
        return let(starts, lambda at: F.flatten(F.transform(runs, lambda run, i: placed(run, F.get(at, i)))))

    def cut(every: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(every), F.lit(RUN))
        return F.transform(firsts, lambda first: F.slice(every, first, RUN))

    return let(let(steps, cut), joined)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Add ``secrets``, the spans of every rule's matches in the whole text, to
    each row, sorted by start and then by the order of ``rules``.

    A rule with mandatory trigrams runs only on documents that the index gives
    for it; a rule without any runs on every document.  A null or empty text
    has no spans.  A column of the same name is replaced.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    apart = Apart(docs)
    rows = apart.rows
    if indexed:
        grams = sorted(set().union(*(grams for query in indexed.values() for grams in query)))
        index = trigram_postings(docs, grams)
        chosen = written(candidates(index, indexed), "secret-candidates")
        rows = rows.join(chosen, apart["doc_id"].eqNullSafe(F.col("id")), "left")
    else:
        rows = rows.withColumn("kinds", F.array().cast("array<string>"))
    text = apart["text"]
    found = []
    for place, rule in enumerate(rules):
        due = text.rlike(rule.pattern)
        if rule.kind in indexed:
            due = F.array_contains("kinds", rule.kind) & due
        found.append(F.when(due, spans(text, rule, place)).otherwise(F.array().cast(SPAN)))
    return apart.restore(rows, {"secrets": F.array_sort(F.concat(*found))})


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document, with a digest of the base rules' spans."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["place"] < len(BASE_RULES))

    def joined(secrets: Column) -> Column:
        return F.concat_ws(",", F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES]
    return found.select(
        "doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans")
    )
