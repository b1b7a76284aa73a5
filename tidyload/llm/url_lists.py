"""URL filters that hold each capture against the lists of its own time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyload.llm.texts import Apart, written


def host_of(url: Column) -> Column:
    """Lower-cased host of a URL without user, port or final dot; null if there is none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.regexp_replace(host, r"\.+$", ""), F.lit(""))


def listing_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated list entries into the times when a domain was listed.

    ``entries`` has ``list_name``, ``domain``, ``at`` and ``listed``: true when
    the domain was put on the list at that time and false when it was taken
    off.  An interval runs from ``since``, inclusive, to ``until``, exclusive;
    ``until`` is null while the domain stays listed.  Of entries for one
    moment, a listing wins.  Entries with a null field say nothing.
    """
    moments = (
        entries.select("list_name", F.lower("domain").alias("domain"), "at", "listed")
        .dropna()
        .groupBy("list_name", "domain", "at")
        .agg(F.max("listed").alias("listed"))
    )
    changes = Window.partitionBy("list_name", "domain").orderBy("at")
    # repeated listings don't cut an interval
    switched = moments.withColumn("before", F.lag("listed", 1, False).over(changes)).filter("listed != before")
    return (
        switched.withColumn("until", F.lead("at").over(changes))
        .filter("listed")
        .select("list_name", "domain", F.col("at").alias("since"), "until")
    )


def filter_urls(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """Say for every capture which lists named its host when it was fetched.

    Adds ``host``, ``lists`` (``list_name`` and the ``domain`` and ``since``
    of the entry that applied, sorted) and ``blocked``; columns of the same
    names are replaced.  An entry for a domain covers its subdomains.  Later
    listings never reach back to earlier captures.  A capture without a host
    or a time is on no list.

    The as-of join runs on distinct pairs of host and time, so captures
    themselves meet only the few pairs that were listed.
    """
    apart = Apart(captures)
    rows = apart.rows.withColumns({"host": host_of(apart[url]), "time": apart[fetched_at]})
    intervals = written(listing_intervals(entries), "url-list-intervals")
    # only parents as deep as some listed domain can be on a list, so hosts seldom meet under an ending like "com";
    # there are no more depths than labels in the longest listed domain
    depths = [r.depth for r in intervals.select(F.size(F.split("domain", r"\.")).alias("depth")).distinct().collect()]
    labels = F.split("host", r"\.")
    depths = F.filter(F.array(*map(F.lit, sorted(depths))).cast("array<int>"), lambda n: n <= F.size(labels))
    parents = F.transform(depths, lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."))
    moments = rows.select("host", "time").dropna().distinct().select("host", "time", F.explode(parents).alias("domain"))
    active = moments.join(intervals, "domain").filter("since <= time AND (until IS NULL OR time < until)")
    listed = written(
        active.groupBy("host", "time").agg(F.sort_array(F.collect_set(F.struct("list_name", "domain", "since"))).alias("lists")),
        "listed-urls",
    )
    joined = rows.join(listed, ["host", "time"], "left")
    none = F.array().cast(listed.schema["lists"].dataType)
    return apart.restore(
        joined, {"host": F.col("host"), "lists": F.coalesce("lists", none), "blocked": F.col("lists").isNotNull()}
    )
