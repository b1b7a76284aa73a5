"""Main text of web pages, with wrappers inferred from the pages of each host.

A wrapper is a regular expression without alternatives over a page's blocks:
tags, text slots, repeated groups and optional groups.  It shows which texts
a host repeats from page to page, as menus and notices without telling tags do.
"""

from __future__ import annotations

import html
import re
from collections.abc import Sequence
from difflib import SequenceMatcher

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.llm.texts import Apart, read_table, text_function, utf8, written
from tidyload.llm.url_lists import host_of

#: Wrappers of a host that are merged into one at a time.
GROUP = 16

#: Pages with the same text from which on it counts as the host's own.
REPEATED = 3

#: Elements whose content is never text of the page.
RAW = "script|style|noscript|template|title|svg|math|textarea|iframe|object|select|button|canvas|audio|video"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|([^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|style|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.IGNORECASE)

#: Elements that flow within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Blocks that end where the next block begins, closed or not.
OPEN_ENDED = frozenset("p li dt dd td th tr h1 h2 h3 h4 h5 h6 option caption".split())
#: Elements that hold no part of an article.
APART_TAGS = frozenset("nav aside footer form dialog menu head fieldset".split())
#: Words in class, id or role that say the same of any element.
APART_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsense alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer form gdpr login menu modal nav navbar "
    "navigation newsletter notice notices notification pager pagination popup promo promotion promoted recommended "
    "related replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe "
    "toolbar widget".split()
)
#: Of those, the words that say little inside an article, where the wrapper decides.
VAGUE_WORDS = frozenset("alert banner complementary dialog menu notice notices notification notifications respond search sidebar skip toolbar widget".split())
#: Words that may stand beside these in one name, as in "top-menu".  With any other word, as in "has-sidebar"
#: or "related-work", the name speaks of something else and the wrapper decides.
BESIDE_WORDS = frozenset(
    "area articles bar block bottom box container content form global group inner item items link links list main more "
    "open outer page panel posts primary row secondary section site slot stories text title top trail wrap wrapper".split()
)
#: Page headers.  Those of an article hold its headline.
HEADER_WORDS = frozenset("header masthead".split())
ARTICLE_WORDS = frozenset("article content entry post story".split())
#: Words that tell comments and teasers of other articles from articles.
OTHER_ARTICLE_WORDS = frozenset(
    "comment comments reply replies teaser teasers related recommended promo promoted promotion sponsored "
    "advert advertisement".split()
)


class Block:
    """A run of text between block tags; ``inside`` a main or article element or
    not, and with ``linked`` characters in links."""

    __slots__ = ("text", "apart", "inside", "linked")

    def __init__(self, text: str, apart: bool, inside: bool, linked: int):
        self.text, self.apart, self.inside, self.linked = text, apart, inside, linked


def noisy(tag: str, attributes: str, in_article: bool) -> bool:
    """Does an element stand apart from the article?"""
    if tag in ("html", "body", "main"):
        return False
    if tag in APART_TAGS:
        return True
    named: set[str] = set()
    says: set[str] = set()
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        if name == "style":
            if re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
                return True
        else:
            for one in value.split():
                words = set(re.findall(r"[a-z]+", one))
                named |= words
                if words <= APART_WORDS | OTHER_ARTICLE_WORDS | HEADER_WORDS | BESIDE_WORDS:
                    says |= words
    if tag == "article":
        return bool(says & OTHER_ARTICLE_WORDS)
    if in_article:
        return bool(says & (APART_WORDS - VAGUE_WORDS))
    page_header = (tag == "header" or says & HEADER_WORDS) and not named & ARTICLE_WORDS
    return bool(says & APART_WORDS or page_header)


def read_page(page: str) -> tuple[list[tuple[str, list[int]]], list[Block]]:
    """The page as tokens for alignment, and its text blocks.

    A token is a key and the blocks it holds: a container's opening or
    closing tag, or a text under the tag of its block.
    """
    tokens: list[tuple[str, list[int]]] = []
    blocks: list[Block] = []
    line: list[str] = []
    linked, in_link = 0, False
    tag_now = ""
    skipped, depth = "", 0  # the outermost element apart, and how many of its name are open
    articles: list[str] = []  # open main and article elements

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(line)).split())
        line.clear()
        if text:
            tokens.append((f"#{tag_now}", [len(blocks)]))
            blocks.append(Block(text, bool(skipped), bool(articles), linked))
        linked = 0

    for match in TOKEN.finditer(page):
        text = match[5]
        if text is not None:
            line.append(text)
            linked += len(text.strip()) * in_link
            continue
        if match[3] is None:
            continue
        closing, tag, attributes = match[2], match[3].lower(), match[4]
        if tag == "br":
            line.append(" ")
            continue
        if tag == "a":
            in_link = not closing
        inline = tag in INLINE
        if not inline:
            flush()
            tag_now = "" if closing else tag
        if skipped == "head" and tag == "body":
            skipped = ""  # the closing tag of the head may be missing
        if skipped:
            if tag == skipped:
                depth += -1 if closing else 1
            if depth <= 0 or (skipped in OPEN_ENDED and not inline):
                if inline:
                    flush()
                skipped = ""
                if closing:
                    continue
            else:
                continue
        if not closing and attributes.rstrip()[-1:] != "/" and tag != "img" and tag != "hr" and noisy(tag, attributes, bool(articles)):
            if inline:
                flush()
            skipped, depth = tag, 1
            tokens.append((f"<{tag}!", []))
        elif tag in ("article", "main"):
            if not closing:
                articles.append(tag)
            elif tag in articles:
                while articles.pop() != tag:
                    pass
            tokens.append((f"<{closing}{tag}", []))
        elif not inline and tag not in OPEN_ENDED:
            tokens.append((f"<{closing}{tag}", []))
    flush()
    return tokens, blocks


def fold(tokens: list[tuple[str, list[int]]], widest: int = 6) -> list[tuple[str, list[int]]]:
    """Turn successive repeats of up to ``widest`` tokens into one repeated group.

    A single token keeps its key, so one paragraph aligns with many.
    """
    for width in range(1, widest + 1):
        folded: list[tuple[str, list[int]]] = []
        keys = [key for key, _ in tokens]
        at = 0
        while at < len(tokens):
            unit = keys[at : at + width]
            end = at + width
            while len(unit) == width and keys[end : end + width] == unit:
                end += width
            if end == at + width:
                folded.append(tokens[at])
                at += 1
            else:
                held = [block for _, some in tokens[at:end] for block in some]
                folded.append((unit[0] if width == 1 else f"({' '.join(unit)})+", held))
                at = end
        tokens = folded
    return tokens


def merge(wrapper: Sequence[str], other: Sequence[str]) -> list[str]:
    """The wrapper that matches what either of two matches.

    What only one of them has becomes optional, so both are found in the
    result from left to right.
    """
    if wrapper == other:
        return list(wrapper)
    merged: list[str] = []
    for kind, a, b, c, d in SequenceMatcher(None, wrapper, other, autojunk=False).get_opcodes():
        merged += wrapper[a:b]
        if kind != "equal":
            merged += other[c:d]
    return merged


def match(shape: Sequence[str], wrapper: Sequence[str]) -> list[int]:
    """The part of the wrapper that each token of a page takes, each the first that is left."""
    places, at = [], -1
    for key in shape:
        at = wrapper.index(key, at + 1)
        places.append(at)
    return places


def text_hash(text: str) -> int:
    """A signed 64-bit hash of a text."""
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


PARTS = "shape string, texts array<struct<text long, chars int, linked int, beside long, most boolean>>"


def page_parts(page: bytes | None) -> tuple[str, list[tuple | None]]:
    """The keys of a page's folded tokens, one a line, and what each says.

    That is a hash of its text, its characters, those in links, a hash of the
    longest other text of the page, and whether it is most of the page's text;
    None for tokens without text.
    """
    tokens, blocks = read_page((page or b"").decode("utf-8", "replace"))
    folded = fold(tokens)
    own = [[blocks[i] for i in held if not blocks[i].apart] for _, held in folded]
    texts = ["\n".join(block.text for block in some) for some in own]
    longest = sorted(range(len(texts)), key=lambda i: -len(texts[i]))[:2]
    total = sum(map(len, texts))
    says: list[tuple | None] = []
    for i, text in enumerate(texts):
        beside = next((texts[j] for j in longest if j != i), "")
        linked = sum(block.linked for block in own[i])
        says.append((text_hash(text), len(text), linked, text_hash(beside), 2 * len(text) > total) if text else None)
    return "\n".join(key for key, _ in folded), says


def main_text(page: str, repeated: Sequence[int] | None) -> str:
    """The article of a page: its blocks in order, one a line.

    Blocks in elements apart, such as menus, adverts and comments, are left
    out, as are the folded tokens at the places ``repeated``.  If the page has
    text in ``main`` or ``article`` elements, all of that is the article.
    """
    tokens, blocks = read_page(page)
    left_out = {i for i, block in enumerate(blocks) if block.apart}
    if repeated:
        folded = fold(tokens)
        left_out.update(i for place in repeated for i in folded[place][1])
    kept = [block for i, block in enumerate(blocks) if i not in left_out]
    if any(block.inside for block in kept):
        kept = [block for block in kept if block.inside]
    return "\n".join(block.text for block in kept)


def infer_wrappers(shapes: DataFrame) -> DataFrame:
    """One row per ``host`` with its ``wrapper``, merged from all its distinct
    ``shape`` values: GROUP or so at a time, in rounds until one is left."""

    def merge_all(groups: pa.Array) -> pa.Array:
        merged = []
        for group in groups:
            first, *others = (shape.split("\n") for shape in group.as_py())
            for other in others:
                first = merge(first, other)
            merged.append("\n".join(first))
        return pa.array(merged, pa.string())

    merged = F.arrow_udf(merge_all, returnType="string")
    wrappers = shapes.withColumnRenamed("shape", "wrapper")
    while True:
        counts = wrappers.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("groups"))
        if counts.join(wrappers.groupBy("host").count().filter("count > 1"), "host", "left_semi").isEmpty():
            return wrappers
        grouped = wrappers.join(counts, "host").groupBy("host", F.pmod(F.xxhash64("wrapper"), "groups").alias("group"))
        lists = grouped.agg(F.sort_array(F.collect_list("wrapper")).alias("wrappers"))
        wrappers = written(lists.select("host", merged("wrappers").alias("wrapper")), "page-wrappers")


def repeated_parts(pages: DataFrame) -> DataFrame:
    """For each ``host`` and ``page`` (a hash of ``html``) the places of its
    folded tokens that are the host's own; pages without any are left out.

    Every part of the wrapper is judged over all pages of its host.

    * A text there is the host's own if it stands beside REPEATED different
      articles or more, and most pages with that part have such a text there.
      So a headline that some near copies share stays.  Articles are told
      apart by the longest other text of the page: copies and later captures
      of one page count once.  A text that is most of the text on most of its
      pages is an article itself.
    * All of the part is the host's own if it stands beside as many articles
      and more than half of its characters are links.
    """
    found = text_function(page_parts, PARTS)(F.col("html"))
    parts = written(pages.dropna().select("host", "page", found.alias("found")).select("host", "page", "found.*"), "page-parts")
    shapes = written(parts.select("host", "shape").distinct(), "page-shapes")

    def match_all(shape_column: pa.Array, wrapper_column: pa.Array) -> pa.Array:
        pairs = zip(shape_column.to_pylist(), wrapper_column, strict=True)
        return pa.array([match(shape.split("\n"), wrapper.as_py().split("\n")) for shape, wrapper in pairs], pa.list_(pa.int32()))

    matched = F.arrow_udf(match_all, returnType="array<int>")("shape", "wrapper")
    places = written(shapes.join(infer_wrappers(shapes), "host").select("host", "shape", matched.alias("parts")), "page-places")
    placed = parts.join(places, ["host", "shape"]).select("host", "page", F.posexplode(F.arrays_zip("parts", "texts")).alias("place", "at"))
    texts = placed.select("host", "page", "place", F.col("at.parts").alias("part"), "at.texts.*").filter("text IS NOT NULL")

    articles = texts.groupBy("host", "part", "text", "beside").agg(F.max("chars").alias("chars"), F.max("linked").alias("linked"), F.max("most").alias("most"))
    counts = written(
        articles.groupBy("host", "part", "text").agg(
            F.count(F.lit(1)).alias("count"), F.count_if("most").alias("most"), F.sum("chars").alias("chars"), F.sum("linked").alias("linked")
        ),
        "page-texts",
    )
    often = (F.col("count") >= REPEATED) & (2 * F.col("most") <= F.col("count"))
    judged = counts.groupBy("host", "part").agg(
        F.sum("count").alias("pages"),
        F.coalesce(F.sum(F.when(often, F.col("count"))), F.lit(0)).alias("sharing"),
        (2 * F.sum("linked") > F.sum("chars")).alias("links"),
    )
    links = (F.col("pages") >= REPEATED) & F.col("links")
    own = judged.filter(links | (2 * F.col("sharing") > F.col("pages"))).select("host", "part", links.alias("links"))
    repeated = written(counts.join(own, ["host", "part"]).filter(F.col("links") | often).select("host", "part", "text"), "page-repeats")
    return texts.join(repeated, ["host", "part", "text"]).groupBy("host", "page").agg(F.collect_set("place").alias("repeated"))


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the article of the column ``html``, and ``n_chars``, its
    code points, to each row; columns of the same names are replaced.

    White space within a block becomes one space.  A null or empty page has
    an empty text, and so has one without an article.  A page without a host
    in ``url`` is read without a wrapper.
    """
    apart = Apart(pages)
    rows = apart.rows.withColumns({"host": host_of(apart["url"]), "page": F.xxhash64(apart["html"])})
    repeated = written(repeated_parts(rows.select("host", "page", apart["html"].alias("html"))), "page-repeated-parts")

    def extract(page_column: pa.Array, repeated_column: pa.Array) -> pa.Array:
        pairs = zip(utf8(page_column), repeated_column, strict=True)
        return pa.array([main_text((page or b"").decode("utf-8", "replace"), places.as_py()) for page, places in pairs], pa.string())

    article = F.arrow_udf(extract, returnType="string").asNondeterministic()
    found = rows.join(repeated, ["host", "page"], "left").withColumn("article", article(apart["html"], F.col("repeated")))
    return apart.restore(found, {"text": F.col("article"), "n_chars": F.length("article").cast("long")})


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")
