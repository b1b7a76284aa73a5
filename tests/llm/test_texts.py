"""Operators that judge, clean or search texts made up for the tests."""

import random
import re
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from tidyload.llm import decontaminate, language, line_quality, secret_scan, wrappers

WORDS = [a + b for a in "ba ce di fo gu ha je ki".split() for b in "lo mi nu pa re so ti vu".split()]


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def test_tagging_finds_the_best_of_all_label_sequences():
    rng = random.Random(1)
    for _ in range(30):
        content = [rng.uniform(-2, 2) for _ in range(8)]
        moves = [[rng.uniform(-1, 1) for _ in range(2)] for _ in range(2)]
        masks = [rng.randrange(8) for _ in range(rng.randrange(1, 7))]

        def score(labels):
            held = sum(content[m] for m, y in zip(masks, labels, strict=True) if y)
            return held + sum(moves[a][b] for a, b in zip(labels, labels[1:]))

        best = max(product((0, 1), repeat=len(masks)), key=score)
        assert tuple(line_quality.tag_lines(masks, line_quality.Tagger(content, moves))) == best


def test_trained_rules_keep_prose_and_drop_boilerplate(spark):
    rng = random.Random(2)
    good = [(i, "\n".join(prose(rng, 20).capitalize() + "." for _ in range(6)), 1) for i in range(40)]
    bad = [(i, "\n".join("&& ".join(rng.choices(WORDS, k=20)) for _ in range(8)), 0) for i in range(40, 70)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    docs, labels = rows.select("doc_id", "text"), rows.filter("doc_id % 2 = 0").select("doc_id", "quality")
    odd = spark.createDataFrame([(100, None), (101, ""), (102, "short"), (103, "ab cd\n" * 60)], "doc_id long, text string")
    kept = line_quality.keep_good(docs.unionByName(odd).withColumn("verdict", F.lit(1)), labels)
    assert kept.columns == ["doc_id", "text", "verdict"]
    assert {r.doc_id for r in kept.collect()} == set(range(40))
    # without examples of both kinds only the counts decide
    kept = line_quality.keep_good(docs.unionByName(odd), labels.filter("quality = 1"))
    assert kept.count() == 70


def test_training_takes_a_bounded_number_of_lines(spark, monkeypatch):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, "\n".join(prose(rng, 5) for _ in range(200))) for i in range(10)] + [(10, ""), (11, None)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS quality")
    trained = []
    monkeypatch.setattr(line_quality, "train_tagger", trained.append)
    line_quality.fit_tagger(docs, labels)
    line_quality.fit_tagger(docs, labels, most_runs=7)
    every, some = trained
    assert [sum(len(masks) for masks, is_good in every if is_good == good) for good in (False, True)] == [1000, 1000]
    assert len(some) == 7 and all(run in every for run in some)
    assert max(len(masks) for masks, _ in every) == line_quality.RUN


def test_counts_equal_a_plain_reading():
    rng = random.Random(3)
    tagger = line_quality.train_tagger([])
    for _ in range(60):
        text = "".join(rng.choices(["ab", "é", "c#", " ", " ", "\n", "\t", "|", "x y z\n"], k=rng.randrange(60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        counts = line_quality.assess(text.encode(), tagger, 50, 0.5, 0.5)[:5]
        assert counts == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_leaks_are_found_despite_substitutions(spark):
    rng = random.Random(4)
    items = [(i, prose(rng, n)) for i, n in enumerate((9, 14, 30, 60, 5))] + [(9, None)]
    words = items[2][1].split()
    changed = " ".join("zzz" if i % 7 == 3 else w for i, w in enumerate(words))
    docs = [
        (1, f"{prose(rng, 50)} {items[0][1]}"),
        (2, items[1][1].upper().replace(" ", ", ")),
        (3, f"{prose(rng, 30)}\n{changed} {prose(rng, 30)}"),
        (4, f"{items[3][1]} {prose(rng, 9)} {items[1][1]}"),
        (5, prose(rng, 3000)),
        (6, items[4][1]),
        (7, None),
        (8, ""),
        (1, f"{prose(rng, 50)} {items[0][1]}"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("seed", F.lit("clash"))
    leaks = {(r.doc_id, r.item_id): r for r in decontaminate.find_leaks(table, benchmark).collect()}
    assert set(leaks) == {(1, 0), (2, 1), (3, 2), (4, 3), (4, 1), (6, 4)}
    assert (leaks[4, 3].first_token, leaks[4, 3].last_token) == (0, 59)
    clean = decontaminate.without_leaks(table, benchmark, least_tokens=1)
    assert clean.columns == table.columns and sorted(r.doc_id for r in clean.collect()) == [5, 7, 8]
    assert decontaminate.find_leaks(table, benchmark.limit(0)).count() == 0


def test_leaks_of_short_items_and_scripts_without_spaces(spark):
    items = [(0, "What is Ohm's law?"), (1, "水的沸点在海平面上是多少摄氏度"), (2, "เมืองหลวงของประเทศไทย"), (3, "日本の首都"), (4, "..."), (5, "Paris")]
    docs = [
        (0, "He asked: what is Ohm's law"),
        (1, "问题：水的沸点在海平面上是多少摄氏度？答案是一百度。"),
        (2, "ถามว่าเมืองหลวงของประเทศไทยคืออะไร"),
        (3, "これは日本の首都です"),
        (4, "What is the law of Ohm? 日本と首都 ... 水在海平面上"),
        (5, "paris"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    leaks = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    places = {(r.doc_id, r.item_id): (r.first_token, r.last_token) for r in leaks}
    assert set(places) == {(i, i) for i in (0, 1, 2, 3, 5)}
    assert places[0, 0] == (2, 6) and places[3, 3] == (3, 7) and places[5, 5] == (0, 0)


def test_items_and_rows_that_remove_documents(spark):
    rng = random.Random(14)
    item = prose(rng, 30)
    rows = [(1, f"{prose(rng, 20)} {item}"), (1, prose(rng, 50)), (None, item), (None, "clean"), (2, "We flew to Paris in May"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("clash"))
    benchmark = spark.createDataFrame([(1, item), (2, "Paris"), (3, None)], "item_id long, text string")
    kept = decontaminate.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.select("doc_id", "text").collect())) == sorted(str(r) for r in docs.select("doc_id", "text").collect() if item not in (r.text or ""))


def test_spans_of_a_text_with_very_many_secrets(spark):
    # made up for the test: digits that look like keys
    text = " ".join(f"{i:030x}" for i in range(3000))
    (row,) = secret_scan.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(s.start, s.end) for s in row.secrets] == [(31 * i, 31 * i + 30) for i in range(3000)]


def test_ngram_counts_do_not_depend_on_the_pieces_of_a_text(monkeypatch):
    text = " a, Straße im ΣΟΦΟΣ 12 x" * 3 + "--"
    whole = [part.tolist() for part in language.count_ngrams(text.encode())]
    for size in (1, 2, 3, 7, len(text), len(text) + 1):
        monkeypatch.setattr(language, "CHUNK", size)
        assert [part.tolist() for part in language.count_ngrams(text.encode())] == whole


def test_ngram_counts_equal_a_plain_count(monkeypatch):
    text = "Der Bär, der bär! été 42 x"
    plain = {}
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        edged = f"\0{word}\0"
        for gram in [*word, *(edged[i : i + 2] for i in range(len(edged) - 1)), *(edged[i : i + 3] for i in range(len(edged) - 2))]:
            plain[gram] = plain.get(gram, 0) + 1

    def packed(gram):
        value = 0
        for letter in gram:
            value = value << 21 | ord(letter)
        return value

    expected = {}
    for gram, n in plain.items():
        expected[packed(gram)] = expected.get(packed(gram), 0) + n
    grams, counts = language.count_ngrams(text.encode())
    assert dict(zip(grams.tolist(), counts.tolist(), strict=True)) == expected


def test_language_of_held_out_texts(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = language.identify_documents(spark, sf_dir).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out AND lang IS NOT NULL")
    right, n = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right / n > 0.95


def test_language_of_odd_texts(spark):
    texts = spark.createDataFrame([(None,), ("",), ("12 !?",), ("der die das",)], "text string")
    profiles = language.learn_profiles(spark.createDataFrame([("de", "der die das"), ("en", "the of and"), (None, "x"), ("fr", None)], "lang string, text string"))
    assert sorted(profiles) == ["de", "en"]
    found = [r.g for r in texts.select(language.identify_language(F.col("text"), profiles).alias("g")).collect()]
    assert [g.lang for g in found] == ["und", "und", "und", "de"] and all(0 <= g.score <= 1 for g in found)
    assert [g.lang for g in [r.g for r in texts.select(language.identify_language(F.col("text"), {}).alias("g")).collect()]] == ["und"] * 4


def test_secrets_equal_a_full_scan(spark):
    # made-up credentials in a mix of separators
    rng = random.Random(6)
    parts = ["password", "API_KEY", "apikey", "Token", "secret", ":", "=", '"', " ", "é", "abc123", "x", "AKIA", "ABCDEFGHIJ234567", "0123456789abcdef", "\n", "deadbeef"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(400)] + [None, "", "-----BEGIN RSA PRIVATE KEY-----"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("secrets", F.lit(1))
    rows = secret_scan.find_secrets(docs).collect()
    assert len(rows) == len(texts)
    plain = {"access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}
    plain["assign"] = (secret_scan.BASE_RULES[0].pattern, 2, 6)
    found = 0
    for row in rows:
        expected = {
            (kind, m.start(), m.end())
            for kind, (pattern, group, least) in plain.items()
            for m in re.finditer(pattern, row.text or "", re.ASCII)
            if len(m[group]) >= least
        }
        spans = [(s.kind, s.start, s.end) for s in row.secrets]
        assert {s for s in spans if s[0] in plain} == expected
        assert [s.start for s in row.secrets] == sorted(s.start for s in row.secrets)
        found += len(expected)
    assert found > 100
    assert [s.kind for s in next(r for r in rows if r.doc_id == 402).secrets] == ["private_key"]


def test_trigram_queries():
    assert secret_scan.trigram_query(r"[0-9a-f]{24,}") is None
    assert secret_scan.trigram_query(r"(abc|de)f?") is None
    assert secret_scan.trigram_query(r"ab?cde\d+xyz") == [{"abc", "cde", "xyz"}, {"acd", "cde", "xyz"}]


PAGE = """<html><head><title>Title</title><script>var a = "<p>no</p>";</script></head><body>
<div class="top-menu"><ul><li><a href="/">Home</a><li>News</ul></div><header><h1>Site</h1></header>
<div>We moved to a new address.</div>
<div class="text"><h2>{head}</h2><p>First&nbsp;&amp; <b>bold</b>,<br>{first}<p>{second}
<div id="ad-1">Buy <div>now</div></div><!-- <p>hidden</p> --></div>
<div class="comments"><p>Nice!</p></div><form>Mail <input></form><footer>End</footer></body></html>"""


def test_wrappers_tell_repeated_texts_from_articles(spark):
    rng = random.Random(7)
    facts = [(prose(rng, 3), prose(rng, 9), prose(rng, 12)) for _ in range(8)]
    rows = [(i, "http://a.example/x", PAGE.format(head=h, first=f, second=s)) for i, (h, f, s) in enumerate(facts)]
    # the same page under a host of its own, copies only, so nothing counts as repeated
    rows += [(20 + i, "http://b.example/y", rows[0][2]) for i in range(5)]
    rows += [(30, None, "<p>a</p>"), (31, "nonsense", None), (32, "http://a.example/z", ""), (33, "http://a.example", "plain <b")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("clash"))
    found = {r.page_id: r for r in wrappers.extract_text(pages).collect()}
    assert len(found) == len(rows)
    for i, (head, first, second) in enumerate(facts):
        assert found[i].text == f"{head}\nFirst & bold, {first}\n{second}"
        assert found[i].n_chars == len(found[i].text) and found[i].host == "clash"
    assert found[20].text == "We moved to a new address.\n" + found[0].text
    assert (found[30].text, found[31].text, found[32].text) == ("a", "", "")


def test_repeated_texts_are_found_over_all_pages_of_a_host(spark):
    page = "<div><h1>{}</h1></div>{}<p>{}</p>"
    notice, summary = "<div>We moved.</div>", "<h2>Summary</h2>"
    texts = {i: (f"Head {i}", f"Text {i}") for i in range(400)}
    # a notice on every twentieth page of a large host
    rows = [(i, "http://large.example/", page.format(h, notice if i % 20 == 0 else "", t)) for i, (h, t) in texts.items()]
    # a host that mostly has copies of one page
    rows += [(1000 + i, "http://copies.example/", page.format(*("Copy", "", "Same") if i > 4 else (f"Head {i}", notice, f"Text {i}"))) for i in range(200)]
    # a heading that most pages share, and one page with its own
    rows += [(2000 + i, "http://own.example/", page.format(f"Head {i}", summary if i else "<h2>Own heading</h2>", f"Text {i}")) for i in range(13)]
    # near copies with one headline beside other pages
    rows += [(3000 + i, "http://near.example/", page.format("News" if i < 12 else f"Head {i}", "", f"Text {i}")) for i in range(30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in wrappers.extract_text(pages).collect()}
    assert all(found[i] == f"{h}\n{t}" for i, (h, t) in texts.items())
    assert all(found[1000 + i] == ("Copy\nSame" if i > 4 else f"Head {i}\nText {i}") for i in range(200))
    assert found[2000] == "Head 0\nOwn heading\nText 0" and all(found[2000 + i] == f"Head {i}\nText {i}" for i in range(1, 13))
    assert all(found[3000 + i] == f"{'News' if i < 12 else f'Head {i}'}\nText {i}" for i in range(30))


def test_later_captures_of_a_page_keep_their_article(spark):
    rng = random.Random(11)
    page = "<div><h1>{}</h1></div><div><p>{}</p></div><div>{}</div>"
    head, story = prose(rng, 4), prose(rng, 60)
    rows = [(i, "http://seen.example/a", page.format(head, story, f"Seen {i} times")) for i in range(4)]
    rows += [(10 + i, "http://plain.example/a", f"<div>{story}</div><p>Seen {i} times") for i in range(4)]
    found = {r.page_id: r.text for r in wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"{head}\n{story}\nSeen {i} times" for i in range(4))
    assert all(found[10 + i] == f"{story}\nSeen {i} times" for i in range(4))


def test_parts_that_are_mostly_links_belong_to_the_host(spark):
    rng = random.Random(12)
    texts = {i: prose(rng, 30) for i in range(6)}
    more = {i: f"<div><a href=/x>{prose(rng, 4)}</a> <a href=/y>{prose(rng, 4)}</a></div>" for i in texts}
    rows = [(i, "http://links.example/", f"<section>{more[i]}</section><p>{t} <a href=/z>one link</a></p>") for i, t in texts.items()]
    found = {r.page_id: r.text for r in wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"{t} one link" for i, t in texts.items()}


def test_only_names_that_speak_of_the_element_itself_set_it_apart():
    kept = ['id="content" class="has-sidebar"', 'class="entry topic-search"', 'class="related-work"', 'class="no-comments"']
    for name in kept:
        assert wrappers.main_text(f"<div {name}>Text</div>", None) == "Text", name
    for name in ['class="sidebar"', 'class="x top-menu"', 'id="comments-list"', 'class="related posts"', "class=ad-1", 'role="search"']:
        assert wrappers.main_text(f"<div {name}>Text</div>", None) == "", name
    assert wrappers.main_text('<article>One<p class="notice">Mind the gap<p class="related-work">Two<p class="ad">Buy</article>', None) == "One\nMind the gap\nTwo"


def test_every_page_matches_the_merged_wrapper():
    rng = random.Random(9)
    for _ in range(50):
        shapes = [rng.choices("abcd", k=rng.randrange(1, 9)) for _ in range(6)]
        wrapper = shapes[0]
        for shape in shapes[1:]:
            wrapper = wrappers.merge(wrapper, shape)
        for shape in shapes:
            places = wrappers.match(shape, wrapper)
            assert places == sorted(set(places)) and [wrapper[i] for i in places] == shape


def test_articles_inside_other_elements():
    page = """<main><article><header><h1>Head</h1></header><p>Text <i>one</i></p><ul><li>a<li>b</ul><p class="share">tweet<p>Last
    <footer>tags</footer></article><section id=comments><article>A long comment, longer than the article itself, by far.</article></section></main>"""
    assert wrappers.main_text(page, None) == "Head\nText one\na\nb\nLast"


def test_articles_of_several_elements():
    page = """<div>Site</div><main><h1>Head</h1><p>Lead<article><p>First part</article><article class="teaser">Read this too</article>
    <article><p>The second part is longer</article></main><article>Third</article><div>Imprint</div>"""
    assert wrappers.main_text(page, None) == "Head\nLead\nFirst part\nThe second part is longer\nThird"


def test_articles_without_article_elements():
    page = """<head><meta charset=utf-8><title>T</title><body class="comments-open"><div id="page-header">Site</div><div class="post">
    <div class="post-header"><h1>Head</h1><p class="byline">By A</p></div><table><tr><td>x<td>y</table><pre>a
      b</pre>&lt;tag&gt; &#233;<hr/>end</div><div class="sidebar">More</div><article class="comment">Me too</article>"""
    assert wrappers.main_text(page, None) == "Head\nBy A\nx\ny\na b\n<tag> é\nend"


def test_repeats_fold_into_groups():
    tokens = [(k, [i]) for i, k in enumerate("a b c b c b c d d".split())]
    assert wrappers.fold(tokens) == [("a", [0]), ("(b c)+", [1, 2, 3, 4, 5, 6]), ("d", [7, 8])]
