import random

import corpus_pipeline


def test_pipeline_on_all_tables(spark, tables):
    """Every stage keeps the columns of documents, on odd rows too."""
    columns = spark.read.parquet(f"{tables}/documents.parquet").columns
    sharded = corpus_pipeline.run(spark, tables)
    assert sharded.columns == [*columns, "size", "shard", "slot"]
    rows = sharded.count()
    assert 0 < rows == sharded.select("shard", "slot").distinct().count()


def test_only_bad_copied_and_leaking_rows_go(spark, tmp_path):
    """Rows made up for the test: with one source, the mix takes every document at least once."""
    rng = random.Random(21)
    words = [a + b + c for a in "ba ce di fo gu".split() for b in "lo mi nu pa re".split() for c in ("", "n", "s")]

    def prose(n):
        return "\n".join(" ".join(rng.choices(words, k=12)).capitalize() + "." for _ in range(n // 12))

    clean = {i: prose(240) for i in range(60)}
    item = " ".join(rng.choices(words, k=40))
    clean[5] += "\nWe flew to Paris in May."
    leaking = {100 + i: f"{prose(120)}\n{item}\n{prose(120)}" for i in range(4)}
    # one word more or a second space: close enough for two differing bits or none
    copies = {200 + i: clean[i].replace(" ", "  ") for i in range(10)} | {300: clean[11], 301: clean[11]}
    bad = {400: "too short", 401: "ab cd\n" * 60, 402: None, 403: ""}
    rows = [(i, text, "en", "a", len(text or "")) for i, text in (clean | leaking | copies | bad).items()]
    rows.append((100, prose(240), "en", "a", 0))  # a clean row with the id of a leaking one
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, "Paris")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in clean], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} == {*clean, 100}
    assert all(item not in r.text for r in found)
