import datetime as dt

from pyspark.sql import functions as F

from tidyload.sources import feeds
from tidyload.sources.tables import FEED_FILES, FEED_SOURCES

T0 = dt.datetime(2025, 1, 1)


def lines_of(spark, text):
    df = spark.createDataFrame([("p", "s", text)], "path string, source_name string, text string")
    return [r["line"] for r in feeds.split_lines(df).orderBy("line_no").collect()]


def test_split_law(spark):
    for text in ["a\nb\n", "a\r\nb", "a\n\nb\n", "\n", "a\rb\n", "x"]:
        got = lines_of(spark, text)
        joined = "\n".join(got) + ("\n" if text.endswith("\n") else "")
        assert joined == text.replace("\r\n", "\n")
    assert lines_of(spark, "a\n\nb\n") == ["a", "", "b"]
    assert lines_of(spark, "") == []


def test_csv_rfc4180(spark):
    # Made-up partner lines for the test, including broken ones.
    data = [
        ('1,2,paid,"1,234.50",EUR,2025-01-01,2025-01-01 00:00:00.000001,"say ""hi"""',),
        ('1,,paid,"",EUR,2025-01-01,x,',),
        ("1,2,paid",),
        ("1,2,3,4,5,6,7,8,9",),
        ('1,2,paid,"open,EUR,2025-01-01,x,y',),
        ("a" * 5000 + ",2,3,4,5,6,7," + '"' + "b" * 5000 + '"',),
    ]
    df = spark.createDataFrame(data, "line string")
    corrupt, fields = feeds.csv_fields(F.col("line"))
    out = df.select(*fields, corrupt).collect()
    assert out[0]["total"] == "1,234.50" and out[0]["note"] == 'say "hi"' and not out[0]["corrupt"]
    assert out[1]["customer_id"] is None and out[1]["total"] is None and out[1]["note"] is None
    assert [r["corrupt"] for r in out[2:5]] == [True, True, True]
    assert out[2]["order_id"] is None
    assert not out[5]["corrupt"] and len(out[5]["note"]) == 5000


def test_feed_records_skip_headers_empty_and_null_lines(spark):
    content_csv = b"order_id,customer_id,status,total,currency,order_date,updated_at,note\r\n1,2,paid,3.00,EUR,2025-01-01,2025-01-01 00:00:00.000000,\r\n\r\n1,2\r\n"
    content_js = b'{"order_id": "5", "total": 1.5}\nnull\n\n{"cut": \n'
    files = spark.createDataFrame(
        [("a.csv", "c", T0, bytearray(content_csv)), ("b.jsonl", "j", T0, bytearray(content_js))], FEED_FILES
    )
    sources = spark.createDataFrame(
        [("c", "csv", "feed_files", "received_at", "timestamp", ["order_id"], ["utf-8"], True, None, None),
         ("j", "jsonl", "feed_files", "received_at", "timestamp", ["order_id"], ["utf-8"], True, None, None)],
        FEED_SOURCES,
    )
    recs = feeds.feed_records(feeds.decode_files(files, sources)).orderBy("path", "line_no").collect()
    assert [(r["path"], r["line_no"], r["shape_error"]) for r in recs] == [
        ("a.csv", 2, None), ("a.csv", 4, "field_count"), ("b.jsonl", 1, None), ("b.jsonl", 4, "not_object"),
    ]
    assert recs[2]["total"] == "1.5" and recs[2]["customer_id_present"] is False
