"""Partner files of every format and encoding read as one source of records."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidyload.sources.extract import UnknownExtractorError, partner_source
from tidyload.sources.feeds import FEED_FIELDS, decode_files, feed_records
from tidyload.sources.tables import FEED_FILES, FEED_SOURCES, read_table

START = dt.datetime(2025, 1, 1)
HEADER = "order_id,customer_id,status,total,currency,order_date,updated_at,note"


def source(name, fmt, enabled=True):
    return (name, fmt, "feed_files", "received_at", "timestamp", ["order_id"], ["utf-8", "cp1252"], enabled, None, None)


def made_up(spark):
    """Files made up for the test, broken lines included."""
    files = {
        ("a", "c"): f'{HEADER}\r\n1,,paid,"1,5",EUR,, x,"say ""é"""\r\n\r\nnull\r\n1,2'.encode("cp1252"),
        ("b", "j"): b"\xff\xfe" + '{"order_id": 1.50, "note": null, "total": "é", "total": "ß", "x": 1}\n[1]\n\nnull\n'.encode("utf-16-le"),
        ("c", "j"): b"\xef\xbb\xbf\xff",
        ("d", "c"): b"",
        ("e", "off"): b"x\ny",
        ("f", "nowhere"): b"x\ny",
        ("g", "j"): b'{"order_id": "7"}',
    }
    rows = [(path, name, START, bytearray(content)) for (path, name), content in files.items()]
    return spark.createDataFrame(rows, FEED_FILES), spark.createDataFrame([source("c", "csv"), source("j", "jsonl"), source("off", "csv", False)], FEED_SOURCES)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_records_of_every_format(spark):
    files, sources = made_up(spark)
    nothing = (None,) * 8
    assert rows_of(partner_source(files, sources)) == sorted(
        [
            ("a", 2, "c", "1", None, "paid", "1,5", "EUR", None, " x", 'say "é"', None),
            ("a", 5, "c", *nothing, "1,2"),
            ("b", 1, "j", "1.50", None, None, "ß", None, None, None, None, None),
            ("b", 2, "j", *nothing, "[1]"),
            ("c", None, "j", *nothing, None),
            ("g", 1, "j", "7", *nothing[1:], None),
        ],
        key=str,
    )
    assert {r.path for r in partner_source(files, sources, "c").collect()} == {"a"}
    assert partner_source(files, sources, "off").count() == 0
    with pytest.raises(UnknownExtractorError, match="'nowhere'. Available: c, j, off"):
        partner_source(files, sources, "nowhere")


def test_records_agree_with_the_load(spark, tables):
    """The source gives the lines and fields that the load of partner files parses."""
    files, sources = read_table(spark, tables, "feed_files"), read_table(spark, tables, "feed_sources")
    parsed = feed_records(decode_files(files, sources).where("configured and enabled"))
    expected = parsed.select("path", "line_no", "source_name", *FEED_FIELDS, F.when(F.col("shape_error").isNotNull(), F.col("line")))
    found = partner_source(files, sources)
    assert rows_of(found.where("line_no is not null")) == rows_of(expected)
    assert found.where("line_no is null").count() == decode_files(files, sources).where("configured and enabled and text is null").count()
