import pytest
from pyspark.sql import functions as F

from tidyload.functions.codecs import decode_bytes
from tidyload.functions.jsonrec import json_object, parse_object


def test_numbers_stay_as_written():
    ok, members, _ = parse_object('{"total": 12.50, "qty": 007e0, "n": -0.5}'.replace("007e0", "7e0"))
    assert ok and members == {"total": "12.50", "qty": "7e0", "n": "-0.5"}


@pytest.mark.parametrize(
    "text",
    ['{"a":1', '[1,2]', "null", '"s"', '{"a":1} x', "", '{"a": NaN}', "{'a': 1}"],
)
def test_not_one_object(text):
    assert parse_object(text)[0] is False


def test_missing_versus_null_and_last_key_wins():
    ok, members, _ = parse_object('{"customer_id": null, "id": "1", "id": "2"}')
    assert ok and "customer_id" in members and members["customer_id"] is None and members["id"] == "2"


def test_unicode_escapes_are_decoded():
    assert parse_object('{"n": "caf\\u00e9"}')[1] == parse_object('{"n": "café"}')[1]


def test_nested_items_keep_written_amounts():
    ok, _, items = parse_object('{"lines": [{"amount": 1.10}, {"amount": "2"}, 3]}', "lines")
    assert items == [{"amount": "1.10"}, {"amount": "2"}, None]


def test_json_object_runs_on_executors(spark):
    df = spark.createDataFrame([('{"a": 1.50}',), ("{bad",)], "t string")
    rows = df.select(json_object(F.col("t")).alias("o")).collect()
    assert rows[0]["o"]["members"] == {"a": "1.50"} and rows[1]["o"]["is_object"] is False


def test_byte_order_marks_are_binding():
    assert decode_bytes(b"\xef\xbb\xbfhi", ["cp1252"]) == ("utf-8", True, "hi")
    assert decode_bytes(b"\xff\xfeh\x00i\x00", ["utf-8"]) == ("utf-16le", True, "hi")
    # Truncated UTF-16 after a mark must fail, although cp1252 would accept it.
    assert decode_bytes(b"\xff\xfea", ["cp1252"]) == (None, True, None)


def test_fallback_encodings_in_order():
    assert decode_bytes(b"caf\xe9", ["utf-8", "cp1252"]) == ("cp1252", False, "café")
    assert decode_bytes(b"\x805", ["utf-8", "cp1252"]) == ("cp1252", False, "€5")
    assert decode_bytes(b"\x81", ["utf-8", "cp1252"]) == (None, False, None)
    assert decode_bytes(b"plain", ["utf-8", "cp1252"]) == ("utf-8", False, "plain")
    assert decode_bytes(b"x", []) == (None, False, None)
