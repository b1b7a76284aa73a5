"""Jobs without an exact SQL statement, checked against brute-force Python
over the same small tables, or against exact answers for approximations."""

import json
import math

import duckdb

from tidyload.functions.codecs import decode_bytes
from tidyload.plans import dead_letters, feeds


def _py_config(sf_dir):
    return {s: (enc, fmt) for s, enc, fmt in duckdb.sql(
        f"SELECT source_name, encodings, format FROM '{sf_dir}/feed_sources.parquet'").fetchall()}


def test_decoding_matches_python_codecs(spark, tables):
    sf_dir = tables
    conf = _py_config(sf_dir)
    files = duckdb.sql(f"SELECT path, source_name, content FROM '{sf_dir}/feed_files.parquet'").fetchall()
    got = {r["path"]: r for r in feeds.decode_feed_files(spark, sf_dir).collect()}
    for path, source, content in files:
        enc = conf[source][0] if source in conf else ["utf-8"]
        encoding, bom, text = decode_bytes(content, enc)
        row = got[path]
        assert (row["encoding"], row["bom"], row["text"]) == (encoding, bom, text)
        if text is not None:
            codec = {"utf-8": "utf-8", "cp1252": "cp1252", "utf-16le": "utf-16-le"}[encoding]
            mark = {"utf-8": b"\xef\xbb\xbf", "utf-16le": b"\xff\xfe"}.get(encoding, b"") if bom else b""
            assert mark + text.encode(codec) == content


def test_split_lines_round_trip(spark, tables):
    sf_dir = tables
    texts = {r["path"]: r["text"] for r in feeds.decode_feed_files(spark, sf_dir).collect() if r["text"] is not None}
    lines = {}
    for r in feeds.split_feed_lines(spark, sf_dir).collect():
        lines.setdefault(r["path"], []).append((r["line_no"], r["line"]))
    for path, text in texts.items():
        got = [line for _, line in sorted(lines.get(path, []))]
        joined = "\n".join(got) + ("\n" if text.endswith("\n") else "")
        assert joined == text.replace("\r\n", "\n")


def test_payload_parse_matches_python(spark, tables):
    sf_dir = tables
    latest = duckdb.sql(f"""
        SELECT dead_letter_id, arg_max(payload, attempts) FROM '{sf_dir}/dead_letters.parquet' GROUP BY 1""").fetchall()
    got = {r["dead_letter_id"]: r for r in dead_letters.parse_dead_letter_payload(spark, sf_dir).collect()}
    fields = ("order_id", "customer_id", "status", "total", "currency", "order_date", "updated_at")
    for dlid, payload in latest:
        row = got[dlid]
        try:
            value = json.loads(payload, parse_float=str, parse_int=str)
        except ValueError:
            value = None
        if not isinstance(value, dict):
            assert row["is_object"] is False and row["order_id"] is None
            continue
        assert row["is_object"] is True
        for f in fields:
            v = value.get(f)
            assert row[f] == (None if v is None else v if isinstance(v, str) else json.dumps(v))
        assert row["customer_id_present"] == ("customer_id" in value)
        assert row["extra_keys"] == sorted(k for k in value if k not in fields)
