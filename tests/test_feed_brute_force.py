"""Partner-file jobs against an independent pure-Python reading of the same
rules, over every file of the sf0.01 tables."""

import datetime as dt
import json
import re
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from tidyload.functions.codecs import decode_bytes
from tidyload.plans import all_sources, feeds

FIELDS = ("order_id", "customer_id", "status", "total", "currency", "order_date", "updated_at", "note")
KNOWN = {"PENDING", "PAID", "SHIPPED", "DELIVERED", "CANCELLED", "REFUNDED"}
MONEY = re.compile(r"-?[0-9]+(\.[0-9]{1,2})?")


def split(text):
    text = text.replace("\r\n", "\n")
    if text == "":
        return []
    pieces = text.split("\n")
    return pieces[:-1] if text.endswith("\n") else pieces


def rfc4180(line):
    """Fields of a line, or None when it is not well-formed RFC 4180."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                k = line.find('"', j)
                if k < 0:
                    return None
                buf.append(line[j:k])
                if k + 1 < n and line[k + 1] == '"':
                    buf.append('"')
                    j = k + 2
                    continue
                i = k + 1
                break
            fields.append("".join(buf))
        else:
            k = line.find(",", i)
            k = n if k < 0 else k
            if '"' in line[i:k]:
                return None
            fields.append(line[i:k])
            i = k
        if i == n:
            return fields
        if line[i] != ",":
            return None
        i += 1
        if i == n:
            fields.append("")
            return fields


def json_object(line):
    def no_constants(name):
        raise ValueError(name)

    try:
        v = json.loads(line, parse_float=str, parse_int=str, parse_constant=no_constants)
    except ValueError:
        return None
    if not isinstance(v, dict):
        return None
    return {k: (x if isinstance(x, str) or x is None else json.dumps(x) if not isinstance(x, bool) else str(x).lower())
            for k, x in v.items()}


def is_date(t):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return False
    try:
        dt.date.fromisoformat(t)
        return True
    except ValueError:
        return False


def outcome(rec):
    get = lambda f: None if rec.get(f) is None else rec[f].strip(" ")
    oid, cid, st, tot, od = get("order_id"), get("customer_id"), get("status"), get("total"), get("order_date")
    valid = (
        oid is not None and re.fullmatch("[0-9]+", oid) and int(oid) < 2**63
        and (cid in (None, "") or (re.fullmatch("[0-9]+", cid) and int(cid) < 2**63))
        and st not in (None, "")
        and tot not in (None, "") and MONEY.fullmatch(tot) and abs(Decimal(tot)) < Decimal(10) ** 10
        and od not in (None, "") and is_date(od)
    )
    oid_value = int(oid) if oid is not None and re.fullmatch("[0-9]+", oid) and int(oid) < 2**63 else None
    if not valid:
        return "ValidationError", oid_value
    if not Decimal(tot) > 0 or st.upper() not in KNOWN:
        return "TransformError", int(oid)
    return "accepted", int(oid)


def changed_at(text):
    """A change time, or the earliest time when it does not read as one."""
    if text is None or not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", text.strip(" ")):
        return dt.datetime.min
    return dt.datetime.fromisoformat(text.strip(" "))


@pytest.fixture(scope="module")
def parsed(tables):
    sf_dir = tables
    conf = {s: (enc, fmt, on) for s, enc, fmt, on in duckdb.sql(
        f"SELECT source_name, encodings, format, enabled FROM '{sf_dir}/feed_sources.parquet'").fetchall()}
    rows = duckdb.sql(f"SELECT path, source_name, content, received_at FROM '{sf_dir}/feed_files.parquet'").fetchall()
    out = {"outcomes": Counter(), "csv": {}, "jsonl": {}, "encoding": Counter(), "accepted": []}
    for path, source, content, received_at in rows:
        enc, fmt, on = conf.get(source, (["utf-8"], None, None))
        encoding, bom, text = decode_bytes(content, enc)
        out["encoding"][(source, encoding or "failed", bom)] += 1
        if source not in conf:
            out["outcomes"][(path, None, None, "UnknownExtractorError")] += 1
            continue
        if text is not None:
            for no, line in enumerate(split(text), 1):
                if fmt == "csv" and no > 1 and line != "":
                    out["csv"][(path, no)] = rfc4180(line)
        if not on:
            continue
        if text is None:
            out["outcomes"][(path, None, None, "DecodingError")] += 1
            continue
        for no, line in enumerate(split(text), 1):
            if line in ("", "null") or (fmt == "csv" and no == 1):
                continue
            if fmt == "csv":
                f = rfc4180(line)
                rec = None if f is None or len(f) != 8 else {k: (v if v != "" else None) for k, v in zip(FIELDS, f)}
            else:
                rec = json_object(line)
            if rec is None:
                out["outcomes"][(path, no, None, "ValidationError")] += 1
                continue
            kind, oid = outcome(rec)
            out["outcomes"][(path, no, oid, kind)] += 1
            if kind == "accepted":
                out["accepted"].append((oid, changed_at(rec.get("updated_at")), received_at, path, no, source))
    return out


def test_ingest_feed_files_outcomes(spark, tables, parsed):
    sf_dir = tables
    got = Counter(tuple(r) for r in feeds.ingest_feed_files(spark, sf_dir).collect())
    assert got == parsed["outcomes"]


def test_parse_csv_feed(spark, tables, parsed):
    sf_dir = tables
    got = {(r["path"], r["line_no"]): r for r in feeds.parse_csv_feed(spark, sf_dir).collect()}
    assert set(got) == set(parsed["csv"])
    for key, fields in parsed["csv"].items():
        row = got[key]
        if fields is None or len(fields) != 8:
            assert row["corrupt"] and row["order_id"] is None
        else:
            assert not row["corrupt"]
            assert [row[f] for f in FIELDS] == [v if v != "" else None for v in fields]


def test_encoding_report(spark, tables, parsed):
    sf_dir = tables
    got = Counter({(r["source_name"], r["encoding"], r["bom"]): r["files"] for r in feeds.encoding_report(spark, sf_dir).collect()})
    assert got == parsed["encoding"]


def _utf8_jsonl_lines(sf_dir):
    jsonl = {s for s, f in duckdb.sql(f"SELECT source_name, format FROM '{sf_dir}/feed_sources.parquet'").fetchall()
             if f == "jsonl"}
    for path, source, content in duckdb.sql(f"SELECT path, source_name, content FROM '{sf_dir}/feed_files.parquet'").fetchall():
        if source not in jsonl:
            continue
        data = content[3:] if content.startswith(b"\xef\xbb\xbf") else content
        try:
            text = data.decode("utf-8")
        except UnicodeDecodeError:
            continue
        for no, line in enumerate(split(text), 1):
            yield path, no, line


def test_parse_jsonl_feed(spark, tables):
    sf_dir = tables
    got = {(r["path"], r["line_no"]): r for r in feeds.parse_jsonl_feed(spark, sf_dir).collect()}
    expected = {}
    for path, no, line in _utf8_jsonl_lines(sf_dir):
        if line == "":
            continue
        expected[(path, no)] = json_object(line)
    assert set(got) == set(expected)
    for key, rec in expected.items():
        row = got[key]
        assert row["is_object"] == (rec is not None)
        if rec is None:
            assert row["order_id"] is None and row["extra_keys"] is None
            continue
        assert [row[f] for f in FIELDS] == [rec.get(f) for f in FIELDS]
        assert row["customer_id_present"] == ("customer_id" in rec)
        assert row["extra_keys"] == sorted(k for k in rec if k not in FIELDS and k != "lines")


def test_malformed_feed_lines(spark, tables, parsed):
    sf_dir = tables
    got = Counter((r["path"], r["line_no"], r["reason"]) for r in feeds.malformed_feed_lines(spark, sf_dir).collect())
    expected = Counter()
    for (path, no, _, kind), n in parsed["outcomes"].items():
        if kind == "DecodingError":
            expected[(path, None, "decoding")] += n
    conf = {s: f for s, f in duckdb.sql(f"SELECT source_name, format FROM '{sf_dir}/feed_sources.parquet'").fetchall()}
    for (path, no, _, kind), n in parsed["outcomes"].items():
        if kind == "ValidationError" and no is not None:
            source = path.split("/")[1]
            line_shape_bad = (path, no) in parsed["csv"] and (parsed["csv"][(path, no)] is None or len(parsed["csv"][(path, no)]) != 8)
            if conf.get(source) == "csv" and line_shape_bad:
                expected[(path, no, "field_count")] += n
    csv_only = Counter({k: v for k, v in got.items() if k[2] in ("field_count", "decoding")})
    assert csv_only == expected


def test_feed_file_lineage(spark, tables, parsed):
    stored = dict(duckdb.sql(f"SELECT order_id, updated_at FROM '{tables}/target_orders.parquet'").fetchall())
    last = {}
    for oid, *version in parsed["accepted"]:
        last[oid] = max(last.get(oid, version), version)
    expected = {
        (oid, source, path, no, received_at.date())
        for oid, (at, received_at, path, no, source) in last.items() if oid not in stored or not stored[oid] > at
    }
    got = [tuple(r) for r in feeds.feed_file_lineage(spark, tables).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_latest_partner_orders(spark, tables, parsed):
    last = {}
    for oid, at, received_at, path, no, _ in parsed["accepted"]:
        if at > dt.datetime.min:
            last[oid] = max(last.get(oid, (at, received_at, path, no)), (at, received_at, path, no))
    got = {r["order_id"]: (r["updated_at"], r["path"]) for r in feeds.latest_partner_orders(spark, tables).collect()}
    assert got == {oid: (at, path) for oid, (at, _, path, _) in last.items()}


def test_ingest_all_sources_partner_counts(spark, tables, parsed):
    points = dict(duckdb.sql(f"SELECT source_name, value FROM '{tables}/resume_points.parquet'").fetchall())
    files = duckdb.sql(f"SELECT path, source_name, received_at FROM '{tables}/feed_files.parquet'").fetchall()
    after = {p: s for p, s, at in files if s not in points or at > dt.datetime.fromisoformat(points[s])}
    expected = Counter()
    for (path, _, _, kind), n in parsed["outcomes"].items():
        if path in after and kind != "UnknownExtractorError":
            expected[(after[path], kind == "accepted")] += n
    rows = [r for r in all_sources.ingest_all_sources(spark, tables).collect() if r["source_name"].startswith("partner")]
    assert rows
    for r in rows:
        assert (r["accepted"], r["rejected"]) == (expected[(r["source_name"], True)], expected[(r["source_name"], False)])
        assert r["records"] == r["accepted"] + r["rejected"]
        assert r["read_to"] == max(at for _, s, at in files if s == r["source_name"])
