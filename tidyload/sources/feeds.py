"""Partner files: decode bytes to text, split lines, parse CSV and JSON lines.

A file is one row (path, source_name, received_at, content).  Decoding and
splitting keep each file's lineage, so every parsed record can point at the
path and line it came from.  CSV fields are split with an RFC 4180 regular
expression on the JVM; JSON members go through the strict JSON helper.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyload.functions.codecs import decode_content
from tidyload.functions.jsonrec import json_object

# Fields of a partner order record, in CSV column order.
FEED_FIELDS = ("order_id", "customer_id", "status", "total", "currency", "order_date", "updated_at", "note")

# One RFC 4180 field: quoted (a doubled quote inside is one quote) or bare.
# Possessive quantifiers keep long fields from exhausting the regex stack.
_FIELD = r'("(?:[^"]++|"")*+"|[^,"]*+)'


def _fields_regex(n: int, more: bool = False) -> str:
    return "^" + ",".join([_FIELD] * n) + (f"(?:,{_FIELD})*+$" if more else "$")


def decode_files(files: DataFrame, sources: DataFrame) -> DataFrame:
    """Add format, enabled, configured, encoding, bom, text and error_type.

    Encodings come from the file's source (enabled or not); an unconfigured
    source gets utf-8 alone.  A file nothing decodes gets text NULL and
    error_type DecodingError.

    UTF-8 files, with or without a mark, are validated and decoded on the
    JVM.  Only the other files send their bytes to the Python helper, which
    receives NULL for the rest.
    """
    conf = sources.select("source_name", "format", "enabled", "encodings", F.lit(True).alias("configured"))
    j = files.join(conf, "source_name", "left").withColumn("configured", F.coalesce("configured", F.lit(False)))
    encodings = F.when(F.col("configured"), F.col("encodings")).otherwise(F.array(F.lit("utf-8")))
    content = F.col("content")
    utf8_mark = F.substring(content, 1, 3) == F.lit(bytearray(b"\xef\xbb\xbf"))
    utf16_mark = F.substring(content, 1, 2) == F.lit(bytearray(b"\xff\xfe"))
    after_mark = content.substr(F.lit(4), F.length(content)).cast("string")
    whole = content.cast("string")
    first_is_utf8 = F.lower(F.try_element_at(encodings, F.lit(1))).isin("utf-8", "utf8")
    plain_utf8 = ~utf8_mark & ~utf16_mark & F.coalesce(first_is_utf8, F.lit(False)) & F.is_valid_utf8(whole)
    jvm_text = F.when(utf8_mark, F.when(F.is_valid_utf8(after_mark), after_mark)).when(plain_utf8, whole)
    needs_python = ~utf8_mark & ~plain_utf8
    d = j.withColumn("_d", decode_content(F.when(needs_python, content), encodings)).withColumn("_jvm", jvm_text)
    text = F.when(needs_python, F.col("_d.text")).otherwise(F.col("_jvm"))
    encoding = F.when(needs_python, F.col("_d.encoding")).when(F.col("_jvm").isNotNull(), F.lit("utf-8"))
    bom = F.when(needs_python, F.col("_d.bom")).otherwise(utf8_mark)
    return d.select(
        *[c for c in j.columns if c != "encodings"],
        encoding.alias("encoding"),
        bom.alias("bom"),
        text.alias("text"),
        F.when(text.isNull(), F.lit("DecodingError")).alias("error_type"),
    )


def decode_utf8(files: DataFrame) -> DataFrame:
    """Add text: the content as strict UTF-8 with a leading EF BB BF removed,
    NULL when it is not valid UTF-8.  Runs on the JVM."""
    raw = F.col("content").cast("string")
    text = F.when(F.is_valid_utf8(raw), F.regexp_replace(raw, "^﻿", ""))
    return files.withColumn("text", text)


def split_lines(decoded: DataFrame, keep: Sequence[str] = ("path", "source_name")) -> DataFrame:
    """One row per line of each decoded file: ``keep`` columns, line_no from
    1 and the line as is.  A CR right before an LF is dropped; the empty piece
    after a final LF is not a line."""
    text = F.replace(F.col("text"), F.lit("\r\n"), F.lit("\n"))
    pieces = F.split(text, "\n", -1)
    pieces = F.when(text == F.lit(""), F.array().cast("array<string>")).when(
        text.endswith("\n"), F.slice(pieces, 1, F.size(pieces) - 1)
    ).otherwise(pieces)
    exploded = decoded.where(F.col("text").isNotNull()).select(*keep, F.posexplode(pieces).alias("_pos", "line"))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def _unquote(field: Column) -> Column:
    """A field's value: outer quotes removed and doubled quotes made single;
    NULL when empty."""
    body = field.substr(F.lit(2), F.length(field) - F.lit(2))
    value = F.when(field.startswith('"'), F.replace(body, F.lit('""'), F.lit('"'))).otherwise(field)
    return F.when(value != F.lit(""), value)


def csv_fields(line: Column, names: Sequence[str] = FEED_FIELDS, more: bool = False) -> tuple[Column, list[Column]]:
    """(corrupt, fields) of one CSV line: corrupt is true when the line does
    not split into exactly ``len(names)`` RFC 4180 fields, and then every
    field is NULL.  With ``more``, further fields are ignored.  Empty fields,
    quoted or not, are NULL."""
    pattern = _fields_regex(len(names), more)
    ok = line.rlike(pattern)
    fields = [F.when(ok, _unquote(F.regexp_extract(line, pattern, i + 1))).alias(n) for i, n in enumerate(names)]
    return (~ok).alias("corrupt"), fields


def json_columns(line: Column, names: Sequence[str] = FEED_FIELDS, array_member: str | None = "lines") -> dict[str, Column]:
    """Columns parsed from a JSON line: is_object, each declared member as
    text, customer_id_present, line_count, extra_keys and ``_items`` (the
    members of each element of ``array_member``); all NULL for non-objects.
    Use on a column already holding the parsed struct for a single parse."""
    obj = line
    is_obj = F.coalesce(obj["is_object"], F.lit(False))
    members = obj["members"]
    declared = F.array(*[F.lit(n) for n in (*names, *([array_member] if array_member else []))])
    cols = {"is_object": is_obj}
    cols.update({n: F.when(is_obj, members[n]) for n in names})
    cols["customer_id_present"] = F.when(is_obj, F.map_contains_key(members, "customer_id"))
    cols["line_count"] = F.when(is_obj & obj["items"].isNotNull(), F.size(obj["items"])).cast("int")
    cols["extra_keys"] = F.when(is_obj, F.array_sort(F.array_except(F.map_keys(members), declared)))
    cols["_items"] = F.when(is_obj, obj["items"])
    return cols


def parsed_json(df: DataFrame, line: str = "line", array_member: str | None = "lines") -> DataFrame:
    """Add ``_obj``, the strict parse of a JSON text column."""
    return df.withColumn("_obj", json_object(F.col(line), array_member))


def record_lines(lines: DataFrame, skip_header: Column) -> DataFrame:
    """Lines that may hold a record: not empty, not the literal ``null`` and
    not a header line."""
    return lines.where((F.col("line") != F.lit("")) & (F.col("line") != F.lit("null")) & ~skip_header)


def partner_records(decoded: DataFrame) -> DataFrame:
    """Decoded csv and jsonl files as records: path, line_no, source_name, the
    eight text fields and ``malformed``, the text of a line that holds no record.

    A file that could not be decoded gives one row with nothing but its path
    and source.  Tables and streams are read alike: every file is taken once,
    by one chain of steps.
    """
    text = F.col("text")
    # a file without text passes as one line of its own
    whole = decoded.where(F.col("format").isin("csv", "jsonl")).withColumns(
        {"text": F.coalesce(text, F.lit("null")), "_unread": text.isNull()}
    )
    is_csv = F.col("format") == F.lit("csv")
    lines = split_lines(whole, keep=("path", "source_name", "format", "_unread"))
    header = is_csv & (F.col("line_no") == F.lit(1))
    lines = lines.where(F.col("_unread") | (~F.col("line").isin("", "null") & ~header))
    line = F.when(~F.col("_unread"), F.col("line"))
    corrupt, fields = csv_fields(line)
    parsed = lines.withColumn("_obj", json_object(F.when(~is_csv, line), None))
    members = F.col("_obj.members")
    is_record = F.when(is_csv, ~corrupt).otherwise(F.col("_obj.is_object"))
    return parsed.select(
        "path", F.when(~F.col("_unread"), F.col("line_no")).alias("line_no"), "source_name",
        *[F.when(is_csv, field).otherwise(members[name]).alias(name) for name, field in zip(FEED_FIELDS, fields, strict=True)],
        F.when(~is_record, line).alias("malformed"),
    )


def feed_records(decoded: DataFrame) -> DataFrame:
    """Record lines of decoded csv and jsonl files with their text fields.

    Columns: path, source_name, received_at, format, line_no, line,
    shape_error (``field_count`` or ``not_object`` when the line cannot be
    parsed), the eight text fields and customer_id_present.
    """
    lines = split_lines(decoded, keep=("path", "source_name", "received_at", "format"))
    fmt = F.col("format")
    recs = record_lines(lines, (fmt == F.lit("csv")) & (F.col("line_no") == F.lit(1)))
    corrupt, cfields = csv_fields(F.col("line"))
    csv = recs.where(fmt == F.lit("csv")).select(
        "*", F.when(corrupt, F.lit("field_count")).alias("shape_error"), *cfields,
        F.lit(True).alias("customer_id_present"),
    )
    js = parsed_json(recs.where(fmt == F.lit("jsonl")))
    jcols = json_columns(F.col("_obj"))
    jsonl = js.select(
        *recs.columns,
        F.when(~jcols["is_object"], F.lit("not_object")).alias("shape_error"),
        *[jcols[n].alias(n) for n in FEED_FIELDS],
        jcols["customer_id_present"].alias("customer_id_present"),
    )
    return csv.unionByName(jsonl.select(*csv.columns))
