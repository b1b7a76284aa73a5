"""Members of a JSON object as text.

Spark's JSON readers rewrite numbers (``12.50`` becomes ``12.5``) and accept
trailing text after an object, but a raw record must keep its values exactly as
the source wrote them and a broken record must be flagged.  This small helper
parses one JSON text strictly with the standard library and returns every
top-level member as text: strings as their value, numbers exactly as written,
``true``/``false`` as written, NULL for ``null``, nested values as compact JSON.
A repeated key keeps its last value.  It runs in Arrow batches on executors.
"""

from __future__ import annotations

import json

import sys

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this helper's code with the UDF, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Number(str):
    """Marks a JSON number token kept as the text it was written as."""


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _decoder() -> json.JSONDecoder:
    return json.JSONDecoder(parse_float=_Number, parse_int=_Number, parse_constant=_reject_constant)


def _clean(s: str) -> str:
    # Lone surrogates from escapes like "\ud800" cannot be stored as UTF-8.
    try:
        s.encode("utf-8")
        return s
    except UnicodeEncodeError:
        return s.encode("utf-8", "replace").decode("utf-8")


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return _clean(str(v))
    if v is True:
        return "true"
    if v is False:
        return "false"
    return _clean(json.dumps(v, ensure_ascii=False, separators=(",", ":")))


def _members(v) -> dict | None:
    if not isinstance(v, dict):
        return None
    return {_clean(k): _as_text(x) for k, x in v.items()}


def parse_object(text: str | None, array_member: str | None = None):
    """(is_object, members, items) for one JSON text; pure Python."""
    if text is None:
        return (None, None, None)
    try:
        value = _decoder().decode(text)
    except (ValueError, RecursionError):
        return (False, None, None)
    if not isinstance(value, dict):
        return (False, None, None)
    items = None
    if array_member is not None:
        arr = value.get(array_member)
        if isinstance(arr, list):
            items = [_members(x) for x in arr]
    return (True, _members(value), items)


OBJECT_TYPE = T.StructType(
    [
        T.StructField("is_object", T.BooleanType()),
        T.StructField("members", T.MapType(T.StringType(), T.StringType())),
        T.StructField("items", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
    ]
)


def _make_udf(array_member: str | None):
    def parse(text):
        return parse_object(text, array_member)

    return F.udf(parse, OBJECT_TYPE, useArrow=True)


_UDFS: dict = {}


def json_object(text: Column, array_member: str | None = None) -> Column:
    """Struct ``is_object, members, items`` for a JSON text column.

    ``items`` holds the members of each element of the top-level array named
    ``array_member`` (NULL for an element that is not an object), and is NULL
    when that member is missing or not an array.
    """
    if array_member not in _UDFS:
        _UDFS[array_member] = _make_udf(array_member)
    return _UDFS[array_member](text)


def parse_payload(text: str | None):
    """(is_object, members, line_members) for one JSON text: the last are the
    members of the object in ``line``, if ``format`` says that it is JSON."""
    is_object, members, _ = parse_object(text)
    line = members.get("line") if members and members.get("format") == "jsonl" else None
    return (is_object, members, parse_object(line)[1])


PAYLOAD_TYPE = "is_object boolean, members map<string, string>, line_members map<string, string>"


def json_payload(text: Column) -> Column:
    """Column form of :func:`parse_payload`.  Each text goes to Python once."""
    return F.udf(parse_payload, PAYLOAD_TYPE, useArrow=True)(text)


TYPE_NAMES = ("array", "boolean", "number", "object", "string")


def _type_name(v) -> str:
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, _Number):
        return "number"
    return {str: "string", dict: "object", list: "array"}[type(v)]


def object_paths(text: str | None) -> list[tuple[str, list[str], bool]] | None:
    """Every path below one JSON object with the types found there and whether
    it is null at least once; None if the text is no object."""
    try:
        value = _decoder().decode(text or "")
    except (ValueError, RecursionError):
        return None
    if not isinstance(value, dict):
        return None
    found: dict[str, set] = {}
    waiting = [("", value)]
    while waiting:
        path, v = waiting.pop()
        if isinstance(v, dict):
            below = [(f"{path}.{name}" if path else name, x) for name, x in v.items()]
        else:
            below = [(f"{path}[]", x) for x in v]
        for name, x in below:
            found.setdefault(name, set()).add(None if x is None else _type_name(x))
            if isinstance(x, (dict, list)):
                waiting.append((name, x))
    return [(_clean(path), sorted(t for t in types if t), None in types) for path, types in found.items()]


PATHS_TYPE = "array<struct<json_path: string, types: array<string>, is_null: boolean>>"


def json_paths(text: Column) -> Column:
    """Column form of :func:`object_paths`."""
    return F.udf(object_paths, PATHS_TYPE, useArrow=True)(text)
