"""Strict decoding of raw file bytes.

A leading byte-order mark is binding: EF BB BF means UTF-8 and FF FE means
UTF-16LE; the mark is removed and the rest must decode.  Without a mark the
configured encodings are tried in order and the first that decodes every byte
strictly wins.  Spark has no non-throwing decode for these charsets, so this
small helper runs in Arrow batches on executors.
"""

from __future__ import annotations

import codecs

import sys

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this helper's code with the UDF, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UTF8_BOM = b"\xef\xbb\xbf"
UTF16LE_BOM = b"\xff\xfe"

# Names accepted in a source's encoding list, mapped to Python codec names.
_CODECS = {"utf-8": "utf-8", "utf8": "utf-8", "cp1252": "cp1252", "windows-1252": "cp1252",
           "utf-16le": "utf-16-le", "utf-16-le": "utf-16-le", "latin-1": "latin-1",
           "iso-8859-1": "latin-1", "ascii": "ascii"}


def _strict(data: bytes, name: str) -> str | None:
    codec = _CODECS.get(name.lower())
    if codec is None:
        return None
    try:
        text = codecs.decode(data, codec, "strict")
    except (UnicodeDecodeError, ValueError):
        return None
    try:
        text.encode("utf-8")
    except UnicodeEncodeError:
        return None
    return text


def decode_bytes(content: bytes | None, encodings):
    """(encoding, bom, text); encoding and text are NULL when nothing fits."""
    if content is None:
        return (None, None, None)
    data = bytes(content)
    if data.startswith(UTF8_BOM):
        text = _strict(data[3:], "utf-8")
        return ("utf-8" if text is not None else None, True, text)
    if data.startswith(UTF16LE_BOM):
        text = _strict(data[2:], "utf-16le")
        return ("utf-16le" if text is not None else None, True, text)
    for name in list(encodings) if encodings is not None else ["utf-8"]:
        text = _strict(data, name)
        if text is not None:
            return (name, False, text)
    return (None, False, None)


DECODED_TYPE = T.StructType(
    [
        T.StructField("encoding", T.StringType()),
        T.StructField("bom", T.BooleanType()),
        T.StructField("text", T.StringType()),
    ]
)

_decode_udf = F.udf(decode_bytes, DECODED_TYPE, useArrow=True)


def decode_content(content: Column, encodings: Column) -> Column:
    """Struct ``encoding, bom, text`` for a binary column and an encoding list."""
    return _decode_udf(content, encodings)
