import datetime as dt
import hashlib
from decimal import Decimal

import pytest

from tidyload.functions.keys import with_idempotency_key


def py_key(*values):
    return hashlib.sha256("|".join(str(v) for v in values).encode("utf-8")).hexdigest()


@pytest.mark.parametrize(
    "values, schema",
    [
        ((1,), "a bigint"),
        (("1",), "a string"),
        ((Decimal("1.0"),), "a decimal(10,1)"),
        ((1, 2), "a bigint, b bigint"),
        ((2, 1), "a bigint, b bigint"),
        (("a|b", "c"), "a string, b string"),
        (("a", "b|c"), "a string, b string"),
        ((None,), "a string"),
        (("None",), "a string"),
        ((True,), "a boolean"),
        (("café",), "a string"),
        ((dt.date(2024, 1, 2),), "a date"),
        ((dt.datetime(2024, 1, 2, 3, 4, 5, 120000),), "a timestamp_ntz"),
        ((dt.datetime(2024, 1, 2, 3, 4, 5),), "a timestamp_ntz"),
        ((Decimal("1.50"),), "a decimal(12,2)"),
    ],
)
def test_key_matches_python_str_rendering(spark, values, schema):
    df = spark.createDataFrame([values], schema)
    got = with_idempotency_key(df, df.columns).first()["idempotency_key"]
    assert got == py_key(*values)


def test_known_vectors(spark):
    df = spark.createDataFrame([(1, "1", None)], "a bigint, b string, c string")
    row = with_idempotency_key(df, ["a"]).first()
    assert row["idempotency_key"] == "6b86b273ff34fce19d6b804eff5a3f5747ada4eaa22f1d49c01e52ddb7875b4b"
    assert with_idempotency_key(df, ["c"]).first()["idempotency_key"] == (
        "dc937b59892604f5a86ac96936cd7ff09e25f18ae6b758e8014a24c7fa039e91"
    )


def test_other_fields_never_change_the_key(spark):
    df = spark.createDataFrame([(7, "2024-01-01"), (7, "2025-06-30")], "id bigint, last_seen string")
    keys = {r["idempotency_key"] for r in with_idempotency_key(df, ["id"]).collect()}
    assert len(keys) == 1


def test_missing_key_field_raises(spark):
    df = spark.createDataFrame([(1,)], "a bigint")
    with pytest.raises(KeyError):
        with_idempotency_key(df, ["a", "b"])


def test_empty_key_fields_raise(spark):
    df = spark.createDataFrame([(1,)], "a bigint")
    with pytest.raises(ValueError):
        with_idempotency_key(df, [])


def test_unrenderable_type_is_refused(spark):
    df = spark.createDataFrame([(0.1,)], "a float")
    with pytest.raises(TypeError):
        with_idempotency_key(df, ["a"])
