import datetime as dt

from tidyload.operators.profile import row_digest

T0 = dt.datetime(2025, 1, 1, 0, 0, 0, 1)


def test_row_digest_tells_rows_apart_exactly(spark):
    rows = [
        ("a", T0, {"k": "1", "j": "2"}, None),
        ("a", T0, {"j": "2", "k": "1"}, None),  # the same map, another insertion order
        ("a", T0 + dt.timedelta(microseconds=1), {"k": "1", "j": "2"}, None),
        ("a", T0, {"k": "1", "j": "2"}, "null"),
        ("a", T0, {"k": "1", "j": None}, None),
        ("a", T0, {}, None),
        ('a","x', T0, {}, None),
    ]
    df = spark.createDataFrame(rows, "s string, t timestamp_ntz, m map<string,string>, n string")
    digests = [r[0] for r in df.select(row_digest(df)).collect()]
    assert digests[0] == digests[1]
    assert len(set(digests)) == len(rows) - 1
