"""How many whole files Python helpers hold, on files made up for the test."""

import pandas as pd
from pyspark.sql import functions as F

from tidyload.plans.feeds import FILES_AT_ONCE, decoded_once


def test_python_gets_a_bounded_number_of_whole_files(spark, tmp_path):
    @F.pandas_udf("long")
    def together(ids: pd.Series) -> pd.Series:
        return pd.Series([len(ids)] * len(ids))

    files = spark.range(0, 1000, 1, 1).select("id", F.lit("x").alias("text"), F.lit(b"x").alias("content"), together("id").alias("together"))
    found = decoded_once(files, str(tmp_path)).agg(F.count("id"), F.max("together")).first()
    assert tuple(found) == (1000, FILES_AT_ONCE)
