"""Whole jobs.  Each takes a SparkSession and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns a DataFrame."""

import datetime as dt

# Default run parameters of the jobs: the run id and time a load stamps on the
# rows and letters it writes, and the time replay decisions are made at.
RUN_ID = "run-20250401T0000"
RUN_AT = dt.datetime(2025, 4, 1, 0, 0, 0)
AS_OF = dt.datetime(2025, 4, 1, 0, 0, 0)
REPLAY_RUN_AT = dt.datetime(2025, 4, 1, 1, 0, 0)
