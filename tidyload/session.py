"""Session-level helpers: where a job may write its tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared folder for written tables.

    The folder is the one the cluster names in ``spark.checkpoint.dir``.  Only
    a local-mode session without that setting gets a fresh folder of its own,
    so that tests and single-machine runs work too.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder "
            "for the tables it writes"
        )
    base = tempfile.mkdtemp(prefix="tidyload-")
    sc.setCheckpointDir(base)
    return base


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, under the shared folder."""
    return f"{shared_dir(spark)}/tidyload/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` as written to ``path``, a new folder, so that later steps read
    its rows instead of working them out again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, int | str]) -> Iterator[None]:
    """Hold these settings of the session for the jobs that run meanwhile."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A large input already arrives in many splits and is returned unchanged;
    a small table stored as one row group would otherwise run every later
    narrow step, validation and Python helpers included, in a single task.
    Filters and column pruning still reach the scan below the repartition.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)
