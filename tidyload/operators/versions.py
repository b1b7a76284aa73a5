"""Numbered versions of a table under one folder.

Each load writes a complete new version, ``v00000001`` and so on; a version
counts only once Spark has written its ``_SUCCESS`` marker, so a load that
died half-way is invisible and is simply written again.  Readers take the
highest complete version.  Folders are listed through Hadoop's file system
API, so this works on any store Spark can write to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, root: str):
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, root: str) -> bool:
    fs, path = _fs(spark, root)
    return fs.exists(path)


def version_path(root: str, n: int, prefix: str = "v") -> str:
    return f"{root.rstrip('/')}/{prefix}{n:08d}"


def complete_versions(spark: SparkSession, root: str, prefix: str = "v") -> list[int]:
    fs, path = _fs(spark, root)
    markers = fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(path, f"{prefix}*/_SUCCESS")) or []
    names = [marker.getPath().toString().rsplit("/", 2)[1].removeprefix(prefix) for marker in markers]
    return sorted(int(name) for name in names if name.isdigit())


def latest_of_each(spark: SparkSession, root: str, folders: str) -> list[str]:
    """Of the complete folders that match the pattern ``folders``, the last by name in each parent."""
    fs, path = _fs(spark, root)
    markers = fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(path, f"{folders}/_SUCCESS")) or []
    found = sorted(marker.getPath().getParent().toString() for marker in markers)
    return list({folder.rsplit("/", 1)[0]: folder for folder in found}.values())


def write_version(df: DataFrame, root: str, n: int, prefix: str = "v") -> None:
    df.write.mode("overwrite").parquet(version_path(root, n, prefix))


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    versions = complete_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no complete version under {root}")
    return spark.read.parquet(version_path(root, versions[-1]))
