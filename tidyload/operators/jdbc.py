"""Upsert into a relational table in set-based batches.

The batch is first written to a staging table with Spark's JDBC writer,
whose partition count caps the number of open connections; then one
statement merges the staging table into the destination on the driver's
single connection.  Rows are never written one by one.  If the merge fails,
every row of the batch becomes a LoadError dead letter, since a failed write
is worth retrying.

This module needs a database reachable by every executor; none is started
by the library or its tests.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyload.operators import dead_letters as dl

# Connection pool bounds of the destination database.
MIN_CONNECTIONS = 2
MAX_CONNECTIONS = 10


def merge_statement(table: str, staging: str, columns: Sequence[str], keys: Sequence[str],
                    version: str = "updated_at", dialect: str = "postgres") -> str:
    """The set-based statement: insert new keys, replace rows unless the
    stored version is later."""
    cols = ", ".join(columns)
    non_keys = [c for c in columns if c not in keys]
    if dialect == "postgres":
        updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in non_keys)
        return (
            f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} "
            f"ON CONFLICT ({', '.join(keys)}) DO UPDATE SET {updates} "
            f"WHERE NOT ({table}.{version} > EXCLUDED.{version})"
        )
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    updates = ", ".join(f"{c} = s.{c}" for c in non_keys)
    values = ", ".join(f"s.{c}" for c in columns)
    return (
        f"MERGE INTO {table} t USING {staging} s ON ({on}) "
        f"WHEN MATCHED AND NOT (t.{version} > s.{version}) THEN UPDATE SET {updates} "
        f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({values})"
    )


def upsert_jdbc(
    batch: DataFrame,
    url: str,
    table: str,
    keys: Sequence[str],
    properties: Mapping[str, str],
    run_id: str,
    run_at: dt.datetime,
    staging: str | None = None,
    connections: int = MAX_CONNECTIONS,
    batchsize: int = 10_000,
    dialect: str = "postgres",
) -> DataFrame | None:
    """Merge ``batch`` (one row per key) into ``table``.

    Returns None on success, else the LoadError dead letters of the batch.
    """
    if not MIN_CONNECTIONS <= connections <= MAX_CONNECTIONS:
        raise ValueError(f"connections must be between {MIN_CONNECTIONS} and {MAX_CONNECTIONS}")
    staging = staging or f"{table}_staging_{run_id.replace('-', '_')}"
    props = dict(properties)
    (
        batch.write.mode("overwrite")
        .option("numPartitions", connections)
        .option("batchsize", batchsize)
        .jdbc(url, staging, properties=props)
    )
    statement = merge_statement(table, staging, batch.columns, keys, dialect=dialect)
    jvm = batch.sparkSession._jvm
    info = jvm.java.util.Properties()
    for k, v in props.items():
        info.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(statement)
        stmt.executeUpdate(f"DROP TABLE {staging}")
        conn.commit()
        return None
    except Py4JJavaError as exc:
        # Only the database's own errors become dead letters; bugs still raise.
        conn.rollback()
        failed = batch.select(
            "source_name",
            F.lit("load").alias("stage"),
            F.lit("LoadError").alias("error_type"),
            F.lit(f"merge into {table} failed: {type(exc).__name__}").alias("error_message"),
            F.to_json(F.struct(*[F.col(c) for c in batch.columns]), {"ignoreNullFields": "false"}).alias("_payload"),
        )
        return dl.to_dead_letters(failed, run_id, run_at, payload=F.col("_payload"))
    finally:
        conn.close()
