"""Relational database tables over JDBC.

``load_table`` bulk-loads a frame so that the target changes in a single
commit: executors insert in parallel, ``batch_size`` rows per statement,
into a staging table; one transaction on the database then empties the
target and copies the staging rows in.  A target created by this call is
dropped again if the load fails, and the staging table is always dropped.

``read_table`` reads a table back in parallel, splitting on a numeric key
between its smallest and largest value, so no single task reads it whole.

Both need a database reachable from the driver and every executor, and
the database's JDBC driver on the classpath.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_BATCH_SIZE = 1000


def _connection(spark: SparkSession, url: str, properties: dict[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    return jvm.java.sql.DriverManager.getConnection(url, props)


def _table_exists(conn, table: str) -> bool:
    meta = conn.getMetaData()
    for candidate in (table, table.upper(), table.lower()):
        rs = meta.getTables(None, None, candidate, None)
        try:
            if rs.next():
                return True
        finally:
            rs.close()
    return False


def load_table(
    df: DataFrame,
    url: str,
    table: str,
    key: str,
    column_types: str,
    properties: dict[str, str] | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> None:
    """Replace ``table`` with the rows of ``df``, committed once.

    ``column_types`` is the column list for CREATE TABLE, e.g.
    ``"userid BIGINT NOT NULL, gender VARCHAR(16)"``; ``key`` becomes the
    primary key of a table created here.
    """
    spark = df.sparkSession
    props = dict(properties or {})
    staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
    conn = _connection(spark, url, props)
    created = False
    try:
        stmt = conn.createStatement()
        if not _table_exists(conn, table):
            stmt.executeUpdate(f"CREATE TABLE {table} ({column_types}, PRIMARY KEY ({key}))")
            created = True
        stmt.executeUpdate(f"CREATE TABLE {staging} ({column_types})")
        df.write.mode("append").option("batchsize", batch_size).option("isolationLevel", "READ_COMMITTED").jdbc(
            url, staging, properties=props
        )
        conn.setAutoCommit(False)
        stmt.executeUpdate(f"DELETE FROM {table}")
        stmt.executeUpdate(f"INSERT INTO {table} SELECT * FROM {staging}")
        conn.commit()
        conn.setAutoCommit(True)
    except BaseException:
        if not conn.getAutoCommit():
            conn.rollback()
            conn.setAutoCommit(True)
        if created:
            conn.createStatement().executeUpdate(f"DROP TABLE {table}")
        raise
    finally:
        try:
            if _table_exists(conn, staging):
                conn.createStatement().executeUpdate(f"DROP TABLE {staging}")
        finally:
            conn.close()


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` with ``partitions`` parallel range queries on ``key``."""
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=props)
    row = bounds.first()
    lo, hi = row[0], row[1]
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=max(1, partitions),
        properties=props,
    )
