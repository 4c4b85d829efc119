"""Readers for the raw input tables.

Raw tables are Parquet datasets named after the table and split
(``<dir>/user_actions.parquet``, ``<dir>/user_actions_test.parquet``).  The
file schema is checked against the declared one before any data is read, so a
type or column mismatch fails the job up front instead of mid-way through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wayfare.sources.schemas import TABLES, TableSpec


class SchemaMismatch(ValueError):
    """The stored table does not carry the declared columns and types."""


def table_path(source_dir: str, spec: TableSpec, split: str = "train") -> str:
    return f"{source_dir.rstrip('/')}/{spec.source_name(split)}.parquet"


def check_schema(actual: T.StructType, spec: TableSpec, where: str) -> None:
    """Fail unless every declared column is present with its declared type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in spec.schema.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def csv_path(source_dir: str, spec: TableSpec, split: str = "train") -> str:
    return f"{source_dir.rstrip('/')}/{spec.source_name(split)}.csv"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def resolve_path(spark: SparkSession, source_dir: str, spec: TableSpec, split: str = "train") -> str:
    """The stored file or folder of a raw table: Parquet if present, else a CSV export."""
    parquet = table_path(source_dir, spec, split)
    if _exists(spark, parquet):
        return parquet
    csv = csv_path(source_dir, spec, split)
    return csv if _exists(spark, csv) else parquet


def read_raw(
    spark: SparkSession, source_dir: str, table: str | TableSpec, split: str = "train"
) -> DataFrame:
    """Read one raw table of a split with its declared schema.

    Parquet is read when present: its footer is checked first (a
    metadata-only read) and the frame projects exactly the declared columns,
    so Catalyst prunes the scan to them.  Otherwise a ``<name>.csv`` export
    is read with the same declared layout.
    """
    spec = TABLES[table] if isinstance(table, str) else table
    path = resolve_path(spark, source_dir, spec, split)
    if path.endswith(".csv"):
        from wayfare.sources.csv import read_csv

        return read_csv(spark, path, spec)
    df = spark.read.parquet(path)
    check_schema(df.schema, spec, path)
    return df.select(*spec.columns)
