"""CSV inputs: the raw tables as exported files with a header row.

Every field is first read as text, spelled-out missing values in numeric
columns become NULL, and the declared types are then applied with ANSI
casts, so a malformed number fails the read instead of turning into NULL.
Text columns keep their tokens for ingest's cleaning step.  Quoted fields
may hold commas, doubled quotes and line breaks; multi-line parsing is only
enabled for tables with text columns, because it stops Spark from
splitting a file across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.functions.text import MISSING_TOKENS
from wayfare.sources.raw import SchemaMismatch
from wayfare.sources.schemas import TABLES, TableSpec


def read_csv(spark: SparkSession, path: str, table: str | TableSpec) -> DataFrame:
    """Read one exported table with its declared header and types."""
    spec = TABLES[table] if isinstance(table, str) else table
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in spec.schema.fields])
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("multiLine", bool(spec.text))
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
    )
    header = reader.csv(path).columns
    if header != spec.columns:
        raise SchemaMismatch(f"{path}: header {header} differs from declared {spec.columns}")
    raw = reader.schema(text_schema).csv(path)
    cols = []
    for field in spec.schema.fields:
        c = F.col(field.name)
        if field.name in spec.text:
            cols.append(c)
        else:
            value = F.when(c.isin(*MISSING_TOKENS), F.lit(None)).otherwise(F.trim(c))
            cols.append(value.cast(field.dataType).alias(field.name))
    return raw.select(*cols)
