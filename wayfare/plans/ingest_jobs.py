"""Ingest jobs: raw table → validated, cleaned table plus quarantine.

Each job reads one raw table of a split with its declared schema, validates
and cleans it, and writes three tables in the split's namespace: the cleaned
table under the input's name, ``<name>_quarantine`` with every distinct
invalid row, the rules it breaks and its raw copy count, and
``<name>_clashing_keys``.  All writes are staged, so a failed run leaves the
earlier tables in place and a rerun rewrites the same contents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wayfare.operators.ingest import clean_columns
from wayfare.operators.validate import clashing_keys, clean_rows, invalid_rows, violation_counts
from wayfare.plans.warehouse import Warehouse, warehouse_for
from wayfare.sources.raw import read_raw
from wayfare.sources.schemas import ACTIONS, COMMENTS, LABELS, ORDERS, PROFILES, TableSpec

QUARANTINE_SUFFIX = "_quarantine"
CLASHES_SUFFIX = "_clashing_keys"


def run_ingest(
    spark: SparkSession, source_dir: str, spec: TableSpec, split: str, warehouse: Warehouse
) -> DataFrame:
    """Validate, clean and store one raw table; returns the stored cleaned table.

    The clashing keys are stored first: their size is then known, and when
    they are few the quarantine is read from the raw table without a shuffle
    of its valid rows.
    """
    raw = read_raw(spark, source_dir, spec, split)
    clashes = warehouse.replace(clashing_keys(raw, spec), split, spec.name + CLASHES_SUFFIX)
    warehouse.replace(invalid_rows(raw, spec, clashes), split, spec.name + QUARANTINE_SUFFIX)
    return warehouse.replace(clean_columns(clean_rows(raw, spec), spec), split, spec.name)


def ingest_actions(spark: SparkSession, source_dir: str, split: str = "train") -> DataFrame:
    """Action log keyed by (userid, actionTime); clashing seconds are quarantined."""
    return run_ingest(spark, source_dir, ACTIONS, split, warehouse_for(spark, source_dir))


def ingest_order_history(spark: SparkSession, source_dir: str, split: str = "train") -> DataFrame:
    """Past orders keyed by orderid with place names cleaned."""
    return run_ingest(spark, source_dir, ORDERS, split, warehouse_for(spark, source_dir))


def ingest_comments(spark: SparkSession, source_dir: str, split: str = "train") -> DataFrame:
    """Reviews keyed by orderid; tags cleaned, keyword lists flattened to text."""
    return run_ingest(spark, source_dir, COMMENTS, split, warehouse_for(spark, source_dir))


def ingest_profiles(spark: SparkSession, source_dir: str, split: str = "train") -> DataFrame:
    """Profiles keyed by userid with gender, province and age cleaned."""
    return run_ingest(spark, source_dir, PROFILES, split, warehouse_for(spark, source_dir))


def ingest_future_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training labels, one per user; users with two distinct labels are quarantined."""
    return run_ingest(spark, source_dir, LABELS, "train", warehouse_for(spark, source_dir))


def constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking each rule in each raw training table, zeros included (20 rows)."""
    parts = [
        violation_counts(read_raw(spark, source_dir, spec, "train"), spec)
        for spec in (ACTIONS, ORDERS, COMMENTS, PROFILES, LABELS)
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the cleaned tables hold, written
# independently of the DataFrame plan: repeats removed with DISTINCT, key
# clashes found with a window count.  Tests compare the jobs with it.

_SPACE = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_MISSING = "'', 'NA', 'N/A', 'n/a', 'nan', 'NaN', 'NULL', 'null', 'None', '<NA>'"


def clean_text_sql(c: str) -> str:
    return (
        f"CASE WHEN {c} IN ({_MISSING}) THEN NULL "
        f"ELSE replace(regexp_replace({c}, '^{_SPACE}+|{_SPACE}+$', '', 'g'), '\\', '') END"
    )


CLEANED_TABLES_SQL = """
a_d AS (SELECT DISTINCT userid, actionType, actionTime FROM user_actions{sfx}),
a_k AS (SELECT *, count(*) OVER (PARTITION BY userid, actionTime) AS n FROM a_d),
clean_actions AS (
  SELECT userid, actionType, actionTime FROM a_k
  WHERE userid IS NOT NULL AND actionTime IS NOT NULL AND n = 1
    AND userid >= 0 AND actionTime >= 0 AND coalesce(actionType >= 0, true)),
o_d AS (SELECT DISTINCT userid, orderid, orderTime, orderType, city, country, continent FROM order_history{sfx}),
o_k AS (SELECT *, count(*) OVER (PARTITION BY orderid) AS n FROM o_d),
clean_orders AS (
  SELECT userid, orderid, orderTime, orderType,
         {city} AS city, {country} AS country, {continent} AS continent
  FROM o_k
  WHERE userid IS NOT NULL AND orderid IS NOT NULL AND n = 1 AND userid >= 0 AND orderid >= 0
    AND coalesce(orderTime >= 0, true) AND coalesce(orderType >= 0, true)),
c_d AS (SELECT DISTINCT userid, orderid, rating, tags, commentsKeyWords FROM user_comments{sfx}),
c_k AS (SELECT *, count(*) OVER (PARTITION BY orderid) AS n FROM c_d),
clean_comments AS (
  SELECT userid, orderid, rating, {tags} AS tags,
         translate({keywords}, '[]''', '') AS commentsKeyWords
  FROM c_k
  WHERE userid IS NOT NULL AND orderid IS NOT NULL AND n = 1 AND userid >= 0 AND orderid >= 0),
p_d AS (SELECT DISTINCT userid, gender, province, age FROM user_profiles{sfx}),
p_k AS (SELECT *, count(*) OVER (PARTITION BY userid) AS n FROM p_d),
clean_profiles AS (
  SELECT userid, {gender} AS gender, {province} AS province, {age} AS age
  FROM p_k WHERE userid IS NOT NULL AND n = 1 AND userid >= 0),
l_d AS (SELECT DISTINCT userid, orderType FROM future_orders),
l_v AS (SELECT * FROM l_d WHERE userid IS NOT NULL AND orderType IS NOT NULL AND userid >= 0 AND orderType >= 0),
clean_labels AS (
  SELECT userid, orderType FROM l_v
  WHERE userid IN (SELECT userid FROM l_v GROUP BY userid HAVING count(*) = 1)),
tp_d AS (SELECT DISTINCT userid, gender, province, age FROM user_profiles),
tp_k AS (SELECT *, count(*) OVER (PARTITION BY userid) AS n FROM tp_d),
train_profiles AS (
  SELECT userid, {province} AS province FROM tp_k WHERE userid IS NOT NULL AND n = 1 AND userid >= 0),
codes AS (
  SELECT province, CAST(row_number() OVER (ORDER BY province) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT province FROM train_profiles WHERE province IS NOT NULL))
"""


def with_cleaned_sql(body: str, split: str = "train") -> str:
    """``WITH`` the cleaned tables of ``split`` (clean_actions, clean_orders,
    clean_comments, clean_profiles, clean_labels, codes) followed by ``body``."""
    ctes = CLEANED_TABLES_SQL.format(
        sfx="" if split == "train" else "_test",
        city=clean_text_sql("city"),
        country=clean_text_sql("country"),
        continent=clean_text_sql("continent"),
        tags=clean_text_sql("tags"),
        keywords=clean_text_sql("commentsKeyWords"),
        gender=clean_text_sql("gender"),
        province=clean_text_sql("province"),
        age=clean_text_sql("age"),
    )
    return "WITH " + ctes.strip() + "\n" + body


INGEST_ACTIONS_SQL = with_cleaned_sql("SELECT * FROM clean_actions")
INGEST_ORDER_HISTORY_SQL = with_cleaned_sql("SELECT * FROM clean_orders")
INGEST_COMMENTS_SQL = with_cleaned_sql("SELECT * FROM clean_comments")
INGEST_PROFILES_SQL = with_cleaned_sql("SELECT * FROM clean_profiles")
INGEST_FUTURE_ORDERS_SQL = with_cleaned_sql("SELECT * FROM clean_labels")


def _violations_sql(table: str, cols: str, required: list[str], integers: list[str], key: list[str]) -> str:
    null_req = " OR ".join(f"{c} IS NULL" for c in required)
    neg = " OR ".join(f"coalesce({c} < 0, false)" for c in integers)
    key_ok = " AND ".join(f"{c} IS NOT NULL" for c in key)
    if table == "future_orders":
        # A user whose rows that pass the row rules hold two distinct labels.
        dup = (
            f"({key_ok}) AND userid IN (SELECT userid FROM {table}_d WHERE userid IS NOT NULL "
            f"AND NOT ({null_req}) AND NOT ({neg}) GROUP BY userid HAVING count(*) > 1)"
        )
    else:
        dup = f"({key_ok}) AND count(*) OVER (PARTITION BY {', '.join(key)}) > 1"
    return f"""
{table}_d AS (SELECT {cols}, count(*) AS copies FROM {table} GROUP BY ALL),
{table}_f AS (SELECT *, {dup} AS dup FROM {table}_d),
{table}_r AS (
  SELECT '{table}' AS table_name,
         CAST(sum(copies - 1) AS BIGINT) AS repeated_row,
         CAST(sum(CASE WHEN {null_req} THEN copies ELSE 0 END) AS BIGINT) AS null_required,
         CAST(sum(CASE WHEN {neg} THEN copies ELSE 0 END) AS BIGINT) AS negative,
         CAST(count(CASE WHEN dup THEN 1 END) AS BIGINT) AS duplicate_key
  FROM {table}_f)"""


CONSTRAINT_VIOLATIONS_SQL = (
    "WITH "
    + ",".join(
        [
            _violations_sql("user_actions", "userid, actionType, actionTime", ["userid", "actionTime"],
                            ["userid", "actionType", "actionTime"], ["userid", "actionTime"]),
            _violations_sql("order_history", "userid, orderid, orderTime, orderType, city, country, continent",
                            ["userid", "orderid"], ["userid", "orderid", "orderTime", "orderType"], ["orderid"]),
            _violations_sql("user_comments", "userid, orderid, rating, tags, commentsKeyWords",
                            ["userid", "orderid"], ["userid", "orderid"], ["orderid"]),
            _violations_sql("user_profiles", "userid, gender, province, age", ["userid"], ["userid"], ["userid"]),
            _violations_sql("future_orders", "userid, orderType", ["userid", "orderType"],
                            ["userid", "orderType"], ["userid"]),
        ]
    )
    + """
SELECT table_name, rule, rows FROM (
  SELECT * FROM user_actions_r UNION ALL SELECT * FROM order_history_r UNION ALL
  SELECT * FROM user_comments_r UNION ALL SELECT * FROM user_profiles_r UNION ALL
  SELECT * FROM future_orders_r)
UNPIVOT (rows FOR rule IN (repeated_row, null_required, negative, duplicate_key))"""
)
