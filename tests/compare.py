"""Compare a Spark result with a DuckDB query over the same raw tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

import duckdb

RAW_TABLES = (
    "user_actions",
    "order_history",
    "user_comments",
    "user_profiles",
    "future_orders",
    "user_actions_test",
    "order_history_test",
    "user_comments_test",
    "user_profiles_test",
)


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row: tuple):
    """Sort on the exact (non-float) values first, then on coarsely rounded floats."""
    exact = tuple((x is None, "" if x is None else str(x)) for x in row if not isinstance(x, float))
    rough = tuple(round(x, 2) for x in row if isinstance(x, float))
    return exact, rough


def _close(a, b, digits: int) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=10.0**-digits)
    if isinstance(a, float) and isinstance(b, int) or isinstance(b, float) and isinstance(a, int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=10.0**-digits)
    return a == b


def assert_same(spark_df, source_dir: str, sql: str, digits: int = 6, columns: Sequence[str] | None = None) -> int:
    """Same column names and the same multiset of rows (floats rounded)."""
    names, expected = duck_rows(source_dir, sql)
    got_cols = spark_df.columns if columns is None else list(columns)
    assert [c.lower() for c in got_cols] == [c.lower() for c in names], (got_cols, names)
    got = [tuple(r) for r in spark_df.select(*got_cols).collect()]
    left = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(left) == len(right), (len(left), len(right))
    mismatches = [
        (a, b) for a, b in zip(left, right) if len(a) != len(b) or not all(_close(x, y, digits) for x, y in zip(a, b))
    ]
    assert not mismatches, mismatches[:5]
    return len(left)
