"""Constraint validation for raw tables: collapse repeats, judge rows, quarantine.

Rules, in the order they are reported:

* ``repeated_row``  – extra copies of a row equal in every column (NULLs
  equal).  Copies collapse to one row; they are not errors in themselves.
* ``null_required`` – a required column is NULL.
* ``negative``      – an integer column is negative.
* ``duplicate_key`` – after collapsing repeats, another row has the same
  non-NULL key.  Every row of such a key is invalid.

Valid rows alone (:func:`clean_rows`) take one shuffle.  Actions are shuffled as
they are (:func:`spread_actions`), other tables after a partial aggregate by
key.  Judging every row (:func:`annotate`) takes two, both partially aggregated map-side, so
a hot key or a massively repeated row is combined before it is shuffled:

1. ``groupBy(all columns).count()`` collapses exact repeats and keeps the copy
   count, so repeat statistics need no second pass.
2. ``groupBy(key).count()`` over the distinct rows finds clashing keys.  The
   clash set is joined back to the distinct rows; it is normally tiny, and
   adaptive execution turns that join into a broadcast at run time once the
   measured size is below the broadcast threshold (a sort-merge join with
   skew splitting otherwise).  Rows with a NULL key cannot clash.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.sources.schemas import ACTIONS, LABELS, TableSpec

RULES = ("repeated_row", "null_required", "negative", "duplicate_key")

PERIOD = "_period"
PERIOD_SECONDS = 30 * 86_400

COPIES = "copies"
RULE_LIST = "rules"


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def null_required(spec: TableSpec) -> Column:
    return _any([F.col(c).isNull() for c in spec.required])


def negative(spec: TableSpec) -> Column:
    return _any([F.coalesce(F.col(c) < 0, F.lit(False)) for c in spec.integer_columns])


def key_present(spec: TableSpec) -> Column:
    return _all([F.col(c).isNotNull() for c in spec.key])


def broken_rules(spec: TableSpec) -> Column:
    """The rules that a row breaks, as a list; ``_clash`` is true for rows of clashing keys."""
    return F.array_compact(
        F.array(
            F.when(null_required(spec), F.lit("null_required")),
            F.when(negative(spec), F.lit("negative")),
            F.when(F.coalesce(F.col("_clash"), F.lit(False)), F.lit("duplicate_key")),
        )
    )


def spread_actions(actions: DataFrame) -> DataFrame:
    """``actions`` dealt out by user and ``_period`` of 30 days, a new column.

    Few actions repeat, so combining them before this shuffle would fill a
    task's memory and widen the rows for nothing.  Aggregates that group by
    ``userid``, ``_period`` and more need no other shuffle, and later ones by
    user start from one row per user and period.  The periods spread a busy
    account over many tasks.
    """
    parts = int(actions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    period = F.floor(F.col("actionTime") / PERIOD_SECONDS)
    return actions.withColumn(PERIOD, period).repartition(parts, "userid", PERIOD)


def _placed(raw: DataFrame, spec: TableSpec) -> tuple[DataFrame, list[str]]:
    """``raw`` ready to be grouped by key, and the columns to group by besides."""
    return (spread_actions(raw), [PERIOD]) if spec is ACTIONS else (raw, [])


def collapse_repeats(raw: DataFrame, spec: TableSpec, *within: str) -> DataFrame:
    """Distinct rows of the declared columns, and those ``within``, with the number of raw copies of each."""
    return raw.groupBy(*within, *spec.columns).agg(F.count(F.lit(1)).alias(COPIES))


def annotate(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Every distinct row with its copy count and the list of rules it breaks.

    For labels the key clash is judged among rows that pass the row rules
    (a user whose valid rows hold two labels); for the other tables every
    distinct row with a non-NULL key takes part, whatever its other values.

    Both branches below read the same ``distinct`` subtree with no filter
    pushed into it, so Spark reuses one scan and one shuffle for them.  The
    clash condition refers to the aggregate's own output, which keeps the
    optimizer from pushing a key filter below it (that would make the two
    subtrees differ and double the scan).  The group of NULL keys is
    combined map-side like any other and then dropped.
    """
    distinct = collapse_repeats(raw, spec)
    row_bad = null_required(spec) | negative(spec)
    counted = F.count_if(~row_bad) if spec is LABELS else F.count(F.lit(1))
    clashes = (
        distinct.groupBy(*spec.key)
        .agg(counted.alias("_key_rows"), F.min(key_present(spec).cast("int")).alias("_key_ok"))
        .where(F.col("_key_rows") * F.col("_key_ok") > 1)
        .select(*spec.key, F.lit(True).alias("_clash"))
    )
    # A left join: rows with a NULL key never match.  Adaptive execution
    # broadcasts the (normally small) clash set, or splits a skewed
    # partition, such as the one holding NULL keys, when it is large.
    both = distinct.join(clashes, on=list(spec.key), how="left")
    return both.select(*spec.columns, COPIES, broken_rules(spec).alias(RULE_LIST))


def judge_distinct(distinct: DataFrame, spec: TableSpec, within: str) -> DataFrame:
    """Distinct rows with the list of rules each breaks, as :func:`annotate` finds them.

    All rows of a key must have one value of the column ``within``.  Rows that
    are partitioned by it already are judged where they are.
    """
    counted = F.count_if(~(null_required(spec) | negative(spec))) if spec is LABELS else F.count(F.lit(1))
    clash = (counted.over(Window.partitionBy(within, *spec.key)) > 1) & key_present(spec)
    return distinct.withColumn("_clash", clash).select(*spec.columns, broken_rules(spec).alias(RULE_LIST), within)


def _other_columns(spec: TableSpec) -> list[str]:
    return [c for c in spec.columns if c not in spec.key]


def _by_key(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per key with its least values, and whether all its rows are equal (``_equal``).

    NULLs are equal.  Of labels only rows that pass the row rules are judged.
    """
    if spec is LABELS:
        raw = raw.where(~(null_required(spec) | negative(spec)))
    raw, within = _placed(raw, spec)
    rows = F.count(F.lit(1))
    equal = [(F.count(c) == 0) | ((F.count(c) == rows) & (F.min(c) == F.max(c))) for c in _other_columns(spec)]
    return raw.groupBy(*within, *spec.key).agg(_all(equal).alias("_equal"), *[F.min(c).alias(c) for c in _other_columns(spec)])


def clean_rows(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """The valid rows alone, in one aggregation by key.

    Exact repeats merge by themselves; a key whose rows are all equal has its
    least values for a row.  Filters that consumers add (say, non-NULL userid)
    push straight into the single scan.
    """
    valid = F.col("_equal") & key_present(spec) & ~(null_required(spec) | negative(spec))
    return _by_key(raw, spec).where(valid).select(*spec.columns)


def clashing_keys(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """The non-NULL keys that rows with different values share."""
    return _by_key(raw, spec).where(~F.col("_equal") & key_present(spec)).select(*spec.key)


def invalid_rows(raw: DataFrame, spec: TableSpec, clashes: DataFrame) -> DataFrame:
    """Distinct invalid rows with their copy count and rules, given the table's :func:`clashing_keys`.

    With few clashing keys their join is a broadcast, and only invalid rows are shuffled.
    """
    marked = raw.join(clashes.select(*spec.key, F.lit(True).alias("_clash")), on=list(spec.key), how="left")
    clash = F.coalesce(F.col("_clash"), F.lit(False))
    invalid = marked.where(null_required(spec) | negative(spec) | clash)
    counted = invalid.groupBy(*spec.columns, "_clash").agg(F.count(F.lit(1)).alias(COPIES))
    return counted.select(*spec.columns, COPIES, broken_rules(spec).alias(RULE_LIST))


@dataclass
class Validated:
    """Result of validating one raw table."""

    raw: DataFrame
    spec: TableSpec

    @property
    def annotated(self) -> DataFrame:
        """Every distinct row with its copy count and rules (see :func:`annotate`)."""
        return annotate(self.raw, self.spec)

    @property
    def clean(self) -> DataFrame:
        """Valid rows, one per distinct row, with the declared columns only."""
        return clean_rows(self.raw, self.spec)

    @property
    def quarantine(self) -> DataFrame:
        """Distinct invalid rows with the rules each breaks and its raw copy count."""
        return self.annotated.where(F.size(RULE_LIST) > 0)


def validate(raw: DataFrame, spec: TableSpec) -> Validated:
    return Validated(raw, spec)


def violation_counts(raw: DataFrame, spec: TableSpec, table_name: str | None = None) -> DataFrame:
    """Rows per rule for one raw table, all four rules present, zeros included.

    ``repeated_row`` counts copies beyond the first of each distinct row.
    ``null_required`` and ``negative`` count raw rows, every copy included.
    ``duplicate_key`` counts the distinct rows of clashing keys (for labels,
    every distinct row of a user whose valid rows hold two labels).

    One linear plan: distinct rows, then one row per key carrying that key's
    partial counts, then a global sum.
    """
    raw, within = _placed(raw, spec)
    distinct = collapse_repeats(raw, spec, *within)
    row_ok = ~(null_required(spec) | negative(spec))
    per_key = distinct.groupBy(*within, *spec.key).agg(
        F.sum(F.col(COPIES) - 1).alias("_repeats"),
        F.sum(F.when(null_required(spec), F.col(COPIES)).otherwise(0)).alias("_nulls"),
        F.sum(F.when(negative(spec), F.col(COPIES)).otherwise(0)).alias("_negatives"),
        F.count(F.lit(1)).alias("_rows"),
        (F.count_if(row_ok) if spec is LABELS else F.count(F.lit(1))).alias("_judged"),
        F.min(key_present(spec).cast("int")).alias("_key_ok"),
    )
    clash = (F.col("_judged") > 1) & (F.col("_key_ok") == 1)
    totals = per_key.agg(
        F.sum("_repeats").alias("repeated_row"),
        F.sum("_nulls").alias("null_required"),
        F.sum("_negatives").alias("negative"),
        F.sum(F.when(clash, F.col("_rows")).otherwise(0)).alias("duplicate_key"),
    )
    stacked = F.expr(
        "stack(4, 'repeated_row', repeated_row, 'null_required', null_required, "
        "'negative', negative, 'duplicate_key', duplicate_key) AS (rule, rows)"
    )
    return totals.select(F.lit(table_name or spec.name).alias("table_name"), stacked).select(
        "table_name", "rule", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )
