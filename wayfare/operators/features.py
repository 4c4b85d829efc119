"""The per-user feature table and its variants.

Plan of the flagship table (one scan per source table)::

    orders ⟕ reviews on orderid ─ groupBy(userid) ─┐
    actions ─────────────────────── groupBy(userid) ┼─ profiles ⟕ labels ⟕ codes ⟕ … ─ fill, flags, rates
                                                    ┘

The two aggregates come out hash-partitioned by userid and the profile side is
shuffled once by userid, so the final joins are co-partitioned sort-merge
joins (or broadcasts, when adaptive execution measures a side as small).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators.aggregates import (
    action_stats,
    order_stats,
    wide_action_columns,
    wide_action_stats,
)
from wayfare.operators.encode import encode_profiles
from wayfare.operators.history import history_before_orders

# act59 marks users whose highest action type is at least this (no upper bound).
HIGH_ACTION_TYPE = 5


@dataclass(frozen=True)
class SplitTables:
    """Cleaned tables of one split; ``labels`` is None for the scoring split, others where they are not needed."""

    profiles: DataFrame
    actions: DataFrame | None
    orders: DataFrame | None
    comments: DataFrame | None
    labels: DataFrame | None = None

    def before(self, cutoff: int) -> "SplitTables":
        """Only actions and orders strictly before ``cutoff``; orders of unknown
        time are left out and reviews follow their orders."""
        return replace(
            self,
            actions=self.actions.where(F.col("actionTime") < F.lit(cutoff)),
            orders=self.orders.where(F.col("orderTime") < F.lit(cutoff)),
        )


def _zero(name: str, kind: str = "bigint") -> Column:
    return F.coalesce(F.col(name), F.lit(0).cast(kind))


def _labelled_base(t: SplitTables, codes: DataFrame) -> DataFrame:
    base = encode_profiles(t.profiles, codes).drop("gender")
    if t.labels is None:
        return base
    labels = t.labels.select("userid", F.col("orderType").alias("response"))
    return base.join(labels, "userid", "left").withColumn(
        "response", F.coalesce(F.col("response"), F.lit(0)).cast("int")
    )


def _assemble(base: DataFrame, orders: DataFrame, actions: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    joined = base.join(orders, "userid", "left").join(actions, "userid", "left")
    head = ["response", "userid"] if "response" in base.columns else ["userid"]
    return joined.select(*head, *_derived(extra))


def _derived(extra: Sequence[str] = ()) -> list[Column]:
    """The feature columns from ``province`` on, from encoded profiles joined to order and action statistics."""
    ordnum = _zero("ordnum")
    maxact = _zero("maxact", "int")
    cols = [
        F.col("province"),
        F.col("age"),
        (_zero("n_type1") > 0).alias("bought1"),
        (_zero("n_type0_reviewed") > 0).alias("bought0"),
        ordnum.alias("ordnum"),
        F.coalesce(F.col("avgrt"), F.lit(0.0)).alias("avgrt"),
        _zero("cmtnum").alias("cmtnum"),
        maxact.alias("maxact"),
        _zero("numactall").alias("numactall"),
        _zero("numact24").alias("numact24"),
        _zero("numact59").alias("numact59"),
    ]
    for name in extra:
        kind = "bigint" if name.startswith("numact") else "double"
        cols.append(_zero(name, kind).alias(name))
    cols += [
        (maxact >= HIGH_ACTION_TYPE).alias("act59"),
        F.try_divide(ordnum, _zero("numact24")).cast("double").alias("ordrate24"),
        F.try_divide(ordnum, _zero("numact59")).cast("double").alias("ordrate59"),
        F.try_divide(ordnum, _zero("numactall")).cast("double").alias("ordrateall"),
    ]
    return cols


def user_features(t: SplitTables, codes: DataFrame) -> DataFrame:
    """One row per cleaned profile with the 17 feature columns (16 without labels)."""
    return features_from_stats(t, codes, order_stats(t.orders, t.comments), action_stats(t.actions))


def features_from_stats(t: SplitTables, codes: DataFrame, orders: DataFrame, actions: DataFrame) -> DataFrame:
    """:func:`user_features` from profiles, labels and ready ``order_stats`` and ``action_stats``."""
    return _assemble(_labelled_base(t, codes), orders, actions.drop("lstacttime"))


def user_features_wide(t: SplitTables, codes: DataFrame) -> DataFrame:
    """The flagship table with 45 per-type action columns inserted after ``numact59``.

    Per-type counts and gap statistics come from the same single pass over
    actions as the band counts; a type the user never did is 0.
    """
    orders = order_stats(t.orders, t.comments)
    actions = wide_action_stats(t.actions).drop("lstacttime")
    return _assemble(_labelled_base(t, codes), orders, actions, wide_action_columns())


def user_features_as_of(t: SplitTables, codes: DataFrame, cutoff: int) -> DataFrame:
    """Point-in-time features: only history strictly before ``cutoff`` counts."""
    return user_features(t.before(cutoff), codes)


def order_training_set(t: SplitTables, codes: DataFrame, bought: DataFrame) -> DataFrame:
    """Every past order as a training example for the type of a user's next order.

    ``response`` is the order's type.  The features are those of
    :func:`user_features_as_of` at the order's time: nothing of the same second
    or later counts.  Orders without a type or time, or of users without a
    profile, are no examples; those without a type still count as history.
    ``bought`` are the orders' totals by user and second, from ``order_seconds``.
    """
    history = history_before_orders(t.actions, bought)
    examples = t.orders.where(F.col("orderType").isNotNull() & F.col("orderTime").isNotNull()).select(
        F.col("orderType").alias("response"), "orderid", "userid", "orderTime"
    )
    profiles = encode_profiles(t.profiles, codes).drop("gender")
    known = examples.join(history.withColumnRenamed("time", "orderTime"), ["userid", "orderTime"])
    return known.join(profiles, "userid").select("response", "orderid", "userid", "orderTime", *_derived())


def custom_sql_features(
    spark: SparkSession, users: DataFrame, queries: Sequence[str]
) -> DataFrame:
    """Add one column per caller-supplied SQL query returning ``(userid, value)``.

    The value column keeps the name the query gives it.  Every user of
    ``users`` is kept; users a query does not return get NULL.  Each query is
    its own aggregate and join, so built-in features should stay in the merged
    aggregates above and this path is for ad-hoc additions.
    """
    result = users
    for text in queries:
        df = spark.sql(text)
        if len(df.columns) != 2 or df.columns[0].lower() != "userid":
            raise ValueError(f"a feature query must return (userid, value): {df.columns}")
        if not df.groupBy("userid").count().where("count > 1 AND userid IS NOT NULL").isEmpty():
            raise ValueError(f"a feature query returns a user more than once: {text}")
        result = result.join(df, "userid", "left")
    return result
