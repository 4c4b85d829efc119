"""Per-user aggregates over orders and actions.

Every statistic that shares a source table shares one ``groupBy``: Catalyst
does not merge separately filtered aggregates that are joined together, so
writing them as conditional aggregates in one pass gives one scan and one
shuffle per source instead of one per feature.  All aggregates here are
algebraic (count, sum, min, max, avg, stddev), so Spark combines them
map-side before the shuffle; a user holding a large share of all rows costs
one partial row per input partition, not a hot reduce task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.operators.detail import orders_with_reviews

ACTION_TYPES = tuple(range(1, 10))
# Action type bands: 2-4 browse, 5-9 steps toward an order.
BROWSE_BAND = (2, 4)
ORDER_BAND = (5, 9)
SECONDS_PER_MINUTE = 60.0


def _band(lo: int, hi: int) -> Column:
    return F.col("actionType").between(lo, hi)


def action_stats(actions: DataFrame, *within: str) -> DataFrame:
    """``userid, lstacttime, maxact, numactall, numact24, numact59`` per acting user.

    With columns ``within``, a user has such a row for each of their values;
    :func:`merged_action_stats` adds these up.
    """
    return actions.groupBy(*within, "userid").agg(
        F.max("actionTime").alias("lstacttime"),
        F.max("actionType").alias("maxact"),
        F.count(F.lit(1)).alias("numactall"),
        F.count_if(_band(*BROWSE_BAND)).alias("numact24"),
        F.count_if(_band(*ORDER_BAND)).alias("numact59"),
    )


def merged_action_stats(partial: DataFrame) -> DataFrame:
    """One row per user from several of :func:`action_stats`."""
    counts = ("numactall", "numact24", "numact59")
    return partial.groupBy("userid").agg(
        F.max("lstacttime").alias("lstacttime"), F.max("maxact").alias("maxact"), *[F.sum(c).alias(c) for c in counts]
    )


def _order_counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("ordnum"),
        F.count_if(F.col("orderType") == 1).alias("n_type1"),
        F.count_if((F.col("orderType") == 0) & F.col("has_comment")).alias("n_type0_reviewed"),
        F.count_if(F.col("has_comment")).alias("cmtnum"),
    ]


def order_stats(orders: DataFrame, comments: DataFrame) -> DataFrame:
    """``userid, ordnum, n_type1, n_type0_reviewed, cmtnum, avgrt`` per ordering user.

    Reviews attach by orderid alone; ``avgrt`` is NULL when no review has a rating.
    """
    joined = orders_with_reviews(
        orders.select("userid", "orderid", "orderType"),
        comments.select("orderid", "rating", "tags", "commentsKeyWords"),
    )
    return joined.groupBy("userid").agg(*_order_counts(), F.avg("rating").alias("avgrt"))


def partial_order_stats(reviewed: DataFrame, *within: str) -> DataFrame:
    """Per user and value of ``within``: the counts of :func:`order_stats`, and number and sum of ratings.

    ``reviewed`` are orders joined to their reviews.
    """
    ratings = [F.count("rating").alias("ratings"), F.sum("rating").alias("rating_sum")]
    return reviewed.groupBy(*within, "userid").agg(*_order_counts(), *ratings)


def merged_order_stats(partial: DataFrame) -> DataFrame:
    """The rows of :func:`order_stats` from several of :func:`partial_order_stats`."""
    counts = ("ordnum", "n_type1", "n_type0_reviewed", "cmtnum")
    mean = F.when(F.sum("ratings") > 0, F.sum("rating_sum") / F.sum("ratings"))
    return partial.groupBy("userid").agg(*[F.sum(c).alias(c) for c in counts], mean.alias("avgrt"))


def action_type_counts(actions: DataFrame) -> DataFrame:
    """Long form: one row per (userid, non-NULL actionType) with its count."""
    return (
        actions.where(F.col("actionType").isNotNull())
        .groupBy("userid", "actionType")
        .agg(F.count(F.lit(1)).alias("numact"))
    )


def _mean_gap(last: Column, sum_t: Column, n: Column) -> Column:
    """Mean of ``last - t`` over n times: the numerator is an exact integer,
    so the result is the correctly rounded mean."""
    return F.when(n > 0, (last * n - sum_t) / n)


def recency_by_type(actions: DataFrame) -> DataFrame:
    """Per (userid, actionType): count and mean, population deviation, least and
    greatest gap in minutes from an action to the user's last action.

    The gap of an action is ``last - actionTime`` where ``last`` is the user's
    greatest actionTime over all actions.  Rather than attaching ``last`` to
    every row (a window that puts all of a user's actions in one task), raw
    times are aggregated per (user, type) and turned into gaps afterwards:
    mean gap = (n · last - Σ time) / n in exact integer arithmetic, least gap = last - greatest time, greatest
    gap = last - least time, and the deviation of gaps equals that of times.
    The NULL-type group is kept until ``last`` is known, since those actions
    count toward it.
    """
    per_type = actions.groupBy("userid", "actionType").agg(
        F.count(F.lit(1)).alias("numact"),
        F.sum("actionTime").alias("_sum_t"),
        F.stddev_pop("actionTime").alias("_std_t"),
        F.min("actionTime").alias("_min_t"),
        F.max("actionTime").alias("_max_t"),
    )
    last = F.max("_max_t").over(Window.partitionBy("userid"))
    with_last = per_type.withColumn("_last", last).where(F.col("actionType").isNotNull())
    minutes = F.lit(SECONDS_PER_MINUTE)
    return with_last.select(
        "userid",
        "actionType",
        "numact",
        (_mean_gap(F.col("_last"), F.col("_sum_t"), F.col("numact")) / minutes).alias("avgtact"),
        (F.col("_std_t") / minutes).alias("stdtact"),
        ((F.col("_last") - F.col("_max_t")) / minutes).alias("mintact"),
        ((F.col("_last") - F.col("_min_t")) / minutes).alias("maxtact"),
    )


WIDE_STATS = ("numact", "avgtact", "stdtact", "mintact", "maxtact")


def wide_action_columns(types: tuple[int, ...] = ACTION_TYPES) -> list[str]:
    """Names of the per-type columns, grouped by statistic then type."""
    return [f"{stat}{k}" for stat in WIDE_STATS for k in types]


def wide_action_stats(actions: DataFrame, types: tuple[int, ...] = ACTION_TYPES) -> DataFrame:
    """``action_stats`` plus count and gap statistics for each type, one row per user.

    A single ``groupBy(userid)`` computes all 5 + 5 x len(types) aggregates in
    one scan and one shuffle.  Gap statistics use the same identities as
    :func:`recency_by_type`; a type the user never did gives NULL.
    """
    aggs: list[Column] = [
        F.max("actionTime").alias("lstacttime"),
        F.max("actionType").alias("maxact"),
        F.count(F.lit(1)).alias("numactall"),
        F.count_if(_band(*BROWSE_BAND)).alias("numact24"),
        F.count_if(_band(*ORDER_BAND)).alias("numact59"),
    ]
    for k in types:
        t = F.when(F.col("actionType") == k, F.col("actionTime"))
        aggs += [
            F.count_if(F.col("actionType") == k).alias(f"numact{k}"),
            F.sum(t).alias(f"_sum{k}"),
            F.stddev_pop(t).alias(f"_std{k}"),
            F.min(t).alias(f"_min{k}"),
            F.max(t).alias(f"_max{k}"),
        ]
    grouped = actions.groupBy("userid").agg(*aggs)
    last = F.col("lstacttime")
    minutes = F.lit(SECONDS_PER_MINUTE)
    derived: dict[str, Column] = {}
    for k in types:
        derived[f"avgtact{k}"] = _mean_gap(last, F.col(f"_sum{k}"), F.col(f"numact{k}")) / minutes
        derived[f"stdtact{k}"] = F.col(f"_std{k}") / minutes
        derived[f"mintact{k}"] = (last - F.col(f"_max{k}")) / minutes
        derived[f"maxtact{k}"] = (last - F.col(f"_min{k}")) / minutes
    base = ["userid", "lstacttime", "maxact", "numactall", "numact24", "numact59"]
    return grouped.select(
        *base,
        *[F.col(c) if c.startswith("numact") else derived[c].alias(c) for c in wide_action_columns(types)],
    )
