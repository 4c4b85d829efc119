"""Per-user history as it stood at each of many moments.

A user's totals just before an order are those of all earlier days plus those
of the order's own day up to the second before.  So no order is joined to the
actions before it, and no task reads one user's whole log:

1. actions and orders are added up per user and day, combined map-side;
2. running totals over a user's days give the state at the start of each day;
3. only days with an order are looked at second by second.  A day has 86,400
   seconds, which bounds the rows that one user and day bring into a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.operators.aggregates import BROWSE_BAND, ORDER_BAND, partial_order_stats
from wayfare.operators.detail import orders_with_reviews

DAY = 86_400

ACTION_SUMS = ("numactall", "numact24", "numact59")
ORDER_COUNTS = ("ordnum", "n_type1", "n_type0_reviewed", "cmtnum")
ORDER_SUMS = ORDER_COUNTS + ("ratings", "rating_sum")


def _action_marks(actions: DataFrame) -> DataFrame:
    kind = F.col("actionType")
    return actions.where(F.col("actionTime").isNotNull()).select(
        "userid",
        F.col("actionTime").alias("time"),
        kind.alias("maxact"),
        F.lit(1).cast("long").alias("numactall"),
        F.coalesce(kind.between(*BROWSE_BAND), F.lit(False)).cast("long").alias("numact24"),
        F.coalesce(kind.between(*ORDER_BAND), F.lit(False)).cast("long").alias("numact59"),
    )


def order_seconds(orders: DataFrame, comments: DataFrame) -> DataFrame:
    """The totals of every user and second with an order; orders of unknown time are left out."""
    timed = orders.where(F.col("orderTime").isNotNull()).select("userid", "orderid", "orderTime", "orderType")
    joined = orders_with_reviews(timed, comments.select("orderid", "rating", "tags", "commentsKeyWords"))
    return partial_order_stats(joined.withColumnRenamed("orderTime", "time"), "time")


def _zero(name: str) -> Column:
    return F.coalesce(name, F.lit(0))


def history_before_orders(actions: DataFrame, bought: DataFrame) -> DataFrame:
    """``(userid, time)`` of every order with its user's totals from strictly earlier seconds.

    The columns are those of ``action_stats`` and ``order_stats`` without the
    last action's time.  ``actions`` must hold a user's second once, as cleaned
    actions do.  ``bought`` are the orders as :func:`order_seconds`
    gives them; it is read three times, so store it first where it is large.
    """
    day = F.floor(F.col("time") / DAY).alias("day")
    sums = ACTION_SUMS + ORDER_SUMS
    acted = _action_marks(actions)
    order_days = bought.select("userid", day).distinct()

    daily_actions = acted.groupBy("userid", day).agg(F.max("maxact").alias("maxact"), *[F.sum(c).alias(c) for c in ACTION_SUMS])
    daily_orders = bought.groupBy("userid", day).agg(*[F.sum(c).alias(c) for c in ORDER_SUMS])
    days = daily_actions.join(daily_orders, ["userid", "day"], "full")
    earlier_days = Window.partitionBy("userid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    at_start = days.select(
        "userid",
        "day",
        F.max("maxact").over(earlier_days).alias("_maxact"),
        *[F.sum(c).over(earlier_days).alias(f"_{c}") for c in sums],
    )

    on_day = acted.withColumn("day", day).join(order_days, ["userid", "day"], "left_semi")
    marks = on_day.unionByName(bought.withColumn("day", day), allowMissingColumns=True)
    earlier = Window.partitionBy("userid", "day").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    within = marks.select(
        "userid",
        "day",
        "time",
        F.col("ordnum").isNotNull().alias("_order"),
        F.max("maxact").over(earlier).alias("maxact"),
        *[F.sum(c).over(earlier).alias(c) for c in sums],
    ).where("_order")
    total = {c: _zero(c) + _zero(f"_{c}") for c in sums}
    return within.join(at_start, ["userid", "day"]).select(
        "userid",
        "time",
        F.greatest("maxact", "_maxact").alias("maxact"),
        *[total[c].alias(c) for c in ACTION_SUMS + ORDER_COUNTS],
        F.when(total["ratings"] > 0, total["rating_sum"] / total["ratings"]).alias("avgrt"),
    )
