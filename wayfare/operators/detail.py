"""Per-split detail tables that attach user context to every event row.

* user base: each profile with its last action time and (training) its label;
* order detail: each order with its user's last action time and its review,
  matched on orderid alone;
* action detail: each action with its user's last action time.

All joins are left outer equi-joins on a high-cardinality key (userid or
orderid), planned by Catalyst as sort-merge joins over hash-partitioned sides
or, when one side is measured small at run time, as broadcast joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_action_time(actions: DataFrame) -> DataFrame:
    """Latest actionTime per user, over actions of any type."""
    return actions.groupBy("userid").agg(F.max("actionTime").alias("lstacttime"))


def user_base(
    profiles: DataFrame, actions: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """One row per profile: ``[response,] userid, gender, province, age, lstacttime``.

    ``response`` is the user's label (NULL if none) and is present only when
    labels are given, i.e. for the training split.
    """
    base = profiles.join(last_action_time(actions), "userid", "left")
    cols = ["userid", "gender", "province", "age", "lstacttime"]
    if labels is None:
        return base.select(*cols)
    labelled = base.join(
        labels.select("userid", F.col("orderType").alias("response")), "userid", "left"
    )
    return labelled.select("response", *cols)


def reviews_by_order(comments: DataFrame) -> DataFrame:
    """Review values keyed by orderid with a marker that a review exists."""
    return comments.select(
        "orderid", "rating", "tags", "commentsKeyWords", F.lit(True).alias("has_comment")
    )


def orders_with_reviews(orders: DataFrame, comments: DataFrame) -> DataFrame:
    """Orders left-joined to reviews on orderid alone; ``has_comment`` is never NULL."""
    joined = orders.join(reviews_by_order(comments), "orderid", "left")
    return joined.withColumn("has_comment", F.coalesce("has_comment", F.lit(False)))


def order_detail(orders: DataFrame, comments: DataFrame, base: DataFrame) -> DataFrame:
    detail = orders_with_reviews(orders, comments).join(
        base.select("userid", "lstacttime"), "userid", "left"
    )
    return detail.select(
        "userid",
        "orderid",
        "orderTime",
        "orderType",
        "city",
        "country",
        "continent",
        "lstacttime",
        "rating",
        "tags",
        "commentsKeyWords",
        "has_comment",
    )


def action_detail(actions: DataFrame, base: DataFrame) -> DataFrame:
    """Each action with its user's lstacttime from the user base (NULL without a profile)."""
    return actions.join(base.select("userid", "lstacttime"), "userid", "left").select(
        "userid", "actionType", "actionTime", "lstacttime"
    )
