"""Referential-integrity reports between the cleaned tables.

All are anti- or semi-joins on the tables' keys, so only the key columns
and the few reported columns are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphan_comments(comments: DataFrame, orders: DataFrame) -> DataFrame:
    """Reviews whose orderid matches no cleaned order."""
    return comments.join(orders.select("orderid"), "orderid", "left_anti").select("orderid", "userid", "rating")


def comment_user_mismatch(comments: DataFrame, orders: DataFrame) -> DataFrame:
    """Reviews attached by orderid to an order placed by a different user."""
    joined = comments.select("orderid", F.col("userid").alias("comment_userid")).join(
        orders.select("orderid", F.col("userid").alias("order_userid")), "orderid"
    )
    return joined.where(F.col("order_userid") != F.col("comment_userid")).select(
        "orderid", "order_userid", "comment_userid"
    )


def actions_without_profile(actions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Acting users with no profile, with their action count and last action time.

    Aggregates first (combined map-side), then anti-joins one row per user.
    """
    per_user = actions.groupBy("userid").agg(
        F.count(F.lit(1)).alias("numactall"), F.max("actionTime").alias("lstacttime")
    )
    return per_user.join(profiles.select("userid"), "userid", "left_anti")


def users_without_label(profiles: DataFrame, labels: DataFrame, raw_labels: DataFrame) -> DataFrame:
    """Profiled users with no cleaned label; ``had_raw_rows`` tells whether the
    raw label table named them at all (so their labels were quarantined)."""
    unlabelled = profiles.select("userid").join(labels.select("userid"), "userid", "left_anti")
    raw_users = raw_labels.where(F.col("userid").isNotNull()).select("userid").distinct()
    marked = raw_users.withColumn("had_raw_rows", F.lit(True))
    return unlabelled.join(marked, "userid", "left").select(
        "userid", F.coalesce(F.col("had_raw_rows"), F.lit(False)).alias("had_raw_rows")
    )
