"""From app sessions to orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions.time import DEFAULT_ZONE, local_date


def orders_in_sessions(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Each order with the start of its user's latest session at or before it, however long ago.

    Orders of unknown time, or before any session, are left out.  What meets in
    one task for a user is a row per session and per second with an order, not
    a row per order.
    """
    timed = orders.where(F.col("orderTime").isNotNull()).select("userid", "orderid", "orderType", F.col("orderTime").alias("time"))
    starts = sessions.select("userid", F.col("session_start").alias("time"), "session_start")
    moments = starts.unionByName(timed.select("userid", "time").distinct(), allowMissingColumns=True)
    until_now = Window.partitionBy("userid").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = moments.withColumn("_latest", F.max("session_start").over(until_now))
    known = latest.where(F.col("session_start").isNull() & F.col("_latest").isNotNull())
    return timed.join(known.select("userid", "time", F.col("_latest").alias("session_start")), ["userid", "time"]).select(
        "orderid", "userid", "session_start", "orderType"
    )


def booking_funnel(sessions: DataFrame, links: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Sessions and their orders by local month and by the highest action type that the session reached."""
    bought = links.groupBy("userid", "session_start").agg(
        F.count(F.lit(1)).alias("_orders"), F.count_if(F.col("orderType") == 1).alias("_type1")
    )
    return (
        sessions.select("userid", "session_start", F.coalesce("maxact", F.lit(0)).alias("maxact"))
        .join(bought, ["userid", "session_start"], "left")
        .groupBy(F.trunc(local_date("session_start", zone), "month").alias("month"), "maxact")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count("_orders").alias("ordered"),
            F.coalesce(F.sum("_orders"), F.lit(0)).alias("orders"),
            F.coalesce(F.sum("_type1"), F.lit(0)).alias("n_type1"),
        )
    )
