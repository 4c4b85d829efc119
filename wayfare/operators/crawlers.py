"""Accounts that act faster than a person can."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.operators.validate import PERIOD, spread_actions

DEFAULT_WINDOW = 60
DEFAULT_LIMIT = 10
_DAY = 86_400


def action_peaks(actions: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Per user of the raw ``actions``: how many there are, and the most within ``window`` seconds.

    Rows delivered again count once; rows without a user or time, or with a
    negative value, are left out.  ``peak_start`` is the first action of the
    earliest span that reaches the peak.

    Actions are counted per second first.  A user's seconds are then looked at
    slice by slice, so that a busy account is spread over tasks; the seconds
    that a slice's last spans reach into are copied to it from the next one.
    """
    width = max(_DAY, window)
    valid = F.col("userid").isNotNull() & F.col("actionTime").isNotNull()
    for name in ("userid", "actionType", "actionTime"):
        valid &= F.coalesce(F.col(name) >= 0, F.lit(True))
    seconds = spread_actions(actions.select("userid", "actionType", "actionTime").where(valid)).distinct()
    seconds = seconds.groupBy("userid", PERIOD, F.col("actionTime").alias("time")).agg(F.count(F.lit(1)).alias("_n"))
    own = F.floor(F.col("time") / width)
    reached = F.floor((F.col("time") - (window - 1)) / width)
    placed = seconds.withColumn("_own", own).withColumn("_slice", F.explode(F.array_distinct(F.array(own, reached))))
    span = Window.partitionBy("userid", "_slice").orderBy("time").rangeBetween(0, window - 1)
    spans = placed.withColumn("_peak", F.sum("_n").over(span)).where("_slice = _own")
    best = F.max(F.struct("_peak", (-F.col("time")).alias("_before")))
    return spans.groupBy("userid").agg(F.sum("_n").alias("actions"), best.alias("_best")).select(
        "userid", "actions", F.col("_best._peak").alias("peak"), (-F.col("_best._before")).alias("peak_start")
    )


def crawler_accounts(peaks: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The users whose peak exceeds ``limit``, with their share of all actions; ``peaks`` should be a stored table."""
    total = peaks.agg(F.sum("actions")).first()[0]
    share = (F.col("actions") / F.lit(total)).alias("share")
    return peaks.where(F.col("peak") > limit).select("userid", "actions", share, "peak", "peak_start")
