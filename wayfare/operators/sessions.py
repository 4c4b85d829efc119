"""App sessions: runs of one user's actions without a long pause.

Runs are cut within slices of time first, each in its own group, and then
stitched where a pause across slices is short.  So the actions of a very active
account are spread over many tasks, and what meets in one task is a row per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.operators.aggregates import ORDER_BAND

DEFAULT_GAP = 1800
DEFAULT_SLICE = 86_400


def _merged(runs: DataFrame, within: list[str], gap: int) -> DataFrame:
    """Join runs of the same ``within`` whose pause is at most ``gap`` seconds."""
    in_order = Window.partitionBy(*within).orderBy("session_start")
    pause = F.col("session_start") - F.lag("session_end").over(in_order)
    starts = F.coalesce(pause > gap, F.lit(True)).cast("int")
    numbered = runs.withColumn("_starts", starts).withColumn(
        "_run", F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*within, "_run").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("actions").alias("actions"),
        F.sum("actions59").alias("actions59"),
        F.max("maxact").alias("maxact"),
    )


def runs_by_slice(actions: DataFrame, gap: int, slice_seconds: int) -> DataFrame:
    """The runs of each user within each slice of ``slice_seconds``."""
    single = actions.select(
        "userid",
        F.floor(F.col("actionTime") / slice_seconds).alias("_slice"),
        F.col("actionTime").alias("session_start"),
        F.col("actionTime").alias("session_end"),
        F.lit(1).cast("long").alias("actions"),
        F.coalesce(F.col("actionType").between(*ORDER_BAND), F.lit(False)).cast("long").alias("actions59"),
        F.col("actionType").alias("maxact"),
    )
    return _merged(single, ["userid", "_slice"], gap)


def user_sessions(actions: DataFrame, gap: int = DEFAULT_GAP, slice_seconds: int = DEFAULT_SLICE) -> DataFrame:
    """One row per session of the cleaned ``actions``.

    A session goes on while each action comes at most ``gap`` seconds after
    the one before.  ``actions59`` counts the steps toward an order, ``maxact``
    is the highest action type, NULL if no action has one.

    Cleaned actions hold each second of a user once, so a user brings at most
    ``slice_seconds`` rows into a slice's group, and at most one row per slice
    and pause into the group where runs are stitched.  Neither changes the result.
    """
    return _merged(runs_by_slice(actions, gap, slice_seconds), ["userid"], gap).drop("_run")
