"""What addressing only the best-scored users gains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.operators.ranking import running_sum


def score_lift(scored: DataFrame, groups: int = 10) -> DataFrame:
    """``scored`` users in equal ``groups`` by falling probability, ties by rising userid.

    ``captured`` is the share of all positives in a group and those before it.
    No user is ranked singly: users of one probability are counted, and only
    those few probabilities that a border between groups cuts are looked into.
    ``scored`` should be a stored table, as it is read several times.
    """
    ties = scored.groupBy("probability").agg(F.count(F.lit(1)).alias("_n")).withColumn("_order", -F.col("probability"))
    users = scored.count()
    # The last rank of every group but the last one.
    borders = sorted({-(-group * users // groups) for group in range(1, groups)} - {0})
    placed = running_sum(ties, [], "_order", "_n", "_before")
    border = F.explode(F.array(*map(F.lit, borders or [0]))).alias("_border")
    cut = placed.select("probability", "_before", "_n", border).where("_border > _before AND _border <= _before + _n").collect()
    tied = scored.where(F.col("probability").isin([row["probability"] for row in cut])).select("probability", "userid")
    ranked = running_sum(tied.withColumn("_one", F.lit(1)), ["probability"], "userid", "_one", "_ahead")
    wanted = F.lit(False)
    for row in cut:
        wanted |= (F.col("probability") == row["probability"]) & (F.col("_ahead") == row["_border"] - row["_before"] - 1)
    before = {row["probability"]: row["_before"] for row in cut}
    last = {before[row["probability"]] + row["_ahead"] + 1: row for row in ranked.where(wanted).collect()}
    number = F.lit(1)
    for group in range(1, groups):
        if row := last.get(-(-group * users // groups)):
            tie = (F.col("probability") == row["probability"]) & (F.col("userid") > row["userid"])
            number += ((F.col("probability") < row["probability"]) | tie).cast("int")
    found = scored.groupBy(number.alias("score_group")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("response") == 1).alias("positives"),
        F.avg("probability").alias("mean_probability"),
    )
    # One row per group from here on.
    so_far = Window.orderBy("score_group").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everyone = Window.orderBy("score_group").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    captured = F.try_divide(F.sum("positives").over(so_far), F.sum("positives").over(everyone))
    return found.withColumn("captured", captured)
