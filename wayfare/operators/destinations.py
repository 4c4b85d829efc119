"""Orders, ratings and review keywords by continent, country and city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions.text import keyword_list
from wayfare.operators.detail import orders_with_reviews

PLACE = ("level", "country", "place")


def _place(level: str, country: Column, place: Column) -> Column:
    """NULL where the order lacks the place or its country."""
    row = F.struct(F.lit(level).alias("level"), country.alias("country"), place.alias("place"))
    return F.when(country.isNotNull() & place.isNotNull(), row)


def destination_report(orders: DataFrame, comments: DataFrame, top: int = 5) -> DataFrame:
    """One row per level and place, with the ``top`` keywords that most of its reviews hold.

    An order without, say, a city counts at the other levels.  Equally frequent
    keywords come in code point order.  Users and keywords are made distinct
    before places are added up, so a popular place does not fill a task.
    """
    continent, country, city = map(F.col, ("continent", "country", "city"))
    levels = F.array(
        _place("continent", F.lit(""), continent), _place("country", F.lit(""), country), _place("city", country, city)
    )
    placed = (
        orders_with_reviews(orders, comments)
        .withColumn("_at", F.explode(F.array_compact(levels)))
        .select("_at.*", "userid", "orderType", "rating", "has_comment", "commentsKeyWords")
    )
    totals = placed.groupBy(*PLACE).agg(
        F.count_distinct("userid").alias("users"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("orderType") == 1).alias("n_type1"),
        F.count_if("has_comment").alias("cmtnum"),
        F.avg("rating").alias("avgrt"),
    )
    words = placed.select(*PLACE, F.explode(F.array_distinct(keyword_list("commentsKeyWords"))).alias("_word"))
    counts = words.groupBy(*PLACE, "_word").agg(F.count(F.lit(1)).alias("_n"))
    rank = F.row_number().over(Window.partitionBy(*PLACE).orderBy(F.desc("_n"), "_word"))
    best = counts.withColumn("_rank", rank).where(F.col("_rank") <= top).groupBy(*PLACE)
    ranked = F.array_sort(F.collect_list(F.struct("_rank", "_word")))
    keywords = best.agg(F.transform(ranked, lambda found: found["_word"]).alias("keywords"))
    none = F.array().cast("array<string>")
    return totals.join(keywords, list(PLACE), "left").withColumn("keywords", F.coalesce("keywords", none))
