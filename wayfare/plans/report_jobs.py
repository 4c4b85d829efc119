"""Reports for the people who plan campaigns and watch over the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.functions.time import DEFAULT_ZONE
from wayfare.operators import crawlers, destinations, funnel, lift, model, split
from wayfare.plans import feature_jobs
from wayfare.plans.ingest_jobs import with_cleaned_sql
from wayfare.plans.load import cleaned
from wayfare.plans.model_jobs import SEED, TRAIN_FRACTION
from wayfare.plans.warehouse import warehouse_for
from wayfare.sources.raw import read_raw
from wayfare.sources.schemas import ACTIONS, COMMENTS, ORDERS


def booking_funnel(spark: SparkSession, source_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Month by month, how far sessions got and how many led to an order.

    Stores the sessions as ``user_sessions`` and which session each order
    belongs to as ``order_sessions``.
    """
    wh = warehouse_for(spark, source_dir)
    sessions = wh.replace(feature_jobs.user_sessions(spark, source_dir), "train", "user_sessions")
    links = funnel.orders_in_sessions(sessions, cleaned(spark, source_dir, ORDERS))
    return funnel.booking_funnel(sessions, wh.replace(links, "train", "order_sessions"), zone)


def crawler_accounts(
    spark: SparkSession, source_dir: str, window: int = crawlers.DEFAULT_WINDOW, limit: int = crawlers.DEFAULT_LIMIT
) -> DataFrame:
    """Accounts with more than ``limit`` actions within ``window`` seconds; all users' peaks are stored."""
    peaks = crawlers.action_peaks(read_raw(spark, source_dir, ACTIONS), window)
    return crawlers.crawler_accounts(warehouse_for(spark, source_dir).replace(peaks, "train", "action_peaks"), limit)


def destination_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much is ordered at each continent, country and city, and what reviews say of it."""
    return destinations.destination_report(cleaned(spark, source_dir, ORDERS), cleaned(spark, source_dir, COMMENTS))


def score_lift(spark: SparkSession, source_dir: str, params: dict | None = None) -> DataFrame:
    """Hold-out users in ten groups by score, with the positives in each; the scores are stored."""
    marked = split.exact_split(feature_jobs.current_user_features(spark, source_dir), SEED, TRAIN_FRACTION)
    fitted = model.fit(marked.where("is_train").drop("is_train"), params, SEED)
    scored = model.score(fitted, marked.where(~F.col("is_train")).drop("is_train"))
    return lift.score_lift(warehouse_for(spark, source_dir).replace(scored, "train", "hold_out_scores"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

# Finds each order's session by comparing it with all earlier ones of its user.
BOOKING_FUNNEL_SQL = f"""
WITH s AS ({feature_jobs.USER_SESSIONS_SQL}), o AS ({with_cleaned_sql("SELECT * FROM clean_orders")}),
l AS (SELECT o.orderid, any_value(o.orderType) AS orderType, o.userid, max(s.session_start) AS session_start
      FROM o JOIN s ON s.userid = o.userid AND s.session_start <= o.orderTime GROUP BY o.orderid, o.userid),
b AS (SELECT userid, session_start, count(*) AS n, count(CASE WHEN orderType = 1 THEN 1 END) AS n1 FROM l GROUP BY ALL)
SELECT CAST(date_trunc('month', to_timestamp(session_start) AT TIME ZONE '{DEFAULT_ZONE}') AS DATE) AS month,
       coalesce(maxact, 0) AS maxact, count(*) AS sessions, count(n) AS ordered,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS orders, CAST(coalesce(sum(n1), 0) AS BIGINT) AS n_type1
FROM s LEFT JOIN b USING (userid, session_start) GROUP BY ALL
"""

CRAWLER_ACCOUNTS_SQL = f"""
WITH a AS (SELECT DISTINCT userid, actionType, actionTime FROM user_actions
           WHERE userid >= 0 AND actionTime >= 0 AND coalesce(actionType, 0) >= 0),
p AS (SELECT userid, actionTime, count(*) OVER (PARTITION BY userid ORDER BY actionTime
             RANGE BETWEEN CURRENT ROW AND {crawlers.DEFAULT_WINDOW - 1} FOLLOWING) AS n FROM a)
SELECT userid, count(*) AS actions, count(*) / (SELECT count(*) FROM a) AS share, max(n) AS peak,
       arg_max(actionTime, (n, -actionTime)) AS peak_start
FROM p GROUP BY userid HAVING max(n) > {crawlers.DEFAULT_LIMIT}
"""

DESTINATION_REPORT_SQL = f"""
WITH o AS ({with_cleaned_sql("SELECT * FROM clean_orders")}), c AS ({with_cleaned_sql("SELECT * FROM clean_comments")}),
k AS ({feature_jobs.CLEAN_COMMENT_TEXT_SQL}),
r AS (SELECT o.*, c.rating, c.orderid IS NOT NULL AS reviewed, k.keyword_list
      FROM o LEFT JOIN c ON c.orderid = o.orderid LEFT JOIN k ON k.orderid = o.orderid),
p AS (SELECT 'continent' AS level, '' AS land, continent AS place, * FROM r WHERE continent IS NOT NULL
      UNION ALL SELECT 'country', '', country, * FROM r WHERE country IS NOT NULL
      UNION ALL SELECT 'city', country, city, * FROM r WHERE country IS NOT NULL AND city IS NOT NULL),
w AS (SELECT level, land, place, word, count(*) AS n FROM
      (SELECT level, land, place, unnest(list_distinct(keyword_list)) AS word FROM p) GROUP BY ALL),
t AS (SELECT level, land, place, list(word ORDER BY n DESC, word)[1:5] AS words FROM w GROUP BY ALL)
SELECT level, land AS country, place, count(DISTINCT userid) AS users, count(*) AS orders,
       count(CASE WHEN orderType = 1 THEN 1 END) AS n_type1, count(CASE WHEN reviewed THEN 1 END) AS cmtnum,
       avg(rating) AS avgrt, coalesce(any_value(words), []) AS keywords
FROM p LEFT JOIN t USING (level, land, place) GROUP BY level, land, place
"""
