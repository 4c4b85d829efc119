"""Feature, detail and statistics jobs over a folder of raw tables.

Each job cleans its inputs in the same lazy plan (see :mod:`wayfare.plans.load`)
and either returns the result or, where the job's output is a stored table,
writes it with a staged replace and returns it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.functions.text import keyword_list, tag_list
from wayfare.functions.time import DEFAULT_ZONE, format_epoch
from wayfare.operators import aggregates, detail, encode, features, history, quality, sessions
from wayfare.plans.load import cleaned, split_tables, training_codes
from wayfare.sources.schemas import FEATURE_COLUMNS
from wayfare.plans.warehouse import warehouse_for
from wayfare.sources.raw import resolve_path
from wayfare.sources.schemas import ACTIONS, COMMENTS, LABELS, ORDERS, PROFILES

# 2017-08-01 00:00 UTC: default cut-off for point-in-time features.
DEFAULT_CUTOFF = 1501545600


# -- detail tables ----------------------------------------------------------
def _user_base(spark: SparkSession, source_dir: str, split: str) -> DataFrame:
    labels = cleaned(spark, source_dir, LABELS) if split == "train" else None
    return detail.user_base(
        cleaned(spark, source_dir, PROFILES, split), cleaned(spark, source_dir, ACTIONS, split), labels
    )


def build_user_base(spark: SparkSession, source_dir: str, split: str = "train") -> DataFrame:
    """Profiles with last action time and (training) label; stored as ``user_base``."""
    base = _user_base(spark, source_dir, split)
    return warehouse_for(spark, source_dir).replace(base, split, "user_base")


def build_order_detail(spark: SparkSession, source_dir: str, split: str = "train") -> DataFrame:
    """Orders with their user's last action time and their review; stored as ``order_detail``."""
    out = detail.order_detail(
        cleaned(spark, source_dir, ORDERS, split),
        cleaned(spark, source_dir, COMMENTS, split),
        _user_base(spark, source_dir, split),
    )
    return warehouse_for(spark, source_dir).replace(out, split, "order_detail")


def build_action_detail(spark: SparkSession, source_dir: str, split: str = "train") -> DataFrame:
    """Actions with their user's last action time; stored as ``action_detail``."""
    out = detail.action_detail(cleaned(spark, source_dir, ACTIONS, split), _user_base(spark, source_dir, split))
    return warehouse_for(spark, source_dir).replace(out, split, "action_detail")


# -- dictionary and encodings -----------------------------------------------
def province_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Province dictionary fitted on training profiles; stored for the scoring split."""
    wh = warehouse_for(spark, source_dir)
    key = wh.source_fingerprint([resolve_path(spark, source_dir, PROFILES, "train")])
    codes = wh.replace(training_codes(spark, source_dir), "train", "province_codes")
    wh.mark_stage("province_codes", key)
    return codes


def codes_for(spark: SparkSession, source_dir: str, split: str) -> DataFrame:
    """The dictionary that codes a split's provinces.

    The training split fits it in the same plan.  The scoring split reads the
    stored one, which is rebuilt only when the training profiles changed.
    """
    if split == "train":
        return training_codes(spark, source_dir)
    wh = warehouse_for(spark, source_dir)
    key = wh.source_fingerprint([resolve_path(spark, source_dir, PROFILES, "train")])
    if wh.exists("train", "province_codes") and wh.stage_done("province_codes", key):
        return wh.read("train", "province_codes")
    return province_codes(spark, source_dir)


def encode_profiles(spark: SparkSession, source_dir: str, split: str = "train") -> DataFrame:
    """Profiles of a split with province coded by the training dictionary and age as a decade."""
    return encode.encode_profiles(cleaned(spark, source_dir, PROFILES, split), codes_for(spark, source_dir, split))


# -- feature tables ---------------------------------------------------------
def user_features_frame(spark: SparkSession, source_dir: str, split: str = "train") -> DataFrame:
    """The feature rows of a split as a lazy plan over the raw tables (nothing stored)."""
    return features.user_features(split_tables(spark, source_dir, split), codes_for(spark, source_dir, split))


# Bump when the feature definitions change, so stored tables are rebuilt.
FEATURES_VERSION = "1"


def _features_key(spark: SparkSession, source_dir: str, split: str) -> str:
    specs = (PROFILES, ACTIONS, ORDERS, COMMENTS) + ((LABELS,) if split == "train" else ())
    inputs = [resolve_path(spark, source_dir, s, split) for s in specs]
    inputs.append(resolve_path(spark, source_dir, PROFILES, "train"))
    return f"{FEATURES_VERSION}:{warehouse_for(spark, source_dir).source_fingerprint(inputs)}"


def _store_features(spark: SparkSession, source_dir: str, split: str) -> DataFrame:
    wh = warehouse_for(spark, source_dir)
    key = _features_key(spark, source_dir, split)
    stored = wh.replace(user_features_frame(spark, source_dir, split), split, "user_features")
    wh.mark_stage(f"user_features_{split}", key)
    return stored


def user_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 17-column training feature table, stored as ``train/user_features``."""
    return _store_features(spark, source_dir, "train")


def user_features_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 16-column scoring-split feature table, stored as ``test/user_features``."""
    return _store_features(spark, source_dir, "test")


def current_user_features(spark: SparkSession, source_dir: str, split: str = "train") -> DataFrame:
    """The stored feature table of a split, rebuilt only when its raw inputs
    (file names, sizes, modification times) or the feature version changed."""
    wh = warehouse_for(spark, source_dir)
    key = _features_key(spark, source_dir, split)
    if wh.exists(split, "user_features") and wh.stage_done(f"user_features_{split}", key):
        return wh.read(split, "user_features")
    return _store_features(spark, source_dir, split)


def user_features_wide(spark: SparkSession, source_dir: str, split: str = "train") -> DataFrame:
    """The 62-column table: flagship columns plus per-type counts and gap statistics."""
    return features.user_features_wide(split_tables(spark, source_dir, split), codes_for(spark, source_dir, split))


def user_features_as_of(spark: SparkSession, source_dir: str, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Training features from history strictly before ``cutoff`` (epoch seconds)."""
    return features.user_features_as_of(
        split_tables(spark, source_dir, "train"), training_codes(spark, source_dir), cutoff
    )


def order_training_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Past orders with their user's features just before each; stored as ``order_training_set``."""
    wh, tables = warehouse_for(spark, source_dir), split_tables(spark, source_dir)
    bought = wh.replace(history.order_seconds(tables.orders, tables.comments), "train", "order_seconds")
    examples = features.order_training_set(tables, training_codes(spark, source_dir), bought)
    return wh.replace(examples, "train", "order_training_set")


# Ad-hoc per-user features written as SQL over the registered detail views.
DEFAULT_CUSTOM_QUERIES = (
    "SELECT userid, COUNT(*) AS numact1 FROM action_detail WHERE actionType = 1 GROUP BY userid",
    "SELECT userid, COUNT(DISTINCT country) AS ncountries FROM order_detail GROUP BY userid",
    "SELECT userid, MAX(orderTime) AS lstordtime FROM order_detail GROUP BY userid",
    "SELECT userid, AVG(rating) AS avgrt_type1 FROM order_detail WHERE orderType = 1 GROUP BY userid",
)


def custom_sql_features(
    spark: SparkSession, source_dir: str, queries: tuple[str, ...] = DEFAULT_CUSTOM_QUERIES
) -> DataFrame:
    """Flagship features plus one column per SQL query over ``user_base``,
    ``order_detail`` and ``action_detail`` of the training split."""
    t = split_tables(spark, source_dir, "train")
    base = detail.user_base(t.profiles, t.actions, t.labels)
    base.createOrReplaceTempView("user_base")
    detail.order_detail(t.orders, t.comments, base).createOrReplaceTempView("order_detail")
    detail.action_detail(t.actions, base).createOrReplaceTempView("action_detail")
    users = features.user_features(t, training_codes(spark, source_dir))
    return features.custom_sql_features(spark, users, queries)


# -- per-user statistics ----------------------------------------------------
def order_stats_by_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ordering user: order count, type-1 orders, reviewed type-0 orders, reviews, mean rating."""
    return aggregates.order_stats(cleaned(spark, source_dir, ORDERS), cleaned(spark, source_dir, COMMENTS))


def action_stats_by_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per acting user: last action time, highest type, action count and the two band counts."""
    return aggregates.action_stats(cleaned(spark, source_dir, ACTIONS))


def user_sessions(spark: SparkSession, source_dir: str, gap: int = sessions.DEFAULT_GAP) -> DataFrame:
    """App sessions of the training users, with how far each got toward an order."""
    return sessions.user_sessions(cleaned(spark, source_dir, ACTIONS), gap)


def action_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actions per user and non-NULL type, in long form."""
    return aggregates.action_type_counts(cleaned(spark, source_dir, ACTIONS))


def recency_stats_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user and type: count and mean, deviation, least and greatest minutes to the last action."""
    return aggregates.recency_by_type(cleaned(spark, source_dir, ACTIONS))


# -- data quality reports ---------------------------------------------------
def orphan_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews whose order is not among the cleaned orders (quarantined orders count as missing)."""
    return quality.orphan_comments(cleaned(spark, source_dir, COMMENTS), cleaned(spark, source_dir, ORDERS))


def comment_user_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews attached by orderid to an order of a different user."""
    return quality.comment_user_mismatch(cleaned(spark, source_dir, COMMENTS), cleaned(spark, source_dir, ORDERS))


def actions_without_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Acting users with no profile, with their action count and last action time."""
    return quality.actions_without_profile(cleaned(spark, source_dir, ACTIONS), cleaned(spark, source_dir, PROFILES))


def users_without_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profiled users without a usable label, and whether the raw labels named them."""
    from wayfare.sources.raw import read_raw

    return quality.users_without_label(
        cleaned(spark, source_dir, PROFILES), cleaned(spark, source_dir, LABELS), read_raw(spark, source_dir, LABELS)
    )


# -- text and time renderings -----------------------------------------------
def format_action_times(spark: SparkSession, source_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each cleaned action with its time as ``yyyyMMdd HH:mm:ss`` wall-clock text in ``zone``."""
    actions = cleaned(spark, source_dir, ACTIONS)
    return actions.select("userid", "actionType", "actionTime", format_epoch("actionTime", zone).alias("local_time"))


def clean_comment_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each cleaned review with its tags and keywords as lists of trimmed, non-empty items."""
    comments = cleaned(spark, source_dir, COMMENTS)
    return comments.select(
        "orderid",
        "userid",
        tag_list("tags").alias("tag_list"),
        keyword_list("commentsKeyWords").alias("keyword_list"),
    )



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the jobs above, over the raw tables
# registered as views under their own names.  Each feature is its own
# filtered aggregate joined to the user list, a different shape from the
# merged single-pass plan, so it checks that plan independently.

_AGE_SQL = "CASE WHEN p.age IS NULL THEN -1 ELSE CAST(regexp_extract(p.age, '^([0-9]+)后$', 1) AS INTEGER) END"


def _features_body(labelled: bool, action_filter: str = "true", order_filter: str = "true") -> str:
    response = "CAST(coalesce(l.orderType, 0) AS INTEGER) AS response, " if labelled else ""
    label_join = "LEFT JOIN clean_labels l ON l.userid = p.userid" if labelled else ""
    return f"""
, acts AS (SELECT * FROM clean_actions WHERE {action_filter})
, ords AS (SELECT * FROM clean_orders WHERE {order_filter})
, hist AS (SELECT o.userid, o.orderType, c.rating, c.orderid IS NOT NULL AS has_comment
           FROM ords o LEFT JOIN clean_comments c ON o.orderid = c.orderid)
, f_bought1 AS (SELECT userid, count(*) AS v FROM hist WHERE orderType = 1 GROUP BY userid)
, f_bought0 AS (SELECT userid, count(*) AS v FROM hist WHERE orderType = 0 AND has_comment GROUP BY userid)
, f_ordnum AS (SELECT userid, count(*) AS v FROM hist GROUP BY userid)
, f_avgrt AS (SELECT userid, avg(rating) AS v FROM hist WHERE rating IS NOT NULL GROUP BY userid)
, f_cmtnum AS (SELECT userid, count(*) AS v FROM hist WHERE has_comment GROUP BY userid)
, f_maxact AS (SELECT userid, max(actionType) AS v FROM acts GROUP BY userid)
, f_numactall AS (SELECT userid, count(*) AS v FROM acts GROUP BY userid)
, f_numact24 AS (SELECT userid, count(*) AS v FROM acts WHERE actionType >= 2 AND actionType <= 4 GROUP BY userid)
, f_numact59 AS (SELECT userid, count(*) AS v FROM acts WHERE actionType >= 5 AND actionType <= 9 GROUP BY userid)
SELECT {response}p.userid,
       CAST(coalesce(k.code, -1) AS INTEGER) AS province,
       {_AGE_SQL} AS age,
       coalesce(b1.v, 0) > 0 AS bought1,
       coalesce(b0.v, 0) > 0 AS bought0,
       CAST(coalesce(o.v, 0) AS BIGINT) AS ordnum,
       CAST(coalesce(ar.v, 0) AS DOUBLE) AS avgrt,
       CAST(coalesce(cm.v, 0) AS BIGINT) AS cmtnum,
       CAST(coalesce(mx.v, 0) AS INTEGER) AS maxact,
       CAST(coalesce(na.v, 0) AS BIGINT) AS numactall,
       CAST(coalesce(n24.v, 0) AS BIGINT) AS numact24,
       CAST(coalesce(n59.v, 0) AS BIGINT) AS numact59,
       coalesce(mx.v, 0) >= 5 AS act59,
       CASE WHEN coalesce(n24.v, 0) = 0 THEN NULL ELSE coalesce(o.v, 0) / n24.v END AS ordrate24,
       CASE WHEN coalesce(n59.v, 0) = 0 THEN NULL ELSE coalesce(o.v, 0) / n59.v END AS ordrate59,
       CASE WHEN coalesce(na.v, 0) = 0 THEN NULL ELSE coalesce(o.v, 0) / na.v END AS ordrateall
FROM clean_profiles p
{label_join}
LEFT JOIN codes k ON k.province = p.province
LEFT JOIN f_bought1 b1 ON b1.userid = p.userid
LEFT JOIN f_bought0 b0 ON b0.userid = p.userid
LEFT JOIN f_ordnum o ON o.userid = p.userid
LEFT JOIN f_avgrt ar ON ar.userid = p.userid
LEFT JOIN f_cmtnum cm ON cm.userid = p.userid
LEFT JOIN f_maxact mx ON mx.userid = p.userid
LEFT JOIN f_numactall na ON na.userid = p.userid
LEFT JOIN f_numact24 n24 ON n24.userid = p.userid
LEFT JOIN f_numact59 n59 ON n59.userid = p.userid
"""


def _sql(body: str, split: str = "train") -> str:
    from wayfare.plans.ingest_jobs import with_cleaned_sql

    # The cleaned-table CTEs end without a trailing comma; bodies that add
    # CTEs start with ", name AS (...)".
    return with_cleaned_sql(body, split)


USER_FEATURES_SQL = _sql(_features_body(labelled=True))
USER_FEATURES_TEST_SQL = _sql(_features_body(labelled=False), "test")
USER_FEATURES_AS_OF_SQL = _sql(
    _features_body(
        labelled=True,
        action_filter=f"actionTime < {DEFAULT_CUTOFF}",
        order_filter=f"orderTime < {DEFAULT_CUTOFF}",
    )
)

# Joins each order to all earlier actions and orders of its user.
ORDER_TRAINING_SET_SQL = _sql(f"""
, hist AS (SELECT o.*, c.rating, c.orderid IS NOT NULL AS has_comment
           FROM clean_orders o LEFT JOIN clean_comments c ON o.orderid = c.orderid)
, past_orders AS (
  SELECT x.orderid, count(h.orderid) AS ordnum, count(CASE WHEN h.orderType = 1 THEN 1 END) AS n1,
         count(CASE WHEN h.orderType = 0 AND h.has_comment THEN 1 END) AS n0,
         count(CASE WHEN h.has_comment THEN 1 END) AS cmtnum, avg(h.rating) AS avgrt
  FROM clean_orders x LEFT JOIN hist h ON h.userid = x.userid AND h.orderTime < x.orderTime GROUP BY x.orderid)
, past_actions AS (
  SELECT x.orderid, coalesce(max(a.actionType), 0) AS maxact, count(a.userid) AS n,
         count(CASE WHEN a.actionType BETWEEN 2 AND 4 THEN 1 END) AS n24,
         count(CASE WHEN a.actionType BETWEEN 5 AND 9 THEN 1 END) AS n59
  FROM clean_orders x LEFT JOIN clean_actions a ON a.userid = x.userid AND a.actionTime < x.orderTime
  GROUP BY x.orderid)
SELECT x.orderType AS response, x.orderid, x.userid, x.orderTime,
       CAST(coalesce(k.code, -1) AS INTEGER) AS province, {_AGE_SQL} AS age,
       n1 > 0 AS bought1, n0 > 0 AS bought0, ordnum, coalesce(avgrt, 0.0) AS avgrt, cmtnum,
       maxact, n AS numactall, n24 AS numact24, n59 AS numact59, maxact >= 5 AS act59,
       ordnum / nullif(n24, 0) AS ordrate24, ordnum / nullif(n59, 0) AS ordrate59, ordnum / nullif(n, 0) AS ordrateall
FROM clean_orders x
JOIN clean_profiles p ON p.userid = x.userid
LEFT JOIN codes k ON k.province = p.province
JOIN past_orders USING (orderid) JOIN past_actions USING (orderid)
WHERE x.orderTime IS NOT NULL AND x.orderType IS NOT NULL
""")

BUILD_USER_BASE_SQL = _sql("""
SELECT CAST(l.orderType AS INTEGER) AS response, p.userid, p.gender, p.province, p.age,
       (SELECT max(a.actionTime) FROM clean_actions a WHERE a.userid = p.userid) AS lstacttime
FROM clean_profiles p LEFT JOIN clean_labels l ON l.userid = p.userid
""")

BUILD_ORDER_DETAIL_SQL = _sql("""
, base AS (SELECT p.userid, (SELECT max(a.actionTime) FROM clean_actions a WHERE a.userid = p.userid) AS lstacttime
           FROM clean_profiles p)
SELECT o.userid, o.orderid, o.orderTime, o.orderType, o.city, o.country, o.continent, b.lstacttime,
       c.rating, c.tags, c.commentsKeyWords, c.orderid IS NOT NULL AS has_comment
FROM clean_orders o
LEFT JOIN clean_comments c ON c.orderid = o.orderid
LEFT JOIN base b ON b.userid = o.userid
""")

BUILD_ACTION_DETAIL_SQL = _sql("""
, base AS (SELECT p.userid, (SELECT max(a.actionTime) FROM clean_actions a WHERE a.userid = p.userid) AS lstacttime
           FROM clean_profiles p)
SELECT a.userid, a.actionType, a.actionTime, b.lstacttime
FROM clean_actions a LEFT JOIN base b ON b.userid = a.userid
""")

PROVINCE_CODES_SQL = _sql("SELECT province, code FROM codes")

ENCODE_PROFILES_SQL = _sql(f"""
SELECT p.userid, p.gender, CAST(coalesce(k.code, -1) AS INTEGER) AS province, {_AGE_SQL} AS age
FROM clean_profiles p LEFT JOIN codes k ON k.province = p.province
""")

ORDER_STATS_BY_USER_SQL = _sql("""
, hist AS (SELECT o.userid, o.orderType, c.rating, c.orderid IS NOT NULL AS has_comment
           FROM clean_orders o LEFT JOIN clean_comments c ON o.orderid = c.orderid)
SELECT userid,
       CAST(count(*) AS BIGINT) AS ordnum,
       CAST(count(CASE WHEN orderType = 1 THEN 1 END) AS BIGINT) AS n_type1,
       CAST(count(CASE WHEN orderType = 0 AND has_comment THEN 1 END) AS BIGINT) AS n_type0_reviewed,
       CAST(count(CASE WHEN has_comment THEN 1 END) AS BIGINT) AS cmtnum,
       avg(rating) AS avgrt
FROM hist GROUP BY userid
""")

ACTION_STATS_BY_USER_SQL = _sql("""
SELECT userid, max(actionTime) AS lstacttime, max(actionType) AS maxact,
       CAST(count(*) AS BIGINT) AS numactall,
       CAST(count(CASE WHEN actionType BETWEEN 2 AND 4 THEN 1 END) AS BIGINT) AS numact24,
       CAST(count(CASE WHEN actionType BETWEEN 5 AND 9 THEN 1 END) AS BIGINT) AS numact59
FROM clean_actions GROUP BY userid
""")

USER_SESSIONS_SQL = _sql("""
, marked AS (
  SELECT *, CASE WHEN actionTime - lag(actionTime) OVER w <= 1800 THEN 0 ELSE 1 END AS starts
  FROM clean_actions WINDOW w AS (PARTITION BY userid ORDER BY actionTime)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY userid ORDER BY actionTime) AS session FROM marked)
SELECT userid, min(actionTime) AS session_start, max(actionTime) AS session_end,
       CAST(count(*) AS BIGINT) AS actions,
       CAST(count(CASE WHEN actionType BETWEEN 5 AND 9 THEN 1 END) AS BIGINT) AS actions59,
       max(actionType) AS maxact
FROM numbered GROUP BY userid, session
""")

ACTION_TYPE_COUNTS_SQL = _sql("""
SELECT userid, actionType, CAST(count(*) AS BIGINT) AS numact
FROM clean_actions WHERE actionType IS NOT NULL GROUP BY userid, actionType
""")

RECENCY_STATS_BY_TYPE_SQL = _sql("""
, gaps AS (SELECT userid, actionType, max(actionTime) OVER (PARTITION BY userid) - actionTime AS gap
           FROM clean_actions)
SELECT userid, actionType, CAST(count(*) AS BIGINT) AS numact,
       avg(gap) / 60 AS avgtact, stddev_pop(gap) / 60 AS stdtact,
       min(gap) / 60.0 AS mintact, max(gap) / 60.0 AS maxtact
FROM gaps WHERE actionType IS NOT NULL GROUP BY userid, actionType
""")

ORPHAN_COMMENTS_SQL = _sql("""
SELECT c.orderid, c.userid, c.rating FROM clean_comments c
WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.orderid = c.orderid)
""")

COMMENT_USER_MISMATCH_SQL = _sql("""
SELECT c.orderid, o.userid AS order_userid, c.userid AS comment_userid
FROM clean_comments c JOIN clean_orders o ON o.orderid = c.orderid
WHERE o.userid <> c.userid
""")

ACTIONS_WITHOUT_PROFILE_SQL = _sql("""
SELECT userid, CAST(count(*) AS BIGINT) AS numactall, max(actionTime) AS lstacttime
FROM clean_actions a
WHERE NOT EXISTS (SELECT 1 FROM clean_profiles p WHERE p.userid = a.userid)
GROUP BY userid
""")

USERS_WITHOUT_LABEL_SQL = _sql("""
SELECT p.userid, EXISTS (SELECT 1 FROM future_orders f WHERE f.userid = p.userid) AS had_raw_rows
FROM clean_profiles p
WHERE NOT EXISTS (SELECT 1 FROM clean_labels l WHERE l.userid = p.userid)
""")

FORMAT_ACTION_TIMES_SQL = _sql("""
SELECT userid, actionType, actionTime,
       strftime(timezone('Asia/Shanghai', to_timestamp(actionTime)), '%Y%m%d %H:%M:%S') AS local_time
FROM clean_actions
""")

_ITEM_STRIP = (
    "regexp_replace(x, '^[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}"
    "\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+|[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+$', '', 'g')"
)

CLEAN_COMMENT_TEXT_SQL = _sql(f"""
SELECT orderid, userid,
       list_filter(list_transform(string_split(tags, '|'), lambda x: {_ITEM_STRIP}), lambda x: length(x) > 0) AS tag_list,
       list_filter(list_transform(string_split(commentsKeyWords, ','), lambda x: {_ITEM_STRIP}),
                   lambda x: length(x) > 0) AS keyword_list
FROM clean_comments
""")

SINK_IF_ABSENT_SQL = _sql("SELECT * FROM clean_profiles")

REPLACE_TABLE_STAGED_SQL = _sql(
    "SELECT response, userid, ordnum FROM (" + _features_body(labelled=True).replace("\n, acts", "WITH acts", 1) + ")"
)


def _wide_sql() -> str:
    from wayfare.operators.aggregates import ACTION_TYPES, wide_action_columns

    per_type = []
    for k in ACTION_TYPES:
        where = f"FROM gaps WHERE actionType = {k} GROUP BY userid"
        per_type += [
            f"t_numact{k} AS (SELECT userid, count(*) AS v {where})",
            f"t_avgtact{k} AS (SELECT userid, avg(gap) / 60 AS v {where})",
            f"t_stdtact{k} AS (SELECT userid, stddev_pop(gap) / 60 AS v {where})",
            f"t_mintact{k} AS (SELECT userid, min(gap) / 60.0 AS v {where})",
            f"t_maxtact{k} AS (SELECT userid, max(gap) / 60.0 AS v {where})",
        ]
    wide = wide_action_columns()
    selects = ", ".join(
        f"CAST(coalesce({c}.v, 0) AS {'BIGINT' if c.startswith('numact') else 'DOUBLE'}) AS {c}" for c in wide
    )
    joins = "\n".join(f"LEFT JOIN t_{c} {c} ON {c}.userid = f.userid" for c in wide)
    head = ", ".join(f"f.{c}" for c in FEATURE_COLUMNS[: FEATURE_COLUMNS.index("numact59") + 1])
    tail = ", ".join(f"f.{c}" for c in FEATURE_COLUMNS[FEATURE_COLUMNS.index("numact59") + 1 :])
    narrow = _features_body(labelled=True)
    return _sql(
        f"""
, gaps AS (SELECT a.userid, a.actionType,
                  (SELECT max(b.actionTime) FROM clean_actions b WHERE b.userid = a.userid) - a.actionTime AS gap
           FROM clean_actions a),
{", ".join(per_type)},
f AS ({narrow.replace(chr(10) + ", acts", "WITH acts", 1)})
SELECT {head}, {selects}, {tail}
FROM f
{joins}
"""
    )


USER_FEATURES_WIDE_SQL = _wide_sql()
