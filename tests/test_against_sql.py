"""Every job with a fixed answer agrees with its reference SQL (DuckDB)."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from wayfare.plans import feature_jobs as fj
from wayfare.plans import ingest_jobs as ij

LAZY_CASES = [
    (ij.constraint_violations, ij.CONSTRAINT_VIOLATIONS_SQL, 6),
    (fj.encode_profiles, fj.ENCODE_PROFILES_SQL, 6),
    (fj.user_features_frame, fj.USER_FEATURES_SQL, 6),
    (fj.user_features_as_of, fj.USER_FEATURES_AS_OF_SQL, 6),
    (fj.user_features_wide, fj.USER_FEATURES_WIDE_SQL, 4),
    (fj.order_stats_by_user, fj.ORDER_STATS_BY_USER_SQL, 6),
    (fj.action_stats_by_user, fj.ACTION_STATS_BY_USER_SQL, 6),
    (fj.action_type_counts, fj.ACTION_TYPE_COUNTS_SQL, 6),
    (fj.recency_stats_by_type, fj.RECENCY_STATS_BY_TYPE_SQL, 4),
    (fj.orphan_comments, fj.ORPHAN_COMMENTS_SQL, 6),
    (fj.comment_user_mismatch, fj.COMMENT_USER_MISMATCH_SQL, 6),
    (fj.actions_without_profile, fj.ACTIONS_WITHOUT_PROFILE_SQL, 6),
    (fj.users_without_label, fj.USERS_WITHOUT_LABEL_SQL, 6),
    (fj.format_action_times, fj.FORMAT_ACTION_TIMES_SQL, 6),
    (fj.clean_comment_text, fj.CLEAN_COMMENT_TEXT_SQL, 6),
]

STORED_CASES = [
    (ij.ingest_actions, ij.INGEST_ACTIONS_SQL),
    (ij.ingest_order_history, ij.INGEST_ORDER_HISTORY_SQL),
    (ij.ingest_comments, ij.INGEST_COMMENTS_SQL),
    (ij.ingest_profiles, ij.INGEST_PROFILES_SQL),
    (ij.ingest_future_orders, ij.INGEST_FUTURE_ORDERS_SQL),
    (fj.build_user_base, fj.BUILD_USER_BASE_SQL),
    (fj.build_order_detail, fj.BUILD_ORDER_DETAIL_SQL),
    (fj.build_action_detail, fj.BUILD_ACTION_DETAIL_SQL),
    (fj.province_codes, fj.PROVINCE_CODES_SQL),
    (fj.user_features, fj.USER_FEATURES_SQL),
    (fj.user_features_test, fj.USER_FEATURES_TEST_SQL),
]


@pytest.mark.parametrize("job,sql,digits", LAZY_CASES, ids=[c[0].__name__ for c in LAZY_CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_lazy_job_matches_sql(spark, request, which, job, sql, digits):
    source = request.getfixturevalue(which)
    assert_same(job(spark, source), source, sql, digits)


@pytest.mark.parametrize("job,sql", STORED_CASES, ids=[c[0].__name__ for c in STORED_CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_stored_job_matches_sql(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    assert_same(job(spark, source), source, sql)
