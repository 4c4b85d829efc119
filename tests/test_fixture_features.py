"""The feature and recency jobs on the hand-made edge-case tables."""

from __future__ import annotations

import pytest

from tests.fixtures import EXPECTED_FEATURES, EXPECTED_RECENCY, write_fixture
from wayfare.operators.features import user_features_wide
from wayfare.plans import feature_jobs as fj
from wayfare.plans.load import split_tables, training_codes
from wayfare.sources.schemas import FEATURE_COLUMNS


@pytest.fixture(scope="module")
def fixture_dir(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("fixture")))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_user_features_golden(spark, fixture_dir):
    got = fj.user_features_frame(spark, fixture_dir)
    assert got.columns == list(FEATURE_COLUMNS)
    assert _rows(got, FEATURE_COLUMNS) == sorted(EXPECTED_FEATURES)


def test_user_features_test_split_drops_response(spark, fixture_dir):
    got = fj.user_features_frame(spark, fixture_dir, "test")
    assert got.columns == list(FEATURE_COLUMNS[1:])
    assert _rows(got, FEATURE_COLUMNS[1:]) == sorted(r[1:] for r in EXPECTED_FEATURES)


def test_recency_golden(spark, fixture_dir):
    cols = ["userid", "actionType", "numact", "avgtact", "stdtact", "mintact", "maxtact"]
    got = _rows(fj.recency_stats_by_type(spark, fixture_dir), cols)
    expected = sorted(EXPECTED_RECENCY)
    assert [r[:3] for r in got] == [r[:3] for r in expected]
    for g, e in zip(got, expected):
        assert g[3:] == pytest.approx(e[3:])


def test_wide_table_layout_and_values(spark, fixture_dir):
    wide = user_features_wide(split_tables(spark, fixture_dir), training_codes(spark, fixture_dir))
    assert len(wide.columns) == 62
    cols = wide.columns
    assert cols[: cols.index("numact59") + 1] == list(FEATURE_COLUMNS[: FEATURE_COLUMNS.index("numact59") + 1])
    assert cols[cols.index("numact59") + 1] == "numact1"
    assert cols[-5:] == ["maxtact9", "act59", "ordrate24", "ordrate59", "ordrateall"]
    by_user = {r["userid"]: r for r in wide.collect()}
    u1 = by_user[1]
    assert (u1["numact1"], u1["avgtact1"], u1["stdtact1"], u1["mintact1"], u1["maxtact1"]) == (2, 9.0, 1.0, 8.0, 10.0)
    assert u1["numact3"] == 0 and u1["avgtact3"] == 0.0
    assert by_user[5]["numact1"] == 0 and by_user[5]["maxtact9"] == 0.0
    # the flagship columns agree with the narrow table
    narrow = {r["userid"]: r for r in fj.user_features_frame(spark, fixture_dir).collect()}
    for uid, row in narrow.items():
        for c in FEATURE_COLUMNS:
            assert by_user[uid][c] == row[c]


def test_as_of_cutoff_law(spark, fixture_dir):
    late = fj.user_features_as_of(spark, fixture_dir, cutoff=2_000_000_000)
    assert _rows(late, FEATURE_COLUMNS) == sorted(EXPECTED_FEATURES)
    early = {r["userid"]: r for r in fj.user_features_as_of(spark, fixture_dir, cutoff=1500000100).collect()}
    assert early[1]["numactall"] == 1 and early[1]["ordnum"] == 3
    assert early[2]["numactall"] == 2 and early[4]["numactall"] == 1


def test_custom_sql_features_keep_every_user(spark, fixture_dir):
    out = fj.custom_sql_features(
        spark,
        fixture_dir,
        ("SELECT userid, COUNT(*) AS n9 FROM action_detail WHERE actionType = 9 GROUP BY userid",),
    )
    rows = {r["userid"]: r["n9"] for r in out.collect()}
    assert rows == {1: 1, 2: None, 3: None, 4: None, 5: None}
