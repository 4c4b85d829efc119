"""Reports agree with their reference SQL, and score groups with a plain ranking."""

from __future__ import annotations

import random

import pytest

from tests.compare import assert_same
from wayfare.operators.crawlers import action_peaks
from wayfare.operators.lift import score_lift
from wayfare.plans import report_jobs as rj

CASES = [
    (rj.booking_funnel, rj.BOOKING_FUNNEL_SQL),
    (rj.crawler_accounts, rj.CRAWLER_ACCOUNTS_SQL),
    (rj.destination_report, rj.DESTINATION_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_report_matches_sql(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    assert_same(job(spark, source), source, sql, 9)


def test_peaks_across_days(spark):
    times = [86_390, 86_395, 86_400, 86_405, 86_449, 86_450, 200_000]
    rows = [(1, 2, t) for t in times] + [(1, 2, 86_390), (1, 3, 86_400), (1, None, 86_400), (2, -1, 5), (None, 1, 5), (2, 1, None)]
    found = action_peaks(spark.createDataFrame(rows, "userid long, actionType int, actionTime long"), 60).collect()
    assert [tuple(row) for row in found] == [(1, 9, 7, 86_390)]


@pytest.mark.parametrize("users", [0, 1, 7, 10, 503])
def test_score_groups_match_ranking(spark, users):
    draw = random.Random(users)
    rows = [(i, draw.randint(0, 1), draw.choice([0.25, 0.5, draw.random()])) for i in range(users)]
    expected, seen, positives = {}, 0, sum(r[1] for r in rows)
    for rank, (_, response, probability) in enumerate(sorted(rows, key=lambda r: (-r[2], r[0]))):
        group = expected.setdefault(10 * rank // users + 1, [0, 0, 0.0, None])
        seen += response
        group[0] += 1
        group[1] += response
        group[2] += probability
        group[3] = seen / positives if positives else None
    frame = spark.createDataFrame(rows, "userid long, response int, probability double").repartition(3)
    found = {row["score_group"]: tuple(row)[1:] for row in score_lift(frame).collect()}
    assert found == {g: (n, p, pytest.approx(total / n), c) for g, (n, p, total, c) in expected.items()}


def test_score_lift_counts_hold_out_users(spark, sf_small):
    rows = rj.score_lift(spark, sf_small, {"maxIter": 2}).orderBy("score_group").collect()
    means = [row["mean_probability"] for row in rows]
    assert means == sorted(means, reverse=True) and rows[-1]["captured"] == 1
    assert sum(row["users"] for row in rows) == spark.table("parquet.`" + f"{sf_small}/user_profiles.parquet`").count() // 5
