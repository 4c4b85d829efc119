"""Streaming jobs end equal to their batch counterparts, across restarts.

The raw tables are split into several files in table order; the first run
sees only part of them (a stop), the second run sees the rest (a restart
from the checkpoint), one file per micro-batch.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import RAW_TABLES
from wayfare.operators.aggregates import action_stats
from wayfare.plans import feature_jobs, stream_jobs
from wayfare.plans.load import cleaned, ingested
from wayfare.sources.schemas import ACTIONS, COMMENTS, ORDERS
from wayfare.streaming import ingest
from wayfare.streaming.buckets import BucketedTable

STREAMED = ("user_actions", "order_history", "user_comments")
CHUNKS = 4


def _copy_tables(src: str, dst: str, upto: int) -> None:
    """Copy the raw tables; streamed ones become folders holding the first
    ``upto`` of CHUNKS files cut in table order."""
    for name in RAW_TABLES + ("future_orders",):
        table = pq.read_table(f"{src}/{name}.parquet")
        if name in STREAMED:
            folder = f"{dst}/{name}.parquet"
            os.makedirs(folder, exist_ok=True)
            step = -(-table.num_rows // CHUNKS)
            for i in range(upto):
                target = f"{folder}/part-{i:05d}.parquet"
                if not os.path.exists(target):
                    pq.write_table(table.slice(i * step, step), target)
        else:
            pq.write_table(table, f"{dst}/{name}.parquet")


def _sort_key(row):
    return tuple((v is None, "" if v is None else repr(v)) for v in row)


def _same(a, b, cols):
    left = sorted((tuple(r[c] for c in cols) for r in a.collect()), key=_sort_key)
    right = sorted((tuple(r[c] for c in cols) for r in b.collect()), key=_sort_key)
    assert len(left) == len(right)
    assert left == right


@pytest.fixture(scope="module")
def streamed(spark, odd_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("stream_source"))
    results = {}
    for upto in (2, CHUNKS):  # a stop after two files, then a restart
        _copy_tables(odd_dir, folder, upto)
        results["ingest"] = stream_jobs.stream_ingest_actions(spark, folder, buckets=1, max_files_per_trigger=1)
        results["stats"] = stream_jobs.stream_user_action_stats(spark, folder, buckets=1, max_files_per_trigger=1)
        results["daily"] = stream_jobs.stream_daily_action_counts(spark, folder, buckets=1, max_files_per_trigger=1)
        results["features"] = stream_jobs.stream_feature_upsert(spark, folder, buckets=1, max_files_per_trigger=1)
        results["orders"] = stream_jobs.stream_order_stats(spark, folder, max_files_per_trigger=1)
    return folder, results


def test_stream_ingest_equals_batch(spark, streamed):
    folder, results = streamed
    _same(results["ingest"], cleaned(spark, folder, ACTIONS), ACTIONS.columns)


def test_stream_quarantine_equals_batch(spark, streamed):
    from wayfare.streaming.ingest import StreamedTable

    folder, _ = streamed
    root = stream_jobs._stream_root(spark, folder, "ingest_actions")
    stream_q = StreamedTable.at(spark, root, ACTIONS, 1).quarantine.rows()
    batch_q = ingested(spark, folder, ACTIONS).quarantine
    cols = ACTIONS.columns
    def key(df):
        return sorted((tuple(r[c] for c in cols) + tuple(r["rules"]) for r in df.collect()), key=_sort_key)

    assert key(stream_q) == key(batch_q)


def test_stream_stats_equal_batch(spark, streamed):
    folder, results = streamed
    cols = stream_jobs.ACTION_STATS_SCHEMA.fieldNames()
    _same(results["stats"], action_stats(cleaned(spark, folder, ACTIONS)), cols)


def test_stream_daily_counts_equal_batch(spark, streamed):
    folder, results = streamed
    batch = stream_jobs.daily_counts(cleaned(spark, folder, ACTIONS))
    _same(results["daily"], batch, ["userid", "day", "actions", "actions59"])
    assert results["daily"].where(F.col("day").isNull()).count() == 0


def test_stream_features_equal_batch(spark, streamed):
    folder, results = streamed
    batch = feature_jobs.user_features_frame(spark, folder)
    _same(results["features"], batch, batch.columns)


@pytest.mark.parametrize(
    "name,sql",
    [
        ("ingest", stream_jobs.STREAM_INGEST_ACTIONS_SQL),
        ("stats", stream_jobs.STREAM_USER_ACTION_STATS_SQL),
        ("daily", stream_jobs.STREAM_DAILY_ACTION_COUNTS_SQL),
        ("features", stream_jobs.STREAM_FEATURE_UPSERT_SQL),
        ("orders", stream_jobs.STREAM_ORDER_STATS_SQL),
    ],
)
def test_stream_results_match_sql(spark, odd_dir, streamed, name, sql):
    from tests.compare import assert_same

    _, results = streamed
    assert_same(results[name], odd_dir, sql)


def test_one_day_leaves_the_files_of_others_alone(spark, scratch_dir):
    day = 86_400
    statistics = stream_jobs.ActionStatistics(spark, scratch_dir, buckets=2, width=day)
    tables = (statistics.actions.seen, statistics.actions.clean, statistics.parts)
    schema = ACTIONS.schema

    def add(rows):
        statistics.merge(spark.createDataFrame(rows, schema))
        return [dict(table.versions.current()["folders"]) for table in tables]

    before = add([(user, 5, d * day + user) for user in range(20) for d in range(17_000, 17_006)])
    after = add([(user, 3, 17_002 * day + 100 + user) for user in range(20)] + [(1, 9, 17_002 * day + 1)])
    for old, new in zip(before, after):
        changed = {int(part) // 2 for part in old.keys() | new.keys() if old.get(part) != new.get(part)}
        assert len(old) == 12 and changed == {17_002 % 4096}
    totals = {r.userid: (r.numactall, r.maxact) for r in statistics.totals().collect()}
    assert totals == {user: (6 if user == 1 else 7, 5) for user in range(20)}  # a clash took an action back


def test_orders_and_reviews_in_any_order(spark, scratch_dir):
    """Reviews before and after their orders, clashes of either, and a user who loses the only order."""
    orders = [(1, 10, 5, 1, "a", None, None), (1, 11, 6, 0, None, None, None), (2, 12, 7, 0, None, None, None)]
    clash = (3, 12, 7, 0, None, None, None)
    reviews = [(9, 10, 4.0, None, None), (1, 11, None, None, None), (1, 70_000, 1.0, None, None)]
    late = [(1, 70_000, 2.0, None, None), (1, 10, 4.5, None, None)]
    batches = [(orders, []), ([], reviews), ([clash], []), ([(4, 70_000, 9, 1, None, None, None)], late[:1])]
    for number, steps in enumerate((batches, batches[::-1], [([r for o, _ in batches for r in o], reviews + late[:1])])):
        statistics = stream_jobs.OrderStatistics(spark, f"{scratch_dir}/{number}", 1)
        for some_orders, some_reviews in steps:
            statistics.merge(spark.createDataFrame(some_orders, ORDERS.schema), spark.createDataFrame(some_reviews, COMMENTS.schema))
        found = sorted(tuple(r) for r in statistics.totals().collect())
        assert found == [(1, 2, 1, 1, 2, 4.0), (4, 1, 1, 0, 0, None)]
    statistics.merge(spark.createDataFrame([], ORDERS.schema), spark.createDataFrame(late[1:], COMMENTS.schema))
    assert sorted(tuple(r) for r in statistics.totals().collect())[0] == (1, 2, 1, 1, 1, None)


def test_a_batch_is_shuffled_once_by_bucket(spark, scratch_dir, monkeypatch):
    from wayfare.streaming.ingest import StreamedTable

    shuffles = []

    def recorded(df):
        shuffles.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange "))

    replace = BucketedTable.replace_buckets
    monkeypatch.setattr(
        BucketedTable, "replace_buckets", lambda self, df, *args, **more: (recorded(df), replace(self, df, *args, **more))
    )
    actions = StreamedTable.at(spark, scratch_dir, ACTIONS)
    # Made up: a repeated row, a clash that a later batch brings, a negative type and a missing time.
    for rows in ([(1, 1, 100), (1, 1, 100), (2, 3, 100), (3, -1, 100)], [(2, 4, 100), (4, 5, None), (1, 1, 100), (5, 2, 9)]):
        batch = [dict(zip(("userid", "actionType", "actionTime"), row)) for row in rows]
        actions.merge(spark.createDataFrame(batch, ACTIONS.schema))
    assert sorted((r.userid, r.actionType, r.actionTime) for r in actions.clean.rows().collect()) == [(1, 1, 100), (5, 2, 9)]
    broken = {(r.userid, r.actionType): r.rules for r in actions.quarantine.rows().collect()}
    assert broken[2, 3] == broken[2, 4] == ["duplicate_key"] and broken[3, -1] == ["negative"]
    assert shuffles == [1, 0, 0] * 2


def test_a_large_bucket_is_dealt_to_many_tasks(spark, scratch_dir, monkeypatch):
    """One week of many actions, half of them of one user; keys still clash and repeats merge, whichever task has them."""
    monkeypatch.setattr(ingest, "TASK_ROWS", 200)
    actions = ingest.StreamedTable.at(spark, scratch_dir, ACTIONS)
    single = [(1 if n % 2 else n, 1 + n % 9, 1000 + n) for n in range(2000)]
    clashing = [(n, 1 + (n + 1) % 9, 1000 + n) for n in range(0, 2000, 100)]
    # Made up: actions without a type, twice each, which are valid.
    untyped = [(user, None, 5) for user in range(10)]
    for rows in (single[:1500] + untyped, single[1000:] + clashing + untyped):
        actions.merge(spark.createDataFrame(rows, ACTIONS.schema))
    assert len(actions.seen.versions.current()["folders"]) == 1
    held = actions.seen.read().groupBy(F.input_file_name()).count().agg(F.count("*").alias("files"), F.max("count").alias("most"))
    found = held.first()
    assert found.files >= 8 and found.most <= 600
    clean = sorted((r.userid, r.actionTime) for r in actions.clean.rows().collect())
    lost = {(user, time) for user, _, time in clashing}
    assert clean == sorted({(user, time) for user, _, time in single + untyped} - lost)
    assert {tuple(r.rules) for r in actions.quarantine.rows().collect()} == {("duplicate_key",)}
    assert actions.quarantine.rows().count() == 2 * len(clashing)


def test_upsert_finds_its_users_once(spark, scratch_dir):
    found = spark.sparkContext.accumulator(0)

    def counted(user):
        found.add(1)
        return user

    schema = "userid bigint, total bigint"
    table = BucketedTable(spark, scratch_dir, spark.createDataFrame([], schema).schema, 4)
    table.upsert(spark.createDataFrame([(1, 10), (2, 20), (50, 5)], schema), spark.createDataFrame([(1,), (2,), (50,)], "userid bigint"))
    users = spark.range(8).select(F.udf(counted, "bigint")("id").alias("userid")).distinct()
    totals = spark.createDataFrame([(1, 11), (3, 30), (60, 6)], schema)
    table.upsert(totals.join(users, "userid", "left_semi"), users)
    assert found.value == 8
    assert sorted(tuple(r) for r in table.rows().collect()) == [(1, 11), (3, 30), (50, 5)]
    assert not users.is_cached
