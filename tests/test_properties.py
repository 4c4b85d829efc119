"""Laws the jobs must obey on real and generated data."""

from __future__ import annotations

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wayfare.operators.validate import annotate, clashing_keys, clean_rows, invalid_rows, violation_counts
from wayfare.plans import feature_jobs as fj
from wayfare.plans.load import cleaned
from wayfare.sources.schemas import ACTIONS, COMMENTS, LABELS, ORDERS, PROFILES


def test_feature_laws(spark, odd_dir):
    feats = fj.user_features_frame(spark, odd_dir)
    profiles = cleaned(spark, odd_dir, PROFILES)
    assert feats.count() == profiles.count() == feats.select("userid").distinct().count()
    assert feats.where("numact24 + numact59 > numactall").count() == 0
    assert feats.where("act59 != (maxact >= 5)").count() == 0
    assert feats.where("cmtnum > ordnum OR bought1 AND ordnum = 0").count() == 0


def test_recency_laws(spark, odd_dir):
    rec = fj.recency_stats_by_type(spark, odd_dir)
    eps = 1e-9
    assert rec.where(f"mintact < -{eps} OR avgtact < mintact - {eps} OR maxtact < avgtact - {eps}").count() == 0
    stats = fj.action_stats_by_user(spark, odd_dir)
    last_types = cleaned(spark, odd_dir, ACTIONS).join(stats, "userid").where("actionTime = lstacttime")
    joined = last_types.select("userid", "actionType").where("actionType IS NOT NULL").join(
        rec, ["userid", "actionType"]
    )
    assert joined.where("mintact != 0").count() == 0


def test_type_counts_add_up(spark, odd_dir):
    counts = fj.action_type_counts(spark, odd_dir).groupBy("userid").agg(F.sum("numact").alias("typed"))
    nulls = (
        cleaned(spark, odd_dir, ACTIONS)
        .where("actionType IS NULL")
        .groupBy("userid")
        .agg(F.count(F.lit(1)).alias("untyped"))
    )
    stats = fj.action_stats_by_user(spark, odd_dir)
    check = stats.join(counts, "userid", "left").join(nulls, "userid", "left")
    assert check.where("coalesce(typed, 0) + coalesce(untyped, 0) != numactall").count() == 0


def test_features_do_not_depend_on_partitioning(spark, sf_mid):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in fj.user_features_frame(spark, sf_mid).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(tuple(r) for r in fj.user_features_frame(spark, sf_mid).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_as_of_law(spark, sf_mid):
    late = fj.user_features_as_of(spark, sf_mid, cutoff=4_000_000_000)
    orders = cleaned(spark, sf_mid, ORDERS).where("orderTime IS NOT NULL")
    from wayfare.operators.features import SplitTables, user_features
    from wayfare.plans.load import split_tables, training_codes

    t = split_tables(spark, sf_mid)
    expected = user_features(SplitTables(t.profiles, t.actions, orders, t.comments, t.labels), training_codes(spark, sf_mid))
    assert sorted(tuple(r) for r in late.collect()) == sorted(tuple(r) for r in expected.collect())


# -- validation against a brute-force version --------------------------------

def brute_force_clean(rows, key_idx, required_idx, int_idx, labels=False):
    distinct = set(rows)

    def bad(r):
        return any(r[i] is None for i in required_idx) or any(r[i] is not None and r[i] < 0 for i in int_idx)

    by_key = defaultdict(list)
    for r in distinct:
        k = tuple(r[i] for i in key_idx)
        if any(v is None for v in k):
            continue
        by_key[k].append(r)
    out = set()
    for k, group in by_key.items():
        if labels:
            good = [r for r in group if not bad(r)]
            if len(good) == 1:
                out.add(good[0])
        elif len(group) == 1 and not bad(group[0]):
            out.add(group[0])
    return out


small_int = st.one_of(st.none(), st.integers(min_value=-2, max_value=4))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(small_int, small_int, small_int), max_size=40))
def test_action_validation_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, ACTIONS.schema)
    got = {tuple(r) for r in clean_rows(df, ACTIONS).collect()}
    assert got == brute_force_clean(rows, (0, 2), (0, 2), (0, 1, 2))
    annotated = annotate(df, ACTIONS).collect()
    assert sum(r["copies"] for r in annotated) == len(rows)
    counts = {r["rule"]: r["rows"] for r in violation_counts(df, ACTIONS).collect()}
    assert counts["duplicate_key"] == sum(1 for r in annotated if "duplicate_key" in r["rules"])
    assert counts["repeated_row"] == len(rows) - len(set(rows))
    assert {tuple(r)[:3] for r in annotated if not r["rules"]} == got
    assert Counter(tuple(r)[:3] for r in annotated) == Counter(set(rows))
    invalid = invalid_rows(df, ACTIONS, clashing_keys(df, ACTIONS)).collect()
    assert Counter(map(str, invalid)) == Counter(str(r) for r in annotated if r["rules"])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(small_int, small_int), max_size=30))
def test_label_validation_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, LABELS.schema)
    got = {tuple(r) for r in clean_rows(df, LABELS).collect()}
    assert got == brute_force_clean(rows, (0,), (0, 1), (0, 1), labels=True)
    annotated = annotate(df, LABELS).collect()
    assert {tuple(r)[:2] for r in annotated if not r["rules"]} == got
    invalid = invalid_rows(df, LABELS, clashing_keys(df, LABELS)).collect()
    assert Counter(map(str, invalid)) == Counter(str(r) for r in annotated if r["rules"])


# -- aggregates against brute-force versions ---------------------------------

def brute_force_recency(rows):
    last = {}
    for u, _, t in rows:
        last[u] = max(last.get(u, t), t)
    groups = defaultdict(list)
    for u, k, t in rows:
        if k is not None:
            groups[(u, k)].append((last[u] - t) / 60.0)
    out = {}
    for key, gaps in groups.items():
        n = len(gaps)
        mean = sum(gaps) / n
        std = (sum((g - mean) ** 2 for g in gaps) / n) ** 0.5
        out[key] = (n, mean, std, min(gaps), max(gaps))
    return out


action_rows = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=4),
        st.one_of(st.none(), st.integers(min_value=1, max_value=11)),
        st.integers(min_value=1_400_000_000, max_value=1_500_000_000),
    ),
    max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(action_rows)
def test_recency_matches_brute_force(spark, rows):
    from wayfare.operators.aggregates import recency_by_type

    got = {
        (r["userid"], r["actionType"]): (r["numact"], r["avgtact"], r["stdtact"], r["mintact"], r["maxtact"])
        for r in recency_by_type(spark.createDataFrame(rows, ACTIONS.schema)).collect()
    }
    expected = brute_force_recency(rows)
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key][0] == values[0]
        for a, b in zip(got[key][1:], values[1:]):
            assert abs(a - b) <= 1e-6 * max(1.0, abs(b))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.integers(1, 3), st.integers(1, 8), st.one_of(st.none(), st.integers(0, 1))), max_size=12,
             unique_by=lambda r: r[1]),
    st.lists(st.tuples(st.integers(1, 3), st.integers(1, 10), st.one_of(st.none(), st.sampled_from([1.0, 2.5, 5.0]))),
             max_size=12, unique_by=lambda r: r[1]),
)
def test_order_stats_match_brute_force(spark, orders, reviews):
    from wayfare.operators.aggregates import order_stats

    odf = spark.createDataFrame(
        [(u, o, 0, k, None, None, None) for u, o, k in orders], ORDERS.schema
    )
    cdf = spark.createDataFrame([(u, o, r, None, None) for u, o, r in reviews], COMMENTS.schema)
    got = {r["userid"]: tuple(r)[1:] for r in order_stats(odf, cdf).collect()}
    by_order = {o: r for _, o, r in reviews}
    expected = {}
    for u, o, k in orders:
        n, t1, t0r, c, ratings = expected.get(u, (0, 0, 0, 0, []))
        reviewed = o in by_order
        rating = by_order.get(o)
        expected[u] = (
            n + 1,
            t1 + (k == 1),
            t0r + (k == 0 and reviewed),
            c + reviewed,
            ratings + ([rating] if reviewed and rating is not None else []),
        )
    expected = {
        u: (n, t1, t0r, c, (sum(rs) / len(rs)) if rs else None) for u, (n, t1, t0r, c, rs) in expected.items()
    }
    assert got == expected


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(alphabet="aAbZ 上海北京广东省市\t", max_size=4)), max_size=30))
def test_dense_codes_follow_code_point_order(spark, values):
    from wayfare.operators.ranking import dense_codes

    df = spark.createDataFrame([(v,) for v in values], "province string").repartition(3)
    got = {r["province"]: r["code"] for r in dense_codes(df, "province").collect()}
    ordered = sorted({v for v in values if v is not None})
    assert got == {v: i for i, v in enumerate(ordered)}
