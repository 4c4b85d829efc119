"""CSV inputs load with their declared types and give the same features."""

from __future__ import annotations

import pytest

from tests.fixtures import EXPECTED_FEATURES
from wayfare.plans import feature_jobs
from wayfare.sources.csv import read_csv
from wayfare.sources.raw import SchemaMismatch
from wayfare.sources.schemas import FEATURE_COLUMNS, TABLES

# Made-up exports of the raw tables, with a padded province, an NA token,
# quoted keyword lists and a backslash.
CSV_FILES = {
    "user_profiles": "userid,gender,province,age\n1,男,上海,80后\n2,女, 北京 ,00后\n3,,,\n4,女,上海,60后\n5,NA,广东,90后\n",
    "user_actions": (
        "userid,actionType,actionTime\n1,1,1500000000\n1,1,1500000120\n1,2,1500000180\n1,4,1500000240\n"
        "1,5,1500000300\n1,9,1500000600\n2,1,1500000000\n2,3,1500000060\n4,10,1500000000\n99,6,1500000000\n"
    ),
    "order_history": (
        "userid,orderid,orderTime,orderType,city,country,continent\n1,101,1490000000,1,东京,日本,亚洲\n"
        "1,102,1490000100,0,巴黎,法国,欧洲\n1,103,1490000200,0,巴黎,法国,欧洲\n2,104,1490000300,0,东京,日本,亚洲\n"
        "3,105,1490000400,0,悉尼,澳大利亚,大洋洲\n"
    ),
    "user_comments": (
        "userid,orderid,rating,tags,commentsKeyWords\n1,101,5.0,准时,\"['很','好']\"\n"
        "1,102,4.0,,\"['主动', '中']\"\n2,104,3.0,,\n4,999,1.0,a\\b,\n"
    ),
    "future_orders": "userid,orderType\n1,1\n2,0\n3,1\n4,0\n",
}


@pytest.fixture(scope="module")
def csv_as_parquet(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("csv")
    out = str(base / "tables")
    for name, text in CSV_FILES.items():
        path = base / f"{name}.csv"
        path.write_text(text, encoding="utf-8")
        df = read_csv(spark, str(path), name)
        assert df.schema == TABLES[name].schema
        df.write.parquet(f"{out}/{name}.parquet")
        if TABLES[name].has_test_split:
            df.write.parquet(f"{out}/{name}_test.parquet")
    return out


def test_csv_features_match_golden(spark, csv_as_parquet):
    got = feature_jobs.user_features_frame(spark, csv_as_parquet)
    assert sorted(tuple(r[c] for c in FEATURE_COLUMNS) for r in got.collect()) == sorted(EXPECTED_FEATURES)


def test_jobs_read_csv_exports_directly(spark, tmp_path):
    for name, text in CSV_FILES.items():
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8")
        if TABLES[name].has_test_split:
            (tmp_path / f"{name}_test.csv").write_text(text, encoding="utf-8")
    got = feature_jobs.user_features_frame(spark, str(tmp_path))
    assert sorted(tuple(r[c] for c in FEATURE_COLUMNS) for r in got.collect()) == sorted(EXPECTED_FEATURES)


def test_csv_header_and_types_checked(spark, tmp_path):
    bad_header = tmp_path / "a.csv"
    bad_header.write_text("userid,actionTime,actionType\n1,2,3\n", encoding="utf-8")
    with pytest.raises(SchemaMismatch):
        read_csv(spark, str(bad_header), "user_actions")
    bad_number = tmp_path / "b.csv"
    bad_number.write_text("userid,actionType,actionTime\n1,x,3\n", encoding="utf-8")
    with pytest.raises(Exception):
        read_csv(spark, str(bad_number), "user_actions").collect()
    tokens = tmp_path / "c.csv"
    tokens.write_text("userid,actionType,actionTime\n1,NA,3\n2,,4\n", encoding="utf-8")
    rows = read_csv(spark, str(tokens), "user_actions").collect()
    assert [tuple(r) for r in rows] == [(1, None, 3), (2, None, 4)]
