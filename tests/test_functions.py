"""Column functions and validation rules on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wayfare.functions.encode import parse_age
from wayfare.functions.text import clean_text, flatten_keywords, keyword_list, tag_list
from wayfare.functions.time import format_epoch
from wayfare.operators.validate import validate, violation_counts
from wayfare.sources.schemas import ACTIONS, LABELS


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("\ta\\b　", "ab"),
        ("\\ a", " a"),
        (" NA", "NA"),
        ("NA", None),
        ("", None),
        ("<NA>", None),
        ("   ", ""),
        (" 上海 ", "上海"),
        ("Mixed Case  inside", "Mixed Case  inside"),
        (None, None),
    ],
)
def test_clean_text(spark, raw, expected):
    assert _one(spark, clean_text, raw) == expected


def test_flatten_and_split(spark):
    assert _one(spark, lambda c: flatten_keywords(clean_text(c)), "['很','好']") == "很,好"
    assert _one(spark, lambda c: flatten_keywords(clean_text(c)), "['主动', '中']") == "主动, 中"
    assert _one(spark, lambda c: flatten_keywords(clean_text(c)), "[]") == ""
    assert _one(spark, keyword_list, "主动, 中,,　x ") == ["主动", "中", "x"]
    assert _one(spark, tag_list, "a|b| |a") == ["a", "b", "a"]
    assert _one(spark, tag_list, "") == []
    assert _one(spark, tag_list, None) is None


def test_format_epoch(spark):
    assert _one(spark, lambda c: format_epoch(c, "UTC"), 1500000000, "bigint") == "20170714 02:40:00"
    assert _one(spark, format_epoch, 1500000000, "bigint") == "20170714 10:40:00"
    assert _one(spark, format_epoch, 0, "bigint") == "19700101 08:00:00"


def test_parse_age(spark):
    assert _one(spark, parse_age, "80后") == 80
    assert _one(spark, parse_age, "00后") == 0
    assert _one(spark, parse_age, None) == -1
    with pytest.raises(Exception):
        _one(spark, parse_age, "x后")


def test_action_rules(spark):
    # Made-up raw actions: a repeat, a key clash, a NULL key and a negative time.
    rows = [
        (1, 1, 100),
        (1, 1, 100),
        (2, 1, 200),
        (2, 3, 200),
        (None, 1, 300),
        (3, 2, -5),
        (4, None, 400),
        (5, 11, 500),
    ]
    raw = spark.createDataFrame(rows, ACTIONS.schema)
    v = validate(raw, ACTIONS)
    assert sorted(tuple(r) for r in v.clean.collect()) == [(1, 1, 100), (4, None, 400), (5, 11, 500)]
    rules = {(r["userid"], r["actionType"], r["actionTime"]): list(r["rules"]) for r in v.quarantine.collect()}
    assert rules == {
        (2, 1, 200): ["duplicate_key"],
        (2, 3, 200): ["duplicate_key"],
        (None, 1, 300): ["null_required"],
        (3, 2, -5): ["negative"],
    }
    counts = {r["rule"]: r["rows"] for r in violation_counts(raw, ACTIONS).collect()}
    assert counts == {"repeated_row": 1, "null_required": 1, "negative": 1, "duplicate_key": 2}


def test_label_rules(spark):
    rows = [(1, 0), (1, 1), (2, 1), (2, 1), (3, 0), (3, -1), (None, 1)]
    raw = spark.createDataFrame(rows, LABELS.schema)
    v = validate(raw, LABELS)
    assert sorted(tuple(r) for r in v.clean.collect()) == [(2, 1), (3, 0)]
    counts = {r["rule"]: r["rows"] for r in violation_counts(raw, LABELS).collect()}
    assert counts == {"repeated_row": 1, "null_required": 1, "negative": 1, "duplicate_key": 2}


def _python_clean(value):
    from wayfare.functions.text import MISSING_TOKENS

    if value is None or value in MISSING_TOKENS:
        return None
    return value.strip().replace("\\", "")


def test_unicode_space_set_equals_python_strip(spark):
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    others = ["​", "﻿", "x", "·"]  # zero-width space and BOM are not white space
    rows = [(f"{ch}a{ch}",) for ch in spaces + others]
    got = [r["y"] for r in spark.createDataFrame(rows, "x string").select(clean_text("x").alias("y")).collect()]
    assert got == [_python_clean(r[0]) for r in rows]


def test_clean_text_matches_python_on_generated_strings(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list(" \t\n　 \\ab上N/Aan") + ["NA", "null"])
    samples = []

    @settings(max_examples=200, deadline=None)
    @given(st.lists(alphabet, max_size=8).map("".join))
    def collect(text):
        samples.append(text)

    collect()
    rows = [(s,) for s in samples]
    got = [r["y"] for r in spark.createDataFrame(rows, "x string").select(clean_text("x").alias("y")).collect()]
    assert got == [_python_clean(s) for s in samples]


@pytest.mark.parametrize("zone", ["Asia/Shanghai", "UTC", "America/New_York", "Europe/Berlin"])
def test_local_time_matches_zoneinfo(spark, zone):
    from datetime import datetime, timezone
    from zoneinfo import ZoneInfo

    from wayfare.functions.time import local_date

    # Epochs around daylight-saving changes, the epoch itself and 2030.
    seconds = [0, 1, 1500000000, 1509859800, 1509863400, 1521961200, 1521964800, 1900000000, 1900000000 + 86399]
    seconds += [1_400_000_000 + 7919 * 3600 * k for k in range(40)]
    df = spark.createDataFrame([(s,) for s in seconds], "t bigint").select(
        "t", format_epoch("t", zone).alias("text"), local_date("t", zone).alias("day")
    )
    for row in df.collect():
        local = datetime.fromtimestamp(row["t"], timezone.utc).astimezone(ZoneInfo(zone))
        assert row["text"] == local.strftime("%Y%m%d %H:%M:%S")
        assert row["day"] == local.date()
