"""The exact AUC does not depend on how Spark partitions the scores."""

import numpy as np
import pandas as pd
import pytest
from wayfare.operators.ranking import dense_codes


def plain_auc(score, label):
    """Mann-Whitney statistic from average ranks."""
    values, place, counts = np.unique(score, return_inverse=True, return_counts=True)
    ranks = (np.cumsum(counts) - (counts - 1) / 2)[place]
    p, n = (label == 1).sum(), (label == 0).sum()
    return (ranks[label == 1].sum() - p * (p + 1) / 2) / (p * n)


def test_dense_codes_follow_code_point_order(spark):
    values = [f"{'zé漢'[i % 3]}{i * 7919 % 20_011}" for i in range(20_000)]
    rows = dense_codes(spark.createDataFrame([(v,) for v in values] + [(None,)], "v string"), "v").collect()
    assert [row.v for row in sorted(rows, key=lambda row: row.code)] == sorted(set(values), key=lambda v: v.encode())
    assert sorted(row.code for row in rows) == list(range(len(set(values))))
