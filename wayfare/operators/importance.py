"""Which features a fitted model relies on, by dealing out one feature's values anew."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.operators.auc import auc_from_counts
from wayfare.operators.model import LABEL
from wayfare.operators.ranking import running_sum
from wayfare.operators.split import user_hash


def dealt_anew(rows: DataFrame, columns: Sequence[str], seed: int) -> DataFrame:
    """``rows`` once for each of ``columns``, named by ``feature``, with that column's values dealt out at random.

    Users stand in a random order.  Each value moves on by the same random
    number of places, another one for each column, so it is used exactly once.
    ``rows`` needs one row per ``userid``.
    """
    placed = running_sum(
        rows.withColumn("_turn", user_hash("userid", seed)).withColumn("_one", F.lit(1)), [], "_turn", "_one", "_place"
    ).drop("_turn", "_one")
    count = rows.count()
    draw = random.Random(seed)
    moves = [draw.randrange(1, count) if count > 1 else 0 for _ in columns]
    moved = [
        F.struct(
            F.lit(name).alias("feature"),
            F.pmod(F.col("_place") + move, F.lit(max(count, 1))).alias("_place"),
            F.col(name).alias("_value"),
        )
        for name, move in zip(columns, moves)
    ]
    dealt = placed.select(F.explode(F.array(*moved)).alias("_new")).select("_new.*")
    other = [c for c in rows.columns if c not in columns]
    new = [F.when(F.col("feature") == name, F.col("_value")).otherwise(F.col(name)).alias(name) for name in columns]
    return dealt.join(placed, "_place").select("feature", *other, *new)


def feature_importance(model: PipelineModel, rows: DataFrame, features: Sequence[str], seed: int) -> DataFrame:
    """``feature, base_auc, auc_drop``: the AUC on ``rows``, and its fall without each feature's information.

    ``model`` is one of :mod:`wayfare.operators.model`; its first stage turns
    features into numbers, which are then dealt out.  All features are scored
    in one pass.
    """
    columns = [f"f_{name}" for name in features]
    prepared = model.stages[0].transform(rows)
    numbers = prepared.select("userid", LABEL, *[c for c in prepared.columns if c.startswith("f_")])
    unchanged = numbers.withColumn("feature", F.lit("")).select("feature", *numbers.columns)
    changed = dealt_anew(numbers, columns, seed).select("feature", *numbers.columns)
    scored = PipelineModel(model.stages[1:]).transform(unchanged.union(changed))
    counts = scored.groupBy("feature", vector_to_array("probability")[1].alias("score")).agg(
        F.count_if(F.col(LABEL) == 1).alias("pos"), F.count_if(F.col(LABEL) == 0).alias("neg")
    )
    found = {row["feature"]: row["auc"] for row in auc_from_counts(counts).collect()}
    base = found.get("")
    result = [(name, base, None if base is None else base - found[f"f_{name}"]) for name in features]
    return rows.sparkSession.createDataFrame(result, "feature string, base_auc double, auc_drop double")
