"""The whole run: ingest both splits, build and store the feature tables,
train and evaluate the model, and score the scoring split.

The two model stages run concurrently.  Each stage writes its tables with
staged replaces and then records a marker
holding a fingerprint of the raw inputs (file names, sizes and modification
times), of the feature definitions' version and of the stage's parameters.  A rerun skips every stage whose
marker matches, so after a stop it resumes from the first unfinished stage,
and a change to the inputs reruns everything downstream of it.
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from wayfare.operators import features as feature_ops
from wayfare.operators import model
from wayfare.operators.encode import province_codes
from wayfare.plans.feature_jobs import FEATURES_VERSION
from wayfare.plans.ingest_jobs import run_ingest
from wayfare.plans.model_jobs import SEED, evaluate
from wayfare.plans.warehouse import Warehouse, warehouse_for
from wayfare.sources.raw import resolve_path
from wayfare.sources.schemas import ACTIONS, COMMENTS, LABELS, ORDERS, PROFILES, TableSpec

SPLIT_TABLES: dict[str, tuple[TableSpec, ...]] = {
    "train": (PROFILES, ACTIONS, ORDERS, COMMENTS, LABELS),
    "test": (PROFILES, ACTIONS, ORDERS, COMMENTS),
}


def _inputs(spark: SparkSession, source_dir: str) -> list[str]:
    return [
        resolve_path(spark, source_dir, spec, split) for split, specs in SPLIT_TABLES.items() for spec in specs
    ]


def stored_split(wh: Warehouse, split: str) -> feature_ops.SplitTables:
    """The cleaned tables of a split as stored by the ingest stage."""
    return feature_ops.SplitTables(
        profiles=wh.read(split, PROFILES.name),
        actions=wh.read(split, ACTIONS.name),
        orders=wh.read(split, ORDERS.name),
        comments=wh.read(split, COMMENTS.name),
        labels=wh.read(split, LABELS.name) if split == "train" else None,
    )


class Run:
    """Stage bookkeeping for one pipeline run over one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str, params: dict | None):
        self.spark = spark
        self.source_dir = source_dir
        self.wh = Warehouse(spark, warehouse_for(spark, source_dir).root + "/pipeline")
        self.params = params or {}
        inputs = self.wh.source_fingerprint(_inputs(spark, source_dir))
        settings = json.dumps([FEATURES_VERSION, self.params], sort_keys=True)
        self.base = hashlib.sha256((inputs + settings).encode()).hexdigest()

    def stage(self, name: str, work) -> None:
        key = hashlib.sha256(f"{self.base}:{name}".encode()).hexdigest()
        if self.wh.stage_done(name, key):
            return
        work()
        self.wh.mark_stage(name, key)


def end_to_end_run(spark: SparkSession, source_dir: str, params: dict | None = None) -> DataFrame:
    """Run (or resume) every stage; returns the hold-out metrics row."""
    run = Run(spark, source_dir, params)
    wh = run.wh

    def ingest(split: str):
        def work():
            for spec in SPLIT_TABLES[split]:
                run_ingest(spark, source_dir, spec, split, wh)

        return work

    def build_features():
        codes = wh.replace(province_codes(wh.read("train", PROFILES.name)), "train", "province_codes")
        wh.replace(feature_ops.user_features(stored_split(wh, "train"), codes), "train", "user_features")
        wh.replace(feature_ops.user_features(stored_split(wh, "test"), codes), "test", "user_features")

    def train_evaluate():
        metrics = evaluate(spark, wh.read("train", "user_features"), wh, "purchase_type", params, SEED)
        wh.replace(metrics, "train", "metrics")

    def score():
        fitted = model.fit(wh.read("train", "user_features"), params, SEED)
        wh.replace_with(lambda path: fitted.write().save(path), "models", "purchase_type_all")
        wh.replace(model.score(fitted, wh.read("test", "user_features")), "test", "scores")

    run.stage("ingest_train", ingest("train"))
    run.stage("ingest_test", ingest("test"))
    run.stage("features", build_features)
    # The two fits are independent and each runs many small Spark jobs, so
    # they are submitted from two threads and share the cluster.
    with ThreadPoolExecutor(max_workers=2) as pool:
        futures = [pool.submit(run.stage, "train_evaluate", train_evaluate), pool.submit(run.stage, "score", score)]
        for future in futures:
            future.result()
    return wh.read("train", "metrics")
