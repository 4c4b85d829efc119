"""Lazy cleaned views of a split, straight from the raw tables.

These frames are plans, not data: nothing is read until an action runs, and
Catalyst prunes each scan to the columns the consuming query needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.operators.encode import province_codes
from wayfare.operators.features import SplitTables
from wayfare.operators.ingest import Ingested, ingest
from wayfare.sources.raw import read_raw
from wayfare.sources.schemas import ACTIONS, COMMENTS, LABELS, ORDERS, PROFILES, TableSpec


def ingested(spark: SparkSession, source_dir: str, spec: TableSpec, split: str = "train") -> Ingested:
    """The validation of one raw table: clean rows and quarantine, both lazy."""
    return ingest(read_raw(spark, source_dir, spec, split), spec)


def cleaned(spark: SparkSession, source_dir: str, spec: TableSpec, split: str = "train") -> DataFrame:
    """The valid, text-cleaned rows of one raw table, as ingest keeps them."""
    return ingested(spark, source_dir, spec, split).clean


def split_tables(spark: SparkSession, source_dir: str, split: str = "train") -> SplitTables:
    """Cleaned profiles, actions, orders, reviews and (training only) labels."""
    labels = cleaned(spark, source_dir, LABELS) if split == "train" else None
    return SplitTables(
        profiles=cleaned(spark, source_dir, PROFILES, split),
        actions=cleaned(spark, source_dir, ACTIONS, split),
        orders=cleaned(spark, source_dir, ORDERS, split),
        comments=cleaned(spark, source_dir, COMMENTS, split),
        labels=labels,
    )


def training_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The province dictionary, always fitted on the training profiles."""
    return province_codes(cleaned(spark, source_dir, PROFILES, "train"))
