"""Jobs that exercise the table store's write modes on real inputs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from wayfare.plans import feature_jobs
from wayfare.plans.load import cleaned
from wayfare.plans.warehouse import REPLACE_MODES, warehouse_for
from wayfare.sources.schemas import ACTIONS, PROFILES

log = logging.getLogger(__name__)


def sink_if_absent(spark: SparkSession, source_dir: str, target: str = "profiles_snapshot") -> DataFrame:
    """Create ``train/<target>`` from the cleaned profiles unless it already exists.

    Returns the target's contents afterwards; logs whether it was created or skipped.
    """
    wh = warehouse_for(spark, source_dir)
    table, created = wh.create_if_absent(cleaned(spark, source_dir, PROFILES), "train", target)
    log.info("table train/%s %s", target, "created" if created else "skipped: it already exists")
    return table


def append_actions(spark: SparkSession, source_dir: str, target: str = "action_log") -> DataFrame:
    """Append the cleaned scoring-split actions to a stored action table.

    The stored table starts as the cleaned training actions (written if
    absent).  The batch is added only if none of its (userid, actionTime)
    keys occurs twice in the batch or already in the table; otherwise the
    table is unchanged and all clashing keys are stored as ``<target>_clashes``.
    """
    wh = warehouse_for(spark, source_dir)
    wh.create_if_absent(cleaned(spark, source_dir, ACTIONS, "train"), "train", target)
    batch = cleaned(spark, source_dir, ACTIONS, "test")
    table, clashes = wh.append_unique(batch, "train", target, ACTIONS.key)
    count = clashes.count()
    if count:
        log.warning("append to train/%s refused: %d clashing keys are in train/%s_clashes", target, count, target)
    return table


def replace_table_staged(
    spark: SparkSession, source_dir: str, target: str = "label_summary", mode: str = "replace"
) -> DataFrame:
    """Replace ``train/<target>`` with ``response, userid, ordnum`` of the features.

    The mode is checked before anything is computed or written; the new
    contents are staged and swapped in, so a failure keeps the old table.
    """
    if mode not in REPLACE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {REPLACE_MODES}")
    rows = feature_jobs.user_features_frame(spark, source_dir, "train").select("response", "userid", "ordnum")
    table, _ = warehouse_for(spark, source_dir).write(rows, "train", target, mode)
    return table


# Column layout of the profile table in a relational database.
PROFILE_COLUMN_TYPES = "userid BIGINT NOT NULL, gender VARCHAR(64), province VARCHAR(256), age VARCHAR(64)"


def jdbc_roundtrip(
    spark: SparkSession,
    source_dir: str,
    url: str,
    target: str = "user_profiles",
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
) -> DataFrame:
    """Load the cleaned profiles into a database table and read it back.

    The load inserts ``batch_size`` rows per statement from every partition
    into a staging table and commits the swap into ``target`` once; the read
    splits on userid into one range query per default parallel task.  Needs
    a database reachable at ``url`` from every executor.
    """
    from wayfare.sources import jdbc

    profiles = cleaned(spark, source_dir, PROFILES)
    jdbc.load_table(profiles, url, target, "userid", PROFILE_COLUMN_TYPES, properties, batch_size)
    return jdbc.read_table(spark, url, target, "userid", spark.sparkContext.defaultParallelism, properties)
