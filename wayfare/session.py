"""Spark session settings and the shared folder for written tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on.  Adaptive execution re-plans joins from measured
# sizes (runtime broadcast, partition coalescing, skew splitting); UTC keeps
# date arithmetic independent of the host.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, app_name: str = "wayfare", conf: dict[str, str] | None = None
) -> SparkSession:
    """A session with the recommended settings plus ``conf``; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def default_shared_dir(master: str, warehouse: str) -> str:
    """The folder to use when the session names none: only for a master that runs in this process.

    On a cluster the default table location is a folder on the driver's own
    disk, which executors cannot see.
    """
    single = master == "local" or master.startswith("local[")
    if not single and warehouse.startswith(("file:", "/")):
        raise ValueError(
            f"set spark.checkpoint.dir to a folder that all executors share: {warehouse} is on the driver's disk"
        )
    return warehouse.rstrip("/") + "/_checkpoints"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints.

    This is the folder named by ``spark.checkpoint.dir``, so that every
    executor and a restarted driver see the same files.  When the session
    names none, a folder under Spark's own table location
    (``spark.sql.warehouse.dir``) is registered as the checkpoint folder and
    used instead; on a cluster that location must be on shared storage.
    """
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        if current.isDefined():
            # setCheckpointDir(d) checkpoints into d/<random id>; tables belong
            # in d itself so that a restarted application finds them again.
            jvm = spark.sparkContext._jvm
            value = jvm.org.apache.hadoop.fs.Path(current.get()).getParent().toString()
    if not value:
        value = default_shared_dir(spark.sparkContext.master, spark.conf.get("spark.sql.warehouse.dir"))
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")
