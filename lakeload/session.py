"""Session settings the jobs rely on, and where they put what they write.

Lake tables go under the lake root: the ``spark.lakeload.lakeRoot`` setting when set,
otherwise the session's warehouse folder. Stream checkpoints and lineage cuts go under
``spark.checkpoint.dir``, which on a cluster names a shared folder. Both are read from
the session; nothing here falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "spark.lakeload.lakeRoot"


def lake_root(spark: SparkSession) -> str:
    """Folder under which the jobs create their lake tables."""
    root = spark.conf.get(LAKE_ROOT_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for stream checkpoints and written lineage cuts."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def unique_suffix() -> str:
    return uuid.uuid4().hex[:12]


def new_lake_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the lake root for one run of a job."""
    return f"{lake_root(spark)}/{label}-{unique_suffix()}"


def new_checkpoint_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one stream or lineage cut."""
    return f"{checkpoint_root(spark)}/{label}-{unique_suffix()}"


def build_session(app_name: str = "lakeload", master: str | None = None) -> SparkSession:
    """Session with the settings the jobs are tuned for.

    Adaptive execution coalesces small shuffle partitions, splits skewed join and
    rebalance partitions at run time, and the session time zone is pinned so that
    calendar dates of timestamps do not depend on the machine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "static")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
