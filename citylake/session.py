"""Session helpers: a tuned local session for development and the shared state folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

STATE_SUBDIR = "citylake-state"


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "citylake", checkpoint_dir: str | None = None,
) -> SparkSession:
    """A session with the settings every job here assumes: UTC clock, AQE, no web UI.

    ``checkpoint_dir`` is used only when the cluster names none.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def state_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, snapshots and stream state.

    Uses ``spark.checkpoint.dir`` as the cluster names it. When a session has
    none (a laptop run), the warehouse folder is the shared fallback, never a
    machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_state_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the state root for one run of one job."""
    return f"{state_root(spark)}/{STATE_SUBDIR}/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared state root when it is unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{state_root(spark)}/{STATE_SUBDIR}/rdd-checkpoints")
