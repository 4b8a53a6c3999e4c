"""Session helpers: a configured SparkSession, checkpoint folder and job workspace."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WORKSPACE_CONF = "spark.stockroom.workspace"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "stockroom") -> SparkSession:
    """A session tuned for the library: UTC, AQE with skew handling, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Plans here are built from many column expressions; capturing the Python
        # call site for each one costs extra JVM round trips per function call.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, taking it from ``spark.checkpoint.dir``.

    A cluster names a shared folder in that setting. Only a local session that
    leaves it unset gets a private folder made here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running on a cluster")
    folder = tempfile.mkdtemp(prefix="stockroom-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def stored(df: DataFrame) -> DataFrame:
    """``df`` worked out once and kept in the checkpoint folder, for plans that read it several times."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for the tables one job writes.

    Taken under ``spark.stockroom.workspace`` when set, else beside the
    checkpoint folder; each call gets its own sub-folder so runs never collide.
    """
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        root = ensure_checkpoint_dir(spark).rstrip("/") + "-work"
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
