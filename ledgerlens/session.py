"""Session helpers: a local session for tests and shared storage for jobs.

Jobs that write tables, models or run logs put them under the shared folder the
cluster names in ``spark.checkpoint.dir`` (or ``spark.ledgerlens.warehouse``
when set), where later applications find them again.  Only a local-mode session
without either setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.ledgerlens.warehouse"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "ledgerlens") -> SparkSession:
    """A local session configured the way the library expects (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only for local mode."""
    existing = spark.sparkContext.getCheckpointDir() or _conf(spark, CHECKPOINT_CONF)
    if existing:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(existing)
        return spark.sparkContext.getCheckpointDir() or existing
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder for "
            "checkpoints and written tables"
        )
    folder = tempfile.mkdtemp(prefix="ledgerlens-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def warehouse_root(spark: SparkSession) -> str:
    """Shared root for tables written by jobs, the same for every application
    with the same settings.  (Spark's own checkpoint folder is a new one for
    each application, so the setting counts, not that folder.)"""
    configured = _conf(spark, WAREHOUSE_CONF)
    if configured:
        return configured.rstrip("/")
    root = (_conf(spark, CHECKPOINT_CONF) or ensure_checkpoint_dir(spark)).rstrip("/")
    return f"{root}/ledgerlens-warehouse"


def local_fs_path(path: str) -> str | None:
    """The operating-system path of a local-file URI, or None for other
    file systems."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if path.startswith("/"):
        return path
    return None


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the warehouse for one run of a job."""
    path = f"{warehouse_root(spark)}/{label}/run-{uuid.uuid4().hex[:12]}"
    local = local_fs_path(path)
    if local is not None:
        os.makedirs(local, exist_ok=True)
    return path
