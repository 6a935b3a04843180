"""Session helpers: a tuned local session for tests and the shared folder
jobs use for checkpoints and written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "scorewell", extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    ``shuffle_partitions`` is the starting point for shuffles; adaptive
    execution coalesces small partitions and splits skewed join partitions
    at run time, so the same value serves small and large inputs.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "12g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs checkpoint iterative state and write their result tables below it,
    so a lost executor never takes lineage or outputs with it.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        # Unset: fall back to a folder below the warehouse, which a cluster
        # keeps on shared storage, and name it as the checkpoint folder.
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = use_checkpoint_dir_if_unset(spark, f"{warehouse.rstrip('/')}/_scorewell_shared")
    else:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def use_checkpoint_dir_if_unset(spark: SparkSession, path: str) -> str:
    """Set ``spark.checkpoint.dir`` only where the session has none (tests)."""
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        spark.conf.set(CHECKPOINT_CONF, path)
        spark.sparkContext.setCheckpointDir(path)
        return path
    return current


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/scorewell/{job}/{uuid.uuid4().hex}"
