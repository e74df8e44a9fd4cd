"""Spark session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int | None = None,
    app_name: str = "workpulse",
    driver_memory: str = "16g",
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A session with the settings every job here assumes.

    Wall-clock times carry no zone, so the session zone is pinned to UTC; AQE
    re-plans joins and coalesces partitions at run time and splits skewed join
    partitions (one employee can hold a large share of all rows). The number of
    shuffle partitions is the cluster's unless given.
    """
    builder = SparkSession.builder
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    return (
        builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Iterative jobs cut lineage there and jobs without an explicit output
    folder write there. It must be storage every executor can reach.
    """
    root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at storage shared by all executors")
        # On a single machine the folder of the session's tables serves as well.
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/workpulse-checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
