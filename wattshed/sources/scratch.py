"""Intermediate results, stored in the cluster's shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from wattshed.sources.parquet_tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        configured_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if configured_dir:
            return configured_dir.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattshed-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this Spark application's scratch directory."""
    return f"{get_checkpoint_dir(spark)}/wattshed-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, by_building: bool = False, default_buckets: int = 0
) -> DataFrame:
    """Materialize ``df`` once for reuse by multiple consumers.

    The data is written as Parquet rather than cached: executor loss causes no recomputation, each consumer
    benefits from column pruning, and Spark has accurate size statistics when planning broadcast joins.
    """
    return write_table(
        df,
        new_scratch_path(df.sparkSession, "rows"),
        by_building,
        default_buckets=default_buckets,
    )
