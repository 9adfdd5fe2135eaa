"""Materialize the narrow intermediate tables (links, counts and group sizes) passed between iterative steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattshed.sources.scratch import materialize


def materialize_narrow(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to shared storage as one file per core.

    Shuffle partitions are sized for text data, so writing one file per partition would create thousands of small files.
    """
    return materialize(df.repartition(df.sparkSession.sparkContext.defaultParallelism))
