"""Deterministic, size-bounded sampling for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_BUCKETS = 1 << 53


def lottery(*key_cols: Column | str) -> Column:
    """Hash the key columns to a deterministic value in [0, 1), so a retried task samples the same rows."""
    return (
        F.pmod(F.xxhash64(F.lit("lottery"), *key_cols), F.lit(_HASH_BUCKETS))
        / _HASH_BUCKETS
    )


def bounded_sample(df: DataFrame, limit: int, *key_cols: str) -> DataFrame:
    """Sample at most ``limit`` rows, keeping all rows if the input is within the limit. Intended for narrow rows.

    Rows are prefiltered map-side, so no task receives more than about twice the limit.
    """
    sample_hash = lottery(*key_cols)
    return (
        df.filter(sample_hash < 2 * limit / max(df.count(), 1))
        .orderBy(sample_hash)
        .limit(limit)
    )
