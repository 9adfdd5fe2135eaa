"""Uniformly shuffle rows into exact-size shards with a single exchange (Sanders, 1998; Gustedt, 2008).

Sources are the storage partitions: whole files, or blocks of about a million rows within larger files. Targets are
about sqrt(n) slot ranges, each within one shard. The communication matrix of source-to-target row counts is sampled
from the hypergeometric distribution induced by a uniform permutation. Each source permutes its rows and splits them
according to its matrix row; after the exchange, each target permutes the rows it received. There is no global sort,
and no task processes a whole shard.

Only source sizes are collected to the driver, and each task computes the matrix rows it needs. All randomness derives
from the seed and each row's index in its file, so the result is unaffected by Spark's file splits or executor loss,
and data skew cannot overload a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshed.sources.scratch import materialize

SOURCE_ROWS = 1 << 20


def shard_table(
    spark: SparkSession, path: str, shards: int, seed: int = 0
) -> DataFrame:
    """Assign each row of a Parquet table a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    Existing columns with these names are replaced. Shard sizes differ by at most one row, with the larger shards
    first. Assignment ignores row values, so null, empty, very long and duplicate rows are treated like any other.
    Empty input yields no rows.
    """
    return _shard_scan(spark.read.parquet(path), shards, seed)


def shard_rows(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory, then shard it as ``shard_table`` does."""
    return _shard_scan(materialize(rows), shards, seed)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``shard_rows`` to a new directory, partitioned by shard with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_multivariate_hypergeometric(
    rng: np.random.Generator, group_sizes: np.ndarray, n_draws: int
) -> np.ndarray:
    """Draw an exact multivariate hypergeometric sample, without NumPy's limit of a billion items.

    Items are added to or removed from the sample independently and with equal probability until it has ``n_draws``
    items. No step favours any item, so every subset of that size is equally likely.
    """
    sample_counts = np.zeros_like(group_sizes)
    while delta := n_draws - int(sample_counts.sum()):
        eligible = group_sizes - sample_counts if delta > 0 else sample_counts
        sample_counts += np.sign(delta) * rng.binomial(
            eligible, abs(delta) / eligible.sum()
        )
    return sample_counts


def sample_transfer_counts(
    source: int, source_sizes: np.ndarray, target_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Sample the number of rows one source sends to each target.

    The sources are repeatedly bisected, and each target's capacity is split between the halves. Each split has its
    own deterministic seed, so all tasks agree on the matrix without materializing it.
    """
    low = 0
    high = len(source_sizes)
    counts = target_sizes
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        lower_counts = sample_multivariate_hypergeometric(
            rng, counts, int(source_sizes[low:middle].sum())
        )
        low, high, counts = (
            (low, middle, lower_counts)
            if source < middle
            else (middle, high, counts - lower_counts)
        )
    return counts


def _even_split(total: int, n_parts: int) -> np.ndarray:
    return total // n_parts + (np.arange(n_parts) < total % n_parts)


def _shard_scan(scan_df: DataFrame, shards: int, seed: int) -> DataFrame:
    if shards < 1:
        raise ValueError("there must be at least one shard")
    file_metadata = scan_df.metadataColumn("_metadata")
    indexed_df = scan_df.select(
        F.struct("*").alias("row"),
        file_metadata["file_path"].alias("file"),
        F.floor(file_metadata["row_index"] / SOURCE_ROWS).alias("run"),
        (file_metadata["row_index"] % SOURCE_ROWS).alias("place"),
    ).withColumn("source", F.xxhash64("file", "run"))
    sources = indexed_df.groupBy("file", "run", "source").count().toArrow()
    target = _assign_targets(
        sources.sort_by([("file", "ascending"), ("run", "ascending")]), shards, seed
    )

    permutation_key = F.xxhash64(F.lit(seed), "row_number")
    target_window = Window.partitionBy("shard", "first_slot").orderBy(
        permutation_key, "row_number"
    )
    assigned_df = indexed_df.select("row", target.alias("target")).select(
        "row", "target.*"
    )
    sharded_df = assigned_df.withColumn(
        "slot", F.col("first_slot") + F.row_number().over(target_window) - 1
    )
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return sharded_df.select(row.alias("row")).select("row.*")


def _assign_targets(sources: pa.Table, shards: int, seed: int) -> Column:
    """Compute each row's target and global row number from its ``source`` and its offset in that source (``place``)."""
    source_keys = sources["source"].to_numpy()
    source_sizes = sources["count"].to_numpy()
    source_starts = source_sizes.cumsum() - source_sizes
    total = int(source_sizes.sum())
    targets_per_shard = math.isqrt(total) // shards + 1
    sizes = np.stack(
        [
            _even_split(shard_size, targets_per_shard)
            for shard_size in _even_split(total, shards)
        ]
    )
    first_slots = (sizes.cumsum(axis=1) - sizes).ravel()

    @F.arrow_udf("shard int, first_slot long, row_number long")
    def assign_rows(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        @lru_cache(maxsize=2)
        def get_permuted_targets(source: int) -> np.ndarray:
            counts = sample_transfer_counts(source, source_sizes, sizes.ravel(), seed)
            return np.random.default_rng([seed, source, source, 1]).permutation(
                np.arange(sizes.size).repeat(counts)
            )

        source_lookup = pd.Index(source_keys)
        for keys, offsets in batches:
            source_indices = source_lookup.get_indexer(keys.to_numpy())
            offsets = offsets.to_numpy()
            targets = np.empty(len(offsets), dtype=np.int32)
            for source in pd.unique(source_indices):
                targets[source_indices == source] = get_permuted_targets(source)[
                    offsets[source_indices == source]
                ]
            fields = [
                targets // targets_per_shard,
                first_slots[targets],
                source_starts[source_indices] + offsets,
            ]
            yield pa.StructArray.from_arrays(
                fields, ["shard", "first_slot", "row_number"]
            )

    return assign_rows("source", "place")
