"""Exact top-k inner-product search using score-at-a-time traversal of impact-ordered postings.

Candidates are hash-partitioned into index shards and queries into blocks; each task searches one shard for one block.
Both sides can therefore be arbitrarily large, nothing is broadcast, and a task emits at most k rows per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattshed.sources.scratch import materialize

IMPACT_LEVELS = 127
# Each round shrinks the maximum contribution of an unread segment to at most this fraction of its previous value.
ROUND_SHRINK = 0.25
# Stop reading postings once pruning leaves at most this fraction of a shard to rescore.
RESCORE_FRACTION = 0.125
# Below this squared norm, every inner product fits in a 64-bit integer.
MAX_SQUARED_NORM = 9e18
# Searches are small in bytes but compute-heavy, so each gets its own task, up to this limit.
MAX_TASKS = 1 << 15


class ImpactIndex:
    """Inverted index of a shard, with each dimension's postings segmented by descending quantised magnitude."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.step = max(1, math.ceil(np.abs(vectors).max() / IMPACT_LEVELS))
        impacts = np.rint(vectors.T / self.step).astype(np.int8, order="C")
        self.postings = np.argsort(-np.abs(impacts), axis=1, kind="stable")
        self.impacts = np.take_along_axis(impacts, self.postings, axis=1).astype(
            np.float64
        )
        levels = np.arange(IMPACT_LEVELS + 1)
        self.postings_above = np.stack(
            [np.searchsorted(-np.abs(row), -levels) for row in self.impacts]
        )

    def search(
        self, query: np.ndarray, k: int, exclude_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top k rows other than ``exclude_id``."""
        candidates, _ = self.possible_members(query, k, exclude_id)
        scores = self.vectors[candidates] @ query
        top_indices = np.lexsort((self.ids[candidates], -scores))[:k]
        return self.ids[candidates[top_indices]], scores[top_indices]

    def possible_members(
        self, query: np.ndarray, k: int, exclude_id: int
    ) -> tuple[np.ndarray, int]:
        """Return the indices of the rows that survive top-k pruning, and the number of postings read.

        A row is pruned when its score upper bound (accumulator plus unread segments and rounding error) is below the
        exact scores of k other rows. Ties are kept.
        """
        eligible = self.ids != exclude_id
        if eligible.sum() <= k or not query.any():
            return np.flatnonzero(eligible), 0
        dimensions = np.flatnonzero(query)
        weights = query[dimensions].astype(np.float64)
        magnitudes = np.abs(weights)
        accumulators = np.where(eligible, 0.0, -np.inf)
        unread_levels = np.abs(self.impacts[dimensions, 0])
        cursors = np.zeros(len(dimensions), dtype=np.int64)
        while True:
            cutoff = ROUND_SHRINK * (magnitudes * unread_levels).max()
            unread_levels = np.minimum(unread_levels, cutoff // magnitudes)
            ends = self.postings_above[dimensions, unread_levels.astype(np.int64)]
            segments = list(
                zip(dimensions.tolist(), map(slice, cursors.tolist(), ends.tolist()))
            )
            contributions = np.concatenate(
                [self.impacts[segment] for segment in segments]
            )
            contributions *= np.repeat(weights, ends - cursors)
            rows = np.concatenate([self.postings[segment] for segment in segments])
            accumulators += np.bincount(rows, contributions, len(self.ids))
            cursors = ends

            top_rows = np.argpartition(accumulators, -k)[-k:]
            threshold = (self.vectors[top_rows] @ query).min() / self.step
            unread_bound = magnitudes @ unread_levels
            rounding_bound = 0.501 * magnitudes.sum()
            candidates = np.flatnonzero(
                accumulators >= threshold - unread_bound - rounding_bound
            )
            if not unread_bound or len(candidates) <= max(
                k, RESCORE_FRACTION * len(self.ids)
            ):
                return candidates, int(cursors.sum())


def quantize_vectors(embedding: Column, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``.

    Return null if the vector is null, has a null or non-finite component, or has a norm so large that its inner
    products could overflow 64 bits.
    """
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return F.when(
        squared_norm < MAX_SQUARED_NORM, F.transform(scaled, lambda x: F.floor(x))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = 8192,
    block_rows: int = 1024,
) -> DataFrame:
    """Return each query's top k candidates, excluding self-matches, as query_id, rank (1-based), vec_id and score.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the smaller
    ``vec_id``, and all candidates are returned if there are fewer than k. Rows with a null id or vector are dropped.
    Duplicate ids keep the greatest vector. Shorter vectors are zero-padded. The result is empty if either input is.
    """
    (queries, num_blocks), (candidates, num_shards) = _prepare_vectors(
        queries, block_rows
    ), _prepare_vectors(candidates, shard_rows)

    def replicate_and_group(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        bucketed = df.withColumn(
            bucket_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")
        )
        replicated = bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return replicated.repartition(
            min(2 * num_blocks * num_shards, MAX_TASKS), "shard", "block"
        ).groupBy("shard", "block")

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), dtype=np.int64)]
        if len(block) and len(shard):
            num_dims = max(
                1,
                *(
                    pc.max(pc.list_value_length(table["vector"])).as_py()
                    for table in (block, shard)
                ),
            )
            index = ImpactIndex(
                shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], num_dims)
            )
            for query_id, query in zip(
                block["vec_id"].to_numpy(), _to_matrix(block["vector"], num_dims)
            ):
                ids, scores = index.search(query, k, query_id)
                results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
        return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        replicate_and_group(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(
            replicate_and_group(candidates, "shard", num_shards, "block", num_blocks)
        )
        .applyInArrow(search_shard, "query_id long, vec_id long, score long")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def _prepare_vectors(vectors: DataFrame, rows_per_bucket: int) -> tuple[DataFrame, int]:
    """Drop nulls, deduplicate by id and materialize. Return the result and the number of buckets it needs."""
    non_null = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()
    deduplicated = materialize(
        non_null.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )
    return deduplicated, max(1, math.ceil(deduplicated.count() / rows_per_bucket))


def _to_matrix(vectors: pa.ChunkedArray, num_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), num_dims), dtype=np.int64)
    has_value = np.arange(num_dims) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).fill_null(0).to_numpy()
    return matrix
