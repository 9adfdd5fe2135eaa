"""Find connected nodes within groups of any size, without collecting a group or materializing all of its pairs.

A large group is hash-partitioned into blocks, and its most central member, the anchor, is replicated to each. Members
connected to the anchor within their block need no further comparison with each other, so large sets of near-duplicates
take linear time. Only the remaining members are compared with the whole group, block by block. No pair that could
change the result is skipped, and each task outputs fewer links than it has input members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.llm.batches import release_memory
from wattshed.llm.intermediates import materialize_narrow

# Takes a batch of members and returns a function that, given two arrays of row indices, reports which pairs are linked.
LinkPredicate = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]


def spanning_links(members: DataFrame, test: LinkPredicate) -> DataFrame:
    """Return links (node, root) that span exactly the connected components defined by ``test`` within each group.

    ``members`` must have ``group``, ``node``, ``centrality``, ``weight`` (a fraction of one block's capacity) and the
    columns that ``test`` reads. It is scanned several times. Centrality and weight affect only performance.
    """
    large_groups_df = materialize_narrow(
        members.groupBy("group")
        .agg(
            F.ceil(F.sum("weight")).alias("blocks"),
            F.max_by("node", F.col("centrality")).alias("anchor"),
        )
        .filter("blocks > 1")
    )
    sized_members_df = members.join(large_groups_df, "group", "left").fillna(
        1, ["blocks"]
    )
    tile_ids = F.when(
        F.col("node") == F.col("anchor"), _all_block_ids("blocks")
    ).otherwise(F.array(_assign_block_id("blocks")))
    block_tiles_df = sized_members_df.select(
        *members.columns,
        F.explode(tile_ids).alias("tile"),
        F.col("node").alias("root"),
        F.lit(True).alias("asks"),
        F.lit(True).alias("answers"),
    )
    block_links_df = materialize_narrow(_link_tiles(block_tiles_df, test))
    links_df = block_links_df.select("node", "root")
    if large_groups_df.isEmpty():
        return links_df
    return links_df.union(
        _link_tiles(
            _build_cross_block_tiles(members, large_groups_df, block_links_df), test
        ).select("node", "root")
    )


def _all_block_ids(block_count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(block_count_col) - 1)


def _assign_block_id(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(block_count_col))


def _build_cross_block_tiles(
    members: DataFrame, large_groups_df: DataFrame, block_links_df: DataFrame
) -> DataFrame:
    """Build tiles pairing each block of members not connected to their anchor with each block of the whole group."""
    block_links_df = block_links_df.join(
        large_groups_df.select("group", "anchor"), "group"
    )
    anchor_roots_df = block_links_df.filter("node = anchor").select(
        "group", "tile", F.col("root").alias("anchor_root")
    )
    root = F.coalesce("root", "node")
    is_anchored = (F.col("node") == F.col("anchor")) | (
        root == F.coalesce("anchor_root", "anchor")
    )
    member_roots_df = materialize_narrow(
        members.join(large_groups_df, "group")
        .withColumn("tile", _assign_block_id("blocks"))
        .join(block_links_df.drop("anchor"), ["group", "tile", "node"], "left")
        .join(anchor_roots_df, ["group", "tile"], "left")
        .withColumn("root", F.when(is_anchored, F.col("anchor")).otherwise(root))
    )
    is_unanchored = F.col("root") != F.col("anchor")
    block_counts_df = (
        member_roots_df.filter(is_unanchored)
        .groupBy("group")
        .agg(F.ceil(F.sum("weight")).alias("loose_blocks"))
    )
    member_roots_df = member_roots_df.join(materialize_narrow(block_counts_df), "group")

    def build_tile_side(df: DataFrame, is_query: bool) -> DataFrame:
        tile_id = F.col("loose_block") * F.col("blocks") + F.col("block")
        role_flags = F.lit(is_query).alias("asks"), F.lit(not is_query).alias("answers")
        return df.select(*members.columns, tile_id.alias("tile"), "root", *role_flags)

    queries_df = member_roots_df.filter(is_unanchored).withColumn(
        "loose_block", _assign_block_id("loose_blocks")
    )
    candidates_df = member_roots_df.withColumn("block", _assign_block_id("blocks"))
    return build_tile_side(
        queries_df.withColumn("block", F.explode(_all_block_ids("blocks"))), True
    ).union(
        build_tile_side(
            candidates_df.withColumn(
                "loose_block", F.explode(_all_block_ids("loose_blocks"))
            ),
            False,
        )
    )


def _link_tiles(tiles_df: DataFrame, test: LinkPredicate) -> DataFrame:
    """Return (group, tile, node, root), mapping each merged root (``node``) to the smallest connected root in its tile."""

    def link_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            merged_rows, new_roots = _merge_roots(batch, test(batch))
            columns = [
                batch[name].take(merged_rows) for name in ("group", "tile", "root")
            ]
            yield pa.record_batch(
                [*columns, new_roots], names=["group", "tile", "node", "root"]
            )
        release_memory()

    sorted_df = tiles_df.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", "answers", F.desc("centrality")
    )
    return sorted_df.mapInArrow(
        link_partition, "group long, tile long, node long, root long"
    )


def _tile_numbers(batch: pa.RecordBatch) -> np.ndarray:
    groups = batch["group"].to_numpy()
    tiles = batch["tile"].to_numpy()
    return np.concatenate(
        [[0], np.cumsum((groups[1:] != groups[:-1]) | (tiles[1:] != tiles[:-1]))]
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        tile_numbers = _tile_numbers(combined)
        last_tile_start = np.searchsorted(tile_numbers, tile_numbers[-1])
        if last_tile_start:
            yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _merge_roots(
    batch: pa.RecordBatch, is_linked: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find within all tiles at once, comparing rows at offsets 1, 2, ... unless already connected."""
    tile_numbers = _tile_numbers(batch)
    roots = batch["root"].to_numpy()
    tile_ends = np.searchsorted(tile_numbers, tile_numbers, side="right")
    sets, first_rows, set_ids = np.unique(
        np.column_stack([tile_numbers, roots]),
        axis=0,
        return_index=True,
        return_inverse=True,
    )
    parents = np.arange(len(sets))
    is_candidate = batch["answers"].to_numpy(zero_copy_only=False)
    query_rows = np.flatnonzero(batch["asks"].to_numpy(zero_copy_only=False))
    for offset in count(1):
        query_rows = query_rows[query_rows + offset < tile_ends[query_rows]]
        if not len(query_rows):
            break
        paired_rows = query_rows + offset
        left = query_rows[
            is_candidate[paired_rows]
            & (parents[set_ids[query_rows]] != parents[set_ids[paired_rows]])
        ]
        if len(left):
            left = left[is_linked(left, left + offset)]
            parents = _union_sets(parents, set_ids[left], set_ids[left + offset])
    merged_sets = np.flatnonzero(parents != np.arange(len(sets)))
    return first_rows[merged_sets], sets[parents[merged_sets], 1]


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the paired sets. On entry and exit, every set points directly to the smallest set in its component."""
    while (parents[left] != parents[right]).any():
        np.minimum.at(
            parents,
            np.maximum(parents[left], parents[right]),
            np.minimum(parents[left], parents[right]),
        )
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
    return parents
