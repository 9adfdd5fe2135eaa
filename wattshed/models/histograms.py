"""Task-side tree training: build histograms from blocks of binned rows and find the best splits.

Statistics are stored as complex numbers, with the row count in the real part and the target sum in the imaginary part,
so one pass aggregates both. This module imports nothing from the package and is pickled by value with the tasks.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum histogram cells (nodes times bins) that a task processes at once while growing a subtree.
MAX_CELLS = 1 << 19

# Approximate rows per batch when building histograms, chosen to fit in the CPU cache.
RUN_ROWS = 1 << 15

# Limits for merging columns into a group: distinct combinations observed, and possible combinations searched.
MAX_COMBINATIONS = 1 << 12
MAX_PAIRINGS = 1 << 22

# Maximum trees and rows per batch when building root histograms.
ROOTS_AT_ONCE = 128
ROOT_ROWS = 512

BLOCKS_PER_PACK = 4

# The Poisson(1) CDF, scaled to thresholds that map a 32-bit hash to a row's bootstrap count.
POISSON_CDF_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(10)]) * 2**32
).astype(np.uint32)


class Node(NamedTuple):
    """A tree node. The root is 1 and node n has children 2n and 2n + 1. ``path`` has (column, cut, side) per split."""

    tree: int
    number: int = 1
    path: tuple[tuple[int, int, int], ...] = ()
    tally: complex = 0j


class FittedTree(NamedTuple):
    """A fitted tree. ``turns`` holds nested (column, cut, left, right) tuples whose leaves index into ``values``."""

    turns: tuple | int
    values: np.ndarray

    @classmethod
    def of(cls, leaves: Sequence[Node], values: np.ndarray) -> FittedTree:
        def build_subtree(leaf_ids: Sequence[int], depth: int) -> tuple | int:
            if len(leaf_ids) == 1:
                return leaf_ids[0]
            sides = (
                [
                    leaf_id
                    for leaf_id in leaf_ids
                    if leaves[leaf_id].path[depth][2] == side
                ]
                for side in (0, 1)
            )
            return *leaves[leaf_ids[0]].path[depth][:2], *(
                build_subtree(side, depth + 1) for side in sides
            )

        return cls(build_subtree(range(len(leaves)), 0), values)


class BinnedBlock(NamedTuple):
    """A columnar block of rows: numeric feature bins, category codes, the target, and a hash of each row's key."""

    bins: np.ndarray
    codes: np.ndarray
    target: np.ndarray
    key: np.ndarray

    @classmethod
    def binned(
        cls, columns: Sequence[np.ndarray], edges: Sequence[np.ndarray], num_codes: int
    ) -> BinnedBlock:
        """Bin ``columns``, ordered as target, key, one numeric feature per edge list, and codes below ``num_codes``."""
        target, key, *values = columns
        dtype = np.min_scalar_type(max(map(len, edges), default=0))
        bins = np.array(
            [np.searchsorted(cuts, column) for cuts, column in zip(edges, values)],
            dtype,
        )
        codes = np.array(values[len(edges) :]).astype(np.min_scalar_type(num_codes - 1))
        return cls(
            bins.reshape(-1, len(key)),
            codes.reshape(-1, len(key)),
            target,
            key.view(np.uint32),
        )

    @classmethod
    def of(cls, blocks: Iterable[Sequence[np.ndarray]]) -> BinnedBlock:
        return cls(*(np.concatenate(arrays, axis=-1) for arrays in zip(*blocks)))

    def coarsened(
        self, edges: Sequence[np.ndarray], kept: Sequence[np.ndarray]
    ) -> BinnedBlock:
        """Rebin the rows using only the ``kept`` subset of ``edges``."""
        bins = np.empty(self.bins.shape, np.uint8)
        for column, (fine, coarse) in enumerate(zip(edges, kept)):
            bins[column] = np.searchsorted(coarse, np.append(fine, np.nan)).take(
                self.bins[column]
            )
        return self._replace(bins=bins)


class PackedBlock:
    """A block in which each group of correlated columns is dictionary-encoded as one combination ID per row.

    Each group holds its columns and a matrix of their bins by combination. Rows are sorted by the first group.
    """

    def __init__(
        self,
        scalars: int,
        groups: list,
        combinations: list,
        target: np.ndarray,
        key: np.ndarray | None,
    ):
        self.scalars = scalars
        self.groups = groups
        self.combinations = combinations
        self.target = target
        self.key = key
        self._columns: dict[int, np.ndarray] = {}

    @classmethod
    def of(cls, block: BinnedBlock, families: Iterable[Sequence[int]]) -> PackedBlock:
        """Pack a block, grouping adjacent columns of a family while they have few distinct combinations in it."""
        values = [*block.bins, *block.codes]
        groups = []
        combinations = []
        for family, column in (
            (family, column) for family in families for column in family
        ):
            width = int(values[column].max(initial=0)) + 1
            if (
                column != family[0]
                and (num_pairs := groups[-1][1].shape[1] * width) <= MAX_PAIRINGS
            ):
                pair_ids = combinations[-1].astype(np.intp) * width + values[column]
                seen = np.zeros(num_pairs, bool)
                seen[pair_ids] = True
                unique = np.flatnonzero(seen)
                if len(groups) == 1 or len(unique) <= MAX_COMBINATIONS:
                    (columns, bins), ranks = groups[-1], np.zeros(
                        num_pairs, np.min_scalar_type(len(unique))
                    )
                    ranks[unique] = np.arange(len(unique))
                    groups[-1] = [*columns, column], _downcast(
                        np.vstack([bins[:, unique // width], unique % width])
                    )
                    combinations[-1] = ranks.take(pair_ids)
                    continue
            groups.append(([column], _downcast(np.arange(width)[None])))
            combinations.append(values[column])
        unsorted = cls(len(block.bins), groups, combinations, block.target, block.key)
        return unsorted.take(np.argsort(combinations[0], kind="stable"))

    def arrays(self) -> tuple:
        return self.scalars, self.groups, self.combinations, self.target, self.key

    def with_target(self, target: np.ndarray) -> PackedBlock:
        """Return the same rows with a new target and without the keys, which are only needed for bootstrapping."""
        other = PackedBlock(self.scalars, self.groups, self.combinations, target, None)
        other._columns = self._columns
        return other

    def take(self, rows: np.ndarray) -> PackedBlock:
        *combinations, target = (
            array.take(rows, mode="clip") for array in (*self.combinations, self.target)
        )
        key = None if self.key is None else self.key.take(rows, mode="clip")
        return PackedBlock(self.scalars, self.groups, combinations, target, key)

    def block(self) -> BinnedBlock:
        values = np.array(
            [
                self.column(column)
                for column in range(sum(len(columns) for columns, _ in self.groups))
            ]
        )
        return BinnedBlock(
            values[: self.scalars].astype(np.uint8),
            values[self.scalars :],
            self.target,
            self.key,
        )

    def column(self, column: int) -> np.ndarray:
        if column not in self._columns:
            group_idx = next(
                i for i, (columns, _) in enumerate(self.groups) if column in columns
            )
            (columns, bins), ids = self.groups[group_idx], self.combinations[group_idx]
            self._columns[column] = (
                bins[columns.index(column)].take(ids, mode="clip")
                if columns[1:]
                else ids
            )
        return self._columns[column]

    def goes_right(
        self, column: int, cut: int, rows: np.ndarray | None = None
    ) -> np.ndarray:
        values = (
            self.column(column)
            if rows is None
            else self.column(column).take(rows, mode="clip")
        )
        return values > cut if column < self.scalars else values == cut

    def reaches(self, node: Node) -> np.ndarray:
        mask = np.ones(len(self.target), bool)
        for column, cut, side in node.path:
            mask &= (
                self.goes_right(column, cut) if side else ~self.goes_right(column, cut)
            )
        return mask

    def residuals(self, trees: Iterable[FittedTree]) -> np.ndarray:
        target = self.target
        for splits, values in trees:
            target = target - values.take(
                self._leaves(splits, np.min_scalar_type(len(values))), mode="clip"
            )
        return target

    def _leaves(self, subtree: tuple | int, kind: np.dtype) -> np.ndarray | int:
        if isinstance(subtree, int):
            return subtree
        left = self._leaves(subtree[2], kind)
        right = self._leaves(subtree[3], kind)
        return left ^ self.goes_right(*subtree[:2]).view(np.uint8).astype(
            kind, copy=False
        ) * (left ^ right)

    def add_to(
        self,
        hists: list[np.ndarray],
        node_offsets: np.ndarray,
        sizes: np.ndarray,
        stats: np.ndarray,
    ) -> None:
        """Accumulate per-row ``stats`` into each column's histogram, starting at each node's offset.

        Rows come grouped by node, with counts in ``sizes``. They are pre-aggregated by combination when cheaper.
        """
        row_offsets = node_offsets.repeat(sizes)
        starts = (sizes.cumsum() - sizes)[sizes > 0]
        node_of_row = np.arange(len(sizes)).repeat(sizes) if len(sizes) > 1 else None
        for group_idx, ((columns, bins), ids) in enumerate(
            zip(self.groups, self.combinations)
        ):
            offsets = row_offsets
            ids = ids.astype(np.intp)
            sums = stats
            cardinality = bins.shape[1]
            if not group_idx:
                is_run_start = np.append(True, ids[1:] != ids[:-1])
                is_run_start[starts] = True
                run_starts = is_run_start.nonzero()[0]
                offsets = offsets[run_starts]
                ids = ids[run_starts]
                sums = np.add.reduceat(stats, run_starts)
            elif len(sizes) * cardinality * len(columns) < len(stats) * (
                len(columns) - 1
            ):
                sums = np.zeros(cardinality * len(sizes), complex)
                if node_of_row is not None:
                    ids *= len(sizes)
                    ids += node_of_row
                np.add.at(sums, ids, stats)
                nonempty = (sums.real > 0).nonzero()[0]
                ids = nonempty // len(sizes)
                offsets = node_offsets[nonempty - ids * len(sizes)]
                sums = sums[nonempty]
            for column, values in zip(columns, bins):
                np.add.at(
                    hists[column],
                    offsets + (values.take(ids, mode="clip") if columns[1:] else ids),
                    sums,
                )


class TreeParams(NamedTuple):
    """Tree training parameters. A ``seed`` bootstraps the rows per tree and samples a third of the features per node.

    ``widths`` is the bin count of each column, and targets are rounded to multiples of ``unit``. ``families`` lists
    every column once, grouped with correlated columns; this affects training speed but never the result.
    """

    scalars: int
    widths: list[int]
    depth: int
    leaf_rows: int
    unit: float
    seed: int | None
    families: list[list[int]]

    def rounded(self, values: np.ndarray) -> np.ndarray:
        return np.rint(values / self.unit) * self.unit

    def packs(self, blocks: Iterable[tuple]) -> Iterator[tuple]:
        """Merge binned blocks into fewer packed blocks with rounded targets, and yield their arrays."""
        blocks = iter(blocks)
        while batch := list(islice(blocks, BLOCKS_PER_PACK)):
            block = BinnedBlock.of(batch)
            yield PackedBlock.of(
                block._replace(target=self.rounded(block.target)), self.families
            ).arrays()

    def histograms(
        self,
        pack: PackedBlock,
        nodes: Sequence[Node],
        ensemble: Sequence[FittedTree] = (),
    ) -> np.ndarray:
        """Build a histogram per node of one tree, after subtracting the predictions of ``ensemble`` from the target."""
        return self._tally(pack, *self._draw(pack, nodes), ensemble)

    def root_histograms(self, pack: PackedBlock, trees: Sequence[int]) -> np.ndarray:
        """Build the root ``histograms`` for the trees of a forest.

        Roots differ only in their bootstrap weights, so one matrix product sums a combination's rows for all of them.
        """
        if len(trees) > ROOTS_AT_ONCE:
            return np.vstack(
                [
                    self.root_histograms(pack, half.tolist())
                    for half in np.array_split(trees, 2)
                ]
            )
        salts = np.concatenate([self._salt(tree) for tree in trees])
        starts = np.arange(0, len(pack.key), ROOT_ROWS)
        weights = np.empty((len(pack.key), len(trees)), np.uint8)
        for start in starts:
            weights[start : start + ROOT_ROWS] = _bootstrap_counts(
                pack.key[start : start + ROOT_ROWS, None] ^ salts
            )
        stats = np.column_stack([np.ones(len(pack.key)), pack.target])
        offsets = np.cumsum([0, *self.widths])
        hists = np.zeros((offsets[-1], len(trees)), complex)
        for (columns, bins), ids in zip(pack.groups, pack.combinations):
            order = np.argsort(ids, kind="stable")
            run_starts = np.union1d(np.flatnonzero(np.diff(ids[order])) + 1, starts)
            run_bins = offsets[columns] + bins.T[ids[order[run_starts]]]
            for rows, bin_idx in zip(np.split(order, run_starts[1:]), run_bins):
                hists[bin_idx] += (
                    (weights.take(rows, 0).astype(float).T @ stats.take(rows, 0))
                    .view(complex)
                    .T
                )
        return hists.T

    def best_splits(
        self, tree: int, node_ids: np.ndarray, histograms: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each node's statistics, and the column, cut, gain and right-child statistics of its best split.

        Gain is the reduction in squared error. A node that no split improves gets column -1.
        """
        total = histograms[:, : self.widths[0]].sum(axis=1)
        offsets = np.cumsum([0, *self.widths])
        # A cut after an empty bin gives the same split as the previous cut, so only non-empty bins are candidates.
        candidates = np.flatnonzero(
            self._offered(tree, node_ids) & (histograms.real > 0)
        )
        node = candidates // offsets[-1]
        bin_idx = candidates - node * offsets[-1]
        bin_stats = histograms.take(candidates)
        parent_stats = total.take(node)
        feature = np.arange(len(self.widths)).repeat(self.widths).take(bin_idx)
        # A numeric feature's bins sum to the node total, so subtracting that at its last bin resets the cumulative sum.
        is_numeric = feature < self.scalars
        is_last = np.diff(node * len(self.widths) + feature, append=-1) != 0
        increments = np.where(is_numeric, bin_stats, 0)
        ends = np.flatnonzero(is_numeric & is_last)
        increments[ends] -= parent_stats[ends]
        right_stats = np.where(
            is_numeric, parent_stats - increments.cumsum(), bin_stats
        )
        left_stats = parent_stats - right_stats
        with np.errstate(divide="ignore", invalid="ignore"):
            mean_diff = (
                left_stats.imag / left_stats.real - right_stats.imag / right_stats.real
            )
            gains = mean_diff**2 * (
                left_stats.real * right_stats.real / parent_stats.real
            )
        gains[np.minimum(left_stats.real, right_stats.real) < self.leaf_rows] = 0

        column = np.full(len(node_ids), -1)
        cut = np.zeros(len(node_ids), int)
        gain = np.zeros(len(node_ids))
        right = np.zeros(len(node_ids), complex)
        np.maximum.at(gain, node, gains)
        tied = np.flatnonzero((gains == gain.take(node)) & (gains > 0))
        idx, first = np.unique(node[tied], return_index=True)
        best = tied[first]
        column[idx], cut[idx], right[idx] = (
            feature[best],
            bin_idx[best] - offsets[feature[best]],
            right_stats[best],
        )
        return total, column, cut, gain, right

    def split(
        self, nodes: Sequence[Node], histograms: Sequence[np.ndarray]
    ) -> Iterator[tuple[tuple, list[Node]]]:
        """Yield (tree, number, column, cut, gain, stats) and any children, smaller first, for each node of one tree."""
        splits = self.best_splits(
            nodes[0].tree,
            np.array([node.number for node in nodes]),
            np.array(histograms),
        )
        for node, total, column, cut, gain, right in zip(
            nodes, *(values.tolist() for values in splits)
        ):
            sides = sorted(
                enumerate([total - right, right] if column >= 0 else []),
                key=lambda side: side[1].real,
            )
            children = [
                Node(
                    node.tree,
                    2 * node.number + n,
                    (*node.path, (column, cut, n)),
                    stats,
                )
                for n, stats in sides
            ]
            yield (node.tree, node.number, column, cut, gain, total), children

    def grow_branch(
        self, pack: PackedBlock, root: Node
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Grow the subtree at ``root``, yielding the fields of ``split`` as arrays. ``pack`` must hold all its rows."""
        node_rows, weights = self._draw(pack, [root])
        stack = [
            (np.array([root.number]), node_rows, self._tally(pack, node_rows, weights))
        ]
        while stack:
            node_ids, node_rows, hists = stack.pop()
            if len(node_ids) > 1 and hists.size > MAX_CELLS:
                halves = slice(len(node_ids) // 2), slice(len(node_ids) // 2, None)
                stack += [
                    (node_ids[half], node_rows[half], hists[half]) for half in halves
                ]
                continue
            total, column, cut, gain, right = self.best_splits(
                root.tree, node_ids, hists
            )
            yield np.full(len(node_ids), root.tree), node_ids, column, cut, gain, total

            splits = np.flatnonzero(column >= 0)
            if not len(splits) or 2 * node_ids[0] >> self.depth:
                children = (2 * node_ids[splits, None] + [0, 1]).ravel()
                zeros = np.zeros(len(children), int)
                stats = np.column_stack([total - right, right])[splits].ravel()
                yield zeros + root.tree, children, zeros - 1, zeros, zeros, stats
                continue
            smaller = []
            larger = []
            small_side = (2 * right.real < total.real)[splits]
            for node, col, cut_bin, side in np.column_stack(
                [splits, column[splits], cut[splits], small_side]
            ).tolist():
                is_right = pack.goes_right(col, cut_bin, node_rows[node])
                stats = [
                    node_rows[node].take(mask.nonzero()[0], mode="clip")
                    for mask in (~is_right, is_right)
                ]
                smaller.append(stats[side])
                larger.append(stats[1 - side])
            smaller_hists = self._tally(pack, smaller, weights)
            children = 2 * node_ids[splits] + small_side
            hists = np.vstack([smaller_hists, hists[splits]])
            hists[len(splits) :] -= smaller_hists
            stack.append((np.append(children, children ^ 1), smaller + larger, hists))

    def _draw(
        self, pack: PackedBlock, nodes: Sequence[Node]
    ) -> tuple[list[np.ndarray], np.ndarray | None]:
        """Return the sampled row indices for each node of a tree, and the bootstrap weights if there are any."""
        node_rows = [np.flatnonzero(pack.reaches(node)) for node in nodes]
        if self.seed is None:
            return node_rows, None
        salt = self._salt(nodes[0].tree)
        weights = np.zeros(len(pack.target), np.uint8)

        def sample_batch(batch: np.ndarray) -> np.ndarray:
            weights[batch] = counts = _bootstrap_counts(
                pack.key.take(batch, mode="clip") ^ salt
            )
            return batch.compress(counts > 0)

        batches_by_node = (
            np.array_split(rows, len(rows) // RUN_ROWS + 1) for rows in node_rows
        )
        return [
            np.concatenate([sample_batch(batch) for batch in batches])
            for batches in batches_by_node
        ], weights

    def _tally(
        self,
        pack: PackedBlock,
        node_rows: Sequence[np.ndarray],
        weights: np.ndarray | None,
        ensemble: Sequence[FittedTree] = (),
    ) -> np.ndarray:
        """Build a histogram for each node from its row indices."""
        hists = np.zeros((len(node_rows), sum(self.widths)), complex)
        keyless = pack.with_target(pack.target)
        column_hists = [
            hists.ravel()[start:] for start in np.cumsum([0, *self.widths[:-1]])
        ]
        for nodes, sizes, row_indices in _iter_node_batches(node_rows):
            batch = keyless.take(row_indices)
            stats = np.empty(len(row_indices), complex)
            stats.real = (
                1 if weights is None else weights.take(row_indices, mode="clip")
            )
            np.multiply(stats.real, batch.residuals(ensemble), out=stats.imag)
            batch.add_to(column_hists, nodes * hists.shape[1], sizes, stats)
        return hists

    def _offered(self, tree: int, node_ids: np.ndarray) -> np.ndarray:
        """Return a node-by-bin mask of the numeric features and category indicators that each node may split on."""
        bins = self.widths[: self.scalars] + [1] * sum(self.widths[self.scalars :])
        selected = np.ones((len(node_ids), len(bins)), bool)
        if self.seed is not None:
            node_seeds = _mix32(node_ids.astype(np.uint32) ^ self._salt(tree))
            kth = math.ceil(len(bins) / 3) - 1
            hashes = _mix32(node_seeds[:, None] + np.arange(len(bins), dtype=np.uint32))
            selected = hashes <= np.partition(hashes, kth, axis=1)[:, [kth]]
        return (selected & (self.depth > 0)).take(
            np.arange(len(bins)).repeat(bins), axis=1
        )

    def _salt(self, tree: int) -> np.ndarray:
        return np.random.SeedSequence([self.seed % 2**64, tree]).generate_state(1)


def _iter_node_batches(
    node_rows: Sequence[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (nodes, row counts, row indices), combining small nodes and chunking large ones."""
    sizes = np.array([len(rows) for rows in node_rows])
    order = np.argsort(sizes)
    small, large = np.split(order, [np.count_nonzero(sizes < RUN_ROWS)])
    for nodes in np.split(
        small, np.flatnonzero(np.diff(sizes[small].cumsum() // RUN_ROWS)) + 1
    ):
        if sizes[nodes].any():
            yield nodes, sizes[nodes], np.concatenate(
                [node_rows[node] for node in nodes.tolist()]
            )
    for node in large.tolist():
        for chunk in np.array_split(node_rows[node], sizes[node] // RUN_ROWS):
            yield np.array([node]), np.array([len(chunk)]), chunk


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)), order="C")


def _bootstrap_counts(salted_keys: np.ndarray) -> np.ndarray:
    """Return the Poisson bootstrap count for each salted row key."""
    hashes = _mix32(salted_keys)
    counts = np.zeros(salted_keys.shape, np.uint8)
    for threshold in POISSON_CDF_THRESHOLDS:
        counts += (hashes >= threshold).view(np.uint8)
    return counts


def _mix32(values: np.ndarray) -> np.ndarray:
    """Apply the MurmurHash3 finaliser, which maps distinct 32-bit integers to distinct pseudorandom ones."""
    values = (values ^ (values >> 16)) * np.uint32(0x85EBCA6B)
    values = (values ^ (values >> 13)) * np.uint32(0xC2B2AE35)
    return values ^ (values >> 16)
