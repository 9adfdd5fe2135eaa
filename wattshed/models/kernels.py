"""NumPy kernels that run inside Spark tasks, one batch of rows at a time.

This module imports nothing from the package and is pickled by value, so executors do not need the package installed.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import iand
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows times trees scored at once; small enough for the working set to fit in the CPU cache.
BLOCK_SIZE = 1 << 15

# Rows that traverse one tree together, keeping its nodes in cache. Smaller batches traverse several trees at once.
WALK_ROWS = 1 << 14

# Maximum size in bytes of the rank matrix computed per batch.
RANK_BYTES = 1 << 22


class LinearScorer(NamedTuple):
    """A linear model with slopes for the leading numeric columns and effects by category code for the rest."""

    intercept: float
    slopes: np.ndarray
    effects: list[np.ndarray]

    def __call__(self, points: np.ndarray) -> np.ndarray:
        numeric, codes = np.hsplit(points, [len(self.slopes)])
        category_effects = sum(
            by_code[column.astype(np.int64)]
            for by_code, column in zip(self.effects, codes.T)
        )
        return self.intercept + numeric @ self.slopes + category_effects


class TreeScorer(NamedTuple):
    """Decision trees as flat node arrays. A leaf is its own child; a row's score is the sum of its leaf values."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    def __call__(self, points: np.ndarray, codes_from: int | None = None) -> np.ndarray:
        """Score rows, going right where a value exceeds the threshold or, from column ``codes_from`` on, equals it."""
        scores = np.zeros(len(points))
        for start in range(0, len(points), WALK_ROWS):
            batch = points[start : start + WALK_ROWS]
            columns = np.ascontiguousarray(batch.T)
            step = max(1, WALK_ROWS // len(batch))
            for first in range(0, len(self.roots), step):
                for values in self.value.take(
                    self._leaves(columns, self.roots[first : first + step], codes_from)
                ):
                    scores[start : start + WALK_ROWS] += values
        return scores

    def _leaves(
        self, columns: np.ndarray, roots: np.ndarray, codes_from: int | None
    ) -> np.ndarray:
        rows = np.arange(columns.shape[1])
        nodes = np.repeat(roots[:, None], len(rows), axis=1)
        changed = True
        while changed:
            feature = self.feature.take(nodes, mode="clip")
            threshold = self.threshold.take(nodes, mode="clip")
            values = columns.take(feature.astype(np.intp) * len(rows) + rows)
            goes_right = values > threshold
            if (
                codes_from is not None
                and (is_categorical := feature >= codes_from).any()
            ):
                goes_right = (
                    goes_right & ~is_categorical
                    | (values == threshold) & is_categorical
                )
            next_nodes = self.children.take(2 * nodes + goes_right, mode="clip").astype(
                np.intp, copy=False
            )
            nodes, changed = next_nodes, (next_nodes != nodes).any()
        return nodes


class RankScorer(NamedTuple):
    """Integer-only traversal of trees fitted on at most 256 bins, where each right child directly follows the left.

    A row is encoded as one byte per numeric feature (its rank among the ``tested`` thresholds) and a 0/1 indicator per
    tested category code. ``steps`` bit-packs each node: the offset of the byte to read from bit 40, the left child from
    bit 8, and 255 minus its rank below that. Adding the row's byte carries to the right child only if the row goes right.
    """

    roots: np.ndarray
    steps: np.ndarray
    value: np.ndarray
    depth: int
    tested: list[np.ndarray]
    scalars: int

    @classmethod
    def of(
        cls, trees: TreeScorer, num_numeric: int, num_categorical: int, depth: int
    ) -> RankScorer:
        left, right = trees.children.reshape(-1, 2).T
        packed_nodes = left.astype(np.int64) << 8
        is_internal = left != right
        thresholds = []
        offset = num_numeric
        for column in range(num_numeric + num_categorical):
            nodes = np.flatnonzero(is_internal & (trees.feature == column))
            values, ranks = np.unique(trees.threshold[nodes], return_inverse=True)
            thresholds.append(values)
            if column < num_numeric:
                packed_nodes[nodes] += (column << 40) + 255 - ranks
            else:
                packed_nodes[nodes] += ((offset + ranks) << 40) + 255
                offset += len(values)
        return cls(
            trees.roots, packed_nodes, trees.value, depth, thresholds, num_numeric
        )

    def __call__(self, points: np.ndarray) -> np.ndarray:
        scores = np.zeros(len(points))
        width = max(1, self.scalars + sum(map(len, self.tested[self.scalars :])))
        batch_size = min(WALK_ROWS, max(1, RANK_BYTES // width))
        for start in range(0, len(points), batch_size):
            ranks = self._ranks(points[start : start + batch_size], width)
            trees_per_batch = WALK_ROWS // len(ranks)
            for first in range(0, len(self.roots), trees_per_batch):
                for values in self.value.take(
                    self._leaves(ranks, self.roots[first : first + trees_per_batch])
                ):
                    scores[start : start + batch_size] += values
        return scores

    def _ranks(self, points: np.ndarray, width: int) -> np.ndarray:
        ranks = np.zeros((len(points), width), np.uint8)
        offset = self.scalars
        for column, (thresholds, values) in enumerate(zip(self.tested, points.T)):
            column_ranks = np.searchsorted(thresholds, values)
            if column < self.scalars:
                ranks[:, column] = column_ranks
            else:
                rows = np.flatnonzero(
                    np.append(thresholds, np.nan)[column_ranks] == values
                )
                ranks[rows, offset + column_ranks[rows]] = 1
                offset += len(thresholds)
        return ranks

    def _leaves(self, ranks: np.ndarray, roots: np.ndarray) -> np.ndarray:
        nodes = roots[:, None]
        row_offsets = np.arange(0, ranks.size, ranks.shape[1])
        for _ in range(self.depth):
            packed_nodes = self.steps.take(nodes, mode="clip")
            nodes = packed_nodes + ranks.take(
                (packed_nodes >> 40) + row_offsets, mode="clip"
            )
            nodes >>= 8
            nodes &= 0xFFFFFFFF
        return nodes


class StepScorer(NamedTuple):
    """A piecewise constant function of one variable."""

    edges: np.ndarray
    levels: np.ndarray

    @classmethod
    def of(cls, trees: TreeScorer) -> StepScorer:
        """Convert single-feature trees to a step function, so scoring takes one binary search per row."""
        edges = np.unique(trees.threshold[np.isfinite(trees.threshold)])
        return cls(edges, trees(np.append(edges, np.inf)[:, None]))

    def __call__(self, points: np.ndarray) -> np.ndarray:
        return self.levels[np.searchsorted(self.edges, points[:, 0])]


class BoxScorer(NamedTuple):
    """Small trees as bitmasks over their leaves, based on QuickScorer (Lucchese et al., 2015).

    Each leaf is a bounding box. A lookup table per feature maps a value to the matching leaves, and a row reaches
    the leaves in the intersection of all tables. This replaces tree traversal with a few wide bitwise ANDs.
    """

    edges: list[np.ndarray]
    masks: list[np.ndarray]
    values: np.ndarray

    @classmethod
    def of(cls, trees: TreeScorer, features: int) -> BoxScorer:
        tree, leaves, lows, highs = _leaf_boxes(trees, features)
        # Trees never share a 64-bit word, so each word has at most one bit set for a given row.
        words_per_tree = -(-np.bincount(tree) // 64)
        rank = np.arange(len(tree)) - np.searchsorted(tree, tree)
        word = (np.cumsum(words_per_tree) - words_per_tree)[tree] + rank // 64
        bit = rank % 64
        values = np.zeros((words_per_tree.sum(), 65))
        values[word, bit] = trees.value[leaves]
        edges = [np.unique(high) for high in highs.T]
        masks = []
        for cuts, low, high in zip(edges, lows.T, highs.T):
            toggles = np.zeros((len(cuts) + 1, len(values)), np.uint64)
            for bound in (low, high):
                np.bitwise_xor.at(
                    toggles,
                    (np.searchsorted(cuts, bound, "right"), word),
                    1 << bit.astype(np.uint64),
                )
            masks.append(np.bitwise_xor.accumulate(toggles, out=toggles))
        return cls(edges, masks, values)

    def __call__(self, points: np.ndarray) -> np.ndarray:
        scores = np.empty(len(points))
        tables = self._tables(points)
        step = max(1, BLOCK_SIZE // len(self.values))
        word_offsets = np.arange(len(self.values)) * 65
        for start in range(0, len(points), step):
            leaf_bits = reduce(
                iand,
                (
                    masks.take(mask_idx[start : start + step], axis=0)
                    for masks, mask_idx in tables
                ),
            )
            scores[start : start + step] = self.values.take(
                word_offsets + np.bitwise_count(leaf_bits - 1)
            ).sum(axis=1)
        return scores

    def _tables(self, points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the mask lookup tables, each paired with every point's index into it.

        Features with few distinct combinations, such as indicators, share one table with a mask per combination.
        """
        tables = []
        shared = []
        combination_ids = np.zeros(len(points), int)
        for cuts, masks, column in sorted(
            zip(self.edges, self.masks, points.T), key=lambda entry: len(entry[0])
        ):
            mask_idx = np.searchsorted(cuts, column)
            ranks = _dense_ranks(mask_idx)
            cardinality = ranks.max(initial=0) + 1
            if (combination_ids.max(initial=0) + 1) * cardinality * 4 <= len(points):
                combination_ids = _dense_ranks(combination_ids * cardinality + ranks)
                shared.append((masks, mask_idx))
            else:
                tables.append((masks, mask_idx))
        if shared:
            sample_rows = np.empty(combination_ids.max() + 1, int)
            sample_rows[combination_ids] = np.arange(len(points))
            tables.append(
                (
                    reduce(
                        iand,
                        (masks[mask_idx[sample_rows]] for masks, mask_idx in shared),
                    ),
                    combination_ids,
                )
            )
        return tables


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    return (np.cumsum(np.bincount(values) > 0) - 1)[values]


def _leaf_boxes(trees: TreeScorer, features: int) -> tuple[np.ndarray, ...]:
    """Return each leaf's tree, node index, exclusive lower bounds and inclusive upper bounds, sorted by tree."""
    tree = np.zeros(len(trees.value), int)
    lows = np.full((len(tree), features), -np.inf)
    highs = np.full((len(tree), features), np.inf)
    children = trees.children.reshape(-1, 2)
    is_leaf = children[:, 0] == np.arange(len(tree))
    tree[trees.roots], level = np.arange(len(trees.roots)), trees.roots
    while len(parents := level[~is_leaf[level]]):
        for child, bounds in zip(children[parents].T, (highs, lows)):
            tree[child], lows[child], highs[child] = (
                tree[parents],
                lows[parents],
                highs[parents],
            )
            bounds[child, trees.feature[parents]] = trees.threshold[parents]
        level = children[parents].ravel()
    leaves = np.flatnonzero(is_leaf)[np.argsort(tree[is_leaf], kind="stable")]
    return tree[leaves], leaves, lows[leaves], highs[leaves]


def expected_path_length(sizes: np.ndarray) -> np.ndarray:
    """Return the mean depth at which random splits isolate one of ``sizes`` points (Liu, Ting and Zhou, 2008)."""
    clipped_sizes = np.maximum(sizes, 3)
    harmonic = np.log(clipped_sizes - 1) + np.euler_gamma
    return np.where(
        sizes > 2, 2 * harmonic - 2 * (clipped_sizes - 1) / clipped_sizes, sizes - 1.0
    )


def grow_isolation_trees(
    data: np.ndarray, trees: int, sample_size: int, seed: int
) -> TreeScorer:
    """Grow all isolation trees level by level, each on its own random sample of ``data``.

    The returned scorer gives a row's mean path length, normalised by the expected path length.
    """
    rng = np.random.default_rng(seed)
    size = min(sample_size, len(data))
    max_depth = math.ceil(math.log2(size))
    points = data[
        np.concatenate(
            [rng.choice(len(data), size, replace=False) for _ in range(trees)]
        )
    ]
    node_of_point = np.repeat(np.arange(trees), size)
    levels, first_id = [], 0
    while len(points):
        sizes = np.bincount(node_of_point)
        nodes = np.arange(len(sizes))
        starts = np.cumsum(sizes) - sizes
        lows = np.minimum.reduceat(points, starts)
        highs = np.maximum.reduceat(points, starts)
        feature = np.where(highs > lows, rng.random(lows.shape), -1).argmax(axis=1)
        low = lows[nodes, feature]
        high = highs[nodes, feature]
        can_split = (high > low) & (len(levels) < max_depth)
        threshold = np.where(
            can_split,
            np.minimum(rng.uniform(low, high), np.nextafter(high, low)),
            np.inf,
        )
        left_idx = 2 * (np.cumsum(can_split) - 1)
        children = first_id + np.where(
            can_split[:, None], len(sizes) + left_idx[:, None] + [0, 1], nodes[:, None]
        )
        levels.append(
            (
                feature,
                threshold,
                children.ravel(),
                len(levels) + expected_path_length(sizes),
            )
        )

        points = points[can_split[node_of_point]]
        parent = node_of_point[can_split[node_of_point]]
        child_idx = left_idx[parent] + (
            points[np.arange(len(points)), feature[parent]] > threshold[parent]
        )
        order = np.argsort(child_idx, kind="stable")
        points = points[order]
        node_of_point = child_idx[order]
        first_id = first_id + len(sizes)
    feature, threshold, children, path_length = (
        np.concatenate(arrays) for arrays in zip(*levels)
    )
    normalised_length = (
        path_length / expected_path_length(np.array(size))
        if size > 1
        else np.ones_like(path_length)
    )
    return TreeScorer(
        np.arange(trees), feature, threshold, children, normalised_length / trees
    )


def as_matrix(column: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def cross_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition's ``values`` into one row per ``fold``: count, means and centred cross products."""
    fold_stats: dict[int, tuple[int, np.ndarray, np.ndarray]] = {}
    for batch in filter(len, batches):
        folds = batch["fold"].to_numpy()
        values = as_matrix(batch["values"])
        for fold in np.unique(folds).tolist():
            fold_values = values[folds == fold]
            # Shifting by an observed value keeps the variance of a constant column at exactly zero.
            mean = fold_values[0] + (fold_values - fold_values[0]).mean(axis=0)
            centred = fold_values - mean
            batch_count = len(fold_values)
            count, old_mean, products = fold_stats.get(fold, (0, mean, 0.0))
            delta = mean - old_mean
            weight = batch_count / (count + batch_count)
            products = (
                products + centred.T @ centred + np.outer(delta, delta) * count * weight
            )
            fold_stats[fold] = count + batch_count, old_mean + delta * weight, products
    for fold, (count, mean, products) in fold_stats.items():
        yield pa.RecordBatch.from_pydict(
            {
                "fold": [fold],
                "n": [count],
                "mean": [mean],
                "products": [products.ravel()],
            }
        )


def forecast_recursively(
    scorer: Callable[[np.ndarray], np.ndarray],
    series: np.ndarray,
    build_features: Callable[[int, np.ndarray], np.ndarray],
    days: int,
    lags: Sequence[int],
    windows: Sequence[int],
) -> np.ndarray:
    """Forecast each row of ``series`` for ``days`` steps, feeding each prediction back into the history.

    ``series`` is left-padded with NaN; a lag that falls in the padding is imputed with the series mean.
    ``build_features(day, history)`` returns the model's feature matrix. The result is indexed by row, by day, and by
    the history features followed by the prediction, which is clipped at zero.
    """
    history_length = series.shape[1]
    series = np.pad(series, [(0, 0), (0, days)])
    forecasts = np.empty((len(series), days, len(lags) + len(windows) + 1))
    for day in range(days):
        past = series[:, : history_length + day]
        lagged = past[:, [-lag for lag in lags]]
        if np.isnan(lagged).any():
            lagged = np.where(
                np.isnan(lagged), np.nanmean(past, axis=1, keepdims=True), lagged
            )
        history = np.column_stack(
            [lagged, *(np.nanmean(past[:, -window:], axis=1) for window in windows)]
        )
        series[:, history_length + day] = np.maximum(
            scorer(build_features(day, history)), 0.0
        )
        forecasts[:, day] = np.column_stack([history, series[:, history_length + day]])
    return forecasts
