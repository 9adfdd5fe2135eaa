"""Train random forests and gradient-boosted trees on the full dataset, binned in Spark at up to a byte per feature.

Large nodes are split using histograms aggregated across partitions. Deep in a forest the histograms would be larger
than the data, so rows are shuffled to the tasks that grow their branches instead. Random draws are derived from row
keys and all sums are exact, so a model depends neither on the partitioning nor on where the strategy switches. Only the
smaller sibling's histogram is computed from the data; the larger one's is derived by subtracting it from the parent's.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import count
from operator import add, or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.models.histograms import (
    BinnedBlock,
    FittedTree,
    Node,
    PackedBlock,
    TreeParams,
)
from wattshed.models.kernels import as_matrix
from wattshed.operators.ranking import uniform_sample
from wattshed.operators.tables import create_summary_df
from wattshed.sources.schemas import BUILDING_DAY
from wattshed.sources.scratch import materialize

BLOCK_ROWS = 100_000
MIN_ROWS_PER_TASK = 400_000
MAX_ROWS_PER_TASK = 4_000_000

# A node with at most BRANCH_ROWS rows is fully grown in one task. Each task takes up to BUNDLE_ROWS rows of branches.
BRANCH_ROWS = 1_000_000
BUNDLE_ROWS = 12_000_000

# A task may take more branches as long as together they cover at most roughly this many distinct rows.
SHARED_ROWS = 3_000_000

# Splitting a node costs about as much as routing this many rows down one level.
NODE_ROWS = 170

# Maximum histogram cells (nodes times bins) that a task computes in one pass over its rows.
CELLS_PER_PASS = 4_000_000

# Boosting subtracts recent trees from the target on the fly, and refreshes the cached residuals after this many passes.
PASSES_PER_REFRESH = 24

# After this many refreshes, recompute the residuals from the binned rows to keep lineage short without checkpointing.
REFRESHES_PER_LINEAGE = 10

TREE_NODE_SCHEMA = "tree long, number long, input long, cut long, gain double, weight double, total double"


class TrainingData(NamedTuple):
    """Training rows with finite values, and the metadata needed to fit a model.

    ``coded`` encodes any subset of the rows as building, day, ``label``, numeric features and then category codes.
    ``squares`` is the sum of squared labels, and ``families`` groups the names of correlated features.
    """

    rows: DataFrame
    coded: Callable[[DataFrame], DataFrame]
    row_count: int
    squares: float
    category_sizes: Sequence[int]
    families: Sequence[Sequence[str]]


class Binning(NamedTuple):
    """Tree parameters, numeric bin edges, the sample they come from (as in MLlib), and all rows as packed arrays."""

    rules: TreeParams
    edges: list[np.ndarray]
    sample: PackedBlock
    packs: RDD


def bin_examples(
    estimators: Sequence[RandomForestRegressor | GBTRegressor], examples: TrainingData
) -> list[Binning]:
    """Bin the data for several estimators that share a seed, using one sample and one pass over the rows.

    Smaller samples are prefixes of the largest, and rows are binned once using the union of all estimators' edges.
    """
    (seed,), row_count, category_sizes = (
        {estimator.getSeed() for estimator in estimators},
        examples.row_count,
        examples.category_sizes,
    )
    encoded_df = examples.coded(examples.rows)
    sample_sizes = [
        max(estimator.getMaxBins() ** 2, 10_000) for estimator in estimators
    ]
    inputs = encoded_df.drop(*BUILDING_DAY, "label").columns
    num_numeric = len(inputs) - len(category_sizes)
    # Sample before encoding, because Spark does not push filters down through the encoding step.
    sample_df = examples.coded(
        uniform_sample(
            examples.rows, max(sample_sizes), BUILDING_DAY, seed, row_count=row_count
        )
    )
    sample_columns = [
        column.to_numpy()
        for column in sample_df.select("label", F.hash(*BUILDING_DAY), *inputs)
        .toArrow()
        .columns
    ]
    samples = [[column[:size] for column in sample_columns] for size in sample_sizes]
    edges = [
        [
            _bin_edges(column, estimator.getMaxBins())
            for column in sample[2 : 2 + num_numeric]
        ]
        for estimator, sample in zip(estimators, samples)
    ]
    merged_edges = [reduce(np.union1d, feature_edges) for feature_edges in zip(*edges)]
    blocks = _binned(
        encoded_df, inputs, merged_edges, max(category_sizes, default=1), row_count
    )
    # Quantise targets to the smallest power-of-two unit that keeps every sum exact.
    unit = 2.0 ** (math.frexp(16 * math.sqrt(row_count * examples.squares))[1] - 53)
    feature_groups = [
        [inputs.index(name) for name in group if name in inputs]
        for group in examples.families
    ]

    def build_binning(
        estimator: RandomForestRegressor | GBTRegressor,
        model_edges: list[np.ndarray],
        sample: list[np.ndarray],
    ) -> Binning:
        bins_per_feature = [
            *(len(feature_edges) + 1 for feature_edges in model_edges),
            *category_sizes,
        ]
        rules = TreeParams(
            num_numeric,
            bins_per_feature,
            estimator.getMaxDepth(),
            estimator.getMinInstancesPerNode(),
            unit,
            None,
            feature_groups,
        )
        packs = blocks.map(
            lambda arrays: BinnedBlock(*arrays).coarsened(merged_edges, model_edges)
        ).mapPartitions(rules.packs)
        return Binning(
            rules,
            model_edges,
            PackedBlock.of(
                BinnedBlock.binned(sample, model_edges, max(bins_per_feature)),
                feature_groups,
            ),
            packs,
        )

    return list(map(build_binning, estimators, edges, samples))


def fit_forest(
    estimator: RandomForestRegressor, examples: TrainingData, binning: Binning
) -> DataFrame:
    """Fit a random forest and return its nodes.

    ``input`` is the index of the split feature. A row goes right if a numeric feature exceeds ``value`` or a category
    code equals it. Leaves have input -1, and a prediction is the sum of the values of the leaves reached.
    """
    rules, edges, sample, packs = binning
    packs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        nodes_df = _grow_forest(
            examples,
            packs,
            sample,
            rules._replace(seed=estimator.getSeed()),
            estimator.getNumTrees(),
        )
    finally:
        packs.unpersist()
    # A bootstrap sample of very few rows can be empty. Exclude such trees from the average.
    nodes_df = nodes_df.filter("weight > 0")
    tree_gains = nodes_df.groupBy("tree").agg(F.sum("gain")).collect()
    gains_df = F.broadcast(
        create_summary_df(
            nodes_df.sparkSession, tree_gains, "tree long, tree_gain double"
        )
    )
    return _materialize_nodes(
        nodes_df.join(gains_df, "tree"),
        edges,
        F.lit(1 / max(len(tree_gains), 1)),
        F.try_divide("gain", "tree_gain"),
    )


def fit_boosted(
    estimators: Sequence[GBTRegressor], examples: TrainingData, binning: Binning
) -> list[DataFrame]:
    """Fit boosted models together, sharing each pass over the binned rows. Return their nodes as in ``fit_forest``."""
    if (
        len({(estimator.getMaxBins(), estimator.getSeed()) for estimator in estimators})
        != 1
    ):
        raise ValueError("models that are fitted together need the same bins and seed")
    rules, edges, _, packs = binning
    states = [_BoostingState(rules, estimator) for estimator in estimators]
    _run_boosting_passes(packs, states)
    spark = examples.rows.sparkSession
    gain = F.expr("if(tree = 0, gain, 4 * gain)")
    tree_weights = [F.expr(f"if(tree = 0, 1D, {state.step!r}D)") for state in states]
    return [
        _materialize_nodes(_records_to_df(spark, state.records), edges, weight, gain)
        for state, weight in zip(states, tree_weights)
    ]


def _materialize_nodes(
    nodes_df: DataFrame, edges: list[np.ndarray], tree_weight: Column, gain: Column
) -> DataFrame:
    """Materialize the nodes, replacing bin indices with thresholds and scaling leaf means by ``tree_weight``."""
    edge_rows = [
        (feature_idx, bin_idx, edge)
        for feature_idx, feature_edges in enumerate(edges)
        for bin_idx, edge in enumerate(feature_edges)
    ]
    thresholds = create_summary_df(
        nodes_df.sparkSession, edge_rows, "input long, cut long, edge double"
    )
    with_edges = nodes_df.join(F.broadcast(thresholds), ["input", "cut"], "left")
    value = F.when(
        F.col("input") < 0, tree_weight * F.expr("total / weight")
    ).otherwise(F.coalesce("edge", "cut"))
    index_cols = [F.col(name).cast("int") for name in ("tree", "number", "input")]
    return materialize(
        with_edges.select(*index_cols, value.alias("value"), gain.alias("gain"))
    )


def _bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return approximately equal-frequency bin edges, placed midway between adjacent distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= bins:
        return midpoints
    edge_indices = np.arange(bins - 1)
    nearest = np.searchsorted(
        (counts.cumsum() - counts / 2)[1:],
        (edge_indices + 1) * len(values) / bins,
        "right",
    )
    selected = np.maximum.accumulate(nearest - edge_indices) + edge_indices
    return midpoints[selected[selected < len(midpoints)]]


def _binned(
    examples: DataFrame,
    inputs: list[str],
    edges: list[np.ndarray],
    width: int,
    row_count: int,
) -> RDD:
    """Return an evenly partitioned RDD of binned block arrays. Rows are binned before the shuffle."""

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = []
        for batch in filter(len, batches):
            columns = [
                batch["label"].to_numpy().copy(),
                batch["key"].to_numpy().copy(),
                *as_matrix(batch["inputs"]).T,
            ]
            blocks.append(BinnedBlock.binned(columns, edges, width))
            if sum(len(block.key) for block in blocks) >= BLOCK_ROWS:
                yield pa.record_batch(
                    {"block": [pickle.dumps(tuple(BinnedBlock.of(blocks)))]}
                )
                blocks = []
        if blocks:
            yield pa.record_batch(
                {"block": [pickle.dumps(tuple(BinnedBlock.of(blocks)))]}
            )

    num_cores = examples.sparkSession.sparkContext.defaultParallelism
    num_partitions = math.ceil(
        max(
            min(num_cores, row_count / MIN_ROWS_PER_TASK), row_count / MAX_ROWS_PER_TASK
        )
    )
    # A single array column is much cheaper to transfer to Python than one column per feature.
    features_df = examples.select(
        "label", F.hash(*BUILDING_DAY).alias("key"), F.array(*inputs).alias("inputs")
    )
    blocks_df = features_df.mapInArrow(bin_batches, "block binary")
    round_robin_id = F.expr(
        "int(spark_partition_id() + monotonically_increasing_id() % 1073741824)"
    )
    return (
        blocks_df.withColumn("turn", round_robin_id)
        .repartitionById(num_partitions, "turn")
        .rdd.map(lambda row: pickle.loads(row.block))
    )


class _BoostingState:
    """Training state of one boosted model. The ``steps`` generator yields nodes and is sent their histograms."""

    def __init__(self, rules: TreeParams, estimator: GBTRegressor):
        self.rules = rules._replace(
            depth=estimator.getMaxDepth(), leaf_rows=estimator.getMinInstancesPerNode()
        )
        # Every tree after the first is fitted to the negative gradient of the squared error: twice the residual.
        self.step = 2 * estimator.getStepSize()
        self.records: list[tuple] = []
        self.trees: list[FittedTree] = []
        self.steps = self._grow(estimator.getMaxIter())

    def _grow(self, trees: int) -> Generator[list[Node], np.ndarray, None]:
        """Grow the trees, deriving each root histogram after the first by subtracting leaf values from the previous one.

        The pass that computes the leaf histograms also speculatively computes that of the next root's most likely
        child. If the actual split produces that child, a pass is saved; otherwise the histogram is discarded.
        """
        (root_hist,), prefetched = (yield [Node(0)]), {}
        for tree in range(trees):
            early_leaves, sibling_pairs = yield from self._levels(
                Node(tree), root_hist, prefetched
            )
            deepest_leaves = [
                child for _, *children in sibling_pairs for child in children
            ]
            leaves = [leaf for leaf, _ in early_leaves] + deepest_leaves
            means = np.array([leaf.tally.imag / leaf.tally.real for leaf in leaves])
            values = self.rules.rounded((self.step if tree else 1) * means)
            self.records += map(_make_leaf_record, deepest_leaves)
            self.trees.append(FittedTree.of(leaves, values))
            if tree + 1 == trees:
                break
            smaller_values, larger_values = values[len(early_leaves) :].reshape(-1, 2).T
            known_hists = [histogram for _, histogram in early_leaves] + [
                parent_hist for parent_hist, _, _ in sibling_pairs
            ]
            root_hist = _shift_histogram(
                root_hist, [*values[: len(early_leaves)], *larger_values], known_hists
            )
            prefetched = {}
            if sibling_pairs:
                estimated_hists = [
                    parent_hist
                    * smaller.tally.real
                    / (smaller.tally + larger.tally).real
                    for parent_hist, smaller, larger in sibling_pairs
                ]
                ((_, likely_children),) = self.rules.split(
                    [Node(tree)],
                    [
                        _shift_histogram(
                            root_hist, smaller_values - larger_values, estimated_hists
                        )
                    ],
                )
                computed_hists = yield deepest_leaves[::2] + likely_children[:1]
                root_hist = _shift_histogram(
                    root_hist, smaller_values - larger_values, computed_hists
                )
                prefetched = {
                    child.path: computed_hists[-1:] for child in likely_children[:1]
                }
        yield []

    def _levels(
        self, root: Node, root_hist: np.ndarray, prefetched: dict
    ) -> Generator[list[Node], np.ndarray, tuple[list, list]]:
        """Grow a tree by level. Return early leaves with their histograms and final sibling pairs with their parents'."""
        level, early_leaves = [(root, root_hist)], []
        while True:
            sibling_pairs = []
            for (node, histogram), (record, children) in zip(
                level, self.rules.split(*zip(*level))
            ):
                self.records.append(record)
                if children:
                    sibling_pairs.append((histogram, *children))
                else:
                    early_leaves.append((node._replace(tally=record[-1]), histogram))
            smaller = [child for _, child, _ in sibling_pairs]
            if not sibling_pairs or len(smaller[0].path) == self.rules.depth:
                return early_leaves, sibling_pairs
            level = _derive_sibling_histograms(
                sibling_pairs,
                (
                    prefetched[smaller[0].path]
                    if smaller[0].path in prefetched
                    else (yield smaller)
                ),
            )


def _shift_histogram(
    histogram: np.ndarray, values: Iterable[float], subset_hists: Iterable[np.ndarray]
) -> np.ndarray:
    """Return the histogram after subtracting each value from the targets of the rows in the corresponding subset."""
    return histogram - 1j * sum(
        value * subset_hist.real for value, subset_hist in zip(values, subset_hists)
    )


def _derive_sibling_histograms(
    sibling_pairs: list[tuple], smaller_hists: Iterable[np.ndarray]
) -> list[tuple[Node, np.ndarray]]:
    """Expand (parent histogram, smaller child, larger child) tuples into (node, histogram) pairs by subtraction."""
    siblings = (
        ((smaller, hist), (larger, parent_hist - hist))
        for (parent_hist, smaller, larger), hist in zip(sibling_pairs, smaller_hists)
    )
    return [child for children in siblings for child in children]


def _run_boosting_passes(binned: RDD, states: list[_BoostingState]) -> None:
    """Compute the histograms that unfinished models request in shared passes, caching a row of residuals per model."""

    def compute_histograms(requests: list[tuple], arrays: tuple) -> np.ndarray:
        block, histograms = PackedBlock(*arrays), []
        for rules, target, (nodes, recent_trees) in zip(
            all_rules, block.target, requests
        ):
            if nodes:
                nodes = list(map(Node._make, nodes))
                recent_trees = list(map(FittedTree._make, recent_trees))
                histograms.append(
                    rules.histograms(block.with_target(target), nodes, recent_trees)
                )
        return np.vstack(histograms)

    def refresh_residuals(trees: list[list[FittedTree]], arrays: tuple) -> tuple:
        block = PackedBlock(*arrays)
        targets = np.broadcast_to(block.target, (len(trees), block.target.shape[-1]))
        residuals = [
            block.with_target(target).residuals(recent_trees)
            for target, recent_trees in zip(targets, trees)
        ]
        return block.with_target(np.array(residuals)).arrays()

    all_rules = [state.rules for state in states]
    # The classes in the task closure are slow to pickle, so pickle it once and send only plain tuples on each pass.
    pickled_fn = cloudpickle.dumps(compute_histograms)
    packs = previous_packs = binned
    pending_nodes, reduce_depth = [next(state.steps) for state in states], (
        1 if binned.getNumPartitions() <= 64 else 2
    )
    try:
        for pass_idx in count():
            if not any(pending_nodes):
                return
            previous_packs = packs
            if pass_idx % (PASSES_PER_REFRESH * REFRESHES_PER_LINEAGE) == 0:
                packs, applied_counts = binned, [0] * len(states)
            if pass_idx % PASSES_PER_REFRESH == 0:
                packs = packs.map(
                    partial(
                        refresh_residuals,
                        [
                            state.trees[num_applied:]
                            for state, num_applied in zip(states, applied_counts)
                        ],
                    )
                )
                packs.persist(StorageLevel.MEMORY_AND_DISK_DESER)
                applied_counts = [len(state.trees) for state in states]
            recent_trees = (
                state.trees[num_applied:]
                for state, num_applied in zip(states, applied_counts)
            )
            requests = [
                (list(map(tuple, nodes)), list(map(tuple, trees)))
                for nodes, trees in zip(pending_nodes, recent_trees)
            ]
            all_hists = packs.map(
                lambda arrays: pickle.loads(pickled_fn)(requests, arrays)
            ).treeReduce(add, reduce_depth)
            if previous_packs is not packs:
                previous_packs.unpersist()
            hists_by_model = np.split(
                all_hists, np.cumsum([len(nodes) for nodes in pending_nodes])
            )
            pending_nodes = [
                nodes and state.steps.send(histograms)
                for state, nodes, histograms in zip(
                    states, pending_nodes, hists_by_model
                )
            ]
    finally:
        previous_packs.unpersist()
        packs.unpersist()


def _grow_forest(
    examples: TrainingData,
    packs: RDD,
    sample: PackedBlock,
    rules: TreeParams,
    trees: int,
) -> DataFrame:
    def compute_partition_histograms(
        nodes: list[Node], partition: Iterable[tuple]
    ) -> Iterator[tuple[int, np.ndarray]]:
        histograms = np.zeros((len(nodes), sum(rules.widths)), complex)
        for block in (PackedBlock(*arrays) for arrays in partition):
            if not any(node.path for node in nodes):
                histograms += rules.root_histograms(
                    block, [node.tree for node in nodes]
                )
                continue
            for node, histogram in zip(nodes, histograms):
                histogram += rules.histograms(block, [node])[0]
        return enumerate(histograms)

    def aggregate_histograms(nodes: list[Node]) -> list[np.ndarray]:
        hists_by_node = (
            packs.mapPartitions(partial(compute_partition_histograms, nodes))
            .reduceByKey(add)
            .collectAsMap()
        )
        return [hists_by_node[node_idx] for node_idx in range(len(nodes))]

    spark = examples.rows.sparkSession
    roots = [Node(tree, tally=complex(examples.row_count)) for tree in range(trees)]
    roots, branches = (roots, []) if examples.row_count > BRANCH_ROWS else ([], roots)
    records = []
    sibling_pairs = []
    nodes_per_pass = max(1, CELLS_PER_PASS // sum(rules.widths))
    while roots or sibling_pairs:
        # Process the deepest pairs first to limit the number of parent histograms held in memory.
        if sibling_pairs:
            batch, sibling_pairs = (
                sibling_pairs[-nodes_per_pass:],
                sibling_pairs[:-nodes_per_pass],
            )
            level = _derive_sibling_histograms(
                batch, aggregate_histograms([smaller for _, smaller, _ in batch])
            )
        else:
            level = list(zip(roots, aggregate_histograms(roots[:nodes_per_pass])))
            roots = roots[nodes_per_pass:]
        for node, histogram in level:
            ((record, children),) = rules.split([node], [histogram])
            records.append(record)
            if len(node.path) + 1 == rules.depth:
                records += map(_make_leaf_record, children)
            elif any(child.tally.real > BRANCH_ROWS for child in children):
                sibling_pairs.append((histogram, *children))
            else:
                branches += children
    upper_nodes_df = _records_to_df(spark, records)
    if not branches:
        return upper_nodes_df
    bundles = _bundle_branches(
        branches,
        sample,
        examples.row_count,
        spark.sparkContext.defaultParallelism,
        rules.depth,
    )
    return upper_nodes_df.union(
        materialize(_grow_branches(spark, packs, rules, bundles))
    )


def _bundle_branches(
    branches: list[Node],
    sample: PackedBlock,
    row_count: int,
    num_cores: int,
    depth: int = 0,
) -> list[list[Node]]:
    """Bundle branches with similar means. They tend to share rows, and each row is shuffled only once per bundle.

    Bundles are balanced by cost, with as few per core as the task size limits allow. Row overlap is estimated from the
    sample. A branch's cost per row grows with the number of levels and nodes remaining down to ``depth``.
    """
    branches = sorted(
        branches,
        key=lambda node: (node.tally.imag / node.tally.real, node.tree, node.number),
    )
    costs = np.array([node.tally.real for node in branches])
    remaining_levels = np.array([max(depth - len(node.path), 1) for node in branches])
    cost_per_row = remaining_levels + NODE_ROWS * np.minimum(
        2.0**remaining_levels / costs, 1
    )
    costs *= cost_per_row / cost_per_row.min()
    waves, max_waves = 1, math.ceil(costs.sum() / BUNDLE_ROWS / num_cores)
    while True:
        bundles = [[] for _ in range(num_cores * min(waves, max_waves))]
        for node, start_fraction in zip(
            branches, (costs.cumsum() - costs) / costs.sum()
        ):
            bundles[int(start_fraction * len(bundles))].append(node)
        bundles = list(filter(None, bundles))
        row_fractions = (
            reduce(or_, map(sample.reaches, nodes)).mean() for nodes in bundles
        )
        if waves >= max_waves or all(
            fraction * row_count <= SHARED_ROWS for fraction in row_fractions
        ):
            return bundles
        waves *= 2


def _grow_branches(
    spark: SparkSession, packs: RDD, rules: TreeParams, bundles: list[list[Node]]
) -> DataFrame:
    def route_to_bundles(arrays: tuple) -> Iterator[tuple[int, bytes]]:
        block = PackedBlock(*arrays)
        for bundle_id, nodes in enumerate(bundles):
            row_indices = np.flatnonzero(reduce(or_, map(block.reaches, nodes)))
            yield bundle_id, pickle.dumps(tuple(block.take(row_indices).block()))

    def grow_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks_by_bundle = {}
        for batch in batches:
            for bundle_id, pickled_block in zip(
                batch["bundle"].to_pylist(), batch["block"]
            ):
                blocks_by_bundle.setdefault(bundle_id, []).append(
                    pickle.loads(pickled_block.as_buffer())
                )
        for bundle_id in list(blocks_by_bundle):
            block = PackedBlock.of(
                BinnedBlock.of(blocks_by_bundle.pop(bundle_id)), rules.families
            )
            for node in bundles[bundle_id]:
                *columns, stats = map(
                    np.concatenate, zip(*rules.grow_branch(block, node))
                )
                yield pa.record_batch(
                    [*columns, stats.real, stats.imag],
                    names=TREE_NODE_SCHEMA.split()[::2],
                )

    routed_df = spark.createDataFrame(
        packs.flatMap(route_to_bundles), "bundle int, block binary"
    )
    return routed_df.repartitionById(len(bundles), "bundle").mapInArrow(
        grow_bundles, TREE_NODE_SCHEMA
    )


def _make_leaf_record(node: Node) -> tuple:
    return node.tree, node.number, -1, 0, 0.0, node.tally


def _records_to_df(spark: SparkSession, records: list[tuple]) -> DataFrame:
    return create_summary_df(
        spark,
        [(*fields, stats.real, stats.imag) for *fields, stats in records],
        TREE_NODE_SCHEMA,
    )
