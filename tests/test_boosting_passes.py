"""Test that histograms reused across boosting iterations match those recomputed from the residuals."""

import numpy as np

from wattshed.models import ensembles
from wattshed.models.histograms import BinnedBlock, Node, PackedBlock, TreeParams
from wattshed.models.regressors import GRADIENT_BOOSTING, ModelSpec, build_estimator


def test_each_level_after_first_root_aggregates_at_most_half_the_rows(spark):
    rng = np.random.default_rng(8)
    num_rows = 4000
    num_trees = 30
    bins = rng.integers(0, 16, (3, num_rows), dtype=np.uint8)
    target = bins[0] * 1.7 + np.sin(bins[1] * 1.0) * bins[2] + rng.normal(size=num_rows)
    params = TreeParams(
        3,
        [16] * 3,
        depth=3,
        leaf_rows=1,
        unit=2.0**-25,
        seed=None,
        families=[[0], [1, 2]],
    )
    packed_block = PackedBlock(
        *next(
            params.packs(
                [BinnedBlock(bins, bins[:0], target, np.zeros(num_rows, np.uint32))]
            )
        )
    )
    state = ensembles._BoostingState(
        params, build_estimator(ModelSpec(GRADIENT_BOOSTING, num_trees, 3, 0.1))
    )
    nodes, max_row_counts = next(state.steps), []
    while nodes:
        histograms = params.histograms(packed_block, nodes, state.trees)
        rows_per_level = np.bincount(
            [len(node.path) for node in nodes], histograms[:, :16].real.sum(axis=1)
        )
        max_row_counts.append(rows_per_level.max())
        nodes = state.steps.send(histograms)
    assert max_row_counts[0] == num_rows and max(max_row_counts[1:]) <= num_rows / 2
    assert len(max_row_counts) < 3 * num_trees

    roots = [record for record in state.records if record[1] == 1]
    recomputed = (
        params.histograms(packed_block, [Node(tree)], state.trees[:tree])
        for tree in range(num_trees)
    )
    assert roots == [
        next(params.split([Node(tree)], histograms))[0]
        for tree, histograms in enumerate(recomputed)
    ]
