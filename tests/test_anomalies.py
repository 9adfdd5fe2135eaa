import math

import numpy as np
import pytest
from wattshed.models.kernels import (
    BoxScorer,
    StepScorer,
    expected_path_length,
    grow_isolation_trees,
)


def traverse_trees(trees, point):
    """Traverse each tree node by node and yield the leaf that the point reaches."""
    for node in trees.roots:
        while trees.children[2 * node] != node:
            node = trees.children[
                2 * node + int(point[trees.feature[node]] > trees.threshold[node])
            ]
        yield node


@pytest.mark.parametrize("features", [1, 4])
def test_all_scorers_match_naive_tree_traversal(features):
    rng = np.random.default_rng(0)
    train_points = rng.uniform(size=(2000, features)).round(3)
    train_points[:, 2:] = train_points[:, 2:] > [0.9, 2][: max(features - 2, 0)]
    trees = grow_isolation_trees(train_points, trees=20, sample_size=256, seed=1)
    boundary_points = np.repeat(trees.threshold[:20, None], features, axis=1)
    points = np.vstack(
        [train_points[:100], rng.normal(0, 5, (50, features)), boundary_points]
    )
    expected = [
        trees.value[list(traverse_trees(trees, point))].sum() for point in points
    ]
    scorers = [
        trees,
        BoxScorer.of(trees, features),
        *([StepScorer.of(trees)] if features == 1 else []),
    ]
    for scorer in scorers:
        assert scorer(points) == pytest.approx(expected, rel=1e-12)


def test_leaf_value_is_normalized_sum_of_depth_and_expected_path_length():
    train_points = np.random.default_rng(0).normal(size=(64, 2))
    tree = grow_isolation_trees(train_points, trees=1, sample_size=64, seed=1)
    leaves, sizes = np.unique(
        [next(traverse_trees(tree, point)) for point in train_points],
        return_counts=True,
    )
    depths = tree.value[leaves] * expected_path_length(
        np.array(64)
    ) - expected_path_length(sizes)
    assert depths == pytest.approx(depths.round())
    assert (2.0**-depths).sum() == pytest.approx(1)
    assert depths[sizes > 1] == pytest.approx(math.log2(64))
    assert expected_path_length(np.array([1, 2, 256])) == pytest.approx(
        [0, 1, 10.2448], abs=1e-4
    )


@pytest.mark.parametrize("pool", [[[1.0]], [[1.0]] * 9])
def test_identical_training_rows_produce_no_anomalies(pool):
    trees = grow_isolation_trees(np.array(pool), trees=5, sample_size=256, seed=1)
    assert StepScorer.of(trees)(np.array([[1.0], [50.0]])) == pytest.approx([1, 1])
