"""Scoring must traverse one tree at a time for sufficiently large batches."""

import numpy as np

from wattshed.models.kernels import WALK_ROWS, TreeScorer


def test_large_batch_traverses_one_tree_at_a_time_without_changing_scores(monkeypatch):
    rng = np.random.default_rng(2)
    roots = np.arange(0, 30, 3)
    feature = np.arange(30) // 3 % 2
    threshold = rng.integers(0, 4, 30) * 1.0
    value = rng.normal(size=30)
    stump_scorer = TreeScorer(
        roots, feature, threshold, (roots[:, None] + [1, 2, 1, 1, 2, 2]).ravel(), value
    )
    samples = rng.integers(0, 4, (WALK_ROWS + 3, 2)) * 1.0
    right_masks = [
        (
            samples[:, 1] == threshold[root]
            if feature[root]
            else samples[:, 0] > threshold[root]
        )
        for root in roots
    ]
    expected = sum(
        value[root + 1 + goes_right] for root, goes_right in zip(roots, right_masks)
    )

    trees_per_call = []
    original_leaves = TreeScorer._leaves
    monkeypatch.setattr(
        TreeScorer,
        "_leaves",
        lambda *args: trees_per_call.append(len(args[2])) or original_leaves(*args),
    )
    assert stump_scorer(samples, codes_from=1).tolist() == expected.tolist()
    assert trees_per_call == [1] * 10 + [10]
