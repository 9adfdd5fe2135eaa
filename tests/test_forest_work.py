"""Test that forest training limits the rows and columns it aggregates while matching a brute-force split search."""

import numpy as np
import pytest

from wattshed.models import ensembles, histograms
from wattshed.models.histograms import BinnedBlock, Node, PackedBlock, TreeParams

ROWS = 6000
RULES = TreeParams(
    5,
    [8, 8, 8, 8, 8, 300],
    depth=6,
    leaf_rows=5,
    unit=1.0,
    seed=None,
    families=[[0, 1, 5], [2, 3], [4]],
)


@pytest.fixture(scope="module")
def block():
    rng = np.random.default_rng(5)
    site_ids = rng.integers(0, 300, ROWS)
    bins = np.vstack(
        [site_ids % 8, site_ids // 40, rng.integers(0, 8, (3, ROWS))]
    ).astype(np.uint8)
    target = np.rint(
        [30, 9, 20, 5, 14] @ bins + 900 * (site_ids == 299) + rng.normal(0, 40, ROWS)
    )
    return BinnedBlock(
        bins, site_ids[None].astype(np.uint16), target, np.arange(ROWS, dtype=np.uint32)
    )


def brute_force_splits(values, target, node_id=1):
    """Yield (node ID, column, split bin) for each split found by exhaustive search directly over the rows."""
    best_split, best_gain = None, 0
    for column, num_bins in enumerate(
        RULES.widths if node_id < 2 ** RULES.depth else []
    ):
        for split_bin in range(num_bins):
            right = (
                values[column] > split_bin
                if column < RULES.scalars
                else values[column] == split_bin
            )
            if min(right.sum(), (~right).sum()) >= RULES.leaf_rows:
                gain = (target[~right].mean() - target[right].mean()) ** 2 * (
                    right.sum() * (~right).sum() / len(right)
                )
                if gain > best_gain:
                    best_split = (column, split_bin, right)
                    best_gain = gain
    if best_split:
        yield node_id, *best_split[:2]
        for side, mask in enumerate([~best_split[2], best_split[2]]):
            yield from brute_force_splits(
                values[:, mask], target[mask], 2 * node_id + side
            )


@pytest.mark.parametrize("combinations", [1, 4096])
def test_packed_block_splits_match_brute_force(block, monkeypatch, combinations):
    monkeypatch.setattr(histograms, "MAX_COMBINATIONS", combinations)
    packed_block = PackedBlock.of(block, RULES.families)
    _, node_ids, columns, split_bins, _, _ = map(
        np.concatenate, zip(*RULES.grow_branch(packed_block, Node(0)))
    )
    splits = {split for split in zip(node_ids, columns, split_bins) if split[1] >= 0}
    assert splits == set(brute_force_splits(np.vstack(block[:2]), block.target))
    assert len(packed_block.groups) == (4 if combinations == 1 else 3)


def test_levels_below_branch_root_aggregate_at_most_half_the_rows(block, monkeypatch):
    row_counts = []
    original_add_to = PackedBlock.add_to
    monkeypatch.setattr(
        PackedBlock,
        "add_to",
        lambda self, *args: row_counts.append(len(self.target))
        or original_add_to(self, *args),
    )
    list(RULES.grow_branch(PackedBlock.of(block, RULES.families), Node(0)))
    assert ROWS < sum(row_counts) <= ROWS + (RULES.depth - 1) * ROWS / 2


def test_branches_with_same_rows_share_task_within_row_limit(block):
    branches = [Node(tree, 2, ((4, 0, 0),), complex(1_000_000)) for tree in range(96)]
    sample = PackedBlock.of(block, RULES.families)
    assert [
        len(nodes)
        for nodes in ensembles._bundle_branches(branches, sample, 8_000_000, 2)
    ] == [48] * 2
    assert [
        len(nodes)
        for nodes in ensembles._bundle_branches(branches, sample, 80_000_000, 2)
    ] == [12] * 8
