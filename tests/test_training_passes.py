"""Candidate tree models must share passes over the features, and optimisations must not change models or scores."""

import numpy as np
import pytest

from wattshed.models import ensembles, histograms, kernels
from wattshed.models.histograms import BinnedBlock, Node, PackedBlock, TreeParams
from wattshed.models.regressors import (
    GRADIENT_BOOSTING,
    LINEAR,
    RANDOM_FOREST,
    ModelSpec,
    fit_model,
    fit_tree_models,
)
from wattshed.operators.features import CARBON
from wattshed.plans import training
from wattshed.portfolio import Portfolio
from wattshed.sources.scratch import materialize

SPECS = [
    ModelSpec(RANDOM_FOREST, trees=3, depth=7),
    ModelSpec(GRADIENT_BOOSTING, 3, 3, 0.1),
]
RULES = TreeParams(
    3,
    [64, 64, 64, 5],
    depth=3,
    leaf_rows=1,
    unit=2.0**-20,
    seed=None,
    families=[[0, 3], [1], [2]],
)


@pytest.fixture(scope="module")
def rows(spark):
    """Return more rows than a random forest samples for binning, so its bin edges are not a subset of boosting's."""
    key_exprs = [
        "string(id % 40) AS building_id",
        "date_add(DATE '2020-01-01', int(id / 40)) AS reading_date",
    ]
    features_df = spark.range(0, 12_000, 1, 3).selectExpr(
        *key_exprs,
        "string(id % 4) AS city",
        "randn(1) AS lag_1",
        "round(randn(20), 1) AS lag_7",
    )
    return materialize(
        features_df.selectExpr(
            "*", f"lag_1 * lag_1 + lag_7 + if(city = '2', 3, 0) AS {CARBON}"
        )
    )


@pytest.fixture(scope="module")
def models(rows):
    return fit_tree_models(SPECS, rows, CARBON)


@pytest.fixture(scope="module")
def pack():
    rng, num_rows = np.random.default_rng(4), 20_000
    bins = (rng.integers(0, 48, num_rows) + rng.integers(0, 16, (3, num_rows))).astype(
        np.uint8
    )
    category_codes = rng.integers(0, 5, (1, num_rows), dtype=np.uint8)
    target = RULES.rounded(bins.sum(axis=0) ** 2 / 100 + rng.normal(size=num_rows))
    return PackedBlock.of(
        BinnedBlock(bins, category_codes, target, np.arange(num_rows, dtype=np.uint32)),
        RULES.families,
    )


def test_model_comparison_bins_features_once_for_all_tree_models(
    spark, small_dir, warehouse, monkeypatch
):
    row_counts = []
    original_binned = ensembles._binned
    monkeypatch.setattr(
        ensembles,
        "_binned",
        lambda *args: row_counts.append(args[-1]) or original_binned(*args),
    )
    training.train_and_compare(
        Portfolio(spark, small_dir), warehouse, CARBON, [ModelSpec(LINEAR), *SPECS]
    )
    comparison_rows = warehouse.read(f"reports/{CARBON}_model_comparison").collect()
    assert row_counts == [comparison_rows[0].train_rows]
    assert len({row.rmse for row in comparison_rows}) == 3 and all(
        row.fit_seconds > 0 for row in comparison_rows
    )


def test_jointly_fitted_forest_and_boosting_match_standalone_models(rows, models):
    for model in models:
        standalone_model = fit_model(model.spec, rows, CARBON)
        assert sorted(model.nodes.drop("gain").collect()) == sorted(
            standalone_model.nodes.drop("gain").collect()
        )


@pytest.mark.parametrize("rank_bytes", [500, kernels.RANK_BYTES])
def test_rank_scorer_matches_value_scorer_on_thresholds_and_unknown_categories(
    models, monkeypatch, rank_bytes
):
    monkeypatch.setattr(kernels, "RANK_BYTES", rank_bytes)
    rng = np.random.default_rng(6)
    num_rows = kernels.WALK_ROWS + 3
    for model in models:
        thresholds = np.array(
            [row.value for row in model.nodes.filter("input IN (0, 1)").collect()]
        )
        boundary_values = [
            *thresholds,
            *np.nextafter(thresholds, np.inf),
            -np.inf,
            np.inf,
        ]
        features = np.column_stack(
            [rng.choice(boundary_values, (num_rows, 2)), rng.integers(0, 5, num_rows)]
        )
        assert (
            model.rank_scorer()(features).tolist() == model.scorer()(features).tolist()
        )


def test_root_histograms_are_unchanged_by_tree_batching_or_row_chunking(
    pack, monkeypatch
):
    params = RULES._replace(seed=42)
    tree_ids = [0, 1, 2, 7, 9]
    expected = np.vstack(
        [params.histograms(pack, [Node(tree_id)]) for tree_id in tree_ids]
    )
    monkeypatch.setattr(histograms, "ROOTS_AT_ONCE", 2)
    monkeypatch.setattr(histograms, "RUN_ROWS", 1000)
    assert np.array_equal(params.root_histograms(pack, tree_ids), expected)
    assert np.array_equal(
        np.vstack([params.histograms(pack, [Node(tree_id)]) for tree_id in tree_ids]),
        expected,
    )


def test_branches_with_more_remaining_depth_get_smaller_bundles(pack):
    split = (0, 40, 0)
    deep_nodes = [
        Node(tree_id, 16, (split,) * 4, 500_000 + 1j) for tree_id in range(10)
    ]
    shallow_nodes = [Node(tree_id, 2, (split,), 500_000 + 2j) for tree_id in range(10)]
    first_bundle, second_bundle = ensembles._bundle_branches(
        deep_nodes + shallow_nodes, pack, 1_000_000, 2, 14
    )
    assert first_bundle + second_bundle == deep_nodes + shallow_nodes and len(
        second_bundle
    ) < len(first_bundle)
