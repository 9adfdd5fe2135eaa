import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler

from tests.portfolios import day
from wattshed.errors import DataCheckError
from wattshed.models import ensembles, histograms
from wattshed.models.regressors import (
    GRADIENT_BOOSTING,
    RANDOM_FOREST,
    ModelSpec,
    build_estimator,
    fit_model,
    load_model,
)
from wattshed.operators.features import DEMAND
from wattshed.operators.tables import create_summary_df
from wattshed.sources.scratch import materialize

FOREST = ModelSpec(RANDOM_FOREST, trees=4, depth=6)
BOOSTING = ModelSpec(GRADIENT_BOOSTING, trees=7, depth=3, learning_rate=0.1)
SCALARS = ["temperature_f", "lag_1", "lag_7"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    features = rng.normal(size=(3000, 3))
    city_ids = rng.integers(0, 3, 3000)
    demand = (
        features[:, 0] ** 2
        + 3 * features[:, 1]
        + 4 * (city_ids == 1)
        + rng.normal(size=3000)
    )
    records = [
        (f"B{n % 30}", day(n // 30), f"t{city_ids[n]}", demand[n], *features[n])
        for n in range(3000)
    ]
    numeric_fields = ", ".join(f"{name} double" for name in [DEMAND, *SCALARS])
    return materialize(
        create_summary_df(
            spark,
            records,
            f"building_id string, reading_date date, city string, {numeric_fields}",
        )
    )


def predicted(scored_df):
    return np.array(
        [
            row.prediction
            for row in scored_df.orderBy("building_id", "reading_date").collect()
        ]
    )


def fit_mllib_reference(spec, df):
    """Fit an MLlib model with the same hyperparameters and return its predictions and feature importances."""
    encoded_df = df.selectExpr(
        "*", f"{DEMAND} AS label", *(f"double(city = 't{n}') AS t{n}" for n in range(3))
    )
    train_df = VectorAssembler(
        inputCols=[*SCALARS, "t0", "t1", "t2"], outputCol="features"
    ).transform(encoded_df)
    model = build_estimator(spec).fit(train_df)
    return predicted(model.transform(train_df)), model.featureImportances.toArray()


def test_forest_is_independent_of_row_and_node_partitioning(rows, monkeypatch):
    def fit_and_collect_nodes(df):
        return sorted(fit_model(FOREST, df, DEMAND).nodes.drop("gain").collect())

    baseline_nodes = fit_and_collect_nodes(rows)
    monkeypatch.setattr(ensembles, "BRANCH_ROWS", 700)
    monkeypatch.setattr(ensembles, "MIN_ROWS_PER_TASK", 1000)
    monkeypatch.setattr(histograms, "MAX_CELLS", 100)
    assert fit_and_collect_nodes(rows.repartition(5)) == baseline_nodes
    assert {
        node.tree for node in baseline_nodes if node.number >> FOREST.depth == 1
    } == set(range(FOREST.trees))


def test_boosting_on_binned_rows_matches_mllib(rows):
    model, (predictions, importances) = fit_model(
        BOOSTING, rows, DEMAND
    ), fit_mllib_reference(BOOSTING, rows)
    assert model.nodes.filter("number = 1").count() == BOOSTING.trees
    assert predicted(model.predict(rows)) == pytest.approx(predictions, abs=1e-6)
    assert list(model.importances().values()) == pytest.approx(importances, abs=1e-6)


def test_truncated_boosted_model_matches_model_trained_with_fewer_trees(rows):
    truncated_model = fit_model(BOOSTING, rows, DEMAND).first_trees(2)
    two_tree_model = fit_model(replace(BOOSTING, trees=2), rows, DEMAND)
    assert truncated_model.spec == two_tree_model.spec
    assert (
        predicted(truncated_model.predict(rows)).tolist()
        == predicted(two_tree_model.predict(rows)).tolist()
    )


def test_saved_model_without_node_table_requires_retraining(
    rows, warehouse, monkeypatch
):
    model = fit_model(FOREST, rows, DEMAND)
    model.save(warehouse, "model")
    assert sorted(load_model(warehouse, "model").nodes.collect()) == sorted(
        model.nodes.collect()
    )
    monkeypatch.setattr(model, "_store", lambda path: {"scale": 1.0})
    model.save(warehouse, "model")
    with pytest.raises(DataCheckError, match="train it again"):
        load_model(warehouse, "model")


def test_binning_keeps_all_rows_using_one_byte_per_feature(rows):
    train_df = rows.withColumnRenamed(DEMAND, "label")
    bin_edges = [np.linspace(-2, 2, 255)] * 3
    blocks = ensembles._binned(train_df, SCALARS, bin_edges, 256, 3000).collect()
    assert len(histograms.BinnedBlock.of(blocks).target) == 3000
    assert len(pickle.dumps(blocks)) < 3000 * 16


def test_forest_on_binned_rows_matches_mllib_accuracy(rows):
    spec = replace(FOREST, trees=100, depth=8)
    actual = predicted(rows.withColumnRenamed(DEMAND, "prediction"))
    model, (predictions, importances) = fit_model(
        spec, rows, DEMAND
    ), fit_mllib_reference(spec, rows)
    assert model.nodes.filter("number = 1").count() == spec.trees
    assert np.std(predicted(model.predict(rows)) - actual) == pytest.approx(
        np.std(predictions - actual), rel=0.1
    )
    assert list(model.importances().values()) == pytest.approx(importances, abs=0.05)
