"""Grid search candidates must share passes over the data without affecting each other's fitted models."""

from tests.portfolios import day
from wattshed.models import ensembles
from wattshed.models.regressors import (
    GRADIENT_BOOSTING,
    ModelSpec,
    fit_model,
    fit_tree_models,
    with_predictions,
)
from wattshed.operators.features import DEMAND
from wattshed.operators.tables import create_summary_df
from wattshed.plans import training


def test_joint_fit_and_predict_matches_standalone_models(spark, monkeypatch):
    rows = [
        ("B1", day(n), n % 13 * 1.0, n % 7 * 1.0, n % 13 * (n % 7) + n % 5 / 3)
        for n in range(500)
    ]
    schema = f"building_id string, reading_date date, lag_1 double, lag_7 double, {DEMAND} double"
    df = create_summary_df(spark, rows, schema)
    specs = [
        ModelSpec(GRADIENT_BOOSTING, 3, 1, 0.1),
        ModelSpec(GRADIENT_BOOSTING, 4, 3, 0.3),
    ]
    standalone_predictions = [
        [row.prediction for row in fit_model(spec, df, DEMAND).predict(df).collect()]
        for spec in specs
    ]
    monkeypatch.setattr(ensembles, "PASSES_PER_REFRESH", 2)
    monkeypatch.setattr(ensembles, "REFRESHES_PER_LINEAGE", 3)
    joint_predictions = with_predictions(
        fit_tree_models(specs, df, DEMAND), df, ["first", "second"]
    ).collect()
    assert [
        [row[name] for row in joint_predictions] for name in ("first", "second")
    ] == standalone_predictions


def test_grid_search_bins_features_once_per_fold_and_once_for_best_model(
    spark, small_dir, monkeypatch
):
    row_counts = []
    original_binned = ensembles._binned
    monkeypatch.setattr(
        ensembles,
        "_binned",
        lambda *args: row_counts.append(args[-1]) or original_binned(*args),
    )
    results = training.demand_model_tuning(
        spark, small_dir, tree_counts=(1,), depths=(1,)
    ).collect()
    assert [row.folds for row in results] == [3, 3]
    assert len(row_counts) == len(set(row_counts)) == 4
