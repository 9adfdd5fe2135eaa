import inspect

import numpy as np
import pandas as pd
import pytest
from wattshed.models.least_squares import fit_least_squares
from wattshed.models.regressors import (
    GRADIENT_BOOSTING,
    LINEAR,
    RANDOM_FOREST,
    ModelSpec,
    build_estimator,
)
from wattshed.operators.features import CARBON, DEMAND
from wattshed.operators.tables import create_summary_df
from wattshed.plans import training

# Smaller than the default models, for tests that check model handling rather than accuracy.
QUICK_SPECS = (
    ModelSpec(LINEAR),
    ModelSpec(RANDOM_FOREST, trees=10, depth=6),
    ModelSpec(GRADIENT_BOOSTING, trees=5, depth=3, learning_rate=0.1),
)


def predict_with_numpy(pdf, test_year):
    """Fit NumPy least squares on all earlier years and return the test year's rows with predictions and errors."""
    train = pdf[pdf.year < test_year]
    test = pdf[pdf.year == test_year]
    weights = np.linalg.lstsq(np.stack(train.x), train.actual, rcond=None)[0]
    predicted = np.stack(test.x) @ weights
    return test.assign(predicted=predicted, error=abs(test.actual - predicted))


def test_least_squares_recovers_coefficients_and_detects_collinearity(spark):
    points = (
        np.random.default_rng(0).normal([2000, 0], [10, 1], size=(30_000, 2)).tolist()
    )
    df = create_summary_df(
        spark,
        [(a, b, 3 * a - 2 * b + 7) for a, b in points],
        "a double, b double, y double",
    )
    df = df.repartitionByRange(2, "a")
    fit = fit_least_squares(df, ["a", "b"], "y")
    assert (fit.rows, fit.is_unique) == (30_000, True)
    assert [fit.intercept, *fit.coefficients] == pytest.approx([7, 3, -2], abs=1e-6)
    collinear_fit = fit_least_squares(df, ["a", "b", "b", "0.1D"], "y")
    assert not collinear_fit.is_unique
    assert collinear_fit.coefficients == pytest.approx([3, -1, -1, 0], abs=1e-6)
    assert fit_least_squares(df.limit(0), ["a"], "y") is None


def test_least_squares_recovers_effects_of_two_categorical_columns(spark):
    rng = np.random.default_rng(1)
    kind_effects = rng.normal(0, 5, 3)
    town_effects = rng.normal(0, 5, 40)
    samples = zip(
        rng.normal(size=2000), rng.integers(0, 3, 2000), rng.integers(0, 40, 2000)
    )
    rows = [
        (
            x + town,
            f"k{kind}",
            f"t{town}",
            2 * (x + town) + kind_effects[kind] + town_effects[town],
        )
        for x, kind, town in samples
    ]
    df = create_summary_df(spark, rows, "x double, kind string, town string, y double")
    fit = fit_least_squares(df, ["x"], "y", ["kind", "town"])
    assert fit.is_unique and fit.coefficients == pytest.approx([2])
    kind_estimates, town_estimates = fit.effects.values()
    predictions = [
        fit.intercept + 2 * x + kind_estimates[kind] + town_estimates[town]
        for x, kind, town, _ in rows
    ]
    assert predictions == pytest.approx([row[-1] for row in rows])


def test_default_hyperparameters_match_docs_and_are_in_tuning_grid(spark):
    for target, boosting_trees in ((DEMAND, 100), (CARBON, 150)):
        forest, boosting = (
            build_estimator(training.get_candidate_spec(target, kind))
            for kind in (RANDOM_FOREST, GRADIENT_BOOSTING)
        )
        assert (forest.getNumTrees(), forest.getMaxDepth(), forest.getBootstrap()) == (
            200,
            14,
            True,
        )
        assert (
            boosting.getMaxIter(),
            boosting.getMaxDepth(),
            boosting.getStepSize(),
        ) == (boosting_trees, 3, 0.1)
        assert forest.getSeed() == boosting.getSeed() == 42
    grid = inspect.signature(training.demand_model_tuning).parameters
    assert (
        100 in grid["tree_counts"].default
        and 3 in grid["depths"].default
        and 0.1 in grid["learning_rates"].default
    )
