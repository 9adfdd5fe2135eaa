"""Train the demand and carbon models on a chronological split, and tune with time-series cross-validation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import chain, product

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wattshed.errors import DataCheckError
from wattshed.functions.stats import root_mean_squared_error
from wattshed.models.regressors import (
    GRADIENT_BOOSTING,
    LINEAR,
    RANDOM_FOREST,
    ModelSpec,
    Regressor,
    fit_model,
    fit_tree_models,
    with_predictions,
)
from wattshed.operators.evaluation import absolute_errors, error_metrics, worst_days
from wattshed.operators.features import (
    CARBON,
    CATEGORIES,
    DEMAND,
    SCALAR_FEATURES,
    filter_complete_rows,
    build_usable_features,
)
from wattshed.operators.tables import create_summary_df
from wattshed.plans.feature_tables import current_features
from wattshed.portfolio import Portfolio
from wattshed.session import map_concurrently, run_concurrently
from wattshed.sources.schemas import BUILDING_DAY
from wattshed.sources.scratch import materialize
from wattshed.sources.warehouse import Warehouse

# Candidate models for each target.
CANDIDATES = {
    DEMAND: (
        ModelSpec(LINEAR),
        ModelSpec(RANDOM_FOREST, trees=200, depth=14),
        ModelSpec(GRADIENT_BOOSTING, trees=100, depth=3, learning_rate=0.1),
    ),
    CARBON: (
        ModelSpec(LINEAR),
        ModelSpec(RANDOM_FOREST, trees=200, depth=14),
        ModelSpec(GRADIENT_BOOSTING, trees=150, depth=3, learning_rate=0.1),
    ),
}

METRICS = ["mae", "rmse", "r2", "naive_mae", "naive_rmse", "mae_gain", "rmse_gain"]
COMPARISON_SCHEMA = ", ".join(
    [
        "model_name string, train_rows bigint, test_rows bigint",
        *(f"{name} double" for name in METRICS),
        "rmse_rank int, fit_seconds double",
    ]
)
IMPORTANCE_SCHEMA = "target_name string, place int, model_name string, feature_name string, importance double"
TUNING_SCHEMA = (
    "place int, trees int, depth int, learning_rate double, folds int, mean_rmse double, worst_rmse double, "
    "is_best boolean, test_rmse double, naive_test_rmse double"
)


@dataclass(frozen=True)
class CandidateResult:
    """A fitted candidate model with its predictions and metrics on the test split."""

    model: Regressor
    scored: DataFrame
    metrics: Row


def demand_model_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the three electricity models, compare them with a naive last-value baseline, and save the best."""
    return train_and_compare(
        Portfolio(spark, data_dir),
        Warehouse(spark, output_dir),
        DEMAND,
        CANDIDATES[DEMAND],
    )


def carbon_model_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the three carbon models, compare them with a naive last-value baseline, and save the best."""
    return train_and_compare(
        Portfolio(spark, data_dir),
        Warehouse(spark, output_dir),
        CARBON,
        CANDIDATES[CARBON],
    )


def get_candidate_spec(target: str, kind: str) -> ModelSpec:
    """Return the default model spec for the given target and model kind."""
    specs = {spec.kind: spec for spec in CANDIDATES[target]}
    if kind not in specs:
        raise ValueError(f"unknown model {kind!r}; choose from {list(specs)}")
    return specs[kind]


def train_and_compare(
    portfolio: Portfolio, warehouse: Warehouse, target: str, specs: Sequence[ModelSpec]
) -> DataFrame:
    """Fit the candidates concurrently and return their comparison, which is empty if either split is empty.

    Reads the warehouse's feature table, building it first if it is missing or stale. Saves the lowest-RMSE model to
    ``models/<target>``, and writes its top features, its highest-error days and the comparison under ``reports/``.
    """
    spark, specs = portfolio.spark, list(dict.fromkeys(specs))
    features = current_features(portfolio, warehouse, target)
    train = filter_complete_rows(features, "train")
    test = filter_complete_rows(features, "test")
    train_count, test_count = run_concurrently(
        spark,
        lambda: _validate_and_count_rows(train),
        lambda: _validate_and_count_rows(test),
    )

    def fit_and_evaluate(spec_group: tuple[ModelSpec, ...]) -> list[CandidateResult]:
        prediction_columns = [f"prediction_{index}" for index in range(len(spec_group))]
        base_columns = [*BUILDING_DAY, target, "lag_1"]
        if spec_group[0].kind == LINEAR:
            models = [fit_model(spec_group[0], train, target)]
            predictions = models[0].predict(test, prediction_columns[0])
        else:
            models = fit_tree_models(spec_group, train, target)
            predictions = with_predictions(models, test, prediction_columns)
        materialized = materialize(
            predictions.select(*base_columns, *prediction_columns)
        )
        scored_dfs = [
            materialized.select(*base_columns, F.col(name).alias("prediction"))
            for name in prediction_columns
        ]
        return [
            CandidateResult(model, df, error_metrics(df, target).first())
            for model, df in zip(models, scored_dfs)
        ]

    # Group the tree models so that they share feature scans during both fitting and scoring.
    spec_groups = [(spec,) for spec in specs if spec.kind == LINEAR] + [
        tuple(spec for spec in specs if spec.kind != LINEAR)
    ]
    results_by_group = map_concurrently(
        spark,
        fit_and_evaluate,
        filter(None, spec_groups) if train_count and test_count else (),
    )
    results = sorted(
        chain(*results_by_group.values()),
        key=lambda result: (result.metrics.rmse, result.model.spec.kind),
    )
    if results:
        best = results[0]
        run_concurrently(
            spark,
            lambda: best.model.save(warehouse, f"models/{target}"),
            lambda: warehouse.write(
                f"reports/{target}_top_features", top_features(spark, [best.model])
            ),
            lambda: warehouse.write(
                f"reports/{target}_worst_days",
                worst_days(absolute_errors(best.scored, target)),
            ),
        )
    rows = []
    for rank, result in enumerate(results, start=1):
        metric_values = [result.metrics[name] for name in METRICS]
        rows.append(
            (
                result.model.spec.kind,
                train_count,
                test_count,
                *metric_values,
                rank,
                result.model.fit_seconds,
            )
        )
    comparison = create_summary_df(spark, rows, COMPARISON_SCHEMA)
    return warehouse.write(f"reports/{target}_model_comparison", comparison).drop(
        "fit_seconds"
    )


def top_features(
    spark: SparkSession, models: Sequence[Regressor], limit: int = 12
) -> DataFrame:
    """Return each model's most important features, breaking ties by feature name."""
    rows = []
    for model in models:
        ranked = sorted(
            model.importances().items(), key=lambda entry: (-entry[1], entry[0])
        )[:limit]
        rows += [
            (model.target, rank, model.spec.kind, *entry)
            for rank, entry in enumerate(ranked, start=1)
        ]
    return create_summary_df(spark, rows, IMPORTANCE_SCHEMA)


def demand_model_tuning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tree_counts: Sequence[int] = (25, 50, 100),
    depths: Sequence[int] = (3, 5),
    learning_rates: Sequence[float] = (0.1, 0.3),
) -> DataFrame:
    """Grid-search boosting hyperparameters for the demand model, rank them by validation RMSE, and save the best.

    The default grid includes the standard model. Validation uses an expanding window: each training year after the
    first is predicted from all earlier years. The test split is only used to evaluate the refitted best model, which
    becomes the demand model in ``output_dir`` for scoring and forecasts. A boosted model can be truncated to its first
    N trees, so one fit covers all tree counts, and the fits within a fold share their scans of its rows.
    """
    portfolio = Portfolio(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    features = materialize(build_usable_features(portfolio, DEMAND))
    train = filter_complete_rows(features, "train")
    year = F.year("reading_date")
    validation_years = sorted(
        row[0] for row in train.select(year).distinct().collect()
    )[1:]
    max_tree_specs = [
        ModelSpec(GRADIENT_BOOSTING, max(tree_counts), *params)
        for params in product(depths, learning_rates)
    ]
    grid = [
        replace(spec, trees=num_trees)
        for spec, num_trees in product(max_tree_specs, sorted(tree_counts))
    ]

    def evaluate_fold(validation_year: int) -> dict[ModelSpec, float]:
        full_models = fit_tree_models(
            max_tree_specs, train.filter(year < validation_year), DEMAND
        )
        models = [
            model.first_trees(num_trees)
            for model, num_trees in product(full_models, sorted(tree_counts))
        ]
        prediction_columns = [f"prediction_{index}" for index in range(len(models))]
        scored = with_predictions(
            models, train.filter(year == validation_year), prediction_columns
        )
        return dict(
            zip(
                grid,
                scored.agg(
                    *(
                        root_mean_squared_error(DEMAND, name)
                        for name in prediction_columns
                    )
                ).first(),
            )
        )

    fold_results = map_concurrently(
        spark, evaluate_fold, validation_years if grid else []
    )
    rmses_by_spec = {
        spec: [fold[spec] for fold in fold_results.values()]
        for spec in grid
        if fold_results
    }
    rows = []
    for rank, spec in enumerate(
        sorted(rmses_by_spec, key=lambda spec: sum(rmses_by_spec[spec])), start=1
    ):
        test_metrics = (None, None)
        if rank == 1:
            best_model = fit_model(spec, train, DEMAND)
            best_model.save(warehouse, f"models/{DEMAND}")
            scored = best_model.predict(filter_complete_rows(features, "test"))
            test_metrics = (
                error_metrics(scored, DEMAND).select("rmse", "naive_rmse").first()
            )
        fold_rmses = rmses_by_spec[spec]
        validation_metrics = (
            len(fold_rmses),
            sum(fold_rmses) / len(fold_rmses),
            max(fold_rmses),
        )
        rows.append(
            (
                rank,
                spec.trees,
                spec.depth,
                spec.learning_rate,
                *validation_metrics,
                rank == 1,
                *test_metrics,
            )
        )
    return warehouse.write(
        f"reports/{DEMAND}_tuning", create_summary_df(spark, rows, TUNING_SCHEMA)
    )


def _validate_and_count_rows(df: DataFrame) -> int:
    """Count the rows, and fail if a model input is null in any of them."""
    null_checks = ", ".join(
        f"{name} IS NULL" for name in [*SCALAR_FEATURES, *CATEGORIES]
    )
    row_count, null_row_count = df.selectExpr(
        "count(*)", f"count_if(greatest({null_checks}))"
    ).first()
    if null_row_count:
        raise DataCheckError(f"{null_row_count} rows have a null model input")
    return row_count
