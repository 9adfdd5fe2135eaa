"""Tests for the intermediate data that training leaves in the shared checkpoint directory."""

from pathlib import Path
from urllib.parse import urlparse

from tests.portfolios import day
from wattshed.models.regressors import GRADIENT_BOOSTING, ModelSpec, fit_model
from wattshed.operators.features import (
    CARBON,
    DEMAND,
    USAGE_FEATURES,
    build_usable_features,
    build_usable_features_by_target,
)
from wattshed.operators.tables import create_summary_df
from wattshed.portfolio import Portfolio
from wattshed.sources.schemas import BUILDING_DAY
from wattshed.sources.scratch import get_checkpoint_dir


def test_features_for_both_targets_materialize_only_reading_columns(
    spark, awkward_dir, monkeypatch
):
    portfolio = Portfolio(spark, awkward_dir)
    materialized_columns = []
    original_reusable = portfolio.reusable
    monkeypatch.setattr(
        portfolio,
        "reusable",
        lambda df: materialized_columns.append(set(df.columns))
        or original_reusable(df),
    )
    features_by_target = build_usable_features_by_target(portfolio)
    assert materialized_columns == [{*BUILDING_DAY, DEMAND, CARBON, *USAGE_FEATURES}]
    for target, features_df in features_by_target.items():
        assert (
            sorted(features_df.collect())
            == sorted(build_usable_features(portfolio, target).collect())
            != []
        )


def test_long_boosting_run_leaves_no_rdd_checkpoints(spark):
    rows = [("B1", day(n), n * 1.0, n**0.5) for n in range(100)]
    train_df = create_summary_df(
        spark,
        rows,
        f"building_id string, reading_date date, lag_1 double, {DEMAND} double",
    )
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    existing_checkpoints = set(checkpoint_dir.rglob("rdd-*"))
    model = fit_model(ModelSpec(GRADIENT_BOOSTING, 52, 1, 0.1), train_df, DEMAND)
    assert model.nodes.filter("number = 1").count() == 52
    assert set(checkpoint_dir.rglob("rdd-*")) <= existing_checkpoints
