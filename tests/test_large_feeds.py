"""Tests for optimizations that limit task memory and shuffle size, with every feed treated as large."""

import re
from datetime import date

import numpy as np
import pytest

from tests.compare import assert_same_rows
from wattshed.models.kernels import BoxScorer, grow_isolation_trees
from wattshed.operators import cleaning
from wattshed.portfolio import Portfolio
from wattshed.sources import inputs
from wattshed.streaming.incremental import IncrementalCuration


@pytest.fixture(autouse=True)
def every_feed_is_large(monkeypatch):
    monkeypatch.setattr(inputs, "SMALL_FEED_BYTES", 0, raising=False)


def get_physical_plan(df):
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


def get_shuffle_keys(df):
    return re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", get_physical_plan(df))


def test_task_count_scales_with_feed_size(spark, awkward_dir, monkeypatch):
    default_task_count = Portfolio(spark, awkward_dir).tasks
    monkeypatch.setattr(inputs, "BYTES_PER_TASK", 10)
    assert Portfolio(spark, awkward_dir).tasks > default_task_count > 0


def test_readings_are_joined_to_batch_ids_in_one_shuffle(spark, awkward_dir, warehouse):
    portfolio = Portfolio(spark, awkward_dir)
    curation = IncrementalCuration(portfolio, warehouse)
    feed_df = portfolio.raw["fact_energy"]
    is_first_batch = feed_df.received_at < date(2024, 1, 2).isoformat()
    curation.apply(feed_df.filter(is_first_batch), 1)
    curation.apply(feed_df.filter(~is_first_batch), 2)
    assert get_shuffle_keys(curation.readings()) == ["building_id"]
    assert_same_rows(
        curation.readings().select(*cleaning.READING_COLUMNS).collect(),
        portfolio.readings.collect(),
    )


def test_one_hot_features_share_leaf_lookup_table_and_match_tree_scores():
    rng = np.random.default_rng(5)
    points = np.column_stack(
        [rng.normal(size=(4000, 2)), np.eye(18)[rng.integers(0, 18, 4000)]]
    )
    trees = grow_isolation_trees(points, 200, 256, 42)
    scorer = BoxScorer.of(trees, 20)
    assert len(scorer._tables(points)) == 3
    assert scorer(points) == pytest.approx(trees(points), rel=1e-12)
