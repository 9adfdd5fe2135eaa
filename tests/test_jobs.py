"""Tests for the refresh job, dashboard export and CLI."""

import pytest
from wattshed import cli
from wattshed.errors import DataCheckError
from wattshed.models.regressors import LINEAR, ModelSpec
from wattshed.operators.features import CARBON, DEMAND
from wattshed.plans import mart
from wattshed.plans.catalog import discover_plans
from wattshed.plans.statements import SQL_DIR
from wattshed.portfolio import Portfolio

LINEAR_ONLY = dict.fromkeys([DEMAND, CARBON], [ModelSpec(LINEAR)])
PLANS_NEEDING_OTHER_INPUT = {"load_staging_csv", "query_curated", "refresh"}
PLANS_WITHOUT_SQL = [
    name
    for name in discover_plans()
    if not (SQL_DIR / f"{name}.sql").exists() and name not in PLANS_NEEDING_OTHER_INPUT
]


def test_export_with_duplicate_dimension_key_is_not_published(
    spark, awkward_dir, warehouse
):
    buildings_df = Portfolio(spark, awkward_dir).buildings
    with pytest.raises(DataCheckError, match="repeated_keys"):
        mart.export_tables(
            warehouse, {"dim_building": buildings_df.union(buildings_df)}
        )
    assert not warehouse.has(mart.MART_PATH)


def test_cli_passes_options_and_filters(spark, awkward_dir, output_dir):
    options = "--measures readings --by building_id --years 2024 --building-ids ONEDAY NEVER_REPORTED".split()
    cli.main(["measure_report", awkward_dir, *options, "--save-parquet", output_dir])
    assert spark.read.parquet(output_dir).collect() == [("ONEDAY", 1)]


def test_cli_help_lists_every_plan():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in discover_plans())
