"""Energy cost reports: daily costs, monthly bills and building rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.operators.enrichment import build_daily_table, compute_monthly_bills
from wattshed.operators.measures import evaluate_measures
from wattshed.operators.ranking import top_buildings
from wattshed.portfolio import Portfolio
from wattshed.slicers import Slicers


def daily_analysis_table(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Enrich each daily reading with building attributes, weather, tariffs, carbon, cost and intensity.

    The daily cost excludes the monthly demand charge, which cannot be allocated across days.
    """
    portfolio = Portfolio(spark, data_dir)
    readings = portfolio.readings_in(slicers)
    return build_daily_table(
        readings,
        portfolio.buildings,
        portfolio.weather,
        portfolio.tariffs,
        portfolio.factors,
        portfolio.period,
    )


def monthly_cost_table(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Compute each building's monthly bill, with the demand charge billed once on the month's peak."""
    portfolio = Portfolio(spark, data_dir)
    return compute_monthly_bills(portfolio.readings_in(slicers), portfolio.tariffs)


def top_cost_buildings(
    spark: SparkSession, data_dir: str, limit: int = 10, slicers: Slicers = Slicers()
) -> DataFrame:
    """Return the buildings with the highest total cost (energy cost plus demand charges)."""
    return top_buildings(
        _building_costs(Portfolio(spark, data_dir), slicers), "total_cost", limit
    )


def top_cost_per_sqft(
    spark: SparkSession, data_dir: str, limit: int = 10, slicers: Slicers = Slicers()
) -> DataFrame:
    """Return the buildings with the highest cost per square foot, which are rarely the largest ones."""
    costs = _building_costs(Portfolio(spark, data_dir), slicers).filter(
        "cost_per_sqft IS NOT NULL"
    )
    return top_buildings(costs, "cost_per_sqft", limit)


def _building_costs(portfolio: Portfolio, slicers: Slicers) -> DataFrame:
    """Compute total cost and cost per square foot for each building with a tariff in at least one month."""
    cost_per_sqft = F.when(
        F.col("floor_area_sqft") > 0, F.try_divide("total_cost", "floor_area_sqft")
    )
    return (
        evaluate_measures(portfolio, ["total_cost"], ["building_id"], slicers)
        .filter("total_cost IS NOT NULL")
        .join(portfolio.buildings, "building_id")
        .select(
            "building_id",
            "building_name",
            "city",
            "total_cost",
            cost_per_sqft.alias("cost_per_sqft"),
        )
    )
