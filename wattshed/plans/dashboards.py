"""Datasets for the dashboard pages. Shared measure definitions keep the pages consistent."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.dates import month_start
from wattshed.operators.measures import (
    GROWTH_LAG_MONTHS,
    MEASURE_DEFINITIONS,
    evaluate_measures,
)
from wattshed.operators.ranking import top_buildings, with_rank
from wattshed.operators.tables import ALL, union_all
from wattshed.plans.anomaly_reports import stored_flags
from wattshed.portfolio import Portfolio
from wattshed.slicers import Slicers
from wattshed.sources.schemas import BUILDING_MONTH, EMERGENCY
from wattshed.sources.scratch import materialize

# Default date range for the cost page. It starts and ends partway through a billing month.
COST_PAGE_SLICERS = Slicers(first_date=date(2020, 3, 15), last_date=date(2024, 9, 14))

# Measures that depend only on the readings selected by the slicers.
LEVEL_MEASURES = tuple(
    name
    for name, measure in MEASURE_DEFINITIONS.items()
    if {"flags", *GROWTH_LAG_MONTHS}.isdisjoint(measure.needs)
)


def measure_report(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = LEVEL_MEASURES,
    by: Sequence[str] = ("building_type", "calendar_year", "quarter_of_year"),
    slicers: Slicers = Slicers(),
    subtotals: bool = False,
    flags_dir: str | None = None,
) -> DataFrame:
    """Evaluate measures for the given grouping and slicers. Defaults to a quarterly report by building type."""
    return evaluate_measures(
        Portfolio(spark, data_dir),
        measures,
        by,
        slicers,
        subtotals,
        flags=stored_flags(spark, flags_dir),
    )


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six executive KPIs for every year and city slicer combination in one pass."""
    kpis = [
        "total_energy_kwh",
        "total_carbon_kg",
        "total_cost",
        "energy_intensity",
        "renewable_share",
        "yoy_growth",
    ]
    return evaluate_measures(
        Portfolio(spark, data_dir), kpis, by=["calendar_year", "city"], subtotals=True
    ).select(
        F.coalesce(F.col("calendar_year").cast("string"), F.lit(ALL)).alias(
            "year_slicer"
        ),
        F.coalesce("city", F.lit(ALL)).alias("city_slicer"),
        *kpis,
    )


def building_type_measures(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Compute the energy and carbon measures for each building type.

    Missing emission factors default to 0, so electricity and gas emissions always sum to the total.
    """
    measures = [
        "total_energy_kwh",
        "avg_daily_kwh",
        "peak_demand_kw",
        "electricity_carbon_kg",
        "gas_carbon_kg",
        "total_carbon_kg",
        "avoided_carbon_kg",
        "energy_intensity",
        "carbon_intensity",
        "renewable_share",
    ]
    return evaluate_measures(
        Portfolio(spark, data_dir),
        measures,
        ["building_type"],
        slicers,
        missing_factor=0.0,
    )


def sliced_cost_measures(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("city",),
    slicers: Slicers = COST_PAGE_SLICERS,
) -> DataFrame:
    """Evaluate the cost measures for the given slicers. Partial months still incur a full demand charge."""
    measures = ["readings", "energy_cost", "demand_cost", "total_cost", "cost_per_sqft"]
    return evaluate_measures(Portfolio(spark, data_dir), measures, by, slicers)


def energy_growth_measures(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Compute each building's monthly energy use with month-over-month and year-over-year growth."""
    measures = ["total_energy_kwh", "mom_growth", "yoy_growth"]
    monthly_usage = evaluate_measures(
        Portfolio(spark, data_dir), measures, BUILDING_MONTH, slicers
    )
    return monthly_usage.withColumnRenamed("total_energy_kwh", "total_kwh")


def weekly_trend_by_type(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Aggregate energy use by building type and ISO week."""
    measures = ["total_energy_kwh", "days_with_readings", "avg_daily_kwh"]
    return evaluate_measures(
        Portfolio(spark, data_dir), measures, ["building_type", "week_start"], slicers
    ).selectExpr(
        "building_type",
        "week_start",
        "extract(YEAROFWEEK FROM week_start) AS iso_year",
        "weekofyear(week_start) AS iso_week",
        "total_energy_kwh AS total_kwh",
        "days_with_readings",
        "avg_daily_kwh",
    )


def building_scorecard(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Rank buildings by energy use, with intensities, building and portfolio renewable share, and avoided carbon."""
    display_measures = [
        "total_carbon_kg",
        "energy_intensity",
        "carbon_intensity",
        "renewable_share",
    ]
    measures = [
        "total_energy_kwh",
        *display_measures,
        "avoided_carbon_kg",
        "total_renewable_kwh",
        "total_electricity_kwh",
    ]
    scorecards = materialize(
        evaluate_measures(
            Portfolio(spark, data_dir), measures, ["building_id"], slicers
        )
    )
    portfolio_share = scorecards.agg(
        F.try_divide(F.sum("total_renewable_kwh"), F.sum("total_electricity_kwh"))
    ).scalar()
    # Round totals to the watt-hour so that floating-point summation order cannot break a tie.
    return with_rank(scorecards, -F.round("total_energy_kwh", 3), "energy_rank").select(
        "building_id",
        "total_energy_kwh",
        "energy_rank",
        *display_measures,
        portfolio_share.alias("portfolio_renewable_share"),
        "avoided_carbon_kg",
    )


def building_monthly_detail(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Return monthly energy, peak demand and maintenance metrics for each building.

    Readings and tickets are aggregated by month before the join to avoid double counting from fan-out.
    """
    portfolio = Portfolio(spark, data_dir)
    monthly_usage = evaluate_measures(
        portfolio,
        ["readings", "total_energy_kwh", "peak_demand_kw"],
        BUILDING_MONTH,
        slicers,
    )
    monthly_maintenance = (
        slicers.rows(portfolio.tickets, portfolio.buildings, day="maintenance_date")
        .groupBy("building_id", month_start("maintenance_date").alias("month_start"))
        .agg(
            F.count("*").alias("tickets"),
            F.count_if(F.col("issue_type") == EMERGENCY).alias("emergency_tickets"),
            F.sum("downtime_hours").alias("downtime_hours"),
            F.sum("maintenance_cost").alias("maintenance_cost"),
        )
        .join(portfolio.buildings.select("building_id"), "building_id")
    )
    return (
        monthly_usage.withColumnRenamed("total_energy_kwh", "total_kwh")
        .join(monthly_maintenance, BUILDING_MONTH, "full")
        .fillna(0, ["readings", "tickets", "emergency_tickets"])
    )


def investigation_priorities(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Combine the top-N rankings by energy, cost and outlier days. Buildings in all three have the highest priority."""
    portfolio = Portfolio(spark, data_dir)
    totals = materialize(
        evaluate_measures(
            portfolio,
            ["total_energy_kwh", "total_cost", "outlier_days"],
            ["building_id"],
        )
    )
    rankings = {
        "energy_place": top_buildings(totals, "total_energy_kwh", limit),
        "cost_place": top_buildings(
            totals.filter("total_cost IS NOT NULL"), "total_cost", limit
        ),
        "outlier_place": top_buildings(
            totals.filter("outlier_days > 0"), "outlier_days", limit
        ),
    }
    building_ranks = (
        union_all(
            df.select("building_id", F.col("place").alias(name))
            for name, df in rankings.items()
        )
        .groupBy("building_id")
        .agg(
            *[F.max(name).alias(name) for name in rankings],
            F.count("*").cast("int").alias("list_count"),
        )
    )
    # Safe to broadcast: building_ranks has at most 3 * limit rows.
    return portfolio.buildings.select("building_id", "building_type", "city").join(
        F.broadcast(building_ranks), "building_id"
    )
