"""Energy consumption rankings and trends. Energy is electricity plus natural gas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshed.functions.energy import total_kwh
from wattshed.functions.stats import growth_rate
from wattshed.operators.measures import evaluate_measures
from wattshed.operators.ranking import exact_quantiles, top_buildings
from wattshed.portfolio import Portfolio
from wattshed.slicers import Slicers
from wattshed.sources.schemas import BUILDING_DAY
from wattshed.sources.scratch import materialize

QUARTILES = {"q1_eui": 0.25, "median_eui": 0.5, "q3_eui": 0.75}


def top_consumers(
    spark: SparkSession, data_dir: str, limit: int = 10, slicers: Slicers = Slicers()
) -> DataFrame:
    """List the buildings that used the most energy."""
    portfolio = Portfolio(spark, data_dir)
    totals = (
        portfolio.readings_in(slicers)
        .groupBy("building_id")
        .agg(F.sum(total_kwh()).alias("total_kwh"))
    )
    enriched = totals.join(portfolio.buildings, "building_id")
    consumers = enriched.select(
        "building_id", "building_name", "building_type", "city", "total_kwh"
    )
    return top_buildings(consumers, "total_kwh", limit)


def top_energy_intensity(
    spark: SparkSession, data_dir: str, limit: int = 10, slicers: Slicers = Slicers()
) -> DataFrame:
    """List the buildings with the highest mean annual energy per square foot, which normalizes for building size."""
    intensities = _annual_intensities(Portfolio(spark, data_dir), slicers)
    return top_buildings(intensities, "avg_annual_eui", limit)


def intensity_spread_by_type(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Benchmark annual energy intensity within each building type and identify its best and worst building."""
    eui = F.col("avg_annual_eui")
    intensities = materialize(
        _annual_intensities(Portfolio(spark, data_dir), slicers).drop("building_name")
    )
    type_stats = intensities.groupBy("building_type").agg(
        F.count("*").alias("buildings"),
        F.avg(eui).alias("mean_eui"),
        F.min(eui).alias("min_eui"),
        F.max(eui).alias("max_eui"),
        F.min(F.struct(eui, "building_id"))["building_id"].alias("best_building_id"),
        F.min(F.struct(-eui, "building_id"))["building_id"].alias("worst_building_id"),
    )
    quartiles = (
        exact_quantiles(
            intensities,
            "avg_annual_eui",
            list(QUARTILES.values()),
            by=["building_type"],
        )
        .groupBy("building_type")
        .agg(
            *[
                F.max(F.when(F.col("fraction") == q, F.col("quantile"))).alias(name)
                for name, q in QUARTILES.items()
            ]
        )
    )
    output_cols = [
        "buildings",
        "mean_eui",
        "min_eui",
        *QUARTILES,
        "max_eui",
        "best_building_id",
        "worst_building_id",
    ]
    return type_stats.join(quartiles, "building_type").select(
        "building_type", *output_cols
    )


def monthly_energy_change(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Report the portfolio's monthly energy and the percentage change from the previous month with readings."""
    monthly_totals = _portfolio_energy(spark, data_dir, "month_start", slicers)
    lagged = monthly_totals.withColumn(
        "prior_month_kwh", F.lag("total_kwh").over(Window.orderBy("month_start"))
    )
    return lagged.withColumn(
        "mom_pct_change",
        100 * growth_rate(F.col("total_kwh"), F.col("prior_month_kwh")),
    )


def yearly_energy_change(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Report the portfolio's annual energy and the percentage change year over year and since the first year."""
    total = F.col("total_kwh")
    year_window = Window.orderBy("calendar_year")
    return _portfolio_energy(spark, data_dir, "calendar_year", slicers).withColumns(
        {
            "yoy_pct_change": 100 * growth_rate(total, F.lag(total).over(year_window)),
            "pct_change_since_first": 100
            * growth_rate(total, F.first(total).over(year_window)),
        }
    )


def rolling_30_day_average(
    spark: SparkSession, data_dir: str, readings: int = 30, slicers: Slicers = Slicers()
) -> DataFrame:
    """Compute a trailing mean of each building's electricity. The window frame counts readings, not calendar days."""
    window = (
        Window.partitionBy("building_id")
        .orderBy("reading_date")
        .rowsBetween(1 - readings, Window.currentRow)
    )
    portfolio = Portfolio(spark, data_dir)
    rolling_avg = F.avg("electricity_kwh").over(window).alias("rolling_avg_kwh")
    return slicers.rows(
        portfolio.readings.select(*BUILDING_DAY, "electricity_kwh", rolling_avg),
        portfolio.buildings,
    )


def peak_demand_ranking(
    spark: SparkSession, data_dir: str, limit: int = 10, slicers: Slicers = Slicers()
) -> DataFrame:
    """Rank the top buildings by maximum peak demand; ties share a rank."""
    readings = Portfolio(spark, data_dir).readings_in(slicers)
    peaks = readings.groupBy("building_id").agg(
        F.max("peak_demand_kw").alias("max_peak_demand_kw")
    )
    # The top N rows include every higher peak, so ranking within them gives the global rank.
    rank = F.rank().over(Window.orderBy(F.desc("max_peak_demand_kw")))
    return (
        top_buildings(peaks, "max_peak_demand_kw", limit)
        .withColumn("demand_rank", rank)
        .drop("place")
    )


def unusual_consumption_buildings(
    spark: SparkSession, data_dir: str, limit: int = 10, slicers: Slicers = Slicers()
) -> DataFrame:
    """List the buildings with the most days that the curated load flagged as statistical outliers."""
    outlier_counts = (
        Portfolio(spark, data_dir)
        .readings_in(slicers)
        .groupBy("building_id")
        .agg(
            F.count_if("is_statistical_outlier").alias("outlier_days"),
            F.count("*").alias("total_days"),
        )
        .filter("outlier_days > 0")
        .withColumn("outlier_pct", F.expr("100 * outlier_days / total_days"))
    )
    return top_buildings(outlier_counts, "outlier_days", limit)


def _portfolio_energy(
    spark: SparkSession, data_dir: str, grain: str, slicers: Slicers
) -> DataFrame:
    """Return total energy per calendar period. The result is small enough for an unpartitioned window."""
    totals = evaluate_measures(
        Portfolio(spark, data_dir), ["total_energy_kwh"], [grain], slicers
    )
    return totals.withColumnRenamed("total_energy_kwh", "total_kwh")


def _annual_intensities(portfolio: Portfolio, slicers: Slicers) -> DataFrame:
    """Return mean annual kWh per square foot for each building with a floor area. Partial years are not annualized."""
    readings = portfolio.readings_in(slicers)
    annual_totals = readings.groupBy("building_id", F.year("reading_date")).agg(
        F.sum(total_kwh()).alias("kwh")
    )
    return (
        annual_totals.groupBy("building_id")
        .agg(F.avg("kwh").alias("kwh"))
        .join(portfolio.buildings.filter("floor_area_sqft > 0"), "building_id")
        .selectExpr(
            "building_id",
            "building_name",
            "building_type",
            "kwh / floor_area_sqft AS avg_annual_eui",
        )
    )
