"""Building load patterns by weather, occupancy, day of week and season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshed.functions.dates import is_weekend
from wattshed.functions.energy import cooling_degrees, heating_degrees, total_kwh
from wattshed.functions.stats import slope
from wattshed.operators.curves import fit_quadratics
from wattshed.operators.enrichment import with_building_and_weather
from wattshed.operators.ranking import uniform_sample
from wattshed.operators.tables import ALL
from wattshed.portfolio import Portfolio
from wattshed.slicers import Slicers
from wattshed.sources.schemas import BUILDING_DAY

# Inclusive upper bounds of the first four occupancy bands.
OCCUPANCY_EDGES = [0.2, 0.4, 0.6, 0.8]

MONTH_COLUMNS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]


def temperature_response_fit(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Fit daily energy use as a quadratic function of temperature, per building type and overall.

    Heating and cooling loads have opposite slopes, so the reported linear correlation understates the relationship.
    """
    readings = _readings_with_temperature(Portfolio(spark, data_dir), slicers)
    curves = fit_quadratics(
        readings, "building_type", F.col("temperature_f"), total_kwh(), overall=ALL
    )
    return curves.withColumnsRenamed(
        {"n": "readings", "lowest_x": "min_load_temperature_f"}
    )


def degree_day_response(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Compute each building's total heating and cooling degree days, and gas and electricity use per degree day."""
    return (
        _readings_with_temperature(Portfolio(spark, data_dir), slicers)
        .withColumns(
            {"heating_degrees": heating_degrees(), "cooling_degrees": cooling_degrees()}
        )
        .groupBy("building_id")
        .agg(
            F.count("*").alias("readings"),
            F.sum("heating_degrees").alias("heating_degree_days"),
            F.sum("cooling_degrees").alias("cooling_degree_days"),
            slope("natural_gas_kwh", "heating_degrees").alias("gas_kwh_per_hdd"),
            slope("electricity_kwh", "cooling_degrees").alias(
                "electricity_kwh_per_cdd"
            ),
        )
    )


def occupancy_load_profile(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Compute mean electricity use in five occupancy bands. The lowest-to-highest band ratio is the baseload share."""
    band = sum((F.col("occupancy") > edge).cast("int") for edge in OCCUPANCY_EDGES) + 1
    band_stats = (
        Portfolio(spark, data_dir)
        .readings_in(slicers)
        .withColumn("occupancy", F.round("occupancy_rate", 6))
        .groupBy(band.alias("band_no"))
        .agg(
            F.count("*").alias("readings"),
            F.avg("electricity_kwh").alias("avg_electricity_kwh"),
        )
    )
    top_band_avg_kwh = F.max_by("avg_electricity_kwh", "band_no").over(
        Window.partitionBy()
    )
    return band_stats.withColumn(
        "share_of_top_band", F.try_divide("avg_electricity_kwh", top_band_avg_kwh)
    )


def weekday_weekend_load(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Compare mean weekday and weekend electricity use for each building type."""
    portfolio = Portfolio(spark, data_dir)
    weekend = is_weekend("reading_date")
    electricity = F.col("electricity_kwh")
    return (
        portfolio.readings_in(slicers)
        .join(portfolio.buildings, "building_id")
        .groupBy("building_type")
        .agg(
            F.count_if(~weekend).alias("weekday_readings"),
            F.count_if(weekend).alias("weekend_readings"),
            F.avg(F.when(~weekend, electricity)).alias("weekday_avg_kwh"),
            F.avg(F.when(weekend, electricity)).alias("weekend_avg_kwh"),
        )
    )


def city_seasonality(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Compute mean daily energy use by city and month of year, and each city's range (max - min) across months."""
    portfolio = Portfolio(spark, data_dir)
    city_window = Window.partitionBy("city")
    return (
        portfolio.readings_in(slicers)
        .join(portfolio.buildings, "building_id")
        .groupBy("city", F.month("reading_date").alias("month_of_year"))
        .agg(F.avg(total_kwh()).alias("avg_daily_kwh"))
        .withColumn(
            "city_swing_kwh",
            F.max("avg_daily_kwh").over(city_window)
            - F.min("avg_daily_kwh").over(city_window),
        )
    )


def city_month_matrix(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Pivot mean daily kWh to one row per city and one column per month for a heat map."""
    month_pivot = (
        city_seasonality(spark, data_dir, slicers)
        .groupBy("city")
        .pivot("month_of_year", list(range(1, 13)))
    )
    return month_pivot.max("avg_daily_kwh").toDF("city", *MONTH_COLUMNS)


def peak_demand_by_month(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Compute mean peak demand by month of year and flag the months with the highest and lowest demand charge risk."""
    readings = Portfolio(spark, data_dir).readings_in(slicers)
    monthly_demand = readings.groupBy(
        F.month("reading_date").alias("month_of_year")
    ).agg(F.avg("peak_demand_kw").alias("avg_peak_demand_kw"))

    def is_top_ranked(order_by: Column) -> Column:
        return F.row_number().over(Window.orderBy(order_by, "month_of_year")) == 1

    return monthly_demand.select(
        "month_of_year",
        F.expr("date_format(make_date(2000, month_of_year, 1), 'MMMM')").alias(
            "month_name"
        ),
        "avg_peak_demand_kw",
        is_top_ranked(F.desc("avg_peak_demand_kw")).alias("is_riskiest"),
        is_top_ranked(F.asc("avg_peak_demand_kw")).alias("is_safest"),
    )


def weather_load_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = 6000,
    seed: int = 1,
    slicers: Slicers = Slicers(),
) -> DataFrame:
    """Draw a reproducible uniform sample of building-days, small enough for the weather and occupancy plots."""
    portfolio = Portfolio(spark, data_dir)
    plot_columns = [
        *BUILDING_DAY,
        "electricity_kwh",
        "natural_gas_kwh",
        "occupancy_rate",
    ]
    readings = portfolio.reusable(portfolio.readings_in(slicers).select(*plot_columns))
    sample = uniform_sample(readings, size, BUILDING_DAY, seed)
    return with_building_and_weather(
        sample, portfolio.buildings, portfolio.weather
    ).select(
        *BUILDING_DAY,
        "temperature_f",
        "occupancy_rate",
        "electricity_kwh",
        total_kwh().alias("total_kwh"),
    )


def _readings_with_temperature(portfolio: Portfolio, slicers: Slicers) -> DataFrame:
    readings = with_building_and_weather(
        portfolio.readings_in(slicers), portfolio.buildings, portfolio.weather
    )
    return readings.filter("temperature_f IS NOT NULL")
