"""Enrich readings with weather, tariffs, emission factors and labels.

All lookups are left joins on a key that is unique on the right side, so they never drop or duplicate a reading.
Buildings, tariffs and weather grow with the portfolio and have no join hint: Spark broadcasts them while they are
small and falls back to a shuffle join otherwise. Emission factors are aggregated to one row per year or per day of
the reporting period, which bounds their size, before being broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattshed.functions import energy
from wattshed.functions.dates import day_bitmask, month_start
from wattshed.functions.stats import holds, alias_columns
from wattshed.period import Period
from wattshed.sources.schemas import (
    BUILDING_DAY,
    BUILDING_MONTH,
    GAS_SOURCE,
    GRID_SOURCE,
)


def with_weather(df: DataFrame, weather: DataFrame) -> DataFrame:
    """Add temperature and humidity, joining on ``city`` and ``reading_date``."""
    lookup = weather.select(
        "city",
        F.col("weather_date").alias("reading_date"),
        "temperature_f",
        "humidity_pct",
    )
    return df.join(lookup, ["city", "reading_date"], "left")


def with_building_and_weather(
    readings: DataFrame, buildings: DataFrame, weather: DataFrame
) -> DataFrame:
    """Add building attributes and the daily weather for the building's city."""
    return with_weather(readings.join(buildings, "building_id", "left"), weather)


def with_tariff(df: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Add prices and the demand charge, joining on ``building_id`` and ``month_start``."""
    return df.join(tariffs, BUILDING_MONTH, "left")


def labelled_days(labels: DataFrame) -> DataFrame:
    """Return the distinct building-days that staff confirmed as faults."""
    return labels.select(
        "building_id", F.col("anomaly_date").alias("reading_date")
    ).distinct()


def with_fault_label(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``is_labelled``: whether the building-day is a confirmed fault."""
    confirmed_faults = labelled_days(labels).withColumn("is_labelled", F.lit(True))
    return df.join(confirmed_faults, BUILDING_DAY, "left").withColumn(
        "is_labelled", F.isnotnull("is_labelled")
    )


def yearly_factors(factors: DataFrame, period: Period) -> DataFrame:
    """Return one row per ``factor_year`` in the period with the emission factors dated 1 January."""
    year = F.year("effective_date")
    return (
        factors.filter(
            (F.dayofyear("effective_date") == 1)
            & year.between(period.start.year, period.end.year)
        )
        .groupBy(year.alias("factor_year"))
        .agg(*alias_columns(_factor_per_source("grid_factor", "gas_factor")))
    )


def with_factors(
    df: DataFrame, factors: DataFrame, period: Period, date_col: str
) -> DataFrame:
    """Add the ``grid_factor`` and ``gas_factor`` for the year of ``date_col``."""
    factors_by_year = F.broadcast(yearly_factors(factors, period))
    return (
        df.withColumn("factor_year", F.year(date_col))
        .join(factors_by_year, "factor_year", "left")
        .drop("factor_year")
    )


def with_effective_factors(
    readings: DataFrame, factors: DataFrame, period: Period
) -> DataFrame:
    """Add each source's emission factor as of the reading date, and the latest of their effective dates.

    Each factor is exploded over its effective date range, which turns the as-of lookup into an equi-join.
    """
    next_effective_date = F.lead("effective_date").over(
        Window.partitionBy("energy_source").orderBy("effective_date")
    )
    factors_by_day = (
        factors.filter(F.col("energy_source").isin(GRID_SOURCE, GAS_SOURCE))
        .withColumn("first_day", F.greatest("effective_date", F.lit(period.start)))
        .withColumn(
            "last_day", F.least(F.date_sub(next_effective_date, 1), F.lit(period.end))
        )
        .filter("first_day <= last_day")
        .withColumn("reading_date", F.explode(F.sequence("first_day", "last_day")))
        .groupBy("reading_date")
        .agg(
            *alias_columns(
                _factor_per_source("grid_factor_in_force", "gas_factor_in_force")
            ),
            F.max("effective_date").alias("last_factor_change"),
        )
    )
    return readings.join(F.broadcast(factors_by_day), "reading_date", "left")


def build_daily_table(
    readings: DataFrame,
    buildings: DataFrame,
    weather: DataFrame,
    tariffs: DataFrame,
    factors: DataFrame,
    period: Period,
) -> DataFrame:
    """Enrich readings with building attributes, weather and prices, and compute daily carbon, cost and intensity."""
    priced_df = with_tariff(
        readings.withColumn("month_start", month_start("reading_date")), tariffs
    )
    enriched_df = with_factors(
        with_building_and_weather(priced_df, buildings, weather),
        factors,
        period,
        "reading_date",
    )
    return enriched_df.select(
        *readings.columns,
        *[name for name in buildings.columns if name != "building_id"],
        "temperature_f",
        "humidity_pct",
        "electricity_price",
        "gas_price",
        energy.grid_kwh().alias("grid_electricity_kwh"),
        energy.carbon_kg().alias("carbon_kg"),
        energy.energy_cost().alias("daily_energy_cost"),
        energy.total_kwh().alias("total_kwh"),
        F.try_divide(energy.total_kwh(), "floor_area_sqft").alias(
            "energy_use_intensity"
        ),
    )


def aggregate_building_months(
    readings: DataFrame, *extra_keys: Column, also: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate readings by building and month, the grain at which prices and emission factors are constant.

    Joins at this grain are about thirty times smaller than at daily grain. ``also`` lists additional aggregates.
    """
    return readings.groupBy(
        "building_id", month_start("reading_date").alias("month_start"), *extra_keys
    ).agg(
        F.count("*").alias("readings"),
        *[
            F.sum(name).alias(name)
            for name in ("electricity_kwh", "natural_gas_kwh", "renewable_kwh")
        ],
        F.max("peak_demand_kw").alias("peak_demand_kw"),
        F.count_if("is_statistical_outlier").alias("outlier_days"),
        F.bit_or(day_bitmask("reading_date")).alias("day_bits"),
        *also,
    )


def building_days(readings: DataFrame, *extra_cols: Column) -> DataFrame:
    """Project each reading to the ``aggregate_building_months`` schema.

    Grouping by day would buffer every row without reducing the row count.
    """
    return readings.select(
        "building_id",
        month_start("reading_date").alias("month_start"),
        F.lit(1).cast("long").alias("readings"),
        "electricity_kwh",
        "natural_gas_kwh",
        "renewable_kwh",
        "peak_demand_kw",
        holds(F.col("is_statistical_outlier")).cast("long").alias("outlier_days"),
        day_bitmask("reading_date").alias("day_bits"),
        *extra_cols,
    )


def compute_monthly_bills(readings: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Compute each building's monthly bill: energy at that month's prices plus one charge on peak demand."""
    return with_tariff(aggregate_building_months(readings), tariffs).select(
        *BUILDING_MONTH,
        energy.energy_cost().alias("energy_cost"),
        "peak_demand_kw",
        "demand_charge",
        energy.demand_cost().alias("demand_cost"),
        (energy.energy_cost() + energy.demand_cost()).alias("total_cost"),
    )


def _factor_per_source(grid_alias: str, gas_alias: str) -> dict[str, Column]:
    return {
        name: F.max(F.when(F.col("energy_source") == source, F.col("emission_factor")))
        for name, source in ((grid_alias, GRID_SOURCE), (gas_alias, GAS_SOURCE))
    }
