"""Reports on emissions by source, by month and under revised factors, and on solar generation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshed.functions.energy import carbon_kg
from wattshed.operators.enrichment import (
    aggregate_building_months,
    with_factors,
    with_effective_factors,
)
from wattshed.operators.measures import evaluate_measures
from wattshed.operators.ranking import top_buildings
from wattshed.operators.tables import unpivot_metrics
from wattshed.portfolio import Portfolio
from wattshed.slicers import Slicers
from wattshed.sources.scratch import materialize


def carbon_by_source(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Split the portfolio's emissions between purchased electricity and natural gas."""
    totals = evaluate_measures(
        Portfolio(spark, data_dir),
        ["electricity_carbon_kg", "gas_carbon_kg"],
        slicers=slicers,
    )
    source_totals = unpivot_metrics(
        totals.toDF("Electricity", "Natural Gas"), "source_name", "total_co2e_kg"
    )
    grand_total = F.sum("total_co2e_kg").over(Window.partitionBy())
    return source_totals.withColumn(
        "share_pct", 100 * F.try_divide("total_co2e_kg", grand_total)
    )


def carbon_by_building_type(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Report each building type's emissions and compare its share of carbon with its share of energy."""
    measures = ["total_carbon_kg", "total_energy_kwh"]
    type_totals = materialize(
        evaluate_measures(
            Portfolio(spark, data_dir), measures, ["building_type"], slicers
        )
    )

    def share_pct(metric_col: str) -> Column:
        return 100 * F.try_divide(
            metric_col, type_totals.agg(F.sum(metric_col)).scalar()
        )

    return type_totals.select(
        "building_type",
        (F.col("total_carbon_kg") / 1000).alias("carbon_tonnes"),
        share_pct("total_carbon_kg").alias("carbon_share_pct"),
        share_pct("total_energy_kwh").alias("energy_share_pct"),
        F.try_divide("total_carbon_kg", "total_energy_kwh").alias("carbon_kg_per_kwh"),
    )


def monthly_fuel_carbon_trend(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Report monthly electricity, gas and carbon, filling gaps in the time series with zeros."""
    portfolio = Portfolio(spark, data_dir)
    building_months = aggregate_building_months(portfolio.readings_in(slicers))
    enriched = with_factors(
        building_months, portfolio.factors, portfolio.period, "month_start"
    )
    monthly_totals = enriched.groupBy(F.col("month_start").alias("measured_month")).agg(
        F.count("*").alias("buildings"),
        (F.sum("electricity_kwh") / 1000).alias("electricity_mwh"),
        (F.sum("natural_gas_kwh") / 1000).alias("gas_mwh"),
        (F.sum("electricity_kwh") / 1000 + F.sum("natural_gas_kwh") / 1000).alias(
            "total_mwh"
        ),
        (F.sum(carbon_kg()) / 1000).alias("carbon_tonnes"),
    )
    fill_until = F.add_months(
        F.lead("measured_month").over(Window.orderBy("measured_month")), -1
    )
    month_spine = monthly_totals.withColumn(
        "until", F.coalesce(fill_until, "measured_month")
    ).withColumn(
        "month_start",
        F.explode(F.expr("sequence(measured_month, until, INTERVAL 1 MONTH)")),
    )
    has_readings = F.col("month_start") == F.col("measured_month")
    metric_exprs = [
        F.when(has_readings, F.col(name)).alias(name)
        for name in monthly_totals.columns[1:]
    ]
    return month_spine.select("month_start", *metric_exprs).fillna(0)


def carbon_effective_dated(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Compare each building's reported annual emissions with a restatement using the factors effective on each day.

    Reports use the 1 January factor all year; the restatement shows the impact of mid-year revisions.
    """
    portfolio = Portfolio(spark, data_dir)
    enriched = with_factors(
        portfolio.readings_in(slicers),
        portfolio.factors,
        portfolio.period,
        "reading_date",
    )
    return (
        with_effective_factors(enriched, portfolio.factors, portfolio.period)
        .groupBy("building_id", F.year("reading_date").alias("calendar_year"))
        .agg(
            F.sum(carbon_kg()).alias("reported_carbon_kg"),
            F.sum(carbon_kg("grid_factor_in_force", "gas_factor_in_force")).alias(
                "restated_carbon_kg"
            ),
            F.count_if(
                F.col("last_factor_change") > F.trunc("reading_date", "year")
            ).alias("revised_days"),
        )
    )


def renewable_share_ranking(
    spark: SparkSession, data_dir: str, limit: int = 15, slicers: Slicers = Slicers()
) -> DataFrame:
    """List the buildings that cover the largest share of their electricity with on-site solar."""
    portfolio = Portfolio(spark, data_dir)
    measures = ["total_renewable_kwh", "total_electricity_kwh", "renewable_share"]
    totals = evaluate_measures(portfolio, measures, ["building_id"], slicers)
    shares = totals.join(portfolio.buildings, "building_id").select(
        "building_id",
        "building_name",
        F.when(F.col("has_solar"), "Has solar")
        .otherwise("No solar")
        .alias("solar_status"),
        "total_renewable_kwh",
        "total_electricity_kwh",
        (100 * F.col("renewable_share")).alias("renewable_pct"),
    )
    return top_buildings(shares, "renewable_pct", limit)
