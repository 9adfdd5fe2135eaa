"""Expose the curated star schema as Spark SQL views for ad hoc queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattshed.functions.dates import build_date_dimension
from wattshed.operators.enrichment import build_daily_table, compute_monthly_bills
from wattshed.portfolio import Portfolio


def query_curated(spark: SparkSession, data_dir: str, sql: str) -> DataFrame:
    """Run a Spark SQL query over the curated tables, dim_date, daily_analysis and monthly_cost."""
    create_views(Portfolio(spark, data_dir))
    return spark.sql(sql)


def create_views(portfolio: Portfolio) -> None:
    """Register the portfolio's curated and derived tables as temporary views in its session."""
    period = portfolio.period
    views = {
        "fact_energy": portfolio.readings,
        "fact_weather": portfolio.weather,
        "fact_energy_cost": portfolio.tariffs,
        "fact_maintenance": portfolio.tickets,
        "dim_building": portfolio.buildings,
        "dim_emission_factor": portfolio.factors,
        "dim_date": build_date_dimension(
            portfolio.spark, period.start, period.forecast_end
        ),
        "monthly_cost": compute_monthly_bills(portfolio.readings, portfolio.tariffs),
        "daily_analysis": build_daily_table(
            portfolio.readings,
            portfolio.buildings,
            portfolio.weather,
            portfolio.tariffs,
            portfolio.factors,
            period,
        ),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
