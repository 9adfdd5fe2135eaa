"""What-if scenarios. Historical totals are scaled linearly, so the results are only rough estimates of savings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.stats import alias_columns
from wattshed.operators.enrichment import yearly_factors
from wattshed.operators.measures import evaluate_measures
from wattshed.operators.tables import ALL, create_summary_df
from wattshed.portfolio import Portfolio
from wattshed.slicers import Slicers

# Upper bounds of the two scenario parameters, in percent.
MAX_REDUCTION_PCT = 30
MAX_RENEWABLE_INCREASE_PCT = 20

BASE_MEASURES = [
    "total_energy_kwh",
    "total_electricity_kwh",
    "total_cost",
    "total_carbon_kg",
]


def savings_scenario(
    spark: SparkSession,
    data_dir: str,
    reduction: float = 0.10,
    renewable_increase: float = 0.05,
    slicers: Slicers = Slicers(),
    by: Sequence[str] = ("city",),
) -> DataFrame:
    """Estimate the savings from lower consumption and more on-site generation, per group and overall."""
    validate_scenario_params(reduction, renewable_increase)
    portfolio = Portfolio(spark, data_dir)
    group_labels = {
        key: F.coalesce(F.col(key).cast("string"), F.lit(ALL)) for key in by
    }
    totals = evaluate_measures(
        portfolio, BASE_MEASURES, by, slicers, subtotals=True
    ).withColumns(group_labels)
    if by:
        # Include the grand total row even if the slicers match no rows.
        grand_total_keys = create_summary_df(
            spark, [[ALL] * len(by)], ", ".join(f"{key} string" for key in by)
        )
        totals = totals.join(grand_total_keys, list(by), "full")
    return totals.withColumns(
        savings_columns(portfolio, F.lit(reduction), F.lit(renewable_increase))
    ).select(
        *by,
        F.col("total_energy_kwh").alias("current_kwh"),
        "saved_kwh",
        F.expr("total_energy_kwh - saved_kwh").alias("scenario_kwh"),
        "saved_cost",
        "avoided_carbon_kg",
        "renewable_avoided_carbon_kg",
    )


def savings_sensitivity_grid(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Compute the portfolio's savings for every whole-percent combination of the two scenario parameters."""
    portfolio = Portfolio(spark, data_dir)
    savings = savings_columns(
        portfolio, F.col("reduction_pct") / 100, F.col("renewable_increase_pct") / 100
    )
    return (
        evaluate_measures(portfolio, BASE_MEASURES, slicers=slicers)
        .withColumn(
            "reduction_pct", F.explode(F.sequence(F.lit(0), F.lit(MAX_REDUCTION_PCT)))
        )
        .withColumn(
            "renewable_increase_pct",
            F.explode(F.sequence(F.lit(0), F.lit(MAX_RENEWABLE_INCREASE_PCT))),
        )
        .select("reduction_pct", "renewable_increase_pct", *alias_columns(savings))
    )


def validate_scenario_params(reduction: float, renewable_increase: float) -> None:
    if not 0 <= reduction <= MAX_REDUCTION_PCT / 100:
        raise ValueError(
            f"reduction must lie between 0 and {MAX_REDUCTION_PCT / 100}, not {reduction}"
        )
    if not 0 <= renewable_increase <= MAX_RENEWABLE_INCREASE_PCT / 100:
        raise ValueError(
            f"renewable_increase must lie between 0 and {MAX_RENEWABLE_INCREASE_PCT / 100}, not {renewable_increase}"
        )


def savings_columns(
    portfolio: Portfolio, reduction: Column, renewable_increase: Column
) -> dict[str, Column]:
    """Return the four savings expressions for a DataFrame that contains the ``BASE_MEASURES``.

    New solar would displace the current grid mix, so it uses the emission factor of the period's last year.
    """
    factors = yearly_factors(portfolio.factors, portfolio.period)
    latest_factor = (
        factors.filter(F.col("factor_year") == portfolio.period.end.year)
        .select("grid_factor")
        .scalar()
    )
    return {
        "saved_kwh": reduction * F.col("total_energy_kwh"),
        "saved_cost": reduction * F.col("total_cost"),
        "avoided_carbon_kg": reduction * F.col("total_carbon_kg"),
        "renewable_avoided_carbon_kg": renewable_increase
        * F.col("total_electricity_kwh")
        * latest_factor,
    }
