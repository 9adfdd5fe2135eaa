"""Attribution of yearly energy and carbon changes to weather, usage, solar, emission factors and portfolio changes."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.energy import (
    carbon_kg,
    cooling_degrees,
    heating_degrees,
    total_kwh,
)
from wattshed.functions.stats import alias_columns, has_multiple_values
from wattshed.operators.enrichment import with_building_and_weather, yearly_factors
from wattshed.operators.tables import ALL
from wattshed.portfolio import Portfolio

REGRESSION_FEATURES = ["heating", "cooling", "occupancy_rate"]
# Features are treated as collinear if the determinant of their correlation matrix is at or below this threshold.
MIN_DETERMINANT = 1e-12


def weather_normalised_usage(
    spark: SparkSession, data_dir: str, baseline_readings: int = 300
) -> DataFrame:
    """Compare each building's yearly energy use with its baseline prediction for the same weather and occupancy.

    The baseline is the building's first year with at least ``baseline_readings`` days of temperature data. Energy is
    regressed on heating degrees, cooling degrees and occupancy, excluding features constant in that year. A ratio below
    1 indicates normalised savings. Coefficients are derived from yearly moments, so all buildings are fitted in one pass.
    """
    portfolio = Portfolio(spark, data_dir)
    readings = with_building_and_weather(
        portfolio.readings, portfolio.buildings, portfolio.weather
    ).filter("temperature_f IS NOT NULL")
    readings = readings.withColumns(
        {"heating": heating_degrees(), "cooling": cooling_degrees(), "kwh": total_kwh()}
    )

    def covariance(x: str, y: str) -> Column:
        # A constant feature gets an identity row in the covariance matrix, which forces its slope to 0.
        return F.when(
            has_multiple_values(x) & has_multiple_values(y), F.covar_pop(x, y)
        ).otherwise(float(x == y))

    column_pairs = list(
        combinations_with_replacement([*REGRESSION_FEATURES, "kwh"], 2)
    )[:-1]
    yearly_moments = readings.groupBy(
        "building_id", F.year("reading_date").alias("calendar_year")
    ).agg(
        F.count("*").cast("int").alias("readings"),
        *(F.sum(name).alias(name) for name in (*REGRESSION_FEATURES, "kwh")),
        *(covariance(*pair).alias("_".join(sorted(pair))) for pair in column_pairs),
    )
    slopes = _regression_slopes()
    yearly_fits = yearly_moments.withColumns(slopes).withColumn(
        "intercept",
        (
            F.col("kwh")
            - sum(F.col(f"per_{name}") * F.col(name) for name in REGRESSION_FEATURES)
        )
        / F.col("readings"),
    )
    fit_struct = f"struct(calendar_year, readings, intercept, {', '.join(slopes)})"
    baseline_fit = F.expr(
        f"min(if(readings >= {int(baseline_readings)}, {fit_struct}, NULL)) OVER (PARTITION BY building_id)"
    )
    expected_kwh = F.expr(
        " + ".join(
            [
                "base.intercept * readings",
                *(f"base.per_{name} * {name}" for name in REGRESSION_FEATURES),
            ]
        )
    )
    return (
        yearly_fits.withColumn("base", baseline_fit)
        .filter("calendar_year > base.calendar_year")
        .select(
            "building_id",
            "calendar_year",
            F.col("base.calendar_year").alias("baseline_year"),
            F.col("base.readings").alias("baseline_days"),
            "readings",
            F.col("kwh").alias("actual_kwh"),
            expected_kwh.alias("expected_kwh"),
            F.when(expected_kwh > 0, F.try_divide("kwh", expected_kwh)).alias(
                "usage_ratio"
            ),
        )
    )


def carbon_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the year-over-year change in emissions into six additive components, by city and overall.

    Buildings that joined or left the portfolio contribute their full emissions. For the rest, changes in electricity,
    solar and gas use the prior year's emission factors, and the remainder is attributed to changes in those factors.
    """
    portfolio = Portfolio(spark, data_dir)
    energy_columns = ["electricity_kwh", "natural_gas_kwh", "renewable_kwh"]
    factors = yearly_factors(portfolio.factors, portfolio.period).dropna()
    prior_factors = factors.toDF("prior_year", "prior_grid", "prior_gas")
    factors_with_prior = factors.join(
        prior_factors, F.expr("factor_year = prior_year + 1")
    )
    # Emit two rows per building-year: sign 1 for its own year, and sign -1 as the following year's prior-year row.
    building_years = (
        portfolio.readings.groupBy(
            "building_id", F.year("reading_date").alias("own_year")
        )
        .agg(*(F.sum(name).alias(name) for name in energy_columns))
        .join(portfolio.buildings.select("building_id", "city"), "building_id")
        .selectExpr(
            "*", "stack(2, 1, own_year, -1, own_year + 1) AS (sign, calendar_year)"
        )
        .join(F.broadcast(factors_with_prior), F.expr("factor_year = calendar_year"))
        .withColumn(
            "stayed",
            F.expr("count(*) OVER (PARTITION BY building_id, calendar_year) = 2"),
        )
    )
    is_current_year = F.col("sign") == 1
    in_both_years = F.col("stayed")
    sign = F.col("sign")
    carbon_at_prior_factors = carbon_kg("prior_grid", "prior_gas")
    components = {
        "prior_carbon_kg": F.when(~is_current_year, carbon_at_prior_factors),
        "joined_kg": F.when(is_current_year & ~in_both_years, carbon_kg()),
        "left_kg": F.when(~is_current_year & ~in_both_years, -carbon_at_prior_factors),
        "electricity_effect_kg": F.when(
            in_both_years, sign * F.expr("electricity_kwh * prior_grid")
        ),
        "solar_effect_kg": F.when(
            in_both_years, -sign * F.expr("renewable_kwh * prior_grid")
        ),
        "gas_effect_kg": F.when(
            in_both_years, sign * F.expr("natural_gas_kwh * prior_gas")
        ),
        "factor_effect_kg": F.when(
            is_current_year & in_both_years, carbon_kg() - carbon_at_prior_factors
        ),
        "carbon_kg": F.when(is_current_year, carbon_kg()),
    }
    agg_exprs = {
        name: F.coalesce(F.sum(component), F.lit(0.0))
        for name, component in components.items()
    }
    grouped = building_years.groupingSets(
        [["city", "calendar_year"], ["calendar_year"]], "city", "calendar_year"
    )
    return grouped.agg(*alias_columns(agg_exprs)).fillna({"city": ALL})


def _regression_slopes() -> dict[str, Column]:
    """Solve for the three slopes with Cramer's rule on the covariance columns; null if there is no unique solution."""

    def determinant(columns: list[str]) -> Column:
        (a, b, c), (d, e, f), (g, h, i) = (
            [F.col("_".join(sorted((x, y)))) for y in columns]
            for x in REGRESSION_FEATURES
        )
        return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

    variance_product = F.expr(
        " * ".join(f"{name}_{name}" for name in REGRESSION_FEATURES)
    )
    divisor = F.when(
        determinant(REGRESSION_FEATURES) > MIN_DETERMINANT * variance_product,
        determinant(REGRESSION_FEATURES),
    )
    return {
        f"per_{name}": F.try_divide(
            determinant(
                [
                    "kwh" if feature == name else feature
                    for feature in REGRESSION_FEATURES
                ]
            ),
            divisor,
        )
        for name in REGRESSION_FEATURES
    }
