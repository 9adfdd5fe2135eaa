"""Approximate aggregations using mergeable sketches, whose size is independent of a group's row count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.dates import month_start
from wattshed.functions.energy import total_kwh
from wattshed.operators.cleaning import MAD_SCALE, OUTLIER_THRESHOLD
from wattshed.operators.tables import ALL
from wattshed.portfolio import Portfolio
from wattshed.sources.inputs import RawTables
from wattshed.sources.scratch import materialize

# A quantile sketch's rank error is at most the group's row count divided by the accuracy.
INTENSITY_ACCURACY = 2500
SCREENING_ACCURACY = 1000

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
CARDINALITY_REGISTER_BITS = 14


def approx_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of daily energy per square foot for each building type and year."""
    portfolio = Portfolio(spark, data_dir)
    percentiles = [50, 90, 99]
    intensity = total_kwh() / F.col("floor_area_sqft")
    estimates = F.percentile_approx(
        intensity, [pct / 100 for pct in percentiles], INTENSITY_ACCURACY
    )
    return (
        portfolio.readings.join(
            portfolio.buildings.filter("floor_area_sqft > 0"), "building_id"
        )
        .groupBy("building_type", F.year("reading_date").alias("calendar_year"))
        .agg(F.count("*").alias("readings"), estimates.alias("estimates"))
        .withColumns(
            {
                f"p{pct}_intensity": F.col("estimates")[index]
                for index, pct in enumerate(percentiles)
            }
        )
        .drop("estimates")
    )


def approx_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each building's electricity outlier bounds from the raw feed, to screen it before cleaning.

    Bounds are null if the median absolute deviation (MAD) is zero, since the outlier flag is never set in that case.
    """
    readings = RawTables(spark, data_dir)["fact_energy"].filter("electricity_kwh >= 0")

    def approx_median(column: Column) -> Column:
        return F.percentile_approx(column, 0.5, SCREENING_ACCURACY)

    # Materialize the medians so that Spark either broadcasts them or splits the skewed join partitions.
    medians = materialize(
        readings.groupBy("building_id").agg(
            approx_median(F.col("electricity_kwh")).alias("median_kwh")
        )
    )
    max_deviation = F.when(
        F.col("mad_kwh") > 0, OUTLIER_THRESHOLD * F.col("mad_kwh") / MAD_SCALE
    )
    return (
        readings.join(medians, "building_id")
        .groupBy(F.struct("building_id", "median_kwh").alias("building"))
        .agg(
            F.count("*").alias("value_count"),
            approx_median(F.expr("abs(electricity_kwh - median_kwh)")).alias("mad_kwh"),
        )
        .select("building.building_id", "value_count", "building.median_kwh", "mad_kwh")
        .withColumns(
            {
                "lower_kwh": F.col("median_kwh") - max_deviation,
                "upper_kwh": F.col("median_kwh") + max_deviation,
            }
        )
    )


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of buildings and building-days in the raw feed, by arrival month and overall.

    The grand total row merges the monthly sketches, so the feed is scanned once.
    """

    def build_hll_sketch(*key_columns: str) -> Column:
        return F.hll_sketch_agg(F.xxhash64(*key_columns), CARDINALITY_REGISTER_BITS)

    monthly_sketches = (
        RawTables(spark, data_dir)["fact_energy"]
        .groupBy(month_start(F.col("received_at").cast("date")).alias("month_start"))
        .agg(
            F.count("*").alias("row_count"),
            build_hll_sketch("building_id").alias("buildings"),
            build_hll_sketch("building_id", "reading_date").alias("building_days"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "arrival_month",
            F.explode(F.array(F.date_format("month_start", "yyyy-MM"), F.lit(ALL))),
        )
        .groupBy("arrival_month")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buildings")).alias(
                "approx_buildings"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("building_days")).alias(
                "approx_building_days"
            ),
        )
    )
