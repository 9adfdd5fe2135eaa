"""Contiguous date ranges and their prior-period dates for year-over-year and month-over-month growth.

A span is a row with ``first_day``, ``last_day``, ``is_comparable`` and the grouping columns of its report row.
Spans are derived from the reporting period and do not depend on the readings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshed.functions.dates import build_date_dimension
from wattshed.functions.stats import alias_columns
from wattshed.period import Period
from wattshed.slicers import Slicers


def build_calendar_spans(
    spark: SparkSession,
    period: Period,
    slicers: Slicers,
    group_exprs: Mapping[str, Column],
) -> DataFrame:
    """Return contiguous ranges of selected dates per group. ``group_exprs`` are expressions over ``reading_date``."""
    calendar = build_date_dimension(spark, period.start, period.end).selectExpr(
        "calendar_date AS reading_date"
    )
    days = calendar.filter(slicers.selects("reading_date")).select(
        F.col("reading_date").alias("day"), *alias_columns(group_exprs)
    )
    span_id = F.unix_date("day") - F.row_number().over(
        Window.partitionBy(*group_exprs).orderBy("day")
    )
    return (
        days.withColumn("run", span_id)
        .groupBy(*group_exprs, "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.lit(True).alias("is_comparable"),
        )
        .drop("run")
    )


def map_dates_to_spans(
    spans: DataFrame, group_cols: Sequence[str], months_back: Sequence[int], unit: str
) -> DataFrame:
    """Map each day or month (``unit_start``) to its groups, for the current period and each ``months_back`` offset.

    A date that does not exist in the earlier month is clamped to that month's last day. A multi-day span that ends
    at month end still ends at month end after shifting.
    """
    shifted_end = "add_months(last_day, -months_back)"
    end_expr = f"if(first_day < last_day AND last_day = last_day(last_day), last_day({shifted_end}), {shifted_end})"
    return (
        spans.withColumn("months_back", F.explode(F.lit([0, *months_back])))
        .filter("months_back = 0 OR is_comparable")
        .selectExpr(
            *group_cols,
            "months_back",
            f"explode(sequence(add_months(first_day, -months_back), {end_expr}, INTERVAL 1 {unit})) AS unit_start",
        )
        .coalesce(1)
        .distinct()
    )
