"""Date and calendar column expressions."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SATURDAY = 5
MONTH_ANGLES = [2 * math.pi * month / 12 for month in range(1, 13)]


def month_start(day: str | Column) -> Column:
    return F.trunc(day, "month")


def week_start(day: str | Column) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def month_index(day: str | Column) -> Column:
    """Return an index that increases by one with each calendar month."""
    return F.year(day) * 12 + F.month(day)


def is_weekend(day: str | Column) -> Column:
    return F.weekday(day) >= SATURDAY


def day_bitmask(day: str) -> Column:
    """Encode the day of the month as one bit, so a bitwise OR can count distinct days without a distinct aggregate."""
    return F.expr(f"shiftleft(1L, dayofmonth({day}))")


def peak_with_date(value_col: str, day: str) -> Column:
    """Build a struct whose maximum gives the peak of ``value_col`` and the earliest ``day`` on which it occurred."""
    return F.struct(
        F.col(value_col).alias("value"),
        (-F.unix_date(day)).alias("earliness"),
        F.col(day).alias("day"),
    )


def days_between(start_date: date, end_date: date) -> Column:
    """Return an array of all dates from ``start_date`` to ``end_date``, inclusive."""
    return F.sequence(F.lit(start_date), F.lit(end_date))


def calendar_features(day: str) -> dict[str, str]:
    """Return calendar features as SQL expressions. Cyclical encoding keeps December adjacent to January."""

    def encode_month(trig_func: Callable[[float], float]) -> str:
        values = ", ".join(
            f"{round(trig_func(angle), 12) + 0.0}D" for angle in MONTH_ANGLES
        )
        return f"element_at(array({values}), month({day}))"

    return {
        "weekday_no": f"weekday({day})",
        "month_of_year": f"month({day})",
        "is_weekend": f"int(weekday({day}) >= {SATURDAY})",
        "month_sin": encode_month(math.sin),
        "month_cos": encode_month(math.cos),
    }


def build_date_dimension(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Build a date dimension with one row per day. ``day_of_week`` starts at 0 for Sunday."""
    date_col = "calendar_date"
    days_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return days_df.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias(date_col)
    ).withColumns(
        {
            "calendar_year": F.year(date_col),
            "quarter_of_year": F.quarter(date_col),
            "month_of_year": F.month(date_col),
            "month_name": F.date_format(date_col, "MMMM"),
            "day_of_month": F.dayofmonth(date_col),
            "day_of_week": F.dayofweek(date_col) - 1,
            "day_name": F.date_format(date_col, "EEEE"),
            "is_weekend": is_weekend(date_col),
            "week_of_year": F.weekofyear(date_col),
        }
    )
