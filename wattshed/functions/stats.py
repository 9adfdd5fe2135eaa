"""Statistical expressions that return null or zero instead of raising on empty, constant or zero input."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [column.alias(name) for name, column in columns.items()]


def parse_expressions(expressions: Mapping[str, str]) -> dict[str, Column]:
    """Parse each SQL expression into a Column, keeping its key."""
    return {name: F.expr(sql) for name, sql in expressions.items()}


def holds(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def growth_rate(current: Column, previous: Column) -> Column:
    """Return the relative change as a fraction, or null if the previous value is null or zero."""
    return F.try_divide(current - previous, previous)


def has_multiple_values(column: str | Column) -> Column:
    """Aggregate: whether the group has more than one distinct value. Exact, unlike comparing a variance with zero."""
    return F.min(column) < F.max(column)


def correlation(x: str, y: str) -> Column:
    """Aggregate: Pearson's r over rows where both values are non-null; null if either is constant on those rows."""
    paired_x = f"if({y} IS NULL, NULL, {x})"
    paired_y = f"if({x} IS NULL, NULL, {y})"
    return F.expr(
        f"""CASE WHEN min({paired_x}) < max({paired_x}) AND min({paired_y}) < max({paired_y})
            THEN try_divide(covar_pop({x}, {y}), stddev_pop({paired_x}) * stddev_pop({paired_y})) END"""
    )


def slope(y: str, x: str) -> Column:
    """Aggregate: least-squares slope of y on x; null for constant x, exactly 0 for constant y."""
    ols_slope = F.try_divide(F.covar_pop(x, y), F.var_pop(x))
    return F.when(
        has_multiple_values(x), F.when(has_multiple_values(y), ols_slope).otherwise(0.0)
    )


def zscore(value_col: str, partition_by: str) -> Column:
    """Return the z-score within each group, using the sample standard deviation; null if the group is constant."""
    over = f"OVER (PARTITION BY {partition_by})"
    score = f"try_divide({value_col} - avg({value_col}) {over}, stddev_samp({value_col}) {over})"
    return F.expr(
        f"if(min({value_col}) {over} < max({value_col}) {over}, {score}, NULL)"
    )


def mean_absolute_error(actual: str, predicted: str) -> Column:
    return F.expr(f"avg(abs({actual} - {predicted}))")


def root_mean_squared_error(actual: str, predicted: str) -> Column:
    return F.expr(f"sqrt(avg(pow({actual} - {predicted}, 2)))")


def detection_scores(
    true_positives: str, predicted_positives: str, actual_positives: str
) -> dict[str, Column]:
    """Compute precision, recall and F1 from three count columns, returning 0 where the denominator is 0."""
    ratios = {
        "precision_score": (true_positives, predicted_positives),
        "recall_score": (true_positives, actual_positives),
        "f1_score": (
            f"2 * {true_positives}",
            f"{predicted_positives} + {actual_positives}",
        ),
    }
    return parse_expressions(
        {
            name: f"coalesce(try_divide({num}, {denom}), 0D)"
            for name, (num, denom) in ratios.items()
        }
    )
