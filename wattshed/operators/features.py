"""Feature engineering for the prediction models: one row per building-day, using only that building's history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.errors import DataCheckError
from wattshed.functions.dates import calendar_features
from wattshed.functions.energy import carbon_kg
from wattshed.functions.stats import parse_expressions, alias_columns
from wattshed.operators.enrichment import with_factors, with_building_and_weather
from wattshed.operators.tables import require_zero_counts, drop_null_rows
from wattshed.period import Period
from wattshed.portfolio import Portfolio
from wattshed.sources.schemas import BUILDING_DAY

DEMAND = "electricity_kwh"
CARBON = "carbon_kg"

LAGS = (1, 7, 30)
ROLLING_WINDOWS = (7, 30)
WARM_UP_ROWS = max(*LAGS, *ROLLING_WINDOWS)
TIME_SERIES_WINDOW = "PARTITION BY building_id ORDER BY reading_date"

USAGE_FEATURES = ["occupancy_rate", "operating_hours"]
BUILDING_FEATURES = [
    "floor_area_sqft",
    "floors",
    "year_built",
    "occupancy_capacity",
    "has_solar",
]
WEATHER_FEATURES = ["temperature_f", "humidity_pct"]
CALENDAR_FEATURES = [
    "weekday_no",
    "month_of_year",
    "is_weekend",
    "month_sin",
    "month_cos",
]
HISTORY_FEATURES = [
    *(f"lag_{lag}" for lag in LAGS),
    *(f"rolling_mean_{size}" for size in ROLLING_WINDOWS),
]
SCALAR_FEATURES = [
    *USAGE_FEATURES,
    *BUILDING_FEATURES,
    *WEATHER_FEATURES,
    *CALENDAR_FEATURES,
    *HISTORY_FEATURES,
]

# Categorical building columns to one-hot encode, mapped to the prefix of their indicator names.
CATEGORIES = {"building_type": "type", "city": "city"}

# These values are only known after the day's energy is metered, so using them as features would leak the target.
SAME_DAY_ENERGY = {
    "electricity_kwh",
    "natural_gas_kwh",
    "renewable_kwh",
    "peak_demand_kw",
    "is_statistical_outlier",
    "grid_electricity_kwh",
    "carbon_kg",
    "daily_energy_cost",
    "total_kwh",
    "energy_use_intensity",
}


def with_indicator_arrays(features: DataFrame, buildings: DataFrame) -> DataFrame:
    """One-hot encode building type and city as 0/1 arrays over the values in ``buildings``, in code point order.

    This is the export format for other tools. Stored rows keep the raw values, regardless of cardinality.
    """
    category_indices = buildings.select("building_id", *CATEGORIES)
    array_exprs = {}
    for column, prefix in CATEGORIES.items():
        distinct_values = buildings.select(column).distinct()
        indexed_values = distinct_values.selectExpr(
            column,
            f"row_number() OVER (ORDER BY {column}) AS {prefix}_no",
            f"int(count(*) OVER ()) AS {prefix}_count",
        )
        category_indices = category_indices.join(indexed_values, column).drop(column)
        array_exprs[column] = (
            f"concat(array_repeat(0, {prefix}_no - 1), array(1), array_repeat(0, {prefix}_count - {prefix}_no)) "
            f"AS {prefix}_indicators"
        )
    return features.join(category_indices, "building_id").selectExpr(
        *(array_exprs.get(name, name) for name in features.columns)
    )


def collect_category_values(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    """Collect each column's distinct values in code point order: the one-hot categories of a model fitted on ``df``."""
    value_rows = (
        df.unpivot([], list(columns), "source", "value").distinct().collect()
        if columns
        else []
    )
    return {
        column: sorted(row.value for row in value_rows if row.source == column)
        for column in columns
    }


def get_feature_groups(category_codes: Sequence[str]) -> list[list[str]]:
    """Group all model features by subject, building features first. Features within a group tend to be correlated."""
    history_features = [*HISTORY_FEATURES[len(LAGS) :], *HISTORY_FEATURES[: len(LAGS)]]
    groups = [
        [*BUILDING_FEATURES, *category_codes],
        CALENDAR_FEATURES,
        WEATHER_FEATURES,
        history_features,
    ]
    return [
        *groups,
        [
            name
            for name in SCALAR_FEATURES
            if not any(name in group for group in groups)
        ],
    ]


def is_warm_up(warm_up_rows: int = WARM_UP_ROWS) -> Column:
    """Flag each building's first ``warm_up_rows`` readings, which lack a full history."""
    return F.expr(f"row_number() OVER ({TIME_SERIES_WINDOW}) <= {warm_up_rows}")


def data_split(period: Period) -> Column:
    """Label rows as train or test by date. A random split would leak future data into training."""
    return F.expr(f"if(reading_date < DATE '{period.test_start}', 'train', 'test')")


def with_history(
    readings: DataFrame,
    target: str,
    lags: Sequence[int] = LAGS,
    window_sizes: Sequence[int] = ROLLING_WINDOWS,
) -> DataFrame:
    """Add ``is_warm_up`` and the target's lags and rolling means over each building's preceding rows.

    A rolling mean is null if its window contains a null. Warm-up rows have incomplete history that must not be used.
    """
    history_exprs = {
        f"lag_{lag}": f"lag({target}, {lag}) OVER ({TIME_SERIES_WINDOW})"
        for lag in lags
    }
    for size in window_sizes:
        sum_expr = f"sum(coalesce({target}, double('NaN'))) OVER ({TIME_SERIES_WINDOW} ROWS BETWEEN {size} PRECEDING AND 1 PRECEDING)"
        history_exprs[f"rolling_mean_{size}"] = f"nanvl({sum_expr} / {size}, NULL)"
    return readings.withColumns(
        {
            **parse_expressions(history_exprs),
            "is_warm_up": is_warm_up(max([*lags, *window_sizes])),
        }
    )


def get_target_readings(
    portfolio: Portfolio, target: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the key, target, usage features and ``extra_cols`` for every reading."""
    df = portfolio.readings
    if target == CARBON:
        df = with_factors(
            df, portfolio.factors, portfolio.period, "reading_date"
        ).withColumn(CARBON, carbon_kg())
    return df.selectExpr(*BUILDING_DAY, target, *USAGE_FEATURES, *extra_cols)


def build_target_history(
    portfolio: Portfolio, target: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the target's history features to the output of ``get_target_readings``.

    This is the expensive step of building a feature table and its result is narrow, so it is the one worth persisting.
    """
    return with_history(get_target_readings(portfolio, target, extra_cols), target)


def build_feature_table(
    portfolio: Portfolio, history: DataFrame, target: str
) -> DataFrame:
    """Return the key, target, features, split and any extra columns for each ``history`` row after the warm-up."""
    base_cols = [*BUILDING_DAY, target, *SCALAR_FEATURES, *CATEGORIES, "data_split"]
    extra_cols = [
        name for name in history.columns if name not in (*base_cols, "is_warm_up")
    ]
    return (
        with_building_and_weather(
            history.filter("NOT is_warm_up"), portfolio.buildings, portfolio.weather
        )
        .withColumns(
            {
                **parse_expressions(calendar_features("reading_date")),
                "data_split": data_split(portfolio.period),
            }
        )
        .selectExpr(*base_cols, *extra_cols)
    )


def build_usable_features(
    portfolio: Portfolio, target: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Build the target's feature table and drop rows with nulls, for jobs that use it for both training and scoring."""
    return drop_null_rows(
        build_feature_table(
            portfolio,
            portfolio.reusable(build_target_history(portfolio, target, extra_cols)),
            target,
        )
    )


def build_usable_features_by_target(
    portfolio: Portfolio, extra_cols: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Like ``build_usable_features``, but for both demand and carbon from a single scan of the raw feed.

    Only the readings are persisted. The two histories would need several times the storage, so they are computed on read.
    """
    readings = portfolio.reusable(
        get_target_readings(portfolio, CARBON, [DEMAND, *extra_cols])
    )
    histories = {
        DEMAND: with_history(readings.drop(CARBON), DEMAND),
        CARBON: with_history(readings.drop(DEMAND), CARBON),
    }
    return {
        target: drop_null_rows(build_feature_table(portfolio, df, target))
        for target, df in histories.items()
    }


def filter_complete_rows(features: DataFrame, split: str) -> DataFrame:
    """Return the rows of the given split that contain no nulls and can be used by a model."""
    return drop_null_rows(features).filter(f"data_split = '{split}'")


def model_input_exprs(df: DataFrame, feature_names: Sequence[str]) -> list[str]:
    """Return SQL expressions casting the features to double, in order. Raise ``DataCheckError`` if any is missing."""
    missing = [name for name in feature_names if name not in df.columns]
    if missing:
        raise DataCheckError(f"the rows lack features that the model needs: {missing}")
    return [f"CAST({name} AS DOUBLE)" for name in feature_names]


def check_feature_table(features: DataFrame, readings: DataFrame, target: str) -> None:
    """Check that exactly the warm-up rows are dropped, null history follows a null target, and splits do not overlap."""
    has_null_history = " OR ".join(f"{name} IS NULL" for name in HISTORY_FEATURES)
    actual_aggs = {
        "stored_rows": "count(*)",
        "first_stored": "min(reading_date)",
        "null_rows": f"count_if({has_null_history})",
        "last_train": "max(if(data_split = 'train', reading_date, NULL))",
        "first_test": "min(if(data_split = 'test', reading_date, NULL))",
    }
    # collect_list is bounded because a building has at most one reading per day of the period.
    expected_aggs = {
        "expected_rows": f"greatest(count(*) - {WARM_UP_ROWS}, 0)",
        "first_expected": f"get(sort_array(collect_list(reading_date)), {WARM_UP_ROWS})",
    }
    actual_stats = features.groupBy("building_id").agg(
        *alias_columns(parse_expressions(actual_aggs))
    )
    comparison = actual_stats.join(
        readings.groupBy("building_id").agg(
            *alias_columns(parse_expressions(expected_aggs))
        ),
        "building_id",
        "full",
    )
    mismatch_count, splits_overlap, null_row_count = comparison.selectExpr(
        "count_if(NOT (coalesce(stored_rows, 0) <=> expected_rows AND first_stored <=> first_expected))",
        "max(last_train) >= min(first_test)",
        "sum(null_rows)",
    ).first()
    if null_row_count:
        gap_expr = f"bool_or({target} IS NULL) OVER ({TIME_SERIES_WINDOW} ROWS BETWEEN {WARM_UP_ROWS} PRECEDING AND 1 PRECEDING)"
        rows_after_gap = readings.selectExpr(
            *BUILDING_DAY, f"{gap_expr} AS follows_gap"
        ).filter("follows_gap")
        null_row_count = (
            features.filter(has_null_history)
            .join(rows_after_gap, BUILDING_DAY, "left_anti")
            .count()
        )
    violations = {
        "buildings_with_wrong_rows": mismatch_count,
        "splits_overlap": splits_overlap,
        "unexplained_null_history": null_row_count,
    }
    require_zero_counts(violations, f"the {target} feature table")
