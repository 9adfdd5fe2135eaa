"""Constraints on the curated schema. Parquet does not enforce them, so they are checked by counting violations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from wattshed.functions.stats import holds, alias_columns
from wattshed.operators.profiling import count_with_orphans, extra_deliveries, tally
from wattshed.operators.tables import unpivot_metrics
from wattshed.period import Period
from wattshed.sources.schemas import BUILDING_TYPES, ISSUE_TYPES

# All columns must be non-null and numeric columns non-negative, subject to the overrides below.
SIGNED_COLUMNS = {"record_id", "maintenance_id", "temperature_f"}
POSITIVE_COLUMNS = {"floor_area_sqft", "floors", "occupancy_capacity"}
NUMERIC_RANGES = {
    "year_built": (1800, 2100),
    "occupancy_rate": (0, 1),
    "operating_hours": (0, 24),
    "humidity_pct": (0, 100),
}
ALLOWED_VALUES = {"building_type": BUILDING_TYPES, "issue_type": ISSUE_TYPES}
MAX_STRING_LENGTHS = {
    "building_id": 10,
    "city": 50,
    "energy_source": 30,
    "equipment_type": 30,
}
PERIOD_DATE_COLUMNS = {"reading_date", "weather_date"}


def column_rule(field: StructField, period: Period) -> Column:
    """Return the validation predicate for a column. Null values never pass."""
    name, column = field.name, F.col(field.name)
    if name in NUMERIC_RANGES:
        return column.between(*NUMERIC_RANGES[name])
    if name in POSITIVE_COLUMNS:
        return column > 0
    if name in ALLOWED_VALUES:
        return column.isin(ALLOWED_VALUES[name])
    if name in MAX_STRING_LENGTHS:
        return F.length(column) <= MAX_STRING_LENGTHS[name]
    if name in PERIOD_DATE_COLUMNS:
        return F.expr(period.covers(name))
    if isinstance(field.dataType, NumericType) and name not in SIGNED_COLUMNS:
        return column >= 0
    return column.isNotNull()


def count_violations(df: DataFrame, buildings: DataFrame, period: Period) -> DataFrame:
    """Return one row per column with the number of rows that violate its constraints.

    Each ``building_id`` must also exist in ``buildings``. Readings tables get an additional ``building_day`` row
    that counts duplicates of that key.
    """
    rules = {field.name: column_rule(field, period) for field in df.schema}
    id_rule = rules.pop("building_id", None)
    count_exprs = {name: F.count_if(~holds(rule)) for name, rule in rules.items()}
    if "reading_date" in rules:
        count_exprs["building_day"] = extra_deliveries()
    if id_rule is None:
        metrics = df.agg(*alias_columns(count_exprs))
    else:
        building_counts = tally(df, "building_id", **count_exprs)
        metrics = count_with_orphans(
            building_counts, buildings.filter(id_rule), orphans="building_id"
        )
    return unpivot_metrics(metrics, "column_name", "violating_rows")
