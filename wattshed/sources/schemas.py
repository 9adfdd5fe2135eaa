"""Schemas of the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BUILDING_DAY = ["building_id", "reading_date"]
BUILDING_MONTH = ["building_id", "month_start"]

# Measure columns of a daily meter reading, in schema order.
MEASURES = [
    "electricity_kwh",
    "natural_gas_kwh",
    "renewable_kwh",
    "peak_demand_kw",
    "occupancy_rate",
    "operating_hours",
]

# Allowed values for the categorical columns.
BUILDING_TYPES = ["Office", "Retail", "Hospital", "School", "Warehouse", "Mixed-Use"]
ISSUE_TYPES = ["Preventive", "Corrective", "Emergency"]
EMERGENCY = "Emergency"
GRID_SOURCE = "Grid Electricity"
GAS_SOURCE = "Natural Gas"


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SCHEMAS = {
    "fact_energy": _build_schema(
        record_id=LongType(),
        building_id=StringType(),
        reading_date=DateType(),
        **dict.fromkeys(MEASURES, DoubleType()),
        received_at=TimestampNTZType(),
    ),
    "dim_building": _build_schema(
        building_id=StringType(),
        building_name=StringType(),
        building_type=StringType(),
        city=StringType(),
        floor_area_sqft=DoubleType(),
        floors=IntegerType(),
        year_built=IntegerType(),
        occupancy_capacity=IntegerType(),
        has_solar=BooleanType(),
    ),
    "fact_weather": _build_schema(
        weather_date=DateType(),
        city=StringType(),
        temperature_f=DoubleType(),
        humidity_pct=DoubleType(),
        rainfall_in=DoubleType(),
        wind_speed_mph=DoubleType(),
    ),
    "dim_emission_factor": _build_schema(
        energy_source=StringType(),
        emission_factor=DoubleType(),
        effective_date=DateType(),
    ),
    "fact_energy_cost": _build_schema(
        month_start=DateType(),
        building_id=StringType(),
        electricity_price=DoubleType(),
        gas_price=DoubleType(),
        demand_charge=DoubleType(),
    ),
    "fact_maintenance": _build_schema(
        maintenance_id=LongType(),
        building_id=StringType(),
        maintenance_date=DateType(),
        equipment_type=StringType(),
        issue_type=StringType(),
        downtime_hours=DoubleType(),
        maintenance_cost=DoubleType(),
    ),
    "anomaly_labels": _build_schema(
        building_id=StringType(),
        anomaly_date=DateType(),
        severity_multiplier=DoubleType(),
        likely_cause=StringType(),
    ),
    "meter_file_lines": _build_schema(
        line_id=LongType(),
        file_name=StringType(),
        line_no=IntegerType(),
        line_text=StringType(),
    ),
}

# The six star schema tables that every load propagates from one layer to the next.
STAR_TABLES = [
    "fact_energy",
    "dim_building",
    "fact_weather",
    "dim_emission_factor",
    "fact_energy_cost",
    "fact_maintenance",
]
