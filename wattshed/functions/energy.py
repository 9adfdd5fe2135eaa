"""Shared energy, carbon and cost formulas.

They are linear in the kWh columns, so they apply equally to daily readings and to monthly totals.
On-site renewable output is already included in ``electricity_kwh`` and has zero emissions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outdoor temperature (Fahrenheit) at which a building needs neither heating nor cooling.
BALANCE_POINT_F = 65.0


def total_kwh() -> Column:
    return F.expr("electricity_kwh + natural_gas_kwh")


def grid_kwh() -> Column:
    return F.expr("electricity_kwh - renewable_kwh")


def electricity_carbon_kg(grid_factor_col: str = "grid_factor") -> Column:
    return grid_kwh() * F.col(grid_factor_col)


def gas_carbon_kg(gas_factor_col: str = "gas_factor") -> Column:
    return F.col("natural_gas_kwh") * F.col(gas_factor_col)


def carbon_kg(
    grid_factor_col: str = "grid_factor", gas_factor_col: str = "gas_factor"
) -> Column:
    return electricity_carbon_kg(grid_factor_col) + gas_carbon_kg(gas_factor_col)


def avoided_carbon_kg() -> Column:
    """Return the emissions avoided by using renewable output instead of grid electricity."""
    return F.expr("renewable_kwh * grid_factor")


def energy_cost() -> Column:
    return F.expr("electricity_kwh * electricity_price + natural_gas_kwh * gas_price")


def demand_cost() -> Column:
    """Return the demand charge. It is billed monthly, so it is only valid at the building-month grain."""
    return F.expr("peak_demand_kw * demand_charge")


def heating_degrees() -> Column:
    return _positive_part(BALANCE_POINT_F - F.col("temperature_f"))


def cooling_degrees() -> Column:
    return _positive_part(F.col("temperature_f") - BALANCE_POINT_F)


def _positive_part(value: Column) -> Column:
    return F.when(value < 0, 0.0).otherwise(value)
