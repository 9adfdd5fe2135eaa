"""Named business measures, defined once and evaluated under any slicers and grouping.

Readings are pre-aggregated by building-month before joining tariffs, emission factors or building attributes.
The query plan includes only the lookups that the requested measures need.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from wattshed.functions import energy
from wattshed.functions.dates import month_start, week_start
from wattshed.functions.stats import holds, alias_columns
from wattshed.operators.anomalies import with_threshold_flag
from wattshed.operators.calendar_spans import map_dates_to_spans, build_calendar_spans
from wattshed.operators.enrichment import (
    building_days,
    aggregate_building_months,
    with_factors,
    with_tariff,
)
from wattshed.operators.tables import union_all
from wattshed.portfolio import Portfolio
from wattshed.slicers import Slicers
from wattshed.sources.schemas import BUILDING_DAY, BUILDING_MONTH


@dataclass(frozen=True)
class Measure:
    """A SQL formula over a group's aggregates, and the lookups those aggregates depend on."""

    formula: str
    needs: tuple[str, ...] = ()


MEASURE_DEFINITIONS = {
    "readings": Measure("readings"),
    "days_with_readings": Measure("days", ("days",)),
    "outlier_days": Measure("outlier_days"),
    "total_energy_kwh": Measure("energy_kwh"),
    "total_electricity_kwh": Measure("electricity_kwh"),
    "total_gas_kwh": Measure("natural_gas_kwh"),
    "total_renewable_kwh": Measure("renewable_kwh"),
    "avg_daily_kwh": Measure("try_divide(energy_kwh, days)", ("days",)),
    "peak_demand_kw": Measure("peak_demand_kw"),
    "energy_intensity": Measure("try_divide(energy_kwh, area_sqft)", ("area",)),
    "renewable_share": Measure("try_divide(renewable_kwh, electricity_kwh)"),
    "yoy_growth": Measure(
        "try_divide(energy_kwh - kwh_12_back, kwh_12_back)", ("yoy_growth",)
    ),
    "mom_growth": Measure(
        "try_divide(energy_kwh - kwh_1_back, kwh_1_back)", ("mom_growth",)
    ),
    "total_carbon_kg": Measure("carbon_kg", ("factors",)),
    "electricity_carbon_kg": Measure("electricity_carbon_kg", ("factors",)),
    "gas_carbon_kg": Measure("gas_carbon_kg", ("factors",)),
    "avoided_carbon_kg": Measure("avoided_carbon_kg", ("factors",)),
    "carbon_intensity": Measure(
        "try_divide(carbon_kg, area_sqft)", ("factors", "area")
    ),
    "energy_cost": Measure("energy_cost", ("tariffs",)),
    "demand_cost": Measure("demand_cost", ("tariffs",)),
    "total_cost": Measure("energy_cost + demand_cost", ("tariffs",)),
    "cost_per_sqft": Measure(
        "try_divide(energy_cost + demand_cost, area_sqft)", ("tariffs", "area")
    ),
    "anomaly_days": Measure("anomaly_days", ("flags",)),
    "anomaly_rate": Measure("try_divide(anomaly_days, readings)", ("flags",)),
}

BUILDING_KEYS = ["building_id", "building_type", "city"]
CALENDAR_KEYS = {
    "calendar_year": F.year,
    "quarter_of_year": F.quarter,
    "month_of_year": F.month,
    "month_start": month_start,
    "week_start": week_start,
    "reading_date": F.col,
}
SUB_MONTH_KEYS = {"week_start", "reading_date"}
# Keys that identify the year. Without one of these or a date slicer, growth has no baseline period.
DATED_KEYS = {"calendar_year", "month_start", *SUB_MONTH_KEYS}

# Lookback in months for each growth measure.
GROWTH_LAG_MONTHS = {"yoy_growth": 12, "mom_growth": 1}


def evaluate_measures(
    portfolio: Portfolio,
    measure_names: Sequence[str],
    by: Sequence[str] = (),
    slicers: Slicers = Slicers(),
    subtotals: bool = False,
    missing_factor: float | None = None,
    flags: DataFrame | None = None,
) -> DataFrame:
    """Compute the named measures, returning one row per group that has readings.

    ``by`` accepts any of ``BUILDING_KEYS`` and ``CALENDAR_KEYS``. ``subtotals`` adds rows for every coarser
    grouping, with nulls in the rolled-up keys. A year without an emission factor contributes no carbon
    unless ``missing_factor`` provides a fallback.

    - Each building-month incurs one demand charge, based on its highest selected peak. The charge is allocated to the
      earliest day with that peak, so the total is the same under every grouping.
    - Growth compares a group's days with those a year or a month earlier, even if the slicers exclude the earlier days.
    - Anomalies are flagged before slicing, using their seasonal z-score or the stored ``flags``.
    """
    calendar_exprs = {
        key: CALENDAR_KEYS[key]("reading_date") for key in by if key in CALENDAR_KEYS
    }
    building_keys = [key for key in by if key not in calendar_exprs]
    query = _MeasureQuery(
        portfolio,
        measure_names,
        building_keys,
        slicers,
        subtotals,
        missing_factor,
        flags,
    )
    splits_months = not SUB_MONTH_KEYS.isdisjoint(calendar_exprs)
    if query.needs.isdisjoint(GROWTH_LAG_MONTHS):
        return query.by_calendar(calendar_exprs, splits_months).select(
            *by, *measure_names
        )

    def build_spans(grouping_set: Sequence[str]) -> DataFrame:
        spans = build_calendar_spans(
            portfolio.spark,
            portfolio.period,
            slicers,
            {key: calendar_exprs[key] for key in grouping_set},
        )
        return spans.withColumn(
            "is_comparable",
            F.lit(slicers.narrows_dates or not DATED_KEYS.isdisjoint(grouping_set)),
        )

    grouping_sets = (
        _subsets(list(calendar_exprs)) if subtotals else [list(calendar_exprs)]
    )
    grain = (
        "month"
        if _has_whole_months(portfolio, slicers) and not splits_months
        else "day"
    )
    return query.by_spans(
        union_all(map(build_spans, grouping_sets)), list(calendar_exprs), grain
    ).select(*by, *measure_names)


def evaluate_measures_by_span(
    portfolio: Portfolio,
    measure_names: Sequence[str],
    by: Sequence[str],
    spans: DataFrame,
    label_cols: Sequence[str],
    slicers: Slicers = Slicers(),
    subtotals: bool = False,
    flags: DataFrame | None = None,
) -> DataFrame:
    """Like ``evaluate_measures``, grouped by building keys and the ``label_cols`` of calendar spans, which may overlap."""
    query = _MeasureQuery(
        portfolio, measure_names, list(by), slicers, subtotals, None, flags
    )
    return query.by_spans(spans, label_cols, "day").select(
        *by, *label_cols, *measure_names
    )


@dataclass(frozen=True)
class _MeasureQuery:
    """A query for measures grouped by building ``keys`` and by either calendar keys or calendar spans."""

    portfolio: Portfolio
    names: Sequence[str]
    keys: list[str]
    slicers: Slicers
    subtotals: bool
    missing_factor: float | None
    flags: DataFrame | None

    def __post_init__(self) -> None:
        unknown = set(self.names) - set(MEASURE_DEFINITIONS) | set(self.keys) - set(
            BUILDING_KEYS
        )
        if unknown:
            raise ValueError(f"unknown measures or grouping keys: {sorted(unknown)}")

    @property
    def needs(self) -> set[str]:
        return {
            dependency
            for name in self.names
            for dependency in MEASURE_DEFINITIONS[name].needs
        }

    def by_calendar(
        self, calendar_exprs: Mapping[str, Column], splits_months: bool
    ) -> DataFrame:
        """Aggregate by calendar keys, assigning each reading to the single group that contains its date."""
        extra_keys = {
            key: expr for key, expr in calendar_exprs.items() if key != "month_start"
        }
        billing_keys = BUILDING_MONTH if splits_months else None
        facts, additive_cols = self._ledger(
            self.slicers, extra_keys, billing_keys, daily="reading_date" in extra_keys
        )
        return self._finish(
            self._sum_up(facts, additive_cols, [*self.keys, *calendar_exprs])
        )

    def by_spans(
        self, spans: DataFrame, label_cols: Sequence[str], grain: str
    ) -> DataFrame:
        """Aggregate in one scan, assigning each day or month to every span whose range or lookback contains it."""
        lag_months = [
            months for name, months in GROWTH_LAG_MONTHS.items() if name in self.needs
        ]
        scan_slicers = self.slicers.with_year_before() if lag_months else self.slicers
        if grain == "day":
            extra_keys = {
                "unit_start": F.col("reading_date"),
                "is_selected": self.slicers.selects("reading_date"),
            }
            facts, additive_cols = self._ledger(
                scan_slicers, extra_keys, [*BUILDING_MONTH, "is_selected"], daily=True
            )
        else:
            facts, additive_cols = self._ledger(
                scan_slicers, {"unit_start": month_start("reading_date")}, None
            )
        totals = facts.groupBy(*self.keys, "unit_start").agg(
            *_aggregate_exprs(additive_cols), F.bit_or("day_bits").alias("day_bits")
        )

        lag = F.col("months_back")
        prior_exprs = {
            f"kwh_{months}_back": F.when(lag == months, F.col("energy_kwh"))
            for months in lag_months
        }
        current_exprs = {
            name: F.when(lag == 0, F.col(name))
            for name in (*additive_cols, "peak_demand_kw", "day_bits")
        }
        # The broadcast size is bounded by the number of days in the reporting period.
        joined = totals.join(
            F.broadcast(map_dates_to_spans(spans, label_cols, lag_months, grain)),
            "unit_start",
        )
        span_facts = joined.withColumns(
            {**prior_exprs, **current_exprs, "month": month_start("unit_start")}
        )
        return self._finish(
            self._sum_up(
                span_facts, [*additive_cols, *prior_exprs], self.keys, label_cols
            ).filter("readings > 0")
        )

    def _readings(self, slicers: Slicers) -> DataFrame:
        if "flags" not in self.needs:
            return self.portfolio.readings_in(slicers)
        if self.flags is None:
            return slicers.rows(
                with_threshold_flag(self.portfolio.readings), self.portfolio.buildings
            )
        anomalies = self.flags.filter("anomaly_flag").select(
            *BUILDING_DAY, "anomaly_flag"
        )
        return self.portfolio.readings_in(slicers).join(anomalies, BUILDING_DAY, "left")

    def _ledger(
        self,
        slicers: Slicers,
        extra_keys: Mapping[str, Column],
        billing_keys: Sequence[str] | None,
        daily: bool = False,
    ) -> tuple[DataFrame, list[str]]:
        """Return a fact table grouped by building-month and ``extra_keys``, and the names of its additive columns."""
        portfolio = self.portfolio
        dependencies = self.needs
        readings = self._readings(slicers)
        count_cols = ["anomaly_days"] if "flags" in dependencies else []
        if daily:
            count_exprs = dict.fromkeys(
                count_cols, holds(F.col("anomaly_flag")).cast("long")
            )
            facts = building_days(
                readings,
                *alias_columns(
                    {**extra_keys, **count_exprs, "first_day": F.col("reading_date")}
                ),
            )
        else:
            extra_aggs = alias_columns(
                {
                    **dict.fromkeys(count_cols, F.count_if("anomaly_flag")),
                    "first_day": F.min("reading_date"),
                }
            )
            facts = aggregate_building_months(
                readings, *alias_columns(extra_keys), also=extra_aggs
            )
        attribute_cols = [key for key in self.keys if key != "building_id"]
        if attribute_cols:
            facts = facts.join(
                portfolio.buildings.select("building_id", *attribute_cols),
                "building_id",
            )

        derived_exprs = {"energy_kwh": energy.total_kwh()}
        if "tariffs" in dependencies:
            facts = with_tariff(facts, portfolio.tariffs)
            derived_exprs |= {
                "energy_cost": energy.energy_cost(),
                "demand_cost": energy.demand_cost(),
            }
            if billing_keys:
                peak_window = Window.partitionBy(*billing_keys).orderBy(
                    F.desc("peak_demand_kw"), "first_day"
                )
                derived_exprs["demand_cost"] *= (
                    F.row_number().over(peak_window) == 1
                ).cast("int")
        if "factors" in dependencies:
            facts = with_factors(
                facts, portfolio.factors, portfolio.period, "month_start"
            )
            if self.missing_factor is not None:
                facts = facts.fillna(self.missing_factor, ["grid_factor", "gas_factor"])
            derived_exprs |= {
                "carbon_kg": energy.carbon_kg(),
                "electricity_carbon_kg": energy.electricity_carbon_kg(),
                "gas_carbon_kg": energy.gas_carbon_kg(),
                "avoided_carbon_kg": energy.avoided_carbon_kg(),
            }
        base_cols = [
            "readings",
            "outlier_days",
            "electricity_kwh",
            "natural_gas_kwh",
            "renewable_kwh",
            *count_cols,
        ]
        return facts.withColumns({**derived_exprs, "month": F.col("month_start")}), [
            *base_cols,
            *derived_exprs,
        ]

    def _sum_up(
        self,
        facts: DataFrame,
        additive_cols: list[str],
        by: list[str],
        label_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate ``facts`` on ``by`` and ``label_cols``. Subtotals roll up only the ``by`` keys."""
        if "days" not in self.needs:
            return _group_by(facts, by, self.subtotals, always=label_cols).agg(
                *_aggregate_exprs(additive_cols)
            )
        by_month = _group_by(facts, by, self.subtotals, always=[*label_cols, "month"])
        monthly_totals = by_month.agg(
            *_aggregate_exprs(additive_cols),
            F.bit_count(F.bit_or("day_bits")).alias("days"),
        )
        return monthly_totals.groupBy(*by, *label_cols).agg(
            *_aggregate_exprs(additive_cols), F.sum("days").cast("int").alias("days")
        )

    def _finish(self, totals: DataFrame) -> DataFrame:
        if "area" in self.needs:
            totals = _with_area(
                totals,
                self.slicers.buildings(self.portfolio.buildings),
                self.keys,
                self.subtotals,
            )
        return totals.withColumns(
            {name: F.expr(MEASURE_DEFINITIONS[name].formula) for name in self.names}
        )


def _aggregate_exprs(additive_cols: Sequence[str]) -> list[Column]:
    return [
        *(F.sum(name).alias(name) for name in additive_cols),
        F.max("peak_demand_kw").alias("peak_demand_kw"),
    ]


def _subsets(keys: Sequence[str]) -> list[list[str]]:
    return [
        list(subset)
        for size in range(len(keys) + 1)
        for subset in combinations(keys, size)
    ]


def _group_by(
    df: DataFrame, keys: list[str], subtotals: bool, always: Sequence[str] = ()
) -> GroupedData:
    if not (subtotals and keys):
        return df.groupBy(*keys, *always)
    return df.groupingSets(
        [[*subset, *always] for subset in _subsets(keys)], *keys, *always
    )


def _has_whole_months(portfolio: Portfolio, slicers: Slicers) -> bool:
    exclusive_ends = [
        day + timedelta(days=1)
        for day in (portfolio.period.end, slicers.last_date)
        if day
    ]
    return all(
        day.day == 1
        for day in (portfolio.period.start, slicers.first_date, *exclusive_ends)
        if day
    )


def _with_area(
    totals: DataFrame, buildings: DataFrame, keys: list[str], subtotals: bool
) -> DataFrame:
    """Add each group's floor area from ``buildings``, so each building counts once, with or without readings."""
    areas = _group_by(buildings, keys, subtotals).agg(
        F.sum("floor_area_sqft").alias("area_sqft")
    )
    if not keys:
        return totals.withColumn("area_sqft", areas.scalar())
    if not subtotals:
        return totals.join(areas, keys, "left")
    areas = areas.withColumnsRenamed({key: f"area_{key}" for key in keys})
    return totals.join(
        areas, [F.col(key).eqNullSafe(F.col(f"area_{key}")) for key in keys], "left"
    )
