"""Calendar drill-down from a date range total to individual days, with consistent measures at every grain."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.stats import alias_columns
from wattshed.operators.calendar_spans import build_calendar_spans
from wattshed.operators.measures import evaluate_measures_by_span
from wattshed.operators.tables import ALL, union_all
from wattshed.plans.anomaly_reports import stored_flags
from wattshed.plans.scenarios import validate_scenario_params, savings_columns
from wattshed.portfolio import Portfolio
from wattshed.slicers import Slicers

# Default date range for the drill-down. It starts and ends partway through a week, month, quarter and year.
DRILLDOWN_SLICERS = Slicers(first_date=date(2021, 3, 17), last_date=date(2024, 9, 14))

COST_MEASURES = ["energy_cost", "demand_cost", "total_cost"]
DRILLDOWN_MEASURES = [
    "total_energy_kwh",
    "energy_intensity",
    "yoy_growth",
    "mom_growth",
    *COST_MEASURES,
    "anomaly_days",
    "anomaly_rate",
]


def calendar_drilldown_table(
    spark: SparkSession,
    data_dir: str,
    by: str = "building_type",
    slicers: Slicers = DRILLDOWN_SLICERS,
    reduction: float = 0.10,
    renewable_increase: float = 0.05,
    flags_dir: str | None = None,
) -> DataFrame:
    """Compute energy, growth, cost, anomalies and savings by day, week, month, quarter, year and in total.

    ``by`` is building_type, city or building_id; rollup rows are included. Periods are clipped to the selected
    date range. Each demand charge is assigned to its month's peak day, so every grain sums to the same cost.
    """
    validate_scenario_params(reduction, renewable_increase)
    portfolio = Portfolio(spark, data_dir)
    period_by_grain = {
        "day": F.col("reading_date"),
        **{
            grain: F.trunc("reading_date", grain)
            for grain in ("week", "month", "quarter", "year")
        },
        "total": F.lit(portfolio.period.start),
    }
    period_window = "OVER (PARTITION BY grain, period)"
    spans = union_all(
        build_calendar_spans(
            spark, portfolio.period, slicers, {"grain": F.lit(grain), "period": period}
        )
        for grain, period in period_by_grain.items()
    ).selectExpr(
        "*",
        f"min(first_day) {period_window} AS period_start",
        f"max(last_day) {period_window} AS period_end",
    )

    label_columns = ["grain", "period_start", "period_end"]
    measures = [*DRILLDOWN_MEASURES, "total_electricity_kwh", "total_carbon_kg"]
    flags = stored_flags(spark, flags_dir)
    measures_df = evaluate_measures_by_span(
        portfolio,
        measures,
        [by],
        spans,
        label_columns,
        slicers,
        subtotals=True,
        flags=flags,
    )
    savings = savings_columns(portfolio, F.lit(reduction), F.lit(renewable_increase))
    return measures_df.fillna({by: ALL, **dict.fromkeys(COST_MEASURES, 0.0)}).select(
        by, *label_columns, *DRILLDOWN_MEASURES, *alias_columns(savings)
    )
