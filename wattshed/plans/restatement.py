"""Snapshot monthly metrics at period close and report how late-arriving data restates them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions import energy
from wattshed.operators.enrichment import (
    aggregate_building_months,
    with_factors,
    with_tariff,
)
from wattshed.plans.loading import load_curated
from wattshed.portfolio import Portfolio
from wattshed.slicers import Slicers
from wattshed.sources.curated import (
    READINGS_TABLE,
    CuratedReadingsStore,
    read_base_snapshot,
)
from wattshed.sources.schemas import BUILDING_MONTH, MEASURES
from wattshed.sources.warehouse import Warehouse
from wattshed.streaming.incremental import IncrementalCuration

# A measure counts as unchanged if its absolute difference is within this tolerance.
TOLERANCE = 1e-6

CHANGE_CONDITIONS = {
    "added_days": "was_accepted IS NULL",
    "removed_days": "NOT is_accepted",
    "changed_days": " OR ".join(
        f"abs({name} - old_{name}) > {TOLERANCE}" for name in MEASURES
    ),
}


def late_data_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    close: date = date(2024, 1, 2),
) -> DataFrame:
    """Report restatements of each building's monthly energy, carbon and cost for the years before ``close``.

    Loads the rows received before the close date and persists their monthly metrics as an immutable snapshot.
    All later rows are then merged into the same curated readings. The job is idempotent: a rerun reuses the
    snapshot, and merging the same rows again has no effect.
    """
    source = Portfolio(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    closed_years = Slicers(last_date=date(close.year - 1, 12, 31))
    close_prefix = f"closes/{close}"
    raw_readings = source.raw["fact_energy"]
    is_on_time = F.col("received_at") < close.isoformat()

    if not warehouse.has(f"{close_prefix}/readings"):
        load_curated(source.raw, warehouse, raw_readings.filter(is_on_time))
        closed_portfolio = Portfolio(spark, data_dir, curated=warehouse)
        months = aggregate_building_months(closed_portfolio.readings_in(closed_years))
        warehouse.write(
            f"{close_prefix}/monthly_figures",
            _compute_monthly_metrics(closed_portfolio, months, "closed"),
        )
        warehouse.write_record(
            f"{close_prefix}/readings",
            {"version": warehouse.folder.relative(warehouse.path(READINGS_TABLE))},
        )

    next_batch_id = (CuratedReadingsStore(warehouse).kept.last_batch() or 0) + 1
    IncrementalCuration(source, warehouse).apply(
        raw_readings.filter(~is_on_time), next_batch_id
    )

    current_portfolio = Portfolio(spark, data_dir, curated=warehouse)
    snapshot_path = warehouse.folder.path(
        warehouse.read_record(f"{close_prefix}/readings")["version"]
    )
    years = closed_years.years_of(current_portfolio.period)
    snapshot = read_base_snapshot(spark, snapshot_path, years)
    months = _restated_months(
        CuratedReadingsStore(warehouse), snapshot, years, current_portfolio.tasks
    )
    report = _compute_monthly_metrics(
        current_portfolio, months, "restated", *CHANGE_CONDITIONS
    ).join(warehouse.read(f"{close_prefix}/monthly_figures"), BUILDING_MONTH, "left")
    metric_columns = [
        f"{prefix}_{metric}"
        for metric in ("kwh", "carbon_kg", "cost")
        for prefix in ("closed", "restated")
    ]
    return warehouse.write(
        f"{close_prefix}/restatement",
        report.select(*BUILDING_MONTH, *CHANGE_CONDITIONS, *metric_columns),
    )


def _compute_monthly_metrics(
    portfolio: Portfolio, months: DataFrame, prefix: str, *passthrough_columns: str
) -> DataFrame:
    months_with_tariff = with_tariff(months, portfolio.tariffs)
    return with_factors(
        months_with_tariff, portfolio.factors, portfolio.period, "month_start"
    ).select(
        *BUILDING_MONTH,
        *passthrough_columns,
        energy.total_kwh().alias(f"{prefix}_kwh"),
        energy.carbon_kg().alias(f"{prefix}_carbon_kg"),
        (energy.energy_cost() + energy.demand_cost()).alias(f"{prefix}_cost"),
    )


def _restated_months(
    store: CuratedReadingsStore, snapshot: DataFrame, years: list[int], num_tasks: int
) -> DataFrame:
    """Aggregate the current readings by building-month, counting the days that differ from the close snapshot."""
    column_renames = {name: f"old_{name}" for name in MEASURES}
    old_readings = snapshot.withColumnsRenamed(column_renames).withColumn(
        "was_accepted", F.lit(True)
    )
    daily_comparison = store.beside(
        old_readings,
        dict.fromkeys([*column_renames.values(), "was_accepted"], F.max),
        num_tasks,
        years,
    )
    change_counts = [
        F.expr(f"int(count_if({condition})) AS {name}")
        for name, condition in CHANGE_CONDITIONS.items()
    ]
    return aggregate_building_months(
        daily_comparison.filter("is_accepted OR was_accepted"), also=change_counts
    )
