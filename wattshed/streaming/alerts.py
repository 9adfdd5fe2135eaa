"""Streaming jobs for the operations team: load spike alerts and the load preceding emergency tickets."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattshed.functions.dates import peak_with_date, day_bitmask
from wattshed.functions.stats import has_multiple_values
from wattshed.operators.anomalies import ZSCORE_THRESHOLD
from wattshed.operators.tables import union_all
from wattshed.session import run_concurrently
from wattshed.sources.keyed_table import KeyedTable
from wattshed.sources.schemas import BUILDING_DAY, EMERGENCY
from wattshed.streaming.job import MONTH_PARTITION, StreamJob

BASELINE_TABLE = "live/seasonal_baseline"
PRIOR_DAYS = 7


class SpikeAlerts(StreamJob):
    """Maintains one alert per building-day with a reading whose seasonal z-score exceeds the threshold.

    Each building's baseline is computed once from the curated readings before the test split. It stays fixed
    across restarts so that sustained spikes cannot inflate it and mask themselves.
    """

    name = "spike_alerts"

    @cached_property
    def alerts(self) -> KeyedTable:
        rules = dict.fromkeys(["electricity_kwh", "baseline_kwh", "elec_zscore"], F.max)
        return self.table("spike_alerts", BUILDING_DAY, rules, "reading_date")

    @cached_property
    def baseline(self) -> DataFrame:
        return self.warehouse.read(BASELINE_TABLE)

    def store_baseline(self) -> None:
        history_df = self.portfolio.readings.filter(
            F.col("reading_date") < self.portfolio.period.test_start
        )
        baseline_df = history_df.groupBy(
            "building_id", F.month("reading_date").alias("month_of_year")
        ).agg(
            F.avg("electricity_kwh").alias("baseline_kwh"),
            F.when(
                has_multiple_values("electricity_kwh"), F.stddev_samp("electricity_kwh")
            ).alias("deviation_kwh"),
        )
        self.baseline = self.warehouse.write(BASELINE_TABLE, baseline_df.dropna())

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        if not self.warehouse.has(BASELINE_TABLE):
            self.store_baseline()
        return super().start(trigger_interval)

    def source(self) -> DataFrame:
        in_test_period = F.col("reading_date").between(
            self.portfolio.period.test_start, self.portfolio.period.end
        )
        return (
            self.feed("fact_energy")
            .filter(in_test_period)
            .select(*BUILDING_DAY, "electricity_kwh")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_df = (
            batch_df.groupBy(*BUILDING_DAY)
            .agg(F.max("electricity_kwh").alias("electricity_kwh"))
            .withColumn("month_of_year", F.month("reading_date"))
            .join(self.baseline, ["building_id", "month_of_year"])
            .withColumn(
                "elec_zscore",
                F.expr("try_divide(electricity_kwh - baseline_kwh, deviation_kwh)"),
            )
        )
        self.alerts.upsert(
            scored_df.filter(F.col("elec_zscore") > ZSCORE_THRESHOLD), batch_id
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class TicketPriorLoad(StreamJob):
    """Joins each emergency ticket to its building's readings for the week leading up to it, in any arrival order.

    New tickets are joined to stored readings from the same and previous month, and new readings to stored tickets
    from the same and next month. Duplicate matches are harmless because ``bit_or`` and ``max`` are idempotent.
    """

    name = "ticket_prior_load"

    @cached_property
    def tickets(self) -> KeyedTable:
        rules = {"building_id": F.max, "maintenance_date": F.max}
        return self.table(
            "emergency_tickets", ["maintenance_id"], rules, "maintenance_date"
        )

    @cached_property
    def daily_highs(self) -> KeyedTable:
        return self.table(
            "daily_highs", BUILDING_DAY, {"electricity_kwh": F.max}, "reading_date"
        )

    @cached_property
    def matches(self) -> KeyedTable:
        keys = ["maintenance_id", "building_id", "maintenance_date"]
        return self.table(
            "ticket_prior_load",
            keys,
            {"peak": F.max, "day_bits": F.bit_or},
            "maintenance_date",
        )

    def source(self) -> DataFrame:
        tickets_df = (
            self.feed("fact_maintenance")
            .filter(F.col("issue_type") == EMERGENCY)
            .select(*self.matches.keys)
        )
        readings_df = (
            self.feed("fact_energy")
            .filter("electricity_kwh >= 0")
            .select(*BUILDING_DAY, "electricity_kwh")
        )
        return union_all([tickets_df, readings_df])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.portfolio.spark,
            lambda: self.tickets.upsert(
                self.tickets.reduce(batch_df.filter("maintenance_id IS NOT NULL")),
                batch_id,
            ),
            lambda: self.daily_highs.upsert(
                self.daily_highs.reduce(batch_df.filter("reading_date IS NOT NULL")),
                batch_id,
            ),
        )
        (new_tickets_df, ticket_months), (new_readings_df, reading_months) = (
            self.tickets.latest(),
            self.daily_highs.latest(),
        )
        ticket_days_df = _explode_prior_days(new_tickets_df)
        stored_readings_df = self.daily_highs.read(
            _expand_month_filter(ticket_months, -1),
            ticket_days_df.select(*BUILDING_DAY).distinct(),
        )
        joined_df = union_all(
            [
                ticket_days_df.join(stored_readings_df, BUILDING_DAY, "left"),
                _explode_prior_days(
                    self.tickets.read(_expand_month_filter(reading_months, 1))
                ).join(new_readings_df, BUILDING_DAY),
            ]
        )
        has_reading = F.isnotnull("electricity_kwh")
        metrics = {
            "peak": peak_with_date("electricity_kwh", "reading_date"),
            "day_bits": day_bitmask("reading_date"),
        }
        updates_df = joined_df.withColumns(
            {name: F.when(has_reading, expr) for name, expr in metrics.items()}
        )
        self.matches.upsert(self.matches.reduce(updates_df), batch_id)

    def result(self) -> DataFrame:
        return self.matches.read().selectExpr(
            *self.matches.keys,
            "coalesce(bit_count(day_bits), 0) AS days_reported",
            "peak.value AS max_electricity_kwh",
            "peak.day AS max_date",
        )


def _expand_month_filter(
    month_filter: dict[str, set[int]], offset: int
) -> dict[str, set[int]]:
    return {
        MONTH_PARTITION: month_filter[MONTH_PARTITION]
        | {month + offset for month in month_filter[MONTH_PARTITION]}
    }


def _explode_prior_days(tickets_df: DataFrame) -> DataFrame:
    """Explode each ticket to one row per day in its lookback window, turning a range join into an equi-join."""
    lookback_dates = F.sequence(
        F.date_sub("maintenance_date", PRIOR_DAYS), "maintenance_date"
    )
    return tickets_df.withColumn("reading_date", F.explode(lookback_dates))
