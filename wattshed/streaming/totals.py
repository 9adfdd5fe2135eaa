"""Streaming carbon and cost aggregates, updated as late and re-sent readings arrive."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions import energy
from wattshed.functions.dates import peak_with_date, day_bitmask, month_start
from wattshed.operators.cleaning import unpack_delivery, delivery
from wattshed.operators.enrichment import with_factors, with_tariff
from wattshed.sources.keyed_table import KeyedTable
from wattshed.sources.schemas import BUILDING_DAY, BUILDING_MONTH
from wattshed.streaming.job import StreamJob

FUELS = ["electricity_kwh", "natural_gas_kwh", "renewable_kwh"]

# Sum as decimals so that retracting a superseded reading introduces no floating-point error.
KWH_DECIMAL_TYPE = "decimal(38, 12)"


class DailyCityCarbon(StreamJob):
    """Maintains daily energy and carbon totals per city from readings deduplicated by building-day.

    When a new reading supersedes the stored one, the old values are subtracted from the total and the new ones
    added, so totals are never recomputed. Superseded readings are looked up only in the batch's month partitions.
    """

    name = "daily_city_carbon"

    @cached_property
    def kept(self) -> KeyedTable:
        return self.table(
            "city_readings",
            ["reading_date", "building_id"],
            {"delivery": F.min},
            "reading_date",
        )

    @cached_property
    def totals(self) -> KeyedTable:
        merge_rules = dict.fromkeys(["buildings", *FUELS], F.sum)
        return self.table(
            "city_totals", ["city", "reading_date"], merge_rules, "reading_date"
        )

    def source(self) -> DataFrame:
        return (
            self.feed("fact_energy")
            .filter(self.portfolio.period.covers("reading_date"))
            .drop("received_at")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = self.kept.reduce(batch_df.withColumn("delivery", delivery()))
        with_city_df = deduplicated_df.join(
            self.portfolio.buildings.select("building_id", "city"), "building_id"
        )
        # Store the city with the reading so that a later retraction applies to the total it was added to.
        self.kept.upsert(
            with_city_df.withColumn(
                "delivery", F.col("delivery").withField("city", F.col("city"))
            ),
            batch_id,
        )

        incoming_df, partitions = self.kept.latest()
        previous_df = self.kept.read(
            partitions, matching=incoming_df.select(*self.kept.keys), before=batch_id
        )
        changelog_df = (
            incoming_df.join(
                previous_df.withColumnRenamed("delivery", "displaced"),
                self.kept.keys,
                "left",
            )
            .filter("displaced IS NULL OR delivery < displaced")
            .selectExpr(
                *BUILDING_DAY,
                "stack(2, 1, delivery, -1, displaced) AS (sign, delivery)",
            )
        )
        valid_df = unpack_delivery(changelog_df, "delivery.city", "sign").filter(
            " AND ".join(f"{fuel} >= 0" for fuel in FUELS)
        )
        signed_kwh_exprs = [
            f"CAST(sign * {fuel} AS {KWH_DECIMAL_TYPE}) AS {fuel}" for fuel in FUELS
        ]
        deltas_df = valid_df.selectExpr(
            "city", "reading_date", "sign AS buildings", *signed_kwh_exprs
        )
        self.totals.upsert(self.totals.reduce(deltas_df), batch_id)

    def result(self) -> DataFrame:
        double_casts = {fuel: F.col(fuel).cast("double") for fuel in FUELS}
        daily_totals_df = (
            self.totals.read().filter("buildings > 0").withColumns(double_casts)
        )
        return with_factors(
            daily_totals_df,
            self.portfolio.factors,
            self.portfolio.period,
            "reading_date",
        ).select(
            "city",
            "reading_date",
            "buildings",
            energy.total_kwh().alias("total_kwh"),
            energy.carbon_kg().alias("carbon_kg"),
        )


class DemandChargeTracker(StreamJob):
    """Tracks each building's highest reported demand per month and calculates the resulting demand charge."""

    name = "demand_charge_tracker"

    @cached_property
    def peaks(self) -> KeyedTable:
        return self.table(
            "monthly_peaks",
            BUILDING_MONTH,
            {"peak": F.max, "day_bits": F.bit_or},
            "month_start",
        )

    def source(self) -> DataFrame:
        in_period_df = self.feed("fact_energy").filter(
            self.portfolio.period.covers("reading_date")
        )
        return in_period_df.filter("peak_demand_kw >= 0").select(
            *BUILDING_DAY, "peak_demand_kw"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        monthly_peaks_df = batch_df.groupBy(
            "building_id", month_start("reading_date").alias("month_start")
        ).agg(
            F.max(peak_with_date("peak_demand_kw", "reading_date")).alias("peak"),
            F.bit_or(day_bitmask("reading_date")).alias("day_bits"),
        )
        self.peaks.upsert(
            monthly_peaks_df.join(
                self.portfolio.buildings.select("building_id"), "building_id"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        monthly_peaks_df = self.peaks.read().selectExpr(
            *BUILDING_MONTH,
            "peak.value AS peak_demand_kw",
            "peak.day AS peak_date",
            "bit_count(day_bits) AS days_reported",
        )
        with_tariff_df = with_tariff(monthly_peaks_df, self.portfolio.tariffs)
        return with_tariff_df.select(
            *monthly_peaks_df.columns, energy.demand_cost().alias("demand_cost")
        )
