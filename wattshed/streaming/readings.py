"""Streaming jobs over the raw feed: ingestion of daily building readings and data quality monitoring."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.stats import parse_expressions, alias_columns
from wattshed.operators import cleaning
from wattshed.operators.profiling import value_faults
from wattshed.session import run_concurrently
from wattshed.sources.keyed_table import KeyedTable
from wattshed.sources.parquet_tables import read_table
from wattshed.sources.schemas import BUILDING_DAY
from wattshed.streaming.job import StreamJob


class ReadingIngest(StreamJob):
    """Maintains one corrected reading per building-day and quarantines rows with unknown buildings or invalid dates.

    Rows are stored raw and corrected on read, because deduplication compares late rows by their raw values.
    """

    name = "reading_ingest"

    @cached_property
    def readings(self) -> KeyedTable:
        keys = ["reading_date", "building_id"]
        return self.table(
            "readings", keys, {"delivery": F.min, "deliveries": F.sum}, "reading_date"
        )

    def source(self) -> DataFrame:
        return self.feed("fact_energy")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        reject_reason = cleaning.first_failed_rule(
            cleaning.key_validation_rules(self.portfolio.period)
        )

        def with_reject_reason(df: DataFrame) -> DataFrame:
            return cleaning.with_registration(df, self.portfolio.buildings).withColumn(
                "reject_reason", reject_reason
            )

        deduplicated_df = self.readings.reduce(
            batch_df.withColumns(
                {"delivery": cleaning.delivery(), "deliveries": F.lit(1)}
            )
        )
        valid_df = with_reject_reason(deduplicated_df).filter("reject_reason IS NULL")
        # The quarantine keeps every rejected row, so join without deduplicating; Spark splits any skewed partitions.
        rejected_df = (
            with_reject_reason(batch_df)
            .filter("reject_reason IS NOT NULL")
            .select(*batch_df.columns, "reject_reason")
        )
        run_concurrently(
            self.portfolio.spark,
            lambda: self.readings.upsert(valid_df, batch_id),
            lambda: self.warehouse.write(
                f"quarantine/live_readings/batch-{batch_id:010d}", rejected_df
            ),
        )

    def result(self) -> DataFrame:
        return cleaning.unpack_delivery(self.readings.read(), "deliveries").withColumns(
            parse_expressions(cleaning.CORRECTIONS)
        )

    def quarantine(self) -> DataFrame:
        """Return every rejected raw row with its ``reject_reason``."""
        return read_table(
            self.portfolio.spark,
            *self.warehouse.locate("quarantine/live_readings/*").values(),
        )


class QualityMonitor(StreamJob):
    """Counts data quality issues by arrival date, so that a gateway failure is visible on the day it occurs."""

    name = "quality_monitor"

    @cached_property
    def problems(self) -> dict[str, Column]:
        value_checks = value_faults()
        return {
            "row_count": F.lit(True),
            "missing_rows": value_checks["missing_electricity"]
            | value_checks["missing_gas"]
            | value_checks["missing_occupancy"],
            "negative_rows": value_checks["negative_electricity"],
            "over_occupancy_rows": value_checks["occupancy_over_1"],
            "out_of_range_rows": ~F.expr(self.portfolio.period.covers("reading_date")),
            # Count every row for now; apply() resets the count to zero for registered buildings.
            "orphan_rows": F.lit(True),
            "late_rows": F.datediff("arrival_date", "reading_date") > 1,
        }

    @cached_property
    def counts(self) -> KeyedTable:
        return self.table(
            "feed_quality",
            ["arrival_date"],
            dict.fromkeys(self.problems, F.sum),
            "arrival_date",
        )

    def source(self) -> DataFrame:
        arrival_date = F.col("received_at").cast("date").alias("arrival_date")
        return self.feed("fact_energy").select(
            *BUILDING_DAY, *cleaning.IMPUTED_MEASURES, arrival_date
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        building_counts_df = batch_df.groupBy("arrival_date", "building_id").agg(
            *alias_columns(
                {
                    name: F.count_if(condition)
                    for name, condition in self.problems.items()
                }
            )
        )
        enriched_df = cleaning.with_registration(
            building_counts_df, self.portfolio.buildings
        )
        daily_counts_df = self.counts.reduce(
            enriched_df.withColumn(
                "orphan_rows", F.expr("if(is_registered, 0, orphan_rows)")
            )
        )
        self.counts.upsert(daily_counts_df, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()
