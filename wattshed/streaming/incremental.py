"""Incremental updates to the curated readings, avoiding a full reload of the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.operators import cleaning
from wattshed.plans.loading import BATCH_RANGE, kept_deliveries, load_curated
from wattshed.portfolio import Portfolio
from wattshed.sources.curated import READINGS_TABLE, CuratedReadingsStore
from wattshed.sources.schemas import BUILDING_DAY
from wattshed.sources.scratch import materialize
from wattshed.sources.warehouse import Warehouse

NEEDS_IMPUTATION = " OR ".join(
    f"{corrected} IS NULL" for corrected in cleaning.CORRECTIONS.values()
)
IS_REJECTED = "reject_reason IS NOT NULL"


class IncrementalCuration:
    """Incrementally updates the curated readings used by all reports, with the same result as a full reload.

    A single new row can shift a building's medians and change earlier imputed values, rejections and outlier flags.
    Each building in a batch is therefore reprocessed from its deduplicated raw rows. Only the few rows that may
    differ from the stored ones are written.
    """

    def __init__(self, portfolio: Portfolio, warehouse: Warehouse):
        self.portfolio = portfolio
        self.warehouse = warehouse

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch of raw rows. Batch IDs must increase; replaying a completed or interrupted batch is safe.

        If the warehouse has no curated layer yet, the batch is used for the initial full load.
        """
        if not self.warehouse.has(READINGS_TABLE):
            load_curated(self.portfolio.raw, self.warehouse, batch_df, batch_id)
            return
        store = CuratedReadingsStore(self.warehouse)
        if store.verdicts.has_batch(batch_id):
            return
        store.kept.upsert(
            kept_deliveries(cleaning.deduplicate_readings(batch_df), batch_id), batch_id
        )

        incoming_df, partitions = store.kept.latest()
        history_df = cleaning.unpack_delivery(
            store.kept.read(partitions, incoming_df.select("building_id").distinct()),
            "last_batch",
        )
        validated_df = cleaning.validate_and_flag_readings(
            history_df.withColumn("is_filled", F.expr(NEEDS_IMPUTATION)),
            self.portfolio.buildings,
            self.portfolio.period,
        )
        prior_outliers_df = store.verdicts.keys_where(
            "is_statistical_outlier", partitions
        ).withColumn("was_rejected", F.lit(False))
        prior_rejected_df = store.rejections.keys_where(
            IS_REJECTED, partitions
        ).withColumn("was_rejected", F.lit(True))
        prior_issues_df = (
            prior_outliers_df.union(prior_rejected_df)
            .groupBy(*BUILDING_DAY)
            .agg(F.max("was_rejected").alias("was_rejected"))
        )
        # Rewrite only rows that arrived in this batch, have imputed values, or are or were flagged or rejected.
        change_conditions = [
            f"last_batch = {batch_id}",
            "is_filled",
            "is_statistical_outlier",
            IS_REJECTED,
        ]
        joined_df = validated_df.join(
            materialize(prior_issues_df), BUILDING_DAY, "left"
        )
        changes_df = materialize(
            joined_df.filter(
                " OR ".join([*change_conditions, "was_rejected IS NOT NULL"])
            )
        )
        store.rejections.upsert(
            changes_df.filter(f"{IS_REJECTED} OR was_rejected"), batch_id
        )
        store.verdicts.upsert(changes_df, batch_id)

    def readings(self) -> DataFrame:
        """Return each accepted building-day with the first and last batch that contained a row for it."""
        store = CuratedReadingsStore(self.warehouse)
        merge_rules = {name: store.kept.rules[name] for name in BATCH_RANGE}
        daily_df = store.beside(
            store.kept.unmerged(), merge_rules, self.portfolio.tasks
        )
        return daily_df.filter("is_accepted AND first_batch IS NOT NULL").drop(
            "is_accepted"
        )

    def quarantine(self) -> DataFrame:
        """Return the currently rejected building-days with their rejection reasons."""
        return CuratedReadingsStore(self.warehouse).rejected()
