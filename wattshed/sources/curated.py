"""Storage for curated readings: tables published by a full load and updated by incremental batches.

Readings are partitioned by year and building group. Reports scan only the years they need, and a batch reads and
rewrites only the groups that contain its buildings. Incremental changes are stored under the published version,
so each full load starts from a clean state.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.operators.tables import repartition_by_keys, union_all
from wattshed.sources.keyed_table import KeyedTable, MergeRule, newest
from wattshed.sources.parquet_tables import read_table, read_properties
from wattshed.sources.schemas import BUILDING_DAY, MEASURES
from wattshed.sources.warehouse import Warehouse

READINGS_TABLE = "curated/fact_energy"
QUARANTINE_TABLE = "quarantine/fact_energy"
DEDUPLICATED_TABLE = "staging/kept_deliveries"

GROUPS_SETTING = "spark.wattshed.buildingGroups"
YEAR, GROUP = "reading_year", "building_group"
PARTITIONS = {
    READINGS_TABLE: [YEAR, GROUP],
    QUARANTINE_TABLE: [GROUP],
    DEDUPLICATED_TABLE: [GROUP],
}


def get_group_count(spark: SparkSession) -> int:
    return int(spark.conf.get(GROUPS_SETTING, "8"))


def partition_columns(num_groups: int) -> dict[str, Column]:
    """Return the partition expressions.

    Groups use Spark's shuffle hash, so after a shuffle by building each task writes to only a few groups.
    """
    return {
        YEAR: F.year("reading_date"),
        GROUP: F.pmod(F.hash("building_id"), F.lit(num_groups)),
    }


class CuratedReadingsStore:
    """Access to accepted readings, quarantined readings and the deduplicated raw rows they are derived from."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @cached_property
    def verdicts(self) -> KeyedTable:
        """The readings table. A row with a ``reject_reason`` is a tombstone for a previously accepted reading."""
        return self._table(
            READINGS_TABLE,
            dict.fromkeys(
                [*MEASURES, "is_statistical_outlier", "reject_reason"], newest
            ),
        )

    @cached_property
    def rejections(self) -> KeyedTable:
        """The quarantine table. A row with a null ``reject_reason`` clears an earlier rejection."""
        return self._table(
            QUARANTINE_TABLE,
            dict.fromkeys(["record_id", *MEASURES, "reject_reason"], newest),
        )

    @cached_property
    def kept(self) -> KeyedTable:
        return self._table(
            DEDUPLICATED_TABLE,
            {"delivery": F.min, "first_batch": F.min, "last_batch": F.max},
        )

    def accepted(self, years: Collection[int] | None = None) -> DataFrame:
        """Return the current curated readings, optionally filtered to ``years``."""
        if self.verdicts.last_batch() is None:
            return read_base_snapshot(
                self.warehouse.spark,
                self.warehouse.folder.path(self.verdicts.loaded),
                years,
            )
        df = self.verdicts.read(None if years is None else {YEAR: years})
        return df.filter("reject_reason IS NULL").drop("reject_reason")

    def beside(
        self,
        other_df: DataFrame,
        rules: Mapping[str, MergeRule],
        num_partitions: int,
        years: Collection[int] | None = None,
    ) -> DataFrame:
        """Combine the readings with ``other_df`` per building-day, using a single shuffle by building.

        ``other_df`` is aggregated by ``rules``. ``is_accepted`` indicates whether the building-day has a curated
        reading; if not, the reading columns are null.
        """
        stored_df = self.verdicts.unmerged(None if years is None else {YEAR: years})
        value_cols = [*MEASURES, "is_statistical_outlier"]
        is_accepted = (
            F.isnull("reject_reason")
            if "reject_reason" in stored_df.columns
            else F.lit(True)
        )
        versions_df = stored_df.select(
            *BUILDING_DAY, *value_cols, is_accepted.alias("is_accepted"), "batch_id"
        )
        combined_df = repartition_by_keys(
            union_all([versions_df, other_df.select(*BUILDING_DAY, *rules)]),
            num_partitions,
            "building_id",
        )
        merge_rules = {**dict.fromkeys([*value_cols, "is_accepted"], newest), **rules}
        daily_df = combined_df.groupBy(*BUILDING_DAY).agg(
            *(rule(name).alias(name) for name, rule in merge_rules.items())
        )
        accepted_cols = {
            name: F.when(F.col("is_accepted"), F.col(name)) for name in value_cols
        }
        return daily_df.withColumns(accepted_cols).fillna({"is_accepted": False})

    def rejected(self) -> DataFrame:
        """Return the currently quarantined building-days with their reject reasons."""
        return self.rejections.read().filter("reject_reason IS NOT NULL")

    def _table(self, name: str, rules: Mapping[str, MergeRule]) -> KeyedTable:
        path = self.warehouse.path(name)
        partition_exprs = partition_columns(
            read_properties(self.warehouse.spark, path)["groups"]
        )
        partitions = {key: partition_exprs[key] for key in PARTITIONS[name]}
        version_dir = self.warehouse.folder.relative(path)
        return KeyedTable(
            self.warehouse,
            f"{version_dir}/_batches",
            BUILDING_DAY,
            rules,
            partitions,
            loaded=version_dir,
        )


def read_base_snapshot(
    spark: SparkSession, path: str, years: Collection[int] | None = None
) -> DataFrame:
    """Read the full-load snapshot of a published version, ignoring later incremental batches."""
    df = read_table(spark, path)
    return (df if years is None else df.filter(F.col(YEAR).isin(list(years)))).drop(
        YEAR, GROUP
    )
