"""Upserts on plain Parquet, with a cost proportional to the affected partitions rather than the whole table."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattshed.errors import MissingTableError
from wattshed.sources.parquet_tables import read_schema
from wattshed.sources.warehouse import Warehouse

MergeRule = Callable[[str], Column]
# Maps a subset of the partition columns to the values to read.
PartitionFilter = Mapping[str, Collection[int]]

FULL_LOAD_BATCH_ID = -1


def newest(column: str) -> Column:
    """Last-write-wins merge rule: keep the value from the latest batch."""
    return F.max_by(column, "batch_id")


@dataclass
class Manifest:
    """Snapshot metadata: the ranges of committed batch IDs and the data directories of each partition."""

    version: int = 0
    schema: dict | None = None
    batches: list[list[int]] = field(default_factory=list)
    live: dict[str, list[str]] = field(default_factory=dict)
    latest_folder: str | None = None


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserting numbered batches.

    ``rules`` maps each value column to an aggregate, such as ``F.sum``, ``F.max`` or ``newest``, that merges rows
    with the same key. ``partitions`` maps partition columns to integer expressions of the key. Each batch is
    written to its own directory and merged at read time; an upsert compacts any affected partition that already
    spans more than ``compact_after`` directories. A batch is committed once a manifest lists it, and committed
    batches are skipped, so replaying after a crash is idempotent.

    ``loaded`` is the directory of the base snapshot that precedes the first batch. It must use the same partitioning.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        rules: Mapping[str, MergeRule],
        partitions: Mapping[str, Column],
        compact_after: int = 16,
        loaded: str | None = None,
    ):
        self.warehouse = warehouse
        self.name = name
        self.keys = list(keys)
        self.rules = rules
        self.partitions = partitions
        self.compact_after = compact_after
        self.loaded = loaded

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if there is none."""
        return (
            self._manifest().batches[-1][1]
            if self.warehouse.folder.has(self._manifest_file(1))
            else None
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch is committed. Raise ``ValueError`` if it is uncommitted and out of order."""
        batch_ranges = self._manifest().batches
        if any(first <= batch_id <= last for first, last in batch_ranges):
            return True
        if batch_ranges and batch_id < batch_ranges[-1][1]:
            raise ValueError(
                f"{self.name} is at batch {batch_ranges[-1][1]} and cannot take the earlier batch {batch_id}"
            )
        return False

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df`` into the table. It must not contain duplicate keys."""
        if self.has_batch(batch_id):
            return
        manifest = self._manifest()
        df = df.select(*self.keys, *self.rules)
        manifest.schema = df.schema.jsonValue()
        manifest.latest_folder = self._write("batch", batch_id, df)
        affected_partitions = self._partitions_in(manifest.latest_folder)

        # Exclude the new batch from compaction so that a restart can still read the table's previous state.
        to_compact = [
            partition
            for partition in affected_partitions
            if len(manifest.live.get(partition, ())) > self.compact_after
        ]
        if to_compact:
            compacted_folder = self._write(
                "folded", batch_id - 1, self.reduce(self._open(manifest, to_compact))
            )
            manifest.live |= {partition: [compacted_folder] for partition in to_compact}
        for partition in affected_partitions:
            manifest.live.setdefault(partition, []).append(manifest.latest_folder)

        if manifest.batches and manifest.batches[-1][1] == batch_id - 1:
            manifest.batches[-1][1] = batch_id
        else:
            manifest.batches.append([batch_id, batch_id])
        manifest.version += 1
        self.warehouse.folder.publish_text(
            self._manifest_file(manifest.version), json.dumps(asdict(manifest))
        )

    def latest(self) -> tuple[DataFrame, dict[str, set[int]]]:
        """Return the latest batch's rows, one per key, and the partition values it affected."""
        manifest = self._manifest()
        folder = manifest.latest_folder
        manifest.live = {
            partition: [folder]
            for partition, folders in manifest.live.items()
            if folder in folders
        }
        partition_values = {
            column: {
                _parse_partition_values(partition)[column]
                for partition in manifest.live
            }
            for column in self.partitions
        }
        return self._open(manifest, manifest.live).drop("batch_id"), partition_values

    def read(
        self,
        partition_filter: PartitionFilter | None = None,
        matching: DataFrame | None = None,
        before: int | None = None,
    ) -> DataFrame:
        """Read the merged table. Partitions excluded by ``partition_filter`` are neither listed nor scanned.

        ``matching`` contains a subset of the key columns to semi-join on before merging. The result is
        partitioned by those columns.
        ``before`` reads the table as it was before the given batch ID, which must be that of the latest batch.
        """
        manifest = self._manifest()
        selected_partitions = _prune_partitions(manifest, partition_filter)

        def read_partitions(partitions: list[str]) -> DataFrame:
            df = self._open(manifest, partitions)
            return df if before is None else df.filter(F.col("batch_id") < before)

        if matching is not None:
            matched_df = read_partitions(selected_partitions).join(
                matching, matching.columns, "left_semi"
            )
            return self.reduce(matched_df.repartition(*matching.columns))
        unfragmented = [
            partition
            for partition in selected_partitions
            if len(manifest.live[partition]) == 1
        ]
        fragmented = [
            partition
            for partition in selected_partitions
            if len(manifest.live[partition]) > 1
        ]
        if not fragmented:
            return read_partitions(unfragmented).drop("batch_id")
        merged_df = self.reduce(read_partitions(fragmented))
        return (
            merged_df.union(read_partitions(unfragmented).drop("batch_id"))
            if unfragmented
            else merged_df
        )

    def keys_where(
        self, condition: str, partition_filter: PartitionFilter | None = None
    ) -> DataFrame:
        """Return the keys of rows matching ``condition``. Skips the merge, so superseded rows may also match."""
        return self.unmerged(partition_filter).filter(condition).select(*self.keys)

    def unmerged(self, partition_filter: PartitionFilter | None = None) -> DataFrame:
        """Return the unmerged rows with their ``batch_id``, for callers that merge them in their own shuffle."""
        manifest = self._manifest()
        return self._open(manifest, _prune_partitions(manifest, partition_filter))

    def reduce(self, df: DataFrame) -> DataFrame:
        """Aggregate ``df`` to one row per key using the table's merge rules."""
        return df.groupBy(*self.keys).agg(
            *[rule(column).alias(column) for column, rule in self.rules.items()]
        )

    def _open(self, manifest: Manifest, partitions: Collection[str]) -> DataFrame:
        if manifest.schema is None:
            raise MissingTableError(f"{self.name} has not received a batch yet")
        folders = [
            f"{folder}/{partition}"
            for partition in partitions
            for folder in manifest.live[partition]
        ]
        reader = self.warehouse.spark.read.schema(
            StructType.fromJson(manifest.schema).add("batch_id", "long")
        )
        return reader.parquet(*map(self.warehouse.folder.path, folders)).fillna(
            {"batch_id": FULL_LOAD_BATCH_ID}
        )

    def _write(self, prefix: str, batch_id: int, df: DataFrame) -> str:
        output_df = df.withColumns(
            {"batch_id": F.lit(batch_id).cast("long"), **self.partitions}
        )
        with self.warehouse.publishing(f"{self.name}/{prefix}-{batch_id:010d}") as path:
            output_df.hint("rebalance", *self.partitions).write.parquet(
                path, partitionBy=list(self.partitions)
            )
        return self.warehouse.folder.relative(path)

    def _partitions_in(self, folder: str) -> list[str]:
        pattern = "/".join(f"{column}=*" for column in self.partitions)
        return [
            path.removeprefix(f"{folder}/")
            for path in self.warehouse.folder.find(f"{folder}/{pattern}")
        ]

    def _manifest_file(self, version: int) -> str:
        return f"{self.name}/manifests/{version:010d}.json"

    def _manifest(self) -> Manifest:
        """Load the latest manifest. Versions are contiguous, so a binary search avoids a directory listing."""
        folder = self.warehouse.folder

        def is_missing(version: int) -> bool:
            return not folder.has(self._manifest_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if upper_bound > 1:
            version = (
                bisect_left(range(upper_bound), True, upper_bound // 2, key=is_missing)
                - 1
            )
            return Manifest(
                **json.loads(folder.read_text(self._manifest_file(version)))
            )
        if not self.loaded:
            return Manifest()
        base_schema = read_schema(self.warehouse.spark, folder.path(self.loaded))
        schema = StructType(
            [
                base_schema[name]
                for name in (*self.keys, *self.rules)
                if name in base_schema.names
            ]
        )
        live = {
            partition: [self.loaded] for partition in self._partitions_in(self.loaded)
        }
        return Manifest(schema=schema.jsonValue(), live=live)


def _parse_partition_values(partition: str) -> dict[str, int]:
    return {
        column: int(value)
        for column, value in (segment.split("=") for segment in partition.split("/"))
    }


def _prune_partitions(
    manifest: Manifest, partition_filter: PartitionFilter | None
) -> list[str]:
    filters = (partition_filter or {}).items()
    return [
        partition
        for partition in manifest.live
        if all(
            _parse_partition_values(partition)[name] in values
            for name, values in filters
        )
    ]
