"""Locate, read and validate a job's raw input tables."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from wattshed.errors import DataCheckError, MissingTableError
from wattshed.session import map_concurrently
from wattshed.sources.csv_files import CSV_OPTIONS, read_csv
from wattshed.sources.folders import Folder
from wattshed.sources.parquet_tables import get_bucket_count
from wattshed.sources.schemas import SCHEMAS
from wattshed.sources.warehouse import Warehouse

# Readings expand to about 20x their on-disk size during a sort, which Spark's partition sizing does not account for.
BYTES_PER_TASK = 12_000_000
SMALL_FEED_BYTES = 4_000_000


class RawTables:
    """Raw tables stored as ``<name>.parquet``, as ``<name>.csv`` or in a warehouse's staging layer."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.warehouse = Warehouse(spark, data_dir)

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema, without schema inference."""
        path = self.path(name)
        if path.endswith(".csv"):
            return read_csv(self.spark, path, SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def __contains__(self, name: str) -> bool:
        return self._find(name) is not None

    def check_schemas(self, names: Iterable[str]) -> None:
        """Raise ``DataCheckError`` if a table is missing a declared column or has a type mismatch."""
        errors = [
            error
            for table_errors in map_concurrently(
                self.spark, self._problems, names
            ).values()
            for error in table_errors
        ]
        if errors:
            raise DataCheckError("; ".join(errors))

    def reading_tasks(self) -> int:
        """Return the partition count for shuffling raw readings by building, or 0 to let Spark decide for a small feed."""
        path = self._find("fact_energy")
        size_bytes = Folder(self.spark, path).size() if path else 0
        if size_bytes <= SMALL_FEED_BYTES:
            return 0
        cores = self.spark.sparkContext.defaultParallelism
        return get_bucket_count(self.spark) or cores * math.ceil(
            size_bytes / BYTES_PER_TASK / cores
        )

    def path(self, name: str) -> str:
        if path := self._find(name):
            return path
        root = self.warehouse.folder.root
        raise MissingTableError(
            f"{root} holds neither {name}.parquet, {name}.csv nor staging/{name}"
        )

    def _find(self, name: str) -> str | None:
        folder = self.warehouse.folder
        for file_name in (f"{name}.parquet", f"{name}.csv"):
            if folder.has(file_name):
                return folder.path(file_name)
        return self.warehouse.locate(f"staging/{name}").get(f"staging/{name}")

    def _problems(self, name: str) -> list[str]:
        path = self.path(name)
        expected_types = {
            field.name: field.dataType.simpleString() for field in SCHEMAS[name]
        }
        if path.endswith(".csv"):
            header = self.spark.read.options(**CSV_OPTIONS).csv(path).columns
            return (
                []
                if header == list(expected_types)
                else [f"{name} has the header {header}, not {list(expected_types)}"]
            )
        actual_types = dict(self.spark.read.parquet(path).dtypes)
        return [
            f"{name}.{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
            for column, dtype in expected_types.items()
            if actual_types.get(column) != dtype
        ]
