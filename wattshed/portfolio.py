"""Access to a portfolio's curated tables, shared by all reports and models."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wattshed.operators.cleaning import curate_readings, impute_temperatures
from wattshed.period import Period
from wattshed.slicers import Slicers
from wattshed.sources.curated import READINGS_TABLE, CuratedReadingsStore
from wattshed.sources.inputs import RawTables
from wattshed.sources.parquet_tables import read_table
from wattshed.sources.schemas import BUILDING_DAY
from wattshed.sources.scratch import materialize
from wattshed.sources.warehouse import Warehouse


class Portfolio:
    """Curated tables, read from the persisted curated layer if it exists and otherwise derived from the raw tables.

    A report therefore runs unchanged on a directory of raw exports or on a warehouse populated by the curated
    load. Prefer the warehouse when running many reports, since cleaning then runs only once.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, curated: Warehouse | None = None
    ):
        """Pass ``curated`` to read the curated layer from a warehouse other than ``data_dir``."""
        self.spark = spark
        self.period = Period.of(spark)
        self.raw = RawTables(spark, data_dir)
        warehouse = curated or self.raw.warehouse
        self._stored = warehouse.locate("curated/*")
        self._stored_readings = (
            CuratedReadingsStore(warehouse) if READINGS_TABLE in self._stored else None
        )
        self._readings_are_stored = READINGS_TABLE in self._stored

    @cached_property
    def readings(self) -> DataFrame:
        """One row per accepted building-day, without nulls."""
        if self._stored_readings:
            return self._stored_readings.accepted()
        return curate_readings(
            self.raw["fact_energy"], self.buildings, self.period, self.tasks
        )

    @cached_property
    def tasks(self) -> int:
        """The task count for per-building processing, scaled to the raw feed's size; 0 lets Spark decide."""
        return self.raw.reading_tasks()

    def readings_in(self, slicers: Slicers) -> DataFrame:
        """Return the readings filtered by ``slicers`` after cleaning. Scans of persisted readings are pruned by year."""
        if self._stored_readings and slicers.narrows_dates:
            return slicers.rows(
                self._stored_readings.accepted(slicers.years_of(self.period)),
                self.buildings,
            )
        return slicers.rows(self.readings, self.buildings)

    @cached_property
    def weather(self) -> DataFrame:
        return self._curated("fact_weather") or impute_temperatures(
            self.raw["fact_weather"]
        )

    @cached_property
    def buildings(self) -> DataFrame:
        return self._unchanged("dim_building")

    @cached_property
    def tariffs(self) -> DataFrame:
        return self._unchanged("fact_energy_cost")

    @cached_property
    def factors(self) -> DataFrame:
        return self._unchanged("dim_emission_factor")

    @cached_property
    def tickets(self) -> DataFrame:
        return self._unchanged("fact_maintenance")

    @cached_property
    def labels(self) -> DataFrame:
        """Confirmed faults, used for model evaluation and threshold selection but never as a model input."""
        return self._unchanged("anomaly_labels")

    def pin_readings(self, *columns: str) -> Portfolio:
        """Materialize the cleaned readings, unless already persisted, for a job that reads them several times.

        If ``columns`` are given, only those and the key columns are kept, which avoids computing the others.
        """
        self.readings = self.reusable(
            self.readings.select(*BUILDING_DAY, *columns) if columns else self.readings
        )
        self._readings_are_stored = True
        return self

    def reusable(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame derived from the readings if reusing it would otherwise rerun cleaning."""
        if self._readings_are_stored:
            return df
        return materialize(df, by_building=True, default_buckets=self.tasks)

    def fingerprint(self, *tables: str) -> str:
        """Return a fingerprint of the tables' file metadata, the last batch and the period, without reading rows."""
        paths = [
            self._stored.get(f"curated/{name}") or self.raw.path(name)
            for name in tables
        ]
        files = self.spark.read.load(
            paths, format="binaryFile", recursiveFileLookup=True
        )
        digest = files.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]
        last_batch = (
            self._stored_readings and self._stored_readings.verdicts.last_batch()
        )
        return f"files {digest}, batch {last_batch}, {self.period}"

    def _curated(self, name: str) -> DataFrame | None:
        path = self._stored.get(f"curated/{name}")
        return read_table(self.spark, path) if path else None

    def _unchanged(self, name: str) -> DataFrame:
        return self._curated(name) or self.raw[name]
