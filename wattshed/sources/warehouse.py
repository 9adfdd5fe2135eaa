"""Versioned storage for the tables, reports and models that jobs publish."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wattshed.errors import MissingTableError
from wattshed.sources.folders import Folder
from wattshed.sources.parquet_tables import read_table, write_table
from wattshed.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

PUBLISHED_MARKER = "_PUBLISHED"
VERSION_GLOB = "v[0-9]*"
RECORD_FILE = "record.json"


class Warehouse:
    """Named, versioned outputs under one root directory. Readers see the latest published version.

    A write populates ``<name>/v<number>`` and creates the publish marker last. Overwrites are therefore atomic,
    leave the previous version intact on failure, and can read from the table being replaced. Nothing is ever
    deleted; ``superseded`` lists the versions that can be expired. Each output supports one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        """If ``root`` is omitted, use a new directory under the session's checkpoint directory."""
        self.spark = spark
        self.folder = Folder(spark, root or new_scratch_path(spark, "warehouse"))

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield the path of the next version, and publish it if the block exits without an error."""
        existing_versions = self.folder.find(f"{name}/{VERSION_GLOB}")
        next_version = (
            int(existing_versions[-1].rsplit("/v", 1)[1]) + 1
            if existing_versions
            else 1
        )
        version_dir = f"{name}/v{next_version:08d}"
        yield self.folder.path(version_dir)
        self.folder.create_text(f"{version_dir}/{PUBLISHED_MARKER}")
        log.info("published %s", self.folder.path(version_dir))

    def locate(self, pattern: str) -> dict[str, str]:
        """Map each output name matching a glob pattern to the path of its latest published version."""
        return {
            version_dir.rsplit("/", 1)[0]: self.folder.path(version_dir)
            for version_dir in self._published(pattern)
        }

    def superseded(self, pattern: str) -> list[str]:
        """Return the paths of published versions that have been replaced by a newer one."""
        latest_paths = set(self.locate(pattern).values())
        return [
            path
            for path in map(self.folder.path, self._published(pattern))
            if path not in latest_paths
        ]

    def has(self, name: str) -> bool:
        return bool(self._published(name))

    def path(self, name: str) -> str:
        try:
            return self.locate(name)[name]
        except KeyError:
            raise MissingTableError(
                f"{name} has not been published in {self.folder.root}"
            ) from None

    def write(self, name: str, df: DataFrame, by_building: bool = False) -> DataFrame:
        """Publish ``df`` as a new table version and read it back. ``by_building`` opts in to bucketing."""
        with self.publishing(name) as path:
            stored_df = write_table(df, path, by_building)
        return stored_df

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name))

    def append_log(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to an unversioned, append-only log table."""
        df.write.mode("append").parquet(self.folder.path(name))

    def read_log(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.folder.path(name))

    def write_record(self, name: str, record: dict[str, Any]) -> None:
        """Publish a new version of a small JSON document."""
        with self.publishing(name) as path:
            Folder(self.spark, path).create_text(
                RECORD_FILE, json.dumps(record, indent=2)
            )

    def read_record(self, name: str) -> dict[str, Any]:
        return json.loads(Folder(self.spark, self.path(name)).read_text(RECORD_FILE))

    def _published(self, pattern: str) -> list[str]:
        markers = self.folder.find(f"{pattern}/{VERSION_GLOB}/{PUBLISHED_MARKER}")
        return [marker.removesuffix(f"/{PUBLISHED_MARKER}") for marker in markers]
