"""Base class for streaming jobs: file sources, checkpointing, and starting and resuming queries.

Meter readings can arrive more than a year late, so no watermark is safe, and without one Spark's state store
would grow without bound. The jobs are therefore stateless. Each micro-batch is aggregated to one row per key
and upserted into a table using merge rules that are independent of arrival order and batch boundaries.
Tables are partitioned by month, and each batch reads and compacts only the affected partitions.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattshed.functions.dates import month_index
from wattshed.portfolio import Portfolio
from wattshed.sources.keyed_table import KeyedTable, MergeRule
from wattshed.sources.schemas import SCHEMAS
from wattshed.sources.warehouse import Warehouse

MONTH_PARTITION = "month_no"


class StreamJob(ABC):
    """A streaming job that reads Parquet files recursively from ``<feed_dir>/<table>/``.

    The building dimension is loaded at the start of a run; restart the job to pick up changes.
    """

    name: str

    def __init__(
        self,
        portfolio: Portfolio,
        warehouse: Warehouse,
        feed_dir: str,
        files_per_batch: int = 1000,
    ):
        self.portfolio = portfolio
        self.warehouse = warehouse
        self.feed_dir = feed_dir
        self.files_per_batch = files_per_batch

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the input stream with only the rows and columns the job needs."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the target tables. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def table(
        self,
        name: str,
        keys: Sequence[str],
        merge_rules: Mapping[str, MergeRule],
        date_col: str,
    ) -> KeyedTable:
        """Return a keyed table for this job, partitioned by the month of ``date_col``."""
        return KeyedTable(
            self.warehouse,
            f"live/{name}",
            keys,
            merge_rules,
            {MONTH_PARTITION: month_index(date_col)},
        )

    def feed(self, table_name: str) -> DataFrame:
        reader = self.portfolio.spark.readStream.schema(SCHEMAS[table_name])
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "recursiveFileLookup": True,
        }
        return reader.options(**options).parquet(f"{self.feed_dir}/{table_name}")

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Trigger at an interval such as "5 minutes", or process available files and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.source()
            .writeStream.foreachBatch(self.apply)
            .option(
                "checkpointLocation",
                self.warehouse.folder.path(f"checkpoints/{self.name}"),
            )
            .trigger(**trigger)
            .start()
        )

    def drain(self) -> None:
        """Process all files that have landed so far, then stop."""
        self.start().awaitTermination()
