"""Utilities for passing text to Python workers in Arrow batches bounded by byte size rather than row count."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 2 << 20
TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = "7680k"


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to fit in 8 MB off-heap buffers, unless the session already sets a limit."""
    if spark.conf.get(TRANSFER_SETTING, None) is None:
        spark.conf.set(TRANSFER_SETTING, TRANSFER_BYTES)


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_by_bytes(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> list[slice]:
    """Return consecutive slices of at most ``batch_bytes`` plus one text. Individual texts are never split."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(end_offsets // batch_bytes)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_indices.tolist(), len(texts)])
    ]


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``batch_bytes`` in its ``text`` column."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], batch_bytes):
            yield batch[row_slice]
        release_memory()


def map_texts(batch_func: Callable[[pa.Array], dict], schema: str) -> Column:
    """Compute a struct column from ``text``. ``batch_func`` takes a batch of texts and returns one column per field."""
    limit_arrow_batch_bytes(SparkSession.active())
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    @F.arrow_udf(result_type)
    def analyse_texts(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(batch_func(texts[row_slice]), arrow_schema)
            for row_slice in slice_by_bytes(texts)
        ]
        release_memory()
        return pa.concat_batches(batches).to_struct_array()

    return analyse_texts(F.col("text").cast("string"))


def with_text_columns(
    df: DataFrame, batch_func: Callable[[pa.Array], dict], schema: str
) -> DataFrame:
    """Add the fields of ``map_texts`` as columns, replacing any of the same name. Each text is processed once."""
    result = map_texts(batch_func, schema)
    return df.withColumns(
        {name: result[name] for name in StructType.fromDDL(schema).names}
    )


def get_row_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Map positions in a flattened list column to their row indices."""
    return np.searchsorted(offsets, positions, side="right") - 1


def build_list_array(
    row_indices: np.ndarray, values: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into one list per row. The input must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )
