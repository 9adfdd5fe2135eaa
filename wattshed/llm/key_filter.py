"""A size-bounded Bloom filter that prunes rows with no matching join key before the shuffle.

It has no false negatives. Exceeding its capacity only raises the false positive rate, so join results are
unaffected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_CELLS = 1 << 23
CELLS_PER_KEY = 8
# A key's low bits select a 64-bit cell; the six bits at each of these offsets select a bit within that cell.
PROBE_SHIFTS = (34, 40, 46, 52)


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter of up to 64 MB, broadcast to every executor."""

    cells: Broadcast

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys (signed 64-bit hashes) that may be in the filter."""
        cells = self.cells.value
        key_cells = cells[keys & (len(cells) - 1)]
        indices = np.flatnonzero(key_cells)
        for shift in PROBE_SHIFTS:
            indices = indices[
                (key_cells[indices] >> (keys[indices] >> shift & 63)) & 1 == 1
            ]
        return indices

    def may_hold(self, key: Column) -> Column:
        """Return a boolean column indicating whether each hash may be in the filter."""

        @F.arrow_udf("boolean")
        def probe_filter(keys: pa.Array) -> pa.Array:
            mask = np.zeros(len(keys), dtype=bool)
            mask[self.find(keys.to_numpy())] = True
            return pa.array(mask)

        return probe_filter(key)


def build_key_filter(df: DataFrame, key: Column) -> KeyFilter:
    """Build a Bloom filter from a column of 64-bit hashes. Only the aggregated cells are collected to the driver."""
    keys_df = df.select(key.alias("key"))
    n_cells = min(1 << (CELLS_PER_KEY * keys_df.count()).bit_length(), MAX_CELLS)
    bitmask = reduce(
        lambda left, right: left.bitwiseOR(right),
        (
            F.expr(f"shiftleft(1L, int(shiftright(key, {shift}) & 63))")
            for shift in PROBE_SHIFTS
        ),
    )
    cell_table = (
        keys_df.groupBy(F.col("key").bitwiseAND(n_cells - 1).alias("cell"))
        .agg(F.bit_or(bitmask).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(n_cells, dtype=np.int64)
    cells[cell_table["cell"].to_numpy()] = cell_table["bits"].to_numpy()
    return KeyFilter(df.sparkSession.sparkContext.broadcast(cells))
