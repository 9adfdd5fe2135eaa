"""Pack tokenised documents into training sequences using Karmarkar-Karp multiway differencing.

Only documents longer than a sequence are split, into full sequences and one remainder. The remainders and all
shorter documents in a pool are bin-packed into as few balanced windows as will hold them. A pool buffers a few million
tokens from one partition, so memory is bounded and no shuffle is needed.
"""

from __future__ import annotations

import heapq
import math
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wattshed.llm.batches import (
    limit_arrow_batch_bytes,
    release_memory,
    rebatch_by_bytes,
)
from wattshed.llm.tokenizing import ID_BYTES, pack_ids, build_text_encoder

# Number of low bits of a sequence id used for the per-partition counter. The high bits hold the partition id.
SEQUENCE_BITS = 32
CHUNKS_PER_BATCH = 512
# Maximum number of lighter windows to rebalance an overflowing window against before adding more windows.
REBALANCE_CANDIDATES = 128
CHUNK_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
    ]
    + [("ids", pa.binary())]
)

Window = tuple[int, list[int]]
Document = tuple[int | None, bytes]


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int,
    end_id: int,
    pool_tokens: int = 1 << 22,
) -> DataFrame:
    """Return one row per document chunk: doc_id, start, length, doc_tokens, sequence_id, offset and ids.

    Each document is encoded as its token ids followed by ``end_id``; null or empty text yields only ``end_id``.
    ``start`` is the chunk's token offset in the document and ``offset`` is its offset in the sequence, which holds at
    most ``capacity`` tokens. ``ids`` are little-endian unsigned 32-bit integers. All rows are packed, including those
    with a null or duplicate id. Other columns are ignored, and empty input yields no chunks. Each partition is sorted
    by document id so that tie-breaking is deterministic across task retries.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    limit_arrow_batch_bytes(docs.sparkSession)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pools = _tokenize_into_pools(
            batches, tokenizer_broadcast.value, end_id, pool_tokens
        )
        sequences = chain.from_iterable(
            map(partial(_pack_sequences, capacity=capacity), pools)
        )
        chunks = (
            chunk
            for seq_id, sequence in enumerate(sequences)
            for chunk in _iter_chunk_rows(seq_id, sequence, capacity)
        )
        while rows := list(islice(chunks, CHUNKS_PER_BATCH)):
            yield pa.record_batch(list(zip(*rows)), schema=CHUNK_SCHEMA)
        release_memory()

    sorted_docs = docs.select(
        F.col("doc_id").cast("long"), "text"
    ).sortWithinPartitions("doc_id", "text")
    base_sequence_id = F.shiftleft(F.spark_partition_id().cast("long"), SEQUENCE_BITS)
    chunks = sorted_docs.mapInArrow(pack_partition, from_arrow_schema(CHUNK_SCHEMA))
    return chunks.withColumn("sequence_id", base_sequence_id + F.col("sequence_id"))


def pack_windows(sizes: Sequence[int], capacity: int) -> list[Window]:
    """Pack items into balanced windows, raising the window count from a lower bound until none exceeds ``capacity``."""
    n_windows = max(
        math.ceil(sum(sizes) / capacity), sum(2 * size > capacity for size in sizes)
    )
    while True:
        windows = rebalance_overflows(
            balance_windows(sizes, n_windows), sizes, capacity
        )
        excess = sum(max(load - capacity, 0) for load, _ in windows)
        if not excess:
            return windows
        n_windows += math.ceil(excess / capacity)


def balance_windows(sizes: Sequence[int], n_windows: int) -> list[Window]:
    """Partition items into at most ``n_windows`` windows of near-equal load, each returned as (load, item indices).

    Each item starts as its own partial partition. The two with the largest spread between their maximum and minimum
    loads are merged, pairing heavy windows with light ones, until one remains. A partial partition is stored as a
    heap of its non-empty windows, so the cost of a merge scales with the smaller side.
    """
    partials = [
        (-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)
    ]
    heapq.heapify(partials)
    while len(partials) > 1:
        _, tie_break, max_load, windows = heapq.heappop(partials)
        _, _, other_max_load, other_windows = heapq.heappop(partials)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        max_load = max(max_load, other_max_load)
        if (n_merges := len(windows) + len(other_windows) - n_windows) > 0:
            lightest = [heapq.heappop(windows) for _ in range(n_merges)]
            other_windows.sort()
            for idx, (load, items) in enumerate(reversed(lightest)):
                other_windows[idx] = (
                    load + other_windows[idx][0],
                    items + other_windows[idx][1],
                )
                max_load = max(max_load, other_windows[idx][0])
        for window in other_windows:
            heapq.heappush(windows, window)
        min_load = windows[0][0] if len(windows) == n_windows else 0
        heapq.heappush(partials, (min_load - max_load, tie_break, max_load, windows))
    return partials[0][3] if partials else []


def rebalance_overflows(
    windows: list[Window], sizes: Sequence[int], capacity: int
) -> list[Window]:
    """Rebalance overflowing windows against underfilled ones by two-way differencing, keeping the window count.

    With few items per window, multiway differencing leaves a tail of overloaded windows, and adding windows to absorb
    it would increase padding in all the others. Candidates with many items are tried first, since small items allow
    finer adjustments. A pair is replaced only if its maximum load decreases.
    """
    windows = list(windows)
    for attempt in range(REBALANCE_CANDIDATES):
        overflowing = [idx for idx, (load, _) in enumerate(windows) if load > capacity]
        if not overflowing:
            break
        free_space = {
            idx: capacity - load
            for idx, (load, _) in enumerate(windows)
            if load < capacity
        }
        candidates = deque(
            sorted(
                free_space,
                key=lambda idx: -free_space[idx] * (len(windows[idx][1]) - 1),
            )
        )
        candidates.rotate(-attempt)
        for heavy_idx, light_idx in zip(overflowing, candidates):
            items = windows[heavy_idx][1] + windows[light_idx][1]
            pair = balance_windows([sizes[item] for item in items], 2)
            if max(pair)[0] < windows[heavy_idx][0]:
                windows[heavy_idx], windows[light_idx] = (
                    (load, [items[i] for i in indices]) for load, indices in pair
                )
    return windows


def _tokenize_into_pools(
    batches: Iterable[pa.RecordBatch],
    tokenizer_json: str,
    end_id: int,
    pool_tokens: int,
) -> Iterator[list[Document]]:
    encode, end_bytes = None, pack_ids([end_id])
    pool, n_tokens = [], 0
    for batch in rebatch_by_bytes(batches):
        encode = encode or build_text_encoder(tokenizer_json)
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"])):
            pool.append((doc_id, ids + end_bytes))
            n_tokens += len(ids) // ID_BYTES + 1
            if n_tokens >= pool_tokens:
                yield pool
                pool, n_tokens = [], 0
    if pool:
        yield pool


def _pack_sequences(
    pool: list[Document], capacity: int
) -> Iterator[list[tuple[Document, int]]]:
    """Yield the pool's packed sequences, each as a list of (document, chunk start in tokens) pairs."""
    remainders, sizes = [], []
    for document in pool:
        n_full_chunks, remainder_size = divmod(len(document[1]) // ID_BYTES, capacity)
        for chunk_idx in range(n_full_chunks):
            yield [(document, chunk_idx * capacity)]
        if remainder_size:
            remainders.append((document, n_full_chunks * capacity))
            sizes.append(remainder_size)
    for _, items in pack_windows(sizes, capacity):
        yield [remainders[item] for item in sorted(items)]


def _iter_chunk_rows(
    seq_id: int, sequence: list[tuple[Document, int]], capacity: int
) -> Iterator[tuple]:
    offset = 0
    for (doc_id, ids), start in sequence:
        chunk = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
        yield doc_id, start, len(chunk) // ID_BYTES, len(
            ids
        ) // ID_BYTES, seq_id, offset, chunk
        offset += len(chunk) // ID_BYTES
