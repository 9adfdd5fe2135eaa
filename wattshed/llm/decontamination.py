"""Detect benchmark contamination in training text using spaced seeds, which tolerate word substitutions.

A seed is the hash of five words selected by a mask. Document seeds are joined with benchmark item seeds, and each
match gives a candidate alignment, verified by comparing the item with the words it covers. The masks are lossless:
every qualifying overlap contains a seed. A Bloom filter of the item seeds is applied during the corpus scan, so only
documents with a likely match enter the join, and the benchmark may be of any size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wattshed.llm.batches import build_list_array, get_row_indices, with_text_columns
from wattshed.llm.key_filter import build_key_filter
from wattshed.llm.words import tokenize_alphanumeric, window_hashes
from wattshed.sources.scratch import materialize

# Together these masks match any 8 words with one substitution, any 10 with two and any 15 with three.
SEED_MASKS = ("11111", "111011", "11010011")
WINDOW_WORDS = 16
WORDS_PER_SUBSTITUTION = 5
MIN_ITEM_WORDS = 8

SEEDED_SCHEMA = "n_words long, words binary, seed array<long>, position array<int>"
OVERLAP_TYPE = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("matched", pa.int64())]
)
WORD_TYPE = np.dtype(np.uint32)


def find_contamination(docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
    """Return one row per input row: doc_id, n_words, contaminated and ``overlaps`` (start, end, matched, item_id).

    A text overlaps an item of ``benchmark_df`` (item_id, text) if it contains 16 consecutive words of the item, or all
    of a shorter item, with at most one in five substituted. Case and punctuation are ignored. ``start`` and ``end``
    (exclusive) are zero-based word offsets in the document, and ``matched`` is the number of matching words in that
    span. Every occurrence of every item is listed, ordered by position.

    Null items are ignored, as are items of fewer than 8 words, which would match by chance. Null and empty texts are
    never flagged, and an empty benchmark flags nothing. Null and duplicate ids are passed through, other columns are
    ignored, and empty input returns no rows.
    """
    scanned_df, overlaps_df = _scan_for_overlaps(docs_df, benchmark_df)
    overlap = F.struct("start", "end", "matched", "item_id")
    text_overlaps_df = overlaps_df.groupBy("text_key").agg(
        F.sort_array(F.collect_set(overlap)).alias("overlaps")
    )
    return scanned_df.join(materialize(text_overlaps_df), "text_key", "left").select(
        "doc_id",
        "n_words",
        F.col("overlaps").isNotNull().alias("contaminated"),
        F.coalesce("overlaps", F.array()).alias("overlaps"),
    )


def drop_contaminated(docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, keeping all columns. Only Bloom filter matches are shuffled."""
    leaked_keys_df = materialize(
        _scan_for_overlaps(docs_df, benchmark_df)[1].select("text_key").distinct()
    )
    text_key = F.xxhash64(docs_df["text"])
    is_candidate = build_key_filter(leaked_keys_df, F.col("text_key")).may_hold(
        text_key
    )
    false_positives_df = docs_df.filter(is_candidate).join(
        leaked_keys_df, text_key == leaked_keys_df["text_key"], "left_anti"
    )
    return docs_df.filter(~is_candidate).union(false_positives_df)


def find_aligned_overlap(
    covered: np.ndarray, item_words: np.ndarray, shift: int
) -> dict | None:
    """Return the overlap, if any, when the item's first word is aligned with document word offset ``shift``.

    ``covered`` holds the document words aligned with the item, which may extend past either end of the document.
    """
    aligned_slice = slice(max(-shift, 0), max(-shift, 0) + len(covered))
    matches = np.zeros(len(item_words), dtype=np.int64)
    matches[aligned_slice] = item_words[aligned_slice] == covered
    window = min(WINDOW_WORDS, len(item_words))
    match_counts = np.convolve(matches, np.ones(window, dtype=np.int64), "valid")
    valid_starts = np.flatnonzero(
        match_counts >= window - window // WORDS_PER_SUBSTITUTION
    )
    if not len(valid_starts):
        return None
    positions = (
        np.flatnonzero(matches[valid_starts[0] : valid_starts[-1] + window])
        + valid_starts[0]
        + shift
    )
    return {"start": positions[0], "end": positions[-1] + 1, "matched": len(positions)}


def _scan_for_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their text hash as ``text_key``, and the verified overlaps of each distinct text."""
    distinct_items_df = (
        benchmark_df.select("item_id", "text")
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "text"))
    )
    items_df = materialize(
        _extract_seeds(distinct_items_df, lambda hashes: np.arange(len(hashes)))
    )
    items_df = items_df.filter(F.col("n_words") >= MIN_ITEM_WORDS)
    exploded_seeds = F.inline(F.arrays_zip("seed", "position"))
    item_seeds_df = items_df.select("item", exploded_seeds).withColumnRenamed(
        "position", "item_position"
    )

    seed_filter = build_key_filter(item_seeds_df, F.col("seed"))
    scanned_df = materialize(
        _extract_seeds(
            docs_df.select("doc_id", "text", F.xxhash64("text").alias("text_key")),
            seed_filter.find,
        )
    )
    candidates_df = scanned_df.filter(F.col("words").isNotNull()).dropDuplicates(
        ["text_key"]
    )
    alignments_df = (
        candidates_df.select("text_key", exploded_seeds)
        .join(item_seeds_df, "seed")
        .select(
            "text_key",
            "item",
            (F.col("position") - F.col("item_position")).alias("shift"),
        )
        .distinct()
        .join(
            items_df.select("item", "item_id", F.col("words").alias("item_words")),
            "item",
        )
        .join(candidates_df.select("text_key", "words"), "text_key")
    )
    # Send only the covered words to Python. Otherwise a text that quotes a whole benchmark is serialized once per item.
    first_byte = WORD_TYPE.itemsize * F.col("shift")
    covered_bytes = F.octet_length("item_words") + F.least(first_byte, F.lit(0))
    covered = F.substring("words", F.greatest(first_byte, F.lit(0)) + 1, covered_bytes)
    overlap = F.arrow_udf(_verify_overlaps, from_arrow_type(OVERLAP_TYPE))(
        covered, "item_words", "shift"
    )
    return scanned_df, alignments_df.select(
        "text_key", "item_id", F.inline(F.array(overlap))
    ).dropna(subset="matched")


def _extract_seeds(
    df: DataFrame, select_seeds: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Replace ``text`` with the selected seeds, their positions and, if any were selected, the text's word hashes."""

    def extract_batch_seeds(texts: pa.Array) -> dict:
        words = tokenize_alphanumeric(texts)
        selected = []
        for mask in SEED_MASKS:
            hashes = window_hashes(words.hashes, mask).view(np.int64)
            starts = select_seeds(hashes)
            starts = starts[
                starts + len(mask)
                <= words.offsets[get_row_indices(words.offsets, starts) + 1]
            ]
            selected.append(np.stack([starts, hashes[starts]]))
        selected = np.hstack(selected)
        starts, seeds = selected[:, selected[0].argsort(kind="stable")]
        row_indices = get_row_indices(words.offsets, starts)
        word_bytes = [None] * len(texts)
        for row in np.unique(row_indices):
            word_bytes[row] = (
                words.hashes[words.offsets[row] : words.offsets[row + 1]]
                .astype(WORD_TYPE)
                .tobytes()
            )
        return {
            "n_words": words.counts,
            "words": word_bytes,
            "seed": build_list_array(row_indices, seeds, len(texts)),
            "position": build_list_array(
                row_indices,
                (starts - words.offsets[row_indices]).astype(np.int32),
                len(texts),
            ),
        }

    return with_text_columns(df, extract_batch_seeds, SEEDED_SCHEMA).drop("text")


def _verify_overlaps(covered: pa.Array, items: pa.Array, shifts: pa.Array) -> pa.Array:
    overlaps = [
        find_aligned_overlap(
            np.frombuffer(words, WORD_TYPE), np.frombuffer(item, WORD_TYPE), shift
        )
        for words, item, shift in zip(
            covered.to_pylist(), items.to_pylist(), shifts.to_pylist()
        )
    ]
    return pa.array(overlaps, OVERLAP_TYPE)
