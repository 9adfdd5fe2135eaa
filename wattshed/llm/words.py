"""Vectorised word tokenization and hashing for batches of text, without allocating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = ord(" ")
CHUNK_BYTES = 8
LONG_WORD_BYTES = 32
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(CHUNK_BYTES + 1)], dtype=np.uint64
)

# Byte translation tables that lowercase A-Z and map every separator to a space.
_BYTES = [bytes([code]) for code in range(256)]
WHITESPACE_SPLIT_TABLE = b"".join(
    b" " if byte.isspace() else byte.lower() for byte in _BYTES
)
PUNCTUATION_SPLIT_TABLE = b"".join(
    b" " if byte.isascii() and not byte.isalnum() else byte.lower() for byte in _BYTES
)


class WordBatch(NamedTuple):
    """Flattened words of a batch of texts. The words of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    first_bytes: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to uint64 values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def tokenize_whitespace(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace and lowercase A-Z."""
    return _tokenize(texts, WHITESPACE_SPLIT_TABLE)


def tokenize_alphanumeric(texts: pa.Array) -> WordBatch:
    """Split texts into lowercased runs of Unicode letters, marks and digits; all other characters are separators."""
    lowered = pc.utf8_lower(texts)
    return _tokenize(
        pc.replace_substring_regex(lowered, r"[^\x00-\x7F\p{L}\p{M}\p{N}]+", " "),
        PUNCTUATION_SPLIT_TABLE,
    )


def window_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hash each sliding window of ``len(mask)`` words, using only the positions where the mask is 1."""
    num_windows = max(len(hashes) - len(mask) + 1, 0)
    combined = np.full(
        num_windows, xxhash.xxh3_64_intdigest(mask.encode()), dtype=np.uint64
    )
    for position, bit in enumerate(mask):
        if bit == "1":
            combined *= GOLDEN_RATIO
            combined += hashes[position : position + num_windows]
    return mix64(combined)


def _tokenize(texts: pa.Array, translation_table: bytes) -> WordBatch:
    encoded = encode_utf8(texts)
    data = b" ".join([b"", *encoded, b" " * CHUNK_BYTES]).translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    sizes = boundaries[1::2] - boundaries[::2]
    chunk_view = np.ndarray((len(data) - CHUNK_BYTES + 1,), "<u8", data, strides=(1,))

    first_bytes = chunk_view[starts] & LOW_BYTE_MASKS[np.minimum(sizes, CHUNK_BYTES)]
    hashes = mix64(first_bytes + sizes.view(np.uint64) * GOLDEN_RATIO)
    for offset in range(CHUNK_BYTES, LONG_WORD_BYTES, CHUNK_BYTES):
        active = np.flatnonzero(sizes > offset)
        chunks = (
            chunk_view[starts[active] + offset]
            & LOW_BYTE_MASKS[np.minimum(sizes[active] - offset, CHUNK_BYTES)]
        )
        hashes[active] = mix64(hashes[active] ^ chunks)
    for word_idx in np.flatnonzero(sizes > LONG_WORD_BYTES):
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            data[starts[word_idx] : starts[word_idx] + sizes[word_idx]]
        )

    text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
    return WordBatch(hashes, first_bytes, sizes, np.searchsorted(starts, text_starts))
