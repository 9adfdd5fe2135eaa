"""Compression-based language identification.

Each language has a Zstandard dictionary of raw sample text. A text is compressed with every dictionary and assigned
the language that gives the smallest compressed size. Prediction requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattshed.llm.batches import with_text_columns
from wattshed.llm.sampling import lottery
from wattshed.llm.words import WHITESPACE_SPLIT_TABLE, encode_utf8

UNDETERMINED = "und"
LETTER = r"\p{L}"
# Compress texts in chunks of this size; otherwise a long text would match against itself instead of the dictionary.
CHUNK_BYTES = 512
# Allow short matches, since languages differ in syllables as much as in words. The window covers the whole dictionary.
COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 4,
    "search_log": 3,
    "window_log": 19,
    "hash_log": 17,
    "chain_log": 16,
}
# Softmax temperature: saving this many bytes makes one language e times as likely as another.
BYTES_PER_LOG_ODDS = 2.0

_DIGITS_AND_PUNCTUATION = bytes(
    code for code in range(0x21, 0x7F) if not chr(code).isalpha()
)


def fit_dictionaries(
    labelled_docs: DataFrame, max_samples: int = 384, sample_chars: int = 384
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each ``lang``, ordered by descending text count.

    Each dictionary contains excerpts of at most ``sample_chars`` characters from at most ``max_samples`` distinct
    texts, which bounds the model size per language. Rows with a null language or no letters are ignored.
    """
    valid_docs = labelled_docs.select("lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(LETTER)
    )
    counts = dict(
        valid_docs.groupBy("lang").agg(F.approx_count_distinct("text")).collect()
    )
    if not counts:
        return {}
    lang_text_count = F.create_map(
        *(F.lit(value) for pair in counts.items() for value in pair)
    )[F.col("lang")]
    start = (
        F.pmod(F.hash("text"), F.greatest(F.length("text") - sample_chars, F.lit(1)))
        + 1
    )
    excerpts = (
        valid_docs.withColumn("ticket", lottery("text"))
        .filter(F.col("ticket") * lang_text_count < 4 * max_samples)
        .select(
            "lang", "ticket", F.substring("text", start, sample_chars).alias("excerpt")
        )
        .distinct()
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("ticket"))
        )
        .filter(F.col("place") <= max_samples)
    )
    samples = {
        language: []
        for language in sorted(
            counts, key=lambda language: (-counts[language], language)
        )
    }
    for row in sorted(excerpts.collect()):
        samples[row.lang].append(row.excerpt)
    return {
        language: b" ".join(_normalize_texts(pa.array(texts, pa.string())))
        for language, texts in samples.items()
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Predict each row's language from its full text alone, adding or replacing the following columns.

    - ``best_lang``: the language with the smallest compressed size. Ties are broken by dictionary order.
    - ``margin``: the fraction of bytes saved relative to the second-best language; 1 if there is only one language.
    - ``accepted_lang``: ``best_lang``, or ``und`` if the margin is below ``min_margin``.
    - ``score``: confidence in ``best_lang``, from 0 to 1.

    The result is ``und`` with margin and score 0 if the text is null or has no letters, or ``dictionaries`` is empty.
    Duplicate rows get the same prediction, and empty input returns no rows.
    """
    languages = np.array([*dictionaries, UNDETERMINED], dtype=object)
    dictionaries_bc = docs.sparkSession.sparkContext.broadcast(
        list(dictionaries.values())
    )

    def identify_batch(texts: pa.Array) -> dict:
        best = np.full(len(texts), -1)
        margins = np.zeros(len(texts))
        scores = np.zeros(len(texts))
        if dictionaries_bc.value:
            valid_rows = pc.indices_nonzero(
                pc.match_substring_regex(texts, LETTER)
            ).to_numpy()
            sizes = compressed_sizes(texts.take(valid_rows), dictionaries_bc.value)
            sorted_sizes = np.sort(sizes, axis=0)
            best[valid_rows] = sizes.argmin(axis=0)
            margins[valid_rows] = (
                1 - sorted_sizes[0] / sorted_sizes[1] if len(sizes) > 1 else 1
            )
            scores[valid_rows] = 1 / np.exp(
                (sorted_sizes[0] - sizes) / BYTES_PER_LOG_ODDS
            ).sum(axis=0)
        accepted = np.where(margins >= min_margin, best, -1)
        return {
            "best_lang": languages[best],
            "margin": margins,
            "accepted_lang": languages[accepted],
            "score": scores,
        }

    return with_text_columns(
        docs,
        identify_batch,
        "best_lang string, margin double, accepted_lang string, score double",
    )


def compressed_sizes(texts: pa.Array, dictionaries: list[bytes]) -> np.ndarray:
    """Return compressed sizes in bytes as a (dictionary, text) matrix, after deduplicating each text's words."""
    deduped_texts = (
        b" ".join([b"", *dict.fromkeys(text.split()), b""])
        for text in _normalize_texts(texts)
    )
    chunked_texts = [
        [text[i : i + CHUNK_BYTES] for i in range(0, len(text), CHUNK_BYTES)]
        for text in deduped_texts
    ]
    sizes = np.empty((len(dictionaries), len(texts)))
    for row, dictionary_bytes in zip(sizes, dictionaries):
        compress = _build_compressor(dictionary_bytes).compress
        row[:] = [
            sum(len(compress(chunk)) for chunk in chunks) for chunks in chunked_texts
        ]
    return sizes


def _build_compressor(dictionary_bytes: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_bytes, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters(**COMPRESSION_PARAMS)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Normalize whitespace and remove case, digits and punctuation, which carry little signal and break matches."""
    return [
        text.translate(WHITESPACE_SPLIT_TABLE, _DIGITS_AND_PUNCTUATION)
        for text in encode_utf8(pc.utf8_lower(texts))
    ]
