"""Sparse linear models over term features (whole words and their stems)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.llm.batches import (
    build_list_array,
    get_row_indices,
    rebatch_by_bytes,
    with_text_columns,
)
from wattshed.llm.logistic import LinearClassifier, SparseRows, fit_logistic
from wattshed.llm.words import LOW_BYTE_MASKS, WordBatch, tokenize_alphanumeric

# Stem lengths in bytes. A stem is encoded as the word's prefix read as an integer; a whole word as its hash.
STEM_BYTES = (4, 5, 6, 7)
# Term counts in longer texts are normalised to STANDARD_WORDS words. All counts are capped at MAX_OCCURRENCES.
STANDARD_WORDS, MAX_OCCURRENCES = 200, 3
# Feature selection: a term's frequency in positive examples must exceed (1 + base rate) / 2 of its total frequency by
# MIN_SURPLUS and come from more than one example. The top MAX_TERMS qualifying terms become candidates.
MIN_SURPLUS = 1.0
MIN_EXAMPLES = 1.5
MAX_TERMS = 4096
RIDGE, SPARSITY = 0.1, 0.1


class TermModel(NamedTuple):
    terms: np.ndarray
    classifier: LinearClassifier

    def probabilities(self, words: WordBatch) -> np.ndarray:
        return self.classifier.probabilities(term_features(words, self.terms))


def is_stem(terms: np.ndarray) -> np.ndarray:
    return terms.view(np.uint64) <= LOW_BYTE_MASKS[max(STEM_BYTES)]


def encode_word_terms(words: WordBatch) -> np.ndarray:
    """Encode each whole word as its hash, with the top bit set to distinguish it from a stem."""
    return (words.hashes | np.uint64(1 << 63)).view(np.int64)


def find_terms(words: WordBatch, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch word positions and term indices of all occurrences of ``terms``, which must be distinct."""
    term_lookup = pd.Index(terms)
    matches = []
    for positions, batch_terms in _extract_terms(words):
        term_indices = term_lookup.get_indexer(batch_terms)
        hits = np.flatnonzero(term_indices >= 0)
        matches.append(np.stack([positions[hits], term_indices[hits]]))
    return tuple(np.hstack(matches))


def term_features(words: WordBatch, terms: np.ndarray) -> SparseRows:
    """Build a sparse document-term matrix of length-normalised term frequencies."""
    positions, term_indices = find_terms(words, terms)
    cells, counts = np.unique(
        get_row_indices(words.offsets, positions) * len(terms) + term_indices,
        return_counts=True,
    )
    rows, columns = np.divmod(cells, max(len(terms), 1))
    return SparseRows(
        rows,
        columns,
        _normalized_term_frequency(counts, words.counts[rows]),
        len(words.counts),
    )


def fit_term_model(examples: DataFrame, always: np.ndarray | None = None) -> TermModel:
    """Fit a term model on a bounded set of examples (text, target in [0, 1]). The input is scanned several times.

    Spark counts all terms and selects those most associated with the target as candidates, along with any in
    ``always``. A sparse logistic regression then retains the few that are predictive.
    """
    base_rate = examples.agg(F.avg("target")).first()[0] or 0.0
    totals = (
        examples.mapInArrow(
            _count_terms,
            "term long, usage double, positive_usage double, positives double",
        )
        .groupBy("term")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("usage", "positive_usage", "positives")
            )
        )
    )
    surplus = F.col("positive_usage") - (1 + base_rate) / 2 * F.col("usage")
    ranked_df = totals.filter(
        (surplus > MIN_SURPLUS) & (F.col("positives") > MIN_EXAMPLES)
    ).orderBy(surplus.desc(), "term")
    terms = ranked_df.limit(MAX_TERMS).toArrow()["term"].to_numpy()
    if always is not None:
        terms = np.union1d(terms, always)

    def extract_features(texts: pa.Array) -> dict:
        rows, columns, values, n_rows = term_features(
            tokenize_alphanumeric(texts), terms
        )
        return {
            "columns": build_list_array(rows, columns, n_rows),
            "values": build_list_array(rows, values, n_rows),
        }

    table = (
        with_text_columns(
            examples, extract_features, "columns array<long>, values array<double>"
        )
        .drop("text")
        .toArrow()
    )
    rows = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["columns"]).to_numpy()
    )
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    features = SparseRows(rows, columns, values, len(table))
    weights, bias = fit_logistic(
        features, table["target"].to_numpy(), len(terms), RIDGE, SPARSITY
    )
    return TermModel(terms[weights > 0], LinearClassifier(weights[weights > 0], bias))


def _normalized_term_frequency(
    term_counts: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    return np.minimum(
        term_counts * np.minimum(STANDARD_WORDS / word_counts, 1), MAX_OCCURRENCES
    )


def _extract_terms(words: WordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    yield np.arange(len(words.hashes)), encode_word_terms(words)
    for size in STEM_BYTES:
        positions = np.flatnonzero(words.sizes >= size)
        yield positions, (words.first_bytes[positions] & LOW_BYTE_MASKS[size]).view(
            np.int64
        )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-batch term statistics: total frequency, frequency in positive examples and positive example count."""
    for batch in rebatch_by_bytes(batches):
        words = tokenize_alphanumeric(batch["text"])
        targets = batch["target"].to_numpy()
        word_to_row = np.repeat(np.arange(len(batch)), words.counts)
        for positions, batch_terms in _extract_terms(words):
            term_indices, terms = pd.factorize(batch_terms)
            cells, counts = np.unique(
                term_indices * len(batch) + word_to_row[positions], return_counts=True
            )
            term_indices, rows = np.divmod(cells, len(batch))
            term_freq = _normalized_term_frequency(counts, words.counts[rows])
            stats = {
                "usage": term_freq,
                "positive_usage": term_freq * targets[rows],
                "positives": targets[rows],
            }
            if len(terms):
                yield pa.record_batch(
                    {"term": terms}
                    | {name: np.bincount(term_indices, x) for name, x in stats.items()}
                )
