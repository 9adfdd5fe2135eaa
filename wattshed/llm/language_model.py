"""Document scoring with a recurrent language model trained on the corpus itself.

Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended; words are identified by 64-bit
hashes. The network predicts the most frequent words, the end token and an out-of-vocabulary (OOV) token, whose
probability is distributed over all other words in proportion to their add-one smoothed counts.

Every training text is used for both counting and training. Each task trains a replica on its partition, and Spark
averages the replicas after each round. The count table stays distributed: only the most frequent words (the head) are
broadcast, and rarer words are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.llm.batches import (
    build_list_array,
    limit_arrow_batch_bytes,
    get_row_indices,
    rebatch_by_bytes,
    slice_by_bytes,
)
from wattshed.llm.gru import END, GRUNetwork, Trainer
from wattshed.llm.sampling import lottery
from wattshed.llm.words import WordBatch, tokenize_whitespace
from wattshed.sources.scratch import materialize

OTHER_WORD, FIRST_WORD = END + 1, END + 2
# Sampling range (low, high) and learning rate for each round. Short early rounds keep the replicas from diverging.
TRAINING_ROUNDS = ((0.0, 0.1, 0.03), (0.1, 0.4, 0.015), (0.4, 1.0, 0.005))
UPDATES_PER_BATCH = 40
WEIGHTS_PER_ROW = 2048
# Buffer this many tokens before scoring, since a batched forward pass takes one step per token of its longest text.
POOL_TOKENS = 1 << 22
PARTIAL_SCORES_SCHEMA = "doc_id long, n_words long, log_counts double, log_other double, rare array<long>, network double"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``counts`` holds (word, n) for all training words; ``head`` holds the top words as two arrays."""

    network: GRUNetwork
    counts: DataFrame
    head: Broadcast
    texts: int
    tokens: int
    distinct_tokens: int
    other_mass: int


def fit_language_model(
    docs: DataFrame,
    vocabulary: int = 4096,
    hidden_size: int = 16,
    n_classes: int = 32,
    bptt_steps: int = 16,
    head_words: int = 1 << 19,
    seed: int = 0,
) -> LanguageModel:
    """Count words and train the network for one epoch. Null texts are treated as empty, and duplicates are retained.

    The network has ``hidden_size`` units, models the ``vocabulary`` most frequent words (ties broken by hash), and
    truncates backpropagation at ``bptt_steps`` tokens. Counts for the top ``head_words`` words are broadcast at 16 bytes
    each; this setting only affects performance. Empty input returns an untrained model that can still score documents.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    texts = docs.select("text")
    counts = materialize(
        texts.mapInArrow(_count_words, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    n_texts = texts.count()
    n_words, n_distinct = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
    ).first()
    words, frequencies = _get_top_words(counts, max(head_words, vocabulary))
    head_bc = docs.sparkSession.sparkContext.broadcast((words, frequencies))

    vocab_counts = frequencies[:vocabulary] + 1
    oov_mass = n_words + n_distinct + 1 - int(vocab_counts.sum())
    network = GRUNetwork.untrained(
        np.concatenate([[n_texts + 1, oov_mass], vocab_counts]),
        hidden_size,
        n_classes,
        seed,
    )
    sample_key = lottery("text")
    for low, high, learning_rate in TRAINING_ROUNDS:
        _train_round(
            network,
            texts.filter((sample_key >= low) & (sample_key < high)),
            head_bc,
            learning_rate,
            bptt_steps,
        )
    return LanguageModel(
        network,
        counts,
        head_bc,
        n_texts,
        n_words + n_texts,
        n_distinct + (n_texts > 0),
        oov_mass,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, n_tokens, n_known (tokens seen in training), unigram_score and score for each input row.

    ``score`` is the model's log10 probability of the full, untruncated text, and ``unigram_score`` is the same under an
    add-one smoothed unigram model. A null or empty text is scored as a single end token. Rows with null or duplicate
    ids are scored independently, other columns are ignored, and empty input returns no rows.
    """
    partial_scores = materialize(
        _compute_partial_scores(docs, model).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    rare_word_scores = (
        partial_scores.select("row", F.explode("rare").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("n") + 1)).alias("log_rare"),
        )
    )
    n_tokens = F.col("n_words") + 1
    log_counts = F.col("log_counts") + F.col("log_rare") + math.log10(model.texts + 1)
    return (
        partial_scores.withColumn("n_rare", F.size("rare"))
        .join(rare_word_scores, "row", "left")
        .fillna(0, ["rare_known", "log_rare"])
        .select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (
                F.col("n_words")
                - F.col("n_rare")
                + F.col("rare_known")
                + int(model.texts > 0)
            ).alias("n_known"),
            (
                log_counts
                - n_tokens * math.log10(model.tokens + model.distinct_tokens + 1)
            ).alias("unigram_score"),
            (F.col("network") + F.col("log_other") + F.col("log_rare")).alias("score"),
        )
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = np.concatenate(
            [
                tokenize_whitespace(batch["text"][rows]).hashes
                for rows in slice_by_bytes(batch["text"])
            ]
        )
        words, counts = np.unique(hashes.view(np.int64), return_counts=True)
        yield pa.record_batch({"word": words, "n": counts})


def _get_top_words(counts: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``limit`` most frequent words and their counts.

    The cutoff comes from a histogram of the counts, which avoids sorting the full table. For N tokens, the histogram
    has at most sqrt(2N) rows.
    """
    cutoff, remaining, n_tied = 0, limit, 1
    for count, n_words in sorted(counts.groupBy("n").count().collect(), reverse=True):
        if n_words > remaining:
            cutoff, n_tied = count, n_words
            break
        remaining -= n_words
    is_sampled = (F.col("n") == cutoff) & (
        F.col("word") / 2.0**64 + 0.5 < (1.1 * remaining + 100) / n_tied
    )
    top = (
        counts.filter((F.col("n") > cutoff) | is_sampled)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )
    return top["word"].to_numpy()[:limit], top["n"].to_numpy()[:limit]


def _encode_symbols(words: WordBatch, ranks: np.ndarray, n_symbols: int) -> np.ndarray:
    """Encode words as network symbols by frequency rank (-1 if unranked), appending ``END`` to each text."""
    symbols = np.where(
        (ranks >= 0) & (ranks + FIRST_WORD < n_symbols), ranks + FIRST_WORD, OTHER_WORD
    )
    return np.insert(
        symbols.astype(np.min_scalar_type(n_symbols)), words.offsets[1:], END
    )


def _train_round(
    network: GRUNetwork,
    texts: DataFrame,
    head_bc: Broadcast,
    learning_rate: float,
    bptt_steps: int,
) -> None:
    """Train one replica per partition and update ``network`` in place with their token-weighted average."""
    network_bc = texts.sparkSession.sparkContext.broadcast(
        (network.class_bounds, network.hidden, network.weights)
    )
    n_symbols = int(network.class_bounds[-1])

    def train_replica(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class_bounds, hidden_size, weights = network_bc.value
        trainer = Trainer(
            GRUNetwork(class_bounds, hidden_size, weights.copy()),
            learning_rate,
            bptt_steps,
        )
        vocabulary = pd.Index(head_bc.value[0][: n_symbols - FIRST_WORD])
        n_tokens = 0
        for batch in rebatch_by_bytes(batches):
            words = tokenize_whitespace(batch["text"])
            symbols = _encode_symbols(
                words, vocabulary.get_indexer(words.hashes.view(np.int64)), n_symbols
            )
            trainer.learn(symbols, UPDATES_PER_BATCH)
            n_tokens += len(symbols)
        if n_tokens:
            offsets = np.arange(0, len(weights), WEIGHTS_PER_ROW)
            chunks = np.split(trainer.network.weights, offsets[1:])
            yield pa.record_batch(
                {
                    "first": offsets,
                    "tokens": np.full(len(chunks), n_tokens),
                    "weights": chunks,
                }
            )

    replica_weights = texts.mapInArrow(
        train_replica, "first long, tokens long, weights array<float>"
    )
    avg_weights = replica_weights.groupBy("first").applyInArrow(
        _average_weights, "first long, weights array<float>"
    )
    for offset, weights in avg_weights.collect():
        network.weights[offset : offset + len(weights)] = weights


def _average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weighted_sum, total_tokens = 0.0, 0
    for batch in batches:
        token_counts = batch["tokens"].to_numpy()
        weighted_sum += token_counts @ batch["weights"].flatten().to_numpy().reshape(
            len(batch), -1
        )
        total_tokens += token_counts.sum()
        offset = batch["first"][:1]
    yield pa.record_batch(
        {"first": offset, "weights": [(weighted_sum / total_tokens).astype(np.float32)]}
    )


def _compute_partial_scores(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each text's score terms, except the count terms of ``rare`` words missing from the broadcast head."""
    head_bc = model.head
    log_oov_mass = math.log10(model.other_mass)
    gru = model.network
    network_bc = docs.sparkSession.sparkContext.broadcast(
        (gru.class_bounds, gru.hidden, gru.weights)
    )
    n_symbols = int(gru.class_bounds[-1])

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = GRUNetwork(*network_bc.value)
        head_index = pd.Index(head_bc.value[0])
        log_counts = np.log10(np.append(head_bc.value[1], 0) + 1)
        log_oov_probs = log_counts - log_oov_mass
        log_oov_probs[: n_symbols - FIRST_WORD] = 0

        def add_network_scores(
            buffered_batches: list[pa.RecordBatch], symbols: list[np.ndarray]
        ) -> pa.RecordBatch:
            combined = pa.concat_batches(buffered_batches)
            offsets = np.concatenate(
                [[0], np.cumsum(combined["n_words"].to_numpy() + 1)]
            )
            log_likelihoods = network.log_likelihoods(np.concatenate(symbols), offsets)
            return combined.append_column(
                "network", pa.array(log_likelihoods / math.log(10))
            )

        buffered_batches, symbols = [], []
        for batch in rebatch_by_bytes(batches):
            words = tokenize_whitespace(batch["text"])
            hashes = words.hashes.view(np.int64)
            ranks = head_index.get_indexer(hashes)
            row_indices = np.repeat(np.arange(len(batch)), words.counts)
            rare_indices = np.flatnonzero(ranks < 0)
            columns = {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "log_counts": np.bincount(
                    row_indices, log_counts[ranks], len(batch)
                ).astype(np.float64),
                "log_other": np.bincount(
                    row_indices, log_oov_probs[ranks], len(batch)
                ).astype(np.float64),
                "rare": build_list_array(
                    get_row_indices(words.offsets, rare_indices),
                    hashes[rare_indices],
                    len(batch),
                ),
            }
            buffered_batches.append(pa.record_batch(columns))
            symbols.append(_encode_symbols(words, ranks, n_symbols))
            if sum(map(len, symbols)) >= POOL_TOKENS:
                yield add_network_scores(buffered_batches, symbols)
                buffered_batches, symbols = [], []
        if buffered_batches:
            yield add_network_scores(buffered_batches, symbols)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score_partition, PARTIAL_SCORES_SCHEMA
    )
