import math
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    split_on_whitespace,
)
from wattshed.llm.gru import END, GRUNetwork, Trainer
from wattshed.llm.language_model import OTHER_WORD, fit_language_model, score_documents
from wattshed.llm.reports import document_likelihoods


@pytest.fixture
def network():
    bounds = np.array([0, 1, 3, 7])
    return GRUNetwork(
        bounds,
        4,
        np.random.default_rng(0).normal(0, 0.7, len(GRUNetwork(bounds, 4).weights)),
    )


def reference_log_likelihood(network, sequence):
    state = np.zeros(network.hidden)
    prev_token = END
    total = 0.0
    for token in sequence:
        input_proj = network.inputs[:, prev_token]
        hidden_proj = state @ network.recurrent
        update_gate, reset_gate = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = (1 - update_gate) * state + update_gate * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        class_scores, token_scores = np.split(
            np.exp(network.outputs @ [*state, 1]), [network.classes]
        )
        class_id = np.searchsorted(network.class_bounds, token, side="right") - 1
        in_class_scores = token_scores[
            network.class_bounds[class_id] : network.class_bounds[class_id + 1]
        ]
        total += math.log(
            class_scores[class_id]
            / class_scores.sum()
            * token_scores[token]
            / in_class_scores.sum()
        )
        prev_token = token
    return total


def log_likelihoods(network, sequences, **kwargs):
    return network.log_likelihoods(
        np.concatenate(sequences), np.cumsum([0, *map(len, sequences)]), **kwargs
    )


@pytest.mark.parametrize("window", [1, 7, 10_000])
def test_hidden_state_carries_across_windows(network, window):
    rng = np.random.default_rng(1)
    sequences = [[*rng.integers(1, 7, length), END] for length in (3, 0, 200, 3, 41)]
    expected = [reference_log_likelihood(network, sequence) for sequence in sequences]
    assert log_likelihoods(network, sequences, window=window) == pytest.approx(expected)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    batch = (*rng.integers(0, 7, (2, 6, 3)), rng.normal(0, 0.5, (3, 4)))
    _, gradient, _ = network.gradient(*batch)

    def compute_loss(perturbation):
        return GRUNetwork(
            network.class_bounds, 4, network.weights + perturbation
        ).gradient(*batch)[0]

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-7)


def test_training_learns_long_range_dependency():
    def make_sequence(opening_token, closing_token):
        return [opening_token, 1, 1, 1, closing_token, END]

    stream = np.concatenate(
        [
            make_sequence(token, token + 2)
            for token in np.random.default_rng(3).integers(2, 4, 8000)
        ]
    )
    network = GRUNetwork.untrained(np.bincount(stream), hidden=8, classes=3, seed=0)
    Trainer(network, learning_rate=0.05, truncation=16).learn(stream, updates=400)
    valid_prob, invalid_prob = np.exp(
        log_likelihoods(network, [make_sequence(2, 4), make_sequence(2, 5)])
    )
    assert valid_prob > 0.35 and invalid_prob < 0.02


def test_counts_are_exact_for_non_broadcast_words_and_edge_case_rows(spark):
    train_rows = (
        [(n, generate_text(n, 80)) for n in range(20)]
        + EDGE_CASE_ROWS[:5]
        + EDGE_CASE_ROWS[6:]
    )
    rows = [*train_rows[:20], *EDGE_CASE_ROWS, (50, "unseen"), (51, "ONE")]
    model = fit_language_model(
        documents(spark, train_rows), vocabulary=20, head_words=50
    )
    counts = Counter(
        token for _, text in train_rows for token in [*split_on_whitespace(text), None]
    )
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))

    def build_expected_row(doc_id, text):
        token_counts = [counts[token] for token in [*split_on_whitespace(text), None]]
        score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        return (
            doc_id,
            len(token_counts),
            sum(count > 0 for count in token_counts),
            score,
        )

    scored = score_documents(documents(spark, rows), model).collect()
    assert_same_rows(
        [row[:4] for row in scored], [build_expected_row(*row) for row in rows]
    )
    assert all(-math.inf < row.score < 0 for row in scored)
    network_score = log_likelihoods(model.network, [[OTHER_WORD, END]])[0] / math.log(
        10
    )
    for doc_id, count in ((50, 0), (51, 1)):
        score = next(row.score for row in scored if row.doc_id == doc_id)
        assert score == pytest.approx(
            network_score + math.log10((count + 1) / model.other_mass), rel=1e-5
        )


def test_gru_outperforms_unigram_baseline_on_held_out_documents(
    spark, medium_dir, sample_documents
):
    result = document_likelihoods(spark, medium_dir).toPandas()
    held_out = result[result.held_out]
    assert len(result) == len(sample_documents)
    assert set(result.train_tokens) == {result.n_tokens[~result.held_out].sum()}
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.1


def test_handles_empty_inputs(spark, no_documents):
    model = fit_language_model(no_documents)
    assert score_documents(no_documents, model).collect() == []
    scored = score_documents(documents(spark, [(1, "two words")]), model).collect()
    assert_same_rows(scored, [(1, 3, 0, 0.0, 3 * math.log10(0.5))], tolerance=1e-6)
