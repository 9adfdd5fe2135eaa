import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import split_on_whitespace
from wattshed.llm.batches import slice_by_bytes
from wattshed.llm.components import find_connected_components
from wattshed.llm.key_filter import build_key_filter
from wattshed.llm.label_models import (
    fit_correlated_label_model,
    fit_independent_label_model,
)
from wattshed.llm.logistic import SparseRows, fit_logistic, sigmoid
from wattshed.llm.sampling import bounded_sample
from wattshed.llm.words import tokenize_alphanumeric, tokenize_whitespace
from wattshed.operators.tables import create_summary_df

TEXT_FRAGMENTS = st.sampled_from(
    [
        "a",
        "A",
        "é",
        "É",
        "\x00",
        " ",
        "\n",
        "\x0b",
        "\x1f",
        "\u00a0",
        "abcdefgh",
        "z" * 31,
    ]
)


@settings(deadline=None)
@given(st.lists(st.none() | st.lists(TEXT_FRAGMENTS).map("".join)))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = tokenize_whitespace(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in split_on_whitespace(text)]
    assert words.counts.tolist() == [len(split_on_whitespace(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_alphanumeric_tokenizer_ignores_unicode_case_and_punctuation():
    raw_hashes, normalized_hashes = (
        tokenize_alphanumeric(pa.array([text])).hashes.tolist()
        for text in ("«ÉTÉ»—Año, 42!", "été año 42")
    )
    assert raw_hashes == normalized_hashes and len(normalized_hashes) == 3


def test_slice_by_bytes_covers_all_texts_without_splitting_them():
    texts = pa.array(["aaaa", None, "b" * 50, "", "cc", "dddddd"])
    slices = slice_by_bytes(texts, batch_bytes=10)
    assert len(slices) == 3
    assert pa.concat_arrays([texts[row_slice] for row_slice in slices]).equals(texts)


def test_connected_components_handle_long_path_star_and_self_loop(spark):
    path = random.Random(0).sample(range(100, 140), 40)
    edges = [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(-3, 30)),
        (500, 500),
        (7, 99),
    ]
    components = find_connected_components(
        create_summary_df(spark, edges, "node long, root long")
    ).collect()
    assert sorted(components) == [(node, -3) for node in [*range(-2, 30), 99]] + [
        (node, 100) for node in range(101, 140)
    ]


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    might_contain = build_key_filter(spark.range(1000), F.xxhash64("id")).may_hold(
        F.xxhash64("id")
    )
    matched_ids = {
        row.id for row in spark.range(50_000).filter(might_contain).collect()
    }
    assert set(range(1000)) <= matched_ids and len(matched_ids) < 1020


def test_bounded_sample_caps_size_keeps_small_inputs_and_ignores_partitioning(spark):
    single_partition, multi_partition = (
        bounded_sample(spark.range(0, 5000, 1, partitions), 100, "id").collect()
        for partitions in (1, 7)
    )
    assert len(single_partition) == 100 and single_partition == multi_partition
    assert bounded_sample(spark.range(40), 100, "id").count() == 40


def test_logistic_regression_recovers_weights_from_soft_labels():
    dense = np.random.default_rng(0).integers(0, 2, (4000, 3)).astype(float)
    features = SparseRows(*np.nonzero(dense), dense[dense > 0], len(dense))
    targets = sigmoid(dense @ [2, -1, 0] - 0.5)
    weights, bias = fit_logistic(features, targets, 3, ridge=1e-3)
    assert [*weights, bias] == pytest.approx([2, -1, 0, -0.5], abs=0.01)
    assert (
        fit_logistic(features, targets, 3, ridge=1e-3, sparsity=20).weights > 0
    ).tolist() == [True, False, False]


def test_independent_label_model_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.97, 0.9, 0.75, 0.55])
    labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((20_000, 4)) < accuracies, labels, -labels) * (
        rng.random((20_000, 4)) < 0.8
    )
    model = fit_independent_label_model(
        *np.unique(votes, axis=0, return_counts=True), expected=np.full(4, 0.8)
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.1)
    assert (np.diff(model.accuracies) < 0).all()


def test_correlated_label_model_discounts_duplicated_noisy_labeler():
    rng = np.random.default_rng(2)
    labels = rng.random((20_000, 1)) < 0.3
    independent_votes = labels ^ (rng.random((20_000, 4)) < [0.05, 0.1, 0.1, 0.35])
    patterns, counts = np.unique(
        independent_votes[:, [0, 1, 2, 3, 3, 3, 3, 3]], axis=0, return_counts=True
    )
    model = fit_correlated_label_model(
        patterns, counts, np.full(len(patterns), np.nan), guess=patterns.mean(axis=1)
    )
    assert (model.parents[3:] >= 3).sum() == 4
    assert model.prevalence == pytest.approx(0.3, abs=0.02)
    assert model.rates[0, :, 0] == pytest.approx([0.05, 0.95], abs=0.03)
    assert model.posterior(np.array([[False] * 3 + [True] * 5]))[0] < 0.05
