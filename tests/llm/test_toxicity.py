"""Tests for toxicity scoring. All abusive text and slang in this module is synthetic."""

import random

import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from wattshed.llm.reports import toxicity_scores
from wattshed.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from wattshed.llm.toxicity_voters import (
    PATTERNS,
    ToxicityLabelers,
    encode_lexicon_terms,
)
from wattshed.operators.tables import create_summary_df

SLANG = ["grubnak", "snorfel", "plugwort"]


def labels(spark, rows):
    return create_summary_df(spark, rows, "doc_id long, toxic int")


def make_corpus(sample_toxic_terms):
    """Generate 300 documents, appending toxic terms to every sixth one."""
    rng = random.Random(0)
    return [
        (
            n,
            " ".join(
                [generate_text(n, 60), *(sample_toxic_terms(rng) if n % 6 == 0 else [])]
            ),
        )
        for n in range(300)
    ]


def test_predicts_held_out_labels(spark, medium_dir, sample_documents):
    scores = toxicity_scores(spark, medium_dir).toPandas()
    assert len(scores) == len(sample_documents) and scores.score.between(0, 1).all()
    assert (scores.predicted == (scores.score >= 0.3)).all()
    holdout = scores[scores.held_out].merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet"), on="doc_id"
    )
    assert (
        2
        * (holdout.predicted & holdout.toxic).sum()
        / (holdout.predicted.sum() + holdout.toxic.sum())
        > 0.85
    )


def test_labelers_distinguish_dense_from_sparse_matches():
    labelers = ToxicityLabelers(
        {"insults": encode_lexicon_terms(["idiot", "Crétin"])}, PATTERNS
    )
    texts = [
        "IDIOT, CRÉTIN!",
        f"idiot {generate_text(0, 900)} idiot",
        "idiotic",
        "oh shut up",
        None,
    ]
    matches = [
        {name for name, matched in zip(labelers.names, row) if matched}
        for row in labelers.fire(pa.array(texts))
    ]
    assert matches == [
        {"dense insults", "any insults"},
        {"any insults"},
        set(),
        {"dismissal"},
        set(),
    ]


def test_classifier_learns_slang_cooccurring_with_known_insults_without_labels(spark):
    docs_df = documents(
        spark,
        make_corpus(
            lambda rng: [*rng.sample(["idiot", "moron", "loser", "scum"], 2), *SLANG]
        ),
    )
    model = fit_toxicity_model(docs_df, labels(spark, []), max_examples=200)
    test_df = documents(
        spark,
        [
            (1, f"{generate_text(900, 50)} {' '.join(SLANG)}"),
            (2, generate_text(901, 50)),
        ],
    )
    assert [row.doc_id for row in drop_toxic(test_df, model, 0.3).collect()] == [2]


def test_learns_lexicons_from_labels_and_keeps_edge_case_rows(spark):
    rows = make_corpus(lambda rng: rng.choices(SLANG, k=3))
    label_rows = [(n, int(n % 6 == 0)) for n in range(120)] + [
        (0, 0),
        (121, None),
        (None, 1),
        (7777, 1),
        (9001, 0),
    ]
    docs_df = documents(
        spark,
        [
            *rows,
            *EDGE_CASE_ROWS,
            (999, f"{generate_text(1, 3000)} {' '.join(SLANG * 15)}"),
        ],
    )
    model = fit_toxicity_model(docs_df, labels(spark, label_rows))
    filtered_df = drop_toxic(docs_df, model, 0.3)
    assert filtered_df.columns == docs_df.columns
    assert sort_rows(filtered_df.select("doc_id", "text").collect()) == sort_rows(
        [row for row in rows if row[0] % 6] + EDGE_CASE_ROWS
    )
    scores = dict(score_toxicity(docs_df, model).select("doc_id", "toxicity").collect())
    assert scores[9001] == scores[9002] == pytest.approx(min(scores.values()))


def test_empty_table_returns_no_scores(spark, no_documents):
    assert (
        score_toxicity(
            no_documents, fit_toxicity_model(no_documents, labels(spark, []))
        ).collect()
        == []
    )
