"""Toxicity scoring by weak supervision.

1. Labelling functions are built from fixed lexicons and patterns, and from lexicons induced from a sample of labelled
   texts. The induced lexicons cover languages and slang that the fixed ones miss.
2. Their votes are aggregated over the whole corpus. A generative label model estimates the functions' accuracies and
   correlations, and assigns a toxicity probability to each vote pattern.
3. A linear classifier over words and stems is trained on those soft labels. Only this classifier is used for scoring,
   and it generalises to terms that no labelling function covers.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.llm.batches import map_texts, with_text_columns
from wattshed.llm.label_models import CorrelatedLabelModel, fit_correlated_label_model
from wattshed.llm.sampling import bounded_sample
from wattshed.llm.terms import TermModel, fit_term_model, is_stem
from wattshed.llm.toxicity_voters import (
    LEXICONS,
    PATTERNS,
    ToxicityLabelers,
    encode_lexicon_terms,
)
from wattshed.llm.words import tokenize_alphanumeric
from wattshed.sources.scratch import materialize

# Minimum weight for an induced term to be included in the strict lexicon.
STRICT_WEIGHT = 1.0


class ToxicityModel(NamedTuple):
    voters: ToxicityLabelers
    label_model: CorrelatedLabelModel
    classifier: TermModel


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, Iterable[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Fit a toxicity model on a corpus and ``labels`` (doc_id, toxic 0 or 1), which may be partial or empty.

    Lexicons are induced from at most ``max_examples`` labelled texts, and the classifier is trained on at most that
    many texts from the whole corpus; both samples are deduplicated by text. The label model uses every row. Null labels
    and labels with no matching document are ignored, and an id with conflicting labels is treated as toxic.
    """
    max_label = F.max("toxic").cast("double")
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(max_label.alias("toxic"))
    )
    keyed_docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    text_labels = (
        keyed_docs.join(doc_labels, "doc_id")
        .groupBy("text_key")
        .agg(max_label.alias("target"))
    )
    labelers = _build_labelers(
        fit_term_model(_sample_examples(keyed_docs, text_labels, max_examples)),
        lexicons,
        patterns,
    )

    def apply_labelers(texts: pa.Array) -> dict:
        return {"votes": [row.tobytes() for row in labelers.fire(texts)]}

    doc_votes = materialize(
        with_text_columns(keyed_docs, apply_labelers, "votes binary").drop("text")
    )
    vote_counts = (
        doc_votes.join(doc_labels, "doc_id", "left")
        .groupBy("votes", "toxic")
        .count()
        .toArrow()
    )
    vote_matrix = _decode_votes(vote_counts["votes"], labelers)
    label_model = fit_correlated_label_model(
        vote_matrix,
        vote_counts["count"].to_numpy(),
        vote_counts["toxic"].to_numpy(),
        labelers.first_guess(vote_matrix),
    )

    @F.arrow_udf("double")
    def posterior(votes: pa.Array) -> pa.Array:
        return pa.array(label_model.posterior(_decode_votes(votes, labelers)))

    soft_labels = (
        doc_votes.select("text_key", "votes")
        .distinct()
        .select("text_key", posterior("votes").alias("target"))
    )
    classifier = fit_term_model(
        _sample_examples(keyed_docs, soft_labels, max_examples), always=labelers.terms
    )
    return ToxicityModel(labelers, label_model, classifier)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, replacing any existing column of that name.

    The score depends only on the full text, so duplicate rows score the same. Null and empty texts get the minimum
    score, like any text with no toxic terms. An empty input returns no rows.
    """
    return docs.withColumn("toxicity", _toxicity_score(model.classifier))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep the rows that score below the threshold, without adding a score column."""
    return docs.filter(_toxicity_score(model.classifier) < threshold)


def _toxicity_score(classifier: TermModel) -> Column:
    return map_texts(
        lambda texts: {"score": classifier.probabilities(tokenize_alphanumeric(texts))},
        "score double",
    )["score"]


def _decode_votes(
    votes: pa.Array | pa.ChunkedArray, labelers: ToxicityLabelers
) -> np.ndarray:
    return np.frombuffer(b"".join(votes.to_pylist()), dtype=bool).reshape(
        -1, len(labelers.names)
    )


def _build_labelers(
    term_model: TermModel,
    lexicons: Mapping[str, Iterable[str]],
    patterns: Mapping[str, str],
) -> ToxicityLabelers:
    terms_by_lexicon = {
        "induced strict": term_model.terms[
            term_model.classifier.weights >= STRICT_WEIGHT
        ],
        "induced broad": term_model.terms,
        "induced words": term_model.terms[~is_stem(term_model.terms)],
        "induced stems": term_model.terms[is_stem(term_model.terms)],
        **{name: encode_lexicon_terms(words) for name, words in lexicons.items()},
    }
    return ToxicityLabelers(
        {"abuse": np.concatenate(list(terms_by_lexicon.values())), **terms_by_lexicon},
        patterns,
    )


def _sample_examples(
    keyed_docs: DataFrame, targets: DataFrame, limit: int
) -> DataFrame:
    """Join a bounded sample of (text_key, target) to its texts and materialize it. The bound makes broadcasting safe."""
    sample = bounded_sample(materialize(targets), limit, "text_key")
    examples = keyed_docs.join(F.broadcast(sample), "text_key").dropDuplicates(
        ["text_key"]
    )
    return materialize(examples.select("text", "target"))
