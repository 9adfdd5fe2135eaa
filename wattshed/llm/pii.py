"""Detect and redact personally identifiable information (PII) using weak supervision.

Regex patterns generate candidate spans and labelers vote on them. For each span kind, expectation-maximisation
estimates labeler accuracy from agreement across the whole corpus. The resulting soft labels train a linear span
classifier, which also uses span shape and context words as features. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.llm.batches import map_texts, with_text_columns
from wattshed.llm.label_models import IndependentVoters, fit_independent_label_model
from wattshed.llm.logistic import LinearClassifier, SparseRows, fit_logistic
from wattshed.llm.pii_labelers import KINDS, LABELERS, Candidate, find_candidates
from wattshed.llm.sampling import bounded_sample
from wattshed.sources.scratch import materialize

FEATURE_BUCKETS = 1 << 16
RIDGE_PENALTY = 1.0
SPAN_VOTES_SCHEMA = (
    "spans array<struct<kind: string, votes: array<tinyint>, features: array<int>>>"
)
DETECTED_SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long, base: boolean, probability: double>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    base: bool
    probability: float


class SpanModel(NamedTuple):
    """A label model for each span kind, and the classifier trained on their soft labels."""

    labelers: Mapping[str, IndependentVoters]
    classifier: LinearClassifier


def fit_span_model(docs: DataFrame, max_examples: int = 30_000) -> SpanModel:
    """Fit the label models on all spans in the corpus, and train the classifier on at most ``max_examples``.

    If the corpus has no candidate spans, the resulting model accepts only base spans.
    """
    spans = materialize(
        docs.select(F.inline(map_texts(_vote_on_texts, SPAN_VOTES_SCHEMA)["spans"]))
    )
    vote_counts = sorted(spans.groupBy("kind", "votes").count().collect())
    prior_accuracies = np.array(list(LABELERS.values()))
    label_models = {}
    for kind in KINDS:
        votes = np.array(
            [row.votes for row in vote_counts if row.kind == kind]
        ).reshape(-1, len(LABELERS))
        counts = np.array([row["count"] for row in vote_counts if row.kind == kind])
        label_models[kind] = fit_independent_label_model(
            votes, counts, prior_accuracies
        )

    examples = (
        bounded_sample(spans.distinct(), max_examples, "features").toArrow().to_pylist()
    )
    targets = np.array(
        [
            label_models[span["kind"]].posterior(np.array(span["votes"]))
            for span in examples
        ]
    )
    features = _build_feature_matrix([span["features"] for span in examples])
    return SpanModel(
        label_models, fit_logistic(features, targets, FEATURE_BUCKETS, RIDGE_PENALTY)
    )


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add or replace a ``spans`` column of detected PII (kind, start, end, base, probability).

    Offsets are in code points of the full text, and ``end`` is exclusive. Spans are ordered by kind, then start.
    Base spans are well-formed email, ip, card and phone values; they are always reported, even if they overlap.
    Any other span needs a probability above 0.5 and must not overlap an already accepted span, with priority given to
    base, then longer, then earlier spans. Null and empty texts have no spans, duplicate rows get identical spans,
    and empty input yields no rows.
    """
    classifier = model.classifier
    return with_text_columns(
        docs,
        lambda texts: {"spans": _detect_spans(texts, classifier)},
        DETECTED_SPANS_SCHEMA,
    )


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with a tag such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's tag. Texts without spans, including nulls, are unchanged.
    """
    classifier = model.classifier

    def redact(texts: pa.Array) -> dict:
        detected = _detect_spans(texts, classifier)
        return {
            "changed": [
                _redact_text(texts[row].as_py(), spans) if spans else None
                for row, spans in enumerate(detected)
            ]
        }

    return docs.withColumn(
        "text", F.coalesce(map_texts(redact, "changed string")["changed"], "text")
    )


def _vote_on_span(span: Candidate) -> tuple[list[int], list[int]]:
    """Return the labeler votes and hashed feature indices for a span."""
    votes = [labeler(span) for labeler in LABELERS]
    vote_features = [
        f"{labeler.__name__}={vote}" for labeler, vote in zip(LABELERS, votes) if vote
    ]
    shape = regex.sub(r"\p{L}+", "a", regex.sub(r"[0-9]", "9", span.value))
    context = [f"<{word}" for word in span.words_before()[-2:]] + [
        f">{word}" for word in span.words_after()[:1]
    ]
    features = vote_features + [
        f"{span.kind} {name}"
        for name in ("", str(votes), shape, *vote_features, *context)
    ]
    return votes, [
        xxhash.xxh32_intdigest(name.encode()) % FEATURE_BUCKETS for name in features
    ]


def _vote_on_texts(texts: pa.Array) -> dict:
    spans_by_row = [[] for _ in range(len(texts))]
    for row, span in find_candidates(texts):
        spans_by_row[row].append((span.kind, *_vote_on_span(span)))
    return {"spans": spans_by_row}


def _build_feature_matrix(features: Sequence[Sequence[int]]) -> SparseRows:
    rows = np.array(
        [row for row, buckets in enumerate(features) for _ in buckets], dtype=np.int64
    )
    columns = np.array(
        [bucket for buckets in features for bucket in buckets], dtype=np.int64
    )
    return SparseRows(rows, columns, np.ones(len(rows)), len(features))


def _detect_spans(texts: pa.Array, classifier: LinearClassifier) -> list[list[Span]]:
    candidates = list(find_candidates(texts))
    probabilities = classifier.probabilities(
        _build_feature_matrix([_vote_on_span(span)[1] for _, span in candidates])
    )
    spans_by_row = [[] for _ in range(len(texts))]
    for (row, span), probability in zip(candidates, probabilities):
        if span.base or probability > 0.5:
            spans_by_row[row].append(
                Span(span.kind, span.start, span.end, span.base, probability)
            )
    return [
        _remove_overlaps(spans) if len(spans) > 1 else spans for spans in spans_by_row
    ]


def _remove_overlaps(spans: list[Span]) -> list[Span]:
    covered = np.zeros(max(span.end for span in spans), dtype=bool)
    accepted_spans = []
    for span in sorted(
        spans, key=lambda span: (not span.base, span.start - span.end, span.start)
    ):
        if span.base or not covered[span.start : span.end].any():
            covered[span.start : span.end] = True
            accepted_spans.append(span)
    return sorted(accepted_spans, key=lambda span: (KINDS.index(span.kind), span.start))


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
