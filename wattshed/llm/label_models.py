"""Generative label models that estimate the probability of a latent binary label from the votes of noisy labelers.

Both are fitted by expectation-maximisation on a table of distinct vote patterns and their counts. Spark aggregates
that table over the whole corpus, and its size is bounded by the number of labelers rather than the number of rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from wattshed.llm.logistic import sigmoid

EM_ITERATIONS = 100
# Strength of the accuracy prior: a fixed pseudo-count plus this fraction of the labeler's votes.
PRIOR_VOTES, PRIOR_SHARE = 10, 0.25
SMOOTHING = 0.01
# Minimum normalized mutual information, conditional on the label, for two labelers to be treated as correlated.
MIN_CORRELATION = 0.1


def logit(probability: np.ndarray | float) -> np.ndarray | float:
    return np.log(probability) - np.log1p(-probability)


class IndependentVoters(NamedTuple):
    """Model of conditionally independent labelers that vote 1, -1 or 0 (abstain), each with its own accuracy."""

    prevalence: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        return sigmoid(logit(self.prevalence) + votes @ logit(self.accuracies))


def fit_independent_label_model(
    votes: np.ndarray, counts: np.ndarray, expected: np.ndarray
) -> IndependentVoters:
    """Estimate accuracies from agreement alone. The ``expected`` accuracies are a prior that breaks label symmetry."""
    model = IndependentVoters(0.5, expected)
    vote_counts = counts @ (votes != 0)
    prior_weight = PRIOR_VOTES + PRIOR_SHARE * vote_counts
    for _ in range(EM_ITERATIONS):
        positive_counts = counts * model.posterior(votes)
        correct_counts = positive_counts @ (votes > 0) + (counts - positive_counts) @ (
            votes < 0
        )
        class_prior_weight = PRIOR_VOTES + PRIOR_SHARE * counts.sum()
        prevalence = (positive_counts.sum() + class_prior_weight / 2) / (
            counts.sum() + class_prior_weight
        )
        model = IndependentVoters(
            prevalence,
            (correct_counts + prior_weight * expected) / (vote_counts + prior_weight),
        )
    return model


class CorrelatedLabelModel(NamedTuple):
    """Model of binary labelers, each conditioned on the label and on at most one parent labeler.

    ``rates[j, label, parent fired]`` is the probability that labeler j fires. ``parents[j]`` is -1 if it has no
    parent. A labeler that only duplicates its parent's output adds no evidence.
    """

    prevalence: float
    parents: np.ndarray
    rates: np.ndarray

    def posterior(self, fired: np.ndarray) -> np.ndarray:
        parent_fired = (fired[:, self.parents] & (self.parents >= 0)).astype(np.int64)
        probabilities = self.rates[np.arange(len(self.parents)), :, parent_fired]
        log_likelihoods = np.log(
            np.where(fired[:, :, None], probabilities, 1 - probabilities)
        ).sum(axis=1)
        return sigmoid(
            logit(self.prevalence) + log_likelihoods[:, 1] - log_likelihoods[:, 0]
        )


def fit_correlated_label_model(
    fired: np.ndarray, counts: np.ndarray, known_labels: np.ndarray, guess: np.ndarray
) -> CorrelatedLabelModel:
    """Estimate the labelers' firing rates and their dependency tree (Chow and Liu, 1968).

    ``known_labels`` holds each pattern's label, or NaN if unknown. Unknown labels are initialized from ``guess``.
    """
    states = np.stack([~fired, fired], axis=2).astype(np.float64)
    labeler_indices = np.arange(fired.shape[1])
    for _ in range(EM_ITERATIONS):
        labels = np.where(np.isnan(known_labels), guess, known_labels)
        weights = np.stack([counts * (1 - labels), counts * labels])
        # joint[label, i, j, state of i, state of j]
        joint = (
            np.einsum("yn,nia,njb->yijab", weights, states, states, optimize=True)
            + SMOOTHING
        )
        parents = _maximum_spanning_tree(_conditional_mutual_information(joint))
        parent_joint = joint[:, parents, labeler_indices]
        parent_joint[:, parents < 0] = parent_joint[:, parents < 0].sum(
            axis=2, keepdims=True
        )
        rates = (parent_joint[..., 1] / parent_joint.sum(axis=3)).transpose(1, 0, 2)
        model = CorrelatedLabelModel(
            (weights[1].sum() + SMOOTHING) / (counts.sum() + 2 * SMOOTHING),
            parents,
            rates,
        )
        guess = model.posterior(fired)
    return model


def _conditional_mutual_information(joint: np.ndarray) -> np.ndarray:
    """Return the count-weighted mutual information between each pair of labelers, conditional on the label."""
    marginal_product = joint.sum(axis=3, keepdims=True) * joint.sum(
        axis=4, keepdims=True
    )
    return (
        joint * np.log(joint * joint.sum(axis=(3, 4), keepdims=True) / marginal_product)
    ).sum(axis=(0, 3, 4))


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each labeler's parent in the maximum spanning tree rooted at labeler 0, or -1 if the edge is too weak."""
    parents = np.full(len(weights), -1)
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        cut_weights = np.where(visited[:, None] & ~visited, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        visited[child] = True
        if weights[parent, child] >= MIN_CORRELATION * min(
            weights[parent, parent], weights[child, child]
        ):
            parents[child] = parent
    return parents
