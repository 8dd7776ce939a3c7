"""Train a classifier from labeler votes alone (Ratner et al., 2016; Dawid and Skene, 1979).

Expectation-maximization estimates each labeler's reliability. This gives every candidate a soft
label, its probability of being PII, which is used to train a logistic regression. The features
include word shape and context as well as the votes, so the model generalizes beyond the labelers.
"""

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from studylake.llm.pii.labelers import Labeler, Mention
from studylake.llm.pii.patterns import KINDS

# Priors: the probability that a candidate is PII when all labelers abstain, the reliability of a
# labeler, and the strength of that reliability prior as a pseudo-count of votes.
_UNCLAIMED_SHARE = 0.2
_PRIOR_RELIABILITY = 0.85
_PRIOR_VOTES = 20
_RELIABILITY_RANGE = (0.55, 0.99)

_FEATURE_SLOTS = 1 << 16
_TRAINING_STEPS = 200
_LEARNING_RATE = 0.3
_REGULARIZATION_STRENGTH = 0.5


def _logit(probability):
    return np.log(probability / (1 - probability))


def _posterior_probability(evidence, prior=_UNCLAIMED_SHARE):
    return 1 / (1 + np.exp(-_logit(prior) - evidence))


def compute_soft_labels(
    reliabilities: np.ndarray, kinds: np.ndarray, votes: np.ndarray
) -> np.ndarray:
    """Return the probability of PII for each row of ``votes``."""
    evidence = (votes * _logit(reliabilities)[kinds]).sum(axis=1)
    return _posterior_probability(
        evidence, np.where(votes.any(axis=1), 0.5, _UNCLAIMED_SHARE)
    )


def estimate_reliabilities(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy per PII kind with EM, given each vote pattern's count."""
    counts_by_kind = (kinds == np.arange(len(KINDS))[:, None]) * counts
    total_votes = counts_by_kind @ (votes != 0) + _PRIOR_VOTES
    reliabilities = np.full(total_votes.shape, _PRIOR_RELIABILITY)
    previous = np.zeros(total_votes.shape)
    while np.abs(reliabilities - previous).max() > 1e-7:
        soft_labels = compute_soft_labels(reliabilities, kinds, votes)[:, None]
        correct_votes = counts_by_kind @ (
            (votes > 0) * soft_labels + (votes < 0) * (1 - soft_labels)
        )
        estimate = (correct_votes + _PRIOR_RELIABILITY * _PRIOR_VOTES) / total_votes
        reliabilities, previous = np.clip(estimate, *_RELIABILITY_RANGE), reliabilities
    return reliabilities


def features(mention: Mention, votes: Sequence[int]) -> list[int]:
    """Return a candidate's hashed feature indices. All candidates have the same number of them."""
    shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d", "9", mention.value[:40]))
    second_prev_word, prev_word = ["", "", *mention.words_before][-2:]
    values = [
        *votes,
        votes,
        shape,
        prev_word,
        second_prev_word,
        mention.before[-1:],
        mention.after[:1],
    ]
    feature_names = (
        f"{mention.kind} {index} {value}" for index, value in enumerate(values)
    )
    return [zlib.crc32(name.encode()) % _FEATURE_SLOTS for name in feature_names]


def train_weights(feature_ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression on soft labels using full-batch Adagrad."""
    weights = np.zeros(_FEATURE_SLOTS)
    grad_sq_sum = np.full(_FEATURE_SLOTS, 1e-8)
    for _ in range(_TRAINING_STEPS if len(feature_ids) else 0):
        errors = _posterior_probability(weights[feature_ids].sum(axis=1)) - labels
        gradient = np.bincount(
            feature_ids.ravel(), np.repeat(errors, feature_ids.shape[1]), _FEATURE_SLOTS
        )
        gradient += _REGULARIZATION_STRENGTH * weights
        grad_sq_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
    return weights


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression model that scores candidate PII spans.

    ``reliabilities`` has one row per entry of ``KINDS`` and one column per labeler.
    """

    labelers: Sequence[Labeler]
    reliabilities: np.ndarray
    weights: np.ndarray

    def probability(self, mention: Mention) -> float:
        votes = [labeler(mention) for labeler in self.labelers]
        return float(
            _posterior_probability(self.weights[features(mention, votes)].sum())
        )
