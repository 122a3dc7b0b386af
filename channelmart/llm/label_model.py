"""Estimate labeller accuracy from agreement alone, without ground truth (Dawid and Skene, 1979)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from channelmart.llm.quality_signals import BAD, GOOD

# Prior on labeller accuracy, as pseudo-counts: four correct votes out of five.
_PRIOR_RIGHT, _PRIOR_VOTES = 4, 5
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-7


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each labeller's accuracy on good and bad documents."""

    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good, for each row of votes."""
        good_weights = np.log(self.right_on_good / (1 - self.right_on_bad))
        bad_weights = np.log(self.right_on_bad / (1 - self.right_on_good))
        prior = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior + (votes == GOOD) @ good_weights - (votes == BAD) @ bad_weights
        )


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model by expectation-maximisation over distinct vote rows, weighted by ``counts``.

    Abstentions are ignored. Any document with a bad vote is initialised as bad, since each
    heuristic detects only one kind of low-quality text and passes the others.
    """
    good_votes = (votes == GOOD).astype(float)
    bad_votes = (votes == BAD).astype(float)

    def estimate_accuracy(weights: np.ndarray, correct_votes: np.ndarray) -> np.ndarray:
        total_votes = weights @ (good_votes + bad_votes)
        return (weights @ correct_votes + _PRIOR_RIGHT) / (total_votes + _PRIOR_VOTES)

    posterior = 1.0 - bad_votes.any(axis=1)
    for _ in range(_MAX_ITERATIONS):
        n_good = counts * posterior
        n_bad = counts * (1 - posterior)
        good_share = (n_good.sum() + 1) / (counts.sum() + 2)
        model = LabelModel(
            good_share,
            estimate_accuracy(n_good, good_votes),
            estimate_accuracy(n_bad, bad_votes),
        )
        previous = posterior
        posterior = model.posterior(votes)
        if np.abs(posterior - previous).max(initial=0) < _TOLERANCE:
            break
    return model


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
