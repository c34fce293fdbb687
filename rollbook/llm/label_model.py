"""Estimate labeling function accuracies from their agreement, without ground truth (Dawid and Skene, 1979)."""

from dataclasses import dataclass

import numpy as np

from rollbook.llm.labellers import BAD, GOOD

# The prior assumes a labeling function accepts nearly all good texts but detects only some kinds of bad
# ones. PRIOR_VOTES is the strength of that prior, as a pseudo-count of votes.
PRIOR_ACCURACY = {GOOD: 0.95, BAD: 0.5}
PRIOR_VOTES = 5
MAX_ITERATIONS, TOLERANCE = 500, 1e-9


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts and each labeling function's accuracy on good and on bad texts.

    Votes are assumed conditionally independent given the true label. Abstentions carry no information.
    """

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, vote_patterns: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model by expectation-maximization, given the distinct vote patterns and their text counts."""
        model = cls(
            0.5,
            *[
                np.full(vote_patterns.shape[1], PRIOR_ACCURACY[label])
                for label in (GOOD, BAD)
            ]
        )
        posterior = model.posterior(vote_patterns)
        for _ in range(MAX_ITERATIONS):
            good_weights = counts * posterior
            bad_weights = counts * (1 - posterior)
            good_share = (good_weights.sum() + 1) / (counts.sum() + 2)
            model = cls(
                good_share,
                _estimate_accuracy(vote_patterns, good_weights, GOOD),
                _estimate_accuracy(vote_patterns, bad_weights, BAD),
            )
            previous_posterior = posterior
            posterior = model.posterior(vote_patterns)
            if np.abs(posterior - previous_posterior).max(initial=0) < TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the text is good for each row of votes."""
        good_log_ratio = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_log_ratio = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_log_ratio
            - (votes == BAD) @ bad_log_ratio
        )


def _estimate_accuracy(
    vote_patterns: np.ndarray, weights: np.ndarray, label: int
) -> np.ndarray:
    correct_votes = weights @ (vote_patterns == label)
    total_votes = weights @ np.isin(vote_patterns, (GOOD, BAD))
    return (correct_votes + PRIOR_ACCURACY[label] * PRIOR_VOTES) / (
        total_votes + PRIOR_VOTES
    )
