"""Estimate the accuracy of each voting rule by expectation-maximisation, without ground-truth labels."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

GOOD, ABSTAIN, JUNK = 1, 0, -1

# Priors: most documents are good, and each rule rarely flags a good document and detects only some kinds of junk.
# The prior is weighted as a fixed fraction of the corpus, so it separates the two classes consistently at any
# corpus size and prevents a junk-free corpus from being split into two classes.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.9
_PRIOR_ON_JUNK = 0.45
_PRIOR_WEIGHT, _LEAST_PRIOR_ROWS = 0.02, 10

_MAX_STEPS, _TOLERANCE = 500, 1e-10


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's accuracy on good and junk documents."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    @classmethod
    def fit(
        cls,
        pattern_counts: Mapping[tuple[int, ...], int],
        n_rules: int,
        prior_weight: float = _PRIOR_WEIGHT,
    ) -> "LabelModel":
        """Fit the maximum a posteriori model from document counts per vote pattern. Abstentions are ignored."""
        patterns = sorted(pattern_counts)
        votes = np.array(patterns, int).reshape(-1, n_rules)
        counts = np.array([pattern_counts[pattern] for pattern in patterns], float)
        pseudo_count = max(_LEAST_PRIOR_ROWS, prior_weight * counts.sum())

        def estimate_rate(
            count: np.ndarray, total: np.ndarray, prior: float
        ) -> np.ndarray:
            return (count + prior * pseudo_count) / (total + pseudo_count)

        model = cls(
            _PRIOR_GOOD_SHARE,
            np.full(n_rules, _PRIOR_ON_GOOD),
            np.full(n_rules, _PRIOR_ON_JUNK),
        )
        p_good = model.probabilities(votes)
        for _ in range(_MAX_STEPS):
            good_counts = counts * p_good
            junk_counts = counts * (1 - p_good)
            model = cls(
                float(
                    estimate_rate(good_counts.sum(), counts.sum(), _PRIOR_GOOD_SHARE)
                ),
                estimate_rate(
                    good_counts @ (votes == GOOD),
                    good_counts @ (votes != ABSTAIN),
                    _PRIOR_ON_GOOD,
                ),
                estimate_rate(
                    junk_counts @ (votes == JUNK),
                    junk_counts @ (votes != ABSTAIN),
                    _PRIOR_ON_JUNK,
                ),
            )
            prev_p_good = p_good
            p_good = model.probabilities(votes)
            if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
                break
        return model

    def probabilities(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        intercept, good_weights, junk_weights = self._log_odds()
        return 1 / (
            1
            + np.exp(
                -(
                    intercept
                    + (votes == GOOD) @ good_weights
                    + (votes == JUNK) @ junk_weights
                )
            )
        )

    def posterior(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability of the good class as a column expression."""
        intercept, good_weights, junk_weights = self._log_odds()
        log_likelihood_ratios = [
            F.when(vote == GOOD, good_weight)
            .when(vote == JUNK, junk_weight)
            .otherwise(0.0)
            for vote, good_weight, junk_weight in zip(
                votes, good_weights.tolist(), junk_weights.tolist(), strict=True
            )
        ]
        return 1 / (1 + F.exp(-sum(log_likelihood_ratios, F.lit(intercept))))

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the good class's prior log-odds and each rule's log-likelihood ratios for good and junk votes."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_junk)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_junk),
        )
