"""Estimate the accuracy of noisy voters without ground-truth labels (Dawid and Skene, 1979).

Each voter labels a row good or bad, or abstains. Its accuracy is modelled separately for good and bad
rows, since a rule that detects one kind of low-quality text passes all other kinds. Abstentions carry no
information. Spark counts the rows per vote pattern, and expectation-maximisation needs only those counts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, when

BAD, ABSTAIN, GOOD = -1, 0, 1

# Limits the vote patterns collected to the driver to 3 ** MAX_VOTERS.
MAX_VOTERS = 12

# Priors, weighted by a pseudo-count of `_PRIOR_ROWS`. They identify which latent class is the good one
# and keep the estimates stable for a corpus that is tiny or has no bad rows.
_PRIOR_ROWS = 20
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.98
_PRIOR_ACCURACY_ON_BAD = 0.35

# Cap the accuracy so that a single BAD vote cannot outweigh all the other votes.
_MAX_ACCURACY_ON_GOOD = 0.99

_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good rows, and each voter's accuracy on good and bad rows, excluding abstentions."""

    good_share: float
    accuracy_on_good: Mapping[str, float]
    accuracy_on_bad: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, votes: Mapping[str, Column]) -> LabelModel:
        """Estimate the model from the votes on all rows."""
        if not 1 <= len(votes) <= MAX_VOTERS:
            raise ValueError(f"A label model takes 1 to {MAX_VOTERS} voters")
        pattern_counts = sorted(
            df.groupBy(*(vote.alias(name) for name, vote in votes.items()))
            .count()
            .collect()
        )
        table = np.array(pattern_counts, float).reshape(-1, len(votes) + 1)
        good_share, *accuracies = run_expectation_maximisation(
            table[:, :-1], table[:, -1]
        )
        return cls(
            good_share, *(dict(zip(votes, values.tolist())) for values in accuracies)
        )

    def posterior(self, votes: Mapping[str, Column]) -> Column:
        """Return the posterior probability that a row is good, given its votes."""
        log_odds = lit(math.log(self.good_share / (1 - self.good_share)))
        for name, vote in votes.items():
            good_llr, bad_llr = _log_likelihood_ratios(
                self.accuracy_on_good[name], self.accuracy_on_bad[name]
            )
            log_odds += (
                when(vote == GOOD, float(good_llr))
                .when(vote == BAD, float(bad_llr))
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))


def run_expectation_maximisation(
    patterns: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Estimate the fraction of good rows and the per-class accuracies from row counts per vote pattern."""
    good_votes = (patterns == GOOD) * 1.0
    bad_votes = (patterns == BAD) * 1.0
    voted = patterns != ABSTAIN

    def estimate_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + _PRIOR_ROWS * prior) / (trials + _PRIOR_ROWS)

    good_counts = bad_counts = np.zeros_like(counts)
    while True:
        good_share = estimate_rate(
            good_counts.sum(), good_counts.sum() + bad_counts.sum(), _PRIOR_GOOD_SHARE
        )
        sensitivity = estimate_rate(
            good_counts @ good_votes, good_counts @ voted, _PRIOR_ACCURACY_ON_GOOD
        )
        sensitivity = np.minimum(sensitivity, _MAX_ACCURACY_ON_GOOD)
        specificity = estimate_rate(
            bad_counts @ bad_votes, bad_counts @ voted, _PRIOR_ACCURACY_ON_BAD
        )

        good_llr, bad_llr = _log_likelihood_ratios(sensitivity, specificity)
        log_odds = (
            np.log(good_share / (1 - good_share))
            + good_votes @ good_llr
            + bad_votes @ bad_llr
        )
        expected_good = counts / (1 + np.exp(-log_odds))
        delta = (
            np.abs(expected_good - good_counts).sum()
            + np.abs(counts - expected_good - bad_counts).sum()
        )
        if delta <= _TOLERANCE * counts.sum():
            return float(good_share), sensitivity, specificity
        good_counts = expected_good
        bad_counts = counts - expected_good


def _log_likelihood_ratios(
    sensitivity: np.ndarray | float, specificity: np.ndarray | float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the contributions of a GOOD vote and a BAD vote to the log odds that a row is good."""
    return np.log(sensitivity / (1 - specificity)), np.log(
        (1 - sensitivity) / specificity
    )
