"""Isotonic calibration: a non-decreasing mapping from raw model scores to observed label rates."""

from typing import NamedTuple

import numpy as np

# Weight of the raw score in the output, which preserves ranking within flat segments.
_TIE_BREAK = 1e-4


class Calibration(NamedTuple):
    """The knots of a piecewise linear function that is constant outside their range."""

    scores: np.ndarray
    rates: np.ndarray

    def apply(self, raw_scores: np.ndarray) -> np.ndarray:
        """Convert raw scores to calibrated probabilities."""
        rates = np.interp(raw_scores, self.scores, self.rates)
        return (1 - _TIE_BREAK) * rates + _TIE_BREAK * (
            0.5 + np.arctan(raw_scores) / np.pi
        )


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None
) -> Calibration:
    """Fit with the pool adjacent violators algorithm. Empty input maps every score to 0.5."""
    if not len(scores):
        return Calibration(np.zeros(1), np.full(1, 0.5))
    weights = np.ones(len(scores)) if weights is None else weights
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    label_sums = np.bincount(inverse, labels * weights)
    weight_sums = np.bincount(inverse, weights)
    pools = []
    for high, total, weight in zip(unique_scores, label_sums, weight_sums):
        low = high
        while pools and pools[-1][2] / pools[-1][3] >= total / weight:
            low, _, prev_total, prev_weight = pools.pop()
            total, weight = total + prev_total, weight + prev_weight
        pools.append((low, high, total, weight))
    knots = {
        score: total / weight
        for low, high, total, weight in pools
        for score in (low, high)
    }
    return Calibration(np.array(list(knots)), np.array(list(knots.values())))
