"""Calibrate raw classifier scores into probabilities with Platt scaling (Platt, 1999)."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

_DECIMALS = 4
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-9


class LogisticCurve(NamedTuple):
    """Intercept and slope of the log odds as a linear function of the score."""

    intercept: float
    slope: float


def fit_logistic_curve(
    examples_df: DataFrame, score: Column, label: Column
) -> LogisticCurve | None:
    """Fit a maximum-likelihood logistic curve for a boolean ``label`` given a bounded ``score``.

    Returns None unless both classes occur. Only a histogram is collected to the driver. Label smoothing keeps
    the slope finite even if the classes are perfectly separable.
    """
    histogram = (
        examples_df.groupBy(F.round(score, _DECIMALS))
        .agg(count_if(label), count_if(~label))
        .collect()
    )
    scores, positives, negatives = (
        np.array(sorted(histogram), np.float64).reshape(-1, 3).T
    )
    if not (positives.any() and negatives.any()):
        return None
    counts = positives + negatives
    features = np.column_stack([np.ones(len(scores)), scores])
    targets = positives * (1 - 1 / (positives.sum() + 2)) + negatives / (
        negatives.sum() + 2
    )

    def log_loss(params: np.ndarray) -> float:
        return counts @ np.logaddexp(0, features @ params) - targets @ features @ params

    params = np.zeros(2)
    for _ in range(_MAX_ITERATIONS):
        probabilities = (1 + np.tanh(features @ params / 2)) / 2
        hessian = features.T * (counts * probabilities * (1 - probabilities)) @ features
        step = np.linalg.lstsq(
            hessian, features.T @ (targets - counts * probabilities)
        )[0]
        # Backtrack, because the Newton step can overshoot where the sigmoid saturates.
        while log_loss(params + step) > log_loss(params) + _TOLERANCE:
            step /= 2
        params, improvement = params + step, log_loss(params) - log_loss(params + step)
        if improvement < _TOLERANCE:
            break
    return LogisticCurve(*params.tolist())
