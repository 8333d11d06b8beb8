"""Brute-force reference implementations of metrics, for small inputs."""

from __future__ import annotations

import numpy as np


def roc_auc(labels, scores) -> float | None:
    """Return the fraction of (fraud, non-fraud) pairs in which the fraud scores higher, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((np.sign(margins) + 1).mean() / 2) if margins.size else None


def average_precision(labels, scores) -> float | None:
    """Return the mean precision over all frauds, using each fraud's score as an inclusive threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    precisions = [labels[scores >= score].mean() for score in scores[labels == 1]]
    return float(np.mean(precisions)) if precisions else None


def assert_near_quantile(
    estimate: float | None, values, quantile: float, rank_error: float
) -> None:
    """Assert that the estimate ranks within ``rank_error`` of ``quantile``, ignoring nulls and NaNs."""
    values = np.asarray(values, dtype=float)
    values = values[~np.isnan(values)]
    if not values.size:
        assert estimate is None
        return
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + rank_error) * values.size + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * values.size - 1
