"""The binomial tail probability as a column expression, for counts of any size."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_EXACT_FACTORIAL = 20


def _log_factorial(n: Column) -> Column:
    """Return ``ln(n!)``, using the exact factorial if it fits in 64 bits and Stirling's series otherwise."""
    x = n.cast("double")
    series = (
        (x + 0.5) * F.ln(x)
        - x
        + math.log(2 * math.pi) / 2
        + 1 / (12 * x)
        - 1 / (360 * x**3)
        + 1 / (1260 * x**5)
    )
    return F.when(n <= _MAX_EXACT_FACTORIAL, F.ln(F.factorial(n))).otherwise(series)


def _log_tail_above_mean(k: Column, n: Column, p: float) -> Column:
    """Return ``ln P(X >= k)`` for ``X ~ Binomial(n, p)``, where ``k`` is above the mean.

    Consecutive terms have a decreasing ratio, so terms beyond ten standard deviations are below double precision.
    """
    failures = n - k
    log_pmf = _log_factorial(n) - _log_factorial(k) - _log_factorial(failures)
    log_pmf += k * math.log(p) + failures * math.log1p(-p)
    num_terms = F.least(failures, F.ceil(10 * F.sqrt(n * p * (1 - p))) + 50)
    tail_factor = F.aggregate(
        F.sequence(num_terms, F.lit(0)),
        F.lit(0.0),
        lambda acc, i: 1 + acc * (failures - i) / (k + i + 1) * (p / (1 - p)),
    )
    return log_pmf + F.ln(tail_factor)


def log_upper_tail(k: Column, n: Column, p: float) -> Column:
    """Return the log probability of at least ``k`` successes in ``n`` trials with success probability ``0 < p < 1``."""
    return (
        F.when(k <= 0, 0.0)
        .when(k > n * p, _log_tail_above_mean(k, n, p))
        .otherwise(F.log1p(-F.exp(_log_tail_above_mean(n - k + 1, n, 1 - p))))
    )
