"""Triage expressions that map a fraud probability to an alert flag, risk band, routing and alert reasons."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudsieve import policy

REASON_SEPARATOR = " | "
ROUTINE_REASON = "Routine flag"


def is_fraud() -> Column:
    """Return whether the payment is labelled as fraud."""
    return F.col("actual_fraud") == 1


def is_alert(
    threshold: float = policy.OPERATING_THRESHOLD, score: str = "fraud_probability"
) -> Column:
    """Return whether the score is at or above the alert threshold."""
    return F.col(score) >= threshold


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def _map_score_band(score: str, getter: Callable[[policy.RiskBand], str]) -> Column:
    *upper, lowest = policy.RISK_BANDS
    return F.coalesce(
        *(F.when(F.col(score) >= band.floor, getter(band)) for band in upper),
        F.lit(getter(lowest)),
    )


def risk_band(score: str = "fraud_probability") -> Column:
    """Return the score's risk band. Bands are fixed and independent of the alert threshold."""
    return _map_score_band(score, lambda band: band.name)


def review_priority(score: str = "fraud_probability") -> Column:
    """Return the review priority for the score's risk band."""
    return _map_score_band(score, lambda band: band.priority)


def recommended_action(score: str = "fraud_probability") -> Column:
    """Return the recommended action for the score's risk band."""
    return _map_score_band(score, lambda band: band.action)


def monitoring_mode(threshold: Column) -> Column:
    """Return the dashboard label for a threshold."""
    return (
        F.when(threshold <= policy.MAX_AGGRESSIVE_THRESHOLD, "Aggressive")
        .when(threshold <= policy.MAX_BALANCED_THRESHOLD, "Balanced")
        .otherwise("High Precision")
    )


def alert_reason() -> Column:
    """Build a human-readable alert reason from the payment's score and feature flags.

    Each of the five reason groups contributes at most its strongest match. Weak signals
    are only reported when the score is high.
    """
    score = F.col("fraud_probability")
    extreme_count = F.col("extreme_v_count")
    high_score = score >= policy.HIGH.floor
    # Labels shown to investigators and on dashboards, in display order.
    reason_groups = [
        {
            "Critical model score": score >= policy.CRITICAL.floor,
            "Above high-risk threshold": high_score,
        },
        {
            "Very high transaction amount": F.col("is_very_high_amount") == 1,
            "High transaction amount": F.col("is_high_amount") == 1,
        },
        {"Micro-transaction anomaly": high_score & (F.col("is_micro_amount") == 1)},
        {"Off-hours activity": high_score & (F.col("is_night_proxy") == 1)},
        {
            "Multiple PCA anomaly signals": extreme_count >= 3,
            "PCA anomaly present": high_score & (extreme_count >= 1),
        },
    ]
    reasons = [
        F.coalesce(*(F.when(cond, label) for label, cond in group.items()))
        for group in reason_groups
    ]
    joined = F.concat_ws(REASON_SEPARATOR, *reasons)
    return F.when(joined == "", ROUTINE_REASON).otherwise(joined)
