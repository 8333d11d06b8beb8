"""ANSI-safe arithmetic and alert evaluation metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_DECIMAL_PLACES = 6


def double_sql(value: float | None) -> str:
    """Return a SQL expression for this exact double. A bare ``0.3`` would be parsed as a decimal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def safe_divide(
    numerator: Column | str, denominator: Column | str, places: int | None = None
) -> Column:
    """Return ``numerator / denominator``, or 0 on division by zero, rounded half up if ``places`` is given."""
    ratio = F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
    return ratio if places is None else F.round(ratio, places)


def f1_score(
    true_positives_col: str, alerts_col: str, frauds_col: str, places: int | None = None
) -> Column:
    """Compute F1 directly from counts to avoid rounding error from precision and recall."""
    return safe_divide(
        2 * F.col(true_positives_col), F.col(alerts_col) + F.col(frauds_col), places
    )


def alert_metrics(places: int | None = REPORT_DECIMAL_PLACES) -> dict[str, Column]:
    """Compute precision, recall and F1 from the ``alerts_generated``, ``frauds_caught`` and ``frauds`` columns."""
    return {
        "precision": safe_divide("frauds_caught", "alerts_generated", places),
        "recall": safe_divide("frauds_caught", "frauds", places),
        "f1": f1_score("frauds_caught", "alerts_generated", "frauds", places),
    }
