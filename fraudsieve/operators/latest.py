"""Resolve each payment's latest score and verdict from logs with duplicate and conflicting entries.

Deduplication uses aggregates rather than windows: partial aggregation removes duplicates before the
shuffle, so a payment with many log rows causes no skew, and downstream joins are one-to-one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudsieve.operators.joins import fits_broadcast
from fraudsieve.sources.scratch import checkpoint

SCORE_ORDER = ("scored_at", "score_id")
VERDICT_ORDER = ("reported_at", "update_id")


def is_probability(score_column: str) -> Column:
    """Check whether a score is a valid probability. Failed scoring calls log null, NaN or a value outside [0, 1]."""
    return F.col(score_column).between(0.0, 1.0)


def filter_valid_scores(score_log: DataFrame) -> DataFrame:
    """Keep log entries with a valid score and rename it to ``fraud_probability``."""
    valid_scores = score_log.filter(is_probability("score"))
    return valid_scores.select(
        "txn_id", *SCORE_ORDER, F.col("score").alias("fraud_probability")
    )


def get_latest_per_payment(log_df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return the latest row for each ``txn_id``, according to the ``order`` columns."""
    value_columns = [name for name in log_df.columns if name not in ("txn_id", *order)]
    return (
        log_df.groupBy("txn_id")
        .agg(F.max(F.struct(*order, *value_columns)).alias("latest"))
        .select("txn_id", "latest.*")
    )


def get_latest_scores(score_log: DataFrame) -> DataFrame:
    """Return ``txn_id`` and ``fraud_probability`` from each payment's latest valid log entry."""
    return get_latest_per_payment(filter_valid_scores(score_log), SCORE_ORDER).select(
        "txn_id", "fraud_probability"
    )


def filter_decided_reports(label_updates: DataFrame) -> DataFrame:
    """Keep reports whose ``class_label`` is 0 or 1 and rename that column to ``verdict``."""
    return label_updates.filter(F.col("class_label").isin(0, 1)).withColumnRenamed(
        "class_label", "verdict"
    )


def get_latest_verdicts(label_updates: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the ``verdict`` and any ``extra_columns`` from each payment's latest decided report."""
    verdicts = filter_decided_reports(label_updates).select(
        "txn_id", *VERDICT_ORDER, "verdict", *extra_columns
    )
    return get_latest_per_payment(verdicts, VERDICT_ORDER)


def with_current_label(
    payments: DataFrame, label_updates: DataFrame, own_label: str = "class_label"
) -> DataFrame:
    """Add ``current_label``: the payment's latest verdict, falling back to the ``own_label`` column."""
    joined = payments.join(get_latest_verdicts(label_updates), "txn_id", "left")
    return joined.select(
        *payments.columns, F.coalesce("verdict", own_label).alias("current_label")
    )


def with_verdict_labels(payments: DataFrame, label_updates: DataFrame) -> DataFrame:
    """Overwrite ``class_label`` with the latest verdict, if any. Payments are not shuffled if verdicts can be broadcast."""
    verdicts = checkpoint(
        get_latest_verdicts(label_updates).select("txn_id", "verdict")
    )
    joined = payments.join(
        F.broadcast(verdicts) if fits_broadcast(verdicts) else verdicts,
        "txn_id",
        "left",
    )
    return joined.withColumn(
        "class_label", F.coalesce("verdict", "class_label")
    ).select(*payments.columns)


def with_corrected_labels(payments: DataFrame, label_updates: DataFrame) -> DataFrame:
    """Update ``class_label`` where the latest verdict differs. Signals are not shuffled if corrections can be broadcast."""
    labels = with_current_label(payments.select("txn_id", "class_label"), label_updates)
    corrections = checkpoint(
        labels.filter("current_label != class_label").drop("class_label")
    )
    joined = payments.join(
        F.broadcast(corrections) if fits_broadcast(corrections) else corrections,
        "txn_id",
        "left",
    )
    return joined.withColumn(
        "class_label", F.coalesce("current_label", "class_label")
    ).drop("current_label")


def with_scores(
    payments: DataFrame, scores: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join payments to their ``fraud_probability`` and rename ``class_label`` to ``actual_fraud``."""
    return payments.withColumnRenamed("class_label", "actual_fraud").join(
        scores, "txn_id", how
    )
