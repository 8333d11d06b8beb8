"""Alert quality metrics and threshold selection.

Inputs have ``actual_fraud`` and usually ``fraud_probability``. The metrics are based on counts, so
rows are aggregated map-side and only partial totals are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudsieve import policy
from fraudsieve.functions.clock import WEEK, period_index
from fraudsieve.functions.numeric import (
    REPORT_DECIMAL_PLACES,
    alert_metrics,
    f1_score,
    safe_divide,
)
from fraudsieve.functions.triage import flag, is_alert, is_fraud, monitoring_mode
from fraudsieve.operators.latest import with_current_label
from fraudsieve.operators.split import TEST, VALIDATION
from fraudsieve.session import create_small_df
from fraudsieve.sources.scratch import checkpoint

QUALITY_METRICS = ("precision", "recall", "f1")


def pad_groups(scored: DataFrame, column: str, groups: Sequence[str]) -> DataFrame:
    """Add an unlabelled placeholder row per group so empty groups report zeros. Counts are unaffected."""
    placeholders = create_small_df(
        scored.sparkSession, [(group,) for group in groups], f"{column} string"
    )
    return scored.unionByName(placeholders, allowMissingColumns=True)


def measure_alerts(
    scored: DataFrame,
    method_column: str,
    alert_conditions: Mapping[str | float, Column],
    by: Sequence[str] = (),
    places: int | None = REPORT_DECIMAL_PLACES,
) -> DataFrame:
    """Compute counts and ratios for each alert condition in one pass, with its key in ``method_column``."""
    method_counts = [
        F.struct(
            F.lit(method).alias(method_column),
            F.count_if(condition).alias("alerts_generated"),
            F.count_if(condition & is_fraud()).alias("frauds_caught"),
        )
        for method, condition in alert_conditions.items()
    ]
    totals = scored.groupBy(*by).agg(
        F.count("actual_fraud").alias("transactions"),
        F.count_if(is_fraud()).alias("frauds"),
        F.array(*method_counts).alias("each_way"),
    )
    return totals.select(
        *by, "transactions", "frauds", F.inline("each_way")
    ).withColumns(
        {
            "false_positives": F.expr("alerts_generated - frauds_caught"),
            "false_negatives": F.expr("frauds - frauds_caught"),
            **alert_metrics(places),
            "alert_rate": safe_divide("alerts_generated", "transactions", places),
        }
    )


def model_method(threshold: float) -> dict[str, Column]:
    """Return the model's alert condition, keyed by its display name in reports."""
    return {f"Model (threshold={threshold:.2f})": is_alert(threshold)}


def compare_methods(scored: DataFrame, methods: Mapping[str, Column]) -> DataFrame:
    """Return one row of volume and quality metrics per alerting method."""
    return measure_alerts(scored, "method", methods).drop("transactions", "frauds")


def compare_with_rules(screened: DataFrame, threshold: float) -> DataFrame:
    """Compare the rules baseline with the model. The input must have a ``rules_alert`` column."""
    return compare_methods(
        screened,
        {"Rules baseline": F.col("rules_alert") == 1, **model_method(threshold)},
    )


def sweep(
    scored: DataFrame,
    by: Sequence[str],
    thresholds: Sequence[float] = policy.CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Run :func:`measure_alerts` at each candidate threshold, per group."""
    return measure_alerts(
        scored,
        "threshold",
        {threshold: is_alert(threshold) for threshold in thresholds},
        by,
    )


def sweep_held_out(held_out: DataFrame) -> DataFrame:
    """Sweep thresholds on the validation and test splits, using the tuning dashboard's schema."""
    padded = pad_groups(
        held_out.select("split", "actual_fraud", "fraud_probability"),
        "split",
        (VALIDATION, TEST),
    )
    return sweep(padded, ["split"]).select(
        "split",
        "threshold",
        monitoring_mode(F.col("threshold")).alias("monitoring_mode"),
        "alerts_generated",
        "alert_rate",
        "frauds_caught",
        F.col("recall").alias("fraud_capture_rate"),
        "false_positives",
        "false_negatives",
        *QUALITY_METRICS,
    )


def sweep_restated(scored: DataFrame, label_updates: DataFrame) -> DataFrame:
    """Sweep thresholds against both the original labels and the labels restated by later verdicts."""
    unpivoted = with_current_label(
        scored, label_updates, own_label="actual_fraud"
    ).selectExpr(
        "fraud_probability",
        "stack(2, 'original', actual_fraud, 'restated', current_label) AS (label_basis, actual_fraud)",
    )
    metrics = sweep(
        pad_groups(unpivoted, "label_basis", ("original", "restated")), ["label_basis"]
    )
    return metrics.select(
        "label_basis",
        "threshold",
        "alerts_generated",
        "frauds",
        "frauds_caught",
        *QUALITY_METRICS,
    )


def sweep_thresholds_by_amount(
    scored: DataFrame, thresholds: Sequence[float] = policy.CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Sum the caught fraud, missed fraud and false positive amounts at each threshold. Refunds count as 0."""

    def sum_amount_if(condition: Column) -> Column:
        return F.coalesce(
            F.sum(F.when(condition & (F.col("amount") > 0), F.col("amount"))),
            F.lit(0.0),
        )

    threshold_totals = [
        F.struct(
            F.lit(threshold).alias("threshold"),
            F.count_if(is_alert(threshold)).alias("alerts_generated"),
            sum_amount_if(is_alert(threshold) & is_fraud()).alias("caught_amount"),
            sum_amount_if(~is_alert(threshold) & is_fraud()).alias("missed_amount"),
            sum_amount_if(is_alert(threshold) & ~is_fraud()).alias(
                "false_alert_amount"
            ),
        )
        for threshold in thresholds
    ]
    amounts = scored.agg(F.array(*threshold_totals).alias("each")).select(
        F.inline("each")
    )
    return amounts.withColumn(
        "amount_capture_rate",
        safe_divide("caught_amount", F.expr("caught_amount + missed_amount")),
    )


def select_best_threshold(candidates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select each group's highest-F1 candidate that meets the precision floor, with ``floor_met`` set to 1.

    Ties go to the higher precision. If no candidate meets the floor, the highest F1 overall is
    selected and ``floor_met`` is 0. Remaining ties go to the lowest threshold.
    """
    meets_floor = F.col("precision") >= policy.PRECISION_FLOOR
    rank_key = F.struct(
        meets_floor, "f1", F.when(meets_floor, F.col("precision")), -F.col("threshold")
    )
    row = F.struct(
        *(name for name in candidates.columns if name not in by),
        flag(meets_floor).alias("floor_met"),
    )
    best = candidates.groupBy(*by).agg(F.max_by(row, rank_key).alias("best"))
    return best.filter("best IS NOT NULL").select(*by, "best.*")


def choose_on_validation(held_out_sweep: DataFrame) -> DataFrame:
    """Select the best validation row from :func:`sweep_held_out`, ignoring test rows."""
    return select_best_threshold(held_out_sweep.filter(F.col("split") == VALIDATION))


def select_frozen_threshold(held_out: DataFrame) -> float:
    """Return the threshold selected on validation, for use on the test split and new payments."""
    return choose_on_validation(sweep_held_out(held_out)).first().threshold


def backtest_weekly(scored: DataFrame) -> DataFrame:
    """Evaluate each week at the threshold tuned on the previous week, alongside its fixed-threshold F1."""
    scored_with_week = scored.filter("time_sec IS NOT NULL").withColumn(
        "week_no", period_index(WEEK)
    )
    weekly = checkpoint(sweep(scored_with_week, ["week_no"]))
    retuned = select_best_threshold(weekly, ["week_no"]).selectExpr(
        "week_no + 1 AS week_no", "threshold"
    )
    baseline = weekly.filter(
        F.col("threshold") == policy.OPERATING_THRESHOLD
    ).selectExpr("week_no", "f1 AS fixed_f1")
    return (
        weekly.join(retuned, ["week_no", "threshold"])
        .join(baseline, "week_no")
        .select(
            "week_no",
            "threshold",
            "alerts_generated",
            "frauds_caught",
            *QUALITY_METRICS,
            "fixed_f1",
        )
        .orderBy("week_no")
    )


def _confusion_counts(scored: DataFrame, threshold: float) -> DataFrame:
    """Return one row of confusion matrix counts, in columns named ``cell_<actual><predicted>``."""
    return scored.agg(
        *(
            F.count_if(
                (F.col("actual_fraud") == actual)
                & (flag(is_alert(threshold)) == predicted)
            ).alias(f"cell_{actual}{predicted}")
            for actual in (0, 1)
            for predicted in (0, 1)
        )
    )


def build_confusion_matrix(
    scored: DataFrame, threshold: float = policy.OPERATING_THRESHOLD
) -> DataFrame:
    """Count payments by actual and predicted class. The result always has four rows."""
    cells = ", ".join(
        f"{actual}, {predicted}, cell_{actual}{predicted}"
        for actual in (0, 1)
        for predicted in (0, 1)
    )
    return _confusion_counts(scored, threshold).selectExpr(
        f"stack(4, {cells}) AS (actual_fraud, predicted_fraud, transactions)"
    )


def build_classification_report(
    scored: DataFrame, threshold: float = policy.OPERATING_THRESHOLD, places: int = 4
) -> DataFrame:
    """Report per-class precision, recall and F1, followed by accuracy and the macro and weighted averages."""
    counts = _confusion_counts(scored, threshold).selectExpr(
        *(f"cell_{label}{label} AS correct_{label}" for label in (0, 1)),
        *(f"cell_0{label} + cell_1{label} AS predicted_{label}" for label in (0, 1)),
        *(f"cell_{label}0 + cell_{label}1 AS support_{label}" for label in (0, 1)),
    )
    legit_metrics, fraud_metrics = (
        [
            safe_divide(f"correct_{label}", f"predicted_{label}"),
            safe_divide(f"correct_{label}", f"support_{label}"),
            f1_score(f"correct_{label}", f"predicted_{label}", f"support_{label}"),
        ]
        for label in (0, 1)
    )
    legit_support = F.col("support_0")
    fraud_support = F.col("support_1")
    total = legit_support + fraud_support
    report_rows = {
        "0": (legit_metrics, legit_support),
        "1": (fraud_metrics, fraud_support),
        "accuracy": (
            [
                F.lit(None),
                F.lit(None),
                safe_divide(F.expr("correct_0 + correct_1"), total),
            ],
            total,
        ),
        "macro avg": (
            [(legit + fraud) / 2 for legit, fraud in zip(legit_metrics, fraud_metrics)],
            total,
        ),
        "weighted avg": (
            [
                safe_divide(legit * legit_support + fraud * fraud_support, total)
                for legit, fraud in zip(legit_metrics, fraud_metrics)
            ],
            total,
        ),
    }

    def build_row(label: str, values: Sequence[Column], support: Column) -> Column:
        # The inner rounding removes floating-point error that could make an exact half round down.
        rounded = (
            F.round(F.round(value, 13), places).alias(name)
            for name, value in zip(QUALITY_METRICS, values)
        )
        return F.struct(
            F.lit(label).alias("row_label"), *rounded, support.alias("support")
        )

    return counts.select(
        F.inline(
            F.array(
                *(build_row(label, *fields) for label, fields in report_rows.items())
            )
        )
    )


def bootstrap_intervals(
    scored: DataFrame,
    threshold: float,
    confidence: float = 0.95,
    resamples: int = 100_000,
    seed: int = policy.SEED,
) -> DataFrame:
    """Compute bootstrap confidence intervals for precision, recall and F1 at a fixed threshold.

    The metrics depend only on the four confusion matrix counts, which follow a multinomial
    distribution under resampling. Rows are therefore counted once, and only the counts are resampled.
    """
    observed = np.array(_confusion_counts(scored, threshold).first())
    row_count = observed.sum()
    resampled = np.random.default_rng(seed).multinomial(
        row_count, observed / max(row_count, 1), size=resamples
    )
    _, fp, fn, tp = np.vstack([observed, resampled]).T
    fractions = {
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1": (2 * tp, 2 * tp + fp + fn),
    }
    intervals = []
    for metric, (numerator, denominator) in fractions.items():
        values = numerator / np.maximum(denominator, 1)
        intervals.append(
            (
                metric,
                values[0],
                *np.quantile(values[1:], [(1 - confidence) / 2, (1 + confidence) / 2]),
            )
        )
    schema = "metric string, estimate double, lower_bound double, upper_bound double"
    return create_small_df(scored.sparkSession, intervals, schema)
