"""Standard report tables, built the same way from logged scores or random forest scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudsieve import policy
from fraudsieve.functions.rules import rule_flags
from fraudsieve.functions.triage import monitoring_mode
from fraudsieve.operators import summaries
from fraudsieve.operators.evaluation import compare_with_rules
from fraudsieve.operators.features import Cutoffs
from fraudsieve.operators.ranking import compute_ranking_metrics
from fraudsieve.operators.split import SPLITS, TEST, VALIDATION, StratifiedSplit


def headline_numbers(
    split: StratifiedSplit, cutoffs: Cutoffs, held_out: DataFrame, threshold: float
) -> DataFrame:
    """Return a single-row run summary, given the scored validation and test rows."""
    class_sizes = {name: split.class_sizes_in(name) for name in SPLITS}
    row_counts = {name: sum(sizes.values()) for name, sizes in class_sizes.items()}
    return compute_ranking_metrics(held_out, ["split"]).agg(
        F.lit(sum(row_counts.values())).cast("bigint").alias("total_rows"),
        *(
            F.lit(row_counts[name]).cast("bigint").alias(f"{name}_rows")
            for name in SPLITS
        ),
        *(
            F.lit(class_sizes[name].get(1, 0) / (row_counts[name] or 1)).alias(
                f"{name}_fraud_rate"
            )
            for name in SPLITS
        ),
        *(
            F.lit(getattr(cutoffs, name)).cast("double").alias(name)
            for name in policy.AMOUNT_QUANTILES
        ),
        F.lit(threshold).alias("threshold"),
        monitoring_mode(F.lit(threshold)).alias("monitoring_mode"),
        *(
            F.max(F.when(F.col("split") == name, F.col(metric))).alias(
                f"{name}_{metric}"
            )
            for name in (VALIDATION, TEST)
            for metric in ("roc_auc", "average_precision")
        ),
    )


def build_report_tables(
    scored: DataFrame, alert_queue: DataFrame, sweep: DataFrame, threshold: float
) -> dict[str, DataFrame]:
    """Build the twelve tables for investigators and dashboards, keyed by export name.

    ``scored`` is the triaged test split, ``alert_queue`` its alert queue and ``sweep`` the held-out
    threshold sweep. Each is read several times, so callers should materialize them first.
    """
    validation, test = (
        sweep.filter(F.col("split") == name).orderBy("threshold")
        for name in (VALIDATION, TEST)
    )
    return {
        "scored_test_transactions": scored,
        "high_risk_alert_queue": alert_queue,
        "top_100_alerts": alert_queue.orderBy("queue_rank").limit(policy.TOP_ALERTS),
        "threshold_analysis_validation": validation,
        "threshold_analysis_test": test,
        "risk_band_summary": summaries.summarize_by_band(scored),
        "rules_vs_model": compare_with_rules(
            scored.withColumns(rule_flags()), threshold
        ),
        "dashboard_queue_summary": summaries.summarize_by_priority(scored),
        "dashboard_alert_reasons": summaries.summarize_by_reason(scored),
        "dashboard_hourly": summaries.summarize_by_hour(scored),
        "dashboard_threshold_val": validation,
        "dashboard_threshold_test": test,
    }
