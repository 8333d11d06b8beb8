"""Jobs that evaluate the logged scores and select the alert threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudsieve import policy
from fraudsieve.functions.clock import WEEK, period_index
from fraudsieve.operators import evaluation, ranking
from fraudsieve.operators.calibration import fit_isotonic_steps
from fraudsieve.operators.reporting import headline_numbers
from fraudsieve.plans.history import History
from fraudsieve.sources.scratch import checkpoint


def alert_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume and quality metrics at the operating threshold over all scored payments."""
    method = evaluation.model_method(policy.OPERATING_THRESHOLD)
    return evaluation.compare_methods(History(spark, data_dir).scored(), method)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored payments by actual and predicted class."""
    return evaluation.build_confusion_matrix(History(spark, data_dir).scored())


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per class, with accuracy and averages."""
    return evaluation.build_classification_report(History(spark, data_dir).scored())


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fraud capture and analyst workload at seven thresholds on the validation and test splits."""
    return evaluation.sweep_held_out(History(spark, data_dir).held_out_scores())


def select_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold with the best validation F1 among those with a precision of at least 0.40."""
    best_df = History(spark, data_dir).threshold_choice()
    return best_df.select(
        "threshold",
        "monitoring_mode",
        "floor_met",
        "alerts_generated",
        *evaluation.QUALITY_METRICS,
    )


def restated_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late-arriving chargebacks and verdicts change precision and recall at each candidate threshold."""
    history = History(spark, data_dir)
    return evaluation.sweep_restated(history.scored(), history.table("label_updates"))


def amount_capture_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each candidate threshold by payment amount rather than payment count."""
    return evaluation.sweep_thresholds_by_amount(History(spark, data_dir).scored())


def exact_threshold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best threshold among all distinct validation scores and evaluate it on the test split."""
    return ranking.find_best_threshold(
        checkpoint(History(spark, data_dir).held_out_scores())
    )


def alert_budget_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold for each alert budget and report its fraud capture on the validation and test splits."""
    return ranking.find_budget_thresholds(
        checkpoint(History(spark, data_dir).held_out_scores())
    )


def weekly_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly threshold retuning against a fixed threshold."""
    return evaluation.backtest_weekly(History(spark, data_dir).scored())


def rules_vs_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the screening rules with the model at its selected threshold on the held-out test split."""
    return evaluation.compare_with_rules(
        *History(spark, data_dir).locked_test(with_rules=True)
    )


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for test precision, recall and F1, which are based on few frauds."""
    return evaluation.bootstrap_intervals(*History(spark, data_dir).locked_test())


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC: the fraction of (fraud, non-fraud) pairs that the scores rank correctly."""
    metrics_df = ranking.compute_ranking_metrics(History(spark, data_dir).scored())
    return metrics_df.selectExpr(
        "frauds", "transactions - frauds AS non_frauds", "roc_auc"
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average precision: the mean precision using each fraud's score as the threshold."""
    return ranking.compute_ranking_metrics(History(spark, data_dir).scored()).drop(
        "roc_auc"
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall curve, with one point per distinct score."""
    return ranking.precision_recall_points(History(spark, data_dir).scored())


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly ROC AUC (within 0.005) and average precision (within 0.01) for low-cost routine monitoring."""
    timestamped_df = History(spark, data_dir).scored().filter("time_sec IS NOT NULL")
    return ranking.estimate_ranking_metrics(
        timestamped_df.withColumn("week_no", period_index(WEEK)), "week_no"
    )


def score_decile_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of fraud in each score decile and compare scores with observed fraud rates."""
    return ranking.decile_gains(History(spark, data_dir).scored())


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a non-decreasing step function that maps scores to observed fraud probabilities."""
    return fit_isotonic_steps(History(spark, data_dir).scored())


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of split sizes, cutoffs, threshold and ranking metrics."""
    history = History(spark, data_dir)
    held_out_df = checkpoint(history.held_out_scores())
    return headline_numbers(
        history.split,
        history.amount_cutoffs,
        held_out_df,
        evaluation.select_frozen_threshold(held_out_df),
    )
