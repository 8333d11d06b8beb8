"""Triage scored payments and build review queues for investigators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudsieve import policy
from fraudsieve.functions.clock import DAY, period_index
from fraudsieve.functions.rules import rule_flags
from fraudsieve.functions.triage import (
    alert_reason,
    flag,
    is_alert,
    recommended_action,
    review_priority,
    risk_band,
)
from fraudsieve.operators.latest import SCORE_ORDER, is_probability, with_scores
from fraudsieve.operators.ordering import top_n, top_n_per_group, with_row_number
from fraudsieve.schema import (
    extreme_flag,
    model_inputs,
    numeric_columns,
    signal_columns,
)
from fraudsieve.sources.scratch import checkpoint

TRIAGE_COLUMNS = (
    "alert_flag",
    "risk_band",
    "alert_reason",
    "review_priority",
    "recommended_action",
)

# The columns that an investigator reads first; the queue shows them ahead of the rest.
QUEUE_LEADING_COLUMNS = (
    "fraud_probability",
    "risk_band",
    "review_priority",
    "alert_reason",
    "recommended_action",
    "actual_fraud",
    "amount",
    "log_amount",
    "is_high_amount",
    "is_very_high_amount",
    "is_micro_amount",
    "is_night_proxy",
    "extreme_v_count",
    "pca_anomaly_score",
    "time_sec",
    "hour_proxy",
)


def route(
    scored_df: DataFrame, threshold: float = policy.OPERATING_THRESHOLD
) -> DataFrame:
    """Add the alert flag, risk band, review priority and recommended action, all derived from the score alone."""
    return scored_df.withColumns(
        {
            "alert_flag": flag(is_alert(threshold)),
            "risk_band": risk_band(),
            "review_priority": review_priority(),
            "recommended_action": recommended_action(),
        }
    )


def triage(
    scored_features_df: DataFrame,
    threshold: float = policy.OPERATING_THRESHOLD,
    extra_input_cols: Sequence[str] = (),
) -> DataFrame:
    """Build the scored table: ID, model inputs, label (if present), score, routing columns and alert reasons."""
    numeric_cols = numeric_columns(scored_features_df)
    input_cols = [
        *model_inputs(numeric_cols),
        *(f"`{name}`" for name in extra_input_cols),
    ]
    label_cols = ["actual_fraud"] if "actual_fraud" in numeric_cols else []
    triaged_df = route(scored_features_df, threshold).withColumn(
        "alert_reason", alert_reason()
    )
    return triaged_df.selectExpr(
        "txn_id", *input_cols, *label_cols, "fraud_probability", *TRIAGE_COLUMNS
    )


def _queue_sort_order() -> list[Column]:
    return [F.desc("fraud_probability"), F.desc_nulls_last("amount"), F.asc("txn_id")]


def _queue_entries(triaged: DataFrame) -> DataFrame:
    columns = triaged.columns
    leading_cols = [name for name in QUEUE_LEADING_COLUMNS if name in columns]
    remaining_cols = [
        f"`{name}`" for name in columns if name not in (*leading_cols, "txn_id")
    ]
    return triaged.filter("alert_flag = 1").selectExpr(
        *leading_cols, *remaining_cols, "txn_id"
    )


def build_queue(triaged: DataFrame) -> DataFrame:
    """Return all alerts with a ``queue_rank`` based on descending fraud probability, then descending amount."""
    return with_row_number(_queue_entries(triaged), _queue_sort_order(), "queue_rank")


def get_queue_head(triaged: DataFrame, limit: int = policy.TOP_ALERTS) -> DataFrame:
    """Return the first ``limit`` rows of :func:`build_queue` without a full sort."""
    return top_n(_queue_entries(triaged), _queue_sort_order(), limit, "queue_rank")


def get_most_urgent_alerts(
    payments_df: DataFrame, scores_df: DataFrame, limit: int = policy.TOP_ALERTS
) -> DataFrame:
    """Return the top ``limit`` alerts, ranking a three-column projection before joining back the full rows."""
    alerts_df = payments_df.select("txn_id", "amount").join(
        scores_df.filter(is_alert()), "txn_id"
    )
    return with_scores(
        payments_df,
        F.broadcast(
            alerts_df.orderBy(*_queue_sort_order()).limit(limit).drop("amount")
        ),
    )


def with_queue_rank(triaged: DataFrame, queue_df: DataFrame) -> DataFrame:
    """Add each alert's ``queue_rank`` to the scored table. The queue has all its columns, so no join is needed."""
    return triaged.filter("alert_flag = 0").unionByName(
        queue_df, allowMissingColumns=True
    )


def fill_daily_capacity(
    scored_df: DataFrame, capacity: int = policy.DAILY_CAPACITY
) -> DataFrame:
    """Return the top ``capacity`` payments per day, alerted or not, with the day's count of alerts over capacity."""
    columns = ["txn_id", "fraud_probability", "amount", "alert_flag", "actual_fraud"]
    timestamped_df = route(scored_df).filter("time_sec IS NOT NULL")
    daily_df = checkpoint(
        timestamped_df.select(period_index(DAY).alias("day_no"), *columns)
    )
    # Alerts rank above all other payments, so the number left over is the alert count in excess of capacity.
    excess_df = daily_df.groupBy("day_no").agg(
        F.greatest(F.sum("alert_flag") - capacity, F.lit(0)).alias("alerts_left_over")
    )
    top_payments_df = top_n_per_group(
        daily_df, "day_no", _queue_sort_order(), capacity, "day_rank"
    )
    return top_payments_df.join(excess_df, "day_no").select(
        "day_no", "day_rank", *columns, "alerts_left_over"
    )


def find_missed_frauds(features_df: DataFrame, score_log_df: DataFrame) -> DataFrame:
    """Return frauds without an alert, largest loss first, with the miss cause, rules alert and extreme signals."""
    valid_entry = F.when(is_probability("score"), F.struct(*SCORE_ORDER, "score"))
    attempts_df = score_log_df.groupBy("txn_id").agg(
        F.count("*").alias("attempts"),
        F.max(valid_entry)["score"].alias("fraud_probability"),
    )
    signal_exprs = (
        f"if({extreme_flag(signal)} = 1, '{signal}', NULL)"
        for signal in signal_columns(features_df.columns)
    )
    frauds_df = features_df.filter("class_label = 1").select(
        "txn_id",
        "amount",
        rule_flags()["rules_alert"].alias("rules_alert"),
        F.concat_ws(",", *map(F.expr, signal_exprs)).alias("extreme_signals"),
    )
    cause = (
        F.when(F.col("attempts").isNull(), "never_scored")
        .when(F.col("fraud_probability").isNull(), "scoring_failed")
        .otherwise("below_threshold")
    )
    missed_df = (
        frauds_df.join(attempts_df, "txn_id", "left")
        .filter(flag(is_alert()) == 0)
        .select(
            "txn_id",
            cause.alias("miss_cause"),
            "fraud_probability",
            "amount",
            "rules_alert",
            "extreme_signals",
        )
    )
    return with_row_number(
        missed_df, [F.desc_nulls_last("amount"), F.asc("txn_id")], "loss_rank"
    )
