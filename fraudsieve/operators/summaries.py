"""Summary tables for the monitoring dashboard.

Inputs are labelled payments from ``triage.route`` or ``triage.triage``. Counts, sums and means are
partially aggregated before the shuffle, so a band that holds nearly all rows does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudsieve import policy
from fraudsieve.functions.clock import DAY, period_index
from fraudsieve.functions.numeric import (
    REPORT_DECIMAL_PLACES,
    alert_metrics,
    safe_divide,
)
from fraudsieve.functions.rules import RULES
from fraudsieve.functions.triage import (
    REASON_SEPARATOR,
    is_alert,
    is_fraud,
    monitoring_mode,
    risk_band,
)
from fraudsieve.operators.latest import (
    SCORE_ORDER,
    is_probability,
    get_latest_per_payment,
    with_scores,
)
from fraudsieve.operators.quantiles import quantile_per_group
from fraudsieve.sources.scratch import checkpoint

# Aggregate expressions shared by all dashboard tables.
MEASURES = {
    "transactions": "count(*)",
    "unscored": "count_if(fraud_probability IS NULL)",
    "alerts": "count_if(alert_flag = 1)",
    "actual_frauds": "count_if(actual_fraud = 1)",
    "frauds_caught": "count_if(alert_flag = 1 AND actual_fraud = 1)",
    "fraud_rate": "avg(actual_fraud)",
    "alert_rate": "avg(alert_flag)",
    "avg_probability": "avg(fraud_probability)",
    "probability_sum": "sum(fraud_probability)",
    "avg_amount": "avg(amount)",
    "accounts": "count(DISTINCT account_id)",
}

TOTAL = "All"


def measures(*names: str) -> list[Column]:
    """Return aliased aggregate columns for the given ``MEASURES`` keys."""
    return [F.expr(MEASURES[name]).alias(name) for name in names]


def summarize_by_band(routed_df: DataFrame) -> DataFrame:
    """Aggregate volume, observed fraud and mean amount by risk band."""
    agg_exprs = measures(
        "transactions", "avg_probability", "actual_frauds", "fraud_rate", "avg_amount"
    )
    return routed_df.groupBy("risk_band").agg(*agg_exprs).orderBy("risk_band")


def summarize_by_priority(routed_df: DataFrame) -> DataFrame:
    """Aggregate alerts by review priority and risk band."""
    grouped = routed_df.filter("alert_flag = 1").groupBy("review_priority", "risk_band")
    agg_exprs = measures("alerts", "actual_frauds", "avg_amount", "avg_probability")
    return grouped.agg(*agg_exprs).orderBy("review_priority", "risk_band")


def summarize_by_reason(triaged_df: DataFrame) -> DataFrame:
    """Aggregate alerts by the full ``alert_reason`` string, most frequent first."""
    grouped = triaged_df.filter("alert_flag = 1").groupBy("alert_reason")
    agg_exprs = measures("alerts", "actual_frauds", "fraud_rate", "avg_probability")
    return grouped.agg(*agg_exprs).orderBy(F.desc("alerts"), "alert_reason")


def summarize_by_hour(routed_df: DataFrame) -> DataFrame:
    """Aggregate volume, alerts and fraud by ``hour_proxy``, excluding rows where it is null."""
    grouped = routed_df.filter("hour_proxy IS NOT NULL").groupBy("hour_proxy")
    return grouped.agg(
        *measures("transactions", "alerts", "actual_frauds", "fraud_rate")
    ).orderBy("hour_proxy")


def summarize_by_single_reason(triaged_df: DataFrame) -> DataFrame:
    """Aggregate alerts by individual reason and priority, with an ``All`` total for both dimensions.

    Reason strings are split and exploded after aggregation, when only a few hundred remain.
    """
    grouped = triaged_df.filter("alert_flag = 1").groupBy(
        "alert_reason", "review_priority"
    )
    reasons = F.array_append(F.split("alert_reason", rf"\Q{REASON_SEPARATOR}\E"), TOTAL)
    return (
        grouped.agg(*measures("alerts", "actual_frauds"))
        .withColumn("reason", F.explode(reasons))
        .withColumn(
            "review_priority", F.explode(F.array("review_priority", F.lit(TOTAL)))
        )
        .groupBy("reason", "review_priority")
        .agg(
            F.sum("alerts").alias("alerts"),
            F.sum("actual_frauds").alias("actual_frauds"),
        )
        .withColumn("fraud_rate", safe_divide("actual_frauds", "alerts"))
    )


def summarize_by_merchant(routed_df: DataFrame) -> DataFrame:
    """Compute alerts, fraud, the exact distinct account count and the p95 amount per merchant.

    The distinct count aggregates by (merchant, account) first, and the quantile is computed over
    range partitions, so both spread the largest merchant across many tasks.
    """
    input_df = checkpoint(
        routed_df.select(
            "merchant_id", "account_id", "amount", "alert_flag", "actual_fraud"
        )
    )
    counts_df = input_df.groupBy("merchant_id").agg(
        *measures(
            "transactions",
            "accounts",
            "alerts",
            "actual_frauds",
            "frauds_caught",
            "alert_rate",
        )
    )
    p95_df = quantile_per_group(
        input_df, "merchant_id", "amount", 0.95, "amount_p95"
    ).toDF("merchant", "amount_p95")
    return counts_df.join(p95_df, F.expr("merchant_id <=> merchant"), "left").drop(
        "merchant"
    )


def summarize_by_day(routed_df: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Compute daily coverage, alerts and fraud, with precision and recall over a rolling calendar-day window."""
    count_cols = (
        "transactions",
        "unscored",
        "alerts",
        "actual_frauds",
        "frauds_caught",
    )
    daily_df = (
        routed_df.filter("time_sec IS NOT NULL")
        .groupBy(period_index(DAY).alias("day"))
        .agg(*measures(*count_cols))
    )
    # Explode each day's totals into every rolling window that includes that day.
    return (
        daily_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(trailing_days - 1)))
        )
        .groupBy(F.expr("day + age").alias("day_no"))
        .agg(
            *(
                F.sum(F.when(F.col("age") == 0, F.col(name))).alias(name)
                for name in count_cols
            ),
            safe_divide(F.sum("frauds_caught"), F.sum("alerts")).alias(
                f"precision_{trailing_days}d"
            ),
            safe_divide(F.sum("frauds_caught"), F.sum("actual_frauds")).alias(
                f"recall_{trailing_days}d"
            ),
        )
        .filter("transactions IS NOT NULL")
        .orderBy("day_no")
    )


def approx_summarize_by_band(routed_df: DataFrame) -> DataFrame:
    """Estimate accounts (~1% error) and amount quantiles (0.1% rank error) per band using fixed-size sketches."""
    return (
        routed_df.groupBy("risk_band")
        .agg(
            *measures("transactions"),
            F.hll_sketch_estimate(F.hll_sketch_agg("account_id", 14)).alias("accounts"),
            F.percentile_approx("amount", [0.5, 0.95], 1000).alias("amounts"),
        )
        .selectExpr(
            "risk_band",
            "transactions",
            "accounts",
            "amounts[0] AS amount_p50",
            "amounts[1] AS amount_p95",
        )
    )


def build_overview(screened_df: DataFrame, threshold: float) -> DataFrame:
    """Return a one-row summary of model performance at ``threshold`` and its overlap with ``rules_alert``."""
    model_alert = is_alert(threshold)
    rules_alert = F.col("rules_alert") == 1
    fraud = is_fraud()
    count_conditions = {
        "model_alerts": model_alert,
        "rules_alerts": rules_alert,
        "shared_alerts": model_alert & rules_alert,
        "caught_by_both": fraud & model_alert & rules_alert,
        "caught_by_model_only": fraud & model_alert & ~rules_alert,
        "caught_by_rules_only": fraud & ~model_alert & rules_alert,
        "missed_by_both": fraud & ~model_alert & ~rules_alert,
    }

    def compute_band_fraud_rate(band: policy.RiskBand) -> Column:
        return F.round(
            F.avg(F.when(risk_band() == band.name, F.col("actual_fraud"))),
            REPORT_DECIMAL_PLACES,
        )

    return screened_df.agg(
        F.lit(threshold).alias("threshold"),
        monitoring_mode(F.lit(threshold)).alias("monitoring_mode"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        safe_divide(
            F.count_if(model_alert & fraud),
            F.count_if(model_alert),
            REPORT_DECIMAL_PLACES,
        ).alias("precision"),
        safe_divide(
            F.count_if(model_alert & fraud), F.count_if(fraud), REPORT_DECIMAL_PLACES
        ).alias("recall"),
        compute_band_fraud_rate(policy.HIGH).alias("high_band_fraud_rate"),
        compute_band_fraud_rate(policy.CRITICAL).alias("critical_band_fraud_rate"),
    )


def summarize_by_rule(screened_df: DataFrame) -> DataFrame:
    """Count each rule's alerts and frauds caught, those unique to it, and the frauds it adds over the model."""
    single_rule_fired = F.expr(" + ".join(RULES)) == 1

    def build_stats(rule: str) -> Column:
        rule_fired = F.col(rule) == 1
        return F.struct(
            F.lit(rule).alias("rule_name"),
            F.count_if(rule_fired).alias("alerts_generated"),
            F.count_if(rule_fired & is_fraud()).alias("frauds_caught"),
            F.count_if(rule_fired & single_rule_fired).alias("sole_alerts"),
            F.count_if(rule_fired & single_rule_fired & is_fraud()).alias(
                "sole_frauds"
            ),
            F.count_if(rule_fired & is_fraud() & ~is_alert()).alias(
                "frauds_beyond_model"
            ),
        )

    stats_df = screened_df.agg(
        F.array(*map(build_stats, RULES)).alias("rules"),
        F.count_if(is_fraud()).alias("frauds"),
    )
    return (
        stats_df.select(F.inline("rules"), "frauds")
        .withColumns(alert_metrics())
        .drop("frauds", "f1")
    )


def band_migration(payments_df: DataFrame, score_log_df: DataFrame) -> DataFrame:
    """Count risk band changes from the deployed to the shadow model, using log entries where both scores are valid."""
    valid_scores_df = score_log_df.filter(
        is_probability("score") & is_probability("shadow_score")
    )
    scored_df = with_scores(
        payments_df, get_latest_per_payment(valid_scores_df, SCORE_ORDER)
    )
    deployed_alert = is_alert(score="score")
    shadow_alert = is_alert(score="shadow_score")
    return scored_df.groupBy(
        risk_band("score").alias("risk_band"),
        risk_band("shadow_score").alias("shadow_band"),
    ).agg(
        *measures("transactions", "actual_frauds"),
        F.count_if(shadow_alert & ~deployed_alert).alias("alerts_gained"),
        F.count_if(deployed_alert & ~shadow_alert).alias("alerts_lost"),
        F.count_if(shadow_alert & ~deployed_alert & is_fraud()).alias("frauds_gained"),
        F.count_if(deployed_alert & ~shadow_alert & is_fraud()).alias("frauds_lost"),
    )
