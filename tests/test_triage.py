"""Boundary tests for features, rules, risk bands, alert reasons and queue order, with hand-computed results."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fraudsieve.functions.rules import rule_flags
from fraudsieve.functions.triage import alert_reason, monitoring_mode
from fraudsieve.operators.features import Cutoffs, add_features
from fraudsieve.operators.triage import (
    build_queue,
    fill_daily_capacity,
    route,
    get_queue_head,
    triage,
)
from fraudsieve.plans import dashboards, sql_monitoring
from fraudsieve.schema import MODEL_INPUTS
from fraudsieve.session import create_small_df
from tests.made_up import NAN

CUTOFFS = Cutoffs(
    amount_micro=1.0,
    amount_high=100.0,
    amount_very_high=500.0,
    tails={"v1": 3.0, "v2": None},
)


def collect_column(df, name: str) -> list:
    return [row[name] for row in df.collect()]


def test_model_has_66_distinct_inputs():
    assert len(set(MODEL_INPUTS)) == 66


def test_amount_cutoffs_are_interpolated(spark):
    cutoffs = Cutoffs.fit(spark.range(1, 101).selectExpr("double(id) AS amount"))
    assert (
        cutoffs.amount_micro,
        cutoffs.amount_high,
        cutoffs.amount_very_high,
    ) == pytest.approx((5.95, 95.05, 99.01))


def test_amount_flags_use_exclusive_bounds_and_ignore_missing_values(spark):
    amounts = [0.99, 1.0, 100.0, 100.01, 500.0, 500.01, None, NAN, -1.0]
    features_df = add_features(
        create_small_df(spark, zip(amounts), "amount double"), CUTOFFS
    )
    assert collect_column(features_df, "is_micro_amount") == [1, 0, 0, 0, 0, 0, 0, 0, 1]
    assert collect_column(features_df, "is_high_amount") == [0, 0, 0, 1, 1, 1, 0, 0, 0]
    assert collect_column(features_df, "is_very_high_amount") == [
        0,
        0,
        0,
        0,
        0,
        1,
        0,
        0,
        0,
    ]
    assert collect_column(features_df, "log_amount")[-4:] == [
        pytest.approx(math.log(501.01)),
        None,
        None,
        None,
    ]


def test_night_flag_covers_hours_23_through_4(spark):
    times = [17999.0, 18000.0, 82799.0, 82800.0, 86400.0, -1.0, None, NAN]
    payments_df = create_small_df(
        spark, [(time, 5.0) for time in times], "time_sec double, amount double"
    )
    features_df = add_features(payments_df, CUTOFFS)
    assert collect_column(features_df, "hour_proxy") == [
        4,
        5,
        22,
        23,
        0,
        23,
        None,
        None,
    ]
    assert collect_column(features_df, "is_night_proxy") == [1, 0, 0, 1, 1, 1, 0, 0]


def test_signal_features_ignore_missing_values(spark):
    rows = [(3.0, 9.0, 5.0), (-3.5, NAN, 5.0), (None, -2.0, 5.0), (None, NAN, 5.0)]
    features_df = add_features(
        create_small_df(spark, rows, "v1 double, v2 double, amount double"), CUTOFFS
    )
    assert collect_column(features_df, "extreme_v_count") == [0, 1, 0, 0]
    assert collect_column(features_df, "pca_anomaly_score") == [6.0, 3.5, 2.0, None]


def test_features_default_to_zero_without_time_and_signal_columns(spark):
    row = add_features(
        create_small_df(spark, [(5.0, 99.0)], "amount double, vendor double"), CUTOFFS
    ).first()
    assert (
        row.hour_proxy,
        row.is_night_proxy,
        row.extreme_v_count,
        row.pca_anomaly_score,
    ) == (0, 0, 0, 0.0)


def test_risk_bands_include_lower_bound_and_ignore_alert_threshold(spark):
    routed_df = route(
        create_small_df(
            spark, zip([0.2999, 0.3, 0.4, 0.7, 0.9]), "fraud_probability double"
        ),
        threshold=0.4,
    )
    assert collect_column(routed_df, "risk_band") == [
        "Low",
        "Medium",
        "Medium",
        "High",
        "Critical",
    ]
    assert collect_column(routed_df, "review_priority") == [
        "Monitor",
        "Queue",
        "Queue",
        "Same Day",
        "Immediate",
    ]
    assert collect_column(routed_df, "alert_flag") == [0, 0, 1, 1, 1]


def test_monitoring_modes(spark):
    thresholds_df = create_small_df(
        spark, zip([0.3, 0.31, 0.5, 0.51]), "threshold double"
    )
    modes_df = thresholds_df.select(monitoring_mode(F.col("threshold")).alias("mode"))
    assert collect_column(modes_df, "mode") == [
        "Aggressive",
        "Balanced",
        "Balanced",
        "High Precision",
    ]


def _create_flagged_df(spark, cases):
    tiers = ("high", "very_high", "micro")
    rows = [
        (score, count, int("night" in flags), *(int(tier in flags) for tier in tiers))
        for score, count, *flags in cases
    ]
    flags_ddl = ", ".join(f"is_{tier}_amount int" for tier in tiers)
    return create_small_df(
        spark,
        rows,
        f"fraud_probability double, extreme_v_count int, is_night_proxy int, {flags_ddl}",
    )


def test_alert_reason_includes_weak_signals_only_for_high_scores(spark):
    cases = {
        (0.69, 2, "micro", "night"): "Routine flag",
        (0.70, 1, "micro", "night"): (
            "Above high-risk threshold | Micro-transaction anomaly | Off-hours activity | PCA anomaly present"
        ),
        (
            0.10,
            3,
            "high",
            "very_high",
        ): "Very high transaction amount | Multiple PCA anomaly signals",
        (0.90, 0, "high"): "Critical model score | High transaction amount",
    }
    assert collect_column(
        _create_flagged_df(spark, cases).select(alert_reason().alias("text")), "text"
    ) == list(cases.values())


def test_rules_require_minimum_extreme_signal_count(spark):
    cases = {
        (0.0, 1, "night"): 0,
        (0.0, 2, "night"): 1,
        (0.0, 2, "micro"): 0,
        (0.0, 3, "micro"): 1,
        (0.0, 2, "high"): 0,
        (0.0, 3, "high"): 1,
        (0.0, 0, "high", "very_high"): 1,
        (1.0, 28): 0,
    }
    assert collect_column(
        _create_flagged_df(spark, cases).withColumns(rule_flags()), "rules_alert"
    ) == list(cases.values())


@pytest.fixture(scope="module")
def tied_scores(spark):
    rows = [
        (1, 0.8, None),
        (2, 0.8, 5.0),
        (3, 0.8, 7.0),
        (4, 0.8, 5.0),
        (5, 0.9, 1.0),
        (6, 0.49, 900.0),
    ]
    scored_df = create_small_df(
        spark, rows, "txn_id bigint, fraud_probability double, amount double"
    )
    return scored_df.selectExpr("*", "0 AS actual_fraud", "0D AS time_sec")


def test_queue_orders_by_score_then_amount_then_id(tied_scores):
    triaged_df = triage(add_features(tied_scores, CUTOFFS))
    queue = build_queue(triaged_df).collect()
    assert [(row.queue_rank, row.txn_id) for row in queue] == [
        (1, 5),
        (2, 3),
        (3, 2),
        (4, 4),
        (5, 1),
    ]
    assert get_queue_head(triaged_df, 3).collect() == queue[:3]


def test_counts_alerts_exceeding_daily_capacity(tied_scores):
    selected_df = fill_daily_capacity(tied_scores, capacity=2).select(
        "day_rank", "txn_id", "alerts_left_over"
    )
    assert sorted(selected_df.collect()) == [(1, 5, 3), (2, 3, 3)]


@pytest.mark.parametrize(
    ("job", "order"),
    [
        (dashboards.risk_band_summary, lambda row: row.risk_band),
        (dashboards.queue_summary, lambda row: row.review_priority),
        (dashboards.reason_summary, lambda row: (-row.alerts, row.alert_reason)),
        (dashboards.hourly_summary, lambda row: row.hour_proxy),
        (sql_monitoring.sql_fraud_rate_by_band, lambda row: row.avg_probability),
        (
            sql_monitoring.sql_alerts_by_priority,
            lambda row: (-row.transactions, row.review_priority),
        ),
        (
            sql_monitoring.sql_top_alert_reasons,
            lambda row: (-row.alerts, row.alert_reason),
        ),
        (
            sql_monitoring.sql_hourly_breakdown,
            lambda row: -1 if row.hour_proxy is None else row.hour_proxy,
        ),
    ],
)
def test_summaries_are_sorted(spark, awkward_dir, job, order):
    rows = job(spark, awkward_dir).collect()
    assert len(rows) > 2
    assert rows == sorted(rows, key=order)
