"""Test dashboard tables against hand-computed results for six synthetic payments."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fraudsieve.functions.rules import RULES
from fraudsieve.operators import summaries
from fraudsieve.operators.triage import route
from fraudsieve.schema import TABLE_SCHEMAS
from fraudsieve.session import create_small_df
from tests.made_up import moment


@pytest.fixture(scope="module")
def routed(spark):
    rows = [
        (1, 7, 1, 0, 10.0, 0.95, 1, "A | B", "1000"),
        (2, 7, 1, 0, 20.0, 0.75, 0, "A", "1100"),
        (3, 8, 1, 0, 110.0, 0.1, 1, "B", "0100"),
        (4, 8, None, 6, 5.0, 0.8, 1, "B", "0000"),
        (5, None, None, 7, None, 0.2, 1, "B", "0000"),
        (6, 9, 2, 7, 1.0, 0.5, 0, "A", "0001"),
    ]
    payment_schema = (
        "txn_id bigint, account_id bigint, merchant_id bigint, day int, amount double"
    )
    outcome_schema = (
        "fraud_probability double, actual_fraud int, alert_reason string, fired string"
    )
    scored_df = create_small_df(spark, rows, f"{payment_schema}, {outcome_schema}")
    rule_flags = {
        rule: F.substring("fired", position, 1).cast("int")
        for position, rule in enumerate(RULES, 1)
    }
    derived_cols = {
        "rules_alert": F.greatest(*rule_flags.values()),
        "time_sec": F.col("day") * 86400.0,
    }
    return route(scored_df.withColumns(rule_flags | derived_cols).drop("day"))


def test_workload_by_single_reason(routed):
    counts = {
        row[:2]: row[2:4]
        for row in summaries.summarize_by_single_reason(routed).collect()
    }
    assert [counts[reason, "All"] for reason in ("A", "B", "All")] == [
        (3, 1),
        (2, 2),
        (4, 2),
    ]
    assert counts["All", "Same Day"] == (2, 1) and ("B", "Queue") not in counts


def test_merchant_summary_includes_null_merchant_id(routed):
    assert {
        row.merchant_id: row[1:]
        for row in summaries.summarize_by_merchant(routed).collect()
    } == {
        1: (3, 2, 2, 2, 1, 2 / 3, pytest.approx(101)),
        2: (1, 1, 1, 0, 0, 1, 1),
        None: (2, 1, 1, 2, 1, 1 / 2, 5),
    }


def test_rolling_7d_window_excludes_older_days(routed):
    assert summaries.summarize_by_day(routed).select(
        "day_no", "transactions", "precision_7d", "recall_7d"
    ).collect() == [
        (0, 3, 1 / 2, 1 / 2),
        (6, 1, 2 / 3, 2 / 3),
        (7, 2, 1 / 2, 1 / 2),
    ]


def test_model_and_rules_detect_different_frauds(routed):
    assert summaries.build_overview(routed, 0.5).collect() == [
        (0.5, "Balanced", 4, 4, 3, 1, 1, 1, 1, 0.5, 0.5, 0.5, 1)
    ]
    assert [row[1:6] for row in summaries.summarize_by_rule(routed).collect()] == [
        (2, 1, 1, 1, 0),
        (2, 1, 1, 1, 1),
        (0, 0, 0, 0, 0),
        (1, 0, 1, 0, 0),
    ]


def test_band_migration_uses_latest_call_scored_by_both_models(spark, routed):
    calls = [(1, 1, 0.95, 0.4), (2, 1, 0.1, None), (3, 3, 0.6, 0.6), (4, 3, 0.1, 0.7)]
    log_df = create_small_df(
        spark,
        [(seq, txn_id, moment(seq), *scores) for seq, txn_id, *scores in calls],
        TABLE_SCHEMAS["score_log"],
    )
    migration_df = summaries.band_migration(
        routed.selectExpr("txn_id", "actual_fraud AS class_label"), log_df
    )
    assert sorted(migration_df.collect()) == [
        ("Critical", "Medium", 1, 1, 0, 1, 0, 1),
        ("Low", "High", 1, 1, 1, 0, 1, 0),
    ]
