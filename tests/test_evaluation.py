"""Test metrics against known values, and approximations and calibration against brute-force references."""

from __future__ import annotations

from fractions import Fraction
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudsieve.functions.numeric import safe_divide
from fraudsieve.operators import calibration, evaluation, ranking, summaries
from fraudsieve.operators.triage import route
from fraudsieve.plans import dashboards, preparation
from fraudsieve.plans import evaluation as jobs
from fraudsieve.session import create_small_df
from tests.brute_force import assert_near_quantile, average_precision, roc_auc
from tests.comparison import expected_result

SCORED_SCHEMA = "fraud_probability double, actual_fraud int"


@pytest.fixture(scope="module")
def rare_fraud(spark):
    """Build two splits of about 57,000 payments each, with 0.17% fraud and scores exactly on the thresholds."""
    scores = [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.0]
    histograms = {
        ("validation", 1): [54, 10, 5, 1, 4, 3, 3, 18],
        ("validation", 0): [6, 2, 4, 2, 0, 12, 20, 56_817],
        ("test", 1): [60, 12, 6, 1, 3, 1, 4, 12],
        ("test", 0): [4, 1, 4, 1, 2, 5, 21, 56_825],
    }
    rows = [
        (score, label, split, n)
        for (split, label), counts in histograms.items()
        for score, n in zip(scores, counts)
    ]
    counts_df = create_small_df(spark, rows, f"{SCORED_SCHEMA}, split string, n int")
    return counts_df.withColumn("n", F.expr("explode(array_repeat(0, n))")).drop("n")


def test_threshold_sweep_and_selection_on_imbalanced_data(rare_fraud):
    sweep_df = evaluation.sweep_held_out(rare_fraud)
    assert sorted(
        sweep_df.where("split = 'validation'")
        .drop("split", "fraud_capture_rate")
        .collect()
    ) == [
        (0.3, "Aggressive", 126, 0.002212, 80, 46, 18, 0.634921, 0.816327, 0.714286),
        (0.4, "Balanced", 103, 0.001808, 77, 26, 21, 0.747573, 0.785714, 0.766169),
        (0.5, "Balanced", 88, 0.001545, 74, 14, 24, 0.840909, 0.755102, 0.795699),
        (0.6, "High Precision", 84, 0.001475, 70, 14, 28, 0.833333, 0.714286, 0.769231),
        (0.7, "High Precision", 81, 0.001422, 69, 12, 29, 0.851852, 0.704082, 0.77095),
        (0.8, "High Precision", 72, 0.001264, 64, 8, 34, 0.888889, 0.653061, 0.752941),
        (0.9, "High Precision", 60, 0.001053, 54, 6, 44, 0.9, 0.55102, 0.683544),
    ]
    assert evaluation.select_frozen_threshold(rare_fraud) == 0.5


def test_reports_on_imbalanced_data(rare_fraud):
    test_df = rare_fraud.where("split = 'test'")
    assert evaluation.compare_methods(
        test_df, evaluation.model_method(0.5)
    ).collect() == [
        ("Model (threshold=0.50)", 94, 82, 12, 17, 0.87234, 0.828283, 0.849741, 0.00165)
    ]
    assert evaluation.build_classification_report(test_df).collect() == [
        ("0", 0.9997, 0.9998, 0.9997, 56_863),
        ("1", 0.8723, 0.8283, 0.8497, 99),
        ("accuracy", None, None, 0.9995, 56_962),
        ("macro avg", 0.936, 0.914, 0.9247, 56_962),
        ("weighted avg", 0.9995, 0.9995, 0.9995, 56_962),
    ]


def test_dashboard_tables_on_imbalanced_data(rare_fraud):
    is_night = F.col("fraud_probability") >= 0.8
    extra_cols = {
        "amount": F.lit(10.0),
        "hour_proxy": F.when(is_night, 2),
        "alert_reason": F.when(is_night, "a").otherwise("b"),
    }
    routed_df = route(rare_fraud.where("split = 'test'")).withColumns(extra_cols)
    assert summaries.summarize_by_band(routed_df).select(
        "risk_band", "transactions", "actual_frauds", "fraud_rate"
    ).collect() == [
        ("Critical", 64, 60, 0.9375),
        ("High", 23, 18, 18 / 23),
        ("Low", 56_837, 12, 12 / 56_837),
        ("Medium", 38, 9, 9 / 38),
    ]
    queue = (
        summaries.summarize_by_priority(routed_df)
        .select("review_priority", "risk_band", "alerts", "actual_frauds")
        .collect()
    )
    assert queue == [
        ("Immediate", "Critical", 64, 60),
        ("Queue", "Medium", 7, 4),
        ("Same Day", "High", 23, 18),
    ]
    assert [row[:3] for row in summaries.summarize_by_reason(routed_df).collect()] == [
        ("a", 77, 72),
        ("b", 17, 10),
    ]
    assert summaries.summarize_by_hour(routed_df).collect() == [
        (2, 77, 77, 72, 72 / 77)
    ]


def test_threshold_selection_applies_precision_floor_and_tiebreakers(spark):
    candidates = {
        "floor beats f1": [(0.3, 0.39, 0.9), (0.4, 0.40, 0.1)],
        "precision breaks a tie": [(0.3, 0.5, 0.6), (0.4, 0.7, 0.6), (0.5, 0.7, 0.6)],
        "without the floor it doesn't": [
            (0.3, 0.1, 0.1),
            (0.4, 0.2, 0.3),
            (0.5, 0.3, 0.3),
        ],
    }
    rows = [(case, *row) for case, rows in candidates.items() for row in rows]
    sweep_df = create_small_df(
        spark, rows, "name string, threshold double, precision double, f1 double"
    )
    best = {
        row.name: (row.threshold, row.floor_met)
        for row in evaluation.select_best_threshold(sweep_df, ["name"]).collect()
    }
    assert best == dict(zip(candidates, [(0.4, 1), (0.4, 1), (0.4, 0)]))


def test_safe_divide_rounds_half_up(spark):
    rounded_df = spark.range(10**6).withColumn(
        "got", safe_divide(2 * F.col("id") + 1, F.lit(2 * 10**6), 6)
    )
    assert rounded_df.where("got != (id + 1) / 1e6").isEmpty()


def test_ranking_metrics_match_hand_computed_values(spark):
    groups = {
        "mixed": [(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)],
        "all tied": [(0.2, 0), (0.2, 0), (0.2, 0), (0.2, 1)],
        "no fraud": [(0.2, 0)],
        "only fraud": [(0.2, 1)],
    }
    scored_rows = [(*row, name) for name, rows in groups.items() for row in rows]
    metrics_df = ranking.compute_ranking_metrics(
        create_small_df(spark, scored_rows, f"{SCORED_SCHEMA}, name string"), ["name"]
    )
    actual = {
        row.name: (row.roc_auc, row.average_precision) for row in metrics_df.collect()
    }
    assert actual == dict(
        zip(
            groups,
            [(0.75, pytest.approx(5 / 6)), (0.5, 0.25), (None, None), (None, 1.0)],
        )
    )


def test_approx_metrics_are_exact_when_scores_share_one_bin(spark):
    near_tied_rows = [(0.7 + i * 1e-9, int(i >= 90), i, 1) for i in range(100)]
    tied_rows = [(0.7, i % 2, 100 + i, 2) for i in range(10)]
    scored_df = create_small_df(
        spark,
        near_tied_rows + tied_rows,
        f"{SCORED_SCHEMA}, txn_id bigint, week_no bigint",
    )
    assert sorted(ranking.estimate_ranking_metrics(scored_df, "week_no").collect()) == [
        (1, 100, 10, 1.0, 1.0),
        (2, 10, 5, 0.5, 0.5),
    ]


def test_approx_weekly_metrics_are_within_tolerance(spark, data_dir):
    scored_by_week = dict(
        iter(expected_result("scored", data_dir).to_pandas().groupby("week_no"))
    )
    estimates = jobs.approx_ranking_metrics(spark, data_dir).collect()
    assert sorted(row.week_no for row in estimates) == sorted(scored_by_week)
    for row in estimates:
        labels = scored_by_week[row.week_no].actual_fraud
        scores = scored_by_week[row.week_no].fraud_probability
        assert (row.transactions, row.frauds) == (len(labels), labels.sum())
        assert row.roc_auc == pytest.approx(roc_auc(labels, scores), abs=0.005)
        assert row.average_precision == pytest.approx(
            average_precision(labels, scores), abs=0.01
        )


def test_approx_band_profile_is_within_tolerance(spark, data_dir):
    scored_by_band = dict(
        iter(expected_result("scored", data_dir).to_pandas().groupby("risk_band"))
    )
    estimates = dashboards.approx_band_profile(spark, data_dir).collect()
    assert sorted(row.risk_band for row in estimates) == sorted(scored_by_band)
    for row in estimates:
        band_pdf = scored_by_band[row.risk_band]
        assert row.transactions == len(band_pdf)
        assert row.accounts == pytest.approx(
            band_pdf.account_id.nunique(), rel=0.05, abs=2
        )
        assert_near_quantile(row.amount_p50, band_pdf.amount, 0.5, 0.01)
        assert_near_quantile(row.amount_p95, band_pdf.amount, 0.95, 0.01)


def test_approx_cutoffs_are_within_rank_error(spark, data_dir):
    train_pdf = (
        expected_result("raw_values", data_dir).to_pandas().query("split == 'train'")
    )
    cutoffs = preparation.approx_feature_cutoffs(spark, data_dir).collect()
    assert len({row.cutoff_name for row in cutoffs}) == 31
    for row in cutoffs:
        feature = row.cutoff_name.split("_")[0]
        values = train_pdf.value[train_pdf.feature == feature]
        assert row.values_used == values.count()
        assert_near_quantile(
            row.cutoff,
            values if feature == "amount" else values.abs(),
            row.quantile_level,
            0.001,
        )


def test_confidence_intervals_match_row_level_bootstrap(spark, awkward_dir):
    scored_pdf = expected_result("scored_transactions", awkward_dir).to_pandas()
    indices = np.vstack(
        [
            np.arange(len(scored_pdf)),
            np.random.default_rng(1).integers(
                len(scored_pdf), size=(20_000, len(scored_pdf))
            ),
        ]
    )
    alerts = scored_pdf.alert_flag.to_numpy()[indices]
    frauds = scored_pdf.actual_fraud.to_numpy()[indices]
    true_positives = (alerts * frauds).sum(axis=1)
    denominator_terms = {
        "precision": alerts,
        "recall": frauds,
        "f1": (alerts + frauds) / 2,
    }

    intervals = jobs.metric_confidence_intervals(spark, awkward_dir).collect()
    assert [row.metric for row in intervals] == list(denominator_terms)
    for row in intervals:
        values = true_positives / np.maximum(
            denominator_terms[row.metric].sum(axis=1), 0.5
        )
        assert row.estimate == pytest.approx(values[0])
        assert (
            np.quantile(values, 0.015) <= row.lower_bound <= np.quantile(values, 0.035)
        )
        assert (
            np.quantile(values, 0.965) <= row.upper_bound <= np.quantile(values, 0.985)
        )


def test_bootstrap_intervals_are_deterministic_and_handle_empty_input(rare_fraud):
    first_run, second_run = (
        evaluation.bootstrap_intervals(rare_fraud, 0.5).collect() for _ in range(2)
    )
    assert first_run == second_run
    assert {
        row[1:]
        for row in evaluation.bootstrap_intervals(rare_fraud.limit(0), 0.5).collect()
    } == {(0.0, 0.0, 0.0)}


def _reference_isotonic_steps(scored_rows: list[tuple]) -> list[tuple]:
    """Fit isotonic steps by repeatedly taking the longest prefix of remaining scores with the lowest fraud rate."""
    groups = [
        (score, [label for _, label in rows])
        for score, rows in groupby(sorted(scored_rows), key=lambda row: row[0])
    ]
    steps = []
    while groups:
        rows = np.cumsum([len(labels) for _, labels in groups]).tolist()
        frauds = np.cumsum([sum(labels) for _, labels in groups]).tolist()
        end = min(range(len(groups)), key=lambda i: (Fraction(frauds[i], rows[i]), -i))
        steps.append(
            (
                len(steps) + 1,
                groups[0][0],
                groups[end][0],
                rows[end],
                frauds[end],
                frauds[end] / rows[end],
            )
        )
        groups = groups[end + 1 :]
    return steps


def test_calibration_matches_brute_force(spark, monkeypatch, data_dir):
    monkeypatch.setattr(calibration, "SLICES_PER_MERGE", 2)
    scored_rows = [
        (row["fraud_probability"], row["actual_fraud"])
        for row in expected_result("scored", data_dir).to_pylist()
    ]
    assert jobs.isotonic_calibration(
        spark, data_dir
    ).collect() == _reference_isotonic_steps(scored_rows)


def test_calibration_merges_equal_rates(spark):
    scored_rows = [
        (0.1, 1),
        (0.1, 0),
        (0.1, 0),
        *[(0.2, 1)] * 3,
        *[(0.2, 0)] * 6,
        (0.3, 1),
        (0.4, 1),
    ]
    steps = calibration.fit_isotonic_steps(
        create_small_df(spark, scored_rows, SCORED_SCHEMA)
    ).collect()
    assert steps == [(1, 0.1, 0.2, 12, 4, 1 / 3), (2, 0.3, 0.4, 2, 2, 1.0)]
