"""Test the logistic baseline, rule mining and clustering against NumPy reference implementations."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
import pytest

from fraudsieve.model.clustering import cluster_by_signals
from fraudsieve.plans import investigation, training
from fraudsieve.schema import AMOUNT_FLAGS, EXTREME_FLAGS, MODEL_INPUTS
from fraudsieve.session import create_small_df
from tests.comparison import expected_result


def test_coefficients_match_newtons_method(spark, awkward_dir):
    train_pdf = (
        expected_result("standardize", awkward_dir)
        .to_pandas()
        .merge(expected_result("class_weights", awkward_dir).to_pandas())
    )
    features_pdf = train_pdf.drop(columns=["txn_id", "split", "class_label", "weight"])
    design = np.column_stack(
        [
            *(np.vstack(features_pdf[name]) for name in features_pdf),
            np.ones(len(train_pdf)),
        ]
    )
    labels = train_pdf.class_label.to_numpy()
    weights = train_pdf.weight.to_numpy() / len(train_pdf)
    penalty = np.array([0.005] * 66 + [0])
    coefs = np.zeros(67)
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design @ coefs))
        hessian = design.T * (weights * probs * (1 - probs)) @ design + np.diag(
            2 * penalty
        )
        coefs -= np.linalg.solve(
            hessian, design.T @ (weights * (probs - labels)) + 2 * penalty * coefs
        )
    min_loss = (
        weights @ np.logaddexp(0, (1 - 2 * labels) * (design @ coefs))
        + penalty @ coefs**2
    )

    fitted_pdf = (
        training.logistic_baseline(spark, awkward_dir)
        .toArrow()
        .to_pandas()
        .set_index("feature")
    )
    assert list(fitted_pdf.index) == [*MODEL_INPUTS, "intercept"]
    np.testing.assert_allclose(fitted_pdf.coefficient, coefs, atol=0.002)
    np.testing.assert_allclose(fitted_pdf.objective, min_loss, rtol=1e-5)
    assert fitted_pdf.coefficient["v28"] == 0


def test_no_coefficients_without_both_classes(spark, empty_dir):
    assert training.logistic_baseline(spark, empty_dir).collect() == []


def _reference_rules(rows: list[dict]) -> list[tuple]:
    rows = [row | dict(zip(EXTREME_FLAGS, row["extreme_flags"])) for row in rows]
    flag_names = sorted([*AMOUNT_FLAGS, "is_night_proxy", *EXTREME_FLAGS])

    def build_mask(column: str, value) -> np.ndarray:
        return np.array([row[column] == value for row in rows], dtype=bool)

    flags = {name: build_mask(name, 1) for name in flag_names}
    is_fraud = build_mask("class_label", 1)
    is_train = build_mask("split", "train")
    is_validation = build_mask("split", "validation")

    def f1(alerts: np.ndarray, mask: np.ndarray) -> Fraction:
        return Fraction(
            2 * int((alerts & is_fraud)[mask].sum()),
            int(alerts[mask].sum() + is_fraud[mask].sum()) or 1,
        )

    alerts, steps = np.zeros(len(rows), dtype=bool), []
    for step_no in range(1, 11):
        candidates = {
            (a, b): alerts | flags[a] & flags[b]
            for a, b in combinations_with_replacement(flag_names, 2)
        }
        best_rule = max(candidates, key=lambda pair: f1(candidates[pair], is_train))
        if f1(candidates[best_rule], is_train) <= f1(alerts, is_train):
            break
        alerts = candidates[best_rule]
        counts = alerts[is_train].sum(), (alerts & is_fraud)[is_train].sum()
        steps.append(
            (
                step_no,
                *best_rule,
                *counts,
                float(f1(alerts, is_train)),
                float(f1(alerts, is_validation)),
            )
        )
    return steps


def test_rule_selection_matches_brute_force(spark, data_dir):
    expected = _reference_rules(
        expected_result("build_feature_table", data_dir).to_pylist()
    )
    assert training.greedy_rule_selection(spark, data_dir).collect() == expected


def test_clusters_are_compact_and_numbered_by_size(spark, sample_dir):
    alerts_pdf = expected_result("alert_queue", sample_dir).to_pandas()
    result_pdf = (
        investigation.alert_clusters(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .merge(alerts_pdf, validate="1:1")
    )
    assert len(result_pdf) == len(alerts_pdf)
    points = np.nan_to_num(np.vstack(result_pdf.signals))
    labels = result_pdf.cluster_no.to_numpy() - 1
    sizes = np.bincount(labels).tolist()
    assert len(sizes) == 5 and sizes == sorted(sizes, reverse=True)

    distances = np.column_stack(
        [
            ((points - points[labels == i].mean(axis=0)) ** 2).sum(axis=1)
            for i in range(5)
        ]
    )
    np.testing.assert_allclose(
        result_pdf.squared_distance,
        distances[np.arange(len(result_pdf)), labels],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        result_pdf.squared_distance.sum()
        <= 0.7 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(
    ("values", "clusters"),
    [
        ([], []),
        ([3.0, None, 0.0, -0.0, 1.0], [2, 1, 1, 1, 3]),
        ([0.0] * 50 + [0.001, 1.0, 1e3, 1e6, 1e9], [1] * 51 + [2, 3, 4, 5]),
    ],
)
def test_clustering_handles_few_distinct_points(spark, values, clusters):
    alerts_df = create_small_df(spark, enumerate(values), "txn_id bigint, v1 double")
    assert [
        row.cluster_no for row in sorted(cluster_by_signals(alerts_df).collect())
    ] == clusters
