"""Check the nearest-neighbour search from alerts to reviewed payments against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from fraudsieve.model import precedents
from fraudsieve.plans.investigation import alert_precedents
from fraudsieve.schema import SIGNALS
from tests.comparison import expected_result


def all_precedents(data_dir: str) -> dict[int, list[tuple]]:
    """Return each alert's candidate neighbours as (distance, txn_id, label) tuples, nearest first."""
    features_pdf = (
        expected_result("payments", data_dir)
        .to_pandas()
        .set_index("txn_id")[list(SIGNALS)]
        .fillna(0)
    )
    reviewed_pdf = (
        expected_result("merge_label_updates", data_dir)
        .to_pandas()
        .dropna(subset="update_id")
    )
    reviewed_vectors = features_pdf.loc[reviewed_pdf.txn_id].to_numpy()
    neighbours = {}
    for alert_id in (
        expected_result("scored", data_dir).to_pandas().query("alert_flag == 1").txn_id
    ):
        distances = np.sqrt(
            ((reviewed_vectors - features_pdf.loc[alert_id].to_numpy()) ** 2).cumsum(
                axis=1
            )[:, -1]
        )
        neighbours[alert_id] = sorted(
            row
            for row in zip(distances, reviewed_pdf.txn_id, reviewed_pdf.current_label)
            if row[1] != alert_id
        )
    return neighbours


def test_blockwise_search_is_exact_for_small_candidate_sets(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(precedents, "BLOCK_ROWS", 20)
    monkeypatch.setattr(precedents, "MOST_CELLS", 2)
    expected = [
        (alert_id, rank, txn_id, label, distance)
        for alert_id, neighbours in all_precedents(data_dir).items()
        for rank, (distance, txn_id, label) in enumerate(neighbours[:5], 1)
    ]
    assert sorted(alert_precedents(spark, data_dir).collect()) == sorted(expected)


def test_approximate_search_has_high_recall(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(precedents, "BLOCK_ROWS", 5)
    candidates = all_precedents(sample_dir)
    rows = alert_precedents(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (alert_id, rank) for alert_id in sorted(candidates) for rank in range(1, 6)
    ]
    for row in rows:
        assert (
            pytest.approx(row.distance),
            row.precedent_txn_id,
            row.precedent_label,
        ) in candidates[row.txn_id]
    assert (
        np.mean([row.distance <= candidates[row.txn_id][4][0] for row in rows]) >= 0.95
    )
