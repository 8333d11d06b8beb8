"""Tests for retraining on corrected labels and for model promotion."""

from __future__ import annotations

import pytest

from fraudsieve import ForestSettings
from fraudsieve.model.promotion import ModelRegistry, should_promote_challenger
from fraudsieve.plans.history import History
from fraudsieve.plans.training import retrain_and_promote
from fraudsieve.sources.commits import CommitLog
from tests.brute_force import average_precision
from tests.comparison import expected_result
from tests.faults import Stopped, crash_before_commit


@pytest.mark.parametrize(
    ("old", "new", "floor_met", "wins"),
    [
        (0.5, 0.6, 1, True),
        (0.5, 0.6, 0, False),
        (0.5, 0.5, 1, False),
        (None, None, 1, False),
        (None, 0.6, 1, False),
    ],
)
def test_promotion_requires_floor_met_and_strictly_higher_average_precision(
    old, new, floor_met, wins
):
    challenger = {"validation_average_precision": new, "floor_met": floor_met}
    assert (
        should_promote_challenger({"validation_average_precision": old}, challenger)
        == wins
    )


def test_active_model_is_committed_atomically_and_matches_reported_metrics(
    spark, sample_dir, tmp_path, monkeypatch
):
    output_dirs = str(tmp_path / "registry"), str(tmp_path / "model")
    registry = ModelRegistry(spark, output_dirs[0])
    crash_before_commit(monkeypatch, 1, "registry")
    with pytest.raises(Stopped):
        retrain_and_promote(spark, sample_dir, *output_dirs, ForestSettings(trees=10))
    with pytest.raises(FileNotFoundError, match="No model is in service"):
        registry.in_service()

    rows = retrain_and_promote(spark, sample_dir, *output_dirs).collect()
    splits_pdf = expected_result("stratified_split", sample_dir).to_pandas()
    labels_pdf = (
        expected_result("merge_label_updates", sample_dir).to_pandas().merge(splits_pdf)
    )
    train_pdf = labels_pdf.query("split == 'train'")
    assert [row[:3] for row in rows] == [
        ("incumbent", len(train_pdf), train_pdf.original_label.sum()),
        ("challenger", len(train_pdf), train_pdf.current_label.sum()),
    ]
    assert (
        rows[1].in_service == 1 - rows[0].in_service == should_promote_challenger(*rows)
    )
    assert CommitLog(spark, output_dirs[1]).latest().number == 1

    (active_metrics,), (model, threshold) = (
        row for row in rows if row.in_service
    ), registry.in_service()
    scores_df = model.score(History(spark, sample_dir).payments).select(
        "txn_id", "fraud_probability"
    )
    assert threshold == active_metrics.threshold
    for split, holdout_pdf in (
        labels_pdf.merge(scores_df.toArrow().to_pandas())
        .query("split != 'train'")
        .groupby("split")
    ):
        assert active_metrics[f"{split}_frauds"] == holdout_pdf.current_label.sum()
        avg_precision = average_precision(
            holdout_pdf.current_label, holdout_pdf.fraud_probability
        )
        assert (
            active_metrics[f"{split}_average_precision"] == pytest.approx(avg_precision)
            and avg_precision >= 0.3
        )
