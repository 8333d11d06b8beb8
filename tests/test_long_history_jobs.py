"""Test jobs on the large-dataset training path, forced on synthetic data by lowering the row threshold."""

from __future__ import annotations

import pytest

from fraudsieve import ForestSettings, FraudModel
from fraudsieve.catalog import jobs
from fraudsieve.model import forest, preprocessing
from fraudsieve.plans.history import History

SMALL_FOREST = ForestSettings(trees=6, max_depth=2)
JOBS = jobs()


@pytest.fixture(scope="module")
def history(spark, awkward_dir):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(preprocessing, "LARGE_TRAINING_ROWS", 0)
        patch.setattr(
            forest,
            "grow_groves",
            lambda *_: pytest.fail("A long history was handed to Spark ML"),
        )
        yield History(spark, awkward_dir)


@pytest.fixture(scope="module")
def model_dir(spark, history, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("model"))
    FraudModel.fit(history.train, SMALL_FOREST).save(spark, path)
    return path


def test_challenger_is_trained_on_full_training_set(
    spark, history, model_dir, tmp_path
):
    rows = JOBS["retrain_and_promote"](
        spark, history.data_dir, str(tmp_path), model_dir
    ).collect()
    assert [row.train_rows for row in rows] == [history.train.count()] * 2
    assert sorted(row.in_service for row in rows) == [0, 1]


def test_importances_sum_to_one_and_are_zero_for_constant_feature(
    spark, history, model_dir
):
    importance_df = JOBS["feature_importance"](spark, history.data_dir, model_dir)
    importances = dict(importance_df.select("feature", "importance").collect())
    assert len(importances) == 66 and sum(importances.values()) == pytest.approx(1)
    assert importances["v28"] == min(importances.values()) == 0


def collect_scores(scored_df) -> dict[int, float]:
    return dict(scored_df.select("txn_id", "fraud_probability").collect())


def test_streaming_scores_match_saved_model(spark, history, model_dir, tmp_path):
    streamed_df = JOBS["stream_model_scoring"](
        spark, history.data_dir, str(tmp_path), model_dir
    )
    assert collect_scores(streamed_df) == collect_scores(
        FraudModel.load(spark, model_dir).score(history.live_payments)
    )


def test_every_labelled_payment_gets_a_probability(spark, history, model_dir):
    scores = collect_scores(
        JOBS["score_transactions"](spark, history.data_dir, model_dir)
    )
    assert len(scores) == history.payments.count()
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and len(set(scores.values())) > 1
    )


def test_extra_feature_is_binned_and_used_in_training(spark, history):
    df = spark.range(400).selectExpr(
        "id AS txn_id", "5D AS amount", "id % 8 AS age", "int(age > 5) AS class_label"
    )
    model = FraudModel.fit(df, ForestSettings(trees=20, max_depth=1), ["age"])
    assert model.importances["age"] == 1


def test_live_payment_scores_match_saved_model(spark, history, model_dir, tmp_path):
    scored_df = JOBS["score_live_transactions"](
        spark, history.data_dir, str(tmp_path), model_dir
    )
    assert collect_scores(scored_df) == collect_scores(
        FraudModel.load(spark, model_dir).score(history.live_payments)
    )


def test_training_is_deterministic(spark, history, model_dir, tmp_path):
    report = JOBS["train_forest"](
        spark, history.data_dir, str(tmp_path), SMALL_FOREST
    ).collect()
    assert {(row.trees, row.inputs, row.deepest_tree) for row in report} == {(6, 66, 2)}
    assert (
        FraudModel.load(spark, str(tmp_path)).importances
        == FraudModel.load(spark, model_dir).importances
    )


def test_every_alert_is_explained(spark, history, model_dir):
    alerts = collect_scores(
        FraudModel.load(spark, model_dir)
        .score(history.payments)
        .filter("fraud_probability >= 0.5")
    )
    assert (
        alerts
        and collect_scores(
            JOBS["alert_score_explanations"](spark, history.data_dir, model_dir)
        )
        == alerts
    )


def test_monitoring_run_scores_match_saved_model(spark, history, model_dir, tmp_path):
    result_df = JOBS["monitoring_run"](
        spark, history.data_dir, str(tmp_path), SMALL_FOREST
    )
    assert collect_scores(result_df) == collect_scores(
        FraudModel.load(spark, model_dir).score(history.rows_in("test"))
    )


def test_out_of_time_evaluation_scores_all_payments_from_cutoff(spark, history):
    (cutoff,) = history.payments.approxQuantile("time_sec", [0.8], 0)
    scores = collect_scores(
        JOBS["out_of_time_evaluation"](spark, history.data_dir, cutoff, SMALL_FOREST)
    )
    assert set(scores) == {
        row.txn_id for row in history.payments.filter(f"time_sec >= {cutoff}").collect()
    }
    assert all(0 <= score <= 1 for score in scores.values())


def test_outlier_flags_are_pruned_from_alert_scoring_step(
    spark, history, model_dir, capsys
):
    JOBS["alert_score_explanations"](spark, history.data_dir, model_dir).explain(
        "formatted"
    )
    (scoring_node,) = (
        node for node in capsys.readouterr().out.split("\n\n") if "sift_rows" in node
    )
    assert "_extreme" not in scoring_node
