"""Test the random forest: held-out metrics, persistence, data leakage and explainability.

Most tests share one forest trained with the default settings. The rest use fewer trees for speed.
"""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from fraudsieve import ForestSettings, FraudModel
from fraudsieve.functions.clock import WEEK
from fraudsieve.model import experiments, forest, inspection, preprocessing
from fraudsieve.model.forest import grow_groves
from fraudsieve.model.preprocessing import TrainingSet
from fraudsieve.model.trees import TreeEnsemble
from fraudsieve.plans import training
from fraudsieve.plans.history import History
from fraudsieve.schema import MODEL_INPUTS, RAW_INPUTS
from fraudsieve.session import create_small_df
from fraudsieve.sources.commits import VersionedOutput
from fraudsieve.sources.tables import read_table_stream
from fraudsieve.streaming.payments import stream_model_scoring
from tests import made_up
from tests.brute_force import average_precision, roc_auc
from tests.comparison import assert_tables_equal, expected_result

SMALL_FOREST = ForestSettings(trees=20)


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("model"))


@pytest.fixture(scope="module")
def report(spark, sample_dir, model_dir) -> dict:
    return {
        row.split: row
        for row in training.train_forest(spark, sample_dir, model_dir).collect()
    }


@pytest.fixture(scope="module")
def scores(spark, sample_dir, model_dir, report):
    return (
        training.score_transactions(spark, sample_dir, model_dir).toArrow().to_pandas()
    )


@pytest.fixture(scope="module")
def one_telling_signal(spark):
    """Return a fitted model and held-out payments in which only ``v1`` is predictive of fraud."""
    payments_df = spark.range(1200).selectExpr(
        "id AS txn_id",
        "sin(id) AS v1",
        "cos(7 * id) AS v2",
        "5D AS amount",
        "int(sin(id) > 0.8) AS class_label",
    )
    return FraudModel.fit(
        payments_df.where("txn_id < 800"), SMALL_FOREST
    ), payments_df.where("txn_id >= 800")


def test_tree_ensemble_scores_match_spark_ml(spark, awkward_dir):
    train_df = TrainingSet.prepare(History(spark, awkward_dir).payments).examples(
        MODEL_INPUTS
    )
    subforests = grow_groves(train_df, ForestSettings(trees=121, max_depth=7))
    ensemble = TreeEnsemble.from_groves(spark, subforests)
    assert [subforest.getNumTrees for subforest in subforests] == [60, 61]
    assert (ensemble.count, ensemble.depth) == (121, 7)

    first_probs, second_probs = (
        [row.probability[1] for row in subforest.transform(train_df).collect()]
        for subforest in subforests
    )
    actual = [
        row[0]
        for row in train_df.select(
            ensemble.probability(vector_to_array("features"))
        ).collect()
    ]
    assert actual == pytest.approx(
        [(60 * p1 + 61 * p2) / 121 for p1, p2 in zip(first_probs, second_probs)],
        abs=1e-12,
    )


def test_report_matches_reference_and_held_out_metrics_meet_minimums(report, scores):
    assert len(scores) == 7000 and scores.fraud_probability.between(0, 1).all()
    for split, split_pdf in scores.groupby("split"):
        metrics = report[split]
        assert (metrics.transactions, metrics.frauds) == (
            len(split_pdf),
            split_pdf.actual_fraud.sum(),
        )
        assert (metrics.trees, metrics.inputs, metrics.deepest_tree) == (400, 66, 10)
        assert metrics.roc_auc == pytest.approx(
            roc_auc(split_pdf.actual_fraud, split_pdf.fraud_probability)
        )
        assert metrics.average_precision == pytest.approx(
            average_precision(split_pdf.actual_fraud, split_pdf.fraud_probability)
        )
        assert metrics.roc_auc >= 0.85 and metrics.average_precision >= 0.65


def test_importances_are_ranked_normalized_and_dominated_by_signals(
    spark, sample_dir, model_dir, report
):
    rows = training.feature_importance(spark, sample_dir, model_dir).collect()
    assert sorted(row.feature for row in rows) == sorted(MODEL_INPUTS)
    assert [
        row.importance_rank
        for row in sorted(rows, key=lambda r: (-r.importance, r.feature))
    ] == list(range(1, 67))
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert (
        sum(
            row.importance
            for row in rows
            if row.feature not in experiments.INPUT_SETS["amount_time"]
        )
        > 0.5
    )


def test_feature_contributions_sum_to_score(spark, sample_dir, model_dir, scores):
    model = FraudModel.load(spark, model_dir)
    contributions_df = inspection.explain_alerts(
        model, History(spark, sample_dir).payments, strongest=66
    )
    by_alert = contributions_df.toArrow().to_pandas().groupby("txn_id")
    reconstructed = by_alert.contribution.sum() + by_alert.base_probability.first()
    expected = (
        scores.query("fraud_probability >= 0.5").set_index("txn_id").fraud_probability
    )
    assert reconstructed.to_dict() == pytest.approx(expected.to_dict(), abs=1e-9)
    top_contributions_df = training.alert_score_explanations(
        spark, sample_dir, model_dir
    )
    assert_tables_equal(
        top_contributions_df,
        contributions_df.where("input_rank <= 5 AND contribution > 0"),
    )


def test_permutation_importance_identifies_predictive_feature(one_telling_signal):
    model, held_out_df = one_telling_signal
    by_feature = {
        row.feature: row
        for row in inspection.compute_permutation_importance(
            model, held_out_df, repeats=2
        ).collect()
    }
    assert sorted(by_feature) == sorted(model.inputs)
    assert by_feature["v1"].importance_rank == by_feature["v1"].impurity_rank == 1
    assert by_feature["v1"].importance > 0.4 and abs(by_feature["v2"].importance) < 0.05
    assert (
        by_feature["amount"].importance == pytest.approx(0)
        and by_feature["amount"].impurity_importance == 0
    )
    labels, probabilities = zip(
        *model.score(held_out_df).select("class_label", "fraud_probability").collect()
    )
    assert by_feature["v1"].baseline_average_precision == pytest.approx(
        average_precision(labels, probabilities)
    )


def test_incremental_permutation_scoring_matches_full_rescoring(
    one_telling_signal, monkeypatch
):
    monkeypatch.setattr(inspection, "SCORES_PER_SLICE", 100)
    noisy_df = one_telling_signal[1].withColumn(
        "class_label", F.expr("int(v1 + v2 + sin(3 * txn_id) > 1)")
    )
    model = FraudModel.grow(
        TrainingSet.prepare(noisy_df.where("txn_id < 1000")),
        SMALL_FOREST,
        ["v2", "amount", "v1"],
    )
    feature_names = model.preprocessing.inputs
    paired_df = inspection.pair_with_donors(
        model.preprocessing.apply(noisy_df), 400, repeats=2, seed=1
    )
    permuted_probs = model.trees.swapped_probabilities(
        F.col("inputs"), F.col("donor"), list(map(feature_names.index, model.inputs))
    )
    permuted_df = paired_df.select(
        "*", F.posexplode(permuted_probs).alias("score_no", "by_detours")
    ).withColumn(
        "inputs",
        F.expr("transform(inputs, (own, at) -> if(at + 1 = score_no, donor[at], own))"),
    )
    scored_pdf = (
        model.score_prepared(permuted_df).drop("inputs", "donor").toArrow().to_pandas()
    )
    assert list(scored_pdf.by_detours) == list(scored_pdf.fraud_probability)

    expected = Counter()
    for (score_no, _), group_pdf in scored_pdf.query("score_no > 0").groupby(
        ["score_no", "repeat"]
    ):
        expected[feature_names[score_no - 1]] += (
            average_precision(group_pdf.class_label, group_pdf.fraud_probability) / 2
        )
    importance_df = inspection.compute_permutation_importance(
        model, noisy_df, repeats=2, seed=1
    )
    assert dict(
        importance_df.select("feature", "shuffled_average_precision").collect()
    ) == pytest.approx(dict(expected))


def test_permutation_importance_job_covers_all_features(spark, sample_dir, tmp_path):
    training.load_or_train(spark, sample_dir, str(tmp_path), SMALL_FOREST)
    rows = (
        training.permutation_importance(spark, sample_dir, str(tmp_path))
        .orderBy("importance_rank")
        .collect()
    )
    assert sorted(row.feature for row in rows) == sorted(MODEL_INPUTS)
    assert (
        rows[0].importance > 0
        and rows[0].feature not in experiments.INPUT_SETS["amount_time"]
    )


def test_downsampling_keeps_all_frauds_and_fits_preprocessing_on_all_rows(
    spark, awkward_dir
):
    train_df = History(spark, awkward_dir).train
    full_set = TrainingSet.prepare(train_df)
    sampled_set = TrainingSet.prepare(train_df, max_rows=200)
    fraud_count = full_set.class_sizes[1]
    assert sampled_set.preprocessing == full_set.preprocessing
    class_totals_df = (
        sampled_set.examples(MODEL_INPUTS)
        .groupBy("label")
        .agg(F.count("*"), F.sum("weight"))
    )
    assert sorted(class_totals_df.collect()) == [
        (0, 200 - fraud_count, pytest.approx(100)),
        (1, fraud_count, pytest.approx(100)),
    ]
    assert (
        TrainingSet.prepare(train_df.repartition(3), max_rows=200).rows.collect()
        == sampled_set.rows.collect()
    )


def test_downsampling_to_ten_percent_preserves_quality_on_larger_dataset(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(preprocessing, "LARGE_TRAINING_ROWS", 0)
    larger_sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    rows = training.train_forest(
        spark, larger_sample_dir, str(tmp_path), ForestSettings(max_training_rows=4200)
    ).collect()
    assert sum(row.transactions for row in rows) == 70_000
    for row in rows:
        assert (
            row.trees == 400
            and row.frauds >= 200
            and row.roc_auc >= 0.95
            and row.average_precision >= 0.75
        )


def test_forest_with_custom_settings_is_not_saved_as_default_model(spark, awkward_dir):
    training.train_forest(spark, awkward_dir, settings=ForestSettings(trees=2))
    assert not VersionedOutput(
        spark, training.default_model_dir(spark, awkward_dir)
    ).exists()


def test_donors_are_a_permutation_without_fixed_points(spark):
    df = spark.range(5000).selectExpr("id AS txn_id", "array(id) AS inputs")
    pairs = dict(
        inspection.pair_with_donors(df, 5000, repeats=1, seed=1)
        .selectExpr("txn_id", "donor[0]")
        .collect()
    )
    assert sorted(pairs.values()) == list(range(5000))
    assert all(txn_id != donor_id for txn_id, donor_id in pairs.items())


def test_save_overwrites_previous_model_and_preserves_scores(
    spark, one_telling_signal, tmp_path
):
    model, held_out_df = one_telling_signal
    single_class_model = FraudModel.fit(
        held_out_df.where("class_label = 0"), ForestSettings(trees=2)
    )
    assert single_class_model.score(held_out_df).select(
        "fraud_probability"
    ).distinct().collect() == [(0.0,)]
    assert set(single_class_model.importances.values()) == {0.0}
    single_class_model.save(spark, str(tmp_path))
    model.save(spark, str(tmp_path))
    assert (
        FraudModel.load(spark, str(tmp_path)).score(held_out_df).collect()
        == model.score(held_out_df).collect()
    )


def test_model_is_invariant_to_held_out_values_and_row_order(
    spark, awkward_dir, tmp_path
):
    splits = {
        row["txn_id"]: row["split"]
        for row in expected_result("stratified_split", awkward_dir).to_pylist()
    }
    modified_rows = [
        (
            row
            if splits[row["txn_id"]] == "train"
            else row | dict.fromkeys(RAW_INPUTS, 1e6)
        )
        for row in reversed(made_up.generate_edge_case_tables()["transactions"])
    ]
    data_dirs = awkward_dir, made_up.create_data_dir(
        tmp_path, transactions=modified_rows
    )
    original_model, refit_model = (
        FraudModel.fit(History(spark, path).train, SMALL_FOREST) for path in data_dirs
    )
    assert original_model.preprocessing == refit_model.preprocessing
    assert original_model.importances == refit_model.importances
    assert original_model.importances["v28"] == 0


def test_streaming_matches_batch_and_reuses_model_on_restart(
    spark, sample_dir, model_dir, report, tmp_path
):
    batch_df = training.score_live_transactions(
        spark, sample_dir, str(tmp_path / "batch"), model_dir
    )
    batch_pdf = batch_df.toArrow().to_pandas()
    live_rows = pq.read_table(f"{sample_dir}/live_transactions.parquet").to_pylist()
    assert sorted(batch_pdf.txn_id) == sorted({row["txn_id"] for row in live_rows})
    is_outlier = batch_pdf.extreme_v_count >= 3
    assert (
        batch_pdf.fraud_probability[is_outlier].mean()
        > 5 * batch_pdf.fraud_probability[~is_outlier].mean()
    )
    queue_pdf = batch_pdf.dropna(subset="queue_rank").sort_values("queue_rank")
    assert list(queue_pdf.queue_rank) == list(range(1, batch_pdf.alert_flag.sum() + 1))
    assert queue_pdf.fraud_probability.is_monotonic_decreasing

    source_dir = str(tmp_path / "feed")
    output_dir = str(tmp_path / "stream")
    made_up.append_table_file(source_dir, "live_transactions", live_rows[:700])
    stream_model_scoring(spark, source_dir, output_dir, model_dir)
    made_up.append_table_file(source_dir, "live_transactions", live_rows[500:])
    streamed_df = stream_model_scoring(
        spark, source_dir, output_dir, str(tmp_path / "no model here")
    )
    assert_tables_equal(streamed_df, batch_df.drop("amount", "queue_rank"))


def test_model_scores_streaming_dataframe(spark, sample_dir, model_dir, report):
    model = FraudModel.load(spark, model_dir)
    history = History(spark, sample_dir)
    stream_df, batch_df = (
        model.score(df)
        .where("fraud_probability >= 0.5")
        .select("txn_id", "fraud_probability")
        for df in (
            read_table_stream(spark, sample_dir, "live_transactions"),
            history.table("live_transactions"),
        )
    )
    stream_df.writeStream.format("memory").queryName("alerts").trigger(
        availableNow=True
    ).start().awaitTermination()
    assert_tables_equal(spark.table("alerts"), batch_df)


def test_grid_search_fits_all_candidates_and_selects_best_average_precision(
    spark, sample_dir, monkeypatch
):
    fitted_params = []

    def fit_and_record_params(*args) -> list:
        subforests = grow_groves(*args)
        fitted_params.extend(
            (subforest.getMaxDepth(), subforest.getMinInstancesPerNode())
            for subforest in subforests
        )
        return subforests

    monkeypatch.setattr(forest, "grow_groves", fit_and_record_params)
    rows = training.tune_forest(spark, sample_dir, SMALL_FOREST).collect()
    assert sorted(row[:3] for row in rows) == [
        (depth, min_leaf, 1400) for depth in (6, 10, 14) for min_leaf in (2, 20)
    ]
    assert sorted(fitted_params) == sorted(row[:2] for row in rows)
    (selected,) = (row for row in rows if row.selected)
    assert (
        selected.average_precision == max(row.average_precision for row in rows) >= 0.65
    )


def test_ablation_shows_signal_features_improve_average_precision(spark, sample_dir):
    metrics = {
        row.input_set: row
        for row in training.feature_ablation(spark, sample_dir, SMALL_FOREST).collect()
    }
    assert {name: row.inputs for name, row in metrics.items()} == {
        "all": 66,
        "raw": 30,
        "amount_time": 8,
    }
    for name in ("all", "raw"):
        assert (
            metrics[name].roc_auc >= 0.8
            and metrics[name].average_precision
            > metrics["amount_time"].average_precision
        )


def test_training_data_is_point_in_time_correct(spark):
    cutoff, to_timestamp = 3 * WEEK, made_up.moment
    txn_times = {
        1: (5, 9),
        2: (5, cutoff - 0.000001),
        3: (5, cutoff),
        4: (cutoff, 9),
        5: (None, 9),
    }
    payments_df = create_small_df(
        spark,
        [
            (txn_id, event_sec, to_timestamp(received_sec), 0)
            for txn_id, (event_sec, received_sec) in txn_times.items()
        ],
        "txn_id bigint, time_sec double, received_at timestamp_ntz, class_label int",
    )
    updates_df = create_small_df(
        spark,
        [
            (1, 1, to_timestamp(cutoff - 1), 1),
            (2, 1, to_timestamp(cutoff + 1), 0),
            (3, 2, to_timestamp(cutoff), 1),
        ],
        "update_id bigint, txn_id bigint, reported_at timestamp_ntz, class_label int",
    )
    snapshot_df = experiments.get_payments_as_of(payments_df, updates_df, cutoff)
    assert dict(snapshot_df.select("txn_id", "class_label").collect()) == {1: 1, 2: 0}


def test_out_of_time_evaluation_uses_final_labels_and_meets_minimum_auc(
    spark, sample_dir
):
    scored_pdf = (
        training.out_of_time_evaluation(spark, sample_dir, settings=SMALL_FOREST)
        .toArrow()
        .to_pandas()
    )
    post_cutoff_pdf = (
        expected_result("payments", sample_dir)
        .to_pandas()
        .query(f"time_sec >= {3 * WEEK}")
    )
    labels_pdf = (
        expected_result("merge_label_updates", sample_dir)
        .to_pandas()
        .merge(post_cutoff_pdf, on="txn_id")
    )
    assert Counter(zip(scored_pdf.txn_id, scored_pdf.actual_fraud)) == Counter(
        zip(labels_pdf.txn_id, labels_pdf.current_label)
    )
    assert roc_auc(scored_pdf.actual_fraud, scored_pdf.fraud_probability) >= 0.7


def test_training_raises_on_empty_input(spark, empty_dir):
    with pytest.raises(ValueError, match="no training rows"):
        training.train_forest(spark, empty_dir)
