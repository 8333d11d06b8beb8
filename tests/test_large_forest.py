"""Tests for the large-dataset forest trainer, run on small synthetic data by lowering the row threshold."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from fraudsieve import ForestSettings, FraudModel
from fraudsieve.model import binning, experiments, forest, levels, preprocessing
from fraudsieve.model.preprocessing import INPUTS, TrainingSet

SMALL_FOREST = ForestSettings(trees=12, max_depth=3)


@pytest.fixture(scope="module", autouse=True)
def every_history_is_long():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(preprocessing, "LARGE_TRAINING_ROWS", 0)
        patch.setattr(binning, "MOST_SLAB_ROWS", 4000)
        patch.setattr(
            forest,
            "grow_groves",
            lambda *_: pytest.fail("A long history was handed to Spark ML"),
        )
        yield


@pytest.fixture(scope="module")
def payments(spark):
    """Return payments with three low-cardinality signals that predict a noisy fraud label."""
    signals = (f"double(pmod(hash(id, {i}), {5 * i + 6})) AS v{i}" for i in (1, 2, 3))
    df = spark.range(12_000).selectExpr("id AS txn_id", *signals, "5D AS amount")
    return df.withColumn(
        "class_label", F.expr("int(v1 * v2 + 2 * v3 + pmod(hash(txn_id), 90) > 170)")
    )


@pytest.fixture(scope="module")
def prepared(payments, every_history_is_long) -> TrainingSet:
    return TrainingSet.prepare(payments, bins=SMALL_FOREST.bins)


def collect_scores(model: FraudModel, prepared: TrainingSet) -> dict:
    scored_df = model.score_prepared(prepared.rows).select(
        model.preprocessing.pick(model.inputs), "fraud_probability"
    )
    return {tuple(features): score for features, score in scored_df.collect()}


def test_tree_matches_spark_ml_without_random_sampling(prepared, monkeypatch):
    monkeypatch.setattr(
        levels,
        "_bootstrap_draw",
        lambda _: lambda tree, block_id, num_rows: np.ones(num_rows, np.uint8),
    )
    monkeypatch.setattr(
        levels,
        "_candidate_draw",
        lambda *_: lambda tree, paths: np.tile([0, 1, 2], (len(paths), 1)),
    )
    features = ["v1", "v2", "v3"]
    model = FraudModel.grow(
        prepared, ForestSettings(trees=1, max_depth=7, min_leaf_rows=30), features
    )
    classifier = RandomForestClassifier(
        numTrees=1, maxDepth=7, minInstancesPerNode=30, bootstrap=False
    )
    spark_model = classifier.setWeightCol("weight").fit(prepared.examples(features))
    expected = {
        tuple(row.features): row.probability[1]
        for row in spark_model.transform(prepared.examples(features)).collect()
    }
    assert collect_scores(model, prepared) == pytest.approx(expected, abs=1e-9)
    assert list(model.importances.values()) == pytest.approx(
        spark_model.featureImportances.toArray()
    )


def test_all_rows_are_binned_into_bounded_blocks(prepared):
    assert ForestSettings().max_training_rows is None
    binned = prepared.binned
    num_features = len(prepared.preprocessing.inputs)
    blocks = binned.blocks.withColumn("task", F.spark_partition_id()).collect()
    assert [(block.slab, block.task) for block in blocks] == [(i, i) for i in range(4)]
    assert max(len(block.codes) for block in blocks) <= 4000 * num_features
    codes = np.hstack(
        [
            np.frombuffer(block.codes, np.uint8).reshape(num_features, -1)
            for block in blocks
        ]
    )
    expected = (
        [
            2 * (edges < value).sum() + row.class_label
            for value, edges in zip(row[INPUTS], binned.edges)
        ]
        for row in prepared.rows.collect()
    )
    assert sorted(codes.T.tolist()) == sorted(expected)


def test_bin_edges_balance_weights_and_isolate_rare_values():
    values = np.arange(1000.0)
    assert binning.compute_bin_edges(
        values, np.where(values < 900, 1, 9), 4
    ).tolist() == [449.5, 899.5, 949.5]
    assert binning.compute_bin_edges(values // 999, np.ones(1000), 4).tolist() == [0.5]
    assert binning.compute_bin_edges(values * 0, np.ones(1000), 4).tolist() == []


def test_bootstrap_weights_are_poisson_and_independent():
    draw_weights = levels._bootstrap_draw(42)
    weights = np.array(
        [
            draw_weights(tree, block_id, 100_001)
            for tree in (0, 1)
            for block_id in (0, 1)
        ]
    )
    assert weights.mean(axis=1) == pytest.approx(1, abs=0.02)
    assert np.cov(weights) == pytest.approx(np.eye(4), abs=0.03)


def test_forest_is_independent_of_partitioning(spark, payments, prepared, tmp_path):
    model = FraudModel.grow(prepared, SMALL_FOREST)
    FraudModel.fit(payments.repartition(3), SMALL_FOREST).save(spark, str(tmp_path))
    reloaded = FraudModel.load(spark, str(tmp_path))
    assert (reloaded.trees.count, reloaded.trees.depth, reloaded.importances) == (
        12,
        3,
        model.importances,
    )
    assert collect_scores(reloaded, prepared) == collect_scores(model, prepared)


def test_feature_sets_are_compared_on_shared_binned_data(payments):
    train_df = payments.filter("txn_id % 4 > 0")
    validation_df = payments.filter("txn_id % 4 = 0")
    feature_sets = {"signals": ["v3", "v1", "v2"], "constant": ["amount"]}
    results_df = experiments.compare_input_sets(
        train_df, validation_df, replace(SMALL_FOREST, max_depth=4), feature_sets
    )
    auc_by_set = dict(results_df.select("input_set", "roc_auc").collect())
    assert auc_by_set["signals"] > 0.9 and auc_by_set["constant"] == 0.5


def test_joint_training_matches_individual_training(prepared):
    models = list(FraudModel.grow_family(prepared, SMALL_FOREST, (2, 4), (2, 900)))
    scores = [collect_scores(model, prepared) for model in models]
    assert scores[1] != scores[3] != scores[2]
    for model, joint_scores in list(zip(models, scores))[1:]:
        standalone = FraudModel.grow(prepared, model.settings)
        assert (
            standalone.importances == model.importances
            and collect_scores(standalone, prepared) == joint_scores
        )


def test_tuning_scans_once_per_level_of_deepest_forest(payments, monkeypatch):
    scans, original_counter = [], levels._counter
    monkeypatch.setattr(
        levels, "_counter", lambda *args: scans.append(1) or original_counter(*args)
    )
    train_df = payments.filter("txn_id % 4 > 0")
    validation_df = payments.filter("txn_id % 4 = 0")
    results = {
        row[:2]: row
        for row in experiments.compare_settings(
            train_df, validation_df, SMALL_FOREST, (1, 3), (2, 9000)
        ).collect()
    }
    assert len(scans) == 3 and [
        key for key, row in results.items() if row.selected
    ] == [(3, 2)]
    assert (
        results[3, 2].roc_auc
        > results[1, 2].roc_auc
        > results[1, 9000].roc_auc
        == results[3, 9000].roc_auc
        == 0.5
    )
