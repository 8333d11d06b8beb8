"""Random forest training, scoring and evaluation against alternative models."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudsieve.functions.clock import WEEK
from fraudsieve.model import experiments, inspection
from fraudsieve.model.forest import DEFAULT_FOREST_SETTINGS, ForestSettings, FraudModel
from fraudsieve.model.logistic import fit_coefficients
from fraudsieve.model.preprocessing import TrainingSet
from fraudsieve.model.promotion import Candidate, ModelRegistry
from fraudsieve.model.rule_mining import select_rules
from fraudsieve.operators.latest import with_corrected_labels
from fraudsieve.operators.ranking import compute_ranking_metrics
from fraudsieve.operators.split import TRAIN, VALIDATION
from fraudsieve.operators.triage import (
    TRIAGE_COLUMNS,
    build_queue,
    triage,
    with_queue_rank,
)
from fraudsieve.plans.history import History
from fraudsieve.sources import storage
from fraudsieve.sources.commits import VersionedOutput
from fraudsieve.sources.scratch import get_application_dir, new_scratch_dir
from fraudsieve.sources.tables import repartition_small_scan, table_path, write_table


def default_model_dir(
    spark: SparkSession,
    data_dir: str,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> str:
    """Return the directory shared by jobs without a ``model_dir``, keyed by application, data version and settings."""
    cache_key = f"{storage.version_stamp(spark, table_path(spark, data_dir, 'transactions'))} {settings}"
    return f"{get_application_dir(spark)}/model-{hashlib.sha256(cache_key.encode()).hexdigest()[:16]}"


def load_or_train(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> FraudModel:
    """Load the model from ``model_dir``, first training and saving one from the history if none exists."""
    model_dir = model_dir or default_model_dir(spark, data_dir, settings)
    if not VersionedOutput(spark, model_dir).exists():
        FraudModel.fit(History(spark, data_dir).train, settings).save(spark, model_dir)
    return FraudModel.load(spark, model_dir)


def _forest_scores(history: History, model: FraudModel) -> DataFrame:
    scored = model.score(repartition_small_scan(history.assigned))
    return scored.selectExpr(
        "txn_id", "split", "class_label AS actual_fraud", "fraud_probability"
    )


def train_forest(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Fit the forest on the train split, overwrite any saved model, and evaluate the reloaded model on each split."""
    history = History(spark, data_dir)
    model_dir = model_dir or default_model_dir(spark, data_dir, settings)
    FraudModel.fit(history.train, settings).save(spark, model_dir)
    model = FraudModel.load(spark, model_dir)
    return compute_ranking_metrics(_forest_scores(history, model), ["split"]).select(
        "split",
        "transactions",
        "frauds",
        F.lit(model.trees.count).alias("trees"),
        F.lit(len(model.inputs)).alias("inputs"),
        F.lit(model.trees.depth).alias("deepest_tree"),
        "roc_auc",
        "average_precision",
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Retrain on labels corrected by later verdicts, and promote the new forest only if it is better on validation.

    The incumbent is the saved forest, which is not modified. Both models are evaluated on the corrected labels.
    """
    history = History(spark, data_dir)
    incumbent = load_or_train(spark, data_dir, model_dir, settings)
    corrected = with_corrected_labels(history.assigned, history.table("label_updates"))
    train = corrected.filter(F.col("split") == TRAIN)
    return ModelRegistry(spark, output_dir or new_scratch_dir(spark, "models")).decide(
        Candidate(incumbent, history.split.class_sizes_in(TRAIN)),
        Candidate(
            FraudModel.fit(train, incumbent.settings),
            dict(train.groupBy("class_label").count().collect()),
        ),
        corrected,
    )


def score_transactions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the saved forest's fraud probability for every labelled payment."""
    return _forest_scores(
        History(spark, data_dir), load_or_train(spark, data_dir, model_dir)
    )


def score_live_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score and triage new, unlabelled payments with the saved model, and write the results and alert queue."""
    model = load_or_train(spark, data_dir, model_dir)
    triaged = triage(model.score(History(spark, data_dir).live_payments))
    with VersionedOutput(
        spark, output_dir or new_scratch_dir(spark, "live-scores")
    ).replacing() as version_dir:
        scored = write_table(triaged, f"{version_dir}/scored")
        queue = write_table(build_queue(scored), f"{version_dir}/alert_queue")
    return with_queue_rank(scored, queue).select(
        "txn_id",
        "amount",
        "extreme_v_count",
        "fraud_probability",
        *TRIAGE_COLUMNS,
        "queue_rank",
    )


def feature_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank the saved forest's inputs by impurity-based feature importance."""
    return inspection.impurity_importance(
        spark, load_or_train(spark, data_dir, model_dir)
    )


def permutation_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the drop in validation average precision from permuting each input, and its impurity importance."""
    model = load_or_train(spark, data_dir, model_dir)
    return inspection.compute_permutation_importance(
        model, History(spark, data_dir).rows_in(VALIDATION)
    )


def alert_score_explanations(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return up to five top feature contributions to the score of each alert raised by the saved forest."""
    model = load_or_train(spark, data_dir, model_dir)
    explanations = inspection.explain_alerts(
        model, repartition_small_scan(History(spark, data_dir).payments)
    )
    return explanations.filter("contribution > 0 OR input_rank = 1")


def tune_forest(
    spark: SparkSession,
    data_dir: str,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Grid search three tree depths and two leaf sizes on the validation split. The test split is not used."""
    history = History(spark, data_dir)
    return experiments.compare_settings(
        history.train, history.rows_in(VALIDATION), settings
    )


def feature_ablation(
    spark: SparkSession,
    data_dir: str,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Evaluate the engineered features by comparing forests trained on all inputs, raw inputs and non-signal inputs."""
    history = History(spark, data_dir)
    return experiments.compare_input_sets(
        history.train, history.rows_in(VALIDATION), settings
    )


def out_of_time_evaluation(
    spark: SparkSession,
    data_dir: str,
    cut_sec: float = 3 * WEEK,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Simulate production by training only on data known as of ``cut_sec`` and scoring the later payments."""
    history = History(spark, data_dir)
    return experiments.score_after_cutoff(
        history.payments, history.table("label_updates"), cut_sec, settings
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularized logistic regression on the forest's inputs and weights, and return its coefficients."""
    return fit_coefficients(TrainingSet.prepare(History(spark, data_dir).train))


def greedy_rule_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose up to ten screening rules of one or two flags each by greedy forward selection."""
    history = History(spark, data_dir)
    return select_rules(history.features(history.assigned))
