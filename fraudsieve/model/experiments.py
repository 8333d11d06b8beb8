"""Experiments that validate the forest's design: grid search, feature ablation and point-in-time backtesting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudsieve.functions.clock import seconds_since_origin
from fraudsieve.functions.triage import flag
from fraudsieve.model.forest import DEFAULT_FOREST_SETTINGS, ForestSettings, FraudModel
from fraudsieve.model.preprocessing import INPUTS, TrainingSet
from fraudsieve.operators.latest import with_current_label, with_verdict_labels
from fraudsieve.operators.ranking import compute_ranking_metrics
from fraudsieve.schema import AMOUNT_FLAGS, MODEL_INPUTS, RAW_INPUTS
from fraudsieve.session import run_concurrently
from fraudsieve.sources.scratch import checkpoint
from fraudsieve.sources.tables import repartition_small_scan

DEPTHS = (6, 10, 14)
LEAF_SIZES = (2, 20)
INPUT_SETS = {
    "all": MODEL_INPUTS,
    "raw": RAW_INPUTS,
    "amount_time": (
        "time_sec",
        "amount",
        "log_amount",
        *AMOUNT_FLAGS,
        "hour_proxy",
        "is_night_proxy",
    ),
}


class _TrialData:
    """Training and validation data, prepared once and reused across trials."""

    def __init__(self, train: DataFrame, validation: DataFrame, base: ForestSettings):
        self._training = TrainingSet.prepare(
            train, base.max_training_rows, base.seed, bins=base.bins
        )
        prepared = self._training.preprocessing.apply(
            repartition_small_scan(validation)
        )
        self._validation = checkpoint(
            prepared.selectExpr("class_label AS actual_fraud", INPUTS)
        )

    def measure(
        self, settings: ForestSettings, inputs: Sequence[str] | None, tags: Mapping
    ) -> DataFrame:
        """Train one forest and return a row with the trial's ``tags`` and validation metrics."""
        return self._quality(FraudModel.grow(self._training, settings, inputs), tags)

    def _quality(self, model: FraudModel, tags: Mapping) -> DataFrame:
        return compute_ranking_metrics(model.score_prepared(self._validation)).select(
            *(F.lit(value).alias(name) for name, value in tags.items()),
            F.col("transactions").alias("validation_rows"),
            "roc_auc",
            "average_precision",
        )

    def measure_all(self, trials: Sequence[tuple]) -> DataFrame:
        """Return one row of metrics per trial. On small datasets, one forest is evaluated while the next trains."""
        parallelism = 1 if self._training.is_large else 2
        rows = run_concurrently(
            self._validation.sparkSession,
            lambda trial: self.measure(*trial),
            trials,
            parallelism,
        )
        return reduce(DataFrame.union, rows)

    def measure_grid(
        self, base: ForestSettings, depths: Sequence[int], leaf_sizes: Sequence[int]
    ) -> DataFrame:
        """Evaluate every depth and leaf size. On large datasets the forests train together, sharing common nodes."""
        param_grid = [
            {"max_depth": depth, "min_leaf_rows": leaf_size}
            for depth in depths
            for leaf_size in leaf_sizes
        ]
        if not self._training.binned:
            return self.measure_all(
                [(replace(base, **params), None, params) for params in param_grid]
            )
        models = FraudModel.grow_family(self._training, base, depths, leaf_sizes)
        return reduce(DataFrame.union, map(self._quality, models, param_grid))


def compare_settings(
    train: DataFrame,
    validation: DataFrame,
    base: ForestSettings = DEFAULT_FOREST_SETTINGS,
    depths: Sequence[int] = DEPTHS,
    leaf_sizes: Sequence[int] = LEAF_SIZES,
) -> DataFrame:
    """Return validation metrics per depth and leaf size. The best is ``selected``; ties go to the simpler forest."""
    results = _TrialData(train, validation, base).measure_grid(base, depths, leaf_sizes)
    rank_window = Window.orderBy(
        F.desc_nulls_last("average_precision"), "max_depth", F.desc("min_leaf_rows")
    )
    return results.withColumn("selected", flag(F.row_number().over(rank_window) == 1))


def compare_input_sets(
    train: DataFrame,
    validation: DataFrame,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    input_sets: Mapping[str, Sequence[str]] = INPUT_SETS,
) -> DataFrame:
    """Return validation metrics for a forest trained on each named set of inputs, with the same settings."""
    trials = [
        (settings, inputs, {"input_set": name, "inputs": len(inputs)})
        for name, inputs in input_sets.items()
    ]
    return _TrialData(train, validation, settings).measure_all(trials)


def get_payments_as_of(
    payments: DataFrame, label_updates: DataFrame, cutoff_sec: float
) -> DataFrame:
    """Return the payments made and received before the cutoff, with their labels as of that time."""
    known = payments.filter(
        (F.col("time_sec") < cutoff_sec)
        & (seconds_since_origin("received_at") < cutoff_sec)
    )
    return with_verdict_labels(
        known, label_updates.filter(seconds_since_origin("reported_at") < cutoff_sec)
    )


def score_after_cutoff(
    payments: DataFrame,
    label_updates: DataFrame,
    cutoff_sec: float,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Train on the data known at the cutoff, and return scores and final labels for payments from the cutoff on."""
    model = FraudModel.fit(
        get_payments_as_of(payments, label_updates, cutoff_sec), settings
    )
    scored = model.score(
        repartition_small_scan(payments.filter(F.col("time_sec") >= cutoff_sec))
    )
    labelled = with_current_label(
        scored.select("txn_id", "class_label", "fraud_probability"), label_updates
    )
    return labelled.selectExpr(
        "txn_id", "current_label AS actual_fraud", "fraud_probability"
    )
