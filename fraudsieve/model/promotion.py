"""Model promotion: evaluate a retrained forest against the current one and record which is in service."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudsieve.model.forest import FraudModel
from fraudsieve.operators.evaluation import choose_on_validation, sweep_held_out
from fraudsieve.operators.ranking import compute_ranking_metrics
from fraudsieve.operators.split import TEST, VALIDATION
from fraudsieve.session import create_small_df
from fraudsieve.sources import storage
from fraudsieve.sources.commits import Commit, CommitLog
from fraudsieve.sources.scratch import checkpoint
from fraudsieve.sources.tables import repartition_small_scan

INCUMBENT, CHALLENGER = "incumbent", "challenger"

_METRIC_COLUMN_TYPES = {
    "model_role": "string",
    "train_rows": "bigint",
    "train_frauds": "bigint",
    "validation_frauds": "bigint",
    "test_frauds": "bigint",
    "threshold": "double",
    "floor_met": "int",
    "validation_precision": "double",
    "validation_average_precision": "double",
    "test_average_precision": "double",
    "in_service": "int",
}


class Candidate(NamedTuple):
    """A model and the per-class row counts of its train split."""

    model: FraudModel
    class_sizes: Mapping[int, int]


def should_promote_challenger(incumbent: Mapping, challenger: Mapping) -> bool:
    """Return whether, on validation, the challenger meets the precision floor and has strictly higher average precision."""
    incumbent_ap, challenger_ap = (
        metrics["validation_average_precision"] for metrics in (incumbent, challenger)
    )
    return (
        challenger["floor_met"] == 1
        and None not in (incumbent_ap, challenger_ap)
        and challenger_ap > incumbent_ap
    )


def _evaluate_model(model: FraudModel, held_out: DataFrame) -> dict:
    scored = model.score(repartition_small_scan(held_out)).selectExpr(
        "split", "class_label AS actual_fraud", "fraud_probability"
    )
    scored = checkpoint(scored)
    selected = choose_on_validation(sweep_held_out(scored)).first()
    ranking_metrics = {
        row.split: row for row in compute_ranking_metrics(scored, ["split"]).collect()
    }
    metrics = {
        "threshold": selected.threshold,
        "floor_met": selected.floor_met,
        "validation_precision": selected.precision,
    }
    for split in (VALIDATION, TEST):
        metrics[f"{split}_frauds"] = (
            ranking_metrics[split].frauds if split in ranking_metrics else 0
        )
        metrics[f"{split}_average_precision"] = (
            ranking_metrics[split].average_precision
            if split in ranking_metrics
            else None
        )
    return metrics


class ModelRegistry:
    """A versioned log of promotion decisions, each with both models, their thresholds and their metrics.

    A decision is committed atomically after all its files are written. Earlier decisions are retained.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._log = CommitLog(spark, folder)

    def decide(
        self, incumbent: Candidate, challenger: Candidate, held_out: DataFrame
    ) -> DataFrame:
        """Save both models, evaluate the saved copies on rows with a ``split`` column, and put the winner in service."""
        last_commit = self._log.latest()
        version = last_commit.number + 1 if last_commit else 1
        held_out = held_out.filter(F.col("split").isin(VALIDATION, TEST))
        metrics = {}
        for role, (model, class_sizes) in {
            INCUMBENT: incumbent,
            CHALLENGER: challenger,
        }.items():
            model.save(self._spark, self._path(version, role))
            train_stats = {
                "model_role": role,
                "train_rows": sum(class_sizes.values()),
                "train_frauds": class_sizes.get(1, 0),
            }
            metrics[role] = train_stats | _evaluate_model(
                FraudModel.load(self._spark, self._path(version, role)), held_out
            )
        winner = (
            CHALLENGER
            if should_promote_challenger(metrics[INCUMBENT], metrics[CHALLENGER])
            else INCUMBENT
        )
        for role, record in metrics.items():
            record["in_service"] = int(role == winner)
            storage.write_json(
                self._spark,
                self._path(version, f"{role}/threshold.json"),
                record["threshold"],
            )
        storage.write_json(
            self._spark,
            self._path(version, "decision.json"),
            {"winner": winner, "figures": metrics},
        )
        self._log.record(Commit(version, position=0))
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in _METRIC_COLUMN_TYPES.items()
        )
        return create_small_df(
            self._spark,
            (
                [record[name] for name in _METRIC_COLUMN_TYPES]
                for record in metrics.values()
            ),
            schema,
        )

    def in_service(self) -> tuple[FraudModel, float]:
        """Load the winning model and its threshold from the latest committed decision."""
        last_commit = self._log.latest()
        if last_commit is None:
            raise FileNotFoundError(f"No model is in service under {self._folder}")
        winner = storage.read_json(
            self._spark, self._path(last_commit.number, "decision.json")
        )["winner"]
        model_path = self._path(last_commit.number, winner)
        return FraudModel.load(self._spark, model_path), storage.read_json(
            self._spark, f"{model_path}/threshold.json"
        )

    def _path(self, version: int, name: str) -> str:
        return f"{self._folder}/decision-{version:08d}/{name}"
