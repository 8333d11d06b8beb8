"""Shared inputs for most jobs: a data directory's tables and the parameters fitted on the train split."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fraudsieve.functions.rules import rule_flags
from fraudsieve.functions.triage import is_alert
from fraudsieve.operators.evaluation import (
    choose_on_validation,
    select_frozen_threshold,
    sweep_held_out,
)
from fraudsieve.operators.features import Cutoffs, add_features, nan_to_null
from fraudsieve.operators.joins import fits_broadcast
from fraudsieve.operators.latest import get_latest_scores, with_scores
from fraudsieve.operators.split import SPLIT_FILE, TEST, VALIDATION, StratifiedSplit
from fraudsieve.operators.triage import triage
from fraudsieve.schema import RAW_INPUTS
from fraudsieve.sources import storage
from fraudsieve.sources.commits import VersionedOutput
from fraudsieve.sources.scratch import checkpoint
from fraudsieve.sources.tables import read_table, deduplicate


class TriagedTest(NamedTuple):
    """The scored test split, the held-out threshold sweep, and the sweep row selected on validation."""

    scored: DataFrame
    sweep: DataFrame
    choice: Row


class History:
    """Labelled payments and their logged scores. The split and the cutoffs are fitted on first use.

    A payment is *scored* if the score log has a valid entry for it; its ``fraud_probability`` is
    the latest valid score. ``cutoffs_dir`` points to a saved model or feature table whose cutoffs
    and split (if present) are loaded instead of being refitted.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, cutoffs_dir: str | None = None
    ):
        self._spark = spark
        self.data_dir = data_dir
        self._saved = cutoffs_dir and VersionedOutput(spark, cutoffs_dir).current()

    def table(self, name: str) -> DataFrame:
        """Read a raw table from the data directory."""
        return read_table(self._spark, self.data_dir, name)

    @cached_property
    def payments(self) -> DataFrame:
        """The labelled payments, with NaN replaced by null."""
        return nan_to_null(self.table("transactions"))

    @cached_property
    def live_payments(self) -> DataFrame:
        """The new, unlabelled payments, deduplicated by ``txn_id`` and with NaN replaced by null."""
        return nan_to_null(deduplicate(self.table("live_transactions"), "txn_id"))

    @cached_property
    def scores(self) -> DataFrame:
        """The latest valid score for each scored payment."""
        return get_latest_scores(self.table("score_log"))

    @cached_property
    def split(self) -> StratifiedSplit:
        """The stratified split of all labelled payments, scored or not."""
        if self._saved and storage.exists(self._spark, f"{self._saved}/{SPLIT_FILE}"):
            return StratifiedSplit.read(self._spark, self._saved)
        return StratifiedSplit.fit(self.table("transactions"))

    @cached_property
    def train(self) -> DataFrame:
        """The train split."""
        return self.split.train_rows(self.payments)

    @cached_property
    def assigned(self) -> DataFrame:
        """All payments with their ``split`` column."""
        return self.split.assign(self.payments)

    def rows_in(self, *splits: str) -> DataFrame:
        """Return the payments in the given splits."""
        return self.assigned.filter(F.col("split").isin(*splits))

    @cached_property
    def cutoffs(self) -> Cutoffs:
        """The amount and tail cutoffs fitted on the train split."""
        return (
            Cutoffs.read(self._spark, self._saved)
            if self._saved
            else Cutoffs.fit(self.train)
        )

    @cached_property
    def amount_cutoffs(self) -> Cutoffs:
        """Cutoffs for jobs that only use amounts, fitted without reading the signal columns."""
        return self.cutoffs if self._saved else Cutoffs.fit(self.train.select("amount"))

    def save_fit(self, output_dir: str) -> None:
        """Save the split and the cutoffs in an output version that later jobs can load through ``cutoffs_dir``."""
        self.split.write(self._spark, output_dir)
        self.cutoffs.write(self._spark, output_dir)

    def features(self, payments_df: DataFrame) -> DataFrame:
        """Add feature columns using the cutoffs fitted on the train split."""
        return add_features(payments_df, self.cutoffs)

    def screened(self, payments_df: DataFrame) -> DataFrame:
        """Add feature columns and screening rule flags."""
        return self.features(payments_df).withColumns(rule_flags())

    def scored(self, payments_df: DataFrame | None = None) -> DataFrame:
        """Join ``payments_df`` (all payments by default) to the latest scores, dropping unscored payments.

        Jobs that need only some flags derive them before this join to avoid shuffling the signal columns.
        Jobs that keep every input derive features after it to avoid shuffling the flags.
        """
        return with_scores(
            self.payments if payments_df is None else payments_df, self.scores
        )

    def alerts(self, payments_df: DataFrame | None = None) -> DataFrame:
        """Return the scored payments that trigger an alert at the operating threshold."""
        return self.scored(payments_df).filter(is_alert())

    def alerts_with_signals(self) -> DataFrame:
        """Return :meth:`alerts` for jobs that keep every column, broadcasting small alert sets to avoid a shuffle."""
        alerts_df = checkpoint(self.scores.filter(is_alert()))
        return with_scores(
            self.payments,
            F.broadcast(alerts_df) if fits_broadcast(alerts_df) else alerts_df,
        )

    def triaged_alerts(self) -> DataFrame:
        """Return the alerts with their features, routing columns and reasons."""
        return triage(self.alerts(self.features(self.payments)))

    def held_out_scores(self) -> DataFrame:
        """Return the split, label and score of each scored validation and test payment."""
        return self.scored(self.rows_in(VALIDATION, TEST)).select(
            "split", "actual_fraud", "fraud_probability"
        )

    def threshold_choice(self) -> DataFrame:
        """Return the threshold sweep row selected using the logged validation scores."""
        return choose_on_validation(
            sweep_held_out(self.scored(self.rows_in(VALIDATION)))
        )

    def triaged_test(self) -> TriagedTest:
        """Triage the test split at the threshold selected on validation, in one pass over payments and scores."""
        # Carry the input columns through the join for test rows only.
        test_inputs = F.when(F.col("split") == TEST, F.struct(*RAW_INPUTS)).alias(
            "inputs"
        )
        payments_df = self.rows_in(VALIDATION, TEST).select(
            "txn_id", "split", "class_label", test_inputs
        )
        held_out_df = checkpoint(self.scored(payments_df))
        sweep_df = checkpoint(sweep_held_out(held_out_df))
        best_row = choose_on_validation(sweep_df).first()
        test_df = held_out_df.filter(F.col("split") == TEST).select(
            "txn_id", "inputs.*", "actual_fraud", "fraud_probability"
        )
        return TriagedTest(
            triage(self.features(test_df), best_row.threshold), sweep_df, best_row
        )

    def locked_test(self, with_rules: bool = False) -> tuple[DataFrame, float]:
        """Return the test split's labels and scores and the threshold selected on validation, using a single join."""
        df = self.rows_in(VALIDATION, TEST)
        df, extra_cols = (
            (self.screened(df), ["rules_alert"]) if with_rules else (df, [])
        )
        held_out_df = checkpoint(
            self.scored(df).select(
                "split", "actual_fraud", "fraud_probability", *extra_cols
            )
        )
        return held_out_df.filter(F.col("split") == TEST), select_frozen_threshold(
            held_out_df
        )
