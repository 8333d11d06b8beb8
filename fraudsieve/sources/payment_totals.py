"""Incremental payment aggregates that stay correct when payments, scores and verdicts arrive out of order."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fraudsieve.functions.clock import DAY, period_index
from fraudsieve.operators.features import nan_to_null
from fraudsieve.operators.latest import (
    SCORE_ORDER,
    VERDICT_ORDER,
    filter_decided_reports,
    filter_valid_scores,
)
from fraudsieve.session import cached
from fraudsieve.sources.keyed_table import KeyedTable

_FACTS_SCHEMA = (
    "txn_id bigint, payment struct<day_no: bigint, actual_fraud: int>, "
    "score struct<scored_at: timestamp_ntz, score_id: bigint, fraud_probability: double>, "
    "report struct<reported_at: timestamp_ntz, update_id: bigint, verdict: int>"
)


class PaymentTotals:
    """Per-payment state and the totals incrementally maintained from it.

    ``count`` maps payments to their contributions: rows matching ``schema``, whose non-``key`` columns are
    summed. It receives each known payment's ``day_no`` and ``actual_fraud``, plus its latest ``fraud_probability``
    and ``verdict``, which are null until they arrive. When any of these changes, the old contribution is
    retracted and the new one added, so updates are idempotent and their cost scales with the batch size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        count: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._schema = schema
        self._key = list(key)
        self._count = count
        self._facts = KeyedTable(spark, f"{path}/facts", _FACTS_SCHEMA, key=["txn_id"])
        self._totals = KeyedTable(spark, f"{path}/totals", schema, key)
        self._pending = f"{path}/pending"

    def add_payments(self, transactions: DataFrame) -> None:
        """Ingest labelled historical transactions."""
        payments_df = nan_to_null(
            transactions.select("txn_id", "time_sec", "class_label")
        )
        payment_struct = F.struct(
            period_index(DAY).alias("day_no"),
            F.col("class_label").alias("actual_fraud"),
        )
        self._learn("payment", payments_df.select("txn_id", payment_struct))

    def add_scores(self, score_log: DataFrame) -> None:
        """Ingest score log entries, including those for payments that have not arrived yet."""
        self._learn(
            "score",
            filter_valid_scores(score_log).select(
                "txn_id", F.struct(*SCORE_ORDER, "fraud_probability")
            ),
        )

    def add_verdicts(self, label_updates: DataFrame) -> None:
        """Ingest label updates, including those for payments that have not arrived or been scored yet."""
        self._learn(
            "report",
            filter_decided_reports(label_updates).select(
                "txn_id", F.struct(*VERDICT_ORDER, "verdict")
            ),
        )

    def read(self) -> DataFrame:
        """Read the totals. A key whose contributions have all been retracted remains, with zero totals."""
        return self._totals.read()

    def _learn(self, column: str, batch_df: DataFrame) -> None:
        self._settle()
        combine = F.coalesce if column == "payment" else F.greatest
        with cached(
            batch_df.toDF("txn_id", "given")
            .groupBy("txn_id")
            .agg(F.max("given").alias("given"))
        ) as latest_df:
            joined_df = latest_df.join(
                self._facts.read(keys=latest_df), "txn_id", "left"
            )
            diff_df = joined_df.withColumn("new", combine("given", column)).filter(
                ~F.col("new").eqNullSafe(F.col(column))
            )
            with cached(diff_df.drop("given")) as changes_df:
                if changes_df.isEmpty():
                    return
                self._increments(changes_df, column).write.mode("overwrite").parquet(
                    self._pending
                )
                self._facts.merge(changes_df.withColumn(column, F.col("new")))
        self._settle()

    def _increments(self, changes_df: DataFrame, column: str) -> DataFrame:
        measure_columns = [
            name
            for name in StructType.fromDDL(self._schema).names
            if name not in self._key
        ]
        old_df, new_df = (
            self._count(
                facts_df.filter("payment IS NOT NULL").select(
                    "payment.*", "score.*", "report.*"
                )
            )
            for facts_df in (changes_df, changes_df.withColumn(column, F.col("new")))
        )
        deltas_df = new_df.unionByName(
            old_df.withColumns({name: -F.col(name) for name in measure_columns})
        )
        return deltas_df.groupBy(*self._key).agg(
            *(F.sum(name).alias(name) for name in measure_columns)
        )

    def _settle(self) -> None:
        """Add the deltas staged before the latest facts commit to the totals, unless already applied."""
        position = self._facts.position
        if position is not None and not self._totals.has_applied(position):
            self._totals.add(
                self._spark.read.schema(self._schema).parquet(self._pending), position
            )
