"""Confirmed fraud rate per risk band, updated incrementally from the verdict stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudsieve.functions.triage import flag, risk_band
from fraudsieve.operators.latest import VERDICT_ORDER
from fraudsieve.sources.deliveries import IncrementalFileSource
from fraudsieve.sources.payment_totals import PaymentTotals
from fraudsieve.sources.scratch import new_scratch_dir
from fraudsieve.sources.tables import read_table_stream
from fraudsieve.streaming.job import StreamJob

_BAND_TOTALS_SCHEMA = (
    "risk_band string, reviewed bigint, confirmed_frauds bigint, overturned bigint"
)


def _review_contributions(payments: DataFrame) -> DataFrame:
    return payments.dropna(subset=["fraud_probability", "verdict"]).select(
        risk_band().alias("risk_band"),
        F.lit(1).alias("reviewed"),
        F.col("verdict").alias("confirmed_frauds"),
        flag(F.col("verdict") != F.col("actual_fraud")).alias("overturned"),
    )


class LabelFeedback(StreamJob):
    """Aggregates each scored payment's latest verdict by its current risk band.

    Every decided verdict is stored, and is counted once its payment and a score have arrived. New payment
    and score files in ``data_dir`` are ingested on each start and before each micro-batch, and a
    rescored payment moves to its new band.
    """

    def __init__(self, spark: SparkSession, folder: str, data_dir: str):
        super().__init__(spark, folder)
        self._payments = IncrementalFileSource(spark, data_dir, "transactions", folder)
        self._scores = IncrementalFileSource(spark, data_dir, "score_log", folder)
        self._bands = PaymentTotals(
            spark, folder, _BAND_TOTALS_SCHEMA, ["risk_band"], _review_contributions
        )

    def prepare(self, label_updates: DataFrame) -> DataFrame:
        return label_updates.select("txn_id", *VERDICT_ORDER, "class_label")

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        self._restate()
        return super().start(*streams, every=every)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._restate()
        self._bands.add_verdicts(batch_df)

    def _restate(self) -> None:
        for payments in self._payments.new_rows():
            self._bands.add_payments(payments)
        for scores in self._scores.new_rows():
            self._bands.add_scores(scores)

    def result(self) -> DataFrame:
        bands = self._bands.read().filter("reviewed > 0")
        return bands.withColumn("confirmed_rate", F.expr("confirmed_frauds / reviewed"))


def stream_label_feedback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each risk band's confirmed fraud rate as analyst verdicts and chargebacks arrive."""
    job = LabelFeedback(
        spark, output_dir or new_scratch_dir(spark, "label-feedback"), data_dir
    )
    return job.catch_up(read_table_stream(spark, data_dir, "label_updates"))
