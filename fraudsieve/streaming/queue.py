"""Investigator alert queue, updated incrementally from the payment and score streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudsieve.functions.triage import is_alert
from fraudsieve.operators.features import nan_to_null
from fraudsieve.operators.latest import SCORE_ORDER, filter_valid_scores
from fraudsieve.operators.triage import route
from fraudsieve.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from fraudsieve.sources.scratch import new_scratch_dir
from fraudsieve.sources.tables import read_table_stream
from fraudsieve.streaming.job import StreamJob


class LiveQueue(StreamJob):
    """Queues a payment once it has arrived and its latest score triggers an alert; a later low score removes it.

    A stream-stream join would buffer every row of both sides. Instead, the two streams are unioned
    into one aggregation, which keeps a single small state row per payment and emits only the
    payments updated in a micro-batch. Since either side may arrive arbitrarily late, that state is
    never evicted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "txn_id bigint, score_id bigint, fraud_probability double, "
            "amount double, risk_band string, review_priority string"
        )
        self._queue = KeyedTable(spark, f"{folder}/queue", schema, key=["txn_id"])

    def prepare(self, payments: DataFrame, score_log: DataFrame) -> DataFrame:
        arrivals = nan_to_null(
            payments.selectExpr("txn_id", "amount", "true AS arrived")
        )
        scores = filter_valid_scores(score_log).select(
            "txn_id",
            F.struct(*SCORE_ORDER, "fraud_probability").alias("score"),
            is_alert().alias("ever_alerted"),
        )
        payment_state = (
            arrivals.unionByName(scores, allowMissingColumns=True)
            .groupBy("txn_id")
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("arrived", "amount", "score", "ever_alerted")
                )
            )
        )
        # A payment that never triggered an alert can't be in the queue, so it needs no tombstone.
        return payment_state.filter("arrived AND ever_alerted").select(
            "txn_id", "amount", "score.*"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._queue.has_applied(batch_id):
            self.skip(batch_df)
        else:
            self._queue.merge(
                route(batch_df).withColumn(TOMBSTONE_COLUMN, ~is_alert()), batch_id
            )

    def result(self) -> DataFrame:
        return self._queue.read()


def stream_alert_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match the payment and score streams, and update the stored queue as payments are rescored."""
    job = LiveQueue(spark, output_dir or new_scratch_dir(spark, "live-queue"))
    return job.catch_up(
        read_table_stream(spark, data_dir, "transactions"),
        read_table_stream(spark, data_dir, "score_log"),
    )
