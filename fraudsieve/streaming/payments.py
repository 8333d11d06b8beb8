"""Jobs on the live payment stream: ingestion, screening, scoring and hourly counts. Each deduplicates payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudsieve.functions.clock import DAY, HOUR, seconds_since_origin, period_index
from fraudsieve.functions.rules import RULES, rule_flags
from fraudsieve.functions.triage import flag
from fraudsieve.model.forest import FraudModel
from fraudsieve.operators.features import Cutoffs, add_features, nan_to_null
from fraudsieve.operators.triage import triage
from fraudsieve.plans.history import History
from fraudsieve.plans.training import load_or_train
from fraudsieve.schema import RAW_INPUTS
from fraudsieve.session import cached
from fraudsieve.sources.commits import VersionedOutput
from fraudsieve.sources.daily_table import DailyTable
from fraudsieve.sources.keyed_table import KeyedTable
from fraudsieve.sources.scratch import new_scratch_dir
from fraudsieve.sources.tables import read_table_stream
from fraudsieve.streaming.job import StreamJob, load_or_fit_cutoffs

LATE_AFTER_SECONDS = HOUR


def _with_day_no(payments: DataFrame) -> DataFrame:
    return payments.withColumn("day_no", period_index(DAY))


def _apply_screening_rules(stream_df: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    return _with_day_no(add_features(stream_df, cutoffs).withColumns(rule_flags()))


class PaymentIngestion(StreamJob):
    """Ingests each payment exactly once into a table partitioned by day, flagging late arrivals."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        input_fields = ", ".join(f"{name} double" for name in RAW_INPUTS)
        schema = f"txn_id bigint, account_id bigint, merchant_id bigint, {input_fields}, is_late int"
        self._payments = DailyTable(spark, f"{folder}/payments", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        delay = seconds_since_origin("received_at") - F.col("time_sec")
        return _with_day_no(nan_to_null(stream_df)).withColumn(
            "is_late", flag(delay > LATE_AFTER_SECONDS)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._payments.append(self._payments.unseen(batch_df, batch_id), batch_id)

    def result(self) -> DataFrame:
        return self._payments.read().select(
            "txn_id", "account_id", "merchant_id", *RAW_INPUTS, "day_no", "is_late"
        )


class RuleAlerts(StreamJob):
    """Appends each payment that triggers a screening rule. Only those payments need deduplication."""

    def __init__(self, spark: SparkSession, folder: str, cutoffs: Cutoffs):
        super().__init__(spark, folder)
        self._cutoffs = cutoffs
        rule_fields = ", ".join(f"{rule} int" for rule in RULES)
        schema = f"txn_id bigint, amount double, hour_proxy int, extreme_v_count int, {rule_fields}"
        self._alerts = DailyTable(spark, f"{folder}/alerts", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        alerts = _apply_screening_rules(stream_df, self._cutoffs).filter(
            "rules_alert = 1"
        )
        return alerts.select(
            "txn_id", "day_no", "amount", "hour_proxy", "extreme_v_count", *RULES
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self._alerts.append(self._alerts.unseen(batch_df, batch_id), batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read().drop("day_no", "batch_id")


class ModelScoring(StreamJob):
    """Appends each payment's score, routing and alert reasons. Deduplicates first to avoid redundant scoring."""

    def __init__(self, spark: SparkSession, folder: str, model: FraudModel):
        super().__init__(spark, folder)
        self._model = model
        schema = (
            "txn_id bigint, extreme_v_count int, fraud_probability double, alert_flag int, "
            "risk_band string, alert_reason string, review_priority string, recommended_action string"
        )
        self._scores = DailyTable(spark, f"{folder}/scores", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _with_day_no(nan_to_null(stream_df))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._scores.append(
            _with_day_no(
                triage(self._model.score(self._scores.unseen(batch_df, batch_id)))
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._scores.read().drop("day_no", "batch_id")


class HourlyMonitor(StreamJob):
    """Aggregates new payments into hourly totals by event time."""

    def __init__(self, spark: SparkSession, folder: str, cutoffs: Cutoffs):
        super().__init__(spark, folder)
        self._cutoffs = cutoffs
        self._counted = DailyTable(spark, f"{folder}/counted", "txn_id bigint")
        schema = (
            "hour_no bigint, transactions bigint, total_amount double, "
            "micro_payments bigint, high_payments bigint, rule_alerts bigint"
        )
        self._hours = KeyedTable(spark, f"{folder}/hours", schema, key=["hour_no"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        payments = (
            _apply_screening_rules(stream_df, self._cutoffs)
            .filter("time_sec IS NOT NULL")
            .withColumn("hour_no", period_index(HOUR))
        )
        return payments.select(
            "txn_id",
            "day_no",
            "hour_no",
            "amount",
            "is_micro_amount",
            "is_high_amount",
            "rules_alert",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self._counted.unseen(batch_df, batch_id)) as new_payments:
            increments = new_payments.groupBy("hour_no").agg(
                F.count("*").alias("transactions"),
                F.sum(F.greatest("amount", F.lit(0.0))).alias("total_amount"),
                F.sum("is_micro_amount").alias("micro_payments"),
                F.sum("is_high_amount").alias("high_payments"),
                F.sum("rules_alert").alias("rule_alerts"),
            )
            self._hours.add(increments, batch_id)
            self._counted.append(new_payments, batch_id)

    def result(self) -> DataFrame:
        return self._hours.read()


def stream_ingest_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest live payments into a table partitioned by day, exactly once despite duplicates, late data and restarts."""
    job = PaymentIngestion(spark, output_dir or new_scratch_dir(spark, "landing"))
    return job.catch_up(read_table_stream(spark, data_dir, "live_transactions"))


def stream_rule_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs_dir: str | None = None,
) -> DataFrame:
    """Apply the four screening rules to live payments, using cutoffs frozen before the first start."""
    folder = output_dir or new_scratch_dir(spark, "rule-alerts")
    cutoffs = load_or_fit_cutoffs(
        spark, folder, lambda: History(spark, data_dir, cutoffs_dir).cutoffs
    )
    return RuleAlerts(spark, folder, cutoffs).catch_up(
        read_table_stream(spark, data_dir, "live_transactions")
    )


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score and route live payments with the saved random forest model.

    The stream saves a snapshot of the model on its first start, so retraining doesn't change
    the model used after a restart.
    """
    folder = output_dir or new_scratch_dir(spark, "live-scoring")
    snapshot_dir = f"{folder}/model"
    if VersionedOutput(spark, snapshot_dir).exists():
        model = FraudModel.load(spark, snapshot_dir)
    else:
        model = load_or_train(spark, data_dir, model_dir)
        model.save(spark, snapshot_dir)
    return ModelScoring(spark, folder, model).catch_up(
        read_table_stream(spark, data_dir, "live_transactions")
    )


def stream_hourly_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs_dir: str | None = None,
) -> DataFrame:
    """Maintain hourly totals of live payment volume, amount flags and rule alerts."""
    folder = output_dir or new_scratch_dir(spark, "hourly-monitor")
    cutoffs = load_or_fit_cutoffs(
        spark, folder, lambda: History(spark, data_dir, cutoffs_dir).cutoffs
    )
    return HourlyMonitor(spark, folder, cutoffs).catch_up(
        read_table_stream(spark, data_dir, "live_transactions")
    )
