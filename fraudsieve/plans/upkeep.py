"""Incremental updates of stored tables from batches of scores, verdicts and payments."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudsieve.functions.clock import timestamp_ntz_literal
from fraudsieve.operators.latest import (
    SCORE_ORDER,
    VERDICT_ORDER,
    get_latest_verdicts,
    filter_valid_scores,
)
from fraudsieve.operators.triage import route
from fraudsieve.session import cached
from fraudsieve.sources.deliveries import IncrementalFileSource
from fraudsieve.sources.keyed_table import KeyedTable
from fraudsieve.sources.payment_totals import PaymentTotals
from fraudsieve.sources.scratch import new_scratch_dir
from fraudsieve.sources.tables import read_table

BATCHES = 4

_TICK = timedelta(microseconds=1)

# Sum scores as decimals so that retracting one leaves no floating-point error.
_SCORE_SUM_TYPE = "decimal(38, 24)"
_DAILY_TOTALS_SCHEMA = (
    "day_no bigint, risk_band string, "
    f"transactions bigint, alerts bigint, actual_frauds bigint, probability_sum {_SCORE_SUM_TYPE}"
)


def split_into_time_batches(
    rows: DataFrame, timestamp_col: str, count: int
) -> Iterator[DataFrame]:
    """Split the rows into ``count`` batches covering equal time intervals."""
    min_ts, max_ts = rows.agg(F.min(timestamp_col), F.max(timestamp_col)).first()
    if min_ts is None:
        return
    upper_bounds = sorted(
        {min_ts + (max_ts - min_ts) * step // count for step in range(1, count + 1)}
    )
    for start, end in zip([min_ts - _TICK, *upper_bounds], upper_bounds):
        yield rows.filter(
            (F.col(timestamp_col) > timestamp_ntz_literal(start))
            & (F.col(timestamp_col) <= timestamp_ntz_literal(end))
        )


def score_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table holding each payment's current score. An older record never overwrites a newer one."""
    schema = "txn_id bigint, scored_at timestamp_ntz, score_id bigint, fraud_probability double"
    return KeyedTable(spark, folder, schema, key=["txn_id"], newest_by=SCORE_ORDER)


def upsert_current_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Upsert the score log in batches into a table with one current score per payment.

    Precedence depends only on the records themselves, so batches can be replayed or arrive out of order.
    Subsequent runs read only new log files.
    """
    table_dir = output_dir or new_scratch_dir(spark, "current-scores")
    table = score_table(spark, table_dir)
    for new_scores in IncrementalFileSource(
        spark, data_dir, "score_log", table_dir
    ).new_rows():
        with cached(filter_valid_scores(new_scores)) as valid_scores:
            for batch in split_into_time_batches(valid_scores, "scored_at", batches):
                table.merge(batch)
    return table.read().drop("scored_at")


def label_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table holding each payment's label. The latest verdict is kept; rows without one rank last."""
    schema = (
        "txn_id bigint, original_label int, reported_at timestamp_ntz, "
        "update_id bigint, verdict int, reported_by string, remark string"
    )
    return KeyedTable(spark, folder, schema, key=["txn_id"], newest_by=VERDICT_ORDER)


def merge_labels(
    table: KeyedTable, payments: DataFrame, label_updates: DataFrame
) -> None:
    """Upsert new payments and those with a verdict into the label table, ignoring updates for unknown payments."""
    existing_keys = table.read().selectExpr("txn_id", "true AS stored")
    labels = (
        payments.selectExpr("txn_id", "class_label AS original_label")
        .join(
            get_latest_verdicts(label_updates, "reported_by", "remark"),
            "txn_id",
            "left",
        )
        .join(existing_keys, "txn_id", "left")
    )
    table.merge(labels.filter("stored IS NULL OR verdict IS NOT NULL"))


def merge_label_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge chargebacks and analyst verdicts into the label table for retraining and evaluation."""
    table = label_table(spark, output_dir or new_scratch_dir(spark, "labels"))
    merge_labels(
        table,
        read_table(spark, data_dir, "transactions"),
        read_table(spark, data_dir, "label_updates"),
    )
    return table.read().selectExpr(
        "txn_id",
        "original_label",
        "coalesce(verdict, original_label) AS current_label",
        "if(verdict != original_label, 1, 0) AS label_changed",
        "update_id",
        "reported_by",
        "remark",
    )


def _daily_contributions(payments: DataFrame) -> DataFrame:
    return route(payments.dropna(subset=["day_no", "fraud_probability"])).selectExpr(
        "day_no",
        "risk_band",
        "1 AS transactions",
        "alert_flag AS alerts",
        "actual_fraud AS actual_frauds",
        f"CAST(fraud_probability AS {_SCORE_SUM_TYPE}) AS probability_sum",
    )


def incremental_daily_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Incrementally aggregate new payments and scores into a summary table by day and risk band.

    Late-arriving payments, late first scores and rescores all update the day on which the payment was
    made, so the summary always matches a full recomputation over the rows received so far.
    """
    table_dir = output_dir or new_scratch_dir(spark, "daily-summary")
    summary = PaymentTotals(
        spark,
        table_dir,
        _DAILY_TOTALS_SCHEMA,
        ["day_no", "risk_band"],
        _daily_contributions,
    )
    for new_scores in IncrementalFileSource(
        spark, data_dir, "score_log", table_dir
    ).new_rows():
        summary.add_scores(new_scores)
    for new_payments in IncrementalFileSource(
        spark, data_dir, "transactions", table_dir
    ).new_rows():
        with cached(
            new_payments.select("txn_id", "received_at", "time_sec", "class_label")
        ) as payments:
            for batch in split_into_time_batches(payments, "received_at", batches):
                summary.add_payments(batch)
    totals = summary.read().filter("transactions > 0")
    return totals.withColumn(
        "avg_probability", F.expr("double(probability_sum) / transactions")
    ).drop("probability_sum")
