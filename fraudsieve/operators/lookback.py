"""Lookback window aggregates over a payment's account or merchant.

A range self-join would be quadratic for a high-volume merchant. Instead, the payments to enrich
(probes) are unioned with the payments to aggregate (events) and sorted by time, and the results
are derived from running aggregates. The work is linear, and a hot key is split across as many
tasks as needed. Each window covers ``[time - window_sec, time)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudsieve.functions.clock import DAY, HOUR, period_index
from fraudsieve.functions.rules import is_test_charge
from fraudsieve.operators.features import Cutoffs
from fraudsieve.operators.joins import join_lookup
from fraudsieve.operators.ordering import with_running_aggregates
from fraudsieve.session import run_concurrently
from fraudsieve.sources.scratch import checkpoint


def _drop_null_key_or_time(payments: DataFrame, key: str) -> DataFrame:
    return payments.filter(F.col(key).isNotNull() & F.col("time_sec").isNotNull())


def count_recent(
    events: DataFrame, probes: DataFrame, key: str, window_sec: int
) -> DataFrame:
    """Return each probe's ``recent`` event count and the ``previous`` event's time and id, even if outside the window.

    Each probe emits a marker row at both window boundaries, sorted before events with the same timestamp.
    The window count is the difference between the running counts at the two markers. Events are
    pre-aggregated by timestamp, which reduces a hot key to about one row per second.
    """
    event_counts = (
        _drop_null_key_or_time(events, key)
        .groupBy(key, "time_sec")
        .agg(F.count("*").alias("events"), F.max("txn_id").alias("txn_id"))
        .withColumn("last", F.struct("time_sec", "txn_id"))
    )
    markers = _drop_null_key_or_time(probes, key).selectExpr(
        key,
        "txn_id",
        "0 AS events",
        f"stack(2, time_sec - {window_sec}, -1, time_sec, 1) AS (time_sec, sign)",
    )
    running_counts = with_running_aggregates(
        event_counts.unionByName(markers, allowMissingColumns=True),
        [key],
        ["time_sec", "events", "txn_id"],
        sums={"seen": "events"},
        maxima={"previous": "last"},
        keep="events = 0",
    )
    return running_counts.groupBy("txn_id").agg(
        F.expr("sum(sign * seen) AS recent"), F.max("previous").alias("previous")
    )


def max_recent_amount(
    events: DataFrame, probes: DataFrame, key: str, window_sec: int
) -> DataFrame:
    """Return the maximum event amount in each probe's lookback window as ``largest``.

    Unlike counts, running maxima can't be subtracted. Instead, time is split into blocks of ``window_sec``
    so that every window contains a block boundary. Two running maxima starting at that boundary cover
    the window: one forwards to the probe, and one backwards to the window start.
    """
    stack_aliases = "AS (boundary, forwards, reach, turn)"
    amounts = (
        _drop_null_key_or_time(events, key)
        .filter("amount IS NOT NULL")
        .withColumn("block", period_index(window_sec))
        .selectExpr(
            key,
            "txn_id",
            "amount",
            f"stack(2, block, true, time_sec, 1, block + 1, false, -time_sec, 0) {stack_aliases}",
        )
    )
    markers = (
        _drop_null_key_or_time(probes, key)
        .withColumn("block", period_index(window_sec))
        .selectExpr(
            key,
            "txn_id",
            f"stack(2, block, true, time_sec, 0, block, false, {window_sec} - time_sec, 1) {stack_aliases}",
        )
    )
    running_maxima = with_running_aggregates(
        amounts.unionByName(markers, allowMissingColumns=True),
        [key, "boundary", "forwards"],
        ["reach", "turn", "txn_id"],
        maxima={"largest": "amount"},
        keep="amount IS NULL",
    )
    return running_maxima.groupBy("txn_id").agg(F.max("largest").alias("largest"))


def add_account_context(alerts: DataFrame, payments: DataFrame) -> DataFrame:
    """Enrich alerts with 24-hour account activity and 1-hour merchant activity; null where the time or id is missing."""
    alerts = checkpoint(
        alerts.select(
            "txn_id", "fraud_probability", "account_id", "merchant_id", "time_sec"
        )
    )
    # Few accounts have alerts, so filter to those before sorting. Most merchants have alerts, so they aren't filtered.
    projected = payments.select("account_id", "txn_id", "time_sec", "amount")
    account_events = checkpoint(
        join_lookup(
            projected, alerts.select("account_id").distinct(), ["account_id"], "txn_id"
        )
    )
    queries = [
        lambda: count_recent(
            account_events, alerts, "account_id", DAY
        ).withColumnRenamed("recent", "account_payments"),
        lambda: max_recent_amount(account_events, alerts, "account_id", DAY),
        lambda: count_recent(payments, alerts, "merchant_id", HOUR).selectExpr(
            "txn_id", "recent AS merchant_payments"
        ),
    ]
    enriched = alerts
    for result in run_concurrently(alerts.sparkSession, lambda query: query(), queries):
        enriched = enriched.join(result, "txn_id", "left")
    return enriched.selectExpr(
        "txn_id",
        "fraud_probability",
        "account_payments",
        "largest AS account_max_amount",
        "time_sec - previous.time_sec AS seconds_since_previous",
        "merchant_payments",
    )


def find_large_payments_after_test_charges(
    payments: DataFrame, cutoffs: Cutoffs, window_sec: int = DAY
) -> DataFrame:
    """Find high-amount payments that follow recent test charges on the same account, with the latest such charge."""
    large_payments = payments.filter(F.col("amount") > F.lit(cutoffs.amount_high))
    test_charges = payments.filter(is_test_charge(cutoffs.amount_micro))
    charge_counts = count_recent(
        test_charges, large_payments, "account_id", window_sec
    ).filter("recent > 0")
    return large_payments.join(charge_counts, "txn_id").selectExpr(
        "txn_id",
        "account_id",
        "amount",
        "class_label AS actual_fraud",
        "recent AS test_charges",
        "previous.txn_id AS test_txn_id",
        "time_sec - previous.time_sec AS gap_sec",
    )
