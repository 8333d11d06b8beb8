"""Sessionization: group consecutive payments that share a key and are at most ``gap_sec`` seconds apart.

Time is bucketed into slots of ``gap_sec`` seconds. Payments in a slot always share a session, so each slot
is first aggregated to the interval between its first and last payment. The per-key sort then
handles only one row per slot, regardless of how many payments the key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudsieve.functions.clock import period_index
from fraudsieve.operators.joins import join_lookup


def aggregate_slot_intervals(
    payments: DataFrame, key: str, gap_sec: int, *aggregates: Column
) -> DataFrame:
    """Compute ``start_sec``, ``end_sec`` and any additional aggregates per key and non-empty slot."""
    slots = payments.groupBy(key, period_index(gap_sec).alias("slot"))
    return slots.agg(
        F.min("time_sec").alias("start_sec"),
        F.max("time_sec").alias("end_sec"),
        *aggregates,
    ).drop("slot")


def merge_intervals(
    intervals: DataFrame, key: str, gap_sec: int, *aggregates: Column
) -> DataFrame:
    """Merge intervals that overlap or are at most ``gap_sec`` apart into sessions, and aggregate each session."""
    window = Window.partitionBy(key).orderBy("start_sec")
    max_previous_end = F.max("end_sec").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("opens", F.col("start_sec") - max_previous_end > gap_sec)
        .withColumn("session", F.count_if("opens").over(window))
        .groupBy(key, "session")
        .agg(
            F.min("start_sec").alias("start_sec"),
            F.max("end_sec").alias("end_sec"),
            *aggregates,
        )
        .drop("session")
    )


def with_session(
    payments: DataFrame, sessions: DataFrame, key: str, gap_sec: int
) -> DataFrame:
    """Return the payments in the given sessions, with their session's ``start_sec`` and ``end_sec``."""
    slots_expr = f"explode(sequence(floor(start_sec / {gap_sec}), floor(end_sec / {gap_sec}))) AS slot"
    lookup = sessions.selectExpr(key, "start_sec", "end_sec", slots_expr)
    return join_lookup(
        payments.withColumn("slot", period_index(gap_sec)),
        lookup,
        [key, "slot"],
        "txn_id",
    ).drop("slot")
