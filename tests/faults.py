"""Fault injection helpers for testing running jobs."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from fraudsieve.sources.commits import CommitLog


class Stopped(Exception):
    """Raised to simulate the process being killed."""


def crash_before_commit(
    monkeypatch, commit_number: int, table_suffix: str = ""
) -> None:
    """Simulate a single crash after a write's data is stored but before it is committed.

    ``table_suffix`` is matched against the end of the table's directory path.
    """
    original_record = CommitLog.record

    def record_or_crash(log, commit):
        if commit.number == commit_number and log._folder.endswith(
            f"{table_suffix}/_commits"
        ):
            monkeypatch.setattr(CommitLog, "record", original_record)
            raise Stopped
        original_record(log, commit)

    monkeypatch.setattr(CommitLog, "record", record_or_crash)


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister all shuffle output once during each stage, forcing Spark to recompute earlier stages."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    affected_stages = set()
    stop_event = threading.Event()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.01):
            if new_stages := set(status_tracker.getActiveStageIds()) - affected_stages:
                affected_stages.update(new_stages)
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )

    thread = threading.Thread(target=inject_shuffle_loss)
    thread.start()
    try:
        yield affected_stages
    finally:
        stop_event.set()
        thread.join()
