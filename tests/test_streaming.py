"""Tests that streaming results match batch results regardless of micro-batch boundaries, input order or restarts."""

from __future__ import annotations

import threading

import pytest
from pyspark.errors import StreamingQueryException

from fraudsieve.operators.features import Cutoffs
from fraudsieve.plans.history import History
from fraudsieve.plans.preparation import build_feature_table
from fraudsieve.sources.daily_table import DailyTable
from fraudsieve.sources.keyed_table import KeyedTable
from fraudsieve.sources.tables import read_table_stream
from fraudsieve.streaming.bursts import MicroBursts
from fraudsieve.streaming.feedback import LabelFeedback
from fraudsieve.streaming.job import load_or_fit_cutoffs
from fraudsieve.streaming.payments import (
    HourlyMonitor,
    PaymentIngestion,
    RuleAlerts,
    stream_rule_alerts,
)
from fraudsieve.streaming.queue import LiveQueue, stream_alert_queue
from tests import made_up
from tests.comparison import assert_tables_equal, expected_result

CUTOFFS = Cutoffs(amount_micro=1.0, amount_high=100.0, amount_very_high=500.0, tails={})

# Job name -> (job class, source tables, function that builds extra constructor arguments from the history).
STREAMS = {
    "stream_ingest_transactions": (
        PaymentIngestion,
        ["live_transactions"],
        lambda history: [],
    ),
    "stream_rule_alerts": (
        RuleAlerts,
        ["live_transactions"],
        lambda history: [history.cutoffs],
    ),
    "stream_hourly_monitor": (
        HourlyMonitor,
        ["live_transactions"],
        lambda history: [history.cutoffs],
    ),
    "stream_alert_queue": (
        LiveQueue,
        ["transactions", "score_log"],
        lambda history: [],
    ),
    "stream_label_feedback": (
        LabelFeedback,
        ["label_updates"],
        lambda history: [history.data_dir],
    ),
    "stream_micro_bursts": (
        MicroBursts,
        ["transactions"],
        lambda history: [history.cutoffs],
    ),
}


@pytest.fixture(scope="module")
def history(spark, awkward_dir):
    return History(spark, awkward_dir)


@pytest.fixture(scope="module")
def three_deliveries(tmp_path_factory) -> str:
    """Split each edge-case table's shuffled rows into three files, so duplicates and late rows span files."""
    data_dir = tmp_path_factory.mktemp("deliveries")
    for name, rows in made_up.generate_edge_case_tables().items():
        for file_index in range(3):
            made_up.append_table_file(data_dir, name, rows[file_index::3])
    return str(data_dir)


def crash_after_each_batch_write(monkeypatch, batch_id: int) -> set[str]:
    """Inject one crash per table, after the batch is written but before Spark commits it to the checkpoint."""
    crashed_table_dirs = set()

    def with_crash(write):
        def write_then_crash(table, df, position=None):
            write(table, df, position)
            # Tables that don't track batch IDs crash on their first write from the streaming query.
            in_stream = threading.current_thread() is not threading.main_thread()
            if (
                in_stream
                and (position is None or position >= batch_id)
                and table._folder not in crashed_table_dirs
            ):
                crashed_table_dirs.add(table._folder)
                raise RuntimeError("stopped by the test")

        return write_then_crash

    monkeypatch.setattr(DailyTable, "append", with_crash(DailyTable.append))
    monkeypatch.setattr(KeyedTable, "merge", with_crash(KeyedTable.merge))
    return crashed_table_dirs


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_without_data_loss_or_duplicates(
    spark, history, three_deliveries, tmp_path, monkeypatch, name
):
    job_cls, sources, get_job_args = STREAMS[name]
    crashed_table_dirs = crash_after_each_batch_write(monkeypatch, 1)
    result_df = None
    while result_df is None:
        streams = [
            read_table_stream(spark, three_deliveries, source, files_per_batch=1)
            for source in sources
        ]
        try:
            result_df = job_cls(spark, str(tmp_path), *get_job_args(history)).catch_up(
                *streams
            )
        except StreamingQueryException as error:
            if "stopped by the test" not in str(error):
                raise
    expected = expected_result(name, three_deliveries)
    assert crashed_table_dirs and expected.num_rows
    assert_tables_equal(result_df, expected)


def test_alert_queue_applies_inserts_updates_and_deletes(spark, tmp_path):
    data_dir = made_up.create_data_dir(tmp_path / "in")

    def ingest_and_get_queue(txn_ids: list[int], scores: list[tuple]) -> dict:
        made_up.append_table_file(
            data_dir, "transactions", [{"txn_id": txn_id} for txn_id in txn_ids]
        )
        score_log = [
            {"score_id": ts, "txn_id": i, "scored_at": made_up.moment(ts), "score": p}
            for ts, i, p in scores
        ]
        made_up.append_table_file(data_dir, "score_log", score_log)
        queue_df = stream_alert_queue(spark, data_dir, str(tmp_path / "out"))
        return {row.txn_id: row.risk_band for row in queue_df.collect()}

    assert ingest_and_get_queue(
        [1, 2], [(10, 1, 0.6), (11, 2, 0.95), (12, 3, 0.8)]
    ) == {1: "Medium", 2: "Critical"}
    assert ingest_and_get_queue(
        [3], [(20, 1, 0.9), (21, 2, 0.1), (5, 3, 0.0), (22, 3, 99.0)]
    ) == {1: "Critical", 3: "High"}
    assert any((tmp_path / "out" / "progress" / "state").rglob("*.changelog"))


def test_late_arriving_charge_merges_two_bursts(spark, tmp_path):
    data_dir = made_up.create_data_dir(tmp_path / "in")

    def ingest_and_get_bursts(times: list[int]) -> list:
        rows = [
            {
                "txn_id": t,
                "merchant_id": 1,
                "account_id": t % 7,
                "time_sec": t,
                "amount": 0.5,
            }
            for t in times
        ]
        made_up.append_table_file(data_dir, "transactions", rows)
        job = MicroBursts(spark, str(tmp_path / "out"), CUTOFFS)
        return sorted(
            job.catch_up(read_table_stream(spark, data_dir, "transactions"))
            .drop("merchant_id")
            .collect()
        )

    event_times = list(range(0, 3 * 86400 + 1, 1800))
    assert ingest_and_get_bursts([*event_times, 262800, 262807, 262814]) == [
        (0, 259200, 145, 7),
        (262800, 262814, 3, 1),
    ]
    assert ingest_and_get_bursts([261000]) == [(0, 262814, 149, 7)]


def test_running_stream_ingests_new_files_into_daily_partitions(spark, tmp_path):
    data_dir = made_up.create_data_dir(tmp_path / "in")
    job = PaymentIngestion(spark, str(tmp_path / "out"))
    query = job.start(
        read_table_stream(spark, data_dir, "live_transactions"),
        every="200 milliseconds",
    )
    try:
        query.processAllAvailable()
        made_up.append_table_file(
            data_dir, "live_transactions", [{"txn_id": 1, "time_sec": 90000.0}] * 2
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.parquet(str(tmp_path / "out" / "payments" / "day_no=1")).select(
        "txn_id"
    ).collect() == [(1,)]


def test_restart_reuses_saved_cutoffs(spark, tmp_path):
    assert load_or_fit_cutoffs(spark, str(tmp_path), lambda: CUTOFFS) == CUTOFFS
    assert (
        load_or_fit_cutoffs(spark, str(tmp_path), lambda: pytest.fail("fitted again"))
        == CUTOFFS
    )


def test_rule_alerts_use_saved_cutoffs_without_historical_data(
    spark, awkward_dir, tmp_path
):
    features_dir = str(tmp_path / "features")
    source_dir = str(tmp_path / "feed")
    build_feature_table(spark, awkward_dir, features_dir)
    made_up.append_table_file(
        source_dir,
        "live_transactions",
        made_up.generate_edge_case_tables()["live_transactions"],
    )
    assert_tables_equal(
        stream_rule_alerts(spark, source_dir, cutoffs_dir=features_dir),
        expected_result("stream_rule_alerts", awkward_dir),
    )
