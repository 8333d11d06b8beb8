"""Check that incremental refreshes match a full recompute and that their cost scales with batch size."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from fraudsieve.plans import upkeep
from fraudsieve.session import create_small_df
from fraudsieve.sources import commits, deliveries, pruning, storage
from fraudsieve.sources.daily_table import DailyTable
from fraudsieve.streaming.feedback import stream_label_feedback
from tests import made_up
from tests.comparison import assert_tables_equal, expected_result
from tests.faults import Stopped, crash_before_commit


def make_payment(txn_id: int, received_at: float, fraud: int = 0) -> dict:
    return {
        "txn_id": txn_id,
        "time_sec": 5.0,
        "received_at": made_up.moment(received_at),
        "class_label": fraud,
    }


def score(txn_id: int, scored_at: int, value: float) -> dict:
    return {
        "score_id": scored_at,
        "txn_id": txn_id,
        "scored_at": made_up.moment(scored_at),
        "score": value,
    }


def verdict(txn_id: int, reported_at: int, fraud: int) -> dict:
    return {
        "update_id": reported_at,
        "txn_id": txn_id,
        "reported_at": made_up.moment(reported_at),
        "class_label": fraud,
    }


@pytest.mark.parametrize(
    ("job", "first", "last"),
    [
        (
            upkeep.incremental_daily_summary,
            [(0, "Low", 1, 0, 0, 0.1)],
            [(0, "Critical", 1, 1, 0, 0.95), (0, "Medium", 2, 1, 1, 0.5)],
        ),
        (
            stream_label_feedback,
            [("Low", 1, 1, 1, 1.0)],
            [("Critical", 1, 1, 1, 1.0), ("Medium", 2, 1, 0, 0.5)],
        ),
    ],
)
def test_refresh_includes_late_payments_late_scores_and_score_updates(
    spark, tmp_path, job, first, last
):
    data_dir = made_up.create_data_dir(
        tmp_path / "in box",
        transactions=[make_payment(1, 100), make_payment(2, 200, fraud=1)],
        score_log=[score(1, 10, 0.1), score(3, 11, 0.4)],
        label_updates=[verdict(1, 20, 1), verdict(2, 21, 1), verdict(3, 22, 0)],
    )
    assert job(spark, data_dir, str(tmp_path / "out")).collect() == first

    made_up.append_table_file(data_dir, "transactions", [make_payment(3, 50)])
    made_up.append_table_file(
        data_dir, "score_log", [score(2, 1, 0.6), score(1, 30, 0.95), score(3, 2, 0.99)]
    )
    refreshed_df = job(spark, data_dir, str(tmp_path / "out"))
    assert sorted(refreshed_df.collect()) == last
    assert_tables_equal(refreshed_df, expected_result(job.__name__, data_dir))


@pytest.mark.parametrize(
    "job",
    [
        upkeep.incremental_daily_summary,
        upkeep.upsert_current_scores,
        stream_label_feedback,
    ],
)
def test_out_of_order_batches_match_full_recompute(spark, tmp_path, job):
    for batch_index in range(2):
        for name, rows in made_up.generate_edge_case_tables().items():
            made_up.append_table_file(tmp_path / "in", name, rows[batch_index::2])
        refreshed_df = job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert_tables_equal(
        refreshed_df, expected_result(job.__name__, str(tmp_path / "in"))
    )


def test_recovers_from_crash_between_facts_and_totals_commits(
    spark, awkward_dir, tmp_path, monkeypatch
):
    crash_before_commit(monkeypatch, 2, "totals")
    with pytest.raises(Stopped):
        upkeep.incremental_daily_summary(spark, awkward_dir, str(tmp_path), batches=3)
    resumed_df = upkeep.incremental_daily_summary(
        spark, awkward_dir, str(tmp_path), batches=1
    )
    assert_tables_equal(
        resumed_df, expected_result("incremental_daily_summary", awkward_dir)
    )


def test_incremental_source_reads_only_new_and_modified_files(
    spark, tmp_path, monkeypatch
):
    def read_new_txn_ids() -> list[set[int]]:
        batches = deliveries.IncrementalFileSource(
            spark, str(tmp_path), "score_log", str(tmp_path / "out")
        ).new_rows()
        return [{row.txn_id for row in batch_df.collect()} for batch_df in batches]

    monkeypatch.setattr(deliveries, "FILES_AT_ONCE", 2)
    for txn_id in range(3):
        made_up.append_table_file(tmp_path, "score_log", [score(txn_id, 1, 0.5)])
    assert read_new_txn_ids() == [{0, 1}, {2}]
    assert read_new_txn_ids() == []
    pq.write_table(
        pq.read_table(tmp_path / "score_log.parquet")[:2],
        tmp_path / "score_log.parquet" / "001.parquet",
    )
    assert read_new_txn_ids() == [{0, 1}]


def test_outlier_ids_do_not_widen_range_filter(spark, monkeypatch):
    monkeypatch.setattr(pruning, "MOST_RANGES", 3)
    ids = [-7, 40_000, *range(99_000, 100_000, 7)]
    filtered_df = spark.range(-100, 100_000).filter(
        pruning.build_range_filter(create_small_df(spark, zip(ids), "id bigint"), "id")
    )
    assert (
        set(ids) <= {row.id for row in filtered_df.collect()}
        and filtered_df.count() < 1000
    )


def append_batch(spark, table: DailyTable, batch_id: int) -> None:
    """Deduplicate and append a batch of two duplicates and ten new payments spanning two day partitions."""
    rows = [
        (txn_id, txn_id % 2 or None)
        for txn_id in (0, *range(max(0, 10 * batch_id - 1), 10 * batch_id + 10))
    ]
    table.append(
        table.unseen(
            create_small_df(spark, rows, "txn_id bigint, day_no bigint").coalesce(1),
            batch_id,
        ),
        batch_id,
    )


def test_batches_are_compacted_into_few_sorted_parts(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path), "txn_id bigint")
    for batch_id in range(30):
        append_batch(spark, table, batch_id)
        assert len(list(tmp_path.glob("day_no=1/part=*"))) <= 7
    parts = {path.name[5:] for path in tmp_path.glob("day_no=1/*")}
    assert parts == {"0-15", "16-19", "20-23", "24-27", "28-28", "29-29"}
    ids_per_file = [
        pq.ParquetFile(file).read()["txn_id"].to_pylist()
        for file in tmp_path.glob("*/*/*.parquet")
    ]
    assert all(ids == sorted(ids) for ids in ids_per_file) and sorted(
        sum(ids_per_file, [])
    ) == list(range(300))
    assert sorted(table.read().select("txn_id", "batch_id").collect()) == [
        (txn_id, txn_id // 10) for txn_id in range(300)
    ]


@pytest.mark.parametrize(
    "step", [(storage, "create_marker"), (storage.OwnFolders, "remove_all_but")]
)
def test_crash_during_compaction_creates_no_duplicates(
    spark, tmp_path, monkeypatch, step
):
    def simulate_crash(*_):
        raise Stopped

    table = DailyTable(spark, str(tmp_path), "txn_id bigint")
    for batch_id in range(4):
        append_batch(spark, table, batch_id)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(*step, simulate_crash)
        append_batch(spark, table, 4)
    assert (tmp_path / "day_no=1" / "part=0-3").exists()
    resumed_table = DailyTable(spark, str(tmp_path), "txn_id bigint")
    append_batch(spark, resumed_table, 4)
    assert sorted(row.txn_id for row in resumed_table.read().collect()) == list(
        range(50)
    )


def test_writer_prunes_only_its_own_commit_markers(spark, tmp_path):
    commits.CommitLog(spark, str(tmp_path)).record(commits.Commit(1, 0))
    commit_log = commits.CommitLog(spark, str(tmp_path))
    for commit_number in range(2, 31):
        commit_log.record(commits.Commit(commit_number, commit_number))
    assert commit_log.latest() == (30, 30)
    assert sorted(int(path.name[:8]) for path in tmp_path.glob("_commits/0*")) == [
        1,
        *range(23, 31),
    ]
