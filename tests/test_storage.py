"""Tests for table storage: upserts, batch replays, mid-write crashes, and overwriting previous outputs."""

from __future__ import annotations

import json
import os
import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from fraudsieve.operators.features import Cutoffs
from fraudsieve.operators.split import StratifiedSplit
from fraudsieve.plans import (
    dashboards,
    investigation,
    preparation,
    sql_monitoring,
    upkeep,
)
from fraudsieve.plans.history import History
from fraudsieve.schema import MODEL_INPUTS
from fraudsieve.session import create_small_df
from fraudsieve.sources import scratch, tables
from fraudsieve.sources.commits import VersionedOutput
from fraudsieve.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from tests import made_up
from tests.comparison import assert_tables_equal, read_csv_rows, expected_result
from tests.faults import Stopped, crash_before_commit


def test_keyed_table_applies_upserts_and_deletes_and_cleans_up_only_its_own_parts(
    spark, tmp_path
):
    def open_table() -> KeyedTable:
        return KeyedTable(spark, str(tmp_path), "id bigint, value int", key=["id"])

    rng, expected, table = random.Random(2), {}, open_table()
    for position in range(13):
        changes = [
            (key, position, rng.random() < 0.3) for key in rng.sample(range(12), 4)
        ]
        table.merge(
            create_small_df(
                spark, changes, f"id bigint, value int, {TOMBSTONE_COLUMN} boolean"
            ),
            position,
        )
        expected |= {
            key: None if is_deleted else value for key, value, is_deleted in changes
        }
        if position == 0:
            table = open_table()
        if position in (2, 6, 12):
            assert dict(open_table().read().collect()) == {
                key: v for key, v in expected.items() if v is not None
            }
    part_ids = {int(path.name[-8:]) for path in tmp_path.glob("merge-*")}
    assert part_ids == {1, *range(4, 14)}


def test_uncommitted_batch_is_invisible_and_replay_is_idempotent(
    spark, tmp_path, monkeypatch
):
    def open_table() -> KeyedTable:
        return KeyedTable(spark, str(tmp_path), "id bigint, total bigint", key=["id"])

    open_table().add(
        create_small_df(spark, [(1, 10), (2, 20)], "id bigint, total bigint"),
        position=0,
    )
    second_batch_df = create_small_df(
        spark, [(2, 1), (3, 1)], "id bigint, total bigint"
    )
    crash_before_commit(monkeypatch, 2)
    with pytest.raises(Stopped):
        open_table().add(second_batch_df, position=1)
    assert dict(open_table().read().collect()) == {1: 10, 2: 20}
    for _ in range(2):
        open_table().add(second_batch_df, position=1)
    assert dict(open_table().read().collect()) == {1: 10, 2: 21, 3: 1}


@pytest.mark.parametrize(
    "job", [upkeep.upsert_current_scores, upkeep.incremental_daily_summary]
)
def test_batched_jobs_resume_with_different_batch_boundaries(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    crash_before_commit(monkeypatch, 2)
    with pytest.raises(Stopped):
        job(spark, awkward_dir, str(tmp_path), batches=5)
    assert_tables_equal(
        job(spark, awkward_dir, str(tmp_path), batches=2),
        expected_result(job.__name__, awkward_dir),
    )
    assert_tables_equal(
        job(spark, awkward_dir, str(tmp_path), batches=1),
        expected_result(job.__name__, awkward_dir),
    )


def test_label_merge_handles_out_of_order_and_duplicate_updates(
    spark, awkward_dir, tmp_path
):
    rows = made_up.generate_edge_case_tables()
    newest_first = sorted(
        rows["label_updates"], key=lambda row: row["reported_at"], reverse=True
    )
    for name, updates in [
        ("new", newest_first[:150]),
        ("old", newest_first[150:]),
        ("again", newest_first[100:200]),
    ]:
        data_dir = made_up.create_data_dir(
            tmp_path / name, transactions=rows["transactions"], label_updates=updates
        )
        merged_df = upkeep.merge_label_updates(
            spark, data_dir, str(tmp_path / "labels")
        )
    assert_tables_equal(merged_df, expected_result("merge_label_updates", awkward_dir))


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match=str(tmp_path)):
        output.current()
    with output.replacing() as first_version_dir:
        assert not output.exists()
    with pytest.raises(Stopped), output.replacing():
        raise Stopped
    assert output.current() == first_version_dir
    with output.replacing() as second_version_dir:
        assert second_version_dir != first_version_dir
    assert output.current() == second_version_dir


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [(1, 0.1 + 0.2, 'a, "b" | c'), (2**62, -1e-300, ""), (None, None, None)]
    df = create_small_df(spark, rows, "id bigint, value double, text string")
    exported = tables.export_csv(
        {"full": df, "empty": df.filter("id < 0")}, str(tmp_path)
    )
    assert set(exported["full"].collect()) == set(rows)
    assert exported["empty"].collect() == []
    assert [part.read_text() for part in (tmp_path / "empty").glob("*.csv")] == [
        "id,value,text\n"
    ]


def test_exports_overwrite_partial_output_and_preserve_row_order(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "top_100_alerts").mkdir()
    (tmp_path / "top_100_alerts" / "part-00007.csv").write_text("left,over\n")
    assert_tables_equal(
        dashboards.export_tables(spark, awkward_dir, str(tmp_path)),
        expected_result("export_tables", awkward_dir),
    )

    queue = read_csv_rows(tmp_path / "high_risk_alert_queue")
    assert [int(row["queue_rank"]) for row in queue] == list(range(1, len(queue) + 1))
    assert set(MODEL_INPUTS) < set(queue[0])
    assert read_csv_rows(tmp_path / "top_100_alerts") == queue[:100]
    hours = [
        int(row["hour_proxy"]) for row in read_csv_rows(tmp_path / "dashboard_hourly")
    ]
    assert hours == sorted(hours)


def test_feature_table_is_stored_with_cutoffs(spark, awkward_dir, tmp_path):
    preparation.build_feature_table(spark, awkward_dir, str(tmp_path))
    version_dir = VersionedOutput(spark, str(tmp_path)).current()
    assert spark.read.parquet(f"{version_dir}/features").columns == [
        "txn_id",
        "split",
        "class_label",
        *MODEL_INPUTS,
    ]
    assert Cutoffs.read(spark, version_dir) == History(spark, awkward_dir).cutoffs


def test_scored_table_is_stored_with_alert_queue_and_threshold(
    spark, awkward_dir, tmp_path
):
    scored_df = investigation.scored_transactions(spark, awkward_dir, str(tmp_path))
    version_dir = Path(VersionedOutput(spark, str(tmp_path)).current())
    threshold_metadata = json.loads((version_dir / "threshold.json").read_text())
    assert (
        expected_result("select_threshold", awkward_dir).to_pylist()[0].items()
        <= threshold_metadata.items()
    )
    assert (
        spark.read.parquet(str(version_dir / "alert_queue")).count()
        == scored_df.filter("alert_flag = 1").count()
        > 0
    )


def test_publishing_replaces_existing_table(spark, awkward_dir, tmp_path):
    spark.range(3).write.option("path", str(tmp_path / "old")).saveAsTable("published")
    spark.range(2).createOrReplaceTempView("published")
    sql_monitoring.sql_monitoring_report(
        spark, awkward_dir, os.path.relpath(tmp_path / "new one"), table="published"
    )
    assert (
        spark.table("published").count()
        == expected_result("scored_transactions", awkward_dir).num_rows
    )


def test_catalog_points_to_committed_data_after_report_crash(
    spark, awkward_dir, empty_dir, tmp_path, monkeypatch
):
    def run_report(data_dir: str) -> None:
        sql_monitoring.sql_monitoring_report(
            spark, data_dir, str(tmp_path), table="guarded"
        )

    def crash_on_second_slot(
        spark, name: str, path: str, original_publish=tables.publish_table
    ) -> None:
        if "slot-b" in path:
            raise Stopped
        original_publish(spark, name, path)

    run_report(empty_dir)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(tables, "publish_table", crash_on_second_slot)
        run_report(empty_dir)
    crash_before_commit(monkeypatch, 3)
    with pytest.raises(Stopped):
        run_report(awkward_dir)
    assert spark.table("guarded").count() == 0
    assert all(
        VersionedOutput(spark, str(tmp_path)).current() in file
        for file in spark.table("guarded").inputFiles()
    )


def test_report_jobs_reuse_saved_split_and_cutoffs(
    spark, awkward_dir, tmp_path, monkeypatch
):
    preparation.build_feature_table(spark, awkward_dir, str(tmp_path))
    for estimator_cls in (Cutoffs, StratifiedSplit):
        monkeypatch.setattr(estimator_cls, "fit", lambda _: pytest.fail("fitted again"))
    for job in (
        investigation.scored_transactions,
        sql_monitoring.sql_monitoring_report,
        dashboards.export_tables,
    ):
        assert_tables_equal(
            job(spark, awkward_dir, cutoffs_dir=str(tmp_path)),
            expected_result(job.__name__, awkward_dir),
        )


def test_shared_dir_does_not_fall_back_to_local_path_on_cluster():
    def create_stub_session(master: str, conf: dict):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_shared_dir(
            create_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///work/"})
        )
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(create_stub_session("yarn", {}))
