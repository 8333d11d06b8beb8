"""End-to-end tests for the monitoring pipeline, covering each input type, the output files and the CLI."""

from __future__ import annotations

import math
from pathlib import Path

import pytest

from fraudsieve import ForestSettings, InputOptions, cli, run_monitoring
from fraudsieve.catalog import jobs
from fraudsieve.operators.monitoring_sql import SECTIONS
from fraudsieve.plans import monitoring
from fraudsieve.schema import model_inputs
from fraudsieve.sources.commits import VersionedOutput
from tests.brute_force import roc_auc
from tests.comparison import read_csv_rows, expected_result


def read_reports(spark, output_dir: Path) -> dict[str, list[dict]]:
    reports_dir = Path(VersionedOutput(spark, str(output_dir)).current(), "reports")
    return {path.name: read_csv_rows(path) for path in reports_dir.iterdir()}


@pytest.fixture
def command(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_model_outperforms_rules_and_reports_are_consistent(
    spark, sample_dir, tmp_path
):
    result_pdf = (
        monitoring.monitoring_run(
            spark, sample_dir, str(tmp_path), ForestSettings(trees=40)
        )
        .toArrow()
        .to_pandas()
    )
    test_pdf = (
        expected_result("all_screened", sample_dir).to_pandas().query("split == 'test'")
    )
    assert sorted(
        zip(result_pdf.txn_id, result_pdf.actual_fraud, result_pdf.rules_alert)
    ) == sorted(zip(test_pdf.txn_id, test_pdf.class_label, test_pdf.rules_alert))
    (threshold,) = set(result_pdf.threshold)
    assert (result_pdf.alert_flag == (result_pdf.fraud_probability >= threshold)).all()

    reports = read_reports(spark, tmp_path)
    assert len(reports) == 13 + 5 + len(SECTIONS) and all(reports.values())
    (summary,) = reports["run_summary"]
    assert float(summary["threshold"]) == threshold
    assert float(summary["test_roc_auc"]) == pytest.approx(
        roc_auc(result_pdf.actual_fraud, result_pdf.fraud_probability)
    )
    assert float(summary["test_roc_auc"]) >= 0.8
    rules_metrics, model_metrics = reports["rules_vs_model"]
    assert float(model_metrics["f1"]) > float(rules_metrics["f1"]) > 0
    assert int(model_metrics["alerts_generated"]) == result_pdf.alert_flag.sum()
    queue_pdf = result_pdf.dropna(subset="queue_rank").sort_values("queue_rank")
    assert [int(row["txn_id"]) for row in reports["high_risk_alert_queue"]] == list(
        queue_pdf.txn_id
    )
    assert sum(
        int(row["transactions"]) for row in reports["sql_hourly_breakdown"]
    ) == len(result_pdf)
    assert spark.table("scored_transactions").count() == len(result_pdf)


def test_csv_without_time_column_runs_and_failed_rerun_preserves_outputs(
    spark, command, tmp_path, monkeypatch, caplog
):
    lines = [
        f"{math.sin(n):.4f},shop,{n % 90},{int(math.sin(n) > 0.9)}" for n in range(500)
    ]
    input_path = tmp_path / "payments.csv"
    output_dir = tmp_path / "out"
    input_path.write_text(
        "\n".join(['"V1","Vendor","Amount","Class"', *lines, "cut,short"])
    )
    assert "Rules baseline" in command("monitor", input_path, output_dir, "--trees", 5)
    assert "1 lines or files of" in caplog.text
    reports = read_reports(spark, output_dir)
    assert reports["run_summary"][0]["total_rows"] == "500"
    assert [row["hour_proxy"] for row in reports["dashboard_hourly"]] == ["0"]
    assert {row["feature"] for row in reports["feature_importance"]} == set(
        model_inputs(["v1", "amount"])
    )
    assert float(reports["run_summary"][0]["test_roc_auc"]) > 0.95

    def fail_export(*_):
        raise OSError("stopped by the test")

    monkeypatch.setattr(monitoring, "export_csv", fail_export)
    rerun_df = spark.range(200).selectExpr("id AS Amount", "id % 2 AS Class")
    with pytest.raises(OSError, match="stopped by the test"):
        run_monitoring(spark, rerun_df, str(output_dir), ForestSettings(trees=2))
    assert read_reports(spark, output_dir) == reports
    assert spark.table("scored_transactions").count() == len(
        reports["scored_test_transactions"]
    )


def test_supports_custom_signals_features_ids_and_null_tokens(
    spark, command, tmp_path, caplog
):
    def make_csv_line(n: int) -> str:
        nullable_value = ("nan", "N/A", "-999", "", n % 7)[min(n % 9, 4)]
        return f"{2**62 + n},{nullable_value},{n % 50},{int(n % 10 == 0)},{n % 10},{math.cos(n)!r},shop {n},{n},{n % 3}"

    input_path = tmp_path / "p.txt"
    header = (
        "txn_id,V29,amount,class_label,device age,Velocity,Vendor,account_id,status"
    )
    input_path.write_text("\n".join([header, *map(make_csv_line, range(400))]))
    command(
        "monitor",
        input_path,
        tmp_path / "out",
        "--trees",
        20,
        "--null-tokens",
        "nan",
        "N/A",
        "-999",
    )
    assert (
        "left out of the model: Vendor, account_id" in caplog.text
        and "quarantine" not in caplog.text
    )

    reports = read_reports(spark, tmp_path / "out")
    features = [*model_inputs(["v29", "Velocity", "amount"]), "device_age", "status_"]
    assert {"v29_extreme", "Velocity_extreme"} < set(features)
    assert set(features) == {row["feature"] for row in reports["feature_importance"]}
    assert reports["feature_importance"][0]["feature"] == "device_age"
    assert reports["run_summary"][0]["total_rows"] == "400"
    assert {row["delivered"]: row["role"] for row in reports["input_columns"]}[
        "Vendor"
    ] == "left out: not numeric"
    for row in spark.table("scored_transactions").select("txn_id", *features).collect():
        n = row.txn_id - 2**62
        assert (row.Velocity, row.device_age, row.v29) == (
            math.cos(n),
            n % 10,
            n % 7 if n % 9 >= 4 else None,
        )


def test_read_labelled_assigns_roles_to_numeric_columns(spark, tmp_path):
    columns = [
        "id AS V1",
        "id AS V29",
        "double('nan') AS `a.b`",
        "id AS split",
        "'x' AS Vendor",
        "id AS batch",
    ]
    spark.range(3).selectExpr(*columns, "id AS Amount", "0 AS Class").write.parquet(
        str(tmp_path / "table.csv")
    )
    payments_df, input_columns = monitoring.read_labelled(
        spark, str(tmp_path / "table.csv"), "", InputOptions(ignore=["batch"])
    )
    assert payments_df.columns == [
        "v1",
        "v29",
        "amount",
        "a_b",
        "split_",
        "class_label",
        "txn_id",
    ]
    assert [column.delivered for column in input_columns if not column.name] == [
        "Vendor",
        "batch",
    ]
    assert payments_df.first().a_b is None
    with pytest.raises(ValueError, match="csv or parquet"):
        monitoring.read_labelled(
            spark, str(tmp_path), "", InputOptions(file_format="orc")
        )


@pytest.mark.parametrize(
    ("present", "missing"), [("Amount", "class_label"), ("class_label", "amount")]
)
def test_error_names_missing_column(spark, tmp_path, present, missing):
    with pytest.raises(ValueError, match=f"no {missing}"):
        run_monitoring(spark, spark.range(3).toDF(present), str(tmp_path))


def test_cli_exits_with_clear_error_on_invalid_input(command, tmp_path):
    with pytest.raises(SystemExit, match="does not exist: .*absent.csv"):
        command("monitor", tmp_path / "absent.csv", tmp_path / "out")
    (tmp_path / "unlabelled.csv").write_text("Time,Amount\n1,2\n")
    with pytest.raises(SystemExit, match="Class column"):
        command("monitor", tmp_path / "unlabelled.csv", tmp_path / "out")


def test_cli_lists_jobs_and_shows_or_saves_results(
    spark, command, awkward_dir, tmp_path
):
    assert [line.split()[0] for line in command("list").splitlines()] == list(jobs())
    assert "Critical" in command("run", "risk_band_summary", awkward_dir)
    command("run", "confusion_matrix", awkward_dir, "--save", tmp_path / "cells")
    assert spark.read.parquet(str(tmp_path / "cells")).count() == 4
    with pytest.raises(SystemExit, match="takes no --model-dir"):
        command("run", "confusion_matrix", awkward_dir, "--model-dir", tmp_path)
