"""Tests for exporting wide tables to CSV."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter

from fraudsieve.sources.tables import export_csv, write_table


def test_wide_scan_skips_whole_stage_codegen_during_export(
    spark, tmp_path, monkeypatch, capsys
):
    def uses_whole_stage_codegen() -> bool:
        wide_df.select("*").explain()
        return "*(1)" in capsys.readouterr().out

    def csv_spy(*args):
        codegen_states.append(uses_whole_stage_codegen())
        original_csv(*args)

    source_df = spark.range(20).selectExpr(*(f"id / {i} AS c{i}" for i in range(1, 75)))
    wide_df = write_table(source_df, f"{tmp_path}/wide")
    codegen_states = []
    original_csv = DataFrameWriter.csv
    monkeypatch.setattr(DataFrameWriter, "csv", csv_spy)
    exported_df = export_csv({"wide": wide_df}, f"{tmp_path}/reports")["wide"]
    assert codegen_states == [False] and uses_whole_stage_codegen()
    assert sorted(exported_df.collect()) == sorted(source_df.collect())
