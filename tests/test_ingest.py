"""Test CSV ingestion from disk: line numbering, quarantine and stable IDs."""

from __future__ import annotations

import csv
import gzip
import io
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fraudsieve import load_files
from fraudsieve.functions import csv_text
from fraudsieve.operators import joins, validation
from fraudsieve.plans.ingest import file_validation_report
from fraudsieve.session import create_small_df
from fraudsieve.sources.text_files import read_lines
from tests.comparison import assert_tables_equal, expected_result
from tests.made_up import CSV_FILES


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "in box"
    for name, lines in CSV_FILES.items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return input_dir


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_parses_random_csv_writer_output(spark):
    expected_by_field = {
        "1": "1.0",
        "-.5e1": "-5.0",
        "+2.": "2.0",
        " 7 ": "7.0",
        "": "None",
        "NA": "None",
    }
    expected_by_field |= dict.fromkeys(
        ["1,5", '3"', "1f", "e5", "-", "1 2", "nan"], "nan"
    )
    rng, lines, expected = random.Random(4), [], []
    for _ in range(2000):
        fields = rng.choices(
            list(expected_by_field), weights=[9, 9, 9, *[1] * 10], k=rng.randint(1, 6)
        )
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator="",
        ).writerow(fields)
        lines.append(buffer.getvalue())
        expected.append([expected_by_field[field] for field in fields])
    parsed_df = create_small_df(spark, zip(lines), "line string").select(
        csv_text.parse_numeric_line(F.col("line"))
    )
    assert [list(map(str, numbers)) for (numbers,) in parsed_df.collect()] == expected


def test_missing_file_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere.csv"):
        load_files(spark, str(tmp_path / "nowhere.csv"), str(tmp_path / "out"))


@pytest.mark.usefixtures("small_blocks")
def test_lines_are_numbered_across_partitions(spark, tmp_path, tmp_path_factory):
    work_dir = str(tmp_path_factory.mktemp("work"))
    text = "".join(f"line {line_no}\n" for line_no in range(1, 1501))
    (tmp_path / "long.csv").write_text(text)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(text.encode()))
    expected = [
        (name, line_no, f"line {line_no}")
        for name in ("long.csv", "packed.csv.gz")
        for line_no in range(1, 1501)
    ]
    assert sorted(read_lines(spark, str(tmp_path), work_dir).collect()) == expected
    assert (
        sorted(read_lines(spark, str(tmp_path / "long.csv"), work_dir).collect())
        == expected[:1500]
    )


def test_directory_is_ingested_once_with_stable_ids(spark, inbox, tmp_path):
    first_load = load_files(spark, str(inbox), str(tmp_path / "out"))
    payments_df = first_load.payments.select(
        "file_name", "line_no", "time_sec", "v1", "v28", "amount", "class_label"
    )
    assert sorted(payments_df.collect()) == [
        ("plain.csv", 2, 0.0, 1.5, None, 10.0, 0),
        ("plain.csv", 3, 0.0, 1.5, None, 10.0, 0),
        ("plain.csv", 6, 3600.0, 0.5, None, 100.0, 1),
        ("plain.csv", 7, -1.0, 70.0, None, None, 1),
        ("plain.csv", 8, None, None, None, None, 0),
        ("site a/marked+1.csv", 2, None, None, 0.5, -1.0, 1),
        ("site a/marked+1.csv", 4, None, None, None, -0.5, 0),
        ("site a/vendor.csv", 2, 82800.0, None, None, 5000.0, 1),
        ("site a/vendor.csv", 3, None, None, None, 0.01, 0),
    ]
    quarantined_rows = first_load.quarantine.collect()
    assert all(
        row.line_text == CSV_FILES[row.file_name][row.line_no - 1]
        for row in quarantined_rows
    )
    assert Counter(row.reason for row in quarantined_rows) == {
        "bad_shape": 3,
        "bad_number": 9,
        "bad_label": 3,
        "missing_column": 2,
        "repeated_column": 1,
    }

    original_ids = set(
        first_load.payments.select("file_name", "line_no", "txn_id").collect()
    )
    (inbox / "a_first_by_name.csv").write_text("Amount,Class\n3,1\n")
    second_load = load_files(spark, str(inbox), str(tmp_path / "out"))
    reloaded_ids = second_load.payments.select(
        "file_name", "line_no", "txn_id"
    ).collect()
    assert original_ids < set(reloaded_ids)
    assert (
        len(reloaded_ids)
        == len({row.txn_id for row in reloaded_ids})
        == len(original_ids) + 1
    )


def test_rerun_parses_only_new_and_changed_files(spark, tmp_path):
    def write_and_load_amounts(**files: str) -> list[float]:
        for name, text in files.items():
            (tmp_path / "in" / name).write_text(f"Amount,Class\n{text}\n")
            os.utime(tmp_path / "in" / name, (1000, 1000))
        result = load_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        assert result.quarantine.count() == 1
        return sorted(row.amount for row in result.payments.collect())

    (tmp_path / "in").mkdir()
    assert write_and_load_amounts(a="1,0\nbad", b="2,0") == [1, 2]
    # File "a" keeps its size and mtime, so it is treated as unchanged. Its stale amount proves it isn't reread.
    assert write_and_load_amounts(a="9,0\nbad", b="20,0", c="3,1") == [1, 3, 20]


def test_every_file_is_reported_as_accepted_or_rejected(spark, tmp_path):
    statuses = {
        "a.csv": "accepted",
        "_b.csv": "hidden_name",
        ".old/c.csv": "hidden_name",
        "empty.csv": "empty_file",
    }
    (tmp_path / "in" / ".old").mkdir(parents=True)
    for name in [*statuses, "_SUCCESS"]:
        (tmp_path / "in" / name).write_text(
            "" if name in ("empty.csv", "_SUCCESS") else "Amount,Class\n3,1\n"
        )
    result = load_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert dict(result.files.select("file_name", "status").collect()) == statuses
    assert {
        "a.csv": "accepted",
        **dict(result.quarantine.select("file_name", "reason").collect()),
    } == statuses
    single_file_result = load_files(
        spark, str(tmp_path / "in" / "_b.csv"), str(tmp_path / "alone")
    )
    assert single_file_result.quarantine.collect() == [
        ("_b.csv", None, "hidden_name", None)
    ]


def test_report_is_unchanged_when_headers_exceed_broadcast_threshold(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_tables_equal(
        file_validation_report(spark, awkward_dir),
        expected_result("file_validation_report", awkward_dir),
    )


def test_line_with_text_and_numeric_fields_is_split_once(spark, capsys):
    # Synthetic test data, including the malformed lines.
    csv_lines = [
        "note,txn_id,Amount,Class",
        f'"a,1",{2**62 + 1},"2.5",1',
        'b, "7" ,NA,0',
        "c,8,1f,0",
        "d,9,1,0,0",
    ]
    rows = [("own.csv", line_no, text) for line_no, text in enumerate(csv_lines, 1)]
    lines_df = create_small_df(
        spark, rows, "file_name string, line_no bigint, line_text string"
    )
    layout = validation.Layout(
        {"txn_id": "txn_id", "V1": "v1", "Amount": "amount", "Class": "class_label"}
    )
    validated_df = validation.validate_lines(
        lines_df, validation.inspect_files(lines_df, layout), layout
    )
    validated_df.explain("formatted")
    assert capsys.readouterr().out.count("split(") == 1
    actual = (
        validated_df.orderBy("line_no")
        .select("txn_id", "v1", "amount", "class_label", "verdict")
        .collect()
    )
    assert actual[:2] == [
        (2**62 + 1, None, 2.5, 1, "accepted"),
        (7, None, None, 0, "accepted"),
    ]
    assert [row.verdict for row in actual[2:]] == ["bad_number", "bad_shape"]
