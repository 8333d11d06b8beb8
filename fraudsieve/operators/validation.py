"""Validate input CSV files, given as rows of ``file_name``, ``line_no`` and ``line_text``.

Each header is parsed once to find the positions of the known columns. Data lines are then parsed
in parallel across partitions, so a file is never collected into one task, regardless of its size.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudsieve.functions import csv_text
from fraudsieve.functions.barrier import with_codegen_barrier, with_pushdown_barrier
from fraudsieve.functions.numeric import safe_divide
from fraudsieve.operators.columns import get_canonical_name
from fraudsieve.operators.joins import join_lookup
from fraudsieve.operators.ordering import with_row_number
from fraudsieve.schema import FILE_COLUMNS, signal_columns
from fraudsieve.sources.scratch import checkpoint

ACCEPTED = "accepted"
LINE_ERRORS = ("bad_shape", "bad_number", "bad_label")
REQUIRED_COLUMNS = ("Amount", "Class")

MAX_COLUMNS = 2000
MAX_UNPARSEABLE_RATIO = 0.01

# Payment IDs are computed as file_no * _IDS_PER_FILE + line_no.
_IDS_PER_FILE = 2**36


@dataclass(frozen=True)
class Layout:
    """Mapping from CSV header names to table columns, plus the tokens parsed as null besides the empty string."""

    columns: Mapping[str, str]
    null_tokens: Sequence[str] = csv_text.NULL_TOKENS

    @property
    def targets(self) -> list[str]:
        """The target table columns, with the label last."""
        return [
            *dict.fromkeys(
                name for name in self.columns.values() if name != "class_label"
            ),
            "class_label",
        ]

    def has_any(self, *targets: str) -> Column:
        """Check whether a file has any of the given target columns, based on its ``positions``."""
        indices = (index for index, name in enumerate(self.targets) if name in targets)
        return F.expr(
            " OR ".join(f"positions[{index}] > 0" for index in indices) or "false"
        )


STANDARD_LAYOUT = Layout(FILE_COLUMNS)


def _headers(lines_df: DataFrame) -> DataFrame:
    names = csv_text.parse_text_line(csv_text.clean_line(F.col("header")))
    return (
        lines_df.filter("line_no = 1")
        .selectExpr("file_name", "line_text AS header")
        .withColumn("names", names)
    )


def _data_lines(lines_df: DataFrame) -> tuple[DataFrame, Column]:
    cleaned_line = csv_text.clean_line(F.col("line_text"))
    return (
        lines_df.filter((F.col("line_no") != 1) & (F.trim(cleaned_line) != "")),
        cleaned_line,
    )


def inspect_files(lines_df: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Return one row per file with its ``header``, ``status``, ``field_count`` and known column ``positions``.

    Positions are 1-based and listed in the order of the layout's ``targets``; 0 marks a missing column.
    """
    target_indices = {
        name: layout.targets.index(target) for name, target in layout.columns.items()
    }
    index_map = F.from_json(F.lit(json.dumps(target_indices)), "map<string, int>")
    headers_df = _headers(lines_df).withColumn(
        "filled", F.transform("names", lambda name: index_map[name])
    )
    positions = F.expr(
        f"transform(sequence(0, {len(layout.targets) - 1}), at -> int(array_position(filled, at)))"
    )
    has_required_cols = layout.has_any("amount") & layout.has_any("class_label")
    duplicate_checks = (
        F.size(F.array_distinct(arr)) < F.size(arr)
        for arr in (F.col("names"), F.array_compact("filled"))
    )
    status = (
        F.when(~has_required_cols.eqNullSafe(True), "missing_column")
        .when(F.greatest(*duplicate_checks), "repeated_column")
        .otherwise(ACCEPTED)
    )
    files_df = (
        lines_df.select("file_name")
        .distinct()
        .join(headers_df.withColumn("positions", positions), "file_name", "left")
    )
    return checkpoint(
        files_df.select(
            "file_name",
            "header",
            status.alias("status"),
            F.size("names").alias("field_count"),
            "positions",
        )
    )


def infer_numeric_columns(
    lines_df: DataFrame, null_tokens: Sequence[str]
) -> dict[str, bool]:
    """Map each header name to whether its column is numeric, using the files that have an amount and a label.

    Standard columns are numeric, as is ``txn_id`` if it is an integer throughout every file. Any other column is
    numeric unless over ``MAX_UNPARSEABLE_RATIO`` of its values fail to parse. Lines with an unparseable value in
    a numeric column later fail validation.
    """
    required_cols = {name: FILE_COLUMNS[name] for name in REQUIRED_COLUMNS}
    files_df = inspect_files(
        lines_df,
        Layout(required_cols | {name: name for name in required_cols.values()}),
    )
    names = csv_text.parse_text_line(csv_text.clean_line(F.col("header"))).alias(
        "names"
    )
    headers_df = files_df.filter(F.col("status") == ACCEPTED).select("file_name", names)
    header_counts = dict(
        headers_df.select(F.explode("names"))
        .groupBy("col")
        .count()
        .take(MAX_COLUMNS + 1)
    )
    if len(header_counts) > MAX_COLUMNS:
        raise ValueError(f"The files have more than {MAX_COLUMNS} different columns")
    if not (
        cols_to_infer := [
            name
            for name in header_counts
            if get_canonical_name(name) in (None, "txn_id")
        ]
    ):
        return dict.fromkeys(sorted(header_counts), True)

    data_df, cleaned_line = _data_lines(lines_df)
    indices = F.array_compact(
        F.transform(
            "names", lambda name, index: F.when(name.isin(cols_to_infer), index)
        )
    )
    fields, index = F.col("fields"), F.col("place")
    # Comparing the first field is almost always enough to rule out a repeated header.
    first_field_differs = csv_text.field_text(F.get(fields, 0)) != F.get("names", 0)
    cells_df = (
        join_lookup(
            data_df,
            headers_df.withColumn("places", indices),
            ["file_name"],
            spread_by="line_no",
        )
        .withColumn(
            "fields", with_pushdown_barrier(csv_text.split_fields(cleaned_line))
        )
        .filter("size(fields) = size(names)")
        .filter(
            first_field_differs
            | (F.transform(fields, csv_text.field_text) != F.col("names"))
        )
        .withColumn("place", F.explode("places"))
        .select(
            F.get("names", index).alias("names"),
            csv_text.field_text(F.get(fields, index)).alias("texts"),
        )
    )
    parsed_id = F.coalesce(
        F.col("texts").try_cast("bigint").cast("double"), F.lit(float("nan"))
    )
    value = F.when(F.col("names") == "txn_id", parsed_id).otherwise(
        csv_text.parse_number(F.col("texts"), null_tokens)
    )
    error_ratios = dict(
        cells_df.groupBy("names")
        .agg(safe_divide(F.count_if(F.isnan(value)), F.count(value)))
        .collect()
    )
    is_numeric = {
        name: error_ratios.get(name, 0) <= MAX_UNPARSEABLE_RATIO
        for name in sorted(header_counts)
    }
    if "txn_id" in is_numeric:
        is_numeric["txn_id"] = (
            not error_ratios.get("txn_id")
            and header_counts["txn_id"] == headers_df.count()
        )
    return is_numeric


def validate_lines(
    lines_df: DataFrame, files_df: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Return each data line with its ``verdict`` and typed values, which are only valid for ``accepted`` lines.

    The verdict is the file's status if the file was rejected, or else the first of ``LINE_ERRORS`` that applies.
    Headers and blank lines are skipped. Extra columns in ``files_df`` are passed through.
    """
    data_df, cleaned_line = _data_lines(lines_df)
    known_fields = F.transform(
        "positions", lambda position: F.get("fields", position - 1)
    )
    input_cols = {
        name: F.expr(f"values[{index}]") for index, name in enumerate(layout.targets)
    }
    label = input_cols.pop("class_label")
    if "txn_id" in input_cols:
        # Parse the ID as bigint, since large IDs would lose precision as doubles.
        id_index = F.col("positions")[layout.targets.index("txn_id")] - 1
        input_cols["txn_id"] = csv_text.field_text(F.get("fields", id_index)).try_cast(
            "bigint"
        )
    verdict = (
        F.when(F.col("status") != ACCEPTED, F.col("status"))
        .when(~F.size("fields").eqNullSafe(F.col("field_count")), "bad_shape")
        .when(csv_text.any_invalid(F.slice("values", 1, len(input_cols))), "bad_number")
        .when(label.isin(0.0, 1.0), ACCEPTED)
        .otherwise("bad_label")
    )
    fields = F.when(F.col("status") == ACCEPTED, csv_text.split_fields(cleaned_line))
    return (
        join_lookup(
            data_df, files_df.drop("header"), ["file_name"], spread_by="line_no"
        )
        .withColumn("fields", with_pushdown_barrier(fields))
        .withColumn("known", with_pushdown_barrier(known_fields))
        .withColumn(
            "values",
            with_pushdown_barrier(
                csv_text.parse_numbers(F.col("known"), layout.null_tokens)
            ),
        )
        .withColumns(
            {
                "verdict": with_codegen_barrier(verdict),
                "has_time": layout.has_any("time_sec"),
                "has_signals": layout.has_any(*signal_columns(layout.targets)),
                **input_cols,
                "class_label": (label == 1).cast("int"),
            }
        )
        .drop("status", "field_count", "positions", "fields", "known", "values")
    )


def build_file_report(files_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Return each file's status and its data line counts by verdict."""
    is_accepted = F.col("verdict") == ACCEPTED
    counts_df = validated_df.groupBy("file_name").agg(
        F.count("*").alias("data_lines"),
        *(F.count_if(F.col("verdict") == error).alias(error) for error in LINE_ERRORS),
        F.count_if(is_accepted).alias("accepted_lines"),
        F.count_if(is_accepted & (F.col("class_label") == 1)).alias("frauds"),
    )
    return (
        files_df.select("file_name", "status")
        .join(counts_df, "file_name", "left")
        .fillna(0)
    )


def assign_file_numbers(files_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Return the existing (``file_name``, ``file_no``) pairs plus new files, numbered sequentially in name order."""
    offset = known_df.agg(F.max("file_no")).first()[0] or 0
    new_df = files_df.select("file_name").join(known_df, "file_name", "left_anti")
    return known_df.union(
        with_row_number(new_df, ["file_name"], "new_no").select(
            "file_name", F.col("new_no") + offset
        )
    )


def payment_id() -> Column:
    """Build an ID from ``file_no`` and ``line_no``. Unlike a 64-bit hash, it stays unique over billions of lines."""
    in_range = F.abs("line_no") < _IDS_PER_FILE // 2
    overflow_error = F.raise_error(F.concat(F.lit("Too many lines in "), "file_name"))
    return F.when(
        in_range, F.col("file_no") * _IDS_PER_FILE + F.col("line_no")
    ).otherwise(overflow_error)
