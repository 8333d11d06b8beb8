"""Ingestion of input CSV files."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudsieve.operators import validation
from fraudsieve.operators.columns import InputColumn, assign_roles
from fraudsieve.operators.features import add_file_features
from fraudsieve.operators.joins import join_lookup
from fraudsieve.operators.validation import STANDARD_LAYOUT, Layout
from fraudsieve.plans.history import History
from fraudsieve.schema import AMOUNT_FLAGS
from fraudsieve.session import create_small_df
from fraudsieve.sources.commits import VersionedOutput
from fraudsieve.sources.scratch import new_scratch_dir, work_folder
from fraudsieve.sources.tables import read_table, write_table
from fraudsieve.sources.text_files import list_input_files, read_lines

_FILE_NUMBERS_SCHEMA = "file_name string, file_no bigint"


class LoadResult(NamedTuple):
    """The tables written by a load.

    ``payments`` holds the accepted lines as typed rows. ``quarantine`` holds each rejected data line with
    its raw text and ``reason``, plus a file-level row for each empty or hidden file.
    ``files`` lists every file with its header and ``status``.
    """

    payments: DataFrame
    quarantine: DataFrame
    files: DataFrame


def load_files(
    spark: SparkSession,
    source: str | DataFrame,
    output_dir: str,
    layout: Layout = STANDARD_LAYOUT,
) -> LoadResult:
    """Validate and load a CSV file, a directory of CSV files, or a DataFrame of their lines.

    Every file is either loaded or rejected. A rerun replaces the previous load in full, so lines are never
    duplicated, but only new and changed files are parsed. File numbers, and therefore payment IDs, are
    stable across runs.
    """
    if not isinstance(source, str):
        return _load_lines(spark, source, output_dir, layout)
    listing = _with_layout_version(list_input_files(spark, source), layout)
    unchanged = None
    output = VersionedOutput(spark, output_dir)
    if (
        output.exists()
        and "version"
        in (previous_files := spark.read.parquet(f"{output.current()}/files")).columns
    ):
        unchanged = previous_files.join(listing, ["file_name", "version"], "left_semi")
        listing = listing.join(unchanged, "file_name", "left_anti")
    with work_folder(spark, "lines") as work_dir:
        return _load_lines(
            spark,
            read_lines(spark, source, work_dir, listing),
            output_dir,
            layout,
            listing,
            unchanged,
        )


def load_files_with_inferred_schema(
    spark: SparkSession,
    path: str,
    output_dir: str,
    null_tokens: Sequence[str],
    ignore: Collection[str],
) -> tuple[LoadResult, list[InputColumn]]:
    """Load files like :func:`load_files`, but infer the numeric columns and also return each column's role."""
    listing = list_input_files(spark, path)
    with work_folder(spark, "lines") as work_dir:
        lines = read_lines(spark, path, work_dir, listing)
        if not (
            columns := assign_roles(
                validation.infer_numeric_columns(lines, null_tokens), ignore
            )
        ):
            raise ValueError(
                f"No file in {path} has a header with an Amount and a Class column and no repeated name"
            )
        layout = Layout(
            {column.delivered: column.name for column in columns if column.name},
            null_tokens,
        )
        return (
            _load_lines(
                spark, lines, output_dir, layout, _with_layout_version(listing, layout)
            ),
            columns,
        )


def _with_layout_version(listing: DataFrame, layout: Layout) -> DataFrame:
    """Append a layout hash to each file's version, since a different layout yields different rows."""
    return listing.withColumn(
        "version", F.concat_ws(" ", "version", F.md5(F.lit(repr(layout))))
    )


def _load_lines(
    spark: SparkSession,
    lines: DataFrame,
    output_dir: str,
    layout: Layout,
    listing: DataFrame | None = None,
    unchanged: DataFrame | None = None,
) -> LoadResult:
    """Validate and write the ``lines`` of the files in ``listing``, and carry over the ``unchanged`` files."""
    output = VersionedOutput(spark, output_dir)
    if output.exists():
        existing_numbers = spark.read.schema(_FILE_NUMBERS_SCHEMA).parquet(
            f"{output.current()}/file_numbers"
        )
    else:
        existing_numbers = create_small_df(spark, [], _FILE_NUMBERS_SCHEMA)

    with output.replacing() as version_dir:
        inspected = validation.inspect_files(lines, layout)
        if listing is not None:
            listed_files = listing.withColumnRenamed("status", "if_unread").join(
                inspected, "file_name", "left"
            )
            unread_files = listed_files.filter("status IS NULL").selectExpr(
                "file_name", "if_unread AS verdict"
            )
            inspected = listed_files.withColumn(
                "status", F.coalesce("status", "if_unread")
            ).drop("if_unread")
        file_numbers = write_table(
            validation.assign_file_numbers(inspected, existing_numbers),
            f"{version_dir}/file_numbers",
        )
        files = inspected.join(file_numbers, "file_name")
        files = write_table(
            files if unchanged is None else files.unionByName(unchanged),
            f"{version_dir}/files",
        )
        validated = validation.validate_lines(lines, files, layout)
        if "txn_id" not in layout.targets:
            validated = validated.withColumn("txn_id", validation.payment_id())
        if listing is not None:
            validated = validated.unionByName(unread_files, allowMissingColumns=True)
        outcomes = _project_by_outcome(validated, layout)
        if unchanged is not None:
            previous_lines = spark.read.schema(outcomes.schema).parquet(
                f"{output.current()}/lines"
            )
            outcomes = outcomes.unionByName(
                join_lookup(
                    previous_lines, unchanged[["file_name"]], ["file_name"], "line_no"
                )
            )
        # Use a single write partitioned by outcome so that each line is parsed only once.
        stored_lines = write_table(outcomes, f"{version_dir}/lines", "outcome")
    return LoadResult(
        stored_lines.filter("outcome = 'accepted'").drop(
            "reason", "line_text", "outcome"
        ),
        stored_lines.filter("outcome = 'quarantined'").select(
            "file_name", "line_no", "reason", "line_text"
        ),
        files,
    )


def _project_by_outcome(validated: DataFrame, layout: Layout) -> DataFrame:
    is_accepted = f"verdict = '{validation.ACCEPTED}'"
    return validated.selectExpr(
        "file_name",
        "line_no",
        *(
            f"if({is_accepted}, `{name}`, NULL) AS `{name}`"
            for name in dict.fromkeys(["txn_id", *layout.targets])
        ),
        f"if({is_accepted}, NULL, verdict) AS reason",
        f"if({is_accepted}, NULL, line_text) AS line_text",
        f"if({is_accepted}, 'accepted', 'quarantined') AS outcome",
    )


def load_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the input files into one typed payment table, quarantining invalid files and lines."""
    lines = read_table(spark, data_dir, "txn_file_lines")
    return load_files(
        spark, lines, output_dir or new_scratch_dir(spark, "delivery")
    ).payments


def file_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accepted and rejected input files and lines, with rejection reasons."""
    lines = read_table(spark, data_dir, "txn_file_lines")
    files = validation.inspect_files(lines)
    return validation.build_file_report(files, validation.validate_lines(lines, files))


def partial_schema_features(
    spark: SparkSession, data_dir: str, cutoffs_dir: str | None = None
) -> DataFrame:
    """Compute features for accepted lines using the history's cutoffs, even if time or signal columns are missing."""
    history = History(spark, data_dir, cutoffs_dir)
    lines = history.table("txn_file_lines")
    validated = validation.validate_lines(lines, validation.inspect_files(lines))
    return add_file_features(
        validated.filter(F.col("verdict") == validation.ACCEPTED), history.cutoffs
    ).select(
        "file_name",
        "line_no",
        "log_amount",
        *AMOUNT_FLAGS,
        "hour_proxy",
        "is_night_proxy",
        "extreme_v_count",
        "pca_anomaly_score",
    )
