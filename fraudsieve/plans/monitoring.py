"""End-to-end pipeline that builds a model, threshold, alert queue and reports from labelled payments."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudsieve.functions.csv_text import NULL_TOKENS
from fraudsieve.functions.names import named
from fraudsieve.functions.rules import rule_flags
from fraudsieve.functions.triage import monitoring_mode
from fraudsieve.model.forest import DEFAULT_FOREST_SETTINGS, ForestSettings, FraudModel
from fraudsieve.model.inspection import impurity_importance
from fraudsieve.operators import evaluation, monitoring_sql, validation
from fraudsieve.operators.columns import (
    FURTHER_INPUT,
    DEFAULT_IGNORED_COLUMNS,
    InputColumn,
    assign_roles,
    get_canonical_name,
)
from fraudsieve.operators.ordering import with_row_number
from fraudsieve.operators.ranking import precision_recall_points
from fraudsieve.operators.reporting import headline_numbers, build_report_tables
from fraudsieve.operators.split import TEST, TRAIN, StratifiedSplit
from fraudsieve.operators.triage import (
    TRIAGE_COLUMNS,
    build_queue,
    triage,
    with_queue_rank,
)
from fraudsieve.plans.ingest import load_files_with_inferred_schema
from fraudsieve.plans.sql_monitoring import SCORED_TABLE
from fraudsieve.schema import FILE_COLUMNS, numeric_columns, raw_input_columns
from fraudsieve.session import run_concurrently, create_small_df
from fraudsieve.sources import storage
from fraudsieve.sources.scratch import checkpoint, new_scratch_dir
from fraudsieve.sources.tables import (
    export_csv,
    publishing,
    read_table,
    repartition_small_scan,
    write_table,
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class InputOptions:
    """Options for reading labelled payments.

    ``file_format`` is ``csv`` or ``parquet``; by default it is detected from magic bytes, not the file name.
    ``null_tokens`` are the CSV strings treated as null, in addition to an empty field. ``ignore`` lists
    numeric columns to exclude from the model inputs.
    """

    file_format: str | None = None
    null_tokens: Sequence[str] = NULL_TOKENS
    ignore: Collection[str] = DEFAULT_IGNORED_COLUMNS


class MonitoringRun(NamedTuple):
    """The output directory, main results and input column roles of a completed run."""

    folder: str
    model: FraudModel
    threshold: float
    scored: DataFrame
    queue: DataFrame
    reports: dict[str, DataFrame]
    columns: list[InputColumn]


def run_monitoring(
    spark: SparkSession,
    source: str | DataFrame,
    output_dir: str,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    table: str = SCORED_TABLE,
    options: InputOptions = InputOptions(),
) -> MonitoringRun:
    """Fit the model on the train split, tune the threshold on validation, then triage and report on test.

    ``source`` is a DataFrame or a path to Parquet or CSV data (see :func:`read_labelled`).
    The outputs replace those of the previous run in a single commit once all are written; the
    catalog ``table`` is updated last.
    """
    payments, columns = read_labelled(spark, source, f"{output_dir}/delivery", options)
    if excluded_columns := [column.delivered for column in columns if not column.name]:
        _log.warning(
            "These columns are left out of the model: %s", ", ".join(excluded_columns)
        )
    extra_inputs = sorted(
        column.name for column in columns if column.role == FURTHER_INPUT
    )
    split = StratifiedSplit.fit(payments)
    model = FraudModel.fit(split.train_rows(payments), settings, extra_inputs)

    with publishing(spark, output_dir, table, SCORED_TABLE) as version_dir:
        model.save(spark, f"{version_dir}/model")
        unscored = (
            split.assign(payments)
            .filter(F.col("split") != TRAIN)
            .withColumnRenamed("class_label", "actual_fraud")
        )
        held_out = write_table(
            model.score(repartition_small_scan(unscored)), f"{version_dir}/held_out"
        )
        sweep = checkpoint(evaluation.sweep_held_out(held_out))
        threshold = evaluation.choose_on_validation(sweep).first().threshold

        scored_path = f"{version_dir}/{SCORED_TABLE}"
        scored = write_table(
            triage(held_out.filter(F.col("split") == TEST), threshold, extra_inputs),
            scored_path,
        )
        ranking_tasks = (
            partial(build_queue, scored),
            partial(
                headline_numbers,
                split,
                model.preprocessing.cutoffs,
                held_out,
                threshold,
            ),
            partial(precision_recall_points, scored),
        )
        queue, summary, pr_curve = run_concurrently(
            spark, lambda task: task(), ranking_tasks
        )
        tables = {
            **build_report_tables(scored, queue, sweep, threshold),
            "feature_importance": impurity_importance(spark, model),
            "run_summary": summary,
            "classification_report": evaluation.build_classification_report(
                scored, threshold
            ),
            "confusion_matrix": evaluation.build_confusion_matrix(scored, threshold),
            "precision_recall_points": pr_curve,
            "input_columns": create_small_df(
                spark, columns, "delivered string, role string, name string"
            ).coalesce(1),
        }
        query_results = monitoring_sql.run_section_queries(
            spark, f"parquet.`{scored_path}`"
        )
        reports = export_csv(
            tables | {f"sql_{name}": df for name, df in query_results.items()},
            f"{version_dir}/reports",
        )
    return MonitoringRun(version_dir, model, threshold, scored, queue, reports, columns)


def read_labelled(
    spark: SparkSession,
    source: str | DataFrame,
    delivery_dir: str,
    options: InputOptions = InputOptions(),
) -> tuple[DataFrame, list[InputColumn]]:
    """Return the labelled payments (``txn_id``, ``class_label`` and all inputs) and the role of each column.

    Columns may use their table names or their CSV header names (``Time``, ``V1``, ``Amount``, ``Class``).
    Amount and label are required. Every other numeric column is also an input, and a signal if its name starts
    with a capital V. CSV files are validated and written to ``delivery_dir`` along with any quarantined rows.
    """
    if options.file_format not in (None, "csv", "parquet"):
        raise ValueError(
            f"The file format must be csv or parquet, not {options.file_format}"
        )
    if not isinstance(source, str):
        return _normalize_table(source, options)
    storage.require_path(spark, source)
    if (
        options.file_format == "parquet"
        or not options.file_format
        and storage.read_first_bytes(spark, source, 4) == b"PAR1"
    ):
        return _normalize_table(spark.read.parquet(source), options)
    load_result, columns = load_files_with_inferred_schema(
        spark, source, delivery_dir, options.null_tokens, options.ignore
    )
    if quarantined_count := load_result.quarantine.count():
        _log.warning(
            "%d lines or files of %s are left out; see the quarantine in %s",
            quarantined_count,
            source,
            delivery_dir,
        )
    return load_result.payments.drop("file_name", "line_no"), columns


def _normalize_table(
    table: DataFrame, options: InputOptions
) -> tuple[DataFrame, list[InputColumn]]:
    numeric_names = {
        *numeric_columns(table),
        *(name for name, dtype in table.dtypes if dtype == "boolean"),
    }
    is_usable = {
        name: name in numeric_names or get_canonical_name(name) not in (None, "txn_id")
        for name in table.columns
    }
    columns = assign_roles(is_usable, options.ignore)
    source_cols = {
        column.name: named(column.delivered) for column in columns if column.name
    }
    if len(source_cols) < sum(bool(column.name) for column in columns):
        raise ValueError(
            f"The input has a column under both its table name and its file name: {table.columns}"
        )
    for name in validation.REQUIRED_COLUMNS:
        if FILE_COLUMNS[name] not in source_cols:
            raise ValueError(
                f"The input has no {FILE_COLUMNS[name]} (or {name}) column; it has {table.columns}"
            )
    inputs = [
        *raw_input_columns(source_cols),
        *sorted(column.name for column in columns if column.role == FURTHER_INPUT),
    ]
    typed_cols = [
        F.nanvl(source_cols[name].cast("double"), F.lit(None)).alias(name)
        for name in inputs
    ]
    typed_cols.append(source_cols["class_label"].cast("int").alias("class_label"))
    if "txn_id" in source_cols:
        return (
            table.select(
                source_cols["txn_id"].cast("bigint").alias("txn_id"), *typed_cols
            ),
            columns,
        )
    # Number rows by content so that the IDs, and therefore the split, do not depend on row order or partitioning.
    typed_df = table.select(typed_cols)
    return (
        with_row_number(
            typed_df, [F.xxhash64(*typed_df.columns), *typed_df.columns], "txn_id"
        ),
        columns,
    )


def monitoring_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Run the full pipeline on the labelled history and return the model and rule results for each test payment."""
    source = read_table(spark, data_dir, "transactions")
    run = run_monitoring(
        spark, source, output_dir or new_scratch_dir(spark, "monitoring"), settings
    )
    return with_queue_rank(run.scored, run.queue).select(
        "txn_id",
        "actual_fraud",
        "amount",
        rule_flags()["rules_alert"].alias("rules_alert"),
        "fraud_probability",
        F.lit(run.threshold).alias("threshold"),
        monitoring_mode(F.lit(run.threshold)).alias("monitoring_mode"),
        *TRIAGE_COLUMNS,
        "queue_rank",
    )
