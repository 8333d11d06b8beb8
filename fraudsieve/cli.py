"""Command-line interface."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from fraudsieve.catalog import jobs
from fraudsieve.model.forest import DEFAULT_FOREST_SETTINGS, ForestSettings
from fraudsieve.plans.ingest import load_files
from fraudsieve.plans.monitoring import InputOptions, run_monitoring
from fraudsieve.session import build_session

_JOB_FOLDERS = {
    "output_dir": "where a job that stores tables keeps them",
    "model_dir": "where a job that uses the forest finds or saves it",
    "cutoffs_dir": "a saved model or feature table, whose cutoffs and split a job takes instead of fitting",
}
_FOREST_OPTIONS = ("trees", "max_depth", "min_leaf_rows", "max_training_rows")
_SUMMARY_REPORTS = ("classification_report", "rules_vs_model")


def _to_cli_flag(parameter: str) -> str:
    return "--" + parameter.replace("_", "-")


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in jobs().items():
        print(f"{name:<30}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = jobs()[options.name]
    dir_kwargs = {
        name: path for name in _JOB_FOLDERS if (path := getattr(options, name))
    }
    for name in dir_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise ValueError(f"{options.name} takes no {_to_cli_flag(name)}")
    result = job(build_session(), options.data_dir, **dir_kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=False)


def _run_load(options: argparse.Namespace) -> None:
    result = load_files(build_session(), options.source, options.output_dir)
    print(f"{result.payments.count():,} payments accepted")
    result.quarantine.groupBy("reason").count().show(truncate=False)


def _run_monitor(options: argparse.Namespace) -> None:
    spark = build_session()
    source = spark.table(options.source) if options.table else options.source
    settings = ForestSettings(
        **{name: getattr(options, name) for name in _FOREST_OPTIONS}
    )
    input_options = InputOptions(options.format, options.null_tokens, options.ignore)
    run = run_monitoring(
        spark, source, options.output_dir, settings, options=input_options
    )
    run.reports["run_summary"].show(vertical=True, truncate=False)
    for name in _SUMMARY_REPORTS:
        run.reports[name].show(truncate=False)
    print(f"Outputs are in {run.folder}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "fraudsieve", description="Fraud scoring, alert triage and monitoring on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    monitor = commands.add_parser(
        "monitor",
        help="train, choose a threshold, build the queue and write all reports",
    )
    monitor.add_argument("source", help="labelled payments: a CSV or Parquet path")
    monitor.add_argument("output_dir")
    monitor.add_argument(
        "--table", action="store_true", help="the source is the name of a catalog table"
    )
    monitor.add_argument(
        "--format",
        choices=("csv", "parquet"),
        help="by default the first bytes of a file tell",
    )
    monitor.add_argument(
        "--null-tokens",
        nargs="*",
        default=InputOptions.null_tokens,
        help="spellings of no value",
    )
    monitor.add_argument(
        "--ignore",
        nargs="*",
        default=InputOptions.ignore,
        help="numeric columns that are no inputs",
    )
    for name in _FOREST_OPTIONS:
        monitor.add_argument(
            _to_cli_flag(name), type=int, default=getattr(DEFAULT_FOREST_SETTINGS, name)
        )
    monitor.set_defaults(action=_run_monitor)

    load = commands.add_parser(
        "load", help="validate CSV files and store them as a typed table"
    )
    load.add_argument("source", help="a CSV file or a folder of them")
    load.add_argument("output_dir")
    load.set_defaults(action=_run_load)

    run = commands.add_parser("run", help="run one job on a data folder")
    run.add_argument(
        "name", choices=jobs(), metavar="name", help="a job, as shown by 'list'"
    )
    run.add_argument("data_dir")
    for name, help_text in _JOB_FOLDERS.items():
        run.add_argument(_to_cli_flag(name), help=help_text)
    run.add_argument(
        "--save",
        help="write the result as Parquet to this new path, instead of showing its first rows",
    )
    run.add_argument("--rows", type=int, default=20, help="how many rows to show")
    run.set_defaults(action=_run_job)

    commands.add_parser("list", help="show the jobs").set_defaults(action=_list_jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, exiting with a one-line error message on a missing path or invalid input."""
    options = _build_parser().parse_args(argv)
    try:
        options.action(options)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"fraudsieve: {error}") from error
