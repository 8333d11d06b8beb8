"""Registry of jobs that can be run by name on a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fraudsieve.plans import (
    dashboards,
    evaluation,
    ingest,
    investigation,
    monitoring,
    preparation,
    sql_monitoring,
    training,
    upkeep,
)
from fraudsieve.streaming import bursts, feedback, payments, queue

_MODULES = (
    monitoring,
    ingest,
    preparation,
    training,
    investigation,
    evaluation,
    dashboards,
    sql_monitoring,
    upkeep,
    payments,
    queue,
    feedback,
    bursts,
)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        has_job_params
        and signature.return_annotation == "DataFrame"
        and not function.__name__.startswith("_")
    )


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public ``(spark, data_dir, ...) -> DataFrame`` functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }
