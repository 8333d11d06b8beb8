"""The cluster's shared working folder, named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fraudsieve.sources.storage import OwnFolders

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Falls back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fraudsieve-"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that it survives executor loss."""
    shared_dir = get_shared_dir(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


def get_application_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared directory."""
    return f"{get_shared_dir(spark)}/fraudsieve/{spark.sparkContext.applicationId}"


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory, for jobs that have no output directory."""
    return f"{get_application_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def work_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch directory path and delete the directory on exit."""
    owned_dirs = OwnFolders(spark)
    try:
        yield owned_dirs.claim(new_scratch_dir(spark, purpose))
    finally:
        owned_dirs.remove_all_but(set())
