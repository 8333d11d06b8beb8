"""Incremental ingestion of the input files that a job has not yet processed."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudsieve.session import create_small_df
from fraudsieve.sources.keyed_table import KeyedTable
from fraudsieve.sources.tables import read_table, table_path

FILES_AT_ONCE = 5000

_FILES_SCHEMA = "modified bigint, path string, size bigint"


class IncrementalFileSource:
    """An incremental reader for one input table that tracks processed files under the job's ``folder``."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str, folder: str):
        self._spark = spark
        self._data_dir = data_dir
        self._name = name
        self._taken = KeyedTable(
            spark, f"{folder}/taken/{name}", _FILES_SCHEMA, key=["path"]
        )

    def new_rows(self) -> Iterator[DataFrame]:
        """Yield the rows of new and modified files, oldest first, in batches of at most ``FILES_AT_ONCE`` files.

        Files are marked as processed only when the caller requests the next batch. An interrupted batch is
        replayed (at-least-once delivery), so the caller must be idempotent. Row timestamps are not used.
        """
        path = table_path(self._spark, self._data_dir, self._name)
        listing_df = self._spark.read.load(
            path, "binaryFile", recursiveFileLookup=True
        ).selectExpr(
            "unix_millis(modificationTime) AS modified",
            "_metadata.file_path AS path",
            "length AS size",
        )
        # Open the table after listing, so that its file index includes every listed file.
        source_df = read_table(self._spark, self._data_dir, self._name)
        while (
            files := listing_df.subtract(self._taken.read())
            .orderBy("modified", "path")
            .take(FILES_AT_ONCE)
        ):
            yield source_df.filter(
                F.col("_metadata.file_path").isin([file.path for file in files])
            )
            self._taken.merge(create_small_df(self._spark, files, _FILES_SCHEMA))
            if len(files) < FILES_AT_ONCE:
                return
