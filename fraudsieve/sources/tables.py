"""Batch and streaming Parquet readers, and writers for Parquet, CSV and catalog tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudsieve.schema import TABLE_SCHEMAS
from fraudsieve.session import by_default, run_concurrently
from fraudsieve.sources import storage
from fraudsieve.sources.commits import VersionedOutput

# Maximum micro-batch size when processing a backlog.
BYTES_PER_BATCH = 64 * 2**30

_CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Unquoted empty fields are always null; overriding nullValue stops quoted empty strings from becoming null too.
_STRICT_READ_OPTIONS = {"enforceSchema": False, "mode": "FAILFAST", "nullValue": "\0"}

# Whole-stage codegen would compile a wider scan into one long method, which is slow on its first run.
_WIDE_SCAN_CODEGEN_SETTINGS = {"spark.sql.codegen.maxFields": "50"}


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return an input table's path, ``<data_dir>/<name>.parquet``, which must be an existing file or directory."""
    return storage.require_path(spark, f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        table_path(spark, data_dir, name)
    )


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of existing and newly arriving files."""
    path = table_path(spark, data_dir, name)
    if storage.is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    # By default Spark ignores files more than a week older than the newest one it has seen.
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**rate_limit, maxFileAge="36500d")
        .parquet(path)
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, to parallelize expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def deduplicate(rows: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per key. Sorts whole rows because ``dropDuplicates`` aggregates every column twice."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return (
        rows.withColumn("_copy_no", row_number).filter("_copy_no = 1").drop("_copy_no")
    )


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_csv(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write each table as CSV with a header to ``output_dir/<name>``, and return DataFrames that read them back.

    Any previous export, complete or partial, is overwritten. A sorted table keeps its order when its
    part files are read in name order.
    """
    spark = next(iter(tables.values())).sparkSession

    def export_table(name: str) -> DataFrame:
        df, path = tables[name], f"{output_dir}/{name}"
        df.write.mode("overwrite").options(**_CSV_FORMAT).csv(path)
        return (
            spark.read.schema(df.schema)
            .options(**_CSV_FORMAT, **_STRICT_READ_OPTIONS)
            .csv(path)
        )

    with by_default(spark, _WIDE_SCAN_CODEGEN_SETTINGS):
        return dict(zip(tables, run_concurrently(spark, export_table, tables)))


def publish_table(spark: SparkSession, name: str, path: str) -> None:
    """Register fully written Parquet files as catalog table ``name``, replacing any existing table or temp view."""
    spark.catalog.dropTempView(name)
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})
    # Qualify the path, since the catalog resolves relative paths against the warehouse directory.
    spark.catalog.createTable(name, storage.qualify_path(spark, path), source="parquet")


@contextmanager
def publishing(
    spark: SparkSession, output_dir: str, name: str, part: str
) -> Iterator[str]:
    """Yield a new version's directory, then commit it and register its ``part`` subdirectory as table ``name``."""
    output = VersionedOutput(spark, output_dir)
    if output.exists():
        # A run interrupted right after its commit leaves the catalog pointing at the slot about to be overwritten.
        publish_table(spark, name, f"{output.current()}/{part}")
    with output.replacing() as version_dir:
        yield version_dir
    publish_table(spark, name, f"{version_dir}/{part}")
