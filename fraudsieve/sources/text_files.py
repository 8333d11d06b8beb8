"""Read input text files as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudsieve.operators.joins import join_lookup
from fraudsieve.schema import TABLE_SCHEMAS
from fraudsieve.session import create_small_df
from fraudsieve.sources import scratch, storage
from fraudsieve.sources.tables import write_table


def list_input_files(spark: SparkSession, path: str) -> DataFrame:
    """List each ``file_name`` at or under ``path``, its ``version`` and the ``status`` to use if it yields no lines.

    Hidden files are listed even though Spark does not read them. Only Spark's ``_SUCCESS`` markers are excluded.
    """
    rows = [
        (
            name,
            f"{size} {modified}",
            "hidden_name" if storage.is_hidden(name) else "empty_file",
        )
        for name, size, modified in storage.list_files(
            spark, storage.require_path(spark, path)
        )
        if name.rpartition("/")[2] != "_SUCCESS"
    ]
    return create_small_df(
        spark, rows, "file_name string, version string, status string"
    )


def read_lines(
    spark: SparkSession, path: str, work_dir: str, files: DataFrame | None = None
) -> DataFrame:
    """Read a file or directory as ``file_name``, ``line_no`` and ``line_text``, optionally limited to ``files``.

    Large files are split into blocks and read in parallel. A line's number is its position in its block
    plus the line count of the file's preceding blocks. The text is materialized in ``work_dir`` so that
    counting and numbering see the same blocks.
    """
    all_names = (
        (list_input_files(spark, path) if files is None else files)
        .select("file_name")
        .toArrow()[0]
        .to_pylist()
    )
    if not (
        visible_names := [name for name in all_names if not storage.is_hidden(name)]
    ):
        return create_small_df(spark, [], TABLE_SCHEMAS["txn_file_lines"])
    base_depth = storage.depth(spark, path) - storage.is_file(spark, path)
    # The path is a URI, so a plus sign is literal and must not be decoded as a space.
    relative_path = F.regexp_replace(
        "_metadata.file_path", rf"^[^:]+:(//[^/]*)?(/[^/]+){{{base_depth}}}/", ""
    )
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line_text"),
    )
    # A filter on file names alone is pushed down to the file listing, so other files are never opened.
    lines_df = write_table(
        lines_df.filter(F.col("file_name").isin(visible_names)), f"{work_dir}/text"
    )

    blocks_df = lines_df.groupBy("file_name", "block").agg(
        F.count("*").alias("lines"), F.min("place").alias("first_place")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    line_offset = cumulative_lines - F.col("lines") + 1 - F.col("first_place")
    offsets_df = scratch.checkpoint(
        blocks_df.select("file_name", "block", line_offset.alias("shift"))
    )
    joined_df = join_lookup(
        lines_df, offsets_df, ["file_name", "block"], spread_by="place"
    )
    return joined_df.selectExpr("file_name", "place + shift AS line_no", "line_text")
