"""DataFrame helpers shared by the corpus operators: materialization, row keys and adding result columns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudsieve.functions.barrier import with_pushdown_barrier
from fraudsieve.functions.names import named, unique_column_name
from fraudsieve.llm.expressions import record
from fraudsieve.operators.joins import join_lookup
from fraudsieve.session import by_default
from fraudsieve.sources.scratch import new_scratch_dir
from fraudsieve.sources.tables import write_table


def materialize(df: DataFrame, base_dir: str | None = None) -> DataFrame:
    """Materialize ``df`` as a new Parquet table under ``base_dir`` (default: the shared scratch directory).

    The table survives executor loss, so Spark is configured to clean up the upstream shuffle files immediately.
    """
    spark = df.sparkSession
    with by_default(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        return write_table(
            df,
            (
                f"{base_dir}/{uuid.uuid4().hex[:12]}"
                if base_dir
                else new_scratch_dir(spark, "corpus")
            ),
        )


def row_key(id_col: str, *content: Column) -> Column:
    """Build a non-null key that distinguishes rows even with duplicate or null ids. Only duplicate rows share a key."""
    return record(id=named(id_col), content=F.xxhash64(*content))


def row_hash(df: DataFrame) -> Column:
    """Hash all columns, regardless of type, for use as a deterministic tiebreaker."""
    return F.xxhash64(
        *(F.coalesce(named(name).cast("string"), F.lit("\0")) for name in df.columns)
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deterministically keep one row per key. Each task drops its local duplicates before the shuffle."""
    rank_col = unique_column_name("_place", df)
    # Materialized keys have nullable fields. Casting to the same type lets a join with them reuse this shuffle.
    typed = df.withColumn(key, F.col(key).cast(df.schema[key].dataType.simpleString()))
    ranked = typed.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key).orderBy(row_hash(df)))
    )
    return ranked.filter(F.col(rank_col) == 1).drop(rank_col)


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, evaluating it once per row."""
    tmp_col = unique_column_name("_fields", df)
    wide = df.select("*", with_pushdown_barrier(struct_expr).alias(tmp_col))
    return wide.withColumns(
        {name: F.col(tmp_col)[name] for name in wide.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def with_spans(
    docs: DataFrame, key: Column, spans: DataFrame, output_col: str
) -> DataFrame:
    """Left-join ``spans`` (``key``, ``spans``) to add ``output_col``, using an empty array for unmatched rows."""
    key_col = unique_column_name("_key", docs)
    spans_col = unique_column_name("_spans", docs)
    joined = join_lookup(
        docs.withColumn(key_col, key),
        spans.toDF(key_col, spans_col),
        [key_col],
        F.spark_partition_id(),
        "left",
    )
    return joined.withColumn(output_col, F.coalesce(spans_col, F.array())).drop(
        key_col, spans_col
    )
