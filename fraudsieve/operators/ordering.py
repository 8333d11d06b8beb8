"""Distributed ranking and running aggregates that avoid single-task bottlenecks.

A window over a global order or a hot key runs in a single task. This module instead splits rows
into range partitions of similar size, allowing a skewed group to span several of them.
Each partition is processed independently and then adjusted by offsets from the preceding ones.
There are at most two offset rows per partition regardless of data size, so they are safe to
broadcast. The partitions are checkpointed because both steps must read the same partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from contextlib import nullcontext
from functools import reduce
from operator import and_
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fraudsieve.functions.names import named, unique_column_name
from fraudsieve.session import cached, create_small_df
from fraudsieve.sources.scratch import checkpoint

SLICE = "_slice"
POSITION = "_place"

# A chunk is the rows of one group within one partition. This column flags its last row.
IS_CHUNK_END = "_ends_piece"

_EMPTY_MAPPING: Mapping[str, str] = MappingProxyType({})
_TOP_ROW_SALTS = 256

_SORT_KEY = "_sort_key"
_SAMPLED_PER_SLICE, _LEAST_SLICE_ROWS = 100, 32


def sort_into_partitions(
    df: DataFrame,
    order: Sequence[Column | str],
    partition_col: str = SLICE,
    position_col: str = POSITION,
) -> DataFrame:
    """Sort the rows and add each row's partition id and a position that is consecutive within the partition."""
    return df.orderBy(*order).withColumns(
        {
            partition_col: F.spark_partition_id(),
            position_col: F.monotonically_increasing_id(),
        }
    )


def _preceding_partitions_window(*by: str) -> WindowSpec:
    """Return a window over per-partition totals that covers a group's preceding partitions."""
    return (
        Window.partitionBy(*by)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _all_partitions_window(*by: str) -> WindowSpec:
    return _preceding_partitions_window(*by).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str, out_of: str | None = None
) -> DataFrame:
    """Add a global row number starting at 1. ``order`` should end in a unique column to break ties.

    If set, ``out_of`` names an additional column that holds the total row count.
    """
    partition_col, position_col, offset_col = (
        unique_column_name(base_name, df) for base_name in (SLICE, POSITION, "_shift")
    )
    sorted_df = checkpoint(sort_into_partitions(df, order, partition_col, position_col))
    offsets, total_rows = [], 0
    for partition_id, row_count, start in sorted(
        sorted_df.groupBy(partition_col)
        .agg(F.count("*"), F.min(position_col))
        .collect()
    ):
        offsets.append((partition_id, total_rows + 1 - start))
        total_rows += row_count
    joined = sorted_df.join(
        F.broadcast(
            create_small_df(
                df.sparkSession, offsets, f"{partition_col} int, {offset_col} bigint"
            )
        ),
        partition_col,
    )
    total_columns = [F.lit(total_rows).cast("bigint").alias(out_of)] if out_of else []
    return joined.select(
        *map(named, df.columns),
        (F.col(position_col) + F.col(offset_col)).alias(name),
        *total_columns,
    )


def _sample_range_bounds(keyed: DataFrame, key_type: str) -> tuple[int, Column]:
    """Return the partition count and a sorted constant array of lower bounds for all partitions but the first.

    The sample size depends only on the partition count. The choice of bounds does not affect the results.
    """
    row_count = keyed.count()
    num_partitions = min(
        int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        row_count // _LEAST_SLICE_ROWS + 1,
    )
    bounds_json = "[]"
    if num_partitions > 1:
        sampled = keyed.filter(
            F.pmod(F.xxhash64(_SORT_KEY), F.lit(row_count))
            < _SAMPLED_PER_SLICE * num_partitions
        )
        sampled_keys = sampled.agg(F.sort_array(F.collect_set(_SORT_KEY)).alias("keys"))
        bounds = F.expr(
            f"transform(sequence(1, {num_partitions - 1}), n -> get(keys, int(n / {num_partitions} * size(keys))))"
        )
        bounds_json = sampled_keys.select(F.to_json(F.array_compact(bounds))).first()[0]
    return num_partitions, F.sort_array(
        F.from_json(F.lit(bounds_json), f"array<{key_type}>")
    )


def _range_partition_id(num_partitions: int, bounds: Column) -> Column:
    """Find a row's partition id, the number of bounds at or below its sort key, by binary search."""
    steps = F.lit([1 << bit for bit in reversed(range(num_partitions.bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda low, step: low
        + F.when(F.get(bounds, low + step - 1) <= F.col(_SORT_KEY), step).otherwise(0),
    )


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, str] = _EMPTY_MAPPING,
    maxima: Mapping[str, str] = _EMPTY_MAPPING,
    totals: Mapping[str, str] = _EMPTY_MAPPING,
    keep: str = "true",
) -> DataFrame:
    """Add running aggregates within each group of ``by``, in one shuffle.

    ``order`` must uniquely identify rows within a group. It sorts ascending, nulls first; negate a value to sort descending.
    ``sums`` and ``maxima`` map each output column to the input column it aggregates, up to and including
    the current row. ``totals`` maps each output column to one of the ``sums``, whose final value it holds.
    All rows are aggregated, but only those matching the SQL predicate ``keep`` are stored and returned.
    """
    chunk_window = Window.partitionBy(*by, SLICE).orderBy(*order)
    running_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sort_keys = (F.col(key) if isinstance(key, str) else key for key in (*by, *order))
    is_cached = df.storageLevel.useMemory or df.storageLevel.useDisk
    with (nullcontext if is_cached else cached)(df.select("*")) as cached_df:
        # Add the sort key after caching: structs aren't compressed, so it would use more cache than all other columns.
        keyed = cached_df.withColumn(
            _SORT_KEY,
            F.struct(*(key.alias(f"k{i}") for i, key in enumerate(sort_keys))),
        )
        num_partitions, bounds = _sample_range_bounds(
            keyed, keyed.schema[_SORT_KEY].dataType.simpleString()
        )
        local_aggregates = checkpoint(
            keyed.select(
                *df.columns, _range_partition_id(num_partitions, bounds).alias(SLICE)
            )
            # The window's default hash partitioning would assign three or four ranges to some tasks.
            .repartitionById(num_partitions, F.col(SLICE))
            .select(
                "*",
                *(
                    F.sum(column).over(running_window).alias(name)
                    for name, column in sums.items()
                ),
                *(
                    F.max(column).over(running_window).alias(name)
                    for name, column in maxima.items()
                ),
                *(
                    F.sum(sums[sum_name]).over(full_window).alias(name)
                    for name, sum_name in totals.items()
                ),
                F.lead(SLICE).over(chunk_window).isNull().alias(IS_CHUNK_END),
            )
            .filter(f"{IS_CHUNK_END} OR ({keep})")
        )

    def is_bound_in_group(offset: Column) -> Column:
        bound = F.get(bounds, F.col(SLICE) - offset)
        return reduce(
            and_,
            (bound[f"k{i}"].eqNullSafe(F.col(name)) for i, name in enumerate(by)),
            F.lit(True),
        )

    # Only groups that contain a range bound can span multiple partitions.
    boundary_chunks = local_aggregates.filter(
        F.col(IS_CHUNK_END) & F.exists(F.lit([0, 1]), is_bound_in_group)
    )
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_carry.{name}")) for name in (SLICE, *by)
    ]
    return (
        local_aggregates.filter(keep)
        .join(
            F.broadcast(
                _compute_partition_offsets(boundary_chunks, by, sums, maxima, totals)
            ),
            join_condition,
            "left",
        )
        .select(
            *df.columns,
            *(
                (F.col(name) + F.coalesce(f"_carry.{name}", F.lit(0))).alias(name)
                for name in sums
            ),
            *(F.greatest(name, f"_carry.{name}").alias(name) for name in maxima),
            *(F.coalesce(f"_carry.{name}", name).alias(name) for name in totals),
        )
    )


def _compute_partition_offsets(
    pieces: DataFrame,
    by: Sequence[str],
    sums: Iterable[str],
    maxima: Iterable[str],
    totals: Mapping[str, str],
) -> DataFrame:
    """For each chunk, compute the sums and maxima of its group's preceding chunks, and the group totals."""
    offset_struct = F.struct(
        SLICE,
        *by,
        *(
            F.sum(name).over(_preceding_partitions_window(*by)).alias(name)
            for name in sums
        ),
        *(
            F.max(name).over(_preceding_partitions_window(*by)).alias(name)
            for name in maxima
        ),
        *(
            F.sum(sum_name).over(_all_partitions_window(*by)).alias(name)
            for name, sum_name in totals.items()
        ),
    )
    offsets = pieces.select(
        offset_struct.alias("_carry"),
        F.count("*").over(_all_partitions_window(*by)).alias("pieces"),
    )
    return offsets.filter("pieces > 1").select("_carry")


def top_n(
    df: DataFrame, order: Sequence[Column | str], count: int, name: str
) -> DataFrame:
    """Return the top ``count`` rows, ranked from 1. Each task keeps only its local top ``count``."""
    rank = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.orderBy(*order).limit(count).withColumn(name, rank)


def top_n_per_group(
    df: DataFrame, by: str, order: Sequence[Column | str], count: int, name: str
) -> DataFrame:
    """Return the top ``count`` rows per group, ranked from 1.

    Spark keeps at most ``count`` rows per group in each input task. An intermediate pass over salt
    buckets reduces them further, which bounds the number of rows in a group's final task.
    """
    salted = df.withColumn("_salt", F.spark_partition_id() % _TOP_ROW_SALTS)
    for partition_keys in ([by, "_salt"], [by]):
        rank = F.row_number().over(Window.partitionBy(*partition_keys).orderBy(*order))
        salted = salted.withColumn(name, rank).filter(F.col(name) <= count)
    return salted.drop("_salt")
