"""Exact quantiles for tables of any size.

Spark's ``percentile`` collects every distinct value in one task. This module avoids shuffling
rows: an initial histogram locates the narrow value range containing each target rank, and further
histograms refine only those ranges. This normally takes two scans, covering all columns at once. Only
histograms are shuffled and collected, and the constants below bound their size regardless of
the row count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudsieve.operators.blocks import ColumnBlocks
from fraudsieve.operators.ordering import with_running_aggregates
from fraudsieve.session import create_small_df
from fraudsieve.sources.scratch import checkpoint

# The initial histogram is logarithmic, so the value range need not be known up front. The logarithm of a
# double lies within +-746, and bins are 1/64 of a unit wide.
_INITIAL_BIN = "CASE WHEN value = 0 THEN 0 ELSE bigint(signum(value) * 64 * (746 + least(ln(abs(value)), 746))) END"

# Number of bins per refinement pass, divided among the unresolved ranges.
REFINING_BINS = 2**20


class OrderStatistics(NamedTuple):
    """A column's value count and its values at the requested ranks or quantile levels."""

    size: int
    values: dict[float, float | None]


class _ValueRange(NamedTuple):
    """A column's range from ``low`` to ``high``, containing ``rows`` values and preceded by ``below`` smaller ones."""

    column_no: int
    low: float
    high: float
    below: int
    rows: int

    def value_at(self, rank: int, slack: int) -> float | None:
        """Return the value at ``rank``, within ``slack`` ranks, or None if the range bounds do not determine it."""
        if rank - self.below <= slack or self.low == self.high:
            return self.low
        return self.high if self.below + self.rows - 1 - rank <= slack else None


def long_values(df: DataFrame, expressions: Iterable[str], *keep: str) -> DataFrame:
    """Unpivot to one (``column_no``, ``value``) row per input row and SQL expression, including nulls.

    Aggregating the result by ``column_no`` compiles to one short loop and merges each column in its own
    task. Hundreds of aggregates over the wide table would exceed code generation limits.
    """
    value_exprs = ", ".join(f"double({expression})" for expression in expressions)
    return df.selectExpr(
        *keep, f"posexplode(array({value_exprs})) AS (column_no, value)"
    )


def column_name(names: Sequence[str]) -> Column:
    """Map the ``column_no`` from :func:`long_values` to its column name."""
    return F.lit(list(names))[F.col("column_no")]


def order_statistics(
    df: DataFrame | ColumnBlocks,
    columns: Mapping[str, str],
    get_ranks: Callable[[str, int], Iterable[int]],
    rank_error: float = 0.0,
    many_rows: bool = False,
) -> dict[str, OrderStatistics]:
    """Return the values of named SQL expressions at the requested zero-based ranks, ignoring nulls and NaNs.

    ``get_ranks(name, size)`` returns the target ranks for a column with ``size`` values. A nonzero
    ``rank_error`` allows ranks to be off by that fraction of the size, which usually avoids the second scan.
    Set ``many_rows`` when scanning blocks is worth the Python worker startup cost. ``df`` may already be ``ColumnBlocks``.
    """
    names, values = list(columns), None
    if many_rows:
        df = ColumnBlocks.of(df, columns.values())
    if isinstance(df, ColumnBlocks):
        histograms = _merge_histograms(_block_histograms(df, columns.values()))
    else:
        values = long_values(df, columns.values()).where(
            "value IS NOT NULL AND NOT isnan(value)"
        )
        histograms = _collect_histograms(
            values.selectExpr("column_no AS span_no", f"{_INITIAL_BIN} AS bin", "value")
        )
    column_stats = [
        OrderStatistics(int(histograms[i]["rows"].sum()) if i in histograms else 0, {})
        for i in range(len(names))
    ]
    pending = [
        (rank, _find_range_for_rank(rank, histogram, column_no, below=0))
        for column_no, histogram in histograms.items()
        for rank in get_ranks(names[column_no], column_stats[column_no].size)
    ]
    while True:
        for rank, span in pending:
            stats = column_stats[span.column_no]
            stats.values[rank] = span.value_at(rank, slack=int(rank_error * stats.size))
        pending = [
            (rank, span)
            for rank, span in pending
            if column_stats[span.column_no].values[rank] is None
        ]
        if not pending:
            return dict(zip(names, column_stats))
        spans = sorted({span for _, span in pending})
        values, refined = _refine_ranges(
            _block_values(df, columns.values(), spans) if values is None else values,
            spans,
        )
        pending = [
            (
                rank,
                _find_range_for_rank(rank, refined[span], span.column_no, span.below),
            )
            for rank, span in pending
        ]


def _block_histograms(blocks: ColumnBlocks, expressions: Iterable[str]) -> DataFrame:
    """Build each SQL expression's initial histogram per block, using a double's leading bits as its logarithm."""
    readers = list(map(blocks.reader, expressions))

    def build_histograms(matrix: np.ndarray) -> dict[str, np.ndarray]:
        histograms = []
        for span_no, read in enumerate(readers):
            # Adding zero normalizes -0.0 to 0.0.
            values = np.sort(read(matrix) + 0.0)
            values = values[: values.searchsorted(np.nan)]
            leading_bits = values.view(np.int64) >> 46
            offsets = np.unique(
                [
                    0,
                    *(
                        np.flatnonzero(leading_bits[1:] != leading_bits[:-1]) + 1
                    ).tolist(),
                    len(values),
                ]
            )
            low = values[offsets[:-1]]
            high = values[offsets[1:] - 1]
            bins = (np.abs(low).view(np.int64) >> 46) * np.where(low < 0, -1, 1)
            histograms.append(
                (
                    np.full(len(low), span_no, np.int32),
                    bins,
                    np.diff(offsets),
                    low,
                    high,
                )
            )
        return dict(
            zip(
                ("span_no", "bin", "rows", "low", "high"),
                map(np.concatenate, zip(*histograms)),
            )
        )

    return blocks.map(
        build_histograms,
        "span_no int, bin bigint, rows bigint, low double, high double",
    )


def _block_values(
    blocks: ColumnBlocks, expressions: Iterable[str], spans: Sequence[_ValueRange]
) -> DataFrame:
    """Return the values within the given ranges, in the format of :func:`long_values`."""
    readers = list(map(blocks.reader, expressions))
    bounds = [span[:3] for span in spans]
    column_indices = np.array([span.column_no for span in spans], np.int32)

    def filter_to_ranges(matrix: np.ndarray) -> dict[str, np.ndarray]:
        columns = (
            (readers[column_no](matrix), low, high) for column_no, low, high in bounds
        )
        matched_values = [
            values[(values >= low) & (values <= high)] for values, low, high in columns
        ]
        return {
            "column_no": column_indices.repeat(list(map(len, matched_values))),
            "value": np.concatenate(matched_values),
        }

    return blocks.map(filter_to_ranges, "column_no int, value double")


def _collect_histograms(binned: DataFrame) -> dict[int, pd.DataFrame]:
    return _merge_histograms(
        binned.selectExpr(
            "span_no", "bin", "1L AS rows", "value AS low", "value AS high"
        )
    )


def _merge_histograms(partial_histograms: DataFrame) -> dict[int, pd.DataFrame]:
    bins = partial_histograms.groupBy("span_no", "bin").agg(
        F.sum("rows").alias("rows"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    return dict(iter(bins.toArrow().to_pandas().sort_values("bin").groupby("span_no")))


def _refine_ranges(
    values: DataFrame, spans: Sequence[_ValueRange]
) -> tuple[DataFrame, dict[_ValueRange, pd.DataFrame]]:
    """Return in-range values and an equal-width histogram per range. Bounds fall in different bins, so ranges shrink."""
    bounds = create_small_df(
        values.sparkSession,
        [
            (span_no, span.column_no, span.low, span.high)
            for span_no, span in enumerate(spans)
        ],
        "span_no int, column_no int, low double, high double",
    )
    matched_values = values.join(F.broadcast(bounds), "column_no").where(
        "value BETWEEN low AND high"
    )
    num_bins = max(2, REFINING_BINS // len(spans))
    if max(span.rows for span in spans) > num_bins:
        # More refinement passes are likely, and they need only this small subset of the values.
        matched_values = checkpoint(matched_values)
    histograms = _collect_histograms(
        matched_values.withColumn(
            "bin", F.expr(f"floor((value - low) / (high - low) * {num_bins})")
        )
    )
    return matched_values.select("column_no", "value"), {
        span: histograms[span_no] for span_no, span in enumerate(spans)
    }


def _find_range_for_rank(
    rank: int, histogram: pd.DataFrame, column_no: int, below: int
) -> _ValueRange:
    row_counts = histogram["rows"].to_numpy()
    cumulative_counts = below + row_counts.cumsum()
    index = cumulative_counts.searchsorted(rank, side="right")
    low = float(histogram["low"].iat[index])
    high = float(histogram["high"].iat[index])
    return _ValueRange(
        column_no,
        low,
        high,
        int(cumulative_counts[index] - row_counts[index]),
        int(row_counts[index]),
    )


def quantiles(
    df: DataFrame | ColumnBlocks,
    specs: Mapping[str, tuple[str, Sequence[float]]],
    rank_error: float = 0.0,
    many_rows: bool = False,
) -> dict[str, OrderStatistics]:
    """Compute quantiles of each named SQL expression at its requested levels; each is None if there are no values.

    The quantile at level q is linearly interpolated at position q * (size - 1) of the sorted values.
    """

    def get_adjacent_ranks(name: str, size: int) -> set[int]:
        return {
            round_fn(level * (size - 1))
            for level in specs[name][1]
            for round_fn in (math.floor, math.ceil)
        }

    def interpolate(stats: OrderStatistics, level: float) -> float | None:
        if not stats.size:
            return None
        position = level * (stats.size - 1)
        lower = stats.values[math.floor(position)]
        upper = stats.values[math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    columns = {name: expression for name, (expression, _) in specs.items()}
    column_stats = order_statistics(
        df, columns, get_adjacent_ranks, rank_error, many_rows
    )
    return {
        name: OrderStatistics(
            column_stats[name].size,
            {level: interpolate(column_stats[name], level) for level in levels},
        )
        for name, (_, levels) in specs.items()
    }


def quantile_per_group(
    df: DataFrame, group_col: str, value_col: str, level: float, name: str
) -> DataFrame:
    """Compute one exact quantile per group with non-null values. Scales to any number and size of groups."""
    value_counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(group_col, value_col)
        .agg(F.count("*").alias("rows"))
    )
    ranked = with_running_aggregates(
        value_counts,
        [group_col],
        [value_col],
        sums={"through": "rows"},
        totals={"size": "through"},
    )
    position = level * (F.col("size") - 1)
    bounds = ranked.groupBy(group_col).agg(
        F.min(F.when(F.col("through") > F.floor(position), F.col(value_col))).alias(
            "lower"
        ),
        F.min(F.when(F.col("through") > F.ceil(position), F.col(value_col))).alias(
            "upper"
        ),
        F.max(position % 1).alias("fraction"),
    )
    return bounds.select(
        group_col, F.expr("lower + (upper - lower) * fraction").alias(name)
    )
