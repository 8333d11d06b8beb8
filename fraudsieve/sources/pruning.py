"""Range predicates for data skipping on tables sorted by id."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_RANGES = 64

_NUM_BUCKETS = 4096


def build_range_filter(batch_df: DataFrame, column: str) -> Column:
    """Build a predicate that covers the batch's values of an integer column and excludes the widest gaps.

    Parquet skips the row groups and pages in those gaps, so one old id among new ones reads
    one extra page per file rather than the whole range in between.
    """
    min_value, max_value = batch_df.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return F.lit(False)
    bucket = F.shiftright(
        column, ((max_value - min_value) // _NUM_BUCKETS).bit_length()
    ).alias("cell")
    _, starts, ends = zip(
        *sorted(batch_df.groupBy(bucket).agg(F.min(column), F.max(column)).collect())
    )
    split_indices = sorted(
        range(1, len(starts)), key=lambda i: ends[i - 1] - starts[i]
    )[: MOST_RANGES - 1]
    ranges = (
        (starts[first], ends[stop - 1])
        for first, stop in pairwise([0, *sorted(split_indices), len(starts)])
    )
    return F.expr(
        " OR ".join(
            f"{column} >= {start} AND {column} <= {end}" for start, end in ranges
        )
    )
