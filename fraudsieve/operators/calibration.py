"""Isotonic calibration: an increasing step function from score to observed fraud rate.

The pool adjacent violators algorithm (PAVA) gives the same result regardless of merge order. Each
score range is therefore pooled within its partition, and the remaining steps are pooled again with
those of adjacent ranges. Few steps remain because their rates are distinct fractions: n
rows can't form more than about n^(2/3) steps, and real scores form about n^(1/3). Rates are
compared as integer fractions, so equal rates always merge.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudsieve.operators.ordering import SLICE
from fraudsieve.operators.ranking import score_levels

SLICES_PER_MERGE = 256

_STEP_SCHEMA = f"{SLICE} int, score_from double, score_to double, transactions bigint, actual_frauds bigint"


def _make_pooling_func() -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Return the pooling function as a closure, so executors do not need this package installed."""

    def pool(steps: pd.DataFrame) -> pd.DataFrame:
        # A step with no fraud always merges into the previous one, so pre-aggregate those to shorten the loop.
        sorted_steps = steps.sort_values("score_from")
        aggregations = dict(
            zip(steps.columns, ("first", "first", "last", "sum", "sum"))
        )
        runs = sorted_steps.groupby(
            (sorted_steps["actual_frauds"].to_numpy() > 0).cumsum()
        ).agg(aggregations)
        stack = []
        for partition_id, low, high, rows, frauds in runs.itertuples(
            index=False, name=None
        ):
            while stack and stack[-1][4] * rows >= frauds * stack[-1][3]:
                _, low, _, prev_rows, prev_frauds = stack.pop()
                rows = rows + prev_rows
                frauds = frauds + prev_frauds
            stack.append((partition_id, low, high, rows, frauds))
        return pd.DataFrame(stack, columns=steps.columns)

    return pool


def fit_isotonic_steps(scored: DataFrame) -> DataFrame:
    """Fit an isotonic regression and return one row per score range with its calibrated probability, lowest first."""
    pool = _make_pooling_func()

    def pool_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pooled = None
        for batch in batches:
            pooled = pool(pd.concat([pooled, batch]))
        if pooled is not None:
            yield pooled

    def pool_and_number(steps: pd.DataFrame) -> pd.DataFrame:
        pooled = pool(steps)
        return pooled.assign(step_no=pooled.index + 1)

    levels = (
        score_levels(scored)
        .orderBy("threshold")
        .selectExpr(
            f"spark_partition_id() AS {SLICE}",
            "threshold AS score_from",
            "threshold AS score_to",
            "level_rows AS transactions",
            "level_frauds AS actual_frauds",
        )
    )
    return (
        levels.mapInPandas(pool_partition, _STEP_SCHEMA)
        .withColumn(SLICE, F.expr(f"int({SLICE} div {SLICES_PER_MERGE})"))
        .groupBy(SLICE)
        .applyInPandas(pool, _STEP_SCHEMA)
        .withColumn(SLICE, F.lit(0))
        .groupBy(SLICE)
        .applyInPandas(pool_and_number, f"{_STEP_SCHEMA}, step_no int")
        .selectExpr(
            "step_no",
            "score_from",
            "score_to",
            "transactions",
            "actual_frauds",
            "actual_frauds / transactions AS calibrated_probability",
        )
    )
