"""Threshold-independent metrics for how well scores rank frauds above other payments.

Rows are first aggregated to one per distinct score, so tied scores add no cost. Cumulative counts are
then computed in descending score order across range partitions. Curves are never downsampled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudsieve import policy
from fraudsieve.functions.numeric import alert_metrics, safe_divide
from fraudsieve.functions.triage import is_alert, is_fraud
from fraudsieve.operators.evaluation import (
    QUALITY_METRICS,
    select_best_threshold,
    measure_alerts,
    pad_groups,
)
from fraudsieve.operators.joins import join_lookup
from fraudsieve.operators.ordering import (
    IS_CHUNK_END,
    with_row_number,
    with_running_aggregates,
)
from fraudsieve.operators.split import TEST, VALIDATION
from fraudsieve.session import create_small_df
from fraudsieve.sources.scratch import checkpoint

# Log-odds bins are narrowest near 0 and 1, where scores concentrate. There are fewer than 11,000 bins.
_SCORE_BIN = (
    "floor(256 * ln((fraud_probability + 1e-9) / (1 - fraud_probability + 1e-9)))"
)


def level_counts() -> list[Column]:
    """Return the ``level_rows`` and ``level_frauds`` aggregate expressions."""
    return [
        F.count("actual_fraud").alias("level_rows"),
        F.count_if(is_fraud()).alias("level_frauds"),
    ]


def score_levels(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and distinct score (``threshold``), with its ``level_rows`` and ``level_frauds``."""
    return scored.groupBy(
        *group_cols, F.col("fraud_probability").alias("threshold")
    ).agg(*level_counts())


def _with_cumulative_counts(
    levels: DataFrame, group_cols: Sequence[str] = (), **options
) -> DataFrame:
    """Add cumulative ``alerts_generated`` and ``frauds_caught`` counts for scores at or above each level."""
    sums = {"alerts_generated": "level_rows", "frauds_caught": "level_frauds"}
    return with_running_aggregates(
        levels, group_cols, [-F.col("threshold")], sums, **options
    )


def _mean_over_frauds(value_expr: str) -> Column:
    """Average a per-level expression, weighted by each level's fraud count."""
    return F.expr(
        f"try_divide(sum(if(level_frauds > 0, level_frauds * ({value_expr}), 0)), sum(level_frauds))"
    )


def _mean_over_pairs(non_fraud_count_expr: str) -> Column:
    """Return the fraud-weighted mean of a per-level non-fraud count, as a fraction of all non-frauds."""
    return F.try_divide(
        _mean_over_frauds(non_fraud_count_expr),
        F.expr("max(alerts_generated - frauds_caught)"),
    )


def _ranking_metric_aggregates() -> list[Column]:
    """Return metric aggregates over cumulative counts. Only levels with a fraud and the lowest level are required."""
    # Count the non-frauds ranked above a fraud at this level, with ties counting as half.
    non_frauds_above = (
        "alerts_generated - frauds_caught - (level_rows - level_frauds) / 2"
    )
    return [
        F.coalesce(F.max("alerts_generated"), F.lit(0)).alias("transactions"),
        F.coalesce(F.max("frauds_caught"), F.lit(0)).alias("frauds"),
        (1 - _mean_over_pairs(non_frauds_above)).alias("roc_auc"),
        _mean_over_frauds("frauds_caught / alerts_generated").alias(
            "average_precision"
        ),
    ]


def compute_ranking_metrics(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute exact ROC AUC and average precision per group. A metric is null if a class it requires is absent."""
    return compute_metrics_from_levels(score_levels(scored, group_cols), group_cols)


def compute_metrics_from_levels(
    levels: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the same metrics as :func:`compute_ranking_metrics` from rows pre-aggregated as in :func:`score_levels`."""
    return (
        _with_cumulative_counts(
            levels, group_cols, keep=f"level_frauds > 0 OR {IS_CHUNK_END}"
        )
        .groupBy(*group_cols)
        .agg(*_ranking_metric_aggregates())
    )


def average_precisions(
    scored: DataFrame, group_col: str, bounds: Sequence[float] = ()
) -> DataFrame:
    """Compute exact average precision per index (``score_no``) of the ``scores`` array and integer ``group_col`` value.

    Scores are shuffled as arrays rather than rows, and range-partitioned at the ascending ``bounds``, which do not affect
    the result. Precision is evaluated only at fraud scores, so each partition counts a row at the nearest one at or below it.
    """

    def pack_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = batch["scores"].flatten().to_numpy().reshape(len(batch), -1)
            packed_rows = []
            for (group, label), row_indices in (
                batch.select([group_col, "fraud"])
                .to_pandas()
                .groupby([group_col, "fraud"])
                .indices.items()
            ):
                for score_no, column in enumerate(scores[row_indices].T):
                    values, counts = np.unique(column, return_counts=True)
                    slice_ids, offsets = np.unique(
                        np.searchsorted(bounds, values), return_index=True
                    )
                    slices = zip(
                        slice_ids,
                        np.split(values, offsets[1:]),
                        np.split(counts, offsets[1:]),
                    )
                    packed_rows.extend(
                        (group, score_no, label, *score_slice) for score_slice in slices
                    )
            yield pa.record_batch(
                list(zip(*packed_rows)),
                names=[group_col, "score_no", "fraud", "slice", "values", "counts"],
            )

    def count_levels(key: tuple[pa.Scalar, ...], packed_rows: pa.Table) -> pa.Table:
        list_arrays = [
            packed_rows[name].combine_chunks() for name in ("values", "counts")
        ]
        values, counts = (column.flatten().to_numpy() for column in list_arrays)
        labels = (
            packed_rows["fraud"]
            .to_numpy()
            .repeat(list_arrays[0].value_lengths().to_numpy())
        )
        thresholds = np.union1d(values[labels == 1], values.min())
        level_indices = thresholds.searchsorted(values, side="right") - 1
        row_counts, fraud_counts = (
            np.bincount(level_indices, weights).astype(np.int64)
            for weights in (counts, counts * labels)
        )
        key_columns = {
            group_col: pa.repeat(key[0], len(row_counts)),
            "score_no": pa.repeat(key[1], len(row_counts)),
        }
        return pa.table(
            {
                **key_columns,
                "threshold": thresholds,
                "level_rows": row_counts,
                "level_frauds": fraud_counts,
            }
        )

    key_schema = f"{group_col} bigint, score_no bigint"
    levels = (
        scored.where("actual_fraud IS NOT NULL")
        .select(
            F.col(group_col).cast("bigint"),
            is_fraud().cast("bigint").alias("fraud"),
            "scores",
        )
        .mapInArrow(
            pack_scores,
            f"{key_schema}, fraud bigint, slice bigint, values array<double>, counts array<bigint>",
        )
        .groupBy(group_col, "score_no", "slice")
        .applyInArrow(
            count_levels,
            f"{key_schema}, threshold double, level_rows bigint, level_frauds bigint",
        )
    )
    return compute_metrics_from_levels(levels, [group_col, "score_no"]).select(
        group_col, "score_no", "average_precision"
    )


def estimate_ranking_metrics(
    scored: DataFrame,
    group_col: str,
    auc_error: float = 0.005,
    precision_error: float = 0.01,
) -> DataFrame:
    """Approximate :func:`compute_ranking_metrics` within the given absolute errors, using one histogram and no sort.

    Scores in a bin are treated as tied. The histogram also bounds the error from any ordering within
    its bins, and groups whose bound exceeds the tolerance fall back to the exact computation.
    """
    is_mixed = F.min("fraud_probability") < F.max("fraud_probability")
    descending_window = Window.partitionBy(group_col).orderBy(F.desc("bin"))
    bins = (
        scored.groupBy(group_col, F.expr(_SCORE_BIN).alias("bin"))
        .agg(*level_counts(), is_mixed.cast("int").alias("mixed"))
        .withColumns(
            {
                "alerts_generated": F.sum("level_rows").over(descending_window),
                "frauds_caught": F.sum("level_frauds").over(descending_window),
            }
        )
    )
    # Precision at a fraud is highest if all non-frauds in its bin rank below it, and lowest if only they rank above it.
    max_precision = "frauds_caught / (alerts_generated - level_rows + level_frauds)"
    min_precision = (
        "(frauds_caught - level_frauds + 1) / (alerts_generated - level_frauds + 1)"
    )
    exceeds_tolerance = (
        _mean_over_pairs("mixed * (level_rows - level_frauds) / 2") > auc_error
    ) | (
        _mean_over_frauds(f"mixed * ({max_precision} - {min_precision})")
        > precision_error
    )
    estimates = checkpoint(
        bins.groupBy(group_col).agg(
            *_ranking_metric_aggregates(),
            exceeds_tolerance.eqNullSafe(True).alias("too_loose"),
        )
    )

    valid_estimates = estimates.where("NOT too_loose").drop("too_loose")
    fallback_groups = estimates.where("too_loose").select(group_col)
    if fallback_groups.isEmpty():
        return valid_estimates
    return valid_estimates.unionByName(
        compute_ranking_metrics(
            join_lookup(scored, fallback_groups, [group_col], spread_by="txn_id"),
            [group_col],
        )
    )


def _curve_points(scored: DataFrame) -> DataFrame:
    levels = _with_cumulative_counts(
        score_levels(scored), totals={"frauds": "frauds_caught"}
    )
    points = levels.withColumns(alert_metrics(places=None))
    return points.select(
        "threshold", "alerts_generated", "frauds_caught", *QUALITY_METRICS
    )


def precision_recall_points(scored: DataFrame) -> DataFrame:
    """Return precision and recall at every distinct score, plus the zero-alert end point."""
    schema = "threshold double, alerts_generated bigint, frauds_caught bigint, precision double, recall double"
    end_point = create_small_df(scored.sparkSession, [(None, 0, 0, 1.0, 0.0)], schema)
    return _curve_points(scored).drop("f1").unionByName(end_point)


def find_best_threshold(held_out: DataFrame) -> DataFrame:
    """Select the best threshold among all distinct validation scores and evaluate it on validation and test."""
    best_point = select_best_threshold(
        _curve_points(held_out.where(F.col("split") == VALIDATION))
    ).first()
    threshold = best_point.threshold if best_point else 0.0
    padded = pad_groups(held_out, "split", (VALIDATION, TEST))
    metrics = measure_alerts(
        padded, "threshold", {threshold: is_alert(threshold)}, ["split"], places=None
    )
    valid_metrics = metrics.where(F.lit(best_point is not None))
    return valid_metrics.select(
        "split", "threshold", "alerts_generated", "frauds_caught", *QUALITY_METRICS
    )


def find_budget_thresholds(
    held_out: DataFrame, budgets: Sequence[float] = policy.ALERT_BUDGETS
) -> DataFrame:
    """Find the lowest validation score whose alert rate is within each budget and evaluate it on both splits.

    If even the highest score exceeds the budget, the threshold is null and no alerts are generated.
    """
    validation = held_out.where(F.col("split") == VALIDATION)
    alert_rate = F.col("alerts_generated") / validation.count()
    min_threshold_exprs = (
        F.min(F.when(alert_rate <= budget, F.col("threshold"))) for budget in budgets
    )
    thresholds = dict(
        zip(
            budgets,
            _with_cumulative_counts(score_levels(validation))
            .agg(*min_threshold_exprs)
            .first(),
        )
    )
    alert_conditions = {
        budget: is_alert(threshold) for budget, threshold in thresholds.items()
    }
    padded = pad_groups(held_out, "split", (VALIDATION, TEST))
    thresholds_df = create_small_df(
        held_out.sparkSession, thresholds.items(), "budget double, threshold double"
    )
    metrics = measure_alerts(
        padded, "budget", alert_conditions, ["split"], places=None
    ).join(thresholds_df, "budget")
    return metrics.select(
        "split",
        "budget",
        "threshold",
        "alerts_generated",
        "alert_rate",
        "frauds_caught",
        "precision",
        "recall",
    )


def decile_gains(scored: DataFrame) -> DataFrame:
    """Compute cumulative gains, lift, and predicted versus observed fraud rate for each score decile."""
    sort_order = [F.desc("fraud_probability"), F.asc("txn_id")]
    ranked = with_row_number(
        scored.select("txn_id", "actual_fraud", "fraud_probability"),
        sort_order,
        "rank",
        "size",
    )
    deciles = ranked.groupBy(
        F.expr("int(10 * (rank - 1) div size + 1)").alias("decile")
    ).agg(
        F.count("*").alias("transactions"),
        F.count_if(is_fraud()).alias("actual_frauds"),
        F.avg("actual_fraud").alias("fraud_rate"),
        F.min("fraud_probability").alias("min_probability"),
        F.avg("fraud_probability").alias("avg_probability"),
    )
    cumulative_window = Window.orderBy("decile")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_frauds = F.sum("actual_frauds").over(full_window)
    return deciles.withColumns(
        {
            "cumulative_capture": safe_divide(
                F.sum("actual_frauds").over(cumulative_window), total_frauds
            ),
            "lift": safe_divide(
                "fraud_rate", total_frauds / F.sum("transactions").over(full_window)
            ),
        }
    )
