"""Training data profiling: missing values, class separation, feature drift and label maturity."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudsieve.functions.clock import DAY, seconds_since_origin
from fraudsieve.functions.triage import is_fraud
from fraudsieve.operators.features import Cutoffs
from fraudsieve.operators.joins import join_lookup
from fraudsieve.operators.latest import VERDICT_ORDER, filter_decided_reports
from fraudsieve.operators.quantiles import column_name, long_values, order_statistics
from fraudsieve.operators.ranking import (
    level_counts,
    compute_metrics_from_levels,
    score_levels,
)
from fraudsieve.schema import raw_input_columns, signal_columns
from fraudsieve.session import create_small_df
from fraudsieve.sources.scratch import checkpoint

LABEL_AGES_IN_DAYS = (1, 3, 7, 14, 30, 60, 90)

# Bin indices are monotonic in the value, and bins are narrowest around zero. A signal has at most 8,193 bins.
_VALUE_BIN = "floor(4096 * signum(value) * (1 - 1 / (1 + abs(value))))"

_DRIFT_BINS = 10
_MISSING_BIN = _DRIFT_BINS
_EDGE_COLUMNS = tuple(f"edge_{decile}" for decile in range(1, _DRIFT_BINS))


def profile_inputs(payments: DataFrame) -> DataFrame:
    """Compute null and NaN counts, range, mean and population standard deviation per raw input and class."""
    input_columns = raw_input_columns(payments.columns)
    valid_value = F.nanvl("value", F.lit(None))
    return (
        long_values(payments, input_columns, "class_label")
        .groupBy("class_label", "column_no")
        .agg(
            F.count_if(F.isnull("value")).alias("null_count"),
            F.count_if(F.isnan("value")).alias("nan_count"),
            F.count(valid_value).alias("present_count"),
            F.min(valid_value).alias("min_value"),
            F.max(valid_value).alias("max_value"),
            F.avg(valid_value).alias("mean_value"),
            F.stddev_pop(valid_value).alias("stddev_value"),
        )
        .withColumn("column_no", column_name(input_columns))
        .withColumnRenamed("column_no", "column_name")
    )


def measure_signal_separation(train: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Compute each signal's class means, exact ROC AUC, and counts of rows and frauds flagged as extreme."""
    signals = signal_columns(train.columns)
    tail_cutoffs = create_small_df(
        train.sparkSession,
        [
            (column_no, signal, cutoffs.tails[signal])
            for column_no, signal in enumerate(signals)
        ],
        "column_no int, feature string, cutoff double",
    )
    labelled = train.withColumnRenamed("class_label", "actual_fraud")
    values = (
        long_values(labelled, signals, "actual_fraud")
        .dropna()
        .withColumn("bin", F.expr(_VALUE_BIN))
    )
    fraud_flag = is_fraud()
    extreme_flag = F.abs("value") > F.col("cutoff")
    bins = checkpoint(
        values.join(F.broadcast(tail_cutoffs), "column_no")
        .groupBy("column_no", "bin")
        .agg(
            *level_counts(),
            F.min("value").alias("threshold"),
            F.max("value").alias("highest"),
            F.sum(F.when(fraud_flag, F.col("value"))).alias("fraud_sum"),
            F.sum(F.when(~fraud_flag, F.col("value"))).alias("other_sum"),
            F.count_if(extreme_flag).alias("extreme_rows"),
            F.count_if(extreme_flag & fraud_flag).alias("extreme_frauds"),
        )
    )
    signal_stats = bins.groupBy("column_no").agg(
        F.expr("try_divide(sum(fraud_sum), sum(level_frauds)) AS fraud_mean"),
        F.expr(
            "try_divide(sum(other_sum), sum(level_rows - level_frauds)) AS other_mean"
        ),
        *(F.sum(name).alias(name) for name in ("extreme_rows", "extreme_frauds")),
    )
    return (
        tail_cutoffs.join(signal_stats, "column_no", "left")
        .join(
            compute_metrics_from_levels(_value_levels(values, bins), ["column_no"]),
            "column_no",
            "left",
        )
        .fillna(0, ["extreme_rows", "extreme_frauds"])
        .select(
            "feature",
            "fraud_mean",
            "other_mean",
            "roc_auc",
            "extreme_rows",
            "extreme_frauds",
        )
    )


def _value_levels(values: DataFrame, bins: DataFrame) -> DataFrame:
    """Build score levels that preserve the exact ordering of every fraud/non-fraud pair.

    A bin with one class or one value becomes a single level. Only mixed bins expand to one level per distinct value.
    """
    is_mixed = F.expr(
        "level_frauds BETWEEN 1 AND level_rows - 1 AND threshold < highest"
    )
    mixed_bin_values = values.join(
        F.broadcast(bins.filter(is_mixed)), ["column_no", "bin"], "left_semi"
    )
    expanded_levels = score_levels(
        mixed_bin_values.withColumnRenamed("value", "fraud_probability"), ["column_no"]
    )
    return expanded_levels.unionByName(
        bins.filter(~is_mixed).select(expanded_levels.columns)
    )


def _decile_edges(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per ``column_no`` with its nine ``_EDGE_COLUMNS``, which are null if the column has no values."""

    def get_decile_ranks(_: str, size: int) -> list[int]:
        return [(decile * size - 1) // _DRIFT_BINS for decile in range(1, _DRIFT_BINS)]

    column_stats = order_statistics(
        train, dict(zip(features, features)), get_decile_ranks
    )
    rows = [
        (i, *map(stats.values.get, get_decile_ranks(name, stats.size)))
        for i, (name, stats) in enumerate(column_stats.items())
    ]
    return create_small_df(
        train.sparkSession,
        rows,
        ", ".join(["column_no int", *(f"{edge} double" for edge in _EDGE_COLUMNS)]),
    )


def _bin_counts(
    train: DataFrame, live: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Count the ``train`` and ``live`` rows per column and bin, including empty bins."""
    combined = train.selectExpr("1 AS train", "0 AS live", *features).union(
        live.selectExpr("0", "1", *features)
    )
    bin_index_expr = " + ".join(f"if({edge} < value, 1, 0)" for edge in _EDGE_COLUMNS)
    all_bins = create_small_df(
        train.sparkSession,
        [
            (column_no, bin_no, 0, 0)
            for column_no in range(len(features))
            for bin_no in range(_MISSING_BIN + 1)
        ],
        "column_no int, bin int, train int, live int",
    )
    return (
        long_values(combined, features, "train", "live")
        .join(F.broadcast(_decile_edges(train, features)), "column_no")
        .selectExpr(
            "column_no",
            f"if(value IS NULL, {_MISSING_BIN}, {bin_index_expr}) AS bin",
            "train",
            "live",
        )
        .union(all_bins)
        .groupBy("column_no", "bin")
        .agg(F.sum("train").alias("train"), F.sum("live").alias("live"))
    )


def measure_drift(train: DataFrame, live: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) between train and live data for the amount and each signal.

    Bins are the exact training deciles, plus one for missing values. Additive smoothing of 0.5 per
    bin keeps the PSI finite when a bin is empty.
    """
    features = ["amount", *signal_columns(train.columns)]
    bins = _bin_counts(train, live, features)

    def get_proportion(dataset: str) -> Column:
        smoothed_count = F.col(dataset) + 0.5
        return smoothed_count / F.sum(smoothed_count).over(
            Window.partitionBy("column_no")
        )

    def count_missing(dataset: str) -> Column:
        return F.sum(F.when(F.col("bin") == _MISSING_BIN, F.col(dataset))).alias(
            f"{dataset}_missing"
        )

    return (
        bins.withColumn(
            "term",
            (get_proportion("live") - get_proportion("train"))
            * F.log(get_proportion("live") / get_proportion("train")),
        )
        .groupBy("column_no")
        .agg(F.sum("term").alias("psi"), count_missing("train"), count_missing("live"))
        .select(
            column_name(features).alias("feature"),
            "psi",
            "train_missing",
            "live_missing",
        )
    )


def measure_label_maturity(
    payments: DataFrame,
    label_updates: DataFrame,
    end_sec: float | None = None,
    ages: Sequence[int] = LABEL_AGES_IN_DAYS,
) -> DataFrame:
    """Compare the labels known at each payment age, in days, with the labels known at ``end_sec``.

    ``end_sec`` defaults to the last arrival or report. Each age counts only the ``transactions`` that have reached
    it by then, and its metrics are null if there are none. Including more recent ones would overstate label maturity.
    """
    received_sec = seconds_since_origin("received_at")
    reported_sec = seconds_since_origin("reported_at")
    if end_sec is None:
        event_times = payments.select(received_sec.alias("moment")).union(
            label_updates.select(reported_sec)
        )
        end_sec = event_times.agg(F.max("moment")).first()[0] or 0.0
    observed_payments = (
        payments.filter(received_sec <= end_sec)
        .select("txn_id", "time_sec", "class_label")
        .dropna()
    )

    def get_latest_label(is_known: Column) -> Column:
        return F.coalesce(
            F.max(F.when(is_known, F.struct(*VERDICT_ORDER, "verdict")))["verdict"],
            "class_label",
        )

    def aggregate_by_age(
        df: DataFrame, get_exprs: Callable[[int], dict[str, str]]
    ) -> DataFrame:
        def sum_at_age(age: int) -> Column:
            has_reached_age = F.col("time_sec") + age * DAY <= end_sec
            totals = (
                F.sum(F.when(has_reached_age, F.expr(expr))).alias(name)
                for name, expr in get_exprs(age).items()
            )
            return F.struct(F.lit(age).alias("age_days"), *totals)

        return df.agg(F.array(*map(sum_at_age, ages)).alias("ages")).select(
            F.inline("ages")
        )

    # Join only the payments that have a report, since no other labels can change.
    reports = filter_decided_reports(
        label_updates.filter(reported_sec <= end_sec)
    ).select("txn_id", *VERDICT_ORDER, "verdict")
    reported_payments = checkpoint(
        join_lookup(
            observed_payments,
            reports.select("txn_id").distinct(),
            ["txn_id"],
            spread_by="time_sec",
        )
    )
    labels_by_age = (
        join_lookup(reports, reported_payments, ["txn_id"], spread_by="update_id")
        .groupBy(*observed_payments.columns)
        .agg(
            get_latest_label(F.lit(True)).alias("final"),
            *(
                get_latest_label(reported_sec - F.col("time_sec") <= age * DAY).alias(
                    f"at_{age}"
                )
                for age in ages
            ),
        )
    )
    baseline_exprs = dict(
        transactions="1",
        final_frauds="class_label",
        frauds_still_hidden="0",
        frauds_later_cleared="0",
    )

    def get_delta_exprs(age: int) -> dict[str, str]:
        return dict(
            zip(
                baseline_exprs,
                (
                    "0",
                    "final - class_label",
                    f"int(final > at_{age})",
                    f"int(final < at_{age})",
                ),
            )
        )

    partial_counts = aggregate_by_age(
        observed_payments, lambda _: baseline_exprs
    ).union(aggregate_by_age(labels_by_age, get_delta_exprs))
    counts = partial_counts.groupBy("age_days").agg(
        *(F.sum(name).alias(name) for name in baseline_exprs)
    )
    known_share = F.expr("try_divide(final_frauds - frauds_still_hidden, final_frauds)")
    return (
        counts.fillna(0, "transactions")
        .withColumn("known_fraud_share", known_share)
        .orderBy("age_days")
    )
