"""Model input preparation from the labelled history: split, cutoffs, features, imputation, scaling and weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudsieve import policy
from fraudsieve.model.preprocessing import (
    INPUTS,
    Preprocessing,
    balanced_weight,
    fill_missing,
    fit_medians,
)
from fraudsieve.operators import profiling
from fraudsieve.operators.features import (
    add_base_features,
    cutoff_quantiles,
    pack_signals,
)
from fraudsieve.operators.point_in_time import get_history_at_arrival
from fraudsieve.operators.split import TRAIN, profile_splits
from fraudsieve.plans.history import History
from fraudsieve.schema import MODEL_INPUTS, SIGNALS
from fraudsieve.session import create_small_df
from fraudsieve.sources.commits import VersionedOutput
from fraudsieve.sources.scratch import new_scratch_dir
from fraudsieve.sources.tables import read_table, write_table


def input_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values and ranges of each raw input by class, as a data quality check before training."""
    return profiling.profile_inputs(read_table(spark, data_dir, "transactions"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign payments to a reproducible 60/20/20 split with exact proportions within each class."""
    return History(spark, data_dir).assigned.select("txn_id", "class_label", "split")


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and fraud rate overall and per split, to verify the stratification."""
    return profile_splits(History(spark, data_dir).assigned)


def amount_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the micro, high and very high amount cutoffs as exact quantiles of the train amounts."""
    quantiles = cutoff_quantiles(History(spark, data_dir).train.select("amount"))[
        "amount"
    ]
    row = (
        quantiles.size,
        *(quantiles.values[level] for level in policy.AMOUNT_QUANTILES.values()),
    )
    schema = ", ".join(
        ["amounts_used bigint", *(f"{name} double" for name in policy.AMOUNT_QUANTILES)]
    )
    return create_small_df(spark, [row], schema)


def tail_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each signal's tail cutoff as the exact 0.99 quantile of its absolute train values."""
    quantiles = cutoff_quantiles(History(spark, data_dir).train.selectExpr(*SIGNALS))
    rows = [
        (signal, stats.size, stats.values[policy.TAIL_QUANTILE])
        for signal, stats in quantiles.items()
    ]
    return create_small_df(
        spark, rows, "feature string, values_used bigint, cutoff double"
    )


def approx_feature_cutoffs(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Approximate all 31 cutoffs within a guaranteed rank error, usually in one scan of the train split."""
    quantiles = cutoff_quantiles(History(spark, data_dir).train, rank_error)
    cutoffs = [
        (name, level, quantiles["amount"])
        for name, level in policy.AMOUNT_QUANTILES.items()
    ]
    cutoffs += [(signal, policy.TAIL_QUANTILE, quantiles[signal]) for signal in SIGNALS]
    rows = [
        (name, level, stats.size, stats.values[level]) for name, level, stats in cutoffs
    ]
    return create_small_df(
        spark,
        rows,
        "cutoff_name string, quantile_level double, values_used bigint, cutoff double",
    )


def build_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the 66 model inputs for every payment, along with the fitted split and train cutoffs.

    The stored table has one column per input; the returned DataFrame packs signals and their flags into arrays.
    """
    history = History(spark, data_dir)
    features = history.features(history.assigned).selectExpr(
        "txn_id", "split", "class_label", *MODEL_INPUTS
    )
    with VersionedOutput(
        spark, output_dir or new_scratch_dir(spark, "features")
    ).replacing() as version_dir:
        history.save_fit(version_dir)
        stored_features = write_table(features, f"{version_dir}/features")
    return pack_signals(stored_features)


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nullable inputs, with missing values in every split imputed from the train medians."""
    history = History(spark, data_dir)
    medians = fit_medians(history.train)
    return fill_missing(add_base_features(history.assigned), medians).selectExpr(
        "txn_id", "split", *medians, "filled_count"
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, centre and scale all 66 inputs of every payment using train statistics."""
    history = History(spark, data_dir)
    standardized = Preprocessing.fit(history.train).apply(history.assigned)
    input_exprs = (
        f"{INPUTS}[{index}] AS {name}" for index, name in enumerate(MODEL_INPUTS)
    )
    return pack_signals(standardized.selectExpr("txn_id", "split", *input_exprs))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each training row so that the rare fraud class has the same total weight as the legitimate class."""
    history = History(spark, data_dir)
    weight = balanced_weight(history.split.class_sizes_in(TRAIN))
    return history.train.select("txn_id", "class_label", weight.alias("weight"))


def signal_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the univariate class separation of each signal and its extreme flag on the train split."""
    history = History(spark, data_dir)
    return profiling.measure_signal_separation(history.train, history.cutoffs)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each input between the train split and the live payments."""
    history = History(spark, data_dir)
    return profiling.measure_drift(history.train, history.live_payments)


def label_maturity(
    spark: SparkSession, data_dir: str, end_sec: float | None = None
) -> DataFrame:
    """Measure unreported fraud by payment age, to determine how old training data must be."""
    history = History(spark, data_dir)
    return profiling.measure_label_maturity(
        history.payments, history.table("label_updates"), end_sec
    )


def point_in_time_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write account and merchant features for every historical and live payment, as of its arrival time."""
    history = History(spark, data_dir)
    historical, live = (
        payments.selectExpr(
            f"'{source}' AS source",
            "txn_id",
            "account_id",
            "merchant_id",
            "received_at",
            "amount",
        )
        for source, payments in {
            "history": history.payments,
            "live": history.live_payments,
        }.items()
    )
    features = get_history_at_arrival(
        historical.union(live), history.table("label_updates")
    )
    with VersionedOutput(
        spark, output_dir or new_scratch_dir(spark, "history-features")
    ).replacing() as version_dir:
        return write_table(features, f"{version_dir}/features")
