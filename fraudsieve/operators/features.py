"""Fit cutoffs on training data and derive features from them.

Wide projections are written as SQL strings: one string per column is far cheaper to pass to Spark
than a tree of Column objects, and the resulting plan is the same.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudsieve import policy
from fraudsieve.functions.barrier import with_codegen_barrier, with_pushdown_barrier
from fraudsieve.functions.clock import hour_of_day
from fraudsieve.functions.numeric import double_sql
from fraudsieve.functions.triage import flag
from fraudsieve.operators.quantiles import OrderStatistics, quantiles
from fraudsieve.schema import (
    extreme_flag,
    model_inputs,
    numeric_columns,
    raw_input_columns,
    signal_columns,
)
from fraudsieve.sources import storage


@dataclass(frozen=True)
class Cutoffs:
    """Outlier cutoffs for amounts and signals. A cutoff fitted on no values is None and flags nothing."""

    amount_micro: float | None
    amount_high: float | None
    amount_very_high: float | None
    tails: dict[str, float | None]

    @classmethod
    def fit(cls, train: DataFrame) -> Cutoffs:
        """Fit exact cutoffs for the amount and any signal columns present."""
        return cls.from_quantiles(cutoff_quantiles(train))

    @classmethod
    def from_quantiles(cls, stats: Mapping[str, OrderStatistics]) -> Cutoffs:
        """Build cutoffs from quantiles that include the levels in :func:`cutoff_quantile_specs`."""
        return cls(
            **{
                name: stats["amount"].values[level]
                for name, level in policy.AMOUNT_QUANTILES.items()
            },
            tails={
                signal: stats[signal].values[policy.TAIL_QUANTILE]
                for signal in signal_columns(stats)
            },
        )

    def write(self, spark: SparkSession, folder: str) -> None:
        """Save the cutoffs to ``cutoffs.json`` in ``folder``."""
        storage.write_json(spark, f"{folder}/cutoffs.json", asdict(self))

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Cutoffs:
        """Load the cutoffs from ``cutoffs.json`` in ``folder``."""
        return cls(**storage.read_json(spark, f"{folder}/cutoffs.json"))


def cutoff_quantile_specs(columns: Sequence[str]) -> dict[str, tuple[str, list[float]]]:
    """Map each amount and signal column to the SQL expression and quantile levels used for its cutoffs."""
    amount_spec = (
        {"amount": ("amount", list(policy.AMOUNT_QUANTILES.values()))}
        if "amount" in columns
        else {}
    )
    return amount_spec | {
        signal: (f"abs({signal})", [policy.TAIL_QUANTILE])
        for signal in signal_columns(columns)
    }


def cutoff_quantiles(
    train: DataFrame, rank_error: float = 0.0
) -> dict[str, OrderStatistics]:
    """Compute the quantiles defined by :func:`cutoff_quantile_specs`, with each column's value count."""
    return quantiles(train, cutoff_quantile_specs(numeric_columns(train)), rank_error)


def nan_to_null(payments: DataFrame) -> DataFrame:
    """Replace NaN with null in the raw inputs. Spark orders NaN above every number, which would set flags."""
    raw_columns = set(raw_input_columns(numeric_columns(payments)))
    return payments.selectExpr(
        *(
            (
                f"nanvl({name}, double(NULL)) AS {name}"
                if name in raw_columns
                else f"`{name}`"
            )
            for name in payments.columns
        )
    )


def _base_feature_columns(columns: Sequence[str]) -> dict[str, Column]:
    signals = signal_columns(columns)
    abs_sum_sql = " + ".join(f"coalesce(abs({signal}), 0)" for signal in signals)
    non_null_count_sql = " + ".join(f"int({signal} IS NOT NULL)" for signal in signals)
    anomaly_score = (
        F.expr(f"try_divide({abs_sum_sql}, {non_null_count_sql})")
        if signals
        else F.lit(0.0)
    )
    has_time = "time_sec" in columns
    return {
        "log_amount": F.log1p("amount"),
        "hour_proxy": hour_of_day() if has_time else F.lit(0),
        "is_night_proxy": (
            flag(hour_of_day().isin(*policy.NIGHT_HOURS)) if has_time else F.lit(0)
        ),
        "pca_anomaly_score": with_codegen_barrier(anomaly_score),
    }


def add_base_features(payments: DataFrame) -> DataFrame:
    """Add only the features that do not depend on cutoffs."""
    return nan_to_null(payments).withColumns(
        _base_feature_columns(numeric_columns(payments))
    )


def flag_conditions(
    columns: Sequence[str], cutoffs: Cutoffs
) -> dict[str, tuple[str, str, float | None]]:
    """Map each flag to its SQL expression, comparison operator and cutoff."""
    return {
        "is_high_amount": ("amount", ">", cutoffs.amount_high),
        "is_very_high_amount": ("amount", ">", cutoffs.amount_very_high),
        "is_micro_amount": ("amount", "<", cutoffs.amount_micro),
        **{
            extreme_flag(signal): (f"abs({signal})", ">", cutoffs.tails.get(signal))
            for signal in signal_columns(columns)
        },
    }


def add_features(payments: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Return the passthrough columns followed by all model inputs, in one pass without a shuffle.

    Cutoff comparisons are strict, and a null value or cutoff never sets a flag. Without a time column,
    rows default to daytime at hour 0; without signal columns, the anomaly score defaults to 0.
    Nulls in existing columns are not imputed.
    """
    columns = numeric_columns(payments)
    extreme_flags = map(extreme_flag, signal_columns(columns))
    flag_exprs = {
        name: f"if({value} {comparison} {double_sql(cutoff)}, 1, 0)"
        for name, (value, comparison, cutoff) in flag_conditions(
            columns, cutoffs
        ).items()
    }
    derived_columns = {
        **_base_feature_columns(columns),
        **{name: F.expr(sql) for name, sql in flag_exprs.items()},
        "extreme_v_count": with_codegen_barrier(
            F.expr(" + ".join(map(flag_exprs.get, extreme_flags)) or "0")
        ),
    }
    input_columns = model_inputs(columns)
    return (
        nan_to_null(payments)
        .withColumns(derived_columns)
        .withColumn("extreme_v_count", with_pushdown_barrier(F.col("extreme_v_count")))
        .selectExpr(
            *(f"`{name}`" for name in payments.columns if name not in input_columns),
            *input_columns,
        )
    )


def add_file_features(records: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Apply :func:`add_features` to rows from mixed-schema files, using their ``has_time`` and ``has_signals`` flags."""
    return add_features(records, cutoffs).withColumns(
        {
            "hour_proxy": F.expr("if(has_time, hour_proxy, 0)"),
            "pca_anomaly_score": F.expr("if(has_signals, pca_anomaly_score, 0)"),
        }
    )


def pack_signals(features: DataFrame) -> DataFrame:
    """Replace the signal columns and their flags with ``signals`` and ``extreme_flags`` arrays, keeping column order."""
    signals = signal_columns(features.columns)
    columns = list(features.columns)
    for name, source_columns in {
        "signals": signals,
        "extreme_flags": list(map(extreme_flag, signals)),
    }.items():
        columns[columns.index(source_columns[0])] = (
            f"array({', '.join(source_columns)}) AS {name}"
        )
        columns = [column for column in columns if column not in source_columns]
    return features.selectExpr(*columns)
