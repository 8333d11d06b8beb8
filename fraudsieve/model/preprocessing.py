"""Imputation, scaling and class weighting of model inputs, all fitted on training rows only.

Spark ML's ``Imputer`` takes an approximate median without interpolating, and its
``StandardScaler`` uses the sample standard deviation, so both steps are plain aggregates here.
A large training set is read once and packed into blocks, which are reused by every pass of the fit.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudsieve import policy
from fraudsieve.functions.barrier import with_codegen_barrier
from fraudsieve.functions.numeric import double_sql
from fraudsieve.model.binning import BinnedRows, edge_sample_predicate
from fraudsieve.operators.blocks import ColumnBlocks
from fraudsieve.operators.features import (
    Cutoffs,
    add_features,
    add_base_features,
    cutoff_quantile_specs,
    flag_conditions,
)
from fraudsieve.operators.quantiles import (
    OrderStatistics,
    long_values,
    order_statistics,
    quantiles,
)
from fraudsieve.schema import (
    extreme_flag,
    model_inputs,
    numeric_columns,
    raw_input_columns,
    signal_columns,
)
from fraudsieve.session import cached
from fraudsieve.sources import storage
from fraudsieve.sources.scratch import checkpoint
from fraudsieve.sources.tables import repartition_small_scan

# The array column that holds all standardized inputs of a payment.
INPUTS = "inputs"

MAX_ROWS_PER_TRAINING_TASK = 1_000_000
LARGE_TRAINING_ROWS = 250_000

_MEDIAN_KEY_PREFIX = "median of "

# Declaring both classes saves Spark ML a scan, and still yields a fraud probability when train has no fraud.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def _median_quantile_specs(
    columns: Sequence[str], further_inputs: Sequence[str] = ()
) -> dict[str, tuple[str, list[float]]]:
    nullable_inputs = [
        *raw_input_columns(columns),
        "log_amount",
        "hour_proxy",
        "pca_anomaly_score",
        *further_inputs,
    ]
    return {
        f"{_MEDIAN_KEY_PREFIX}{name}": (f"`{name}`", [0.5]) for name in nullable_inputs
    }


def _extract_medians(stats: Mapping[str, OrderStatistics]) -> dict[str, float]:
    return {
        key[len(_MEDIAN_KEY_PREFIX) :]: stats[key].values[0.5] or 0.0
        for key in stats
        if key.startswith(_MEDIAN_KEY_PREFIX)
    }


def fit_medians(train: DataFrame) -> dict[str, float]:
    """Compute the exact median of each nullable input from raw payments, using 0 if all values are missing."""
    return _extract_medians(
        quantiles(
            add_base_features(train), _median_quantile_specs(numeric_columns(train))
        )
    )


def _impute_sql(name: str, medians: Mapping[str, float]) -> str:
    return (
        f"coalesce(nanvl(`{name}`, double(NULL)), {double_sql(medians[name])})"
        if name in medians
        else name
    )


def fill_missing(features: DataFrame, medians: Mapping[str, float]) -> DataFrame:
    """Impute missing inputs with their medians, and count the imputed nulls in ``filled_count``."""
    imputed_cols = {name: F.expr(_impute_sql(name, medians)) for name in medians}
    null_count = F.expr(" + ".join(f"int({name} IS NULL)" for name in medians))
    return features.withColumns({**imputed_cols, "filled_count": null_count})


def _pack_input_blocks(
    train: DataFrame, further_inputs: Sequence[str], *expressions: str
) -> ColumnBlocks:
    """Pack the inputs that do not depend on cutoffs, plus any extra SQL expressions, into blocks."""
    names = [
        *raw_input_columns(numeric_columns(train)),
        "log_amount",
        "hour_proxy",
        "is_night_proxy",
        "pca_anomaly_score",
    ]
    return ColumnBlocks.of(
        add_base_features(train),
        [*(f"`{name}`" for name in (*names, *further_inputs)), *expressions],
        "txn_id",
    )


def _make_feature_extractor(
    blocks: ColumnBlocks,
    inputs: Sequence[str],
    cutoffs: Cutoffs,
    medians: Mapping[str, float],
) -> Callable:
    """Build a function that yields each input from a packed matrix, matching :func:`add_features` and :func:`fill_missing`."""
    conditions = {
        name: (
            blocks.reader(expression),
            {">": np.greater, "<": np.less}[comparison],
            np.nan if cutoff is None else cutoff,
        )
        for name, (expression, comparison, cutoff) in flag_conditions(
            inputs, cutoffs
        ).items()
    }
    readers = {
        name: blocks.reader(f"`{name}`")
        for name in inputs
        if name not in (*conditions, "extreme_v_count")
    }
    extreme_flags = list(map(extreme_flag, signal_columns(inputs)))

    def extract_features(matrix: np.ndarray) -> Iterator[np.ndarray]:
        flags = {
            name: compare(read(matrix), cutoff)
            for name, (read, compare, cutoff) in conditions.items()
        }
        flags["extreme_v_count"] = sum(
            map(flags.get, extreme_flags), np.zeros(matrix.shape[1], np.int32)
        )
        for name in inputs:
            values = (
                flags[name].astype(float) if name in flags else readers[name](matrix)
            )
            yield (
                np.where(np.isnan(values), medians[name], values)
                if name in medians
                else values
            )

    return extract_features


def _block_moments(blocks: ColumnBlocks, extract_features: Callable) -> DataFrame:
    """Compute each input's ``low``, ``high``, ``mean`` and ``deviation``, combining within- and between-block variance."""

    def compute_block_stats(matrix: np.ndarray) -> dict:
        stats = [
            (i, len(col), col.min(), col.max(), col.mean(), col.var())
            for i, col in enumerate(extract_features(matrix))
        ]
        return dict(
            zip(
                ("column_no", "rows", "low", "high", "centre", "variance"),
                map(np.array, zip(*stats)),
            )
        )

    stats_schema = "column_no bigint, rows bigint, low double, high double, centre double, variance double"
    mean = "sum(rows * centre) OVER (PARTITION BY column_no) / sum(rows) OVER (PARTITION BY column_no) AS mean"
    deviation = F.expr(
        "sqrt(sum(rows * (variance + pow(centre - mean, 2))) / sum(rows)) AS deviation"
    )
    grouped = (
        blocks.map(compute_block_stats, stats_schema)
        .selectExpr("*", mean)
        .groupBy("column_no")
    )
    return grouped.agg(
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.min("mean").alias("mean"),
        deviation,
    )


def _row_moments(values: DataFrame) -> DataFrame:
    """Compute the same statistics as :func:`_block_moments` from the output of :func:`long_values`."""
    aggregations = {
        "low": F.min,
        "high": F.max,
        "mean": F.avg,
        "deviation": F.stddev_pop,
    }
    return values.groupBy("column_no").agg(
        *(agg_func("value").alias(name) for name, agg_func in aggregations.items())
    )


def balanced_weight(class_sizes: Mapping[int, int]) -> Column:
    """Return row weights that give every class the same total weight and sum to the row count."""
    total_rows = sum(class_sizes.values())
    weights = (
        F.when(F.col("class_label") == label, total_rows / (len(class_sizes) * size))
        for label, size in class_sizes.items()
    )
    return F.coalesce(*weights, F.lit(None).cast("double"))


@dataclass(frozen=True)
class Preprocessing:
    """Fitted steps that turn raw payments into standardized inputs. ``scaling`` holds means and standard deviations."""

    cutoffs: Cutoffs
    medians: dict[str, float]
    scaling: dict[str, list[float]]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        further_inputs: Sequence[str] = (),
        blocks: ColumnBlocks | None = None,
    ) -> Preprocessing:
        """Fit cutoffs, medians and scaling. A constant input is centred and divided by 1.

        If ``train`` is already packed into ``blocks``, only those are read.
        """
        columns = numeric_columns(train)
        # No nullable input depends on a cutoff, so cutoffs and medians can be computed in the same scans.
        quantile_specs = cutoff_quantile_specs(columns) | _median_quantile_specs(
            columns, further_inputs
        )
        quantile_stats = quantiles(blocks or add_base_features(train), quantile_specs)
        cutoffs = Cutoffs.from_quantiles(quantile_stats)
        medians = _extract_medians(quantile_stats)
        inputs = [*model_inputs(columns), *further_inputs]
        if blocks:
            moments = _block_moments(
                blocks, _make_feature_extractor(blocks, inputs, cutoffs, medians)
            )
        else:
            imputed_exprs = [_impute_sql(name, medians) for name in inputs]
            moments = _row_moments(
                long_values(add_features(train, cutoffs), imputed_exprs)
            )
        scaling_by_index = dict(
            moments.selectExpr(
                "column_no", "if(low < high, array(mean, deviation), array(low, 1))"
            ).collect()
        )
        return cls(
            cutoffs,
            medians,
            {
                name: scaling_by_index.get(i, [0.0, 1.0])
                for i, name in enumerate(inputs)
            },
        )

    @property
    def inputs(self) -> list[str]:
        """Names of the model inputs, in order."""
        return list(self.scaling)

    def apply(self, payments: DataFrame) -> DataFrame:
        """Add the feature columns, which keep their missing values, and the imputed and scaled ``INPUTS`` array."""
        scaled_sql = ", ".join(
            f"({_impute_sql(name, self.medians)} - {double_sql(mean)}) * {double_sql(1 / (deviation or 1))}"
            for name, (mean, deviation) in self.scaling.items()
        )
        return add_features(payments, self.cutoffs).withColumn(
            INPUTS, with_codegen_barrier(F.expr(f"array({scaled_sql})"))
        )

    def standardizer(self, blocks: ColumnBlocks) -> Callable:
        """Build a function that yields each of the ``INPUTS`` from a packed matrix, matching :meth:`apply`."""
        extract_features = _make_feature_extractor(
            blocks, self.inputs, self.cutoffs, self.medians
        )
        scaling = [
            (mean, 1 / (deviation or 1)) for mean, deviation in self.scaling.values()
        ]
        return lambda matrix: (
            (values - mean) * factor
            for values, (mean, factor) in zip(extract_features(matrix), scaling)
        )

    def pick(self, names: Sequence[str]) -> Column:
        """Select the named inputs from ``INPUTS`` as an array column."""
        if list(names) == self.inputs:
            return F.col(INPUTS)
        return F.array(
            *(F.expr(f"{INPUTS}[{self.inputs.index(name)}]") for name in names)
        )

    def write(self, spark: SparkSession, folder: str) -> None:
        """Save the cutoffs, medians and scaling to ``folder``."""
        self.cutoffs.write(spark, folder)
        storage.write_json(
            spark,
            f"{folder}/preprocessing.json",
            {"medians": self.medians, "scaling": self.scaling},
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Preprocessing:
        """Load the preprocessing saved in ``folder``."""
        return cls(
            Cutoffs.read(spark, folder),
            **storage.read_json(spark, f"{folder}/preprocessing.json"),
        )


def _training_task_count(rows: int) -> int:
    """Choose the task count. Each task sends statistics for every tree node, so tasks grow in size as well as number."""
    return max(math.isqrt(rows) // 50, math.ceil(rows / MAX_ROWS_PER_TRAINING_TASK), 2)


def _round_scaling(mean: float, deviation: float) -> list[float]:
    """Round off the low-order bits of the scaling parameters, which depend on summation order."""
    step = 2.0 ** (math.frexp(deviation)[1] - 32)
    return [value - math.remainder(value, step) for value in (mean, deviation)]


def _compute_class_quotas(
    class_sizes: Mapping[int, int], max_rows: int
) -> dict[int, int]:
    """Split ``max_rows`` evenly across classes, reallocating a minority class's unused quota to the others."""
    quotas: dict[int, int] = {}
    for label, size in sorted(class_sizes.items(), key=lambda entry: entry[::-1]):
        quotas[label] = min(
            size,
            max(
                1, (max_rows - sum(quotas.values())) // (len(class_sizes) - len(quotas))
            ),
        )
    return quotas


def _stratified_sample(
    train: DataFrame, quotas: Mapping[int, int], seed: int
) -> DataFrame:
    """Sample each class's quota by taking the rows with the lowest seeded hash of ``txn_id``, without sorting."""
    hash_expr = f"double(shiftrightunsigned(xxhash64({seed:d}L, txn_id), 11))"
    class_hashes = {
        str(label): f"if(class_label = {label}, {hash_expr}, NULL)" for label in quotas
    }
    stats = order_statistics(
        train, class_hashes, lambda label, _: [quotas[int(label)] - 1]
    )
    max_hashes = {
        label: stats[label].values[quotas[int(label)] - 1] for label in class_hashes
    }
    return train.filter(
        " OR ".join(
            f"{class_hashes[label]} <= {double_sql(max_hashes[label])}"
            for label in class_hashes
        )
    )


@dataclass(frozen=True)
class TrainingSet:
    """Standardized, weighted training rows, materialized once and reused across model fits.

    If the rows are ``binned``, only that much smaller representation is materialized.
    """

    preprocessing: Preprocessing
    class_sizes: dict[int, int]
    rows: DataFrame
    binned: BinnedRows | None = None

    @classmethod
    def prepare(
        cls,
        train: DataFrame,
        max_rows: int | None = None,
        seed: int = policy.SEED,
        further_inputs: Sequence[str] = (),
        bins: int | None = None,
    ) -> TrainingSet:
        """Fit the preprocessing on all labelled raw payments, and apply it to at most ``max_rows`` of them.

        Above that limit the classes are downsampled, majority class first. Weights are based on the
        sampled ``class_sizes``, so the classes stay balanced. Pass a forest's ``bins`` to
        pre-bin training sets with more than ``LARGE_TRAINING_ROWS`` rows.

        Bootstrap samples depend on partitioning and row order, so both are derived from row ids
        alone: not from file boundaries, cluster size or any row outside ``train``.
        """
        class_sizes = dict(train.groupBy("class_label").count().collect())
        quotas = (
            _compute_class_quotas(class_sizes, max_rows) if max_rows else class_sizes
        )
        projected_df = train.select(
            "txn_id",
            "class_label",
            *raw_input_columns(numeric_columns(train)),
            *further_inputs,
        )
        full_df = repartition_small_scan(projected_df)
        blocks = None
        use_all_rows = quotas == class_sizes
        is_binned = bins and sum(quotas.values()) > LARGE_TRAINING_ROWS
        binning_exprs = (
            ["class_label", edge_sample_predicate(quotas, bins, seed)]
            if is_binned
            else []
        )
        if sum(class_sizes.values()) > LARGE_TRAINING_ROWS:
            blocks = _pack_input_blocks(full_df, further_inputs, *binning_exprs)
        with ExitStack() as stack:
            # A dataset larger than max_rows is rescanned rather than cached.
            if use_all_rows:
                stack.enter_context(blocks.kept() if blocks else cached(full_df))
            fitted = Preprocessing.fit(full_df, further_inputs, blocks)
            preprocessing = replace(
                fitted,
                scaling={
                    name: _round_scaling(*params)
                    for name, params in fitted.scaling.items()
                },
            )
            sampled_df = (
                full_df if use_all_rows else _stratified_sample(full_df, quotas, seed)
            )
            if is_binned:
                blocks = (
                    blocks
                    if use_all_rows
                    else _pack_input_blocks(sampled_df, further_inputs, *binning_exprs)
                )
                binned = BinnedRows.of(
                    blocks, preprocessing.standardizer(blocks), quotas, bins, seed
                )
                return cls(
                    preprocessing,
                    quotas,
                    preprocessing.apply(sampled_df).select("class_label", INPUTS),
                    binned,
                )
            partitioned_df = sampled_df.repartition(
                _training_task_count(sum(quotas.values())), "txn_id"
            )
            rows = checkpoint(
                preprocessing.apply(
                    partitioned_df.sortWithinPartitions("txn_id")
                ).select("class_label", INPUTS)
            )
        return cls(preprocessing, quotas, rows)

    @property
    def is_large(self) -> bool:
        """Whether there are enough rows that a single fit saturates a cluster and is expensive to repeat."""
        return sum(self.class_sizes.values()) > LARGE_TRAINING_ROWS

    def examples(self, inputs: Sequence[str]) -> DataFrame:
        """Return the ``label``, ``weight`` and ``features`` columns for a Spark ML estimator."""
        return self.rows.select(
            F.col("class_label")
            .cast("double")
            .alias("label", metadata=_BINARY_LABEL_METADATA),
            balanced_weight(self.class_sizes).alias("weight"),
            array_to_vector(self.preprocessing.pick(inputs)).alias("features"),
        )
