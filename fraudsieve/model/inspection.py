"""Model inspection: global feature importance and per-alert feature contributions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudsieve import policy
from fraudsieve.functions.barrier import with_pushdown_barrier
from fraudsieve.functions.names import named
from fraudsieve.functions.triage import is_alert
from fraudsieve.model.forest import FraudModel
from fraudsieve.model.preprocessing import INPUTS
from fraudsieve.operators.quantiles import column_name
from fraudsieve.operators.ranking import average_precisions, compute_ranking_metrics
from fraudsieve.session import create_small_df
from fraudsieve.sources.scratch import checkpoint
from fraudsieve.sources.tables import repartition_small_scan

ROWS_PER_RING = 1000
SCORES_PER_SLICE = 250_000

_UNSHUFFLED = -1


def _importance_rank(importance_col: str) -> Column:
    """Rank by descending importance in a table that has one row per model input."""
    return F.row_number().over(Window.orderBy(F.desc(importance_col), "feature"))


def impurity_importance(spark: SparkSession, model: FraudModel) -> DataFrame:
    """Rank the inputs by their share of the forest's decrease in Gini impurity, highest first."""
    importances = create_small_df(
        spark, model.importances.items(), "feature string, importance double"
    )
    return importances.withColumn("importance_rank", _importance_rank("importance"))


def pair_with_donors(rows: DataFrame, count: int, repeats: int, seed: int) -> DataFrame:
    """For each ``repeat``, add the ``INPUTS`` of another random row as ``donor`` to each of the ``count`` rows.

    Rows are hashed into buckets of about ``ROWS_PER_RING``, and inputs are cyclically shifted by one row in each
    bucket. Every row is a donor exactly once, which gives a permutation without a global sort.
    """
    num_buckets = max(1, math.ceil(count / ROWS_PER_RING))
    row_hash = F.xxhash64(F.lit(seed), "repeat", "txn_id")
    window = Window.partitionBy("repeat", F.pmod(row_hash, F.lit(num_buckets))).orderBy(
        row_hash, "txn_id"
    )
    repeated = rows.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats)))
    )
    return repeated.withColumn(
        "donor", F.coalesce(F.lead(INPUTS).over(window), F.first(INPUTS).over(window))
    )


def _compute_score_boundaries(
    model: FraudModel, rows: DataFrame, count: int
) -> list[float]:
    """Estimate score boundaries for slices of about ``SCORES_PER_SLICE`` rows. They only affect load balancing."""
    num_slices = math.ceil(count / SCORES_PER_SLICE)
    sample = model.score_prepared(
        rows.filter(F.pmod(F.xxhash64("txn_id"), F.lit(count)) < 100 * num_slices)
    )
    return sample.approxQuantile(
        "fraud_probability",
        [i / num_slices for i in range(1, num_slices)],
        0.1 / num_slices,
    )


def compute_permutation_importance(
    model: FraudModel, validation: DataFrame, repeats: int = 1, seed: int = policy.SEED
) -> DataFrame:
    """Compute the drop in average precision when one input at a time is permuted across rows.

    All inputs are evaluated on all rows, in one pass through the trees. ``repeats`` averages
    over several permutations, which is worth its cost only on small tables.
    """
    input_names = model.preprocessing.inputs
    gini_importances = model.importances
    rows = model.preprocessing.apply(validation).selectExpr(
        "txn_id", "class_label AS actual_fraud", INPUTS
    )
    count = validation.count()
    scores = model.trees.swapped_probabilities(
        F.col(INPUTS), F.col("donor"), list(map(input_names.index, model.inputs))
    )
    paired = repartition_small_scan(
        checkpoint(pair_with_donors(rows, count, repeats, seed))
    )
    column_no = (F.col("score_no") + _UNSHUFFLED).cast("int")
    if count > SCORES_PER_SLICE:
        precisions = average_precisions(
            paired.withColumn("scores", scores),
            "repeat",
            _compute_score_boundaries(model, rows, count),
        )
        metrics = precisions.withColumn("column_no", column_no)
    else:
        exploded = paired.select(
            "repeat",
            "actual_fraud",
            F.posexplode(scores).alias("score_no", "fraud_probability"),
        )
        metrics = compute_ranking_metrics(
            exploded.withColumn("column_no", column_no), ["column_no", "repeat"]
        )
    metrics_by_input = metrics.groupBy("column_no").agg(
        F.avg("average_precision").alias("shuffled")
    )
    baseline = F.max(F.when(F.col("column_no") == _UNSHUFFLED, F.col("shuffled"))).over(
        Window.partitionBy()
    )
    return (
        metrics_by_input.withColumn("baseline", baseline)
        .filter(F.col("column_no") != _UNSHUFFLED)
        .select(
            column_name(input_names).alias("feature"),
            F.col("baseline").alias("baseline_average_precision"),
            F.col("shuffled").alias("shuffled_average_precision"),
            F.expr("baseline - shuffled").alias("importance"),
            F.lit([gini_importances.get(name, 0.0) for name in input_names])[
                F.col("column_no")
            ].alias("impurity_importance"),
        )
        .withColumns(
            {
                "importance_rank": _importance_rank("importance"),
                "impurity_rank": _importance_rank("impurity_importance"),
            }
        )
    )


def explain_alerts(
    model: FraudModel, payments: DataFrame, strongest: int = 5
) -> DataFrame:
    """Return the top contributing inputs for each payment that the model alerts on, without a shuffle.

    The decomposition is exact: ``base_probability`` plus the contributions of all inputs equals the score.
    ``input_value`` is the input before imputation and scaling, so it is null where it was missing.
    """
    # Recomputing the inputs for the few alerts is cheaper than carrying them through scoring for every payment.
    raw_cols = [
        named(name) for name in payments.columns if name in model.preprocessing.inputs
    ]
    scored = model.score(payments).select("txn_id", "fraud_probability", *raw_cols)
    alerts = model.preprocessing.apply(scored.filter(is_alert()))
    contributions = model.trees.contributions(model.preprocessing.pick(model.inputs))
    ranked_inputs_sql = "sort_array(transform(contributions, (value, column_no) -> struct(-value, column_no))).column_no"
    return (
        alerts.select(
            "txn_id",
            "fraud_probability",
            F.expr(f"array({', '.join(model.inputs)})").alias("values"),
            with_pushdown_barrier(contributions).alias("contributions"),
        )
        .select(
            "*",
            F.posexplode(F.slice(F.expr(ranked_inputs_sql), 1, strongest)).alias(
                "place", "column_no"
            ),
        )
        .select(
            "txn_id",
            "fraud_probability",
            F.lit(model.trees.base_probability).alias("base_probability"),
            F.expr("place + 1 AS input_rank"),
            column_name(model.inputs).alias("feature"),
            F.expr("values[column_no] AS input_value"),
            F.expr("contributions[column_no] AS contribution"),
        )
    )
