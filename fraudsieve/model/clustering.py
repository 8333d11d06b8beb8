"""K-means clustering of alerts by their signal pattern."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudsieve import policy
from fraudsieve.schema import signal_columns
from fraudsieve.session import run_concurrently, create_small_df
from fraudsieve.sources.scratch import checkpoint

NUM_STARTS = 4

_MAX_STARTS = 40


def cluster_by_signals(
    alerts: DataFrame, clusters: int = 5, seed: int = policy.SEED
) -> DataFrame:
    """Return each alert's ``cluster_no``, numbered from the largest cluster, and its squared distance to the centroid.

    Signals are used unscaled, with nulls filled with 0. If there are at most ``clusters`` distinct
    patterns, each gets its own cluster.
    """
    point = F.expr(
        f"array({', '.join(f'coalesce({signal}, 0)' for signal in signal_columns(alerts.columns))})"
    )
    points = (
        alerts.select("txn_id", point.alias("point"))
        .repartition("txn_id")
        .sortWithinPartitions("txn_id")
    )
    points = checkpoint(points).withColumn("features", array_to_vector("point"))

    patterns = points.select("point").distinct().take(clusters + 1)
    if len(patterns) > clusters:
        assigned = _fit_best_kmeans(points, clusters, seed).transform(points)
    else:
        indexed_patterns = [(index, row.point) for index, row in enumerate(patterns)]
        cluster_lookup = create_small_df(
            alerts.sparkSession, indexed_patterns, "prediction int, point array<double>"
        )
        assigned = points.join(F.broadcast(cluster_lookup), "point")

    cluster_stats = assigned.groupBy("prediction").agg(
        F.count("*").alias("size"),
        F.min("txn_id").alias("first_id"),
        Summarizer.mean(F.col("features")).alias("mean"),
    )
    sorted_clusters = sorted(
        cluster_stats.collect(), key=lambda cluster: (-cluster.size, cluster.first_id)
    )
    centroids = create_small_df(
        alerts.sparkSession,
        [
            (cluster.prediction, rank, cluster.mean.toArray())
            for rank, cluster in enumerate(sorted_clusters, start=1)
        ],
        "prediction int, cluster_no int, mean array<double>",
    )
    return assigned.join(F.broadcast(centroids), "prediction").selectExpr(
        "txn_id",
        "cluster_no",
        "aggregate(zip_with(point, mean, (x, m) -> (x - m) * (x - m)), 0D, (sum, d) -> sum + d) AS squared_distance",
    )


def _fit_best_kmeans(points: DataFrame, clusters: int, seed: int) -> KMeansModel:
    """Return the lowest-cost of several runs with no empty cluster. Heavy tails make poor local minima common."""

    def fit(seed_offset: int) -> KMeansModel:
        return KMeans(
            k=clusters, initSteps=clusters, maxIter=100, seed=seed + seed_offset
        ).fit(points)

    for batch_start in range(0, _MAX_STARTS, NUM_STARTS):
        models = run_concurrently(
            points.sparkSession, fit, range(batch_start, batch_start + NUM_STARTS)
        )
        for model in sorted(models, key=lambda model: model.summary.trainingCost):
            if all(model.summary.clusterSizes):
                return model
    raise RuntimeError(f"k-means left a cluster empty in each of {_MAX_STARTS} starts")
