"""Approximate nearest neighbour search for the reviewed payments (precedents) most similar to each alert.

Precedents are partitioned into cells around k-means centroids (an IVF index), and each alert runs an exact search
in its nearest cells only. The number of probes is calibrated by first searching all cells for a bounded sample of
alerts. Skewed cells are salted into blocks on both sides, so no task holds more than one block from each side.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from fraudsieve.operators.joins import join_lookup
from fraudsieve.schema import signal_columns
from fraudsieve.session import create_small_df
from fraudsieve.sources.scratch import checkpoint

BLOCK_ROWS = 4096
MOST_CELLS = 4096
SAMPLED_PER_CELL = 32
SAMPLED_ALERTS = 500

_TILE_ROWS = 128
_LLOYD_STEPS = 5
_RESULT_SCHEMA = "txn_id bigint, precedent_txn_id bigint, precedent_label int, distance double, probe int"


def _sample_by_id_hash(df: DataFrame, rows: int, sample_size: int) -> DataFrame:
    """Deterministically sample about ``sample_size`` rows by hashing ``txn_id``."""
    return df.filter(F.pmod(F.xxhash64("txn_id"), F.lit(max(rows, 1))) < sample_size)


def _fit_centroids(
    precedents_df: DataFrame, rows: int, num_cells: int, num_dims: int
) -> np.ndarray:
    sample = (
        _sample_by_id_hash(precedents_df, rows, num_cells * SAMPLED_PER_CELL)
        .orderBy(F.hash("txn_id"), "txn_id")
        .toArrow()
    )
    points = sample["point"].combine_chunks().flatten().to_numpy().reshape(-1, num_dims)
    centroids = points[:num_cells].copy()
    for _ in range(_LLOYD_STEPS):
        tiles = np.array_split(points, math.ceil(len(points) / _TILE_ROWS))
        sq_norms = (centroids**2).sum(axis=1)
        assignments = np.concatenate(
            [(sq_norms - 2 * tile @ centroids.T).argmin(axis=1) for tile in tiles]
        )
        for cell in np.unique(assignments):
            centroids[cell] = points[assignments == cell].mean(axis=0)
    return centroids


def _nearest_cells(centroids: np.ndarray, count: int) -> Column:
    @F.arrow_udf("array<int>")
    def nearest_cells(batch: pa.Array) -> pa.Array:
        points = batch.flatten().to_numpy().reshape(len(batch), -1)
        sq_norms = (centroids**2).sum(axis=1)
        ranked = (
            np.argsort(sq_norms - 2 * centroids @ point, kind="stable")[:count]
            for point in points
        )
        return pa.array(
            [cells.astype(np.int32) for cells in ranked], pa.list_(pa.int32())
        )

    return nearest_cells("point")


def _search_probed_cells(
    probes_df: DataFrame,
    precedents_df: DataFrame,
    cell_sizes: dict[int, int],
    count: int,
) -> DataFrame:
    """Return each alert's ``count`` nearest precedents within its probed cells."""

    def search_block(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        query_ids = queries["txn_id"].to_numpy()
        candidate_ids = candidates["txn_id"].to_numpy()
        pairs = [np.empty((2, 0), np.int64)]
        distances = [np.empty(0)]
        if len(query_ids) and len(candidate_ids):
            query_points, candidate_points = (
                np.stack(table["point"].to_numpy()) for table in (queries, candidates)
            )
            sq_norms = (candidate_points**2).sum(axis=1)
            for start in range(0, len(query_ids), _TILE_ROWS):
                tile = query_points[start : start + _TILE_ROWS]
                # Prefilter by matrix product, allowing for rounding error, then compute exact shortlist distances.
                scores = sq_norms - 2 * tile @ candidate_points.T
                tolerance = 1e-12 * (sq_norms + (tile**2).sum(axis=1)[:, None])
                kth = min(count, len(candidate_ids) - 1)
                is_shortlisted = (
                    scores - tolerance
                    <= np.partition(scores + tolerance, kth, axis=1)[:, [kth]]
                )
                for row, shortlist in enumerate(
                    map(np.flatnonzero, is_shortlisted), start
                ):
                    shortlist = shortlist[candidate_ids[shortlist] != query_ids[row]]
                    exact_distances = np.sqrt(
                        ((candidate_points[shortlist] - query_points[row]) ** 2).cumsum(
                            axis=1
                        )[:, -1]
                    )
                    top_k = np.lexsort((candidate_ids[shortlist], exact_distances))[
                        :count
                    ]
                    pairs.append(np.stack([np.full(len(top_k), row), shortlist[top_k]]))
                    distances.append(exact_distances[top_k])
        alert, precedent = (
            table.take(indices)
            for table, indices in zip((queries, candidates), np.hstack(pairs))
        )
        columns = (
            alert["txn_id"],
            precedent["txn_id"],
            precedent["label"],
            np.hstack(distances),
            alert["probe"],
        )
        return pa.table(
            columns, [column.split()[0] for column in _RESULT_SCHEMA.split(", ")]
        )

    probe_counts = probes_df.groupBy("cell").count().collect()
    block_counts = [
        (
            cell,
            math.ceil(num_alerts / BLOCK_ROWS),
            math.ceil(cell_sizes[cell] / BLOCK_ROWS),
        )
        for cell, num_alerts in probe_counts
    ]
    block_counts_df = F.broadcast(
        create_small_df(
            probes_df.sparkSession,
            block_counts,
            "cell int, alert_blocks int, precedent_blocks int",
        )
    )

    def salt_and_group(rows: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        salted_df = rows.join(block_counts_df, "cell").withColumn(
            salt_col, F.pmod(F.hash("txn_id"), F.col(f"{salt_col}s"))
        )
        replicated_df = salted_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1))
        )
        # Both sides share lineage, so re-alias the columns to avoid ambiguous references in the cogroup.
        return replicated_df.toDF(*replicated_df.columns).groupBy(
            "cell", "alert_block", "precedent_block"
        )

    block_cols = "alert_block", "precedent_block"
    cogrouped = salt_and_group(probes_df, *block_cols).cogroup(
        salt_and_group(precedents_df, *reversed(block_cols))
    )
    rank = F.row_number().over(
        Window.partitionBy("txn_id").orderBy("distance", "precedent_txn_id")
    )
    ranked_df = cogrouped.applyInArrow(search_block, _RESULT_SCHEMA).withColumn(
        "neighbour_rank", rank
    )
    return ranked_df.filter(F.col("neighbour_rank") <= count)


def nearest_precedents(
    payments: DataFrame,
    alerts: DataFrame,
    verdicts: DataFrame,
    count: int = 5,
    recall: float = 0.97,
) -> DataFrame:
    """Return each alert's ``count`` nearest payments with a ``verdict``, by Euclidean distance on the raw signals.

    Null signals are treated as 0, self-matches are excluded, and ties are broken by lowest id. Every alert
    gets its full number of rows with exact distances, and about ``recall`` of the true neighbours are found.
    """
    signals = signal_columns(payments.columns)
    points_df = payments.select(
        "txn_id",
        F.expr(f"array({', '.join(f'coalesce({v}, 0D)' for v in signals)}) AS point"),
    )
    queries_df, reviewed_df = (
        checkpoint(join_lookup(points_df, checkpoint(lookup_df), ["txn_id"], "txn_id"))
        for lookup_df in (
            alerts.select("txn_id"),
            verdicts.selectExpr("txn_id", "verdict AS label"),
        )
    )
    num_reviewed = reviewed_df.count()
    num_cells = min(math.ceil(num_reviewed / BLOCK_ROWS), MOST_CELLS)
    centroids = (
        _fit_centroids(reviewed_df, num_reviewed, num_cells, len(signals))
        if num_cells > 1
        else np.zeros((1, len(signals)))
    )
    precedents_df = checkpoint(
        reviewed_df.withColumn("cell", _nearest_cells(centroids, 1)[0])
    )
    cell_sizes = dict(sorted(precedents_df.groupBy("cell").count().collect())) or {0: 1}

    def search(df: DataFrame, num_probes: int) -> DataFrame:
        probes_df = df.select(
            "*",
            F.posexplode(_nearest_cells(centroids[list(cell_sizes)], num_probes)).alias(
                "probe", "place"
            ),
        )
        return _search_probed_cells(
            probes_df.withColumn("cell", F.lit(list(cell_sizes))[F.col("place")]),
            precedents_df,
            cell_sizes,
            count,
        )

    # Probed cells are never empty, so count + 1 of them hold enough precedents even after excluding a self-match.
    num_probes = count + 1
    if len(cell_sizes) > num_probes:
        exact_df = search(
            _sample_by_id_hash(queries_df, queries_df.count(), SAMPLED_ALERTS),
            len(cell_sizes),
        )
        num_probes = max(
            num_probes,
            math.ceil(exact_df.agg(F.percentile("probe", recall)).first()[0] or 0) + 1,
        )
    return search(queries_df, num_probes).select(
        "txn_id", "neighbour_rank", "precedent_txn_id", "precedent_label", "distance"
    )
