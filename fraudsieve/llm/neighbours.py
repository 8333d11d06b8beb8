"""Nearest neighbours by inner product, as a block matrix join with an int8 first pass.

Queries and candidates are hash-partitioned into blocks by id, and each pair of blocks is one unit of work.
Within it, int8 product tiles estimate every score together with a bound on the quantisation error. Only pairs
that could be in a query's top k are rescored from the original vectors, so the result is exact.
Heaps merge the rescored pairs, first across tiles and then across blocks.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from fraudsieve.functions.names import named
from fraudsieve.llm.batches import batch_by_size, rows

_QUERY_TILE = 128
_FIRST_CANDIDATE_TILE = 512
_CANDIDATE_TILE = 2048

# Memory cost of one result, in vector components. A query's results stay in memory with its block.
_VALUES_PER_RESULT = 7

# Pairs that remain after pruning are rescored in batches of about this many components.
_VALUES_PER_BATCH = 2**15

# Up to this many dimensions, sums of int8 products are exact in float32, for which numpy has a fast matmul.
_MAX_EXACT_FLOAT32_DIMS = 2**24 // 127**2

# Added to each vector's quantisation error, relative to its norm, to cover rounding in float32.
_ROUNDING_TOLERANCE = 1e-6

_RESULT_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"

# A query's current top k, nearest first, as (negated score, candidate id) pairs.
TopK = list[tuple[float, int]]


class QuantisedTile(NamedTuple):
    """Vectors and their int8 codes. Each vector is ``scale * (codes + e)``, where ``e`` has norm at most ``error``."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scale: np.ndarray
    length: np.ndarray
    error: np.ndarray


def quantise(ids: np.ndarray, vectors: np.ndarray) -> QuantisedTile:
    """Quantise to int8 by scaling each vector's largest absolute component to 127 and rounding."""
    max_abs = np.abs(vectors).max(axis=1)
    scaled = vectors / max_abs[:, None] * 127
    codes = np.rint(scaled)
    norm = np.linalg.norm(codes, axis=1)
    error = np.linalg.norm(scaled - codes, axis=1) + _ROUNDING_TOLERANCE * norm
    return QuantisedTile(
        ids, vectors, codes.astype(np.int8), max_abs / 127, norm, error
    )


def _quantised_inner_products(
    queries: QuantisedTile, candidates: QuantisedTile
) -> np.ndarray:
    dtype = (
        np.float32 if queries.codes.shape[1] <= _MAX_EXACT_FLOAT32_DIMS else np.float64
    )
    return queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T


def score_bounds(
    queries: QuantisedTile, candidates: QuantisedTile
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each pair's inner product, using the Cauchy-Schwarz inequality."""
    products = _quantised_inner_products(queries, candidates)
    margin = np.outer(queries.error, candidates.length) + np.outer(
        queries.length + queries.error, candidates.error
    )
    scale = np.outer(queries.scale, candidates.scale)
    return (products - margin) * scale, (products + margin) * scale


def may_reach_threshold(
    queries: QuantisedTile, candidates: QuantisedTile, thresholds: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs whose inner product may reach their query's threshold.

    All pairs of a query use the widest of their :func:`score_bounds` margins, so that each costs only one
    multiplication and one comparison. Pruning stays effective when a tile's candidates have similar magnitudes.
    """
    max_scale = candidates.scale.max()
    scale = candidates.scale / max_scale
    products = _quantised_inner_products(queries, candidates)
    max_norm = (candidates.length * scale).max()
    max_error = (candidates.error * scale).max()
    margin = queries.error * max_norm + (queries.length + queries.error) * max_error
    products *= scale.astype(products.dtype)
    with np.errstate(over="ignore"):
        cutoffs = (thresholds / queries.scale / max_scale - margin).astype(
            products.dtype
        )
    return ~(products < cutoffs[:, None])


def _select_candidate_rows(
    ids: np.ndarray, vectors: np.ndarray, copies: int
) -> np.ndarray:
    """Return row indices for the ``copies`` smallest ids of each distinct vector, by descending max norm."""
    vector_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
    group_ids = np.unique(vector_bytes, return_inverse=True)[1]
    order = np.lexsort((ids, group_ids))
    selected = order[
        np.arange(len(order)) - group_ids[order].searchsorted(group_ids[order]) < copies
    ]
    return selected[np.argsort(-np.abs(vectors[selected]).max(axis=1), kind="stable")]


def _build_tiles(
    block: pa.Table, initial_size: int, size: int, copies: float = math.inf
) -> list[QuantisedTile]:
    """Split a block's selected rows into quantised tiles that double from ``initial_size`` up to ``size``."""
    ids = block["id"].to_numpy()
    vectors = (
        block["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    remaining = _select_candidate_rows(ids, vectors, copies)
    tiles = []
    while len(remaining):
        tile_rows, remaining = np.split(
            remaining, [min(initial_size << len(tiles), size)]
        )
        tiles.append(quantise(ids[tile_rows], vectors[tile_rows].astype(np.float64)))
    return tiles


def _prune_pairs(
    queries: QuantisedTile, tile: QuantisedTile, thresholds: np.ndarray, k: int
) -> np.ndarray:
    """Return the pairs that need an exact score, as flat indices into the product tile."""
    if np.isfinite(thresholds).all() or len(tile.ids) <= k:
        return np.flatnonzero(may_reach_threshold(queries, tile, thresholds))
    # Until the heaps are full, use the tile's (k + 1)-th best lower bound as the threshold: one may be a self-match.
    lower, upper = score_bounds(queries, tile)
    return np.flatnonzero(
        ~(upper < np.partition(lower, -k - 1, axis=1)[:, -k - 1, None])
    )


def _search_top_k(
    queries: QuantisedTile, tiles: list[QuantisedTile], k: int
) -> list[TopK]:
    # Min-heaps of (score, negated id), so the worst entry is at the root.
    heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
    for tile in tiles:
        thresholds = np.array(
            [heap[0][0] if len(heap) == k else -np.inf for heap in heaps]
        )
        pairs = _prune_pairs(queries, tile, thresholds, k)
        for batch in np.array_split(
            pairs, 1 + len(pairs) * tile.codes.shape[1] // _VALUES_PER_BATCH
        ):
            query_idx, candidate_idx = np.divmod(batch, len(tile.ids))
            # Sum strictly left to right so that identical vectors get identical scores regardless of position.
            scores = np.cumsum(
                tile.vectors[candidate_idx] * queries.vectors[query_idx], axis=1
            )[:, -1]
            ids = tile.ids[candidate_idx]
            eligible = ~(scores < thresholds[query_idx]) & (
                ids != queries.ids[query_idx]
            )
            for i, score, vec_id in zip(
                query_idx[eligible].tolist(),
                scores[eligible].tolist(),
                ids[eligible].tolist(),
            ):
                heap = heaps[i]
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(
                    heap, (score, -vec_id)
                )
    return [
        sorted((-score, -negated_id) for score, negated_id in heap) for heap in heaps
    ]


def _to_ranked_batch(lists: list[tuple[int, TopK]]) -> pa.RecordBatch:
    ranked = [
        (query_id, rank, vec_id, -neg_score)
        for query_id, top_k in lists
        for rank, (neg_score, vec_id) in enumerate(top_k, 1)
    ]
    return pa.record_batch(
        [[row[i] for row in ranked] for i in range(len(_RESULT_ARROW_SCHEMA))],
        schema=_RESULT_ARROW_SCHEMA,
    )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        named(id_col).cast("bigint").alias("id"), named(vector_col).alias("vector")
    )
    is_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return vectors.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _block_count(vectors: DataFrame, block_values: int, further_values: int = 0) -> int:
    return max(
        1,
        math.ceil(
            (vectors.agg(F.sum(F.size("vector") + further_values)).first()[0] or 0)
            / block_values
        ),
    )


def _replicate_to_blocks(
    vectors: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> GroupedData:
    """Hash each id's vector to one block on its side of the join, and replicate it to every block on the other."""
    # Deduplicate by id first, using map-side aggregation; otherwise all duplicates would land in one block.
    deduplicated = vectors.groupBy("id").agg(F.min("vector").alias("vector"))
    assigned = deduplicated.withColumns(
        {
            "dimension": F.size("vector"),
            block_col: F.pmod(F.hash("id"), F.lit(num_blocks)),
        }
    )
    replicated = assigned.withColumn(
        other_block_col, F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
    )
    return replicated.groupBy("dimension", "query_block", "candidate_block")


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_values: int = 2**23,
) -> DataFrame:
    """Return each query's top ``k`` by inner product as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Scores are exact in double precision, and ties go to the smaller id. A query is not its own neighbour,
    and gets all candidates if there are fewer than ``k``. Rows with a null id and vectors that are null,
    zero, or contain a null or non-finite component are excluded. Only vectors of equal dimension are compared.
    For duplicate ids, the vector that sorts first is kept. Other columns are ignored.

    A block holds about ``block_values`` components, regardless of duplicate ids or vectors. Larger blocks
    need more memory but shuffle less data.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries, id_col, vector_col)
    candidates = _filter_valid_vectors(candidates, id_col, vector_col)
    num_query_blocks = _block_count(
        queries, block_values, further_values=_VALUES_PER_RESULT * k
    )
    num_candidate_blocks = max(
        _block_count(candidates, block_values),
        queries.sparkSession.sparkContext.defaultParallelism,
    )

    def join_blocks(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        if not len(query_block) or not len(candidate_block):
            return _RESULT_ARROW_SCHEMA.empty_table()
        # Ties go to the smaller id, so only k copies of a duplicate vector are needed, plus one for a self-match.
        tiles = _build_tiles(
            candidate_block, _FIRST_CANDIDATE_TILE, _CANDIDATE_TILE, copies=k + 1
        )
        results = (
            zip(tile.ids.tolist(), _search_top_k(tile, tiles, k))
            for tile in _build_tiles(query_block, _QUERY_TILE, _QUERY_TILE)
        )
        return pa.Table.from_batches(
            [_to_ranked_batch(list(tile_results)) for tile_results in results]
        )

    def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = (
            (
                query_id,
                heapq.nsmallest(k, ((-score, vec_id) for _, vec_id, score in matches)),
            )
            for query_id, matches in groupby(rows(batches), itemgetter(0))
        )
        yield from map(
            _to_ranked_batch, batch_by_size(merged, 10_000, lambda entry: len(entry[1]))
        )

    query_groups = _replicate_to_blocks(
        queries,
        "query_block",
        num_query_blocks,
        "candidate_block",
        num_candidate_blocks,
    )
    candidate_groups = _replicate_to_blocks(
        candidates,
        "candidate_block",
        num_candidate_blocks,
        "query_block",
        num_query_blocks,
    )
    block_results = (
        query_groups.cogroup(candidate_groups)
        .applyInArrow(join_blocks, _RESULT_SCHEMA)
        .drop("rank")
    )
    return (
        block_results.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge_blocks, _RESULT_SCHEMA)
    )
