"""Test the block matrix nearest-neighbour join against a brute-force reference."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from fraudsieve.llm import neighbours, queries
from fraudsieve.session import create_small_df
from tests.comparison import assert_tables_equal
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(
    query_rows: list[tuple], corpus: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in corpus
            if vec_id != query_id and len(vector) == len(query)
        ]
        top_k = sorted(
            (-np.cumsum(np.multiply(query, vector))[-1], vec_id)
            for vec_id, vector in candidates
        )[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return results


@pytest.mark.parametrize("dimension", [1, 64, 1500])
def test_quantisation_error_bounds_hold_and_are_tight(dimension):
    rng = np.random.default_rng(dimension)
    vectors = rng.standard_t(5, (200, dimension)) * 10.0 ** rng.integers(
        -30, 30, (200, 1)
    )
    tile = neighbours.quantise(np.arange(200), vectors)
    lower, upper = neighbours.score_bounds(tile, tile)
    exact = vectors @ vectors.T
    norms = np.linalg.norm(vectors, axis=1)
    assert (
        tile.codes.dtype == np.int8
        and (lower <= exact).all()
        and (exact <= upper).all()
    )
    assert np.median((upper - lower) / np.outer(norms, norms)) < 0.1


@pytest.mark.parametrize("dimension", [1, 64, 1500])
@pytest.mark.parametrize("magnitudes", [0, 30])
def test_prefilter_keeps_every_pair_at_or_above_threshold(dimension, magnitudes):
    rng = np.random.default_rng(dimension)
    vectors = rng.normal(size=(200, dimension)) * 10.0 ** rng.integers(
        -magnitudes, magnitudes + 1, (200, 1)
    )
    tile = neighbours.quantise(np.arange(200), vectors)
    exact = vectors @ vectors.T
    thresholds = np.sort(exact, axis=1).T
    for threshold in thresholds[::9]:
        assert neighbours.may_reach_threshold(tile, tile, threshold)[
            exact >= threshold[:, None]
        ].all()
    assert (
        magnitudes
        or neighbours.may_reach_threshold(tile, tile, thresholds[-5]).mean() < 0.15
    )


def test_finds_all_neighbours_across_tiles_blocks_and_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_CANDIDATE_TILE", 25)
    monkeypatch.setattr(neighbours, "_QUERY_TILE", 7)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 12))
    vectors[::3] = 3 * vectors[0]
    # These vectors differ by far less than the int8 quantisation step.
    vectors[1::9] = 3 * vectors[1] + rng.normal(scale=1e-7, size=(100, 12))
    rows = list(enumerate(vectors.tolist()))
    df = create_small_df(spark, rows, VECTORS_SCHEMA)
    actual = neighbours.nearest_neighbours(
        df.filter("vec_id % 10 = 0"), df, k=5, block_values=1200
    )
    assert sorted(actual.collect()) == brute_force_neighbours(rows[::10], rows, 5)


@pytest.mark.parametrize("k", [1, 30])
def test_ranking_is_exact_with_duplicates_and_extreme_magnitudes(spark, monkeypatch, k):
    monkeypatch.setattr(neighbours, "_FIRST_CANDIDATE_TILE", 4)
    rng = np.random.default_rng(k)
    vectors = rng.normal(size=(1500, 5)) * 10.0 ** rng.integers(-30, 30, (1500, 1))
    vectors[::2] = 1e31 * rng.normal(size=5)
    rows = list(enumerate(vectors.tolist()))
    df = create_small_df(spark, rows + 700 * rows[:1], VECTORS_SCHEMA)
    actual = neighbours.nearest_neighbours(df.filter("vec_id % 25 = 0"), df, k)
    assert sorted(actual.collect()) == brute_force_neighbours(rows[::25], rows, k)


def test_invalid_vectors_are_excluded(spark):
    valid = [(-3, [1.0, 2.0]), (1, [-1.0, 0.5]), (2, [1.0, 2.0]), (3, [1.0, 1.0, 1.0])]
    valid += [(4, [2.0, 0.0, 0.0]), (5, [7.0])]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
    ]
    rows = [
        *valid,
        *enumerate(invalid, 10),
        (None, [9.0, 9.0]),
        valid[0],
        (2, [5.0, 5.0]),
    ]
    df = with_conflicting_columns(
        create_small_df(spark, rows, VECTORS_SCHEMA)
    ).selectExpr("*", "1 AS id", "2 AS score")
    assert sorted(
        neighbours.nearest_neighbours(df, df).collect()
    ) == brute_force_neighbours(valid, valid, 20)
    assert neighbours.nearest_neighbours(df, df.limit(0)).collect() == []
    assert neighbours.nearest_neighbours(df.limit(0), df).collect() == []


def test_report_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'"
        )
        expected = pa.table(connection.sql(queries.NEAREST_EMBEDDINGS_SQL))
    assert_tables_equal(queries.nearest_embeddings(spark, sample_dir), expected)
