"""Test histogram subtraction for large nodes, using synthetic data small enough to also count directly."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudsieve.model import binning, levels, preprocessing
from fraudsieve.model.binning import BinnedRows
from fraudsieve.model.preprocessing import TrainingSet

TREES, DEPTH = 4, 7


@pytest.fixture(scope="module")
def binned(spark) -> BinnedRows:
    signal_exprs = (
        f"double(pmod(hash(id, {i}), {20 * i})) AS v{i}" for i in (1, 2, 3, 4)
    )
    features_df = spark.range(12_001).selectExpr(
        "id AS txn_id", *signal_exprs, "double(id % 50) AS amount"
    )
    payments_df = features_df.withColumn(
        "class_label", F.expr("int(v1 + v2 + v3 + v4 + pmod(hash(txn_id), 90) > 190)")
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(preprocessing, "LARGE_TRAINING_ROWS", 0)
        patch.setattr(binning, "MOST_SLAB_ROWS", 4000)
        return TrainingSet.prepare(payments_df, bins=32).binned


def test_histogram_cache_is_bounded_and_does_not_change_splits(binned, monkeypatch):
    def grow_trees() -> tuple[list[bytes], int]:
        subtraction_counts.clear()
        feature_indices = list(range(len(binned.edges)))
        trees = levels.grow_partial_trees(
            binned, feature_indices, np.array([1.0, 7.0]), TREES, DEPTH, (2, 300), 42
        )
        return [level.tobytes() for tree in trees for level in tree.levels], max(
            subtraction_counts
        )

    def frontier_spy(*args):
        result = original_frontier(*args)
        subtraction_counts.append(len(result.smaller))
        return result

    subtraction_counts = []
    original_frontier = levels.PartialTree.frontier
    monkeypatch.setattr(levels.PartialTree, "frontier", frontier_spy)
    monkeypatch.setattr(
        levels,
        "_MOST_KEPT_COUNTS",
        5 * TREES * sum(2 * len(edges) + 2 for edges in binned.edges),
    )
    splits, max_subtractions = grow_trees()
    assert (len(splits), max_subtractions) == (TREES * DEPTH, 5)

    monkeypatch.setattr(levels, "_MOST_KEPT_COUNTS", 0)
    monkeypatch.setattr(levels, "_SLABS_PER_TASK", 1)
    assert grow_trees() == (splits, 0)


@pytest.mark.parametrize("large_levels", [0, 2, 4, 5])
def test_bitsets_and_index_lists_route_rows_to_same_nodes(large_levels):
    rng = np.random.default_rng(5)
    branches = rng.integers(2, size=(5, 1003))
    in_bag = rng.random(1003) < 0.6
    routes = [
        np.array([[node, depth, 0] for node in range(2**depth)]) for depth in range(5)
    ]
    is_large = [bytes([depth < large_levels] * 2**depth) for depth in range(5)]
    target_nodes = [31, *range(20)]
    expected_nodes = 2 ** np.arange(5)[::-1] @ branches
    rows_by_node = levels._make_row_router()(
        2 * branches.astype(np.uint8), in_bag, routes, 0, False, target_nodes, is_large
    )
    for node, row_indices in zip(target_nodes, rows_by_node, strict=True):
        assert (
            row_indices.tolist()
            == np.flatnonzero(in_bag & (expected_nodes == node)).tolist()
        )
