"""Check the large-dataset trainer's per-level class counts against brute-force counts on a synthetic block."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from fraudsieve.model import levels

ROWS = 70_001
TREES = 3
SEED = 42
LEAF_SIZES = (2, 9000)


def test_dominant_node_rows_are_not_recounted():
    codes = np.zeros((2, 1000), np.uint8)
    codes[0, :10], codes[1, 5:30] = 2, 2
    routes = [np.array([[0, 0, 0]]), np.array([[0, 1, 0]])]
    row_indices = levels._make_row_router()(codes, np.ones(1000, bool), routes, 0, True)
    assert [indices.tolist() for indices in row_indices] == [
        list(range(30)),
        list(range(10, 30)),
    ]


@pytest.mark.parametrize("bins", [32, 200])
def test_split_counts_match_brute_force(bins):
    rng = np.random.default_rng(3)
    bins_per_feature = [bins, bins, 7, 2, 2, 1]
    code_type = np.min_scalar_type(2 * bins - 1)
    values = np.array(
        [
            (rng.random(ROWS) ** 2 * num_bins).astype(int)
            for num_bins in bins_per_feature
        ]
    )
    labels = (values[0] + values[1] + rng.integers(bins, size=ROWS) > 2 * bins).astype(
        int
    )
    block = pa.record_batch(
        {
            "slab": [0],
            "group": [0],
            "codes": [(2 * values + labels).astype(code_type).tobytes()],
        }
    )
    binned = SimpleNamespace(
        edges=[np.arange(num_bins - 1) for num_bins in bins_per_feature],
        code_type=code_type,
    )
    trees = [levels.PartialTree() for _ in range(TREES)]
    root_histograms = None
    dominant_node_flags = set()
    node_weights = [
        [levels._bootstrap_draw(SEED)(tree_id, 0, ROWS)] for tree_id in range(TREES)
    ]
    for depth in range(6):
        frontiers = SimpleNamespace(
            value={
                tree_id: tree.frontier(LEAF_SIZES) for tree_id, tree in enumerate(trees)
            }
        )
        dominant_node_flags |= {
            frontier.has_most for frontier in frontiers.value.values() if depth
        }
        build_histograms = levels._counter(
            binned, list(range(len(bins_per_feature))), frontiers, 1, SEED, depth == 0
        )
        select_splits = levels._make_split_selector(
            len(bins_per_feature),
            bins,
            frontiers,
            root_histograms,
            1 / np.bincount(labels),
            LEAF_SIZES,
            SEED,
        )
        split_rows = [
            next(select_splits((counts["tree"][0],), [counts])).to_pylist()[0]
            for counts in build_histograms([block])
        ]
        root_histograms = root_histograms or SimpleNamespace(
            value=[row["root"] for row in split_rows]
        )
        for tree, row in zip(trees, split_rows, strict=True):
            splits, parent_weights = (
                np.frombuffer(row["splits"], levels._SPLIT_DTYPE),
                node_weights[row["tree"]],
            )
            node_weights[row["tree"]] = [
                parent_weights[split["node"]]
                * ((values[split["input_no"]] > split["bin"]) == is_right)
                for split in splits
                for is_right in (False, True)
            ]
            expected = [
                np.bincount(labels, weights).tolist()
                for weights in node_weights[row["tree"]]
            ]
            assert splits["counts"].reshape(-1, 2).tolist() == expected
            tree.root_counts = (
                tree.root_counts if depth else np.array(row["first_counts"])
            )
            tree.levels.append(splits)
    assert dominant_node_flags == {False, True}
