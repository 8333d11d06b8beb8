"""Tests for tree ensemble predictions against a pure-Python, row-by-row tree traversal."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fraudsieve.model.trees import MAX_BITMAP_LEVELS, BITMAP_BATCH_ROWS, TreeEnsemble
from fraudsieve.session import create_small_df


def generate_unbalanced_tree(
    rng: random.Random, tree_id: int, max_depth: int
) -> list[dict]:
    """Generate the nodes of a random tree with leaves at varying depths."""
    nodes, depths = [], [0]
    for node_id, level in enumerate(depths):
        split = {"input_no": -1, "threshold": 0.0, "left": -1, "right": -1}
        if level < max_depth and (level == depths[-1] or rng.random() < 0.6):
            split = {"input_no": rng.randrange(8), "threshold": float(rng.randrange(4))}
            split |= {"left": len(depths), "right": len(depths) + 1}
            depths += [level + 1] * 2
        nodes.append(
            {
                "grove": 0,
                "tree": tree_id,
                "node": node_id,
                **split,
                "fraud_share": rng.random(),
            }
        )
    return nodes


def mean_vote(forest: list[list[dict]], features: list[float]) -> float:
    total = 0.0
    for nodes in forest:
        node = nodes[0]
        while node["left"] >= 0:
            node = nodes[
                node[
                    (
                        "right"
                        if features[node["input_no"]] > node["threshold"]
                        else "left"
                    )
                ]
            ]
        total += node["fraud_share"]
    return total / len(forest)


@pytest.mark.parametrize(
    "depths", [[0], [10, 0, 1, MAX_BITMAP_LEVELS], [3, MAX_BITMAP_LEVELS + 2]]
)
def test_predictions_are_exact_and_use_row_traversal_only_above_bitmap_depth_limit(
    spark, monkeypatch, depths
):
    if max(depths) <= MAX_BITMAP_LEVELS:
        monkeypatch.setattr(
            TreeEnsemble,
            "_walk",
            lambda *_, **__: pytest.fail("Rows were walked one by one"),
        )
    rng = random.Random(7)
    forest = [
        generate_unbalanced_tree(rng, tree_id, depth)
        for tree_id, depth in enumerate(depths)
    ]
    ensemble = TreeEnsemble(
        spark, pa.Table.from_pylist([node for nodes in forest for node in nodes])
    )
    values = [0.0, 1.0, 2.0, 3.0, 4.0, float("nan")]
    features_df = create_small_df(
        spark, ([rng.choices(values, k=8)] for _ in range(1003)), "inputs array<double>"
    )
    scored_rows = features_df.withColumn(
        "vote", ensemble.probability(F.col("inputs"))
    ).collect()
    assert ensemble.depth == max(depths)
    assert [row.vote for row in scored_rows] == [
        mean_vote(forest, row.inputs) for row in scored_rows
    ]


def test_predictions_stay_aligned_with_rows_when_batches_are_combined(spark):
    forest = [
        generate_unbalanced_tree(random.Random(tree_id), tree_id, 6)
        for tree_id in range(2)
    ]
    ensemble = TreeEnsemble(
        spark, pa.Table.from_pylist([node for nodes in forest for node in nodes])
    )
    features_col = F.array(
        *(F.expr(f"double(pmod(hash(id, {i}), 5))") for i in range(8))
    )
    features_df = spark.range(BITMAP_BATCH_ROWS + 10_003, numPartitions=1).select(
        features_col.alias("inputs")
    )
    scored_columns = (
        features_df.withColumn("vote", ensemble.probability(F.col("inputs")))
        .toArrow()
        .to_pydict()
    )
    assert scored_columns["vote"] == [
        mean_vote(forest, features) for features in scored_columns["inputs"]
    ]
    assert len(scored_columns["vote"]) == BITMAP_BATCH_ROWS + 10_003
