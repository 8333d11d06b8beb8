"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudsieve.llm.frames import materialize
from fraudsieve.operators.joins import join_lookup


def connected_components(input_edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Map each ``node`` with a neighbour in ``input_edges`` (``a``, ``b``) to its component's representative ``root``.

    Each iteration relabels every node with the lowest-hash node among itself and its neighbours. This shrinks
    a component by a constant factor regardless of its shape, so even long chains need only O(log n) iterations.
    Skew from high-degree nodes is handled by partial aggregation and salted joins. Intermediate results are
    materialized in ``scratch_dir``.
    """
    edges = _normalize_edges(input_edges, scratch_dir)
    leader_mappings = []
    while not edges.isEmpty():
        leaders = materialize(
            _select_leaders(edges, seed=len(leader_mappings)), scratch_dir
        )
        leader_mappings.append(leaders)
        relabelled = join_lookup(edges, leaders.toDF("a", "new_a"), ["a"], "b")
        relabelled = join_lookup(relabelled, leaders.toDF("b", "new_b"), ["b"], "a")
        edges = _normalize_edges(
            relabelled.selectExpr("new_a AS a", "new_b AS b"), scratch_dir
        )

    roots = (leader_mappings.pop() if leader_mappings else edges).toDF("node", "root")
    for leaders in reversed(leader_mappings):
        joined = join_lookup(
            leaders, roots.toDF("leader", "root"), ["leader"], "node", "left"
        )
        roots = materialize(
            joined.select("node", F.coalesce("root", "leader").alias("root")),
            scratch_dir,
        )
    return roots


def _normalize_edges(edges: DataFrame, path: str) -> DataFrame:
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct(),
        path,
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_hash_node = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", hash_node("offer")).alias("leader")
    )
