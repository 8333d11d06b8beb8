"""Trained trees stored as a flat node table, and vectorized UDFs that score payments with them.

Spark ML's own scoring takes each row through all 400 trees in turn,
chasing pointers through a model far larger than the CPU cache. Scoring a whole Arrow
batch one tree at a time gives the same probabilities several times faster. The trees share
few distinct thresholds, so each is evaluated once, and a split then routes 64 rows per bitwise operation.

The table has fewer than ``trees * 2^(depth + 1)`` rows regardless of the training set size, so
it is safe to collect and broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudsieve.session import run_concurrently
from fraudsieve.sources.scratch import work_folder

# A row goes to the right child if its input ``input_no`` exceeds the threshold. Leaves have no children (-1).
_NODE_SCHEMA = "grove int, tree int, node int, input_no int, threshold double, left int, right int, fraud_share double"

# Bitmap scoring has a small cost per node, traversal a larger one per level. Deeper trees have too many nodes for bitmaps.
MAX_BITMAP_LEVELS = 12

# Arrow batches are concatenated until they reach this many rows, to amortize the fixed cost of each tree level.
BITMAP_BATCH_ROWS = 30_000


def _export_nodes(
    spark: SparkSession,
    forest: RandomForestClassificationModel,
    forest_id: int,
    folder: str,
) -> DataFrame:
    forest.save(f"{folder}/{forest_id}")
    nodes_df = spark.read.parquet(f"{folder}/{forest_id}/data").select(
        "treeID", "nodeData.*"
    )
    return nodes_df.selectExpr(
        f"{forest_id} AS grove",
        "treeID AS tree",
        "id AS node",
        "split.featureIndex AS input_no",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
        "leftChild AS left",
        "rightChild AS right",
        "coalesce(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0) AS fraud_share",
    )


class TreeEnsemble:
    """A forest stored as a node table. Each tree votes with the weighted fraud rate of the leaf a payment reaches."""

    def __init__(self, spark: SparkSession, nodes: pa.Table):
        self._spark = spark
        self._table = nodes.sort_by(
            [(name, "ascending") for name in ("grove", "tree", "node")]
        )
        columns = {
            name: self._table[name].to_numpy() for name in self._table.column_names
        }
        row_idx = np.arange(len(self._table))
        is_leaf = columns["left"] < 0
        # Children are row indices into the table. Leaves point to themselves so that every traversal has the same length.
        children = np.column_stack(
            [
                np.where(is_leaf, row_idx, row_idx - columns["node"] + columns[side])
                for side in ("left", "right")
            ]
        )
        roots = level = row_idx[columns["node"] == 0]

        self.count = len(roots)
        self.base_probability = float(columns["fraud_share"][roots].mean())
        self.depth = 0
        while len(level := children[level[~is_leaf[level]]].ravel()):
            self.depth += 1
        input_indices = columns["input_no"].clip(min=0).astype(np.intp)
        self._arrays = (
            roots,
            self.depth,
            input_indices,
            columns["threshold"],
            children.ravel(),
            columns["fraud_share"],
        )

    @classmethod
    def from_groves(
        cls, spark: SparkSession, forests: Sequence[RandomForestClassificationModel]
    ) -> TreeEnsemble:
        """Build an ensemble from Spark ML forests by saving them and reading back their node tables."""
        with work_folder(spark, "groves") as folder:
            node_dfs = run_concurrently(
                spark,
                lambda i: _export_nodes(spark, forests[i], i, folder),
                range(len(forests)),
            )
            return cls(spark, reduce(DataFrame.union, node_dfs).toArrow())

    def write(self, path: str) -> None:
        """Save the nodes as Parquet."""
        self._spark.createDataFrame(self._table).write.mode("overwrite").parquet(path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> TreeEnsemble:
        """Load an ensemble saved by :meth:`write`."""
        return cls(spark, spark.read.schema(_NODE_SCHEMA).parquet(path).toArrow())

    def probability(self, inputs: Column) -> Column:
        """Return the fraud probability for an array of standardized inputs, averaged over all trees."""
        return (
            self._sift(inputs)
            if self.depth <= MAX_BITMAP_LEVELS
            else self._walk(inputs, explain=False)
        )

    def contributions(self, inputs: Column) -> Column:
        """Return each input's contribution relative to ``base_probability``, as an array aligned with ``inputs``.

        The change in fraud rate at each split on the decision path is attributed to that split's input.
        """
        return self._walk(inputs, explain=True)

    def swapped_probabilities(
        self, inputs: Column, donor: Column, positions: Sequence[int]
    ) -> Column:
        """Return the :meth:`probability` of ``inputs``, then the probability with each input in turn taken from ``donor``.

        ``positions`` gives the array index of each input the trees use. A swap changes a tree's vote only
        if the row diverges from its original decision path, so only those alternative paths are traversed.
        """
        broadcast, positions = self._shared, np.array(positions)

        @F.arrow_udf("array<double>")
        def score_swaps(batch: pa.Array, donor_batch: pa.Array) -> pa.Array:
            roots, depth, input_indices, thresholds, children, fraud_rates = (
                broadcast.value
            )
            num_rows = len(batch)
            values, donor_values = (
                arr.flatten().to_numpy().reshape(num_rows, -1).T.ravel()
                for arr in (batch, donor_batch)
            )
            row_idx = np.arange(num_rows)
            offsets = positions[input_indices] * num_rows
            votes = np.zeros((1 + len(values) // num_rows, num_rows))
            has_diverged = np.zeros(len(values), bool)
            swapped_votes = votes[1:].ravel()
            for root in roots:
                node = np.full(num_rows, root)
                swap_idx = alt_rows = alt_nodes = row_idx[:0]
                for _ in range(depth):
                    value_idx = offsets[alt_nodes] + alt_rows
                    alt_values = values[value_idx]
                    swap_matches = np.flatnonzero(value_idx == swap_idx)
                    alt_values[swap_matches] = donor_values[value_idx[swap_matches]]
                    alt_nodes = children[
                        2 * alt_nodes + (alt_values > thresholds[alt_nodes])
                    ]

                    value_idx = offsets[node] + row_idx
                    threshold = thresholds[node]
                    goes_right = values[value_idx] > threshold
                    diverging = np.flatnonzero(
                        goes_right != (donor_values[value_idx] > threshold)
                    )
                    diverging = diverging[~has_diverged[value_idx[diverging]]]
                    has_diverged[value_idx[diverging]] = True
                    child_idx = 2 * node + goes_right
                    swap_idx = np.concatenate([swap_idx, value_idx[diverging]])
                    alt_rows = np.concatenate([alt_rows, diverging])
                    alt_nodes = np.concatenate(
                        [alt_nodes, children[child_idx[diverging] ^ 1]]
                    )
                    node = children[child_idx]
                has_diverged[swap_idx] = False
                alt_votes = swapped_votes[swap_idx] + fraud_rates[alt_nodes]
                votes += fraud_rates[node]
                swapped_votes[swap_idx] = alt_votes
            return pa.ListArray.from_arrays(
                np.arange(num_rows + 1) * len(votes), votes.T.ravel() / len(roots)
            )

        return score_swaps(inputs, donor)

    @cached_property
    def _shared(self) -> Broadcast:
        return self._spark.sparkContext.broadcast(self._arrays)

    @cached_property
    def _sieves(self) -> Broadcast:
        """Broadcast lookup tables for bitmap scoring: the distinct split comparisons and each tree's levels and votes.

        A level stores each split's position among the previous level's children (all left, then all right) and the
        index of its comparison. Votes are indexed by path, whose n-th bit is set for a right branch at depth n.
        """
        roots, _, input_indices, thresholds, children, fraud_rates = self._arrays
        children = children.reshape(-1, 2)
        is_split = children[:, 0] != np.arange(len(children))
        cutoffs, cutoff_indices = np.unique(thresholds, return_inverse=True)
        comparison_keys, comparison_indices = np.unique(
            input_indices * len(cutoffs) + cutoff_indices, return_inverse=True
        )
        trees = []
        for root in roots:
            nodes = np.array([root])
            paths = np.array([0])
            levels = []
            votes = np.full(2**self.depth, fraud_rates[root])
            while len(positions := is_split[nodes].nonzero()[0]):
                nodes = nodes[positions]
                paths = np.concatenate(
                    [paths[positions], paths[positions] + 2 ** len(levels)]
                )
                levels.append((positions, comparison_indices[nodes]))
                nodes = children[nodes].T.ravel()
                votes[paths] = fraud_rates[nodes]
            trees.append((levels, votes))
        comparisons = list(
            zip(
                (comparison_keys // len(cutoffs)).tolist(),
                cutoffs[comparison_keys % len(cutoffs)].tolist(),
            )
        )
        return self._spark.sparkContext.broadcast((comparisons, trees))

    def _sift(self, inputs: Column) -> Column:
        """Compute the same probability as :meth:`_walk` using bitmaps with one bit per row."""
        broadcast = self._sieves
        min_batch_rows = BITMAP_BATCH_ROWS

        def score_batch(batch: pa.Array) -> pa.Array:
            (comparisons, trees), num_rows = broadcast.value, len(batch)
            values = (
                batch.flatten()
                .to_numpy()
                .reshape(num_rows, -1)
                .T.astype(float, order="C")
            )
            comparison_masks = np.zeros(
                (len(comparisons), (num_rows + 63) // 64), np.uint64
            )
            for bits, (input_idx, threshold) in zip(
                comparison_masks.view(np.uint8), comparisons
            ):
                bits[: (num_rows + 7) // 8] = np.packbits(values[input_idx] > threshold)
            root_mask = ~np.zeros_like(comparison_masks[:1])
            vote_sum = np.zeros(num_rows)
            for levels, votes in trees:
                node_masks = root_mask
                branch_masks = np.empty((len(levels), root_mask.size), np.uint64)
                for (positions, comparison_indices), goes_right in zip(
                    levels, branch_masks
                ):
                    child_masks = np.empty(
                        (2 * len(positions), root_mask.size), np.uint64
                    )
                    left = node_masks.take(
                        positions, 0, child_masks[: len(positions)], "clip"
                    )
                    right = comparison_masks.take(
                        comparison_indices, 0, child_masks[len(positions) :], "clip"
                    )
                    right &= left
                    left ^= right
                    np.bitwise_or.reduce(right, out=goes_right)
                    node_masks = child_masks
                paths = np.zeros(num_rows, np.uint16)
                for goes_right in np.unpackbits(
                    branch_masks.view(np.uint8), axis=1, count=num_rows
                )[::-1]:
                    paths += paths
                    paths += goes_right
                vote_sum += votes.take(paths, mode="wrap")
            return pa.array(vote_sum / len(trees))

        @F.arrow_udf("double")
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            buffer = []
            for batch in batches:
                buffer.append(batch)
                if sum(map(len, buffer)) >= min_batch_rows:
                    yield score_batch(pa.concat_arrays(buffer))
                    buffer.clear()
            if buffer:
                yield score_batch(pa.concat_arrays(buffer))

        return score_batches(inputs)

    def _walk(self, inputs: Column, explain: bool) -> Column:
        broadcast = self._shared

        # A closure is serialized by value, so executors do not need this package installed.
        @F.arrow_udf("array<double>" if explain else "double")
        def walk_trees(batch: pa.Array) -> pa.Array:
            roots, depth, input_indices, thresholds, children, fraud_rates = (
                broadcast.value
            )
            # Column-major layout improves cache locality for rows at the same node.
            values = batch.flatten().to_numpy().reshape(len(batch), -1).T.ravel()
            row_idx = np.arange(len(batch))
            offsets = input_indices * len(batch)
            votes = np.zeros(len(batch))
            contributions = np.zeros(len(values))
            for root in roots:
                node = np.full(len(batch), root)
                for _ in range(depth):
                    value_idx = offsets[node] + row_idx
                    child = children[2 * node + (values[value_idx] > thresholds[node])]
                    if explain:
                        contributions[value_idx] += (
                            fraud_rates[child] - fraud_rates[node]
                        )
                    node = child
                votes += fraud_rates[node]
            if explain:
                return pa.array(
                    list(contributions.reshape(-1, len(batch)).T / len(roots))
                )
            return pa.array(votes / len(roots))

        return walk_trees(inputs)
