"""Distributed random forest training, with one Spark job per level across all trees.

Each task builds histograms of its slabs' rows by tree, node, feature, bin and class. The histograms are shuffled by
tree and summed, and executors select each node's best split. Only the splits and a bounded number of histograms are
collected to the driver.

The algorithm follows Spark ML's random forest: Poisson bootstrap, sqrt(features) candidates per node, weighted Gini
impurity, and pruning of splits whose leaves all predict the same class. Unlike Spark ML, it stores no state per row
and tree: each job regenerates the bootstrap sample from its seed.

Most splits are very unbalanced, so histogram subtraction avoids rescanning the larger side. The first job builds root
histograms for every feature. After that, a large node's histograms are cached for one level: only its smaller child is
scanned, for every feature, and the larger child is the parent minus the smaller one. Without a cached parent, a node
holding the majority of rows is computed as the root minus all rows outside the node.

Executor code is written as closures, so it is serialized by value and executors don't need this package installed.
``take`` uses ``mode="wrap"`` only because it is twice as fast in numpy; no index is out of range.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import functions as F

from fraudsieve.model.binning import BinnedRows

# The k-th split of a level creates nodes 2k and 2k + 1 of the next level. ``path`` is the binary-encoded path from the
# root, ``users`` is a bitmask of the leaf sizes that use this split, and ``counts`` is indexed by side, then class.
_SPLIT_DTYPE = np.dtype(
    [
        ("node", "i4"),
        ("input_no", "i4"),
        ("bin", "i4"),
        ("path", "i8"),
        ("users", "i8"),
        ("counts", "i8", (2, 2)),
    ]
)

_BEST_SPLITS_SCHEMA = "tree int, first_counts array<bigint>, root binary, splits binary, kept map<int, binary>"

# Much of a task's cost is per node rather than per row, and is amortized across its slabs.
_SLABS_PER_TASK = 2

# Reading a slab costs about as much as building its histograms for this many trees.
_TREES_PER_SCAN = 20

# Nodes with at least this many rows in a slab get their own joint histograms. Smaller nodes are batched together.
_SEPARATE_HISTOGRAM_ROWS = 4096

# Cache histograms for nodes above this fraction of their tree's rows, largest first, up to a forest-wide entry limit.
_MIN_CACHED_FRACTION = 1 / 100
_MOST_KEPT_COUNTS = 2**24

# Nodes with at least this fraction of their tree's rows are split as bitmaps, smaller ones as arrays of row indices.
_MIN_BITMAP_FRACTION = 1 / 48


class _Frontier(NamedTuple):
    """The splits leading to a tree's deepest level, and the id, path and leaf size bitmask of its splittable nodes.

    ``largest`` is the index in ``nodes`` of the largest node, and ``has_most`` is true if it has over half of all rows.
    ``smaller`` holds the smaller child of each split with cached histograms, and ``is_large`` flags the bitmap splits.
    """

    routes: list[np.ndarray]
    nodes: np.ndarray
    paths: np.ndarray
    users: np.ndarray
    largest: int = 0
    has_most: bool = False
    smaller: np.ndarray = np.empty(0, int)
    is_large: Sequence[bytes] = ()


@dataclass
class PartialTree:
    """A tree's root class counts and per-level splits, shared across several minimum leaf sizes.

    Trees that differ only in leaf size share most large nodes, so those histograms are built only once.
    ``kept`` caches the compressed histograms of all features for some splits of the last level, keyed by split index.
    """

    root_counts: np.ndarray | None = None
    levels: list[np.ndarray] = field(default_factory=list)
    kept: dict[int, bytes] = field(default_factory=dict)

    def frontier(self, leaf_sizes: Sequence[int]) -> _Frontier:
        """Return the frontier of nodes that can be split next."""
        if not self.levels:
            return _Frontier(
                [], np.array([0]), np.array([1]), np.array([2 ** len(leaf_sizes) - 1])
            )
        routes = [
            np.column_stack([level["node"], level["input_no"], level["bin"]])
            for level in self.levels
        ]
        last = self.levels[-1]
        counts = last["counts"].reshape(-1, 2)
        nodes = np.flatnonzero(
            counts.all(axis=1) & (counts.sum(axis=1) >= 2 * min(leaf_sizes))
        )
        paths = 2 * last["path"][nodes // 2] + nodes % 2
        leaf_size_masks = last["users"][nodes // 2]
        sizes = counts[nodes].sum(1)
        largest = int(sizes.argmax()) if len(nodes) else 0
        cached_splits = np.intersect1d(nodes // 2, np.fromiter(self.kept, int))
        has_majority = (
            2 * sizes.max(initial=0) > self.root_counts.sum()
            and nodes[largest] // 2 not in cached_splits
        )
        smaller_children = 2 * cached_splits + last["counts"][cached_splits].sum(
            axis=2
        ).argmin(axis=1)
        min_bitmap_rows = _MIN_BITMAP_FRACTION * self.root_counts.sum()
        use_bitmap = [
            (level["counts"].sum(axis=(1, 2)) >= min_bitmap_rows).tobytes()
            for level in self.levels
        ]
        return _Frontier(
            routes,
            nodes,
            paths,
            leaf_size_masks,
            largest,
            bool(has_majority),
            smaller_children,
            use_bitmap,
        )

    def splits(
        self, max_depth: int, leaf_size_idx: int, class_weights: np.ndarray
    ) -> np.ndarray:
        """Return the pruned splits of one tree. The root is node 0, and split k creates nodes 2k + 1 and 2k + 2."""
        levels = self.levels[:max_depth]
        keep_masks = []
        split_children = np.empty(0, int)
        for level in reversed(levels):
            predictions = (level["counts"] * class_weights).argmax(axis=2)
            affects_prediction = predictions[:, 0] != predictions[:, 1]
            affects_prediction[split_children // 2] = True
            keep_masks.insert(
                0, affects_prediction & (level["users"] >> leaf_size_idx & 1 == 1)
            )
            split_children = level["node"][keep_masks[0]]
        splits = np.empty(0, _SPLIT_DTYPE)
        node_ids = np.array([0])
        for level, keep_mask in zip(levels, keep_masks):
            selected = level[keep_mask]
            selected["node"] = node_ids[selected["node"]]
            node_ids = (
                2 * (len(splits) + keep_mask.cumsum())[:, None] - [1, 0]
            ).ravel()
            splits = np.concatenate([splits, selected])
        return splits


def _candidate_draw(inputs: int, seed: int) -> Callable:
    """Return a sampler of candidate features per node, keyed on its path and independent of max depth and leaf size."""

    def sample_features(tree: int, paths: np.ndarray) -> np.ndarray:
        keys = (
            np.random.default_rng([seed, 0, tree]).integers(2**62)
            + paths[:, None] * inputs
            + np.arange(inputs)
        )
        shuffled = pd.util.hash_array(keys.ravel()).reshape(keys.shape).argsort(axis=1)
        return shuffled[:, : math.ceil(math.sqrt(inputs))]

    return sample_features


def _bootstrap_draw(seed: int) -> Callable:
    """Return a sampler of bootstrap weights per tree and slab. Inverting the CDF is faster than the Poisson sampler."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    inverse_cdf = cdf.searchsorted((np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)
    thresholds = inverse_cdf.searchsorted(
        np.arange(inverse_cdf[-1]), side="right"
    ).tolist()

    def sample_weights(tree: int, slab: int, num_rows: int) -> np.ndarray:
        rng = np.random.PCG64([seed, 1, tree, slab])
        weights = np.zeros(num_rows, np.uint8)
        for start in range(0, num_rows, 2**16):
            chunk = weights[start : start + 2**16]
            draws = rng.random_raw(math.ceil(len(chunk) / 4)).view(np.uint16)[
                : len(chunk)
            ]
            for threshold in thresholds:
                chunk += (draws >= threshold).view(np.uint8)
        return weights

    return sample_weights


def _make_row_router() -> Callable:
    """Return a function that routes sampled rows to the ``target_nodes`` (default: all) of a tree's deepest level.

    Nodes are stored as row bitmaps while ``use_bitmap`` flags their splits, which avoids gathering feature values by
    row. ``get_right_bitmap`` optionally supplies the bitmap of rows above a given bin of a feature. If
    ``has_majority`` is set, the rows outside ``largest_node`` are returned in place of its own.
    """

    def decode_bitmap(bitmap: np.ndarray) -> np.ndarray:
        byte_indices = (bitmap != 0).nonzero()[0]
        bit_indices = (
            np.unpackbits(bitmap.take(byte_indices, mode="wrap"))
            .view(bool)
            .nonzero()[0]
        )
        return (byte_indices << 3).take(bit_indices >> 3, mode="wrap") | bit_indices & 7

    def decode_bitmaps(bitmaps: list[np.ndarray]) -> list[np.ndarray]:
        """Convert bitmaps to row indices, in one sort if disjoint. Plane n holds bit n of each row's bitmap id."""
        if len(bitmaps) < 8:
            return list(map(decode_bitmap, bitmaps))
        union, overlap, *planes = np.zeros(
            (2 + (len(bitmaps) - 1).bit_length(), len(bitmaps[0])), np.uint8
        )
        for bitmap_id, bitmap in enumerate(bitmaps):
            overlap |= union & bitmap
            for plane in (
                union,
                *(plane for bit, plane in enumerate(planes) if bitmap_id >> bit & 1),
            ):
                plane |= bitmap
        # Bitmaps can overlap when different leaf sizes split the same node differently.
        if overlap.any():
            return list(map(decode_bitmap, bitmaps))
        bitmap_ids = np.zeros(8 * len(union), np.min_scalar_type(len(bitmaps)))
        for plane in planes[::-1]:
            bitmap_ids += bitmap_ids
            bitmap_ids += np.unpackbits(plane)
        rows, stride = (
            np.unpackbits(union).view(bool).nonzero()[0],
            2 ** len(bitmap_ids).bit_length(),
        )
        key_type = np.promote_types(
            np.min_scalar_type(stride * len(bitmaps)), np.uint32
        )
        keys = np.sort(
            bitmap_ids.take(rows, mode="wrap").astype(key_type) * stride
            + rows.astype(key_type)
        )
        bounds = keys.searchsorted(
            np.arange(len(bitmaps) + 1, dtype=key_type) * stride
        ).tolist()
        rows = (keys & stride - 1).astype(np.intp)
        return [rows[start:end] for start, end in pairwise(bounds)]

    def route_rows(
        codes: np.ndarray,
        in_bag: np.ndarray,
        routes: list,
        largest_node: int,
        has_majority: bool,
        target_nodes: Sequence[int] | None = None,
        use_bitmap: Sequence[bytes] | None = None,
        get_right_bitmap: Callable | None = None,
    ) -> list[np.ndarray]:
        root_bitmap = np.packbits(in_bag)
        levels = [level.tolist() for level in routes]
        target_nodes = (
            range(2 * len(levels[-1])) if target_nodes is None else target_nodes
        )
        bitmaps, to_decode, small_splits = {0: root_bitmap}, {}, []
        for depth, level in enumerate(levels):
            parents, bitmaps = bitmaps, {}
            for split, (node, feature, split_bin) in enumerate(level):
                if node in parents and (use_bitmap is None or use_bitmap[depth][split]):
                    right = parents[node] & (
                        get_right_bitmap(feature, split_bin)
                        if get_right_bitmap
                        else np.packbits(codes[feature] > 2 * split_bin + 1)
                    )
                    bitmaps[2 * split], bitmaps[2 * split + 1] = (
                        parents[node] ^ right,
                        right,
                    )
                    continue
                if node in parents:
                    to_decode[depth, node] = parents[node]
                small_splits.append((depth, split, node, feature, split_bin))
        to_decode |= {
            (len(levels), node): bitmaps[node]
            for node in target_nodes
            if node in bitmaps
        }
        node_rows = dict(zip(to_decode, decode_bitmaps(list(to_decode.values()))))
        for depth, split, node, feature, split_bin in small_splits:
            rows = node_rows[depth, node]
            goes_right = codes[feature].take(rows, mode="wrap") > 2 * split_bin + 1
            node_rows[depth + 1, 2 * split] = rows.compress(~goes_right)
            node_rows[depth + 1, 2 * split + 1] = rows.compress(goes_right)
        if has_majority:
            complement = in_bag.copy()
            complement[node_rows[len(levels), largest_node]] = False
            node_rows[len(levels), largest_node] = complement.nonzero()[0]
        return [node_rows[len(levels), node] for node in target_nodes]

    return route_rows


def _make_level_histogram_builder(bins_per_feature: Sequence[int]) -> Callable:
    """Return a function that builds a histogram of bin codes for each node of a level and each of its ``inputs``."""
    hist_size, min_separate_rows, (build_node_histograms, *_) = (
        2 * max(bins_per_feature),
        _SEPARATE_HISTOGRAM_ROWS,
        _make_histogram_builders(bins_per_feature),
    )

    def build_level_histograms(
        codes: np.ndarray,
        node_rows: list[np.ndarray],
        sample_weights: np.ndarray,
        inputs: np.ndarray,
    ) -> np.ndarray:
        counts = np.zeros((*inputs.shape, hist_size), np.int32)
        small_node_codes = {}
        feature_offsets = inputs[..., None] * codes.shape[1]
        for node_idx, rows in enumerate(node_rows):
            if len(rows) < min_separate_rows:
                small_node_codes[node_idx] = codes.take(
                    feature_offsets[node_idx] + rows, mode="wrap"
                )
            else:
                build_node_histograms(
                    codes,
                    rows,
                    sample_weights,
                    inputs[node_idx].tolist(),
                    counts[node_idx],
                )
        if small_node_codes:
            small_node_rows = [node_rows[node_idx] for node_idx in small_node_codes]
            num_cells = len(small_node_codes) * hist_size
            node_offsets = np.arange(
                0, num_cells, hist_size, np.min_scalar_type(num_cells)
            ).repeat(list(map(len, small_node_rows)))
            weights = sample_weights.take(
                np.concatenate(small_node_rows), mode="wrap"
            ).astype(float)
            for slot, slot_codes in enumerate(
                np.concatenate(list(small_node_codes.values()), axis=1)
            ):
                counts[list(small_node_codes), slot] = np.bincount(
                    node_offsets + slot_codes, weights, num_cells
                ).reshape(-1, hist_size)
        return counts

    return build_level_histograms


def _make_histogram_builders(
    bins_per_feature: Sequence[int],
) -> tuple[Callable, Callable, Callable]:
    """Return histogram builders for a node's selected features and for roots, plus a factory for all-feature builders.

    Counting is the bottleneck, so several features share one joint histogram, which is then reduced to its marginals.
    """
    hist_size = 2 * max(bins_per_feature)

    def iter_joint_keys(
        codes: Sequence[np.ndarray], inputs: Sequence[int], max_cells: int = 0
    ) -> Iterator[tuple]:
        max_cells = max_cells or min(len(codes[0]) // 2, 2**14)
        pending = sorted(
            (bins_per_feature[feature], slot) for slot, feature in enumerate(inputs)
        )
        while pending:
            num_bins, slot = pending.pop()
            keys = codes[slot]
            num_cells = 2 * num_bins
            dims = [(num_bins, slot)]
            for num_bins, slot in pending[::-1]:
                if num_cells * num_bins <= max_cells:
                    keys = keys + (codes[slot].astype(np.uint16) >> 1) * num_cells
                    num_cells *= num_bins
                    pending.remove((num_bins, slot))
                    dims.append((num_bins, slot))
            yield keys, num_cells, dims

    def compute_marginals(table: np.ndarray, dims: list, out: np.ndarray) -> None:
        # Viewing the two class counts as one complex number sums both in a single reduction.
        pairs = table.view(complex)
        for num_bins, slot in dims[:0:-1]:
            pairs = pairs.reshape(*table.shape[:-1], num_bins, -1)
            out[slot, : 2 * num_bins] = np.add.reduce(pairs, -1).view(float)
            pairs = np.add.reduce(pairs, -2)
        out[dims[0][1], : 2 * dims[0][0]] = pairs.view(float)

    def build_node_histograms(
        codes: np.ndarray,
        rows: np.ndarray,
        sample_weights: np.ndarray,
        inputs: list[int],
        out: np.ndarray,
    ) -> None:
        weights = sample_weights.take(rows, mode="wrap").astype(float)
        for keys, num_cells, dims in iter_joint_keys(
            [codes[feature].take(rows, mode="wrap") for feature in inputs], inputs
        ):
            compute_marginals(np.bincount(keys, weights, num_cells), dims, out)

    def build_root_histograms(
        codes: np.ndarray, bootstraps: Iterator[np.ndarray]
    ) -> Iterator[np.ndarray]:
        feature_groups = list(iter_joint_keys(codes, range(len(codes))))
        for first in bootstraps:
            # A double represents 53-bit integers exactly, enough to pack the counts of two trees.
            second = next(bootstraps, None) if len(first) < 2**22 else None
            tables = [np.zeros(num_cells) for _, num_cells, _ in feature_groups]
            counts = np.zeros((len(codes), hist_size), np.int64)
            for start in range(0, len(first), 2**15):
                chunk = slice(start, start + 2**15)
                weights = first[chunk].astype(float) + (
                    0 if second is None else second[chunk].astype(float) * 2**26
                )
                for (keys, num_cells, _), table in zip(feature_groups, tables):
                    table += np.bincount(keys[chunk], weights, num_cells)
            for (_, _, dims), table in zip(feature_groups, tables):
                compute_marginals(table, dims, counts)
            yield from [counts] if second is None else [counts % 2**26, counts // 2**26]

    def make_full_histogram_builder(codes: np.ndarray) -> Callable:
        def encode_chunk(start: int, num_rows: int) -> Iterator[tuple]:
            return zip(
                *iter_joint_keys(
                    codes[:, start : start + num_rows], range(len(codes)), 2**11
                )
            )

        first_keys, table_sizes, table_dims = encode_chunk(0, 1)
        # Row-major layout keeps a row's keys contiguous, so they are fetched from memory together.
        keys_by_row = np.empty(
            (codes.shape[1], len(table_sizes)), np.result_type(*first_keys)
        )
        for start in range(0, len(keys_by_row), 2**13):
            np.stack(
                next(encode_chunk(start, 2**13)),
                axis=1,
                out=keys_by_row[start : start + 2**13],
            )
        # Group tables by shape to compute their marginals in one batch.
        tables_by_shape, layout = {}, []
        for table_idx, dims in enumerate(table_dims):
            tables_by_shape.setdefault(
                tuple(num_bins for num_bins, _ in dims), []
            ).append(table_idx)
        for shape, table_indices in tables_by_shape.items():
            slots = np.array([table_dims[table_idx] for table_idx in table_indices])[
                ..., 1
            ].T
            layout.append((table_indices, list(zip(shape, slots))))

        def build_full_histograms(
            rows: np.ndarray, sample_weights: np.ndarray
        ) -> np.ndarray:
            tables = np.zeros((len(table_sizes), max(table_sizes)), np.int32)
            counts = np.zeros((len(codes), hist_size), np.int32)
            for start in range(0, len(rows), 2**12):
                chunk = rows[start : start + 2**12]
                weights = sample_weights.take(chunk, mode="wrap").astype(np.int32)
                for table, keys in zip(
                    tables, keys_by_row.take(chunk, axis=0, mode="wrap").T
                ):
                    np.add.at(table, keys, weights)
            for table_indices, dims in layout:
                compute_marginals(
                    tables[table_indices, : table_sizes[table_indices[0]]].astype(
                        float
                    ),
                    dims,
                    counts,
                )
            return counts

        return build_full_histograms

    return build_node_histograms, build_root_histograms, make_full_histogram_builder


def _counter(
    binned: BinnedRows,
    input_nos: list[int],
    frontiers: Broadcast,
    groups: int,
    seed: int,
    at_roots: bool,
) -> Callable:
    """Return a mapper from slab blocks to one tree group's compressed histograms (all features if ``at_roots``)."""
    sample_features = _candidate_draw(len(input_nos), seed)
    sample_weights = _bootstrap_draw(seed)
    num_stored_features = len(binned.edges)
    code_type = binned.code_type
    bins_per_feature = [len(binned.edges[feature]) + 1 for feature in input_nos]
    (
        route_rows,
        build_level_histograms,
        (_, build_root_histograms, make_full_histogram_builder),
    ) = (
        _make_row_router(),
        _make_level_histogram_builder(bins_per_feature),
        _make_histogram_builders(bins_per_feature),
    )

    def build_frontier_histograms(
        codes: np.ndarray, trees: list[int], bootstraps: Iterator[np.ndarray]
    ) -> Iterator[np.ndarray]:
        get_right_bitmap = lru_cache(384)(
            lambda feature, split_bin: np.packbits(codes[feature] > 2 * split_bin + 1)
        )
        build_full_histograms = make_full_histogram_builder(codes)
        for tree, weights in zip(trees, bootstraps):
            (
                routes,
                nodes,
                paths,
                _,
                largest,
                has_majority,
                smaller_children,
                use_bitmap,
            ) = frontiers.value[tree]
            is_candidate_only = ~np.isin(nodes // 2, smaller_children // 2)
            target_nodes = [
                *smaller_children.tolist(),
                *nodes[is_candidate_only].tolist(),
            ]
            node_rows = route_rows(
                codes,
                weights > 0,
                routes,
                int(nodes[largest]),
                has_majority,
                target_nodes,
                use_bitmap,
                get_right_bitmap,
            )
            full_hists = [
                build_full_histograms(rows, weights)
                for rows in node_rows[: len(smaller_children)]
            ]
            candidate_hists = build_level_histograms(
                codes,
                node_rows[len(smaller_children) :],
                weights,
                sample_features(tree, paths[is_candidate_only]),
            )
            yield np.concatenate([*full_hists, candidate_hists], axis=None)

    def build_partition_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks, rows_per_slab = [], Counter()
        for batch in batches:
            group = batch["group"][0].as_py()
            for slab, block in zip(batch["slab"].to_pylist(), batch["codes"]):
                blocks.append(
                    np.frombuffer(block.as_buffer(), code_type).reshape(
                        num_stored_features, -1
                    )[input_nos]
                )
                rows_per_slab[slab] += blocks[-1].shape[1]
        if not blocks:
            return
        codes = np.concatenate(blocks, axis=1)
        blocks.clear()
        trees = list(frontiers.value)[group::groups]
        bootstraps = (
            np.concatenate(
                [sample_weights(tree, *slab) for slab in rows_per_slab.items()]
            )
            for tree in trees
        )
        histograms = (
            build_root_histograms(codes, bootstraps)
            if at_roots
            else build_frontier_histograms(codes, trees, bootstraps)
        )
        for tree, counts in zip(trees, histograms):
            compressed = pa.compress(
                counts.astype(np.int32, copy=False), "zstd", asbytes=True
            )
            yield pa.record_batch(
                {"tree": pa.array([tree], pa.int32()), "counts": [compressed]}
            )

    return build_partition_histograms


def _make_split_selector(
    inputs: int,
    bins: int,
    frontiers: Broadcast,
    roots: Broadcast | None,
    class_weights: np.ndarray,
    leaf_sizes: Sequence[int],
    seed: int,
    parents: Broadcast | None = None,
    max_cached: int = 0,
) -> Callable:
    """Return a function that merges a tree's partial histograms and selects the best split per node and leaf size.

    The first level also outputs the compressed ``root`` histograms, which later levels receive in ``roots``.
    Histograms of the ``max_cached`` largest splits are output as ``kept`` and passed to the next level in ``parents``.
    """
    sample_features = _candidate_draw(inputs, seed)
    split_dtype = _SPLIT_DTYPE
    min_cached_fraction = _MIN_CACHED_FRACTION
    full_size = inputs * 2 * bins

    def decompress(histograms: bytes) -> np.ndarray:
        return np.frombuffer(
            pa.decompress(histograms, 8 * full_size, "zstd"), np.int64
        ).reshape(inputs, -1)

    def impurity(counts: np.ndarray) -> np.ndarray:
        negatives = counts[..., 0] * class_weights[0]
        positives = counts[..., 1] * class_weights[1]
        return negatives * positives / np.maximum(negatives + positives, 1e-300)

    def select_splits(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tree = key[0].as_py()
        _, nodes, paths, leaf_size_masks, largest, has_majority, smaller_children, _ = (
            frontiers.value[tree]
        )
        candidate_features = sample_features(tree, paths)
        full_nodes = smaller_children if roots else nodes
        is_candidate_only = ~np.isin(nodes // 2, full_nodes // 2)
        sums = np.zeros(
            len(full_nodes) * full_size
            + candidate_features[is_candidate_only].size * 2 * bins,
            np.int64,
        )
        for batch in batches:
            for compressed in batch["counts"]:
                sums += np.frombuffer(
                    pa.decompress(compressed.as_buffer(), 4 * sums.size, "zstd"),
                    np.int32,
                )
        full_sums, candidate_sums = np.split(sums, [len(full_nodes) * full_size])
        full_hists = dict(
            zip(full_nodes.tolist(), full_sums.reshape(-1, inputs, 2 * bins))
        )
        full_hists |= {
            node ^ 1: decompress(parents.value[tree][node // 2]) - full_hists[node]
            for node in smaller_children.tolist()
        }
        root_hists = decompress(roots.value[tree]) if roots else full_hists[0]
        counts = np.empty((*candidate_features.shape, 2 * bins), np.int64)
        counts[is_candidate_only] = candidate_sums.reshape(-1, *counts.shape[1:])
        for node_idx in np.flatnonzero(~is_candidate_only):
            counts[node_idx] = full_hists[nodes[node_idx]][candidate_features[node_idx]]
        if has_majority:
            counts[largest] = root_hists[candidate_features[largest]] - counts[largest]
        left = counts.reshape(-1, bins, 2).cumsum(axis=1).reshape(len(nodes), -1, 2)
        totals = left[:, -1:]
        right = totals - left
        # The tolerance stops floating-point error from giving an uninformative split a positive gain.
        gain = impurity(totals) * (1 - 1e-12) - (impurity(left) + impurity(right))
        min_child_size = np.minimum(
            left[..., 0] + left[..., 1], right[..., 0] + right[..., 1]
        )
        selection_masks = np.zeros(gain.shape, np.int64)
        node_indices = np.arange(len(nodes))
        for leaf_size_idx, leaf_size in enumerate(leaf_sizes):
            valid_gain = np.where(min_child_size >= leaf_size, gain, 0)
            best = node_indices, valid_gain.argmax(axis=1)
            selection_masks[best] |= (valid_gain[best] > 0) * (
                leaf_size_masks & 1 << leaf_size_idx
            )
        split_nodes, split_points = selection_masks.nonzero()
        splits = np.empty(len(split_nodes), split_dtype)
        splits["node"], splits["path"], splits["users"] = (
            nodes[split_nodes],
            paths[split_nodes],
            selection_masks[split_nodes, split_points],
        )
        splits["input_no"], splits["bin"] = (
            candidate_features[split_nodes, split_points // bins],
            split_points % bins,
        )
        splits["counts"] = np.stack(
            [left[split_nodes, split_points], right[split_nodes, split_points]], axis=1
        )
        sizes = splits["counts"].sum(axis=(1, 2)) * ~is_candidate_only[split_nodes]
        splits_to_cache = [
            int(i)
            for i in np.argsort(-sizes)[:max_cached]
            if sizes[i] > min_cached_fraction * root_hists[0].sum()
        ]
        cached_hists = [
            (i, pa.compress(full_hists[nodes[split_nodes[i]]], "zstd", asbytes=True))
            for i in splits_to_cache
        ]
        result = {
            "first_counts": [totals[0, 0]],
            "root": [b"" if roots else pa.compress(root_hists, "zstd", asbytes=True)],
            "splits": [splits.tobytes()],
            "kept": pa.array([cached_hists], pa.map_(pa.int32(), pa.binary())),
        }
        yield pa.record_batch({"tree": pa.array([tree], pa.int32()), **result})

    return select_splits


def grow_partial_trees(
    binned: BinnedRows,
    input_nos: list[int],
    class_weights: np.ndarray,
    trees: int,
    max_depth: int,
    leaf_sizes: Sequence[int],
    seed: int,
) -> list[PartialTree]:
    """Grow trees on a subset of the binned features. Splits identify a feature by its index in ``input_nos``."""
    spark = binned.blocks.sparkSession
    cores = spark.sparkContext.defaultParallelism
    bins = max(len(binned.edges[feature]) + 1 for feature in input_nos)
    scan_partitions = math.ceil(binned.slabs / _SLABS_PER_TASK)
    # If partitioning by slab alone would leave cores idle, also split the trees into groups handled by separate tasks.
    groups = min(
        range(1, cores + 1),
        key=lambda n: math.ceil(n * scan_partitions / cores)
        * (trees / n + _TREES_PER_SCAN),
    )
    groups_df = (
        spark.range(groups, numPartitions=groups)
        .toDF("group")
        .hint("shuffle_replicate_nl")
    )
    replicated_df = binned.blocks.coalesce(scan_partitions).crossJoin(groups_df)
    merge_partitions = min(trees, max(cores, binned.slabs))
    max_cached = _MOST_KEPT_COUNTS // (
        2 * trees * sum(len(binned.edges[feature]) + 1 for feature in input_nos)
    )
    partial_trees = [PartialTree() for _ in range(trees)]
    roots_bc = None
    for depth in range(max(1, max_depth)):
        frontiers = {
            tree: partial_tree.frontier(leaf_sizes)
            for tree, partial_tree in enumerate(partial_trees)
        }
        if not (
            active_frontiers := {
                tree: tuple(frontier)
                for tree, frontier in frontiers.items()
                if len(frontier.nodes)
            }
        ):
            break
        frontiers_bc = spark.sparkContext.broadcast(active_frontiers)
        parents_bc = spark.sparkContext.broadcast(
            {tree: partial_trees[tree].kept for tree in active_frontiers}
        )
        cache_limit = max_cached if depth + 1 < max_depth else 0
        select_splits = _make_split_selector(
            len(input_nos),
            bins,
            frontiers_bc,
            roots_bc,
            class_weights,
            leaf_sizes,
            seed,
            parents_bc,
            cache_limit,
        )
        best_splits = (
            replicated_df.mapInArrow(
                _counter(binned, input_nos, frontiers_bc, groups, seed, depth == 0),
                "tree int, counts binary",
            )
            .repartitionById(merge_partitions, F.col("tree"))
            .groupBy("tree")
            .applyInArrow(select_splits, _BEST_SPLITS_SCHEMA)
            .toArrow()
            .to_pylist()
        )
        for row in best_splits:
            partial_tree = partial_trees[row["tree"]]
            if not partial_tree.levels:
                partial_tree.root_counts = np.array(row["first_counts"])
            partial_tree.levels.append(np.frombuffer(row["splits"], _SPLIT_DTYPE))
            partial_tree.kept = dict(row["kept"])
        roots_bc = roots_bc or spark.sparkContext.broadcast(
            {row["tree"]: row["root"] for row in best_splits}
        )
        frontiers_bc.unpersist()
        parents_bc.destroy()
    if roots_bc:
        roots_bc.unpersist()
    return partial_trees


def finalize_forest(
    partial_trees: Sequence[PartialTree],
    edges: Sequence[np.ndarray],
    class_weights: np.ndarray,
    max_depth: int,
    leaf_size_idx: int,
) -> tuple[pa.Table, np.ndarray]:
    """Return the node table for one depth and leaf size, and the sum of each tree's normalized feature importances."""
    all_edges = np.concatenate(edges)
    edge_offsets = np.cumsum([0, *map(len, edges)])
    tables, importances = [], np.zeros(len(edges))
    for tree, partial_tree in enumerate(partial_trees):
        splits = partial_tree.splits(max_depth, leaf_size_idx, class_weights)
        negatives, positives = (
            np.vstack([partial_tree.root_counts, splits["counts"].reshape(-1, 2)])
            * class_weights
        ).T
        num_nodes, parents, left = (
            len(positives),
            splits["node"],
            2 * np.arange(len(splits)) + 1,
        )
        leaf_defaults = {
            "grove": 0,
            "tree": tree,
            "node": np.arange(num_nodes),
            "input_no": -1,
            "left": -1,
            "right": -1,
        }
        nodes = {
            name: np.full(num_nodes, value, np.int32)
            for name, value in leaf_defaults.items()
        }
        nodes |= {
            "threshold": np.zeros(num_nodes),
            "fraud_share": positives / np.maximum(negatives + positives, 1e-300),
        }
        nodes["input_no"][parents], nodes["left"][parents], nodes["right"][parents] = (
            splits["input_no"],
            left,
            left + 1,
        )
        nodes["threshold"][parents] = all_edges[
            edge_offsets[splits["input_no"]] + splits["bin"]
        ]
        tables.append(pa.table(nodes))
        impurity = negatives * nodes["fraud_share"]
        decrease = np.bincount(
            splits["input_no"],
            impurity[parents] - impurity[left] - impurity[left + 1],
            len(edges),
        )
        importances += decrease / (decrease.sum() or 1.0)
    return pa.concat_tables(tables).combine_chunks(), importances
