"""Feature binning: reduce each training row to its label and the bin index of every input.

Binning shrinks a row from eight bytes per input to one. Rows are hash-partitioned into slabs of bounded size,
so a longer history produces more partitions rather than larger ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudsieve.operators.blocks import ColumnBlocks
from fraudsieve.sources.scratch import checkpoint

MOST_SLAB_ROWS = 2**20

# As in Spark ML, bin edges are computed from a sample of about this size. Every row is then binned.
EDGE_SAMPLE_ROWS = 10_000


def compute_bin_edges(values: np.ndarray, weights: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values that form at most ``bins`` bins of similar weight."""
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= bins:
        return midpoints
    value_weights = np.bincount(inverse, weights)
    quantile_ranks = (value_weights.cumsum() - value_weights / 2) / value_weights.sum()
    edge_indices = quantile_ranks.searchsorted(np.arange(1, bins) / bins) - 1
    return midpoints[np.unique(edge_indices.clip(0, len(midpoints) - 1))]


def edge_sample_predicate(class_sizes: Mapping[int, int], bins: int, seed: int) -> str:
    """Build a SQL predicate that selects the stratified sample used to compute bin edges."""
    if not set(class_sizes) <= {0, 1}:
        raise ValueError("The label must be 0 or 1 in every row")
    rows_per_class = max(EDGE_SAMPLE_ROWS, bins * bins) // len(class_sizes)
    return " OR ".join(
        f"class_label = {label} AND pmod(xxhash64('edges', {seed:d}L, txn_id), {size}) < {rows_per_class}"
        for label, size in class_sizes.items()
    )


def _fit_edges(
    rows: ColumnBlocks, inputs: Callable, sample_predicate: str, bins: int
) -> list[np.ndarray]:
    """Compute the bin edges of every input, weighting both classes equally."""
    is_sampled = rows.reader(sample_predicate)
    read_label = rows.reader("class_label")

    def sample_block(matrix: np.ndarray) -> dict:
        matrix = matrix[:, is_sampled(matrix) == 1]
        values = np.column_stack(list(inputs(matrix)))
        return {
            "label": read_label(matrix),
            "inputs": pa.array(list(values), pa.list_(pa.float64())),
        }

    sample = rows.map(sample_block, "label double, inputs array<double>").toArrow()
    labels = sample["label"].to_numpy().astype(int)
    values = (
        sample["inputs"].combine_chunks().flatten().to_numpy().reshape(len(sample), -1)
    )
    # Integer weights keep the sums independent of row order.
    weights = np.bincount(labels, minlength=2).clip(min=1)[1 - labels]
    return [compute_bin_edges(input_values, weights, bins) for input_values in values.T]


@dataclass(frozen=True)
class BinnedRows:
    """Binned training data. ``blocks`` has one partition per ``slab``, with (inputs, rows) matrices in ``codes``.

    Each code is ``2 * bin + label``. An input's bin is the number of its ``edges`` below the value.
    """

    blocks: DataFrame
    slabs: int
    edges: list[np.ndarray]
    code_type: np.dtype

    @classmethod
    def of(
        cls,
        rows: ColumnBlocks,
        inputs: Callable,
        class_sizes: Mapping[int, int],
        bins: int,
        seed: int,
    ) -> BinnedRows:
        """Bin and checkpoint rows packed with their id, ``class_label`` and :func:`edge_sample_predicate`.

        ``inputs`` computes each input's values from a packed matrix. A row's partition and its position within it
        depend only on the ids.
        """
        edges = _fit_edges(
            rows, inputs, edge_sample_predicate(class_sizes, bins, seed), bins
        )
        code_type = np.min_scalar_type(2 * bins - 1)
        read_label = rows.reader("class_label")
        # A power-of-two partition count is easy to distribute evenly across cores.
        num_slabs = 2 ** max(
            1, math.ceil(math.log2(sum(class_sizes.values()) / MOST_SLAB_ROWS))
        )

        def encode(matrix: np.ndarray) -> dict:
            bin_indices = []
            for values, input_edges in zip(inputs(matrix), edges):
                if not np.isfinite(values).all():
                    raise ValueError("Model inputs must be finite")
                bin_indices.append(
                    (values > input_edges[:, None])
                    .view(np.uint8)
                    .sum(axis=0, dtype=code_type)
                )
            codes = 2 * np.stack(bin_indices) + read_label(matrix).astype(code_type)
            row_type = pa.binary(len(edges) * code_type.itemsize)
            packed = pa.Array.from_buffers(
                row_type, codes.shape[1], [None, pa.py_buffer(codes.T.tobytes())]
            )
            return {"codes": packed.cast(pa.binary())}

        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes = np.frombuffer(
                    b"".join(batch["codes"].to_numpy(zero_copy_only=False)), code_type
                )
                yield pa.record_batch(
                    {
                        "slab": batch["slab"][:1],
                        "codes": [codes.reshape(len(batch), -1).T.tobytes()],
                    }
                )

        slab_id = (
            F.pmod(F.xxhash64("txn_id"), F.lit(num_slabs)).cast("int").alias("slab")
        )
        encoded = rows.map(encode, "codes binary", id_name="txn_id").select(
            slab_id, "txn_id", "codes"
        )
        partitioned = (
            encoded.repartitionById(num_slabs, F.col("slab"))
            .sortWithinPartitions("txn_id", "codes")
            .drop("txn_id")
        )
        return cls(
            checkpoint(partitioned.mapInArrow(to_blocks, "slab int, codes binary")),
            num_slabs,
            edges,
            code_type,
        )
