"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Every shard owns many virtual nodes on a ring of 64-bit hashes. A row is assigned to the first node clockwise
from its key whose shard has spare capacity. Capacities guarantee balance, and since a new shard only adds
nodes, most rows keep their assignment when the number of shards changes.

Rows are assigned one arc at a time, where an arc is the hash range preceding a node. All rows in an arc probe
the same nodes, so allocation needs only per-arc row counts and produces a table about the size of the ring.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudsieve.functions.names import named, unique_column_name
from fraudsieve.llm.frames import row_hash, materialize
from fraudsieve.operators.joins import join_lookup
from fraudsieve.operators.ordering import with_row_number
from fraudsieve.session import create_small_df

# Limits the data collected and broadcast: at most two rows per node plus one per shard.
MAX_NODES = 2**20


def build_hash_ring(shards: int, virtual_nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of all virtual nodes in clockwise order, and the shard that owns each."""
    if min(shards, virtual_nodes) < 1 or shards * virtual_nodes > MAX_NODES:
        raise ValueError(
            f"The ring needs at least one node per shard, and holds at most {MAX_NODES}"
        )
    node_names = (
        f"{shard}/{node}".encode()
        for shard in range(shards)
        for node in range(virtual_nodes)
    )
    positions = np.fromiter(map(xxhash.xxh64_intdigest, node_names), np.uint64).view(
        np.int64
    )
    ring_order = np.argsort(positions, kind="stable")
    return positions[ring_order], ring_order // virtual_nodes


def compute_shard_capacities(num_rows: int, shards: int, slack: float) -> list[int]:
    """Return each shard's row capacity. Without slack, capacities sum to ``num_rows`` and differ by at most one."""
    if slack > 0:
        return [math.ceil((1 + slack) * num_rows / shards)] * shards
    return [num_rows // shards + (shard < num_rows % shards) for shard in range(shards)]


def _walk(
    arc_counts: Iterable[tuple[int, int]], owners: list[int], capacities: list[int]
) -> Iterator[tuple[int, ...]]:
    """Allocate each arc's rows to shards, yielding (arc, first row, last row, shard, first slot).

    Row numbers are global and start at 1. A full shard stays full, so each arc can resume probing where the
    previous one stopped.
    """
    loads = [0] * len(capacities)
    next_row = 1
    node = 0
    for arc, remaining in arc_counts:
        node = max(node, arc)
        while remaining:
            shard = owners[node % len(owners)]
            if allocated := min(remaining, capacities[shard] - loads[shard]):
                yield arc, next_row, next_row + allocated - 1, shard, loads[shard]
                loads[shard] += allocated
                next_row = next_row + allocated
                remaining = remaining - allocated
            else:
                node += 1


def assign_shards(
    df: DataFrame,
    key_col: str,
    shards: int,
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Add a zero-based ``shard`` column and ``slot``, a contiguous zero-based row index within the shard.

    No shard gets more than ``1 + slack`` times the mean row count, rounded up. Without slack, counts differ
    by at most one; with slack, fewer rows are reassigned when shards are added.

    Rows with equal keys, including null keys and duplicate rows, form a group. Groups are assigned before
    rows with unique keys, so a group is split only where it overflows a shard. The result doesn't depend on
    partitioning. Full rows are sorted once, and ``df`` is read more than once.
    """
    positions, owners = build_hash_ring(shards, virtual_nodes)

    @F.arrow_udf("bigint")
    def find_arc(hashes: pa.Array) -> pa.Array:
        return pa.array(positions.searchsorted(hashes.to_numpy()) % len(positions))

    hash_col, pass_col, arc_col, row_col, range_col = (
        unique_column_name(name, df)
        for name in ("_position", "_lap", "_turn", "_row", "_run")
    )
    hashed = df.withColumn(hash_col, F.xxhash64(named(key_col)))
    groups = materialize(
        hashed.groupBy(hash_col)
        .count()
        .filter("count > 1")
        .select(hash_col, F.lit(0).alias(pass_col))
    )
    tagged = join_lookup(hashed, groups, [hash_col], F.spark_partition_id(), "left")
    tagged = tagged.withColumn(
        arc_col, F.coalesce(pass_col, F.lit(1)) * len(positions) + find_arc(hash_col)
    ).drop(pass_col)
    numbered = with_row_number(tagged, [arc_col, hash_col, row_hash(df)], row_col)

    arc_counts = sorted(map(tuple, numbered.groupBy(arc_col).count().collect()))
    ranges = _walk(
        arc_counts,
        owners.tolist(),
        compute_shard_capacities(sum(n for _, n in arc_counts), shards, slack),
    )
    ranges_df = create_small_df(
        df.sparkSession,
        ranges,
        "turn bigint, first bigint, last bigint, shard int, slot bigint",
    )
    row_range = F.col(range_col)
    in_range = (F.col(arc_col) == row_range.turn) & F.col(row_col).between(
        row_range.first, row_range.last
    )
    joined = numbered.join(
        F.broadcast(ranges_df.select(F.struct("*").alias(range_col))), in_range
    )
    assigned = joined.withColumns(
        {
            "shard": row_range.shard,
            "slot": row_range.slot + F.col(row_col) - row_range.first,
        }
    )
    return assigned.drop(hash_col, arc_col, row_col, range_col)


def write_shards(df: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new Parquet table, partitioned by shard and sorted by slot."""
    df.orderBy("shard", "slot").write.parquet(path, partitionBy="shard")
