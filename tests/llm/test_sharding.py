"""Test consistent hashing against a row-by-row reference, and check shard balance and data movement."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fraudsieve.llm import queries, sharding
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    edge_case_rows,
    read_sample_rows,
)


def assert_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(rows)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )


@pytest.mark.parametrize("slack", [0, 0.1])
def test_assignment_matches_sequential_hash_ring_traversal(spark, slack):
    df = spark.range(1500).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN -1 ELSE id % 1200 END AS name"
    )
    rows = (
        sharding.assign_shards(df, "name", 7, slack, 8)
        .withColumn("position", F.xxhash64("name"))
        .collect()
    )
    nodes, owners = (array.tolist() for array in sharding.build_hash_ring(7, 8))
    counts = Counter(row.position for row in rows)
    capacities = sharding.compute_shard_capacities(1500, 7, slack)
    expected = []
    loads = [0] * 7
    for _, node, position in sorted(
        (counts[pos] == 1, bisect_left(nodes, pos) % 56, pos)
        for pos in counts.elements()
    ):
        while loads[shard := owners[node % 56]] == capacities[shard]:
            node += 1
        expected.append((position, shard, loads[shard]))
        loads[shard] += 1
    assert sorted((row.position, row.shard, row.slot) for row in rows) == sorted(
        expected
    )
    assert max(loads) <= (1 + slack) * 1500 / 7 + 1


@pytest.mark.parametrize(("slack", "most_moved"), [(0, 0.12), (0.25, 0.06)])
def test_adding_a_shard_moves_few_rows(spark, slack, most_moved):
    before, after = (
        sharding.assign_shards(spark.range(20_000), "id", num_shards, slack)
        for num_shards in (20, 21)
    )
    assert (
        0
        < before.drop("slot").exceptAll(after.drop("slot")).count()
        <= most_moved * 20_000
    )


def test_edge_case_rows_are_sharded_evenly_and_independently_of_partitioning(
    odd_docs, no_docs
):
    docs = odd_docs.selectExpr("*", "'old' AS shard", "1 AS _row", "2 AS _turn")
    rows, repartitioned = (
        sharding.assign_shards(df, "text", 6).collect()
        for df in (docs, docs.repartition(5, "lang"))
    )
    assert Counter(row[:4] for row in rows) == Counter(edge_case_rows())
    assert {(row.shard, row.slot): row[:4] for row in rows} == {
        (row.shard, row.slot): row[:4] for row in repartitioned
    }
    assert_balanced_and_contiguous(rows, 6)
    assert_conflicting_columns_preserved(rows)
    assert_balanced_and_contiguous(
        sharding.assign_shards(docs, "doc_id", 100).collect(), 100
    )
    assert sharding.assign_shards(no_docs, "text", 6).collect() == []
    with pytest.raises(ValueError, match="at least one node"):
        sharding.assign_shards(docs, "text", 0)


def test_shards_are_written_in_slot_order(spark, tmp_path):
    sharding.write_shards(
        sharding.assign_shards(spark.range(300), "id", 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(100))


def test_report_balances_rows_and_colocates_identical_texts(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"].encode() for doc in read_sample_rows(sample_dir)
    }
    rows = queries.shard_assignment(spark, sample_dir).collect()
    expected = sorted(
        (doc_id, len(raw) + 16, crc32(raw), "rows") for doc_id, raw in texts.items()
    )
    assert sorted(row[:4] for row in rows) == expected
    assert_balanced_and_contiguous(rows, 40)
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert {len(shards) for shards in shards_by_text.values()} == {1}
