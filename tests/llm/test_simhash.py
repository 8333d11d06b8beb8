"""Test SimHash fingerprints, near-duplicate edges and connected components against brute-force references."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from fraudsieve.llm import queries, simhash
from fraudsieve.llm.components import connected_components
from fraudsieve.operators import joins
from fraudsieve.session import create_small_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    edge_case_rows,
    read_sample_rows,
    split_words,
)
from tests.test_query_plans import explain_plan

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def groups_of(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def close_pairs(fingerprints, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


def reference_groups(docs: list[tuple]) -> list[tuple]:
    fingerprints = [(doc[0], reference_fingerprint(doc[1])) for doc in docs]
    distinct = {value for _, value in fingerprints}
    groups = groups_of(distinct, close_pairs(distinct, 2))
    with_id = [(doc_id, value) for doc_id, value in fingerprints if doc_id is not None]
    min_ids = {
        fp: min(
            (doc_id for doc_id, value in with_id if value in groups[fp]), default=None
        )
        for fp in distinct
    }
    return [(doc_id, fp, min_ids[fp]) for doc_id, fp in fingerprints]


@pytest.mark.parametrize("distance", range(simhash.MAX_DISTANCE + 1))
def test_edges_yield_same_components_as_all_pairs_with_dense_clusters(
    spark, tmp_path, distance
):
    rng, fingerprints = random.Random(distance), set()
    for size, bits in [(250, range(20, 32)), *[(5, range(64))] * 60]:
        centre = rng.getrandbits(64)
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(6)))
            for _ in range(size)
        }
    fingerprints = [value - 2**63 for value in fingerprints]
    df = create_small_df(spark, zip(fingerprints), "fingerprint bigint")
    edges = (
        simhash.find_near_duplicate_edges(df, distance, str(tmp_path))
        .distinct()
        .collect()
    )
    assert groups_of(fingerprints, edges) == groups_of(
        fingerprints, close_pairs(fingerprints, distance)
    )


def test_connected_components_of_path_and_star_graphs(spark, tmp_path):
    edges = [
        *zip(range(300), range(1, 301)),
        *((-1, leaf) for leaf in range(1000, 1300)),
        (500, 501),
        (600, 600),
    ]
    roots = dict(
        connected_components(
            create_small_df(spark, edges, "a bigint, b bigint"), str(tmp_path)
        ).collect()
    )
    assert sorted(Counter(roots.values()).values()) == [2, 301, 301]
    assert all(roots[a] == roots[b] for a, b in edges[:-1])


def test_edge_case_groups_match_brute_force_without_broadcast_joins(
    odd_docs, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rows = simhash.near_duplicate_groups(odd_docs).collect()
    actual = Counter(
        (row.doc_id, row.fingerprint & UINT64_MASK, row.component_id) for row in rows
    )
    assert actual == Counter(reference_groups(edge_case_rows()))
    assert {row.doc_id for row in rows if row.component_id in (0, 32)} == {
        0,
        30,
        31,
        32,
        33,
        34,
        None,
    }


def test_drop_near_duplicates_keeps_one_row_per_group(odd_docs, no_docs):
    deduplicated = simhash.drop_near_duplicates(odd_docs)
    rows = deduplicated.collect()
    expected = {
        (doc_id, value)
        for doc_id, value, component in reference_groups(edge_case_rows())
        if doc_id == component
    }
    assert Counter(
        (row.doc_id, reference_fingerprint(row.text)) for row in rows
    ) == Counter(expected)
    assert deduplicated.columns == odd_docs.columns
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*text#", explain_plan(deduplicated.select("*"))
            )
        )
        == 1
    )
    assert_conflicting_columns_preserved(rows)
    assert simhash.drop_near_duplicates(no_docs).collect() == []


def test_report_matches_brute_force(spark, sample_dir):
    expected = reference_groups(
        [(doc["doc_id"], doc["text"]) for doc in read_sample_rows(sample_dir)]
    )
    actual = sorted(queries.simhash_components(spark, sample_dir).collect())
    assert actual == sorted(
        (doc_id, f"{value:016x}", component) for doc_id, value, component in expected
    )
