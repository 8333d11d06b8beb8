"""Test closed syncmers against their definition, and check their matching guarantees on edited text."""

from __future__ import annotations

from zlib import crc32

import pytest
import xxhash
from pyspark.sql import functions as F

from fraudsieve.llm import syncmers
from fraudsieve.session import create_small_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_native,
    edge_case_rows,
    generate_text,
    create_texts_df,
)


def reference_anchors(
    text: str | None, k: int = 24, s: int = 8
) -> list[tuple[int, int]]:
    def signed_hash(raw: bytes) -> int:
        return int.from_bytes(xxhash.xxh64_digest(raw, seed=42), signed=True)

    raw = (text or "").encode()
    s_hashes = [crc32(raw[i : i + s]) for i in range(len(raw) - s + 1)]
    starts = [
        i
        for i in range(len(raw) - k + 1)
        if min(s_hashes[i : i + k - s + 1]) in (s_hashes[i], s_hashes[i + k - s])
    ]
    return [(i, signed_hash(raw[i : i + k])) for i in starts] or [(0, signed_hash(raw))]


def compare_pairs(spark, pairs: list[tuple]) -> list:
    df = create_small_df(spark, pairs, "text string, other string")
    fingerprinted = syncmers.with_fingerprints(
        syncmers.with_fingerprints(df), text_col="other", prefix="other_"
    )
    return fingerprinted.select(
        syncmers.likeness(F.col("fingerprint"), F.col("other_fingerprint")).alias(
            "likeness"
        ),
        syncmers.matching_positions(F.col("anchors"), F.col("other_anchors")).alias(
            "matches"
        ),
    ).collect()


@pytest.mark.parametrize(("k", "s"), [(24, 8), (5, 1), (13, 4)])
def test_anchors_match_reference_across_text_lengths(spark, monkeypatch, k, s):
    monkeypatch.setattr(syncmers, "SLAB_BYTES", 17)
    texts = [generate_text(1, 40, "bb")[:length] for length in range(80)]
    rows = syncmers.with_fingerprints(create_texts_df(spark, texts), k, s).collect()
    assert [row.anchors for row in rows] == [
        reference_anchors(text, k, s) for text in texts
    ]


def test_edge_case_rows_have_fingerprints(odd_docs, no_docs):
    fingerprinted = syncmers.with_fingerprints(
        odd_docs.selectExpr("*", "1 AS anchors", "2 AS fingerprint")
    )
    rows = fingerprinted.collect()
    assert len(rows) == len(edge_case_rows())
    assert all(
        row.fingerprint == sorted({value for _, value in reference_anchors(row.text)})
        for row in rows
    )
    assert_conflicting_columns_preserved(rows)
    assert_native(fingerprinted)
    assert syncmers.with_fingerprints(no_docs).collect() == []


def test_long_single_character_run_has_one_hash(spark):
    fingerprinted = syncmers.with_fingerprints(
        create_texts_df(spark, ["=" * 1_000_000])
    )
    assert fingerprinted.select("fingerprint").first()[0] == [
        reference_anchors("=" * 24)[0][1]
    ]


def test_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 900)
    other = generate_text(2, 900, "bb")
    edited = text[: 2 * len(text) // 3] + other[: len(text) // 3]
    rows = compare_pairs(
        spark, [(text, text), (None, ""), (text, edited), (text, other), ("ab", "ac")]
    )
    assert [row.likeness for row in rows] == [1, 1, pytest.approx(0.5, abs=0.06), 0, 0]


def test_shared_39_byte_substrings_match_at_correct_offset(spark):
    pairs = [
        (
            f"{'<' * 10}{generate_text(seed, 30)[:39]}>",
            f"{'[' * 75}{generate_text(seed, 30)[:39]}]",
        )
        for seed in range(200)
    ]
    for row in compare_pairs(spark, pairs):
        assert {match.right - match.left for match in row.matches} == {65}


def test_rejects_s_too_large_for_k():
    with pytest.raises(ValueError, match="at least s"):
        syncmers.anchors(None, k=9, s=8)
