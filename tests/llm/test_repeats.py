"""Test the run-length index and repeated substring removal against brute-force references."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudsieve.llm import queries, repeats
from fraudsieve.llm.run_index import RunIndex
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    create_texts_df,
)

SHORT_TEXTS = st.lists(st.sampled_from(b"\0ab\xff"), max_size=40)


def reference_removal(texts: list[str | None], window: int) -> list[tuple[list, bytes]]:
    """Return each text's repeated spans and remaining bytes by counting every sliding window."""
    encoded_texts = [(text or "").encode() for text in texts]
    hashes = [
        [hash(raw[i : i + window]) for i in range(len(raw) - window + 1)]
        for raw in encoded_texts
    ]
    counts = Counter(value for text_hashes in hashes for value in text_hashes)
    results = []
    for raw, text_hashes in zip(encoded_texts, hashes):
        repeat_mask = bytearray(len(raw))
        for i in (i for i, value in enumerate(text_hashes) if counts[value] > 1):
            repeat_mask[i : i + window] = b"x" * window
        remaining = bytes(
            byte for byte, is_repeated in zip(raw, repeat_mask) if not is_repeated
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", repeat_mask)], remaining)
        )
    return results


def assert_matches_reference(docs, window: int) -> list:
    rows = repeats.remove_repeated_substrings(docs, window).collect()
    assert len(rows) == docs.count()
    assert [(row.repeated_spans, row.kept) for row in rows] == reference_removal(
        [row.text for row in rows], window
    )
    return rows


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.tuples(SHORT_TEXTS, st.integers(1, 2)), min_size=1, max_size=5))
def test_matching_statistics_equal_longest_repeat_lengths(corpus):
    texts = [bytes(text) for text, _ in corpus]
    copies = [count for _, count in corpus]
    index = RunIndex(texts, copies)
    statistics = index.matching_statistics()
    suffixes = [
        text[i:]
        for text, count in zip(texts, copies)
        for i in range(len(text))
        for _ in range(count)
    ]
    occurrences = Counter(
        suffix[:length] for suffix in suffixes for length in range(1, len(suffix) + 1)
    )
    for start, text in zip(index.starts, texts):
        expected = [
            sum(occurrences[text[i:end]] > 1 for end in range(i + 1, len(text) + 1))
            for i in range(len(text))
        ]
        assert statistics[start : start + len(text)].tolist() == expected


def test_repeated_text_adds_few_index_runs():
    text = generate_text(1, 400).encode()
    baseline_runs = RunIndex([text], [1]).runs
    assert RunIndex([text], [10**12]).runs == baseline_runs
    assert (
        RunIndex(
            [text[:i] + b"#" + text[i:] for i in range(0, 2000, 100)], [1] * 20
        ).runs
        < 2 * baseline_runs
    )


def test_minimum_repeat_length_is_inclusive(spark):
    passage = generate_text(1, 100)[:200]
    too_short = generate_text(2, 100)[:199]
    texts = [
        f"1{passage}2",
        f"3{passage}",
        f"4{too_short}5",
        f"6{too_short}7",
        "é" * 100,
        "ab" * 101,
    ]
    texts += [passage[:100], passage[100:]]
    rows = sorted(assert_matches_reference(create_texts_df(spark, texts), 200))
    assert [row.repeated_spans for row in rows] == [
        [(1, 201)],
        [(1, 201)],
        [],
        [],
        [],
        [(0, 202)],
        [],
        [],
    ]


def test_skewed_anchors_are_split_without_losing_matches(spark, monkeypatch):
    monkeypatch.setattr(repeats, "ANCHOR_BYTES", 300)
    monkeypatch.setattr(repeats, "_HASH_BYTES", 100)
    monkeypatch.setattr(repeats, "_INDEX_BYTES", 2000)
    levels = []
    original_occurrences = repeats._occurrences
    monkeypatch.setattr(
        repeats,
        "_occurrences",
        lambda *args: levels.append(args[-1]) or original_occurrences(*args),
    )
    rng = random.Random(8)
    parts = [generate_text(3, 9, "cc"), generate_text(4, 5), "=" * 50, *"abcd"]
    texts = [
        "".join(rng.choices(parts, [1, 1, 1, 4, 4, 4, 4], k=rng.randrange(60)))
        for _ in range(200)
    ]
    assert_matches_reference(create_texts_df(spark, texts), 40)
    assert levels == [12, 33, 40]


def test_handles_edge_case_rows(odd_docs, no_docs):
    rows = assert_matches_reference(
        odd_docs.selectExpr("*", "1 AS kept", "2 AS data"), 200
    )
    assert [row.kept for row in rows if row[:4] == edge_case_rows()[3]] == [b""] * 3
    assert_conflicting_columns_preserved(rows)
    assert repeats.remove_repeated_substrings(no_docs).collect() == []
    with pytest.raises(ValueError, match="min_bytes"):
        repeats.remove_repeated_substrings(no_docs, 7)


def test_report_matches_brute_force(spark, sample_dir):
    docs = read_sample_rows(sample_dir)
    expected = [
        (
            doc["doc_id"],
            (size := len(doc["text"].encode())),
            size - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for doc, (spans, remaining) in zip(
            docs, reference_removal([doc["text"] for doc in docs], 200)
        )
    ]
    assert sorted(queries.repeat_removal(spark, sample_dir).collect()) == sorted(
        expected
    )
