"""Tests for BPE parity with the ``tokenizers`` library and encode/decode round trips."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fraudsieve.llm import bpe, queries
from fraudsieve.session import create_small_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    edge_case_rows,
    read_sample_rows,
    create_texts_df,
)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_default_vocabulary()


@pytest.fixture(scope="module")
def merger(vocabulary):
    return bpe.BpeMerger(vocabulary.merges)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file(queries.VOCABULARY_FILE))


def merge_and_cross_check(merger: bpe.BpeMerger, words: list[list[int]]) -> list[int]:
    """Merge words with both the rank-array and heap algorithms, assert that they agree, and return the token ids."""
    rank_array_ids = np.concatenate(words)
    heap_ids = np.concatenate(words)
    lengths = np.array([len(word) for word in words])
    starts = np.cumsum(lengths) - lengths
    merger.merge_short_words(rank_array_ids, starts, lengths)
    for start, length in zip(starts, lengths):
        merger.merge_long_word(heap_ids[start : start + length])
    assert rank_array_ids.tolist() == heap_ids.tolist()
    return rank_array_ids[rank_array_ids >= 0].tolist()


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    a, b, c, bc, ab, aa, abc = range(7)
    merger = bpe.BpeMerger(np.array([(b, c, bc), (a, b, ab), (a, a, aa), (a, bc, abc)]))
    assert merge_and_cross_check(merger, [[a, b, c, a, b], [a, a, a], [b]]) == [
        abc,
        ab,
        aa,
        a,
        b,
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    words=st.lists(
        st.text("theinga -=é", min_size=1, max_size=200), min_size=1, max_size=4
    )
)
def test_heap_merge_matches_rank_array_merge(vocabulary, merger, words):
    byte_token_ids = [
        [vocabulary.tokens.index(bytes([byte])) for byte in word.encode()]
        for word in words
    ]
    tokens = (
        vocabulary.tokens[token_id]
        for token_id in merge_and_cross_check(merger, byte_token_ids)
    )
    assert b"".join(tokens).decode() == "".join(words)


def test_edge_case_token_ids_match_reference_tokenizer(spark, vocabulary, library):
    rng = random.Random(1)
    unicode_chars = [
        chr(code) for code in range(0x33500) if not 0xD800 <= code < 0xE000
    ]
    fragments = [
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "'s",
        "'LL",
        "'",
        "7",
        "²",
        "a",
        "É",
        "<|",
        "🙂",
    ]
    texts = [
        "one<|endoftext|> two <|endoftext|><|endoftext|>  <|endoftext",
        "the" * 40_000 + " " * 3000 + "=" * 3000,
        *("".join(rng.choices(fragments, k=30)) for _ in range(300)),
        *(
            "".join(
                rng.choice(unicode_chars) + rng.choice(fragments) for _ in range(50)
            )
            for _ in range(300)
        ),
    ]
    rows = bpe.decode(
        bpe.encode(create_texts_df(spark, texts).coalesce(2), vocabulary), vocabulary
    ).collect()
    assert [row.token_ids for row in rows] == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [row.decoded for row in rows] == texts


def test_edge_case_rows_round_trip(odd_docs, no_docs, vocabulary):
    rows = bpe.encode(
        odd_docs.withColumn("Token_IDs", F.lit("old")), vocabulary, round_trip=True
    ).collect()
    assert Counter((row.doc_id, row.decoded) for row in rows) == Counter(
        (row[0], row[1] or "") for row in edge_case_rows()
    )
    assert all(
        row.n_tokens == len(row.token_ids) and bool(row.text) == bool(row.token_ids)
        for row in rows
    )
    assert_conflicting_columns_preserved(rows)
    assert (
        bpe.encode(odd_docs.filter("text IS NULL"), vocabulary, round_trip=True)
        .first()
        .token_ids
        == []
    )
    assert bpe.decode(bpe.encode(no_docs, vocabulary), vocabulary).collect() == []


def test_handles_invalid_token_ids_and_malformed_utf8(spark, vocabulary, library):
    truncated_ids = library.encode("a🙂").ids[:-1]
    token_ids_df = create_small_df(
        spark,
        [(truncated_ids,), (None,), ([64, None, -1, 2**40, 65],)],
        "token_ids array<bigint>",
    )
    assert [row.decoded for row in bpe.decode(token_ids_df, vocabulary).collect()] == [
        library.decode(truncated_ids),
        "",
        "ab",
    ]
    # Synthetic input that is deliberately invalid UTF-8.
    malformed_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        bpe.encode(malformed_df, vocabulary, round_trip=True).first().decoded
        == "a\N{REPLACEMENT CHARACTER}b"
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.load_vocabulary(tokenizer_file("word_bpe_49k.json"))


def test_token_digests_match_reference_tokenizer(spark, sample_dir, library):
    def compute_expected_digests(doc: dict) -> tuple:
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        return (
            doc["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    assert sorted(queries.token_digests(spark, sample_dir).collect()) == sorted(
        map(compute_expected_digests, read_sample_rows(sample_dir))
    )
