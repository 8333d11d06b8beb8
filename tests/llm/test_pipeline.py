"""Test the corpus pipeline stages on sample data, edge-case rows and empty input."""

from __future__ import annotations

import re
from collections import Counter

import pytest

import corpus_pipeline
from fraudsieve.llm import bpe, queries
from fraudsieve.llm.frames import materialize
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    edge_case_rows,
    read_sample_rows,
)


@pytest.fixture(scope="module")
def results(spark, odd_docs) -> dict[str, list]:
    """Run the edge-case rows through the stages in sequence and return each stage's output by name."""
    docs = odd_docs.selectExpr("*", "7 AS score", "8 AS slot", "9 AS pii_spans")
    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, "not read"))
        outputs[name] = docs.collect()
    return outputs


def test_extra_columns_pass_through_every_stage(results):
    for rows in results.values():
        assert_conflicting_columns_preserved(rows)
        assert {(row.score, row.slot, row.pii_spans) for row in rows} == {(7, 8, 9)}


def test_language_id_drops_unknown_languages_and_fills_missing_labels(results):
    rows = results["language_id"]
    dropped_ids = Counter(row[0] for row in edge_case_rows()) - Counter(
        row.doc_id for row in rows
    )
    assert dropped_ids == Counter([32, 33, 34, 35, -5, None])
    assert [row.lang for row in rows if row.doc_id == 31] == ["aa"]


def test_near_dedup_keeps_one_row_per_group(results):
    before, after = (
        Counter(row.doc_id for row in results[name])
        for name in ("language_id", "simhash_near_dedup")
    )
    assert before - after == Counter([3, 3, 30, 31, None])


def test_pii_stage_changes_only_personal_data(results):
    (changed,) = {row[:5] for row in results["pii"]} - {
        row[:5] for row in results["simhash_near_dedup"]
    }
    assert (
        changed[0] == 37
        and "write to <EMAIL> " in changed[1]
        and changed[4] == len(changed[1])
    )


def test_mixing_upsamples_small_sources_and_bpe_encodes_every_row(results):
    row_counts = Counter(row[:5] for row in results["source_mixing"])
    assert set(row_counts) == {row[:5] for row in results["pii"]}
    assert {count for row, count in row_counts.items() if row[3] != "s0"} == {2}
    assert Counter(row.doc_id for row in results["bpe"]) == Counter(
        row.doc_id for row in results["source_mixing"]
    )
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids) > 0
        for row in results["bpe"]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_each_stage_handles_unfiltered_edge_case_rows(spark, odd_docs, name, stage):
    rows = stage(spark, odd_docs, "not read").collect()
    expected_null_counts = {
        "simhash_near_dedup": 1,
        "pii": 2,
        "source_mixing": 0,
        "bpe": 2,
    }
    assert sum(row.n_chars is None for row in rows) == expected_null_counts[name]


def test_empty_input_produces_empty_output(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_sample_is_deduplicated_masked_and_encoded(spark, sample_dir):
    decoded = bpe.decode(
        corpus_pipeline.run(spark, sample_dir), queries.load_default_vocabulary()
    )
    texts = dict(decoded.select("doc_id", "decoded").collect())
    originals = {doc["doc_id"]: doc["text"] for doc in read_sample_rows(sample_dir)}
    assert (
        len({originals[doc_id] for doc_id in texts})
        == len(texts)
        > 0.8 * len(originals)
    )
    assert all(
        text == originals[doc_id] or re.search("[0-9@]", originals[doc_id])
        for doc_id, text in texts.items()
    )
    assert any("<EMAIL>" in text for text in texts.values()) and not any(
        "@mail" in text for text in texts.values()
    )
