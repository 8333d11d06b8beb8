"""Test source mixing targets against iterative redistribution, and check that the schedule is balanced."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, cycle

import pytest
from pyspark.sql import functions as F

from fraudsieve.llm import mixing, queries
from fraudsieve.session import create_small_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_native,
    edge_case_rows,
    read_sample_rows,
    split_words,
)


def reference_targets(docs: list[tuple], total_share: float = 1.5) -> dict:
    """Allocate the word budget with weights 3, 1, 2, redistributing until no source exceeds twice its size."""
    sizes = Counter()
    for text, source in docs:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    capped: dict = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = total_share * sizes.total() - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            over_cap := {
                source: 2 * sizes[source]
                for source in uncapped
                if targets[source] > 2 * sizes[source]
            }
        ):
            return capped | targets
        capped |= over_cap


@pytest.fixture(scope="module")
def mix(odd_docs):
    return mixing.plan_mix(odd_docs, (3, 1, 2), total_share=1.5, block_words=50)


def test_sources_meet_targets_within_document_repeat_limit(mix):
    sources = mix.sources.collect()
    documents = mix.documents.collect()
    expected = reference_targets(
        [(text, source) for _, text, _, source in edge_case_rows()]
    )
    assert {row.source: row.target for row in sources} == pytest.approx(expected)
    for source in sources:
        assert (
            abs(
                sum(row.taken for row in documents if row.source_no == source.source_no)
                - source.target
            )
            <= 0.5
        )
    sizes = Counter((row[0], len(split_words(row[1]))) for row in edge_case_rows())
    assert Counter((row.key.id, row.size) for row in documents) == sizes
    assert all(0 <= row.taken <= 2 * row.size for row in documents)
    assert_native(mix.documents)


def test_slots_are_contiguous_with_fixed_size_single_source_blocks(mix):
    slots = (
        mix.pieces.groupBy("slot", "source_no").sum("words").orderBy("slot").collect()
    )
    assert [row.slot for row in slots] == list(range(len(slots)))
    last_slots = {row.source_no: row.slot for row in slots}.values()
    assert all(row[2] == 50 or row.slot in last_slots for row in slots)


def test_plan_is_independent_of_partitioning_and_reshuffles_each_epoch(odd_docs, mix):
    repartitioned = mixing.plan_mix(
        odd_docs.repartition(5, "text"), (3, 1, 2), total_share=1.5, block_words=50
    )
    first, second = (
        plan.pieces.drop("row_no").orderBy("slot", "place").collect()
        for plan in (mix, repartitioned)
    )
    assert first == second
    epochs = [
        [
            row.key.id
            for row in first
            if (row.source_no, row.epoch, row.first_word) == (3, n, 0)
        ]
        for n in (0, 1)
    ]
    assert Counter(epochs[0]) == Counter(epochs[1]) and epochs[0] != epochs[1]


def test_every_schedule_prefix_has_target_proportions(spark):
    blocks = {1: 6000, 2: 2500, 3: 0, 4: 1450, 5: 49, 6: 1}
    schedule = mixing.build_source_schedule(
        create_small_df(spark, blocks.items(), "source_no bigint, blocks bigint")
    )
    rows = sorted(schedule.collect())
    for source, count in blocks.items():
        assert [row.block for row in rows if row.source_no == source] == list(
            range(count)
        )
        running_counts = accumulate(row.source_no == source for row in rows)
        # Random sampling would deviate by about 50 blocks.
        assert (
            max(
                abs(actual - num_slots * count / 10_000)
                for num_slots, actual in enumerate(running_counts, 1)
            )
            < 8
        )


def test_apply_mix_repeats_whole_documents_in_slot_order(odd_docs):
    plan = mixing.plan_mix(
        odd_docs,
        {"s3": 1, None: 5, "s1": 0, "absent": 2},
        total_share=10,
        block_words=20,
    )
    rows = mixing.apply_mix(odd_docs.selectExpr("*", "'old' AS slot"), plan).collect()
    expected = [
        row
        for row in edge_case_rows()
        if row[3] in ("s3", None) and split_words(row[1])
    ]
    assert Counter(row[:4] for row in rows) == Counter(2 * expected)
    assert [row.slot for row in rows] == sorted(row.slot for row in rows)
    assert_conflicting_columns_preserved(rows)


def test_apply_mix_uses_every_copy_of_a_heavily_duplicated_row(odd_docs, monkeypatch):
    docs = odd_docs.union(
        odd_docs.filter("doc_id = 7")
        .select("*", F.expr("explode(sequence(1, 20))"))
        .drop("col")
    )
    plan = mixing.plan_mix(docs, [1], total_share=2, block_words=500)
    baseline = mixing.apply_mix(docs, plan).collect()
    monkeypatch.setattr(mixing, "CROWD", 10)
    assert mixing.apply_mix(docs, plan).collect() == baseline
    assert sum(row.doc_id == 7 for row in baseline) == 2 * 21


def test_handles_empty_input_and_rejects_negative_weights(no_docs):
    plan = mixing.plan_mix(no_docs, [1])
    assert plan.documents.collect() == mixing.apply_mix(no_docs, plan).collect() == []
    with pytest.raises(ValueError, match="not negative"):
        mixing.plan_mix(no_docs, [1, -1])


def test_report_matches_reference_targets(spark, sample_dir):
    docs = {
        doc["doc_id"]: (doc["text"], doc["source"])
        for doc in read_sample_rows(sample_dir)
    }
    targets = reference_targets(list(docs.values()))
    sampled_words = Counter()
    for row in queries.source_mix(spark, sample_dir).collect():
        text, source = docs.pop(row.doc_id)
        assert (row.size, row.target) == (
            len(split_words(text)),
            pytest.approx(targets[source]),
        )
        sampled_words[source] += row.taken
    assert not docs and sampled_words == pytest.approx(targets, abs=0.5)
