"""Tests that results are unchanged when shuffle output is lost during a job."""

from __future__ import annotations

from collections import Counter

import pytest

from fraudsieve.llm import queries
from tests.faults import losing_shuffles


@pytest.fixture(scope="module")
def odd_dir(odd_docs, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    odd_docs.write.parquet(str(folder / "documents.parquet"))
    return str(folder)


@pytest.mark.parametrize(
    "job", [queries.source_mix, queries.repeat_removal, queries.shard_assignment]
)
def test_row_numbering_and_salting_jobs_recover_from_shuffle_loss(spark, odd_dir, job):
    expected = Counter(job(spark, odd_dir).collect())
    with losing_shuffles(spark) as affected_stages:
        assert Counter(job(spark, odd_dir).collect()) == expected
    assert affected_stages
