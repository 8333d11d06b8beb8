"""Check that results are unchanged when shuffle output is lost mid-job, simulating executor loss."""

from __future__ import annotations

import pytest

from fraudsieve.catalog import jobs
from tests.comparison import assert_tables_equal, expected_result
from tests.faults import losing_shuffles


@pytest.mark.parametrize(
    "job",
    ["pr_curve", "score_decile_gains", "card_testing_sequences", "signal_separation"],
)
def test_range_partitioned_jobs_recover_from_shuffle_loss(spark, awkward_dir, job):
    with losing_shuffles(spark) as injected_faults:
        assert_tables_equal(
            jobs()[job](spark, awkward_dir), expected_result(job, awkward_dir)
        )
    assert injected_faults
