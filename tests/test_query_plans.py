"""Tests for the physical plan properties that jobs rely on to scale to large datasets."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from fraudsieve.functions.barrier import with_codegen_barrier, with_pushdown_barrier
from fraudsieve.model import experiments
from fraudsieve.operators import ordering
from fraudsieve.plans import dashboards, evaluation, history, investigation, preparation
from fraudsieve.session import cached
from fraudsieve.sources.scratch import checkpoint


def explain_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.mark.parametrize(
    "job",
    [
        preparation.stratified_split,
        preparation.standardize,
        investigation.rules_baseline,
    ],
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, awkward_dir, job):
    assert not re.search(
        "Exchange|Python|Pandas", explain_plan(job(spark, awkward_dir))
    )


def test_metrics_prune_columns_and_push_down_score_filter(spark, awkward_dir):
    plan = explain_plan(evaluation.alert_metrics(spark, awkward_dir))
    assert "ReadSchema: struct<txn_id:bigint,class_label:int>" in plan
    assert "GreaterThanOrEqual(score,0.0), LessThanOrEqual(score,1.0)" in plan
    assert "shadow_score" not in plan


def test_signals_are_reduced_to_flags_before_the_join(spark, awkward_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = explain_plan(dashboards.reason_summary(spark, awkward_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not any("v28" in columns for columns in shuffle_inputs)


def test_top_alerts_avoids_global_sort(spark, awkward_dir):
    plan = explain_plan(investigation.top_alerts(spark, awkward_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_daily_review_queue_uses_partial_window_group_limit(spark, awkward_dir):
    plan = explain_plan(investigation.daily_review_queue(spark, awkward_dir))
    assert re.search(r"WindowGroupLimit\n.*\nArguments: .*_salt.* 100, Partial", plan)


def capture_checkpoints(module, monkeypatch) -> list:
    """Patch the module's ``checkpoint`` and return a list that records each call's plan and result."""
    checkpoints = []

    def record_checkpoint(df):
        checkpoints.append((explain_plan(df), checkpoint(df)))
        return checkpoints[-1][1]

    monkeypatch.setattr(module, "checkpoint", record_checkpoint)
    return checkpoints


def test_running_totals_shuffle_once_and_partition_hot_key_evenly(spark, monkeypatch):
    checkpoints = capture_checkpoints(ordering, monkeypatch)
    df = spark.range(20_000).selectExpr("id", "if(id % 3 = 0, id, 777) AS key")
    totals_df = ordering.with_running_aggregates(
        df, ["key"], ["id"], sums={"sum": "id"}
    )
    ((plan, partitioned_df),) = checkpoints
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert (
        max(
            size for _, size in partitioned_df.groupBy(ordering.SLICE).count().collect()
        )
        < 7000
    )
    assert totals_df.agg(F.max("sum")).first()[0] == 777 + sum(
        i for i in range(20_000) if i % 3
    )


def test_running_totals_do_not_cache_keys_twice(spark, monkeypatch):
    def get_cached_bytes() -> dict[int, int]:
        return {
            rdd.id(): rdd.memSize() + rdd.diskSize()
            for rdd in spark.sparkContext._jsc.sc().getRDDStorageInfo()
        }

    cached_before = get_cached_bytes()
    cached_during = {}
    monkeypatch.setattr(
        ordering,
        "checkpoint",
        lambda df: cached_during.update(get_cached_bytes()) or checkpoint(df),
    )
    input_df = spark.range(20_000).selectExpr(
        "xxhash64(id) AS moment", "xxhash64(id % 900) AS key", "1 AS one"
    )
    ordering.with_running_aggregates(
        input_df, ["key"], ["moment"], sums={"seen": "one"}
    )
    assert (
        0
        < sum(
            size
            for rdd_id, size in cached_during.items()
            if rdd_id not in cached_before
        )
        < 20 * 20_000
    )

    with cached(input_df):
        ordering.with_running_aggregates(
            input_df, ["key"], ["moment"], sums={"seen": "one"}
        )
        assert input_df.storageLevel.useMemory


def test_triaged_test_split_scans_score_log_once(spark, awkward_dir, monkeypatch):
    checkpoints = capture_checkpoints(history, monkeypatch)
    scored_df = history.History(spark, awkward_dir).triaged_test().scored
    assert (
        len(
            re.findall(
                r"ReadSchema: .*score_id",
                "".join(plan for plan, _ in checkpoints) + explain_plan(scored_df),
            )
        )
        == 1
    )


def test_barriers_prevent_codegen_and_predicate_pushdown(spark):
    def uses_codegen(column) -> bool:
        return bool(
            re.search(
                r"\) Project \[codegen id", explain_plan(spark.range(9).select(column))
            )
        )

    def count_evaluations(column) -> int:
        return explain_plan(
            spark.range(9).select(column.alias("x")).where("x > 0 AND x < 5")
        ).count("SIN(")

    assert uses_codegen(F.sin("id")) and not uses_codegen(
        with_codegen_barrier(F.sin("id"))
    )
    assert (
        count_evaluations(F.sin("id"))
        > count_evaluations(with_pushdown_barrier(F.sin("id")))
        == 1
    )


def test_point_in_time_label_join_does_not_shuffle_signals(spark, awkward_dir):
    payment_history = history.History(spark, awkward_dir)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = explain_plan(
            experiments.get_payments_as_of(
                payment_history.payments, payment_history.table("label_updates"), 1e6
            )
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "v28" in plan and not re.search(r"\) Exchange\n", plan)


def test_live_payments_are_deduplicated_without_aggregation(spark, awkward_dir):
    payment_history = history.History(spark, awkward_dir)
    assert "Aggregate" not in explain_plan(payment_history.live_payments)
    distinct_ids = {
        row.txn_id for row in payment_history.table("live_transactions").collect()
    }
    assert sorted(
        row.txn_id for row in payment_history.live_payments.collect()
    ) == sorted(distinct_ids)
