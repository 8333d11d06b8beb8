"""Check ranks, running totals, quantiles, joins and the stratified split against brute force on skewed data."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudsieve.operators import joins, quantiles, split
from fraudsieve.operators.ordering import (
    SLICE,
    top_n_per_group,
    sort_into_partitions,
    with_row_number,
    with_running_aggregates,
)
from fraudsieve.session import create_small_df


@pytest.fixture(scope="module")
def skewed_rows() -> list[tuple]:
    """Return rows with a hot key covering about half of them, some null keys and many tied values."""
    rng = random.Random(3)
    return [
        (txn_id, rng.choice([1, 1, 1, None, txn_id % 40, 2]), float(rng.randrange(9)))
        for txn_id in range(600)
    ]


@pytest.fixture(scope="module")
def skewed(spark, skewed_rows):
    return create_small_df(
        spark, skewed_rows, "txn_id bigint, key bigint, value double"
    )


def test_row_numbers_are_consecutive_and_ordered(skewed, skewed_rows):
    actual = with_row_number(
        skewed, [F.desc("value"), "txn_id"], "rank", out_of="size"
    ).collect()
    expected = sorted(skewed_rows, key=lambda row: (-row[2], row[0]))
    assert [row.txn_id for row in actual] == [row[0] for row in expected]
    assert [(row.rank, row.size) for row in actual] == [
        (rank, 600) for rank in range(1, 601)
    ]


def test_hot_key_is_split_across_partitions(skewed):
    partition_counts = (
        sort_into_partitions(skewed, ["key", "txn_id"])
        .filter("key = 1")
        .groupBy(SLICE)
        .count()
        .collect()
    )
    assert len(partition_counts) > 1
    assert max(row["count"] for row in partition_counts) < 200


def test_running_aggregates_accumulate_across_partitions(skewed, skewed_rows):
    result_df = with_running_aggregates(
        skewed,
        ["key"],
        ["txn_id"],
        {"sum": "value"},
        {"max": "value"},
        {"total": "sum"},
        keep="txn_id % 3 = 0",
    )
    expected = {}
    for key in {row[1] for row in skewed_rows}:
        ids, _, values = zip(*(row for row in skewed_rows if row[1] == key))
        for txn_id, running_sum, running_max in zip(
            ids, accumulate(values), accumulate(values, max)
        ):
            expected[txn_id] = (running_sum, running_max, sum(values))
    actual = {
        row.txn_id: (row["sum"], row["max"], row.total) for row in result_df.collect()
    }
    assert actual == {
        txn_id: values for txn_id, values in expected.items() if txn_id % 3 == 0
    }


def test_top_n_per_group(skewed, skewed_rows):
    actual = (
        top_n_per_group(skewed, "key", [F.desc("value"), "txn_id"], 3, "rank")
        .filter("key = 1")
        .collect()
    )
    expected = sorted(
        (row for row in skewed_rows if row[1] == 1), key=lambda row: (-row[2], row[0])
    )[:3]
    assert sorted((row.rank, row.txn_id) for row in actual) == [
        (rank, row[0]) for rank, row in enumerate(expected, 1)
    ]


@pytest.mark.parametrize("refining_bins", [quantiles.REFINING_BINS, 64])
def test_quantiles_are_exact_regardless_of_scan_count(
    spark, monkeypatch, refining_bins
):
    monkeypatch.setattr(quantiles, "REFINING_BINS", refining_bins)
    rng = np.random.default_rng(5)
    columns = {
        "heavy": rng.standard_cauchy(3000),
        "crowded": 1 + rng.integers(0, 2000, 3000) * np.finfo(float).eps,
        "tied": rng.choice([-0.0, 0.0, 1.0, 1.0, np.nan], 3000),
        "vast": rng.choice([-1, 1], 3000) * 10.0 ** rng.uniform(-320, 300, 3000),
    }
    probabilities = [0.0, 0.05, 0.5, 0.99, 1.0]
    df = create_small_df(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    actual = quantiles.quantiles(
        df,
        {name: (name, probabilities) for name in columns} | {"absent": ("NULL", [0.5])},
    )
    assert actual["absent"] == (0, {0.5: None})
    for name, values in columns.items():
        assert actual[name].size == np.count_nonzero(~np.isnan(values))
        np.testing.assert_allclose(
            list(actual[name].values.values()),
            np.nanquantile(values, probabilities),
            rtol=1e-15,
        )


def test_rank_error_bound_holds_when_single_histogram_is_too_coarse(spark):
    values = 1000 + np.arange(20_000) / 1e6
    df = create_small_df(spark, zip(values), "value double")
    estimate = quantiles.quantiles(df, {"value": ("value", [0.3])}, rank_error=0.001)[
        "value"
    ].values[0.3]
    assert abs((values < estimate).mean() - 0.3) <= 0.001


def test_quantile_per_group(skewed, skewed_rows):
    actual = dict(
        quantiles.quantile_per_group(skewed, "key", "value", 0.95, "p95").collect()
    )
    keys = {row[1] for row in skewed_rows}
    assert actual == pytest.approx(
        {
            key: np.quantile([r[2] for r in skewed_rows if r[1] == key], 0.95)
            for key in keys
        }
    )


def test_lookup_over_broadcast_limit_uses_salted_join(
    spark, monkeypatch, skewed, skewed_rows
):
    lookup_df = create_small_df(
        spark, [(key, f"name {key}") for key in range(30)], "key bigint, name string"
    )
    expected = {
        txn_id: f"name {key}"
        for txn_id, key, _ in skewed_rows
        if key is not None and key < 30
    }
    for limit in (joins.BROADCAST_BYTES, 10):
        monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
        joined_df = joins.join_lookup(skewed, lookup_df, ["key"], "txn_id")
        assert ("_salt" in joined_df._jdf.queryExecution().toString()) == (limit == 10)
        assert joined_df.columns == ["key", "txn_id", "value", "name"]
        assert sorted(joined_df.select("txn_id", "name").collect()) == sorted(
            expected.items()
        )


def _reference_split(labels: dict[int, int]) -> dict[int, str]:
    assignments = {}
    for label in (0, 1):
        ids = sorted(
            (i for i in labels if labels[i] == label),
            key=lambda i: hashlib.md5(b"42:%d" % i).hexdigest(),
        )
        for rank, txn_id in enumerate(ids, start=1):
            assignments[txn_id] = split.SPLITS[
                (5 * rank > 3 * len(ids)) + (5 * rank > 4 * len(ids))
            ]
    return assignments


@pytest.mark.parametrize(("others", "frauds"), [(3000, 41), (2, 1), (5, 0), (1, 1)])
def test_split_matches_full_sort_when_buckets_are_refined(
    spark, monkeypatch, others, frauds
):
    monkeypatch.setattr(split, "PREFIX_STEP", 1)
    monkeypatch.setattr(split, "MOST_FETCHED_KEYS", 3)
    labels = {txn_id - 10: int(txn_id < frauds) for txn_id in range(others + frauds)}
    payments_df = create_small_df(
        spark, labels.items(), "txn_id bigint, class_label int"
    )
    splitter = split.StratifiedSplit.fit(payments_df.repartition(3))
    expected = _reference_split(labels)
    assert (
        dict(splitter.assign(payments_df).select("txn_id", "split").collect())
        == expected
    )
    for name in split.SPLITS:
        assert splitter.class_sizes_in(name) == Counter(
            labels[i] for i in labels if expected[i] == name
        )


def test_split_sizes_with_rare_fraud(spark):
    payments_df = spark.range(284_807).selectExpr(
        "id AS txn_id", "int(id < 492) AS class_label"
    )
    profile = split.profile_splits(
        split.StratifiedSplit.fit(payments_df).assign(payments_df)
    ).collect()
    assert {row.split: (row.transactions, row.frauds) for row in profile} == {
        "train": (170_884, 295),
        "validation": (56_961, 98),
        "test": (56_962, 99),
        "all": (284_807, 492),
    }


@pytest.mark.parametrize("label", [None, 2])
def test_split_rejects_non_binary_labels(spark, label):
    with pytest.raises(ValueError, match="0 or 1"):
        split.StratifiedSplit.fit(
            create_small_df(
                spark, [(1, 0), (2, label)], "txn_id bigint, class_label int"
            )
        )


def test_batched_quantiles_match_row_based_quantiles(spark):
    rng = np.random.default_rng(6)
    columns = {
        "heavy": rng.standard_cauchy(3000),
        "crowded": 1 + rng.integers(0, 2000, 3000) * np.finfo(float).eps,
        "tied": rng.choice([-0.0, 0.0, 1.0, np.nan, None], 3000),
        "vast": rng.choice([-1, 1], 3000) * 10.0 ** rng.uniform(-320, 300, 3000),
    }
    df = create_small_df(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    quantile_specs = {name: (name, [0.0, 0.05, 0.5, 0.99, 1.0]) for name in columns} | {
        "absent": ("NULL", [0.5])
    }
    assert quantiles.quantiles(
        df, quantile_specs, many_rows=True
    ) == quantiles.quantiles(df, quantile_specs)
