"""A reproducible, stratified 60/20/20 split with exact sizes in each class.

Within a class, payments are ordered by a seeded digest of their ID, with split boundaries at 60% and
80%. Ranking them would sort the full history, which is heavily skewed to one class. Only the
last key before each boundary is needed, and counting digests by prefix finds it in two scans
of two columns. Assigning splits is then a comparison with constants and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudsieve import policy
from fraudsieve.functions.numeric import safe_divide
from fraudsieve.session import create_small_df
from fraudsieve.sources import storage
from fraudsieve.sources.scratch import checkpoint

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")
SPLIT_FILE = "split.json"

# Cumulative share of each class, in fifths, up to and including each split.
_CUMULATIVE_FIFTHS = {TRAIN: 3, VALIDATION: 4}

# Each pass extends the prefix by this many hexadecimal digits, until buckets are small enough to collect.
PREFIX_STEP = 3
MOST_FETCHED_KEYS = 50_000


class _Bucket(NamedTuple):
    """A group of ``rows`` keys sharing a class and digest prefix; ``place`` is the target key's zero-based offset."""

    label: int
    prefix: str
    place: int
    rows: int


@dataclass(frozen=True)
class StratifiedSplit:
    """Split boundaries for a labelled table: ``last_keys[split, label]`` is the inclusive (digest, ID) upper bound."""

    seed: int
    class_sizes: dict[int, int]
    last_keys: dict[tuple[str, int], tuple[str, int]]

    @classmethod
    def fit(cls, payments: DataFrame, seed: int = policy.SEED) -> StratifiedSplit:
        """Compute the split boundaries for a table with a unique ``txn_id`` and a ``class_label`` of 0 or 1."""
        keys = payments.selectExpr(
            "class_label", f"{_digest(seed)} AS digest", "txn_id"
        )
        counts = _prefix_counts(keys, PREFIX_STEP)
        if not counts["class_label"].isin((0, 1)).all():
            raise ValueError("The label must be 0 or 1 in every row")
        sizes = {
            int(label): int(row_count)
            for label, row_count in counts.groupby("class_label")["count"].sum().items()
        }
        buckets = {
            (split, label): _narrow_bucket(
                _Bucket(label, "", fifths * size // 5 - 1, size), counts
            )
            for split, fifths in _CUMULATIVE_FIFTHS.items()
            for label, size in sizes.items()
            if fifths * size >= 5
        }
        prefix_length = PREFIX_STEP
        while any(bucket.rows > MOST_FETCHED_KEYS for bucket in buckets.values()):
            if prefix_length >= 32:
                raise ValueError("txn_id must be unique")
            prefix_length += PREFIX_STEP
            keys = checkpoint(_filter_to_buckets(keys, buckets.values()))
            counts = _prefix_counts(keys, prefix_length)
            buckets = {
                boundary: _narrow_bucket(bucket, counts)
                for boundary, bucket in buckets.items()
            }

        candidate_keys = (
            _filter_to_buckets(keys, buckets.values())
            .toArrow()
            .to_pandas()
            .sort_values(["digest", "txn_id"])
        )
        boundary_rows = {
            boundary: _get_bucket_rows(bucket, candidate_keys).iloc[bucket.place]
            for boundary, bucket in buckets.items()
        }
        return cls(
            seed,
            sizes,
            {
                boundary: (row.digest, int(row.txn_id))
                for boundary, row in boundary_rows.items()
            },
        )

    def write(self, spark: SparkSession, folder: str) -> None:
        """Save the split boundaries to ``folder``."""
        boundaries = [[*boundary, *key] for boundary, key in self.last_keys.items()]
        payload = {
            "seed": self.seed,
            "class_sizes": list(self.class_sizes.items()),
            "cuts": boundaries,
        }
        storage.write_json(spark, f"{folder}/{SPLIT_FILE}", payload)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> StratifiedSplit:
        """Load boundaries from ``folder``. Existing payments keep their split; new ones follow roughly the same ratios."""
        payload = storage.read_json(spark, f"{folder}/{SPLIT_FILE}")
        last_keys = {
            (split, label): (digest, txn_id)
            for split, label, digest, txn_id in payload["cuts"]
        }
        return cls(payload["seed"], dict(payload["class_sizes"]), last_keys)

    def assign(self, payments: DataFrame) -> DataFrame:
        """Add the ``split`` column."""
        when_clauses = " ".join(
            f"WHEN {self._through(split)} THEN '{split}'"
            for split in _CUMULATIVE_FIFTHS
        )
        return payments.withColumn(
            "split", F.expr(f"CASE {when_clauses} ELSE '{TEST}' END")
        )

    def train_rows(self, payments: DataFrame) -> DataFrame:
        """Return the training rows, the only rows that may be used for fitting."""
        return payments.where(self._through(TRAIN))

    def class_sizes_in(self, split: str) -> dict[int, int]:
        """Return the row count of each class present in a split, without scanning the data."""
        fifths = (0, *_CUMULATIVE_FIFTHS.values(), 5)
        start = fifths[SPLITS.index(split)]
        end = fifths[SPLITS.index(split) + 1]
        sizes = {
            label: end * size // 5 - start * size // 5
            for label, size in self.class_sizes.items()
        }
        return {label: row_count for label, row_count in sizes.items() if row_count}

    def _through(self, split: str) -> str:
        """Build a SQL predicate matching payments in this split or an earlier one."""
        conditions = [
            f"class_label = {label} AND struct({_digest(self.seed)}, txn_id) <= struct('{digest}', {txn_id}L)"
            for (name, label), (digest, txn_id) in self.last_keys.items()
            if name == split
        ]
        return " OR ".join(conditions) or "false"


def _digest(seed: int) -> str:
    return f"md5(concat('{seed:d}:', string(txn_id)))"


def _prefix_counts(keys: DataFrame, prefix_length: int) -> pd.DataFrame:
    counts = keys.groupBy(
        "class_label", F.substring("digest", 1, prefix_length).alias("digest")
    ).count()
    return counts.toArrow().to_pandas().sort_values("digest")


def _filter_to_buckets(keys: DataFrame, buckets: Iterable[_Bucket]) -> DataFrame:
    """Filter keys to the given buckets, whose prefixes must all have the same length."""
    prefixes = {f"{bucket.label}{bucket.prefix}" for bucket in buckets}
    length = max(map(len, prefixes), default=0)
    return keys.where(
        F.expr(f"left(concat(string(class_label), digest), {length})").isin(
            sorted(prefixes)
        )
    )


def _get_bucket_rows(bucket: _Bucket, keys: pd.DataFrame) -> pd.DataFrame:
    return keys[
        (keys["class_label"] == bucket.label)
        & keys["digest"].str.startswith(bucket.prefix)
    ]


def _narrow_bucket(bucket: _Bucket, counts: pd.DataFrame) -> _Bucket:
    """Return the sub-bucket with a longer prefix that contains the target key."""
    sub_buckets = _get_bucket_rows(bucket, counts)
    row_counts = sub_buckets["count"].to_numpy()
    index = row_counts.cumsum().searchsorted(bucket.place, side="right")
    return _Bucket(
        bucket.label,
        sub_buckets["digest"].iat[index],
        bucket.place - int(row_counts[:index].sum()),
        int(row_counts[index]),
    )


def profile_splits(assigned_payments: DataFrame) -> DataFrame:
    """Compute the row count and fraud rate of each split, plus a total row named ``all``."""
    split_counts = assigned_payments.groupBy("split").agg(
        F.count("*").alias("transactions"),
        F.count_if(F.col("class_label") == 1).alias("frauds"),
    )
    empty_total = create_small_df(
        assigned_payments.sparkSession,
        [("all", 0, 0)],
        "split string, transactions long, frauds long",
    )
    return (
        split_counts.withColumn("split", F.explode(F.array("split", F.lit("all"))))
        .unionByName(empty_total)
        .groupBy("split")
        .agg(
            F.sum("transactions").alias("transactions"), F.sum("frauds").alias("frauds")
        )
        .withColumn("fraud_rate", safe_divide("frauds", "transactions"))
    )
