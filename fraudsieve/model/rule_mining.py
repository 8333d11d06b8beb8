"""Greedy selection of interpretable screening rules from the feature flags.

A rule fires when two flags are both set. Payments are first aggregated to one row per flag pattern,
encoded as a bitmask, so the history is scanned once and every iteration works on patterns. Each
iteration collects one row per candidate rule (528 candidates for 32 flags).
"""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations_with_replacement
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudsieve.operators.split import TEST, TRAIN, VALIDATION
from fraudsieve.schema import AMOUNT_FLAGS, extreme_flag, signal_columns
from fraudsieve.session import create_small_df
from fraudsieve.sources.scratch import checkpoint

_SCHEMA = (
    "round_no int, flag_a string, flag_b string, "
    "train_alerts bigint, train_caught bigint, train_f1 double, validation_f1 double"
)


class _PaymentCounts(NamedTuple):
    """Row and fraud counts for a set of payments, by split."""

    train_rows: int = 0
    train_frauds: int = 0
    validation_rows: int = 0
    validation_frauds: int = 0

    def plus(self, other: _PaymentCounts) -> _PaymentCounts:
        return _PaymentCounts(*(a + b for a, b in zip(self, other)))

    def train_f1(self, totals: _PaymentCounts) -> Fraction:
        return Fraction(
            2 * self.train_frauds, self.train_rows + totals.train_frauds or 1
        )

    def validation_f1(self, totals: _PaymentCounts) -> Fraction:
        return Fraction(
            2 * self.validation_frauds,
            self.validation_rows + totals.validation_frauds or 1,
        )


def select_rules(features: DataFrame, max_rules: int = 10) -> DataFrame:
    """Greedily add the rule that most improves train F1, until none does or ``max_rules`` is reached.

    ``features`` must have a ``split`` column. Validation is used only for reporting, and test is excluded.
    """
    flags = sorted(
        [
            *AMOUNT_FLAGS,
            "is_night_proxy",
            *map(extreme_flag, signal_columns(features.columns)),
        ]
    )
    flag_bits = {name: 1 << i for i, name in enumerate(flags)}
    rules = {
        flag_bits[first] | flag_bits[second]: (first, second)
        for first, second in combinations_with_replacement(flags, 2)
    }
    patterns = _count_flag_patterns(features, flag_bits)
    sum_exprs = [F.coalesce(F.sum(name), F.lit(0)) for name in _PaymentCounts._fields]
    totals = _PaymentCounts(*patterns.agg(*sum_exprs).first())
    exploded_rules = F.expr(
        f"explode(array({', '.join(f'{rule}L' for rule in rules)}))"
    )

    alert_counts, rounds = _PaymentCounts(), []
    while len(rounds) < max_rules:
        rule_counts = (
            patterns.withColumn("rule", exploded_rules)
            .filter("pattern & rule = rule")
            .groupBy("rule")
            .agg(*sum_exprs)
        )
        candidates = {
            rule: alert_counts.plus(_PaymentCounts(*counts))
            for rule, *counts in rule_counts.collect()
        }
        best_rule = min(
            candidates,
            key=lambda rule: (-candidates[rule].train_f1(totals), rules[rule]),
            default=None,
        )
        if best_rule is None or candidates[best_rule].train_f1(
            totals
        ) <= alert_counts.train_f1(totals):
            break
        alert_counts = candidates[best_rule]
        patterns = patterns.filter(f"pattern & {best_rule}L != {best_rule}L")
        f1_scores = float(alert_counts.train_f1(totals)), float(
            alert_counts.validation_f1(totals)
        )
        rounds.append(
            (
                len(rounds) + 1,
                *rules[best_rule],
                alert_counts.train_rows,
                alert_counts.train_frauds,
                *f1_scores,
            )
        )
    return create_small_df(features.sparkSession, rounds, _SCHEMA)


def _count_flag_patterns(features: DataFrame, flag_bits: dict[str, int]) -> DataFrame:
    pattern = F.expr(
        " + ".join(f"{name} * {bit}L" for name, bit in flag_bits.items())
    ).alias("pattern")
    count_exprs = [
        F.count_if((F.col("split") == split) & condition).alias(f"{split}_{metric}")
        for split in (TRAIN, VALIDATION)
        for metric, condition in {
            "rows": F.lit(True),
            "frauds": F.col("class_label") == 1,
        }.items()
    ]
    return checkpoint(
        features.filter(F.col("split") != TEST).groupBy(pattern).agg(*count_exprs)
    )
