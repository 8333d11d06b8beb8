"""Hand-written screening rules used as the baseline for model evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudsieve.functions.triage import flag

# Maps each rule name to a SQL predicate over the feature flags.
RULES = {
    "rule_high_amount": "is_very_high_amount = 1",
    "rule_off_hours_anomaly": "is_night_proxy = 1 AND extreme_v_count >= 2",
    "rule_micro_anomaly": "is_micro_amount = 1 AND extreme_v_count >= 3",
    "rule_big_anomaly_combo": "is_high_amount = 1 AND extreme_v_count >= 3",
}


def rule_flags() -> dict[str, Column]:
    """Return one 0/1 column per rule, plus ``rules_alert``, which is 1 if any rule fires."""
    flags = {name: flag(F.expr(condition)) for name, condition in RULES.items()}
    return {**flags, "rules_alert": F.greatest(*flags.values())}


def is_test_charge(micro_amount_cutoff: float | None) -> Column:
    """Return whether the payment is a micro-charge typical of card testing. Refunds are excluded."""
    return (F.col("amount") >= 0) & (F.col("amount") < F.lit(micro_amount_cutoff))
