"""Group related alerts into cases, and identify merchants where cards may have been compromised."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudsieve.functions.binomial import log_upper_tail
from fraudsieve.functions.clock import DAY, WEEK, period_index
from fraudsieve.functions.numeric import safe_divide
from fraudsieve.functions.triage import flag, review_priority
from fraudsieve.operators import sessions
from fraudsieve.operators.joins import join_lookup
from fraudsieve.operators.ordering import with_row_number
from fraudsieve.sources.scratch import checkpoint

# The aggregate function applied to each column when cases are merged.
_CASE_AGGREGATIONS = {
    "case_id": F.min,
    "alerts": F.sum,
    "actual_frauds": F.sum,
    "exposure": F.sum,
    "max_probability": F.max,
}


def group_into_cases(alerts: DataFrame, max_gap: int = DAY) -> DataFrame:
    """Sessionize each account's alerts into cases, with at most ``max_gap`` between alerts, and rank by urgency.

    A case is identified by its lowest ``txn_id``, and its ``exposure`` is the sum of its positive
    amounts. An alert with a null account or timestamp becomes its own case.
    """
    alert_cases = checkpoint(
        alerts.selectExpr(
            "account_id",
            "time_sec",
            "txn_id AS case_id",
            "1L AS alerts",
            "bigint(actual_fraud) AS actual_frauds",
            "greatest(amount, 0) AS exposure",
            "fraud_probability AS max_probability",
        )
    )
    has_keys = F.col("account_id").isNotNull() & F.col("time_sec").isNotNull()
    agg_exprs = [
        agg_func(name).alias(name) for name, agg_func in _CASE_AGGREGATIONS.items()
    ]
    intervals = sessions.aggregate_slot_intervals(
        alert_cases.filter(has_keys), "account_id", max_gap, *agg_exprs
    )
    standalone_cases = (
        alert_cases.filter(~has_keys)
        .withColumn("start_sec", F.col("time_sec"))
        .withColumnRenamed("time_sec", "end_sec")
    )
    cases = (
        sessions.merge_intervals(intervals, "account_id", max_gap, *agg_exprs)
        .unionByName(standalone_cases)
        .withColumn("review_priority", review_priority("max_probability"))
    )
    return with_row_number(
        cases, [F.desc("max_probability"), F.desc("exposure"), "case_id"], "case_rank"
    )


def common_points_of_purchase(
    payments: DataFrame, lookback: int = WEEK, false_alarm_rate: float = 0.05
) -> DataFrame:
    """Rank merchants by the significance of how many accounts had their first fraud within ``lookback`` after paying there.

    Card details are often stolen at a merchant that sees no fraud itself. ``expected_accounts`` applies the overall
    exposure rate to the merchant's ``visits`` (distinct account and ``lookback``-length period pairs), since
    regular customers are more likely to have paid there recently. ``p_value`` is the binomial probability of
    at least ``exposed_accounts`` by chance. A merchant is ``suspected`` if its p-value is below
    ``false_alarm_rate`` after Bonferroni correction for the number of merchants.
    """
    valid_payments = payments.select(
        "txn_id", "account_id", "merchant_id", "time_sec", "class_label"
    ).dropna(subset=["account_id", "time_sec"])
    first_frauds = checkpoint(
        valid_payments.filter("class_label = 1")
        .groupBy("account_id")
        .agg(F.min("time_sec").alias("fraud_sec"))
    )
    visits = valid_payments.filter("merchant_id IS NOT NULL")
    exposed_counts = (
        join_lookup(visits, first_frauds, ["account_id"], spread_by="txn_id")
        .filter(f"time_sec < fraud_sec AND time_sec >= fraud_sec - {lookback}")
        .groupBy("merchant_id")
        .agg(F.count_distinct("account_id").alias("exposed_accounts"))
    )
    account_visits = visits.groupBy("merchant_id", "account_id").agg(
        F.count_distinct(period_index(lookback)).alias("visits")
    )
    merchant_totals = account_visits.groupBy("merchant_id").agg(
        F.count("*").alias("accounts"), F.sum("visits").alias("visits")
    )
    merchants = checkpoint(
        merchant_totals.join(exposed_counts, "merchant_id", "left").fillna(
            0, "exposed_accounts"
        )
    )
    num_merchants, base_rate = merchants.agg(
        F.count("*"), safe_divide(F.sum("exposed_accounts"), F.sum("visits"))
    ).first()
    log_p = (
        log_upper_tail(F.col("exposed_accounts"), F.col("visits"), base_rate)
        if 0 < base_rate < 1
        else F.lit(0.0)
    )
    expected = F.col("visits") * base_rate
    adjusted_p = F.least(F.exp("log_p") * num_merchants, F.lit(1.0))
    scored_merchants = merchants.withColumn("log_p", log_p).withColumns(
        {
            "exposed_rate": safe_divide("exposed_accounts", "accounts"),
            "expected_accounts": expected,
            "lift": safe_divide("exposed_accounts", expected),
            "p_value": F.exp("log_p"),
            "adjusted_p_value": adjusted_p,
            "suspected": flag(adjusted_p < false_alarm_rate),
        }
    )
    # Rank in log space to distinguish p-values that underflow, and round so floating-point noise doesn't break ties.
    return with_row_number(
        scored_merchants, [F.round("log_p", 6), "merchant_id"], "suspicion_rank"
    ).drop("log_p")
