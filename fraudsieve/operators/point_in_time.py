"""Point-in-time account and merchant features, computed as of each payment's arrival to avoid leakage.

Arrivals and label transitions are combined into one timeline per account, merchant and account-merchant pair.
Each payment reads running totals that exclude all events at its own timestamp, so the cost
stays linear even for high-volume merchants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudsieve.operators.joins import join_lookup
from fraudsieve.operators.latest import filter_decided_reports
from fraudsieve.operators.ordering import with_running_aggregates
from fraudsieve.sources.scratch import checkpoint

_ACCOUNT, _MERCHANT, _PAIR = range(3)
_HISTORY_METRICS = ("payments", "frauds", "spent", "purchases")


def _get_label_transitions(label_updates: DataFrame) -> DataFrame:
    """Return a row for each time a payment was confirmed as fraud (``frauds`` = 1) or cleared again (-1)."""
    grouped_reports = filter_decided_reports(label_updates).groupBy(
        "txn_id", "reported_at"
    )
    events = grouped_reports.agg(
        F.max_by("verdict", "update_id").alias("verdict")
    ).selectExpr(
        "*", "posexplode(array(NULL, struct(reported_at, verdict))) AS (turn, report)"
    )
    with_previous = with_running_aggregates(
        events,
        ["txn_id"],
        ["reported_at", "turn"],
        maxima={"earlier": "report"},
        keep="turn = 0",
    )
    transitions = with_previous.selectExpr(
        "txn_id", "reported_at", "verdict - coalesce(earlier.verdict, 0) AS frauds"
    )
    return transitions.filter("frauds != 0")


def _explode_by_scope(df: DataFrame) -> DataFrame:
    stack_args = f"{_ACCOUNT}, account_id, 0L, {_MERCHANT}, 0L, merchant_id, {_PAIR}, account_id, merchant_id"
    return df.selectExpr(
        "* EXCEPT (account_id, merchant_id)",
        f"stack(3, {stack_args}) AS (scope, account, merchant)",
    )


def get_history_at_arrival(payments: DataFrame, label_updates: DataFrame) -> DataFrame:
    """Return the payment and fraud history known strictly before ``received_at``, per ``source`` and ``txn_id``.

    A payment counts as fraud while its latest decided report marks it as fraud; its own label is never used. A feature
    is null if an ID it depends on is null. The mean amount is also null if no earlier amount was positive.
    """
    arrivals = payments.select("txn_id", "account_id", "merchant_id", "received_at")
    transitions = checkpoint(_get_label_transitions(label_updates))
    reported_payments = checkpoint(
        join_lookup(
            arrivals, transitions.select("txn_id").distinct(), ["txn_id"], "received_at"
        )
    )
    # A report that precedes its payment takes effect when the payment arrives.
    label_events = join_lookup(
        transitions, reported_payments, ["txn_id"], "reported_at"
    ).selectExpr(
        "account_id",
        "merchant_id",
        "greatest(received_at, reported_at) AS moment",
        "frauds",
    )
    payment_events = payments.selectExpr(
        *("account_id", "merchant_id", "received_at AS moment", "1 AS payments"),
        *("if(amount > 0, amount, 0) AS spent", "if(amount > 0, 1, 0) AS purchases"),
    )
    partition_keys = ["scope", "account", "merchant"]
    has_ids = F.expr("account IS NOT NULL AND merchant IS NOT NULL")
    events = (
        _explode_by_scope(
            payment_events.unionByName(label_events, allowMissingColumns=True)
        )
        .filter(has_ids)
        .groupBy(*partition_keys, "moment")
        .agg(
            *(F.sum(name).alias(name) for name in _HISTORY_METRICS),
            F.lit(1).alias("turn"),
        )
    )
    probes = payments.selectExpr(
        "source",
        "txn_id",
        "account_id",
        "merchant_id",
        "received_at AS moment",
        "0 AS turn",
    )
    prior_totals = with_running_aggregates(
        events.unionByName(_explode_by_scope(probes), allowMissingColumns=True).fillna(
            0, _HISTORY_METRICS
        ),
        partition_keys,
        ["moment", "turn", "txn_id", "source"],
        sums={f"prior_{name}": name for name in _HISTORY_METRICS},
        keep="turn = 0",
    )

    def get_scope_metric(scope: int, metric_expr: str) -> Column:
        return F.max(F.when((F.col("scope") == scope) & has_ids, F.expr(metric_expr)))

    return prior_totals.groupBy("source", "txn_id").agg(
        get_scope_metric(_ACCOUNT, "prior_payments").alias("account_prior_payments"),
        get_scope_metric(_ACCOUNT, "prior_frauds").alias("account_known_frauds"),
        get_scope_metric(_ACCOUNT, "try_divide(prior_spent, prior_purchases)").alias(
            "account_mean_amount"
        ),
        get_scope_metric(_MERCHANT, "prior_payments").alias("merchant_prior_payments"),
        get_scope_metric(_MERCHANT, "prior_frauds").alias("merchant_known_frauds"),
        get_scope_metric(_PAIR, "int(prior_payments = 0)").alias("is_new_merchant"),
    )
