"""Investigator outputs built from the score log: routing, alert reasons, queues and context."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudsieve.functions.rules import RULES
from fraudsieve.functions.triage import is_alert
from fraudsieve.model.clustering import cluster_by_signals
from fraudsieve.model.precedents import nearest_precedents
from fraudsieve.operators import cases, lookback, triage
from fraudsieve.operators.features import pack_signals
from fraudsieve.operators.latest import get_latest_verdicts
from fraudsieve.plans.history import History
from fraudsieve.sources import storage
from fraudsieve.sources.commits import VersionedOutput
from fraudsieve.sources.scratch import new_scratch_dir
from fraudsieve.sources.tables import write_table


def review_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored payment's alert flag, risk band, review priority and recommended action."""
    return triage.route(
        History(spark, data_dir).scored().select("txn_id", "fraud_probability")
    )


def alert_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a human-readable alert reason for each scored payment."""
    history = History(spark, data_dir)
    triaged = triage.triage(history.scored(history.features(history.payments)))
    return triaged.select("txn_id", "fraud_probability", "alert_reason")


def rules_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the four screening rules on each payment."""
    history = History(spark, data_dir)
    return history.screened(history.payments).select("txn_id", *RULES, "rules_alert")


def scored_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs_dir: str | None = None,
) -> DataFrame:
    """Triage the test split at the threshold tuned on validation, and write the result, alert queue and threshold."""
    history = History(spark, data_dir, cutoffs_dir)
    triaged_test = history.triaged_test()
    with VersionedOutput(
        spark, output_dir or new_scratch_dir(spark, "scored")
    ).replacing() as version_dir:
        scored = write_table(triaged_test.scored, f"{version_dir}/scored_transactions")
        write_table(triage.build_queue(scored), f"{version_dir}/alert_queue")
        storage.write_json(
            spark, f"{version_dir}/threshold.json", triaged_test.choice.asDict()
        )
        history.save_fit(version_dir)
    return pack_signals(scored)


def alert_queue(
    spark: SparkSession, data_dir: str, cutoffs_dir: str | None = None
) -> DataFrame:
    """Return the full alert queue, ordered by fraud probability and then amount, both descending."""
    history = History(spark, data_dir, cutoffs_dir)
    return pack_signals(
        triage.build_queue(
            triage.triage(history.features(history.alerts_with_signals()))
        )
    )


def top_alerts(
    spark: SparkSession, data_dir: str, cutoffs_dir: str | None = None
) -> DataFrame:
    """Return the 100 most urgent alerts."""
    history = History(spark, data_dir, cutoffs_dir)
    urgent_alerts = triage.get_most_urgent_alerts(history.payments, history.scores)
    return pack_signals(
        triage.get_queue_head(triage.triage(history.features(urgent_alerts)))
    )


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's 100 riskiest payments (the fixed review capacity), plus any overflow alerts."""
    return triage.fill_daily_capacity(History(spark, data_dir).scored())


def alert_account_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with account activity over the preceding day and merchant activity over the preceding hour."""
    history = History(spark, data_dir)
    return lookback.add_account_context(history.alerts(), history.payments)


def card_testing_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large payments made within a day after small test charges on the same account."""
    history = History(spark, data_dir)
    return lookback.find_large_payments_after_test_charges(
        history.payments, history.amount_cutoffs
    )


def missed_fraud_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return false negatives (frauds that raised no alert), largest first, with their risk indicators."""
    history = History(spark, data_dir)
    return triage.find_missed_frauds(
        history.features(history.payments), history.table("score_log")
    )


def alert_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster alerts into five groups by signal pattern so that similar cases can be reviewed together."""
    return cluster_by_signals(History(spark, data_dir).alerts_with_signals())


def alert_precedents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each alert, return the five reviewed payments with the most similar signals, and their verdicts."""
    history = History(spark, data_dir)
    verdicts = get_latest_verdicts(history.table("label_updates"))
    return nearest_precedents(
        history.payments, history.scores.filter(is_alert()), verdicts
    )


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group an account's consecutive alerts within a day of each other into one case for a single investigator."""
    return cases.group_into_cases(History(spark, data_dir).alerts())


def compromised_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify merchants whose customers see more fraud in the week after a purchase than expected by chance."""
    return cases.common_points_of_purchase(History(spark, data_dir).payments)
