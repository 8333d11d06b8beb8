"""Jobs that build dashboard tables from the logged scores and export them as CSV."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudsieve.functions.clock import hour_of_day
from fraudsieve.operators import summaries
from fraudsieve.operators.latest import with_scores
from fraudsieve.operators.reporting import build_report_tables
from fraudsieve.operators.triage import build_queue, route
from fraudsieve.plans.history import History
from fraudsieve.session import cached
from fraudsieve.sources.scratch import new_scratch_dir
from fraudsieve.sources.tables import export_csv

_FRAUD_COLUMNS = ("frauds_caught", "actual_frauds", "actual_fraud")


def risk_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, observed fraud and mean amount by risk band."""
    return summaries.summarize_by_band(route(History(spark, data_dir).scored()))


def queue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize investigator workload by review priority and risk band."""
    return summaries.summarize_by_priority(route(History(spark, data_dir).alerts()))


def reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize alert counts and fraud rates by combination of alert reasons."""
    return summaries.summarize_by_reason(History(spark, data_dir).triaged_alerts())


def hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, alerts and fraud by hour of day."""
    return summaries.summarize_by_hour(
        route(History(spark, data_dir).scored()).withColumn("hour_proxy", hour_of_day())
    )


def workload_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize alerts by individual reason and review priority, with totals."""
    return summaries.summarize_by_single_reason(
        History(spark, data_dir).triaged_alerts()
    )


def operations_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize test metrics at the selected threshold and the overlap in frauds caught by the model and rules."""
    return summaries.build_overview(
        *History(spark, data_dir).locked_test(with_rules=True)
    )


def rule_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure what each screening rule adds over the other rules and over the model, to decide which to keep."""
    history = History(spark, data_dir)
    return summaries.summarize_by_rule(
        history.scored(history.screened(history.payments))
    )


def merchant_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize alerts, fraud and the p95 amount by merchant."""
    return summaries.summarize_by_merchant(route(History(spark, data_dir).scored()))


def daily_performance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily scoring coverage, alert volume and rolling seven-day precision and recall."""
    history = History(spark, data_dir)
    return summaries.summarize_by_day(
        route(with_scores(history.payments, history.scores, "left"))
    )


def approx_band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct account count and the median and p95 amounts for each risk band."""
    return summaries.approx_summarize_by_band(route(History(spark, data_dir).scored()))


def shadow_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how deploying the shadow model would change risk bands and alerts."""
    history = History(spark, data_dir)
    return summaries.band_migration(history.payments, history.table("score_log"))


def export_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs_dir: str | None = None,
) -> DataFrame:
    """Export the twelve report tables as CSV and return row and fraud counts read back from each export."""
    test_result = History(spark, data_dir, cutoffs_dir).triaged_test()
    with cached(test_result.scored) as scored_df:
        tables = build_report_tables(
            scored_df,
            build_queue(scored_df),
            test_result.sweep,
            test_result.choice.threshold,
        )
        exported_tables = export_csv(
            tables, output_dir or new_scratch_dir(spark, "exports")
        )
    return reduce(
        DataFrame.union,
        (_control_totals(name, table) for name, table in exported_tables.items()),
    )


def _control_totals(name: str, table: DataFrame) -> DataFrame:
    fraud_col = next(column for column in _FRAUD_COLUMNS if column in table.columns)
    return table.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.coalesce(F.sum(fraud_col), F.lit(0)).alias("fraud_total"),
    )
