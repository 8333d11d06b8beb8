"""Jobs that publish scored payments for SQL users and run the monitoring queries against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudsieve.functions.clock import hour_of_day
from fraudsieve.operators import monitoring_sql
from fraudsieve.operators.triage import route
from fraudsieve.plans.history import History
from fraudsieve.sources.commits import VersionedOutput
from fraudsieve.sources.scratch import new_scratch_dir
from fraudsieve.sources.tables import export_csv, publishing, write_table

# The catalog table of triaged test payments, and two temp views over the full scored history.
SCORED_TABLE = "scored_transactions"
ROUTED_VIEW = "routed_payments"
ALERTS_VIEW = "triaged_alerts"


def _query_routed_view(
    spark: SparkSession, data_dir: str, section: monitoring_sql.ReportSection
) -> DataFrame:
    """Run a section's query on the routed view, which omits alert reasons and so needs no fitted cutoffs."""
    routed = route(History(spark, data_dir).scored()).withColumn(
        "hour_proxy", hour_of_day()
    )
    routed.createOrReplaceTempView(ROUTED_VIEW)
    return section.ask(spark, ROUTED_VIEW)


def sql_fraud_rate_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed fraud rate for each risk band."""
    return _query_routed_view(spark, data_dir, monitoring_sql.BY_BAND)


def sql_alerts_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts, and the frauds among them, by review priority."""
    return _query_routed_view(spark, data_dir, monitoring_sql.BY_PRIORITY)


def sql_top_alert_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent alert reasons."""
    History(spark, data_dir).triaged_alerts().createOrReplaceTempView(ALERTS_VIEW)
    return monitoring_sql.TOP_REASONS.ask(spark, ALERTS_VIEW)


def sql_hourly_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, alerts and fraud by hour of day, with a separate group for payments without a time."""
    return _query_routed_view(spark, data_dir, monitoring_sql.BY_HOUR)


def sql_amount_by_alert_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare amount, score and fraud between alerted and non-alerted payments."""
    return _query_routed_view(spark, data_dir, monitoring_sql.BY_ALERT_STATUS)


def sql_monitoring_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = SCORED_TABLE,
    cutoffs_dir: str | None = None,
) -> DataFrame:
    """Publish the triaged test split as a catalog table, then write and return its five-section report.

    The catalog only exposes committed data. Query results are versioned separately under ``sql_monitoring``.
    """
    output_dir = output_dir or new_scratch_dir(spark, "sql-report")
    with publishing(spark, output_dir, table, SCORED_TABLE) as version_dir:
        write_table(
            History(spark, data_dir, cutoffs_dir).triaged_test().scored,
            f"{version_dir}/{SCORED_TABLE}",
        )
    with VersionedOutput(
        spark, f"{output_dir}/sql_monitoring"
    ).replacing() as version_dir:
        query_results = export_csv(
            monitoring_sql.run_section_queries(spark, table), version_dir
        )
    return monitoring_sql.combine_sections(query_results)
