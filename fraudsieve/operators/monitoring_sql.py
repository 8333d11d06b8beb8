"""The five monitoring queries, written as SQL that an analyst can run on a published scored table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ReportSection(NamedTuple):
    """A monitoring query: its output name, report title, grouping column, SQL and sort order."""

    name: str
    title: str
    group: str
    select: str
    order: str
    limit: int | None = None

    def ask(self, spark: SparkSession, table: str) -> DataFrame:
        """Run the query against a table or view of scored payments."""
        return spark.sql(
            f"{self.select} ORDER BY {self.order} LIMIT {self.limit or 'ALL'}",
            {"scored": table},
        )


_FRAUD_METRICS_SQL = "count_if(actual_fraud = 1) AS actual_frauds, round(avg(actual_fraud), 6) AS fraud_rate"

# Round averages to a higher precision first, so floating-point error can't make an exact half round down.
_MEAN_SCORE_SQL = "round(round(avg(fraud_probability), 13), 6) AS avg_probability"
_MEAN_AMOUNT_SQL = "round(round(avg(amount), 9), 2) AS avg_amount"

_FROM_ALL_ROWS_SQL = "FROM IDENTIFIER(:scored) GROUP BY ALL"
_FROM_ALERTS_SQL = "FROM IDENTIFIER(:scored) WHERE alert_flag = 1 GROUP BY ALL"

BY_BAND = ReportSection(
    "fraud_rate_by_band",
    "Fraud rate by risk band",
    "risk_band",
    f"SELECT risk_band, count(*) AS transactions, {_FRAUD_METRICS_SQL}, {_MEAN_SCORE_SQL} {_FROM_ALL_ROWS_SQL}",
    order="array_position(array('Low', 'Medium', 'High', 'Critical'), risk_band)",
)
BY_PRIORITY = ReportSection(
    "alerts_by_priority",
    "Alerts by review priority",
    "review_priority",
    f"SELECT review_priority, count(*) AS transactions, {_FRAUD_METRICS_SQL} {_FROM_ALERTS_SQL}",
    order="transactions DESC, review_priority",
)
TOP_REASONS = ReportSection(
    "top_alert_reasons",
    "Top alert reasons",
    "alert_reason",
    f"SELECT alert_reason, count(*) AS alerts, {_FRAUD_METRICS_SQL} {_FROM_ALERTS_SQL}",
    order="alerts DESC, alert_reason",
    limit=10,
)
BY_HOUR = ReportSection(
    "hourly_breakdown",
    "Hourly breakdown",
    "hour_proxy",
    f"SELECT hour_proxy, count(*) AS transactions, count_if(alert_flag = 1) AS alerts, {_FRAUD_METRICS_SQL} {_FROM_ALL_ROWS_SQL}",
    order="hour_proxy NULLS FIRST",
)
BY_ALERT_STATUS = ReportSection(
    "amount_by_alert_status",
    "Amount by alert status",
    "alert_flag",
    f"SELECT alert_flag, count(*) AS transactions, {_MEAN_AMOUNT_SQL}, {_MEAN_SCORE_SQL}, "
    f"round(avg(actual_fraud), 6) AS fraud_rate {_FROM_ALL_ROWS_SQL}",
    order="alert_flag",
)
SECTIONS = (BY_BAND, BY_PRIORITY, TOP_REASONS, BY_HOUR, BY_ALERT_STATUS)


def run_section_queries(spark: SparkSession, table: str) -> dict[str, DataFrame]:
    """Run each section's query and return the results keyed by output name."""
    return {section.name: section.ask(spark, table) for section in SECTIONS}


def combine_sections(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union the query results into one report, numbering rows per section. Each section has at most 25 rows."""

    def format_section(section: ReportSection) -> DataFrame:
        result = results[section.name]
        return result.select(
            F.lit(section.title).alias("section"),
            F.expr(f"row_number() OVER (ORDER BY {section.order})").alias("row_no"),
            F.col(section.group).cast("string").alias("group_value"),
            F.col(
                "transactions" if "transactions" in result.columns else "alerts"
            ).alias("row_count"),
            "fraud_rate",
        )

    return reduce(DataFrame.union, map(format_section, SECTIONS))
