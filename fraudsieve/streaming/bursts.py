"""Detect bursts of micro-charges at a single merchant, which indicate stolen card testing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudsieve.functions.clock import DAY, period_index
from fraudsieve.functions.rules import is_test_charge
from fraudsieve.operators import sessions
from fraudsieve.operators.features import Cutoffs, nan_to_null
from fraudsieve.plans.history import History
from fraudsieve.session import cached
from fraudsieve.sources.daily_table import DailyTable
from fraudsieve.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from fraudsieve.sources.scratch import new_scratch_dir
from fraudsieve.sources.tables import read_table_stream
from fraudsieve.streaming.job import StreamJob, load_or_fit_cutoffs

MAX_GAP_SECONDS = 1800
MIN_CHARGES = 3


class MicroBursts(StreamJob):
    """Maintains one row per burst: a session of at least ``MIN_CHARGES`` test charges.

    Session windows need a watermark to emit changes, but a charge that arrives weeks late may still
    merge two sessions. Test charges are therefore partitioned by day, and each micro-batch recomputes
    only the sessions it affects, reading only the days that those sessions cover.
    """

    def __init__(self, spark: SparkSession, folder: str, cutoffs: Cutoffs):
        super().__init__(spark, folder)
        self._cutoffs = cutoffs
        self._charges = DailyTable(
            spark,
            f"{folder}/charges",
            "txn_id bigint, merchant_id bigint, account_id bigint, time_sec double",
        )
        self._bursts = KeyedTable(
            spark,
            f"{folder}/bursts",
            "merchant_id bigint, start_sec double, end_sec double, charges bigint, accounts bigint",
            key=["merchant_id", "start_sec"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        payments = nan_to_null(
            stream_df.select(
                "txn_id", "merchant_id", "account_id", "time_sec", "amount"
            )
        )
        charges = payments.dropna(subset=["merchant_id", "time_sec"]).filter(
            is_test_charge(self._cutoffs.amount_micro)
        )
        return charges.withColumn("day_no", period_index(DAY))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._bursts.has_applied(batch_id):
            return
        self._charges.append(batch_df, batch_id)
        with cached(self._touched_runs(batch_df, batch_id)) as affected_sessions:
            charges = self._charges.read_days(
                _explode_day_range(affected_sessions, "start_sec", "end_sec")
            )
            bursts = (
                sessions.with_session(
                    charges, affected_sessions, "merchant_id", MAX_GAP_SECONDS
                )
                .groupBy("merchant_id", "start_sec", "end_sec")
                .agg(
                    F.count("*").alias("charges"),
                    F.count_distinct("account_id").alias("accounts"),
                )
                .filter(F.col("charges") >= MIN_CHARGES)
                .withColumn(TOMBSTONE_COLUMN, F.lit(False))
            )
            tombstones = affected_sessions.selectExpr(
                "merchant_id",
                "explode(array_remove(stored_starts, start_sec)) AS start_sec",
                f"true AS {TOMBSTONE_COLUMN}",
            )
            self._bursts.merge(
                bursts.unionByName(tombstones, allowMissingColumns=True), batch_id
            )

    def _touched_runs(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the bounds of each session with a new charge, and the start times of the stored bursts within it.

        A session too short to be stored lies within ``margin_seconds`` of any charge that extends it.
        Longer sessions are stored bursts, whose bounds are known without reading their charges.
        """
        margin_seconds = (MIN_CHARGES - 1) * MAX_GAP_SECONDS
        nearby_charges = self._charges.read_days(
            _explode_day_range(
                batch_df, f"time_sec - {margin_seconds}", f"time_sec + {margin_seconds}"
            )
        )
        is_new = F.bool_or(F.col("batch_id") == batch_id).alias("is_new")
        stored_bursts = self._bursts.read(keys=batch_df).withColumn(
            "stored_start", F.col("start_sec")
        )
        intervals = sessions.aggregate_slot_intervals(
            nearby_charges, "merchant_id", MAX_GAP_SECONDS, is_new
        )
        merged_sessions = sessions.merge_intervals(
            intervals.unionByName(stored_bursts, allowMissingColumns=True),
            "merchant_id",
            MAX_GAP_SECONDS,
            F.bool_or("is_new").alias("is_new"),
            F.collect_list("stored_start").alias("stored_starts"),
        )
        return merged_sessions.filter("is_new")

    def result(self) -> DataFrame:
        return self._bursts.read()


def _explode_day_range(rows: DataFrame, start: str, end: str) -> DataFrame:
    return rows.selectExpr(
        f"explode(sequence(floor(({start}) / {DAY}), floor(({end}) / {DAY}))) AS day_no"
    )


def stream_micro_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs_dir: str | None = None,
) -> DataFrame:
    """Maintain a table of bursts: three or more test charges at a merchant, at most 30 minutes apart."""
    folder = output_dir or new_scratch_dir(spark, "micro-bursts")
    cutoffs = load_or_fit_cutoffs(
        spark, folder, lambda: History(spark, data_dir, cutoffs_dir).amount_cutoffs
    )
    return MicroBursts(spark, folder, cutoffs).catch_up(
        read_table_stream(spark, data_dir, "transactions")
    )
