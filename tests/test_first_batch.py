"""Test a stream's first micro-batch, which contains the entire backlog."""

from __future__ import annotations

from pyspark.sql import functions as F

from fraudsieve.sources.daily_table import DailyTable


def test_first_batch_is_read_once_and_deduplicated(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)
    counting_id_udf = F.udf(
        lambda row_id: rows_read.add(1) or row_id % 10 or None, "bigint"
    )
    batch_df = spark.range(30).select(
        counting_id_udf("id").alias("txn_id"), F.lit(1).alias("day_no")
    )
    new_rows = (
        DailyTable(spark, str(tmp_path / "scores"), "txn_id bigint")
        .unseen(batch_df, 0)
        .collect()
    )
    assert len(new_rows) == 10 and {row.txn_id for row in new_rows} == {
        None,
        *range(1, 10),
    }
    assert rows_read.value == 30
