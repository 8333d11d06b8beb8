"""Check block-based preprocessing for large datasets against row-based preprocessing of the same data."""

from __future__ import annotations

import numpy as np
import pytest

from fraudsieve.model import preprocessing
from fraudsieve.model.preprocessing import INPUTS, Preprocessing, TrainingSet
from fraudsieve.operators import quantiles
from fraudsieve.operators.blocks import ColumnBlocks
from fraudsieve.plans.history import History
from fraudsieve.session import by_default


@pytest.mark.parametrize("max_rows", [None, 100])
def test_block_fit_and_bins_match_row_based_results_without_unpivoting(
    spark, awkward_dir, monkeypatch, max_rows
):
    train_df = History(spark, awkward_dir).payments.selectExpr(
        "*", "nullif(pmod(txn_id, 9), 4) AS age"
    )
    expected = Preprocessing.fit(train_df, ["age"])
    monkeypatch.setattr(preprocessing, "LARGE_TRAINING_ROWS", 0)
    # Sampling down to max_rows ranks just one random value per payment, so that quantile needs no blocks.
    for module in [preprocessing] if max_rows else [preprocessing, quantiles]:
        monkeypatch.setattr(
            module, "long_values", lambda *_: pytest.fail("Every value was made a row")
        )
    with by_default(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        prepared = TrainingSet.prepare(
            train_df, max_rows, further_inputs=["age"], bins=32
        )
    fitted = prepared.preprocessing
    binned = prepared.binned
    assert (fitted.cutoffs, fitted.medians) == (expected.cutoffs, expected.medians)
    assert fitted.scaling == {
        name: pytest.approx(stats, abs=1e-9 * stats[1])
        for name, stats in expected.scaling.items()
    }
    codes = np.hstack(
        [
            np.frombuffer(block.codes, np.uint8).reshape(67, -1)
            for block in binned.blocks.collect()
        ]
    )
    assert sorted(codes.T.tolist()) == sorted(
        [
            2 * (edges < value).sum() + row.class_label
            for value, edges in zip(row[INPUTS], binned.edges)
        ]
        for row in prepared.rows.collect()
    )


def test_column_blocks_preserve_bigint_ids(spark):
    df = spark.range(2**62, 2**62 + 500, numPartitions=3).selectExpr(
        "id", "-(id % 7) AS value"
    )
    with by_default(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        with ColumnBlocks.of(df, ["`value`"], "id").kept() as blocks:
            read_values = blocks.reader("abs(value)")
            actual = blocks.map(
                lambda matrix: {"size": read_values(matrix)},
                "size double",
                id_name="id",
            ).collect()
    assert sorted(actual) == sorted((key % 7, key) for key in range(2**62, 2**62 + 500))
