"""Small hand-computed examples that verify results independently of the reference SQL. All payments are synthetic."""

from __future__ import annotations

import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from fraudsieve.functions.binomial import log_upper_tail
from fraudsieve.functions.clock import DAY, WEEK
from fraudsieve.operators import cases, evaluation, lookback, profiling, ranking
from fraudsieve.operators.features import Cutoffs
from fraudsieve.operators.point_in_time import get_history_at_arrival
from fraudsieve.session import create_small_df
from tests.made_up import moment

SCORED_SCHEMA = "fraud_probability double, actual_fraud int"
PAYMENTS_SCHEMA = "txn_id bigint, account_id bigint, merchant_id bigint, time_sec double, amount double, class_label int"
LABEL_UPDATES_SCHEMA = (
    "update_id bigint, txn_id bigint, reported_at timestamp_ntz, class_label int"
)
CUTOFFS = Cutoffs(
    amount_micro=1.0,
    amount_high=100.0,
    amount_very_high=500.0,
    tails={"v1": 2.5, "v2": None},
)

RANKED_ROWS = [
    (0.9, 1),
    (0.8, 0),
    (0.8, 1),
    (0.4, 0),
    (0.2, 1),
    (0.2, 0),
    (0.1, 0),
    (0.1, 0),
]


def test_precision_recall_curve(spark):
    points = (
        ranking.precision_recall_points(
            create_small_df(spark, RANKED_ROWS, SCORED_SCHEMA)
        )
        .orderBy("alerts_generated")
        .collect()
    )
    assert points == [
        (None, 0, 0, 1, 0),
        (0.9, 1, 1, 1, 1 / 3),
        (0.8, 3, 2, 2 / 3, 2 / 3),
        (0.4, 4, 2, 1 / 2, 2 / 3),
        (0.2, 6, 3, 1 / 2, 1),
        (0.1, 8, 3, 3 / 8, 1),
    ]


def test_thresholds_are_tuned_on_validation_and_applied_to_test(spark):
    rows = [
        *((*row, "validation") for row in RANKED_ROWS),
        (0.85, 1, "test"),
        (0.5, 1, "test"),
    ]
    holdout_df = create_small_df(spark, rows, f"{SCORED_SCHEMA}, split string")
    # F1 is 2/3 at both 0.8 and 0.2; the higher precision breaks the tie.
    best_df = ranking.find_best_threshold(holdout_df).select(
        "split", "threshold", "alerts_generated", "recall"
    )
    assert sorted(best_df.collect()) == [
        ("test", 0.8, 1, 1 / 2),
        ("validation", 0.8, 3, 2 / 3),
    ]
    budget_thresholds_df = ranking.find_budget_thresholds(
        holdout_df, [0.1, 0.25, 0.5]
    ).filter("split = 'test'")
    assert sorted(row[1:4] for row in budget_thresholds_df.collect()) == [
        (0.1, None, 0),
        (0.25, 0.9, 0),
        (0.5, 0.4, 2),
    ]


def test_decile_gains(spark):
    rows = [(1 - i / 20, int(i in (0, 1, 2, 19)), i) for i in range(20)]
    deciles = sorted(
        ranking.decile_gains(
            create_small_df(spark, rows, f"{SCORED_SCHEMA}, txn_id bigint")
        ).collect()
    )
    assert [row.cumulative_capture for row in deciles] == [0.5, *[0.75] * 8, 1]
    assert [row.lift for row in deciles] == [5, 2.5, *[0] * 7, 2.5]


def test_weekly_backtest_uses_threshold_from_previous_week(spark):
    weeks = [
        [(0.75, 1), (0.65, 0)],
        [(0.7, 1), (0.6, 1), (0.35, 1), (0.1, 0)],
        [(0.3, 1), (0.4, 0)],
    ]
    rows = [
        (*row, float(week * WEEK))
        for week, scored_rows in enumerate(weeks)
        for row in scored_rows
    ]
    backtest_df = evaluation.backtest_weekly(
        create_small_df(spark, rows, f"{SCORED_SCHEMA}, time_sec double")
    )
    actual = backtest_df.select("week_no", "threshold", "f1", "fixed_f1").collect()
    assert actual == [(1, 0.7, 0.5, 0.8), (2, 0.3, 0.666667, 0)]


def test_signal_separation_counts_ties_as_half_and_ranks_within_bins(spark):
    fraud_values = [1.0, 1 + 2e-9, 3.0]
    non_fraud_values = [-4.0, 1.0, 1 + 1e-9, 2.0, None]
    rows = [
        (value, None, label)
        for label, values in enumerate([non_fraud_values, fraud_values])
        for value in values
    ]
    train_df = create_small_df(spark, rows, "v1 double, v2 double, class_label int")
    v1_stats, v2_stats = sorted(
        profiling.measure_signal_separation(train_df, CUTOFFS).collect()
    )
    assert v1_stats[1:] == pytest.approx((5 / 3, 0, (1.5 + 3 + 4) / 12, 2, 1), abs=1e-8)
    assert v2_stats == ("v2", None, None, None, 0, 0)


def test_drift_when_all_amounts_shift_into_one_decile(spark):
    train_df = create_small_df(
        spark, [(float(i), float(i)) for i in range(10)], "amount double, v1 double"
    )
    drift_df = profiling.measure_drift(
        train_df, train_df.withColumn("amount", F.lit(50.0))
    )
    # With additive smoothing of 0.5, nine bins go from 1.5 to 0.5 and one to 10.5, out of a total of 15.5.
    expected_psi = (9 * math.log(3) + 9 * math.log(7)) / 15.5
    assert sorted(drift_df.collect()) == [
        ("amount", pytest.approx(expected_psi), 0, 0),
        ("v1", 0, 0, 0),
    ]


def test_lookback_window_includes_start_and_excludes_end(spark):
    rows = [
        (1, 7, 1, -1.0, 900.0, 0),
        (2, 7, 1, 0.0, 0.5, 0),
        (3, 7, 2, DAY - 3600.0, 40.0, 0),
    ]
    rows += [
        (4, 8, 2, DAY - 3601.0, 0.5, 0),
        (5, 7, 2, float(DAY), 0.2, 0),
        (6, 7, 2, float(DAY), 300.0, 1),
    ]
    payments_df = create_small_df(spark, rows, PAYMENTS_SCHEMA)
    alerts_df = payments_df.filter("txn_id = 6").withColumn(
        "fraud_probability", F.lit(0.9)
    )
    assert lookback.add_account_context(alerts_df, payments_df).collect() == [
        (6, 0.9, 2, 40.0, 3600.0, 1)
    ]
    assert lookback.find_large_payments_after_test_charges(
        payments_df, CUTOFFS
    ).collect() == [(6, 7, 300.0, 1, 1, 2, DAY)]


def test_alerts_within_one_day_are_grouped_into_one_case(spark):
    rows = [
        (1, 7, 0.0, 10.0, 0.5, 0),
        (2, 7, 1.0 * DAY, -5.0, 0.95, 1),
        (3, 7, 2.0 * DAY + 1, 30.0, 0.6, 0),
    ]
    schema = f"txn_id bigint, account_id bigint, time_sec double, amount double, {SCORED_SCHEMA}"
    cases_df = cases.group_into_cases(
        create_small_df(spark, [*rows, (4, None, 0.0, 99.0, 0.6, 0)], schema)
    )
    actual = cases_df.select(
        "case_rank", "case_id", "alerts", "exposure", "review_priority"
    ).collect()
    assert actual == [
        (1, 1, 2, 10.0, "Immediate"),
        (2, 4, 1, 99.0, "Queue"),
        (3, 3, 1, 30.0, "Queue"),
    ]


@pytest.mark.parametrize("chance", [Fraction(1, 50), Fraction(3, 5)])
def test_binomial_tail_matches_exact_fractions(spark, chance):
    pairs = [
        (hits, trials)
        for trials in (1, 7, 25, 900)
        for hits in (0, 1, 7, 18, 22, 540, 900)
        if hits <= trials
    ]
    df = create_small_df(spark, pairs, "hits bigint, trials bigint")
    for hits, trials, actual in df.select(
        "*", log_upper_tail(F.col("hits"), F.col("trials"), float(chance))
    ).collect():
        tail = sum(
            math.comb(trials, k) * chance**k * (1 - chance) ** (trials - k)
            for k in range(hits, trials + 1)
        )
        assert actual == pytest.approx(
            math.log(tail.numerator) - math.log(tail.denominator), abs=1e-10
        )


def test_flags_breached_merchant_but_not_merchant_with_single_defrauded_account(spark):
    breached_id = 50
    low_volume_id = 51
    victim_ids = [*range(0, 2000, 41), *range(2000, 2012), 3000]
    purchases = [
        *((i, i % 20) for i in range(2000)),
        *((i, breached_id) for i in range(2000, 2040)),
        (3000, low_volume_id),
    ]
    rows = [
        *((*purchase, 0.0, 5.0, 0) for purchase in purchases),
        *((i, None, 3.0 * DAY, 5.0, 1) for i in victim_ids),
    ]
    payments_df = create_small_df(
        spark, [(txn_id, *row) for txn_id, row in enumerate(rows)], PAYMENTS_SCHEMA
    )
    ranked = (
        cases.common_points_of_purchase(payments_df).orderBy("suspicion_rank").collect()
    )
    assert [row.merchant_id for row in ranked[:2]] == [
        breached_id,
        low_volume_id,
    ] and ranked[1].lift > ranked[0].lift
    assert [row.suspected for row in ranked] == [1, *[0] * 21]
    assert (ranked[0].exposed_accounts, ranked[0].expected_accounts) == (
        12,
        pytest.approx(40 * 62 / 2041),
    )


def test_label_maturity_excludes_payments_younger_than_each_age(spark):
    payments = {1: (0, 0), 2: (0, 0), 3: (0, 1), 4: (8, 1), 5: (12, 1)}
    rows = [
        (txn_id, float(day * DAY), moment(day * DAY), label)
        for txn_id, (day, label) in payments.items()
    ]
    payments_df = create_small_df(
        spark,
        rows,
        "txn_id bigint, time_sec double, received_at timestamp_ntz, class_label int",
    )
    update_rows = [
        (1, 1, moment(2 * DAY), 1),
        (2, 2, moment(9 * DAY), 1),
        (3, 3, moment(5 * DAY), 0),
    ]
    updates_df = create_small_df(
        spark, [*update_rows, (4, 4, moment(11 * DAY), 0)], LABEL_UPDATES_SCHEMA
    )
    assert profiling.measure_label_maturity(
        payments_df, updates_df, end_sec=10 * DAY, ages=(1, 3, 7, 14)
    ).collect() == [
        (1, 4, 3, 2, 1, 1 / 3),
        (3, 3, 2, 1, 1, 1 / 2),
        (7, 3, 2, 1, 0, 1 / 2),
        (14, 0, None, None, None, None),
    ]


def test_point_in_time_history_uses_only_events_strictly_before_arrival(spark):
    payments = [
        (7, 1, 10, 30.0),
        (7, 1, 20, 1e15),
        (7, 2, 20, -5.0),
        (7, 2, 30, 1.0),
        (None, 1, 41, 1.0),
    ]
    rows = [
        ("history", i, account, merchant, moment(ts), amount)
        for i, (account, merchant, ts, amount) in enumerate(payments, 1)
    ]
    ids_ddl = "source string, txn_id bigint, account_id bigint, merchant_id bigint"
    payments_df = create_small_df(
        spark, rows, f"{ids_ddl}, received_at timestamp_ntz, amount double"
    )
    # Payment 1 is labeled as fraud and later cleared; payment 3 is labeled as fraud before it arrives.
    updates_df = create_small_df(
        spark,
        [(1, 1, moment(20), 1), (2, 1, moment(40), 0), (3, 3, moment(5), 1)],
        LABEL_UPDATES_SCHEMA,
    )
    assert sorted(
        row[1:] for row in get_history_at_arrival(payments_df, updates_df).collect()
    ) == [
        (1, 0, 0, None, 0, 0, 1),
        (2, 1, 0, 30.0, 1, 0, 0),
        (3, 1, 0, 30.0, 0, 0, 1),
        (4, 3, 2, 5e14 + 15, 1, 1, 0),
        (5, None, None, None, 2, 0, None),
    ]
