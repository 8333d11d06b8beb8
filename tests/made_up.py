"""Small synthetic test tables. None of the payments, accounts, merchants or remarks are real."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fraudsieve.schema import SIGNALS, TABLE_SCHEMAS

NAN = float("nan")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def moment(seconds: float) -> datetime:
    """Convert a payment time offset in seconds to a timestamp."""
    return datetime(2025, 3, 3) + timedelta(seconds=seconds)


def append_table_file(
    data_dir: Path | str, table_name: str, rows: Iterable[Mapping]
) -> None:
    """Append a Parquet file to a table in ``data_dir``. Columns missing from a row are written as null."""
    fields = (column.split() for column in TABLE_SCHEMAS[table_name].split(","))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a temporary file and rename it so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(list(rows), schema), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir())):03}.parquet"
    )


def create_data_dir(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Create a data directory with the given tables and return its path. All other tables are created empty."""
    for name in TABLE_SCHEMAS:
        append_table_file(data_dir, name, tables.get(name, ()))
    return str(data_dir)


def _generate_payment(rng: random.Random, txn_id: int, fraud: bool) -> dict:
    """Generate a payment with skewed keys and a time drawn from a grid that includes window boundaries.

    One account and one merchant each receive about a third of the rows.
    """
    grid_sec = (
        rng.choice([-1, 0, 1, 2, 6, 7, 8, 22, 29]) * 86400.0
        + rng.choice([0, 1, 2, 9, 10, 45, 46, 47]) * 1800
    )
    time_sec = rng.choices(
        [grid_sec, grid_sec - 0.25, grid_sec + 0.5, None, NAN], [14, 2, 2, 1, 1]
    )[0]
    amounts = [
        1.0,
        20.0,
        round(rng.expovariate(0.01), 2) + 1,
        1e12,
        -1.0,
        -0.5,
        None,
        NAN,
    ]
    signals = {signal: round(rng.gauss(0, 4 if fraud else 1), 1) for signal in SIGNALS}
    missing = {
        signal: rng.choice([None, NAN])
        for signal in rng.sample(SIGNALS, rng.choices([0, 3, 28], [20, 5, 1])[0])
    }
    return {
        "txn_id": txn_id,
        "account_id": rng.choices([7, rng.randrange(30), None], [7, 12, 1])[0],
        "merchant_id": rng.choices([-5, rng.randrange(12), None], [7, 12, 1])[0],
        "received_at": moment(grid_sec + rng.choice([1, 3600, 3600.000001, 250_000])),
        "time_sec": time_sec,
        **signals,
        **missing,
        "v27": rng.choice([0.0, -0.0]),
        "v28": None,
        "amount": rng.choices(amounts, [60, 60, 160, 1, 1, 1, 8, 8])[0],
        "class_label": int(fraud),
    }


def _generate_history(rng: random.Random) -> list[dict]:
    payments = [
        _generate_payment(rng, 3 * i - 100, fraud=rng.random() < 0.12)
        for i in range(900)
    ]
    # Card-testing charges: in the same second, exactly one session gap apart, just over the gap, and across midnight.
    card_test_times = [
        0,
        0,
        1800,
        3600,
        5400.5,
        7000,
        84600,
        86400,
        88200,
        90000,
        91800,
        93600,
        95400,
        604800,
        -10,
        -1810,
    ]
    for payment, time_sec in zip(payments, card_test_times):
        payment.update(
            merchant_id=-5,
            time_sec=float(time_sec),
            amount=rng.choice([0.0, 0.01, 0.5]),
        )
    for payment, time_sec in zip(
        payments[20:], [0, 86400, 86400.5, 90000, 172800, 691200, 691201]
    ):
        payment.update(account_id=7, time_sec=float(time_sec), amount=9000.0)
    return payments


def _generate_score_log(rng: random.Random, payments: list[dict]) -> list[dict]:
    def sample_score(fraud: bool) -> float | None:
        base = rng.betavariate(5, 2) if fraud else rng.betavariate(1, 6)
        return rng.choices(
            [base, round(base, 1), 0.0, 1.0, None, NAN, -1.0, 99.0],
            [20, 30, 8, 2, 1, 1, 1, 1],
        )[0]

    scoring_requests = [
        payment
        for payment in payments
        for _ in range(rng.choices([0, 1, 2, 4], [1, 8, 2, 1])[0])
    ]
    scoring_requests += [payments[40]] * 300 + [{"txn_id": 10**15, "class_label": 1}]
    entries = [
        {
            "score_id": score_id,
            "txn_id": payment["txn_id"],
            "scored_at": moment(rng.randrange(4) * 500_000),
            "score": sample_score(payment["class_label"]),
            "shadow_score": sample_score(payment["class_label"]),
        }
        for score_id, payment in zip(
            rng.sample(range(-50, 10**6), len(scoring_requests)), scoring_requests
        )
    ]
    return entries + rng.sample(entries, 80)


def _generate_label_updates(rng: random.Random, payments: list[dict]) -> list[dict]:
    updates = [
        {
            "update_id": update_id,
            "txn_id": rng.choice([*payments[:120], {"txn_id": 10**15}])["txn_id"],
            "reported_at": moment(rng.choice([100, 1_814_399, 1_814_400, 3_000_000])),
            "reported_by": rng.choice(["analyst", " Chargeback ", None]),
            "class_label": rng.choice([0, 0, 1, 1, None, 2]),
            "remark": rng.choice([None, "", ' said "no",\nthen 確認 ', "long " * 5000]),
        }
        for update_id in rng.sample(range(10**4), 260)
    ]
    return updates + rng.sample(updates, 30)


# Synthetic CSV files that are deliberately malformed.
CSV_FILES = {
    "plain.csv": [
        "Time,V1,V2,Amount,Class",
        "0,1.5,-2,10.00,0",
        "0,1.5,-2,10.00,0",
        "",
        "   ",
        " 3600 , +.5 ,5., 1e2 ,1.0",
        '"-1"," 70 ",NA,NaN,"1e0"',
        ",,,,-0",
        "1,2,3,4",
        "1,2,3,4,0,6",
        '1,2,3,"4,0',
        "1,1.5d,3,4,0",
        "1,0x10,3,4,0",
        "1,Infinity,3,4,2",
        "1,1e999,3,4,0",
        "1,NA,3,-1e999,0",
        '1,2,3,"1,250.00",0',
        "1,2,3,٤,0",
        "1,\t2,3,4,0",
        "1,2,3,4,2",
        "1,2,3,4,",
        "1,2,3,4,yes",
        "Time,V1,V2,Amount,Class",
    ],
    "site a/marked+1.csv": [
        '\N{BYTE ORDER MARK}"Class", "Amount" ,V28\r',
        "1,-1,0.5\r",
        "\r",
        "0,-0.5,\r",
    ],
    "site a/vendor.csv": [
        "Vendor,Time,Amount,Class",
        '"a ""made-up"", shop",82800,5000,1',
        '"' + 'word, "" ' * 20_000 + '",,0.01,0',
    ],
    "header_only.csv": ["Amount,Class"],
    "lower_case.csv": ["time,amount,class", "1,2,0"],
    "no_label.csv": ["Time,Amount,Amount", "1,2,3"],
    "twice.csv": ["Note,Amount,Class,Note", "a,1,0,b", ""],
}


def _generate_file_lines() -> list[dict]:
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, texts in CSV_FILES.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    return [
        *lines,
        {"file_name": "first_line_lost.csv", "line_no": 2, "line_text": "Amount,Class"},
    ]


def generate_edge_case_tables(seed: int = 11) -> dict[str, list[dict]]:
    """Generate all five tables with ties, duplicates, missing values, hot keys and boundary values."""
    rng = random.Random(seed)
    payments = _generate_history(rng)
    live = [
        _generate_payment(rng, 10_000 + i, fraud=rng.random() < 0.2) for i in range(150)
    ]
    tables = {
        "transactions": payments,
        "live_transactions": live + rng.choices(live, k=40) + [live[0]] * 90,
        "score_log": _generate_score_log(rng, payments),
        "label_updates": _generate_label_updates(rng, payments),
        "txn_file_lines": _generate_file_lines(),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
