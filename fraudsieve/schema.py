"""Column names and the declared schemas of the input tables."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NullType, NumericType

SIGNALS = tuple(f"v{number}" for number in range(1, 29))
RAW_INPUTS = ("time_sec", *SIGNALS, "amount")
AMOUNT_FLAGS = ("is_high_amount", "is_very_high_amount", "is_micro_amount")

# Maps input CSV headers to table column names.
FILE_COLUMNS = {
    "Time": "time_sec",
    **{signal.upper(): signal for signal in SIGNALS},
    "Amount": "amount",
    "Class": "class_label",
}

_PAYMENT_SCHEMA = (
    "txn_id bigint, account_id bigint, merchant_id bigint, received_at timestamp_ntz, "
    + ", ".join(f"{name} double" for name in RAW_INPUTS)
)

TABLE_SCHEMAS = {
    "transactions": f"{_PAYMENT_SCHEMA}, class_label int",
    "live_transactions": _PAYMENT_SCHEMA,
    "txn_file_lines": "file_name string, line_no bigint, line_text string",
    "score_log": "score_id bigint, txn_id bigint, scored_at timestamp_ntz, score double, shadow_score double",
    "label_updates": (
        "update_id bigint, txn_id bigint, reported_at timestamp_ntz, "
        "reported_by string, class_label int, remark string"
    ),
}


def extreme_flag(signal: str) -> str:
    """Return the name of the column that flags extreme values of ``signal``."""
    return f"{signal}_extreme"


def signal_columns(columns: Iterable[str]) -> list[str]:
    """Return the signal columns: ``v1``, ``v2``, ... in numeric order, then non-flag names starting with ``V``."""
    names = list(columns)
    numbered = sorted(
        (name for name in names if re.fullmatch(r"v[0-9]+", name)),
        key=lambda name: int(name[1:]),
    )
    return numbered + sorted(
        name for name in names if re.fullmatch(r"V\w*(?<!_extreme)", name, re.ASCII)
    )


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric and null-typed columns, so a string column like ``Vendor`` isn't mistaken for a signal."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (NumericType, NullType))
    ]


def raw_input_columns(columns: Iterable[str]) -> list[str]:
    """Return the time, signal and amount columns that are present, in model input order."""
    present = set(columns)
    return [
        name
        for name in ("time_sec", *signal_columns(present), "amount")
        if name in present
    ]


def model_inputs(columns: Iterable[str]) -> list[str]:
    """Return the raw and derived feature names for a payment table (66 if every raw input is present)."""
    raw_columns = raw_input_columns(columns)
    return [
        *raw_columns,
        "log_amount",
        *AMOUNT_FLAGS,
        "hour_proxy",
        "is_night_proxy",
        *map(extreme_flag, signal_columns(raw_columns)),
        "extreme_v_count",
        "pca_anomaly_score",
    ]


EXTREME_FLAGS = tuple(map(extreme_flag, SIGNALS))
MODEL_INPUTS = tuple(model_inputs(RAW_INPUTS))
