"""Assign a role to each column of a user-supplied table: id, label, model input, or excluded."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from typing import NamedTuple

from fraudsieve.functions.rules import RULES
from fraudsieve.operators.triage import TRIAGE_COLUMNS
from fraudsieve.schema import FILE_COLUMNS, model_inputs, signal_columns

ID = "id"
LABEL = "label"
STANDARD_INPUT = "standard input"
SIGNAL = "signal"
FURTHER_INPUT = "further input"
NOT_NUMERIC = "left out: not numeric"
IGNORED = "left out: ignored"

# These columns are numeric, but they are identifiers rather than measurements.
DEFAULT_IGNORED_COLUMNS = ("account_id", "merchant_id")

_FIXED_ROLES = {
    "txn_id": ID,
    "class_label": LABEL,
    "time_sec": STANDARD_INPUT,
    "amount": STANDARD_INPUT,
}

# Columns added during loading, training and triage. User column names must not collide with these.
_RESERVED_COLUMNS = {
    *_FIXED_ROLES,
    *model_inputs(()),
    *TRIAGE_COLUMNS,
    *RULES,
    *"rules_alert split inputs actual_fraud fraud_probability queue_rank threshold monitoring_mode".split(),
    *"file_name file_no line_no line_text status field_count positions fields values".split(),
    *"verdict has_time has_signals reason outcome".split(),
}


class InputColumn(NamedTuple):
    """A column's source name (``delivered``), its ``role``, and its output ``name`` (None if excluded)."""

    delivered: str
    role: str
    name: str | None = None


def get_canonical_name(source_name: str) -> str | None:
    """Return the canonical name of an id, label, time, amount or numbered signal column, otherwise None."""
    if re.fullmatch(r"[Vv][0-9]+", source_name):
        return source_name.lower()
    name = FILE_COLUMNS.get(source_name, source_name)
    return name if name in _FIXED_ROLES else None


def assign_roles(
    is_numeric: Mapping[str, bool], ignore: Collection[str] = DEFAULT_IGNORED_COLUMNS
) -> list[InputColumn]:
    """Assign each column a role and an output name.

    Numeric columns other than the id, the label and those in ``ignore`` become model inputs, and those
    starting with a capital V are signals. Names are sanitized by replacing anything but ASCII letters
    and digits with underscores, then appending underscores until there is no name collision.
    """
    used_names, columns = set(_RESERVED_COLUMNS), []
    for source_name, numeric in is_numeric.items():
        if source_name in ignore or not numeric:
            columns.append(
                InputColumn(
                    source_name, IGNORED if source_name in ignore else NOT_NUMERIC
                )
            )
        elif name := get_canonical_name(source_name):
            columns.append(
                InputColumn(source_name, _FIXED_ROLES.get(name, SIGNAL), name)
            )
        else:
            name = re.sub(r"[^A-Za-z0-9]", "_", source_name)
            name = name if name[:1].isalpha() else f"column_{name}"
            while name.lower() in used_names or name.lower().endswith("_extreme"):
                name += "_"
            used_names.add(name.lower())
            columns.append(
                InputColumn(
                    source_name,
                    SIGNAL if signal_columns([name]) else FURTHER_INPUT,
                    name,
                )
            )
    return columns
