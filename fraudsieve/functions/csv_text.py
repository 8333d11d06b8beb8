"""Column expressions for parsing raw CSV lines.

Spark's CSV reader applies one column order to all files and is lenient about quotes and
numbers (it accepts ``1.5d``). Input layouts vary from file to file and every rejected
line needs a reason, so lines are read as text and validated with these expressions instead.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TOKENS = ("NA", "NaN")

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'((?:[^,"]++|"[^"]*+")*+),'
_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_ALL_NUMERIC_PATTERN = rf'\A(?:(?:{_DECIMAL_PATTERN}|"{_DECIMAL_PATTERN}"),)++\z'


def clean_line(line: Column) -> Column:
    """Strip a leading byte-order mark and a trailing carriage return."""
    needs_cleaning = line.startswith(_BYTE_ORDER_MARK) | line.endswith("\r")
    return F.when(
        needs_cleaning, F.regexp_replace(line, rf"\A{_BYTE_ORDER_MARK}|\r\z", "")
    ).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line into raw fields on unquoted commas; return null if quotes are unbalanced."""
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        quote_count % 2 == 0,
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1),
    )


def field_text(field: Column) -> Column:
    """Strip a raw field's enclosing quotes and trim spaces both inside and outside them."""
    trimmed = F.trim(field)
    unquoted = F.trim(F.regexp_replace(trimmed, r'(?s)\A"(.*)"\z', "$1"))
    return F.when(field.contains('"'), unquoted).otherwise(trimmed)


def parse_number(text: Column, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Parse a field as a double: null if it is empty or a null token, NaN if it is not a valid decimal number."""
    return (
        F.when(text.isNull() | text.isin("", *null_tokens), None)
        .when(text.rlike(rf"\A{_DECIMAL_PATTERN}\z"), text.cast("double"))
        .otherwise(float("nan"))
    )


def parse_text_line(line: Column) -> Column:
    """Parse a line into an array of strings; return null if quotes are unbalanced."""
    return F.transform(split_fields(line), field_text)


def parse_numbers(fields: Column, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Parse an array of raw fields using the rules of :func:`parse_number`.

    Most arrays are entirely numeric, so a fast path detects them with one regex match and skips per-field checks.
    """
    per_field = F.transform(
        F.transform(fields, field_text), lambda text: parse_number(text, null_tokens)
    )
    if any(re.search("[0-9]", token) for token in null_tokens):
        return per_field
    joined = F.concat(F.concat_ws(",", fields), F.lit(","))
    unquoted = F.when(
        joined.contains('"'),
        F.transform(fields, lambda field: F.replace(field, F.lit('"'))),
    )
    return F.when(
        joined.rlike(_ALL_NUMERIC_PATTERN),
        unquoted.otherwise(fields).cast("array<double>"),
    ).otherwise(per_field)


def parse_numeric_line(
    line: Column, null_tokens: Sequence[str] = NULL_TOKENS
) -> Column:
    """Parse a line into an array of doubles using the rules of :func:`parse_number`."""
    return parse_numbers(split_fields(line), null_tokens)


def any_invalid(numbers: Column) -> Column:
    """Return whether any value is NaN (unparseable) or infinite (overflow). Spark orders NaN above infinity."""
    return (F.array_max(numbers) >= float("inf")) | (
        F.array_min(numbers) == float("-inf")
    )
