"""Column expression helpers for strings and arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudsieve.functions.names import named


def text_or_empty(text_col: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(named(text_col).cast("string"), F.lit(""))


def valid_utf8_or_empty(text_col: str) -> Column:
    """Apply :func:`text_or_empty` and replace invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(text_col))


def record(**fields: Column) -> Column:
    """Build a struct from the given named fields."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan over an array, such as a running sum or maximum.

    The stride doubles on each pass. Appending to a growing array would take quadratic time.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)
