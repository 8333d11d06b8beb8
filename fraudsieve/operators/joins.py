"""Joins that broadcast only what they have measured, and that hold up when one key has many of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fraudsieve.functions.names import unique_column_name

BROADCAST_BYTES = 64 * 2**20

_ROW_OVERHEAD_BYTES = 32
_SALT_BUCKETS = 10_000


def fits_broadcast(df: DataFrame) -> bool:
    """Measure whether a table is small enough to send to every executor. This runs a job."""
    variable = [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]
    variable_bytes = (
        F.octet_length(F.to_json(F.struct(*variable))) if variable else F.lit(0)
    )
    size = df.agg(
        F.sum(variable_bytes + 8 * len(df.columns) + _ROW_OVERHEAD_BYTES)
    ).first()[0]
    return (size or 0) <= BROADCAST_BYTES


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str | Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has one row per key; ``how`` is ``inner`` or ``left``.

    The lookup is measured, and broadcast only if it is small. Otherwise hot keys are salted by
    ``spread_by``, a column that varies within a key. The lookup is read more than once, so
    cache or store it first if it is costly.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, spread_by, how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str | Column,
    how: str = "inner",
    counted_in: str | None = None,
) -> DataFrame:
    """Cut each key into pieces of at most one share of the rows, and copy its lookup row to each.

    Fewer than ``_SHARES`` keys can hold more than one share, which bounds the broadcast. If a column
    of the lookup already says how many rows each key has, naming it in ``counted_in`` saves a shuffle.
    """
    on = list(on)
    pieces = unique_column_name("_pieces", rows, lookup)
    salt = unique_column_name("_salt", rows, lookup)
    total = lookup.agg(F.sum(counted_in)).first()[0] if counted_in else rows.count()
    share = max(1, math.ceil((total or 0) / _SALT_BUCKETS))
    if counted_in:
        cut = lookup.select(*on, F.ceil(F.col(counted_in) / share).alias(pieces))
    else:
        cut = rows.groupBy(*on).agg(F.ceil(F.count("*") / share).alias(pieces))
    hot_keys = F.broadcast(cut.filter(F.col(pieces) > 1))
    salts = F.coalesce(pieces, F.lit(1))
    salted = rows.join(hot_keys, on, "left").withColumn(
        salt, F.pmod(F.xxhash64(spread_by), salts)
    )
    copies = lookup.join(hot_keys, on, "left").withColumn(
        salt, F.explode(F.sequence(F.lit(0), salts - 1))
    )
    return salted.drop(pieces).join(copies.drop(pieces), [*on, salt], how).drop(salt)
