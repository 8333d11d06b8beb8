"""Document fingerprints from closed syncmers (Edgar, 2021), as SQL expressions.

A k-mer is a closed syncmer if the smallest of its inner s-mers is its first or its last. Unlike a
minimizer, it is chosen by its own bytes alone, so an edit changes only the anchors that it touches.
About ``2 / (k - s + 1)`` of all k-mers are chosen, and any two texts that share ``2k - s - 1`` bytes
in a row share an anchor.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudsieve.functions.barrier import with_pushdown_barrier
from fraudsieve.llm.expressions import let, record, text_or_empty

# A long text is searched so many positions at a time, which bounds the working arrays and changes no anchor.
SLAB_BYTES = 2**14

# An edge s-mer is compared with this many of the others at a time.
_STRIDE = 4


def _pairwise_min(order: Column, apart: int) -> Column:
    return F.zip_with(
        order,
        F.slice(order, apart + 1, F.size(order)),
        lambda left, right: F.least(left, right),
    )


def _syncmer_starts(order: Column, last: int) -> Column:
    """Where the k-mers start whose first or last s-mer is the lowest in ``order``; the two are ``last`` apart."""
    strides = sorted({*range(0, last - _STRIDE, _STRIDE), last - _STRIDE})

    def chosen(lowest: Column) -> Column:
        def beats_others(at: Column, edge: Column, first_other: int) -> Column:
            # Nested to the right, so that the usual failure at the first test ends the evaluation.
            tests = [edge <= lowest[at + (first_other + stride)] for stride in strides]
            return reduce(lambda later, test: test & later, tests)

        starts = F.sequence(F.lit(0), F.size(order) - (last + 1))
        return F.filter(
            starts,
            lambda at: beats_others(at, order[at], 1)
            | beats_others(at, order[at + last], 0),
        )

    return let(
        let(_pairwise_min(order, 1), lambda pairs: _pairwise_min(pairs, 2)), chosen
    )


def _map_syncmers(
    text: Column,
    k: int,
    s: int,
    describe: Callable[[Column, Column], Column],
    distinct: bool,
) -> Column:
    """What ``describe`` makes of each syncmer's position and bytes, or of the whole text if it has none."""
    if s < 1 or k - s < _STRIDE:
        raise ValueError(f"s must be at least 1, and k at least s + {_STRIDE}")

    def in_slab(slab: Column, offset: Column) -> Column:
        places = F.sequence(F.lit(1), F.length(slab) - (s - 1))
        order = F.transform(places, lambda at: F.crc32(F.substring(slab, at, s)))
        starts = let(order, lambda hashes: _syncmer_starts(hashes, k - s))
        found = F.transform(
            starts, lambda at: describe(offset + at, F.substring(slab, at + 1, k))
        )
        return F.array_distinct(found) if distinct else found

    def of_bytes(raw: Column) -> Column:
        def from_offset(offset: Column) -> Column:
            return let(
                F.substring(raw, offset + 1, SLAB_BYTES + k - 1),
                lambda slab: in_slab(slab, offset),
            )

        offsets = F.when(
            F.length(raw) >= k,
            F.sequence(F.lit(0), F.length(raw) - k, F.lit(SLAB_BYTES)),
        )
        found = F.flatten(F.transform(offsets, from_offset))
        return let(
            found,
            lambda some: F.when(F.size(some) > 0, some).otherwise(
                F.array(describe(F.lit(0), raw))
            ),
        )

    return let(text.cast("binary"), of_bytes)


def anchors(text: Column, k: int = 24, s: int = 8) -> Column:
    """The closed syncmers of a text's UTF-8 bytes in text order, as structs of byte ``position`` and ``hash``.

    S-mers are ordered by CRC-32, and a tie with an edge counts as lying at the edge. A text too short to hold
    a syncmer, the empty one included, has one anchor at position 0 that hashes all of it.
    """
    return _map_syncmers(
        text,
        k,
        s,
        lambda at, raw: record(position=at, hash=F.xxhash64(raw)),
        distinct=False,
    )


def fingerprint(text: Column, k: int = 24, s: int = 8) -> Column:
    """The sorted, distinct hashes of a text's :func:`anchors`.

    Repeats are dropped slab by slab, because in a run of one character every position is an anchor.
    """
    return F.sort_array(
        F.array_distinct(
            _map_syncmers(text, k, s, lambda _, raw: F.xxhash64(raw), distinct=True)
        )
    )


def likeness(left: Column, right: Column) -> Column:
    """The Jaccard similarity of two fingerprints, from 0 to 1. Equal texts give 1."""
    return let(
        F.size(F.array_intersect(left, right)),
        lambda both: both / (F.size(left) + F.size(right) - both),
    )


def matching_positions(left: Column, right: Column) -> Column:
    """Where each anchor that two texts share first occurs in either, as (``left``, ``right``) in the left one's order.

    Consecutive matches with the same difference mark a shared passage, and say how far it has moved.
    """

    def tagged(found: Column, side: int) -> Column:
        # After sorting, a hash's first position on the left directly precedes its first on the right.
        return F.transform(
            found, lambda one: record(hash=one.hash, at=(one.position + 1) * side)
        )

    def meetings(merged: Column) -> Column:
        def meeting(one: Column, place: Column) -> Column:
            other = F.get(merged, place + 1)
            meets = (one.hash == other.hash) & (one.at < 0) & (other.at > 0)
            return F.when(meets, record(left=-one.at - 1, right=other.at - 1))

        return F.sort_array(F.array_compact(F.transform(merged, meeting)))

    return let(F.sort_array(F.concat(tagged(left, -1), tagged(right, 1))), meetings)


def with_fingerprints(
    docs: DataFrame, k: int = 24, s: int = 8, text_col: str = "text", prefix: str = ""
) -> DataFrame:
    """Add the whole text's ``anchors`` and ``fingerprint``, with ``prefix`` before both names. Null counts as empty.

    Rows are independent, so repeated rows get equal results and nothing is shuffled. The anchors cost
    nothing unless they are used.
    """
    text = text_or_empty(text_col)
    printed = docs.withColumn(
        f"{prefix}fingerprint", with_pushdown_barrier(fingerprint(text, k, s))
    )
    return printed.withColumn(f"{prefix}anchors", anchors(text, k, s))
