"""Optimization barriers that change how Spark evaluates an expression without changing its value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expression wherever the
    filter references it. That duplicates work, and in a streaming query the constraints inferred
    from a filter over all 28 signals double with each signal, so planning never finishes.
    Generator output can't be inlined this way.
    """
    return F.explode(F.array(expr))


def with_codegen_barrier(expr: Column) -> Column:
    """Exclude the expression's projection from whole-stage codegen, so it compiles into small methods.

    Spark would otherwise fuse the scan and dozens of columns into one method of over 8,000 bytes,
    which the JVM never JIT-compiles. Any lambda, however trivial, prevents a projection from being fused.
    """
    return F.when(F.expr("forall(array(0), any -> true)"), expr)
