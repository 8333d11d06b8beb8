"""Helpers for processing data in bounded-size batches within Python tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

Item = TypeVar("Item")

_ROWS_PER_BATCH = 4096
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB, unless the session already configures a size.

    Full documents fill Spark's default 64 MB batches, and each task holds several copies off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "8m")


def batch_by_size(
    items: Iterable[Item], limit: int, size_fn: Callable[[Item], int] = len
) -> Iterator[list[Item]]:
    """Group consecutive items into batches, yielding each once its total size reaches or exceeds ``limit``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def values(array: pa.Array) -> Iterator:
    """Lazily convert an Arrow array's values to Python objects."""
    return (value.as_py() for value in array)


def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting a few thousand to Python objects at a time."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _ROWS_PER_BATCH).columns
                )
            )
