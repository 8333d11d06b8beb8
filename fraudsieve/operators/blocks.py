"""Numeric columns packed into multi-row blocks, for repeated passes over a large table.

Spark serializes rows to Python value by value, which takes far longer than the NumPy computation itself. Packing
pays that cost once: each block is then transferred as a single value. Blocks stay in the same partitions as their rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fraudsieve.session import by_default, cached

# Blocks are processed in batches of about this many values.
VALUES_PER_BATCH = 2_000_000


def _unquote_identifier(expression: str) -> str:
    return re.sub(r"\A`(\w+)`\Z", r"\1", expression)


@dataclass(frozen=True)
class ColumnBlocks:
    """Packed columns. Each row of ``table`` holds a block's row ``ids`` and a ``values`` matrix of ``expressions`` by rows."""

    table: DataFrame
    expressions: list[str]

    @classmethod
    def of(
        cls, df: DataFrame, expressions: Iterable[str], id_expr: str = "0"
    ) -> ColumnBlocks:
        """Pack SQL expressions as doubles, with NaN for null. ``id_expr`` gives the row ids, and may have any type."""
        expressions = list(expressions)
        values_sql = ", ".join(
            f"coalesce(double({expression}), double('NaN'))"
            for expression in expressions
        )
        projected_df = df.selectExpr(
            f"{id_expr} AS id", f"array({values_sql}) AS values"
        )

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = batch["values"].flatten().to_numpy().reshape(len(batch), -1)
                ids = pa.ListArray.from_arrays([0, len(batch)], batch["id"])
                yield pa.record_batch({"ids": ids, "values": [values.T.tobytes()]})

        return cls(
            projected_df.mapInArrow(
                pack, f"ids array<{projected_df.dtypes[0][1]}>, values binary"
            ),
            expressions,
        )

    @contextmanager
    def kept(self) -> Iterator[ColumnBlocks]:
        """Cache the blocks within the context, using smaller batches since Spark's defaults assume much narrower rows."""
        spark = self.table.sparkSession
        with by_default(
            spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
        ), ExitStack() as stack:
            with by_default(
                spark, {"spark.sql.inMemoryColumnarStorage.batchSize": "1"}
            ):
                stack.enter_context(cached(self.table))
            yield self

    def reader(self, expression: str) -> Callable[[np.ndarray], np.ndarray]:
        """Build a function that reads a packed expression, or ``abs(name)`` of a packed column, from a matrix."""
        packed_exprs = list(map(_unquote_identifier, self.expressions))
        if expression not in packed_exprs and (
            abs_match := re.fullmatch(r"abs\((\w+)\)", expression)
        ):
            read_column = self.reader(abs_match[1])
            return lambda values: np.abs(read_column(values))
        index = packed_exprs.index(_unquote_identifier(expression))
        return lambda values: values[index]

    def map(
        self,
        func: Callable[[np.ndarray], dict],
        schema: str,
        id_name: str | None = None,
    ) -> DataFrame:
        """Return the columns ``func`` computes from each matrix. With one value per row, ``id_name`` adds the row ids."""
        num_columns = len(self.expressions)
        blocks_per_batch = VALUES_PER_BATCH // (10_000 * len(self.expressions)) + 1

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks = (block for batch in batches for block in zip(*batch.columns))
            while chunk := list(islice(blocks, blocks_per_batch)):
                result = func(
                    np.hstack(
                        [
                            np.frombuffer(block[0].as_buffer()).reshape(num_columns, -1)
                            for block in chunk
                        ]
                    )
                )
                ids = (
                    {id_name: pa.concat_arrays([block[1].values for block in chunk])}
                    if id_name
                    else {}
                )
                yield pa.record_batch(result | ids)

        if not id_name:
            return self.table.select("values").mapInArrow(map_blocks, schema)
        id_type = self.table.schema["ids"].dataType.elementType.simpleString()
        return self.table.select("values", "ids").mapInArrow(
            map_blocks, f"{schema}, {id_name} {id_type}"
        )
