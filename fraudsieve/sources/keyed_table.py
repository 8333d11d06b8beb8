"""Upserts on plain Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fraudsieve.session import cached, create_small_df
from fraudsieve.sources.commits import Commit, CommitLog
from fraudsieve.sources.pruning import build_range_filter
from fraudsieve.sources.storage import OwnFolders

TOMBSTONE_COLUMN = "_removed"
_MERGE_NO = "_merge_no"

# Snapshots stay readable for this many further merges, so that in-flight readers can finish.
_RETAINED_MERGES = 8


def _get_active_parts(version: int) -> list[int]:
    """Return the parts that make up the table after ``version`` merges, e.g. ``[13, 12, 8]`` for 13."""
    parts = []
    while version > 0:
        parts.append(version)
        version &= version - 1
    return parts


class KeyedTable:
    """A merge-on-read table with one row per key, upserted in batches by a single writer.

    To avoid rewriting the whole table for every batch, merge number n writes a single part that
    compacts its batch with the parts of the last few merges: every second merge covers two batches,
    every fourth covers four, and so on. Each row is therefore rewritten about log2(n) times, and a
    read combines about log2(n) parts. A merge becomes visible only once it is committed.

    When rows share a key, the one with the greatest ``newest_by`` values is kept. Ties go to the
    most recently merged row.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        schema: str,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = table_dir
        self._stored_schema = (
            f"{schema}, {TOMBSTONE_COLUMN} boolean, {_MERGE_NO} bigint"
        )
        self._columns = StructType.fromDDL(schema).names
        self._key = list(key)
        self._values = [name for name in self._columns if name not in key]
        self._newest_by = list(newest_by)
        self._log = CommitLog(spark, table_dir)
        self._last = self._log.latest()
        self._own_parts = OwnFolders(spark)

    @property
    def position(self) -> int | None:
        """The last committed source offset, or None before the first merge."""
        return self._last.position if self._last else None

    def has_applied(self, position: int) -> bool:
        """Return whether the batch ending at ``position`` has already been committed."""
        return self._last is not None and position <= self._last.position

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally semi-joined to ``keys`` on whichever key columns it contains."""
        parts = _get_active_parts(self._merges)
        df = self._read_parts(parts)
        if keys is not None and parts:
            join_keys = [name for name in self._key if name in keys.columns]
            if "txn_id" in join_keys:
                df = df.filter(build_range_filter(keys, "txn_id"))
            df = df.join(keys.select(*join_keys).distinct(), join_keys, "left_semi")
        if len(parts) > 1:
            df = self._winners(df)
        return df.filter(~F.col(TOMBSTONE_COLUMN)).select(*self._columns)

    def merge(self, changes_df: DataFrame, position: int | None = None) -> None:
        """Upsert ``changes_df``, treating rows whose ``TOMBSTONE_COLUMN`` is true as deletes.

        ``position`` is any monotonically increasing source offset, such as a micro-batch id. It is
        committed atomically with the rows, so a batch replayed after a restart is skipped.
        """
        if position is not None and self.has_applied(position):
            return
        version = self._merges + 1
        parts = _get_active_parts(version)
        parts_to_compact = [
            part for part in _get_active_parts(version - 1) if part not in parts
        ]
        is_deleted = (
            F.col(TOMBSTONE_COLUMN)
            if TOMBSTONE_COLUMN in changes_df.columns
            else F.lit(False)
        )
        batch_df = changes_df.select(
            *self._columns,
            is_deleted.alias(TOMBSTONE_COLUMN),
            F.lit(version).alias(_MERGE_NO),
        )
        merged_df = self._winners(
            self._read_parts(parts_to_compact).unionByName(batch_df)
        )
        if len(parts) == 1:
            merged_df = merged_df.filter(~F.col(TOMBSTONE_COLUMN))
        path = self._own_parts.claim(self._path(version))
        merged_df.sortWithinPartitions(*self._key).write.mode("overwrite").parquet(path)

        commit = Commit(version, version if position is None else position)
        self._log.record(commit)
        self._last = commit
        retained_versions = range(version - _RETAINED_MERGES, version + 1)
        self._own_parts.remove_all_but(
            {
                self._path(part)
                for v in retained_versions
                for part in _get_active_parts(v)
            }
        )

    def add(self, deltas_df: DataFrame, position: int) -> None:
        """Add ``deltas_df`` to the stored totals, updating only the keys it contains."""
        with cached(deltas_df):
            grouped = (
                self.read(keys=deltas_df).unionByName(deltas_df).groupBy(*self._key)
            )
            self.merge(
                grouped.agg(*(F.sum(name).alias(name) for name in self._values)),
                position,
            )

    @property
    def _merges(self) -> int:
        return self._last.number if self._last else 0

    def _path(self, part: int) -> str:
        return f"{self._folder}/merge-{part:08d}"

    def _read_parts(self, parts: Sequence[int]) -> DataFrame:
        if not parts:
            return create_small_df(self._spark, [], self._stored_schema)
        return self._spark.read.schema(self._stored_schema).parquet(
            *map(self._path, parts)
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        latest = F.max_by(
            F.struct(*self._values, TOMBSTONE_COLUMN, _MERGE_NO),
            F.struct(*self._newest_by, _MERGE_NO),
        )
        return (
            df.groupBy(*self._key)
            .agg(latest.alias("winner"))
            .select(*self._key, "winner.*")
        )
