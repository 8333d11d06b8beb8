"""An append-only Parquet table of payments, partitioned by day and written by a stream."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fraudsieve.session import cached, create_small_df
from fraudsieve.sources import storage
from fraudsieve.sources.pruning import build_range_filter
from fraudsieve.sources.tables import deduplicate

# Number of parts in the same tier (equal micro-batch count) that are compacted into one.
PARTS_PER_MERGE = 4

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MERGED = "_MERGED"

# AQE splits the salted partitions further when they are large and coalesces them when they are small.
_SALTS_PER_DAY = 32


class _Part(NamedTuple):
    """A group of ``batches`` micro-batches, ``first`` to ``last``, with a directory under each of its ``days``."""

    first: int
    last: int
    batches: int
    days: frozenset[str]

    @property
    def folders(self) -> list[str]:
        return [
            f"{day_dir}/part={self.first}-{self.last}" for day_dir in sorted(self.days)
        ]


class DailyTable:
    """A table partitioned as ``day_no=<day>/part=<first micro-batch>-<last>``, with files sorted by id.

    Appends are idempotent: a micro-batch writes only to directories named after its id, so a replay
    overwrites the earlier attempt instead of duplicating it. Completed batches are compacted in tiers,
    so the number of directories per day grows logarithmically with the number of batches.

    A run compacts and deletes only the parts it wrote. If it is interrupted between those two steps,
    the superseded parts remain. This class ignores them; other readers must skip any part whose
    batch range is contained in another's.
    """

    def __init__(self, spark: SparkSession, table_dir: str, schema: str):
        self._spark = spark
        self._folder = table_dir
        self._schema = f"{schema}, batch_id bigint, day_no bigint"
        self._parts: list[_Part] = []
        self._own = storage.OwnFolders(spark)

    def read(self) -> DataFrame:
        """Read all rows, including their ``batch_id`` and ``day_no``."""
        names = storage.list_names(self._spark, self._folder)
        return self._read(
            self._current(
                f"{self._folder}/{name}" for name in names if name.startswith("day_no=")
            )
        )

    def read_days(self, days_df: DataFrame) -> DataFrame:
        """Read the partition of each ``day_no`` in ``days_df``, without listing or opening the others."""
        return self._read(self._current(self._day_folders(days_df)))

    def unseen(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate the batch on ``txn_id`` and drop ids already stored by an earlier batch.

        Duplicates can arrive arbitrarily late, so no watermark is safe and streaming state would
        grow without bound. However, a duplicate falls on the same day as its original, so only the
        batch's day partitions are checked, and only the pages near its ids. The stored rows are first
        semi-joined to the batch's ids, which Spark can do without a shuffle when the batch is small.
        """
        deduped_df = deduplicate(batch_df, "txn_id")
        if not storage.exists(self._spark, self._folder):
            return deduped_df
        with cached(batch_df.select("txn_id", "day_no")) as ids_df:
            if not (paths := list(self._current(self._day_folders(ids_df)))):
                return deduped_df
            stored_df = self._read(paths).filter(
                build_range_filter(ids_df, "txn_id") & (F.col("batch_id") < batch_id)
            )
        duplicate_ids_df = stored_df.select("txn_id").join(
            batch_df.select("txn_id").distinct(), "txn_id", "left_semi"
        )
        return deduped_df.join(duplicate_ids_df, "txn_id", "left_anti")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch, rebalanced to control file size. Most rows share a day, so salting avoids skew."""
        with cached(
            df.withColumn("batch_id", F.lit(batch_id)).to(
                StructType.fromDDL(self._schema)
            )
        ) as typed_df:
            salted_df = typed_df.withColumn(
                "_salt", F.pmod(F.xxhash64("txn_id"), F.lit(_SALTS_PER_DAY))
            )
            new_part = _Part(batch_id, batch_id, 1, self._day_folders(typed_df))
            self._write(
                salted_df.hint("rebalance", "day_no", "_salt").drop("_salt"), new_part
            )
        self._parts = [part for part in self._parts if part.last < batch_id]
        self._merge_full_tiers()
        # Register this batch after compaction: it may still be replayed, so it must not be compacted yet.
        self._parts.append(new_part)
        self._own.remove_all_but(
            {path for part in self._parts for path in part.folders}
        )

    def _merge_full_tiers(self) -> None:
        while (
            len(tier := self._parts[-PARTS_PER_MERGE:]) == PARTS_PER_MERGE
            and tier[0].batches == tier[-1].batches
        ):
            day_dirs = frozenset().union(*(part.days for part in tier))
            compacted_part = _Part(
                tier[0].first,
                tier[-1].last,
                sum(part.batches for part in tier),
                day_dirs,
            )
            tier_df = self._read(path for part in tier for path in part.folders)
            self._write(tier_df.repartitionByRange("day_no", "txn_id"), compacted_part)
            for path in compacted_part.folders:
                storage.create_marker(self._spark, f"{path}/{_MERGED}")
            self._parts[-PARTS_PER_MERGE:] = [compacted_part]

    def _write(self, df: DataFrame, part: _Part) -> None:
        for path in part.folders:
            self._own.claim(path)
        (
            df.withColumn("part", F.lit(f"{part.first}-{part.last}"))
            .sortWithinPartitions("day_no", "part", "txn_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day_no", "part")
            .parquet(self._folder)
        )

    def _day_folders(self, df: DataFrame) -> frozenset[str]:
        days = (row.day_no for row in df.select("day_no").distinct().collect())
        return frozenset(
            f"{self._folder}/day_no={_NULL_PARTITION if day is None else day}"
            for day in days
        )

    def _current(self, day_dirs: Iterable[str]) -> Iterator[str]:
        """Yield the part directories under ``day_dirs`` that are complete and not superseded."""
        for day_dir in day_dirs:
            matches = (
                re.fullmatch(r"part=(\d+)-(\d+)", name)
                for name in storage.list_names(self._spark, day_dir)
            )
            batch_ranges = [
                (int(match[1]), int(match[2])) for match in matches if match
            ]
            last_covered_batch = -1
            for first, last in sorted(
                batch_ranges, key=lambda bounds: (bounds[0], -bounds[1])
            ):
                path = f"{day_dir}/part={first}-{last}"
                if last > last_covered_batch and (
                    first == last or storage.exists(self._spark, f"{path}/{_MERGED}")
                ):
                    last_covered_batch = last
                    yield path

    def _read(self, paths: Iterable[str]) -> DataFrame:
        if not (paths := list(paths)):
            return create_small_df(self._spark, [], self._schema)
        reader = self._spark.read.schema(f"{self._schema}, part string").option(
            "basePath", self._folder
        )
        return reader.parquet(*paths).drop("part")
