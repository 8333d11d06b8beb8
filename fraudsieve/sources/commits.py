"""Atomic commits on non-transactional storage."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from fraudsieve.sources import storage

MAX_RETAINED_MARKERS = 8


class Commit(NamedTuple):
    """A completed write: its sequence ``number`` and the source offset (``position``) it consumed up to."""

    number: int
    position: int


class CommitLog:
    """A commit log with one empty marker file per completed write. Readers ignore uncommitted data.

    A writer retains only the most recent of its own markers, so a long-running stream doesn't fill the directory.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._folder = f"{base_dir}/_commits"
        self._own = storage.OwnFolders(spark)
        self._recent: deque[str] = deque(maxlen=MAX_RETAINED_MARKERS)

    def latest(self) -> Commit | None:
        """Return the latest commit, or None if the log is empty."""
        names = storage.list_names(self._spark, self._folder)
        matches = filter(None, (re.fullmatch(r"(\d+)_(-?\d+)", name) for name in names))
        return max(
            (Commit(int(match[1]), int(match[2])) for match in matches), default=None
        )

    def record(self, commit: Commit) -> None:
        """Write the marker for ``commit`` and delete this writer's expired markers."""
        marker_path = self._own.claim(
            f"{self._folder}/{commit.number:08d}_{commit.position}"
        )
        storage.create_marker(self._spark, marker_path)
        self._recent.append(marker_path)
        self._own.remove_all_but(set(self._recent))


class VersionedOutput:
    """An output directory whose contents are replaced atomically.

    Runs alternate between two slots. Each run overwrites the inactive slot and commits only once the
    write is complete, so readers still see the full previous version if the run is interrupted.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._folder = output_dir
        self._log = CommitLog(spark, output_dir)

    def exists(self) -> bool:
        """Return whether a committed version exists."""
        return self._log.latest() is not None

    def current(self) -> str:
        """Return the directory of the latest committed version."""
        commit = self._log.latest()
        if commit is None:
            raise FileNotFoundError(f"No finished output under {self._folder}")
        return self._slot(commit.number)

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield the directory for the next version, and commit it if the block exits without an error."""
        commit = self._log.latest()
        next_version = commit.number + 1 if commit else 1
        yield self._slot(next_version)
        self._log.record(Commit(next_version, position=0))

    def _slot(self, version: int) -> str:
        return f"{self._folder}/slot-{'a' if version % 2 else 'b'}"
