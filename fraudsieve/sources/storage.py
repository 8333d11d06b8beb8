"""File utilities built on the Hadoop FileSystem API, so paths may be local, HDFS or object storage."""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``FileNotFoundError`` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Input path does not exist: {path}")
    return path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a file rather than a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def depth(spark: SparkSession, path: str) -> int:
    """Return the depth of the path below its file system root."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


class FileInfo(NamedTuple):
    """A file's path relative to the listed directory, size in bytes and modification time."""

    name: str
    size: int
    modified: int


def list_files(spark: SparkSession, path: str) -> Iterator[FileInfo]:
    """List files recursively, including hidden and empty ones. If ``path`` is a file, its base name is used."""
    fs, hadoop_path = _resolve(spark, path)
    base_path = fs.makeQualified(hadoop_path).toUri().getPath().rstrip("/")
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        status = files.next()
        relative_path = (
            status.getPath().toUri().getPath()[len(base_path) + 1 :]
            or hadoop_path.getName()
        )
        yield FileInfo(relative_path, status.getLen(), status.getModificationTime())


def is_hidden(file_name: str) -> bool:
    """Return whether Spark skips the file because it is hidden, in a hidden directory or still being copied."""
    return any(
        part.startswith(".")
        or (part.startswith("_") and "=" not in part)
        or part.endswith("._COPYING_")
        for part in file_name.split("/")
    )


def read_first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """Read the first ``count`` bytes of a file, or of an arbitrary data file in a directory (empty if none)."""
    if not is_file(spark, path):
        if (
            name := next(
                (
                    file.name
                    for file in list_files(spark, path)
                    if not is_hidden(file.name)
                ),
                None,
            )
        ) is None:
            return b""
        path = f"{path}/{name}"
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(count))
    finally:
        stream.close()


def version_stamp(spark: SparkSession, path: str) -> str:
    """Return a metadata fingerprint that changes when the file or directory is rewritten or grows."""
    fs, hadoop_path = _resolve(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    return f"{status.getPath()} {status.getModificationTime()} {summary.getFileCount()} {summary.getLength()}"


def create_marker(spark: SparkSession, path: str) -> None:
    """Atomically create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path, False).close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON document. Doubles round-trip exactly."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(value, indent=1).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by :func:`write_json`."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class OwnFolders:
    """Tracks the directories created by one writer, so that cleanup deletes only those."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def claim(self, path: str) -> str:
        """Take ownership of a path that is about to be written, unless it already exists."""
        if not exists(self._spark, path):
            self._made.add(path)
        return path

    def remove_all_but(self, retained_paths: set[str]) -> None:
        """Delete all owned paths except ``retained_paths``."""
        for path in self._made - retained_paths:
            fs, hadoop_path = _resolve(self._spark, path)
            fs.delete(hadoop_path, True)
        self._made &= retained_paths
