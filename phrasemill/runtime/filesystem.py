"""File operations for any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Writer option that forces the success marker to be written even if the cluster disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_MAX_NAME_LENGTH = 120


def escape_path_segment(text: str) -> str:
    """Escape text for use in a folder name, hashing it if too long. Distinct inputs stay distinct."""
    escaped = re.sub(r"[^A-Za-z0-9-]", lambda match: f"_{ord(match.group()):x}_", text)
    return (
        escaped
        if len(escaped) <= _MAX_NAME_LENGTH
        else hashlib.sha256(text.encode()).hexdigest()
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a success marker, meaning all of its files were committed."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileExistsError`` if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into memory."""
    return read_bytes(spark, path).decode()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory as bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


class TemporaryFolder:
    """A new folder with a random name, deleted on ``close`` or when the application exits.

    These are the only folders that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/phrasemill-temporary-{uuid.uuid4().hex}"
        require_absent(spark, self.path)
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def new_child(self) -> tuple[str, Callable[[], object]]:
        """Return a unique path inside this folder and a callback that deletes it recursively."""
        name = uuid.uuid4().hex
        child_path = self._location.suffix(f"/{name}")
        return f"{self.path}/{name}", lambda: self._system.delete(child_path, True)

    def close(self) -> None:
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
