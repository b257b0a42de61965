"""Scratch space in the shared folder configured by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from phrasemill.runtime.filesystem import TemporaryFolder
from phrasemill.runtime.frames import coalesce_if_tiny, write_table
from phrasemill.runtime.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "block_folder", default=None
)
_local_folders: dict[str, str] = {}
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], object]] = (
    WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder that all executors can read and that survives executor loss.

    A checkpoint directory is required except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    if sc.applicationId not in _local_folders:
        _local_folders[sc.applicationId] = (
            f"file:{tempfile.mkdtemp(prefix='phrasemill-')}"
        )
    return _local_folders[sc.applicationId]


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/phrasemill-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and return that table.

    This truncates lineage in a way that survives executor loss. Unlike a checkpoint, the table also
    has size statistics for join planning and supports column pruning.
    """
    return _write_scratch_table(rows, _get_current_folder(rows.sparkSession))


def release(*dfs: DataFrame) -> None:
    """Delete tables returned by ``materialize``. They must not be read afterwards.

    Other DataFrames are ignored, so a loop can release its input without knowing its origin.
    """
    for df in dfs:
        if cleanup := _cleanup_callbacks.pop(df, None):
            cleanup()


def materialize_and_release(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize the next iteration's state, then release the previous one."""
    materialized_df = materialize(rows)
    release(previous_df)
    return materialized_df


def run_with_scratch_cleanup(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``job`` and delete its intermediate tables."""
    folder = _get_current_folder(spark)
    with temporary_tables(spark):
        return _write_scratch_table(job(), folder)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized inside the block when it exits, instead of at application exit."""
    with closing(TemporaryFolder(spark, get_shared_folder(spark))) as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def _write_scratch_table(rows: DataFrame, folder: TemporaryFolder) -> DataFrame:
    path, cleanup = folder.new_child()
    df = coalesce_if_tiny(write_table(rows, path))
    _cleanup_callbacks[df] = cleanup
    return df


def _get_current_folder(spark: SparkSession) -> TemporaryFolder:
    if folder := _scoped_folder.get():
        return folder
    key = (spark.sparkContext.applicationId, get_shared_folder(spark))
    if key not in _application_folders:
        _application_folders[key] = TemporaryFolder(spark, get_shared_folder(spark))
    return _application_folders[key]
