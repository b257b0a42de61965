"""Parquet tables that jobs can update safely without a transactional table format.

Every change is written to a new subdirectory and becomes visible only once Spark has written its
success marker. Nothing is rewritten in place, so a job that fails midway leaves the table intact.
Each commit has a label, such as a delivery or batch number, and a commit whose label has already
been applied is skipped, so replays are idempotent. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from phrasemill.functions.arithmetic import checked_sum
from phrasemill.operators.ordering import top_k
from phrasemill.runtime import filesystem
from phrasemill.runtime.frames import create_literal_df

COMPACT_AFTER = 16
_METADATA_FILE = "_notes.json"


class _Version(NamedTuple):
    """A version directory that covers versions ``first`` through ``number``, inclusive."""

    number: int
    first: int
    folder: str


def format_deliveries_label(deliveries: Iterable[int]) -> str:
    return "deliveries-" + "-".join(map(str, sorted(deliveries)))


class VersionedTable:
    """A table that supports appends and full overwrites."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.partition_by = list(partition_by)

    def has(self, label: str) -> bool:
        """Return whether a change with this label has been committed."""
        attempts = self._listed(filesystem.escape_path_segment(label))
        return any(
            filesystem.is_committed(self.spark, attempt.folder) for attempt in attempts
        )

    def notes(self) -> dict:
        """Return the latest metadata, which is committed atomically with the data it describes."""
        return self._notes(self._current())

    def deliveries(self, additional: Iterable[int] = ()) -> list[int]:
        """Return the sorted union of the ``deliveries`` metadata entry and ``additional``."""
        return sorted({*self.notes().get("deliveries", ()), *additional})

    def append(self, rows: DataFrame, label: str, **notes: object) -> None:
        self._commit(rows.select(*self.columns), label, notes=notes)
        self._compact_when_due()

    def replace(self, rows: DataFrame, label: str, **notes: object) -> None:
        self._commit(rows.select(*self.columns), label, first=0, notes=notes)

    def read(self) -> DataFrame:
        """Return a snapshot of the table; later commits do not affect the result."""
        return self._combined(self._current())

    def compact(self) -> None:
        """Rewrite the table as a single version, so readers no longer have to merge changes."""
        self._rewrite(self._current())

    def superseded_folders(self) -> list[str]:
        """Return the directories whose data files a retention job may expire.

        Their success markers must be kept, since those record which labels have been applied.
        """
        active = self._current()
        inactive_dirs = (
            version.folder for version in self._listed() if version not in active
        )
        return [
            path for path in inactive_dirs if filesystem.is_committed(self.spark, path)
        ]

    def _combined(self, versions: list[_Version]) -> DataFrame:
        return self._scan(versions).select(*self.columns)

    def _listed(self, label: str = "*") -> list[_Version]:
        """List versions, committed or not, oldest first, using a single directory listing."""
        versions = []
        for version_dir in filesystem.glob(
            self.spark, f"{self.path}/version=*.*.{label}.*"
        ):
            number, scope, _, _ = version_dir.rpartition("/version=")[2].split(".")
            first = {"whole": 0, "change": number}.get(
                scope, scope.removeprefix("since")
            )
            versions.append(_Version(int(number), int(first), version_dir))
        return sorted(versions)

    def _current(self) -> list[_Version]:
        """Return the active committed versions, skipping marker lookups for superseded ones."""
        active = []
        for version in reversed(self._listed()):
            is_needed = not active or version.number < active[0].first
            if is_needed and filesystem.is_committed(self.spark, version.folder):
                active.insert(0, version)
        return active

    def _notes(self, active: list[_Version]) -> dict:
        path = f"{active[-1].folder}/{_METADATA_FILE}" if active else None
        if not path or not filesystem.exists(self.spark, path):
            return {}
        return json.loads(filesystem.read_text(self.spark, path))

    def _scan(self, versions: list[_Version]) -> DataFrame:
        schema = f"{self.schema}, removed boolean, version string"
        if not versions:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        rows = reader.parquet(*(version.folder for version in versions))
        # Empty partition values are read back as null. Ours are never null, so restore them.
        return rows.fillna("", self.partition_by) if self.partition_by else rows

    def _commit(
        self,
        rows: DataFrame,
        label: str,
        first: int | None = None,
        notes: Mapping | None = None,
    ) -> None:
        if self.has(label):
            return
        active = self._current()
        number = active[-1].number + 1 if active else 1
        scope = {None: "change", 0: "whole"}.get(first, f"since{first}")
        name = f"{number:010d}.{scope}.{filesystem.escape_path_segment(label)}.{uuid.uuid4().hex[:8]}"
        version_dir = f"{self.path}/version={name}"
        if metadata := self._notes(active) | dict(notes or {}):
            filesystem.create_text(
                self.spark, f"{version_dir}/{_METADATA_FILE}", json.dumps(metadata)
            )
        if self.partition_by:
            # Rebalancing coalesces a small partition into one file and splits a large one.
            rows = rows.hint("rebalance", *self.partition_by)
        writer = rows.write.options(**filesystem.SUCCESS_MARKER_OPTIONS).partitionBy(
            *self.partition_by
        )
        writer.parquet(version_dir, mode="append")

    def _rewrite(self, versions: list[_Version]) -> None:
        first = versions[0].first if versions else 0
        self._commit(self._combined(versions), f"compacted-{uuid.uuid4().hex}", first)

    def _compact_when_due(self) -> None:
        if len(active := self._current()) > COMPACT_AFTER:
            self._rewrite(self._worth_merging(active))

    def _worth_merging(self, active: list[_Version]) -> list[_Version]:
        """Select the most recent versions for compaction.

        The selection stops short of a version that covers more commits than all later ones
        combined, so each row is rewritten only a logarithmic number of times as the table grows.
        """
        start, latest = len(active) - 2, active[-1].number
        while (
            start
            and (prev := active[start - 1]).number - prev.first < latest - prev.number
        ):
            start -= 1
        return active[start:]


class CountTable(VersionedTable):
    """A table whose last column is a count, summed by key across appends."""

    def _combined(self, versions: list[_Version]) -> DataFrame:
        *key, count_col = self.columns
        return (
            self._scan(versions)
            .groupBy(*key)
            .agg(checked_sum(count_col).alias(count_col))
        )


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per ``key``. Key columns must not be null.

    An upsert writes only the changed rows. Readers take the latest row for each key.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(spark, path, schema)
        self.key = list(key)

    def upsert(
        self,
        rows: DataFrame,
        label: str,
        remove: DataFrame | None = None,
        **notes: object,
    ) -> None:
        """Atomically upsert ``rows`` and delete the keys in ``remove``; they must not overlap."""
        changes = rows.select(*self.columns)
        if remove is not None:
            tombstones = remove.select(*self.key, F.lit(True).alias("removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit(changes, label, notes=notes)
        self._compact_when_due()

    def _worth_merging(self, active: list[_Version]) -> list[_Version]:
        """Select all versions: a tombstone can only be dropped along with the row it deletes."""
        return active

    def _combined(self, versions: list[_Version]) -> DataFrame:
        """Merge versions by key, sorting only the deltas since the base usually holds most rows."""
        rows = self._scan(versions[:1])
        if deltas := versions[1:]:
            changes = latest_changes = self._scan(deltas)
            if len(deltas) > 1:
                latest_changes = top_k(
                    changes, self.key, [F.desc("version")], 1, "_age"
                ).drop("_age")
            rows = rows.join(changes, self.key, "left_anti").unionByName(latest_changes)
        return rows.filter("removed IS NULL").select(*self.columns)
