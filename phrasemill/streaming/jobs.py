"""Build and run streaming jobs, and supply their input from a landing zone."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import batched
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from phrasemill.operators.records import in_deliveries
from phrasemill.runtime import filesystem
from phrasemill.runtime.frames import write_atomically
from phrasemill.runtime.scratch import temporary_tables
from phrasemill.runtime.session import (
    changed_settings,
    is_local,
    get_unset_defaults,
    shuffle_partitions,
    run_concurrently,
)
from phrasemill.sources.tables import RECORD_SCHEMA
from phrasemill.sources.versioned import VersionedTable

BatchWriter = Callable[[DataFrame, str], None]

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def small_state_conf() -> dict[str, int]:
    """Return the Spark config for small state, with one row per decade or hour.

    Each state partition has its own state store and files, even when it is empty.
    """
    return {"spark.sql.shuffle.partitions": 2}


def large_state_conf(spark: SparkSession) -> dict[str, str | int]:
    """Return the Spark config for state that grows with the vocabulary and may exceed the heap."""
    num_partitions = shuffle_partitions(spark)
    if is_local(spark):
        num_partitions = min(num_partitions, spark.sparkContext.defaultParallelism)
    return {
        **get_unset_defaults(spark, _ROCKSDB_STATE_CONF),
        "spark.sql.shuffle.partitions": num_partitions,
    }


@dataclass(frozen=True)
class StreamingJob:
    """A group of related stream writers; ``published`` reads their output so far."""

    spark: SparkSession
    writers: Sequence[DataStreamWriter]
    published: Callable[[], DataFrame]
    settings: Mapping[str, str | int] = field(default_factory=dict)

    def start(self, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the queries with a trigger such as ``processingTime="10 minutes"``."""
        with changed_settings(self.spark, self.settings):
            return [writer.trigger(**trigger).start() for writer in self.writers]

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def for_each_batch(
    stream: DataFrame, output_dir: str, write_fn: BatchWriter
) -> DataStreamWriter:
    """Return a writer that calls ``write_fn(batch_df, label)``; replays reuse the same label."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(stream.sparkSession):
            write_fn(batch_df, f"batch-{batch_id}")

    writer = stream.writeStream.option("checkpointLocation", f"{output_dir}/progress")
    return writer.foreachBatch(write_batch)


def build_aggregate_upsert_job(
    table: VersionedTable,
    aggregates: DataFrame,
    output_dir: str,
    state_conf: Mapping[str, str | int],
    write_fn: BatchWriter | None = None,
) -> StreamingJob:
    """Build a job that upserts updated rows of ``aggregates``, or passes them to ``write_fn``."""

    def write_batch(batch_df: DataFrame, label: str) -> None:
        if table.has(label):
            # The job stopped between the table commit and the checkpoint commit. The batch must
            # still be executed to save its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            (write_fn or table.upsert)(batch_df, label)

    writer = for_each_batch(aggregates, output_dir, write_batch).outputMode("update")
    return StreamingJob(table.spark, [writer], table.read, state_conf)


def build_append_distinct_job(
    table: VersionedTable,
    stream: DataFrame,
    output_dir: str,
    known: DataFrame | None = None,
) -> StreamingJob:
    """Build a job that appends each distinct row once, unless already seen in the ``known`` stream.

    Keyed state holds the timestamps of the first and last batch containing a row, which are equal
    only in its first batch. Each batch therefore looks up only its own rows. Unlike
    ``dropDuplicates``, the aggregation also combines any number of duplicates before the shuffle.
    """
    arrivals = stream.select(*table.columns, F.current_timestamp().alias("batch_time"))
    if known is not None:
        arrivals = arrivals.union(
            known.select(*table.columns, F.timestamp_seconds(F.lit(0)))
        )
    is_new = (F.min("batch_time") == F.max("batch_time")) & (
        F.unix_micros(F.min("batch_time")) > 0
    )
    seen = arrivals.groupBy(*table.columns).agg(is_new.alias("is_new"))

    def append_new_rows(batch_df: DataFrame, label: str) -> None:
        table.append(batch_df.filter("is_new"), label)

    return build_aggregate_upsert_job(
        table, seen, output_dir, large_state_conf(table.spark), append_new_rows
    )


@dataclass(frozen=True)
class LandingZone:
    """A directory that receives deliveries as Parquet files, one subdirectory per record kind."""

    spark: SparkSession
    path: str
    max_files_per_batch: int = 10_000

    def stream(self, kind: str) -> DataFrame:
        options = {
            "recursiveFileLookup": True,
            "maxFilesPerTrigger": self.max_files_per_batch,
        }
        reader = self.spark.readStream.schema(RECORD_SCHEMA).options(**options)
        return reader.parquet(self._folder(kind))

    def deliver(self, kind: str, name: str, records: DataFrame) -> None:
        """Write ``records`` atomically, unless a delivery with this ``name`` already exists."""
        if not filesystem.exists(self.spark, self._landing(kind, name)):
            write_atomically(records, self._landing(kind, name), via=self.path)

    def prepare(self, kind: str, records: DataFrame) -> dict[int, Callable[[], None]]:
        """Stage each pending ``delivery`` in ``records`` and return its commit function, by number.

        All deliveries are staged in one pass. Committing one moves it to the path that ``deliver``
        would use for its number.
        """
        prefix = self._landing(kind, "")
        delivery_dirs = filesystem.glob(self.spark, f"{prefix}*")
        names = (path.rpartition("delivery-")[2] for path in delivery_dirs)
        existing_ids = [int(name) for name in names if name.removeprefix("-").isdigit()]
        pending = records.filter(~in_deliveries(existing_ids)).withColumn(
            "number", F.col("delivery")
        )
        staging_dir = f"{self.path}/arriving-{uuid.uuid4().hex}"
        pending.hint("rebalance", "number").write.partitionBy("number").parquet(
            staging_dir
        )
        commit_fns = {}
        for path in filesystem.glob(self.spark, f"{staging_dir}/number=*"):
            name = path.rpartition("=")[2]
            commit_fns[int(name)] = partial(
                filesystem.rename, self.spark, path, prefix + name
            )
        return commit_fns

    def _landing(self, kind: str, name: str) -> str:
        return f"{self._folder(kind)}/delivery-{filesystem.escape_path_segment(name)}"

    def _folder(self, kind: str) -> str:
        filesystem.create_folder(self.spark, f"{self.path}/{kind}")
        return f"{self.path}/{kind}"


def replay(
    job: StreamingJob,
    landing_zone: LandingZone,
    tables: Mapping[str, DataFrame],
    num_runs: int = 2,
) -> DataFrame:
    """Backfill a job from ``tables`` of stored records, keyed by kind, and return its final output.

    Pending deliveries are committed in order, in up to ``num_runs`` chunks. After each chunk the
    job starts, processes the available data and stops, as it would on a schedule.
    """
    staged = run_concurrently(
        landing_zone.spark,
        [partial(landing_zone.prepare, *item) for item in tables.items()],
    )
    delivery_ids = sorted(set().union(*staged))
    for chunk in (
        batched(delivery_ids, ceil(len(delivery_ids) / num_runs))
        if delivery_ids
        else [()]
    ):
        for commit_fns in staged:
            for delivery_id in sorted(commit_fns.keys() & chunk):
                commit_fns[delivery_id]()
        job.catch_up()
    return job.published()
