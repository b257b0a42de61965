"""Streaming ingestion jobs: parse records, deduplicate them and monitor feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasemill.functions.arithmetic import sum_where
from phrasemill.operators.records import validate_records, route_records
from phrasemill.runtime import filesystem
from phrasemill.sources.versioned import KeyedTable, VersionedTable
from phrasemill.streaming.jobs import (
    StreamingJob,
    build_aggregate_upsert_job,
    build_append_distinct_job,
    small_state_conf,
)


def ingest(records: DataFrame, output_dir: str) -> StreamingJob:
    """Build a job that appends records tagged with ``kind`` to ``output_dir/records``.

    Each record is parsed once. Parsed fields go to the ``destination=typed`` partition, and
    malformed records go unchanged to ``destination=quarantine``. The job publishes accepted and
    rejected counts per delivery.
    """
    spark = records.sparkSession
    routed = route_records(records)
    path = f"{output_dir}/records"
    filesystem.create_folder(spark, path)
    writer = routed.writeStream.format("parquet").partitionBy("destination")

    def summarize_deliveries() -> DataFrame:
        ingested = spark.read.schema(routed.schema).parquet(path)
        return ingested.groupBy("kind", "corpus", "delivery").agg(
            F.count("match_count").alias("accepted"),
            F.count("reason").alias("rejected"),
            sum_where(F.col("reason").isNull(), "match_count").alias("match_sum"),
        )

    options = {"path": path, "checkpointLocation": f"{output_dir}/progress"}
    return StreamingJob(spark, [writer.options(**options)], summarize_deliveries)


def build_deduplication_job(records: DataFrame, output_dir: str) -> StreamingJob:
    """Build a job that deduplicates records into ``output_dir/records``, with no time limit."""
    schema = "corpus string, record_key bigint, counted_at timestamp_ntz, value string"
    table = VersionedTable(records.sparkSession, f"{output_dir}/records", schema)
    return build_append_distinct_job(table, records, output_dir)


def build_feed_health_job(records: DataFrame, output_dir: str) -> StreamingJob:
    """Build a job that maintains hourly feed metrics in ``output_dir/hours``.

    It tracks volume, malformed records and late arrivals for each hour of ``counted_at``.
    """
    spark = records.sparkSession
    schema = (
        "corpus string, hour_start timestamp_ntz, records bigint, malformed bigint, "
        "match_sum bigint, first_delivery int, last_delivery int"
    )
    table = KeyedTable(spark, f"{output_dir}/hours", schema, ["corpus", "hour_start"])
    hourly_metrics = (
        validate_records(records)
        # Unlike date_trunc, window does not convert through the session time zone.
        .groupBy("corpus", F.window("counted_at", "1 hour"))
        .agg(
            F.count("*").alias("records"),
            F.count("reason").alias("malformed"),
            sum_where(F.col("reason").isNull(), "match_count").alias("match_sum"),
            F.min("delivery").alias("first_delivery"),
            F.max("delivery").alias("last_delivery"),
        )
        .withColumn("hour_start", F.col("window.start"))
    )
    return build_aggregate_upsert_job(
        table, hourly_metrics, output_dir, small_state_conf()
    )
