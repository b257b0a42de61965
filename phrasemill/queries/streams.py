"""Streaming jobs, backfilled from the raw tables in delivery order.

Each query returns its job's output after all deliveries have been processed. The job can then
keep running on the same ``out``, reading later deliveries from ``out/inbox``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phrasemill.operators.records import BIGRAM, UNIGRAM, union_with_kind
from phrasemill.queries.inputs import load_stop_words, load_stored_edition
from phrasemill.runtime.scratch import new_scratch_path
from phrasemill.sources.tables import read_table
from phrasemill.streaming import alerts, counting, intake
from phrasemill.streaming.jobs import LandingZone, StreamingJob, replay


class _Backfill:
    """Exposes a folder's raw tables as streams, and replays the requested tables through a job."""

    def __init__(self, spark: SparkSession, folder: str, out: str | None):
        self.spark, self.folder = spark, folder
        self.out = out or new_scratch_path(spark, "stream")
        self.inbox = LandingZone(spark, f"{self.out}/inbox")
        self.tables: dict[str, DataFrame] = {}

    def stream(self, kind: str) -> DataFrame:
        self.tables[kind] = read_table(self.spark, self.folder, f"{kind}_records")
        return self.inbox.stream(kind)

    def run(self, job: StreamingJob) -> DataFrame:
        return replay(job, self.inbox, self.tables)


def stream_ingest_records(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Parse incoming records into typed and quarantine tables, and summarise each delivery."""
    backfill = _Backfill(spark, folder, out)
    records = union_with_kind(backfill.stream(UNIGRAM), backfill.stream(BIGRAM))
    return backfill.run(intake.ingest(records, backfill.out))


def stream_drop_redeliveries(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Deduplicate incoming bigram records so that redeliveries do not inflate counts."""
    backfill = _Backfill(spark, folder, out)
    return backfill.run(
        intake.build_deduplication_job(backfill.stream(BIGRAM), backfill.out)
    )


def stream_feed_health(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Monitor the bigram feed's volume, malformed records and late records per event-time hour."""
    backfill = _Backfill(spark, folder, out)
    return backfill.run(
        intake.build_feed_health_job(backfill.stream(BIGRAM), backfill.out)
    )


def stream_decade_totals(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Maintain a running total of tokens per decade from the unigram stream."""
    backfill = _Backfill(spark, folder, out)
    return backfill.run(
        counting.build_running_totals_job(backfill.stream(UNIGRAM), backfill.out)
    )


def stream_pair_count_upserts(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Upsert pair counts per decade from the bigram stream, excluding pairs with stop words."""
    backfill = _Backfill(spark, folder, out)
    stop_words = load_stop_words(spark, folder)
    return backfill.run(
        counting.build_pair_counts_job(
            backfill.stream(BIGRAM), stop_words, backfill.out
        )
    )


def stream_collocation_report(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Maintain the top 100 collocations per decade from the unigram and bigram streams."""
    backfill = _Backfill(spark, folder, out)
    stop_words = load_stop_words(spark, folder)
    records = union_with_kind(backfill.stream(UNIGRAM), backfill.stream(BIGRAM))
    return backfill.run(counting.build_report_job(records, stop_words, backfill.out))


def stream_count_alerts(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Maintain alerts for words whose pair counts currently exceed their own count for a year."""
    backfill = _Backfill(spark, folder, out)
    return backfill.run(
        alerts.build_count_alerts_job(
            backfill.stream(UNIGRAM), backfill.stream(BIGRAM), backfill.out
        )
    )


def stream_new_pairs(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Emit one row for each distinct incoming pair that is not in the stored edition."""
    backfill = _Backfill(spark, folder, out)
    edition = load_stored_edition(spark, folder)
    return backfill.run(
        alerts.build_new_pairs_job(
            backfill.stream(BIGRAM), edition.pairs, edition.stop, backfill.out
        )
    )
