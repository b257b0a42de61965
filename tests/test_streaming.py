"""Tests for streaming jobs across micro-batches: late data, restarts and batch replay."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from phrasemill.operators.records import BIGRAM, UNIGRAM, union_with_kind
from phrasemill.queries.sql import get_query_sql
from phrasemill.queries.streams import stream_decade_totals
from phrasemill.sources.tables import RECORD_SCHEMA
from phrasemill.sources.versioned import VersionedTable
from phrasemill.streaming import alerts, counting, intake
from phrasemill.streaming.jobs import LandingZone
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_same_rows

# This local time does not exist in America/New_York because of the DST transition.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)
OLD_TIMESTAMP = datetime(2019, 1, 1)


@pytest.fixture
def out(tmp_path: Path) -> str:
    return f"{tmp_path}/out"


@pytest.fixture
def inbox(spark, tmp_path, setting) -> LandingZone:
    setting("spark.sql.shuffle.partitions", 2)
    return LandingZone(spark, f"{tmp_path}/inbox")


@pytest.fixture
def deliver(inbox, table):
    def write_delivery(kind, delivery, *values, counted_at=DST_GAP_TIMESTAMP):
        rows = [(1, value, "eng", delivery, counted_at) for value in values]
        inbox.deliver(
            kind, f"{delivery} {counted_at}", table(RECORD_SCHEMA, rows).coalesce(1)
        )

    return write_delivery


@pytest.fixture
def catch_up_with_a_crash(monkeypatch):
    """Fail a job after a batch's first write but before it is checkpointed, then restart it."""
    original_commit = VersionedTable._commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise OSError("power cut")

    def crash_and_restart(job):
        with monkeypatch.context() as patch:
            patch.setattr(VersionedTable, "_commit", commit_then_fail)
            with pytest.raises(StreamingQueryException, match="power cut"):
                job.catch_up()
        job.catch_up()

    return crash_and_restart


def test_ingest_keeps_duplicates_and_quarantines_malformed_records_unchanged(
    spark, inbox, deliver, out
):
    job = intake.ingest(
        union_with_kind(inbox.stream(UNIGRAM), inbox.stream(BIGRAM)), out
    )
    deliver(UNIGRAM, 1, "a\t1990\t5", "a\t1990\t5", None)
    job.catch_up()
    # Synthetic malformed record.
    deliver(BIGRAM, 2, "a b\t1990\tfive\t")
    for _ in range(2):
        job.catch_up()
    assert_same_rows(
        job.published(), [(UNIGRAM, "eng", 1, 2, 1, 10), (BIGRAM, "eng", 2, 0, 1, 0)]
    )
    quarantined_df = spark.read.parquet(f"{out}/records").filter(
        "destination = 'quarantine'"
    )
    expected = [(None, "too_few_fields"), ("a b\t1990\tfive\t", "bad_count")]
    assert_same_rows(quarantined_df.select("value", "reason"), expected)


def test_backfill_rerun_is_idempotent(spark, awkward, out):
    for _ in range(2):
        totals_df = stream_decade_totals(spark, awkward, out)
    assert_matches_sql(totals_df, awkward, get_query_sql("stream_decade_totals"))


def test_totals_are_published_after_every_batch(
    inbox, deliver, out, catch_up_with_a_crash
):
    job = counting.build_running_totals_job(inbox.stream(UNIGRAM), out)
    deliver(UNIGRAM, 1, "a\t1990\t5", "b\t2001\t7")
    job.catch_up()
    assert_same_rows(job.published(), [("eng", 1990, 5, 1), ("eng", 2000, 7, 1)])
    deliver(UNIGRAM, 2, "c\t1999\t-8", counted_at=OLD_TIMESTAMP)
    catch_up_with_a_crash(job)
    assert_same_rows(job.published(), [("eng", 1990, -3, 2), ("eng", 2000, 7, 1)])


def test_replayed_batch_does_not_double_count_pairs(
    inbox, deliver, out, tiny_stop, catch_up_with_a_crash
):
    job = counting.build_pair_counts_job(inbox.stream(BIGRAM), tiny_stop, out)
    deliver(BIGRAM, 3, "a b\t1990\t5", "c d\t1990\t1", "the b\t1990\t9")
    job.catch_up()
    deliver(BIGRAM, 2, "a b\t1995\t-5")
    catch_up_with_a_crash(job)
    expected = [("eng", 1990, "a", "b", 0, 3), ("eng", 1990, "c", "d", 1, 3)]
    assert_same_rows(job.published(), expected)


def test_report_handles_late_unigrams_and_reranks_pairs(
    inbox, deliver, out, tiny_stop, catch_up_with_a_crash
):
    records_df = union_with_kind(inbox.stream(UNIGRAM), inbox.stream(BIGRAM))
    job = counting.build_report_job(records_df, tiny_stop, out, k=1)
    deliver(BIGRAM, 1, "a b\t1990\t5", "b a\t1990\t8")
    job.catch_up()
    assert job.published().isEmpty()
    deliver(UNIGRAM, 2, "a\t1990\t10", "b\t1990\t10", "the\t1990\t980")
    job.catch_up()
    assert_same_rows(job.published().select("w1", "w2"), [("b", "a")])
    deliver(BIGRAM, 3, "a b\t1999\t4")
    catch_up_with_a_crash(job)
    score = brute_force.llr(9, 10, 10, 1000)
    assert_same_rows(job.published(), [("eng", 1990, 1, "a", "b", 9, score)])


def test_arbitrarily_late_redelivery_is_deduplicated_after_restart(
    inbox, deliver, out, catch_up_with_a_crash
):
    job = intake.build_deduplication_job(inbox.stream(BIGRAM), out)
    deliver(BIGRAM, 1, "x", "x", None, None, counted_at=OLD_TIMESTAMP)
    deliver(BIGRAM, 1, "x")
    job.catch_up()
    deliver(BIGRAM, 9, "x", None, "y", counted_at=OLD_TIMESTAMP)
    catch_up_with_a_crash(job)
    expected = [
        (OLD_TIMESTAMP, "x"),
        (OLD_TIMESTAMP, None),
        (OLD_TIMESTAMP, "y"),
        (DST_GAP_TIMESTAMP, "x"),
    ]
    assert_same_rows(job.published().select("counted_at", "value"), expected)


def test_late_record_updates_hourly_window_regardless_of_time_zone(
    inbox, deliver, out, setting, catch_up_with_a_crash
):
    setting("spark.sql.session.timeZone", "America/New_York")
    job = intake.build_feed_health_job(inbox.stream(BIGRAM), out)
    deliver(BIGRAM, 1, "a b\t1990\t5", "")
    job.catch_up()
    deliver(BIGRAM, 7, "a b\t1990\t2", counted_at=DST_GAP_TIMESTAMP.replace(minute=0))
    catch_up_with_a_crash(job)
    assert_same_rows(
        job.published(), [("eng", DST_GAP_TIMESTAMP.replace(minute=0), 3, 1, 7, 1, 7)]
    )


def test_alert_is_cleared_and_raised_again(inbox, deliver, out, catch_up_with_a_crash):
    job = alerts.build_count_alerts_job(
        inbox.stream(UNIGRAM), inbox.stream(BIGRAM), out
    )
    deliver(BIGRAM, 1, "a b\t1990\t5")
    deliver(UNIGRAM, 1, "unpaired\t1990\t-1")
    job.catch_up()
    assert_same_rows(job.published(), [("eng", 1990, "a", 5, 0)])
    deliver(UNIGRAM, 2, "a\t1990\t5")
    catch_up_with_a_crash(job)
    assert job.published().isEmpty()
    deliver(BIGRAM, 3, "a c\t1990\t1")
    job.catch_up()
    assert_same_rows(job.published(), [("eng", 1990, "a", 6, 5)])


def test_new_pair_is_emitted_exactly_once(
    table, inbox, deliver, out, tiny_stop, catch_up_with_a_crash
):
    known_pairs_df = table(
        "corpus string, w1 string, w2 string", [("eng", "a", "b"), ("heb", "c", "d")]
    )
    job = alerts.build_new_pairs_job(
        inbox.stream(BIGRAM), known_pairs_df, tiny_stop, out
    )
    deliver(BIGRAM, 1, "a b\t1990\t5", "b a\t1990\t5", "c d\t1990\t0", "of a\t1990\t5")
    job.catch_up()
    assert_same_rows(job.published(), [("eng", "b", "a")])
    deliver(BIGRAM, 2, "b a\t2000\t1", "c d\t1990\t1")
    catch_up_with_a_crash(job)
    assert_same_rows(job.published(), [("eng", "b", "a"), ("eng", "c", "d")])


def test_batch_does_not_rescan_known_or_emitted_pairs(
    spark, inbox, deliver, out, tiny_stop, monkeypatch
):
    known_pairs_df = spark.range(5000).selectExpr(
        "'eng' AS corpus", "'a' AS w1", "string(id) AS w2"
    )
    alerts.build_new_pairs_job(
        inbox.stream(BIGRAM), known_pairs_df, tiny_stop, out
    ).catch_up()
    deliver(BIGRAM, 1, "a 7\t1990\t5", "a b\t1990\t5")
    job = alerts.build_new_pairs_job(
        inbox.stream(BIGRAM), known_pairs_df, tiny_stop, out
    )
    with monkeypatch.context() as patch:
        patch.delattr(VersionedTable, "_scan")
        [query] = job.start(availableNow=True)
        query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2
    assert_same_rows(job.published(), [("eng", "a", "b")])
