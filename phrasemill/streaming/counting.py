"""Streaming jobs that incrementally update totals, pair counts and the report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasemill.functions.arithmetic import checked_sum
from phrasemill.operators.counts import (
    DECADE_KEY,
    DECADE_PAIR_KEY,
    pair_counts,
    with_decade,
)
from phrasemill.operators.records import parse_pairs, parse_words
from phrasemill.operators.scoring import REPORT_SIZE
from phrasemill.operators.stopwords import drop_stop_bigrams
from phrasemill.plans.refresh import ReportStore
from phrasemill.sources.versioned import KeyedTable
from phrasemill.streaming.jobs import (
    StreamingJob,
    build_aggregate_upsert_job,
    for_each_batch,
    small_state_conf,
    large_state_conf,
)


def build_running_totals_job(
    unigram_records: DataFrame, output_dir: str
) -> StreamingJob:
    """Build a job that upserts per-decade totals into ``output_dir/totals`` after each batch."""
    spark = unigram_records.sparkSession
    schema = "corpus string, decade int, n bigint, records bigint"
    table = KeyedTable(spark, f"{output_dir}/totals", schema, DECADE_KEY)
    totals = (
        with_decade(parse_words(unigram_records))
        .groupBy(*DECADE_KEY)
        .agg(checked_sum("match_count").alias("n"), F.count("*").alias("records"))
    )
    return build_aggregate_upsert_job(table, totals, output_dir, small_state_conf())


def build_pair_counts_job(
    bigram_records: DataFrame, stopwords: DataFrame, output_dir: str
) -> StreamingJob:
    """Build a job that maintains per-decade pair counts in ``output_dir/pair_counts``.

    Pairs containing a stop word are excluded. The sums are kept in the state store, so each batch
    reads and writes only the pairs it contains.
    """
    spark = bigram_records.sparkSession
    schema = (
        "corpus string, decade int, w1 string, w2 string, c12 bigint, last_delivery int"
    )
    table = KeyedTable(spark, f"{output_dir}/pair_counts", schema, DECADE_PAIR_KEY)
    pairs = drop_stop_bigrams(parse_pairs(bigram_records), stopwords)
    counts = pair_counts(pairs, last_delivery=F.max("delivery"))
    return build_aggregate_upsert_job(
        table, counts, output_dir, large_state_conf(spark)
    )


def build_report_job(
    records: DataFrame, stopwords: DataFrame, output_dir: str, k: int = REPORT_SIZE
) -> StreamingJob:
    """Build a job that maintains ``output_dir/report`` from records tagged with ``kind``.

    All counts are stored, not only those of the top-k pairs. A pair may therefore arrive before
    its unigrams, or drop out of the report and re-enter it.
    """
    store = ReportStore(records.sparkSession, output_dir, stopwords, k)
    writer = for_each_batch(records, output_dir, store.apply)
    return StreamingJob(
        store.spark, [writer], lambda: store.report.read().drop("refreshed_by")
    )
