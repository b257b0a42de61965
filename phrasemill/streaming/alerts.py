"""Streaming alerts for inconsistent counts and previously unseen pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasemill.functions.arithmetic import checked_sum
from phrasemill.operators.counts import PAIR_KEY, YEAR_KEY
from phrasemill.operators.records import parse_pairs, parse_words
from phrasemill.operators.stopwords import drop_stop_bigrams
from phrasemill.runtime import filesystem
from phrasemill.runtime.frames import write_atomically
from phrasemill.runtime.scratch import materialize
from phrasemill.sources.versioned import KeyedTable, VersionedTable
from phrasemill.streaming.jobs import (
    StreamingJob,
    build_aggregate_upsert_job,
    build_append_distinct_job,
    large_state_conf,
)

_WORD_YEAR_KEY = [*YEAR_KEY, "word"]


def build_count_alerts_job(
    unigram_records: DataFrame, bigram_records: DataFrame, output_dir: str
) -> StreamingJob:
    """Build a job that maintains count consistency alerts in ``output_dir/alerts``.

    A word is flagged when the pairs it begins in a year sum to more than its unigram count.
    Both streams feed one aggregation per word and year, so their arrival order does not matter.
    An alert is deleted as soon as the unigram count catches up.
    """
    spark = unigram_records.sparkSession
    schema = "corpus string, year int, word string, pair_sum bigint, word_count bigint"
    table = KeyedTable(spark, f"{output_dir}/alerts", schema, _WORD_YEAR_KEY)

    def update_alerts(batch_df: DataFrame, label: str) -> None:
        statuses = materialize(
            batch_df.withColumn("open", F.expr("paired AND pair_sum > word_count"))
        )
        resolved = table.read().join(
            statuses.filter("NOT open"), _WORD_YEAR_KEY, "left_semi"
        )
        table.upsert(statuses.filter("open"), label, remove=resolved)

    bigram_counts = parse_pairs(bigram_records).selectExpr(
        *YEAR_KEY,
        "w1 AS word",
        "true AS paired",
        "match_count AS in_pairs",
        "0L AS alone",
    )
    unigram_counts = parse_words(unigram_records).selectExpr(
        *_WORD_YEAR_KEY, "false", "0L", "match_count"
    )
    totals = (
        bigram_counts.union(unigram_counts)
        .groupBy(*_WORD_YEAR_KEY)
        .agg(
            F.bool_or("paired").alias("paired"),
            checked_sum("in_pairs").alias("pair_sum"),
            checked_sum("alone").alias("word_count"),
        )
    )
    return build_aggregate_upsert_job(
        table, totals, output_dir, large_state_conf(spark), update_alerts
    )


def build_new_pairs_job(
    bigram_records: DataFrame,
    known_pairs: DataFrame,
    stopwords: DataFrame,
    output_dir: str,
) -> StreamingJob:
    """Build a job that appends pairs missing from ``known_pairs`` to ``output_dir/new_pairs``.

    Pairs containing a stop word are excluded. Each pair is emitted once, in the first batch where
    it has a positive count. The known pairs seed the state store on the job's first run, so later
    batches do not reread them.
    """
    spark = bigram_records.sparkSession
    seed_path = f"{output_dir}/known_pairs"
    table = VersionedTable(
        spark, f"{output_dir}/new_pairs", "corpus string, w1 string, w2 string"
    )
    if not filesystem.exists(spark, seed_path):
        seed_pairs = drop_stop_bigrams(
            known_pairs.select(*PAIR_KEY), stopwords
        ).distinct()
        write_atomically(seed_pairs, seed_path, via=output_dir)
    observed_pairs = drop_stop_bigrams(parse_pairs(bigram_records), stopwords).filter(
        "match_count > 0"
    )
    seed_stream = spark.readStream.schema(table.schema).parquet(seed_path)
    return build_append_distinct_job(
        table, observed_pairs, output_dir, known=seed_stream
    )
