"""Refresh a report incrementally without reprocessing its source records."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.functions.arithmetic import checked_sum
from phrasemill.functions.text import ascii_lower
from phrasemill.operators.counts import DECADE_KEY, DECADE_PAIR_KEY, with_decade
from phrasemill.operators.joins import (
    broadcast_if_small,
    materialize_if_large,
    partition_filter,
)
from phrasemill.operators.records import (
    BIGRAM,
    UNIGRAM,
    in_deliveries,
    filter_by_kind,
    parse_ngrams,
    split_bigrams,
)
from phrasemill.operators.scoring import REPORT_SIZE, top_k_from_materialized
from phrasemill.operators.shortlist import select_strongest_pairs
from phrasemill.operators.stopwords import drop_stop_bigrams
from phrasemill.runtime.scratch import materialize, release
from phrasemill.runtime.session import run_concurrently
from phrasemill.sources.versioned import CountTable, KeyedTable, format_deliveries_label

_REPORT_KEY = [*DECADE_KEY, "rank"]


class ReportStore:
    """Per-decade word and pair counts and their report, updated incrementally per delivery.

    The stop list and report size must stay the same for the lifetime of a store.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stop_words: DataFrame,
        k: int = REPORT_SIZE,
    ):
        self.spark = spark
        self.stop = stop_words
        self.k = k
        scope_ddl = "corpus string, decade int"
        pair_ddl = "w1 string, w2 string, c12 bigint"
        self.words = CountTable(
            spark,
            f"{path}/word_counts",
            f"{scope_ddl}, word string, c bigint",
            ["decade"],
        )
        self.pairs = CountTable(
            spark, f"{path}/pair_counts", f"{scope_ddl}, {pair_ddl}", ["decade"]
        )
        self.report = KeyedTable(
            spark,
            f"{path}/report",
            f"{scope_ddl}, rank int, {pair_ddl}, llr double, refreshed_by string",
            _REPORT_KEY,
        )

    def add_deliveries(self, records: DataFrame, deliveries: Collection[int]) -> None:
        """Call ``apply`` for the given ``deliveries``, skipping those already processed."""
        if pending := set(deliveries) - set(self.report.deliveries()):
            self.apply(
                records.filter(in_deliveries(pending)),
                format_deliveries_label(pending),
                pending,
            )

    def apply(
        self, records: DataFrame, label: str, deliveries: Collection[int] = ()
    ) -> None:
        """Add raw records with a ``kind`` column and rescore the affected decades.

        Any new word changes ``n`` and therefore every score in its decade, so a decade is the
        smallest unit of recomputation. The report is committed last, which makes this idempotent:
        retrying a label completes an interrupted update and is otherwise a no-op. Each table also
        tracks the ``deliveries`` it has counted and skips them even under a different label.
        """
        if self.report.has(label):
            return
        counted_in_words = in_deliveries(
            set(deliveries).intersection(self.words.deliveries())
        )
        counted_in_pairs = in_deliveries(
            set(deliveries).intersection(self.pairs.deliveries())
        )
        is_counted = F.when(F.col("kind") == UNIGRAM, counted_in_words).otherwise(
            counted_in_pairs
        )
        batch_counts = materialize(
            with_decade(parse_ngrams(records))
            .groupBy("kind", *DECADE_KEY, "ngram", is_counted.alias("counted"))
            .agg(checked_sum("match_count").alias("c"))
        )
        new_counts = batch_counts.filter("NOT counted")
        words = filter_by_kind(new_counts, UNIGRAM).withColumnRenamed("ngram", "word")
        pairs = split_bigrams(filter_by_kind(new_counts, BIGRAM)).withColumnRenamed(
            "c", "c12"
        )
        rows_by_table = {
            self.words: words,
            self.pairs: drop_stop_bigrams(pairs, self.stop),
        }
        run_concurrently(
            self.spark,
            [
                partial(
                    table.append, rows, label, deliveries=table.deliveries(deliveries)
                )
                for table, rows in rows_by_table.items()
            ],
        )
        self._rescore(batch_counts, label, deliveries)
        release(batch_counts)

    def _rescore(
        self, batch_counts: DataFrame, label: str, deliveries: Collection[int]
    ) -> None:
        partition_predicate = partition_filter(batch_counts, "decade")
        affected_decades = broadcast_if_small(
            batch_counts.select(*DECADE_KEY).distinct()
        )

        def filter_affected(df: DataFrame) -> DataFrame:
            return df.filter(partition_predicate).join(
                affected_decades, DECADE_KEY, "left_semi"
            )

        word_counts = materialize_if_large(filter_affected(self.words.read()))
        top_pairs = materialize(
            select_strongest_pairs(
                filter_affected(self.pairs.read()), word_counts, self.k
            )
        )
        stale_rows = filter_affected(self.report.read()).join(
            top_pairs, _REPORT_KEY, "left_anti"
        )
        refreshed = top_pairs.withColumn("refreshed_by", F.lit(label))
        self.report.upsert(
            refreshed, label, stale_rows, deliveries=self.report.deliveries(deliveries)
        )


def rebuild_report_with_stop_words(
    scores: DataFrame,
    stop_words: DataFrame,
    extra_stop_words: Sequence[str] = (",",),
    k: int = REPORT_SIZE,
) -> DataFrame:
    """Rebuild the report from stored scores, excluding extra and capitalised stop words.

    Scores are unchanged because ``n`` includes stop words. ``previous_rank`` is the pair's rank in
    the original report.
    """
    lowercased = scores.filter(
        ~F.col("w1").isin(*extra_stop_words) & ~F.col("w2").isin(*extra_stop_words)
    ).select(
        F.struct("*").alias("score"),
        ascii_lower("w1").alias("w1"),
        ascii_lower("w2").alias("w2"),
    )
    filtered_scores = drop_stop_bigrams(lowercased, stop_words).select("score.*")
    previous_ranks = top_k_from_materialized(scores, k).selectExpr(
        *DECADE_PAIR_KEY, "rank AS previous_rank"
    )
    return (
        top_k_from_materialized(filtered_scores, k)
        .join(previous_ranks, DECADE_PAIR_KEY, "left")
        .select(*DECADE_KEY, "rank", "w1", "w2", "llr", "previous_rank")
    )
