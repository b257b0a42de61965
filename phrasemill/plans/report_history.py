"""Maintain point-in-time snapshots of the report as of each delivery."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phrasemill.functions.arithmetic import checked_sum
from phrasemill.operators.counts import DECADE_KEY, with_decade
from phrasemill.operators.joins import broadcast_if_small, partition_filter
from phrasemill.operators.records import (
    BIGRAM,
    UNIGRAM,
    delivery_numbers,
    in_deliveries,
    filter_by_kind,
    parse_ngrams,
    split_bigrams,
)
from phrasemill.operators.scoring import REPORT_SIZE
from phrasemill.operators.shortlist import select_strongest_via_shortlist
from phrasemill.operators.stopwords import drop_stop_bigrams
from phrasemill.runtime.scratch import materialize, temporary_tables
from phrasemill.sources.versioned import (
    KeyedTable,
    VersionedTable,
    format_deliveries_label,
)

_SNAPSHOT_KEY = [*DECADE_KEY, "as_of"]


class HistoryStore:
    """Per-delivery counts, report snapshots and an SCD Type 2 ``history`` of each rank.

    Each of the three tables tracks the deliveries it has processed, so an interrupted run can be
    resumed from any point. The stop list and report size must stay the same for the lifetime of a
    store.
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
        pair_ddl = "w1 string, w2 string"
        counts_schema = (
            f"{scope_ddl}, delivery int, kind string, ngram string, c bigint"
        )
        reports_schema = (
            f"{scope_ddl}, as_of int, top array<struct<rank int, {pair_ddl}>>"
        )
        history_schema = (
            f"{scope_ddl}, rank int, from_delivery int, until_delivery int, {pair_ddl}"
        )
        self.counts = VersionedTable(spark, f"{path}/counts", counts_schema, ["decade"])
        self.reports = KeyedTable(
            spark, f"{path}/reports", reports_schema, _SNAPSHOT_KEY
        )
        self.history = VersionedTable(spark, f"{path}/history", history_schema)

    def catch_up(self, records: DataFrame) -> None:
        """Ingest unprocessed deliveries from raw records with a ``kind`` column.

        Deliveries may arrive out of order. A decade is rescored as of each delivery that affects
        it, starting from the earliest new one.
        """
        ingested = self.counts.deliveries()
        if pending := delivery_numbers(records, besides=ingested):
            ingested = sorted(ingested + pending)
            new_records = with_decade(
                parse_ngrams(records.filter(in_deliveries(pending)))
            )
            *key_cols, count_col = self.counts.columns
            new_counts = new_records.groupBy(*key_cols).agg(
                checked_sum("match_count").alias(count_col)
            )
            self.counts.append(
                new_counts, format_deliveries_label(pending), deliveries=ingested
            )
        if pending := set(ingested) - set(self.reports.deliveries()):
            with temporary_tables(self.spark):
                reports = self._reports_since(pending)
                self.reports.upsert(
                    reports, format_deliveries_label(pending), deliveries=ingested
                )
        self.history.replace(
            _compute_rank_intervals(self.reports.read()),
            format_deliveries_label(ingested),
            deliveries=ingested,
        )

    def report_as_of(self, delivery: int) -> DataFrame:
        """Return the ranking as of ``delivery``, inclusive."""
        is_expired = F.nvl(F.col("until_delivery") <= delivery, F.lit(False))
        active_rows = self.history.read().filter(
            (F.col("from_delivery") <= delivery) & ~is_expired
        )
        return active_rows.select(*DECADE_KEY, "rank", "w1", "w2")

    def _reports_since(self, new_deliveries: Collection[int]) -> DataFrame:
        stored_counts = self.counts.read()
        first_new_delivery = materialize(
            stored_counts.filter(in_deliveries(new_deliveries))
            .groupBy(*DECADE_KEY)
            .min("delivery")
        )
        # Roll all earlier deliveries up into each decade's first new delivery.
        counts = (
            stored_counts.filter(partition_filter(first_new_delivery, "decade"))
            .join(
                broadcast_if_small(first_new_delivery.toDF(*DECADE_KEY, "since")),
                DECADE_KEY,
            )
            .withColumn("as_of", F.greatest("delivery", "since"))
        )
        snapshots = materialize(counts.select(*_SNAPSHOT_KEY).distinct())
        words = filter_by_kind(counts, UNIGRAM).withColumnRenamed("ngram", "word")
        pairs = drop_stop_bigrams(
            split_bigrams(filter_by_kind(counts, BIGRAM)), self.stop
        )
        top_pairs = select_strongest_via_shortlist(
            _compute_cumulative_counts(
                pairs, ["w1", "w2"], snapshots
            ).withColumnRenamed("c", "c12"),
            materialize(_compute_cumulative_counts(words, ["word"], snapshots)),
            self.k,
        )
        sorted_pairs = F.sort_array(F.collect_list(F.struct("rank", "w1", "w2"))).alias(
            "top"
        )
        return snapshots.join(
            top_pairs.groupBy(*_SNAPSHOT_KEY).agg(sorted_pairs), _SNAPSHOT_KEY, "left"
        )


def _compute_cumulative_counts(
    counts: DataFrame, ngram_cols: list[str], snapshots: DataFrame
) -> DataFrame:
    """Compute each n-gram's running total, forward-filled across its decade's snapshots.

    Only the incremental counts are shuffled; the forward fill happens afterwards.
    """
    as_of_window = Window.partitionBy(*ngram_cols, *DECADE_KEY).orderBy("as_of")
    decade_snapshots = snapshots.groupBy(*DECADE_KEY).agg(
        F.collect_list("as_of").alias("calendar")
    )
    fill_range_sql = (
        "filter(calendar, at -> at >= as_of AND nvl(at < next_change, true))"
    )
    return (
        counts.withColumn("total", F.sum("c").over(as_of_window))
        .withColumn("next_change", F.lead("as_of").over(as_of_window))
        .join(broadcast_if_small(decade_snapshots), DECADE_KEY)
        .selectExpr(
            *DECADE_KEY,
            f"explode({fill_range_sql}) AS as_of",
            *ngram_cols,
            "total AS c",
        )
    )


def _compute_rank_intervals(reports: DataFrame) -> DataFrame:
    """Merge consecutive snapshots with the same pair at a rank into one row (gaps and islands)."""
    as_of_window = Window.partitionBy(*DECADE_KEY).orderBy("as_of")
    rank_pair_key = [*DECADE_KEY, "rank", "w1", "w2"]
    ranks = reports.select(
        "*",
        F.row_number().over(as_of_window).alias("step"),
        F.lead("as_of").over(as_of_window).alias("next"),
    ).select(*_SNAPSHOT_KEY, "step", "next", F.inline("top"))
    island_id = F.col("step") - F.row_number().over(
        Window.partitionBy(*rank_pair_key).orderBy("as_of")
    )
    bounds = F.min("as_of").alias("from_delivery"), F.max_by("next", "step").alias(
        "until_delivery"
    )
    return (
        ranks.withColumn("run", island_id).groupBy(*rank_pair_key, "run").agg(*bounds)
    )
