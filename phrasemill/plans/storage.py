"""Ingest raw records into typed tables, export counts as raw records, and merge editions."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.operators.counts import YEAR_KEY, collect_corpus_names, with_decade
from phrasemill.operators.grouping import reduce_by_key
from phrasemill.operators.records import (
    BIGRAM,
    QUARANTINE,
    TYPED,
    UNIGRAM,
    delivery_numbers,
    format_records,
    in_deliveries,
    union_with_kind,
    filter_by_kind,
    route_records,
    filter_valid_rows,
)
from phrasemill.plans.launch import write_raw_corpora
from phrasemill.plans.staged import RawCorpus
from phrasemill.runtime import filesystem
from phrasemill.runtime.session import run_concurrently
from phrasemill.sources.sequence_files import SNAPPY
from phrasemill.sources.versioned import VersionedTable


class RecordStore:
    """A table of raw records, parsed once and routed to typed or quarantine partitions."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "kind string, corpus string, record_key bigint, ngram string, year int, decade int, "
            "match_count bigint, value string, reason string, destination string"
        )
        partition_cols = ["destination", "kind", "corpus", "decade"]
        self.table = VersionedTable(spark, path, schema, partition_by=partition_cols)

    def ingest(self, records: DataFrame) -> None:
        """Append the deliveries that have not been ingested yet, tracked per record ``kind``."""
        metadata = self.table.notes()
        ingested = {kind: metadata.get(kind, []) for kind in (UNIGRAM, BIGRAM)}
        tasks = (
            partial(delivery_numbers, filter_by_kind(records, kind), ingested[kind])
            for kind in ingested
        )
        pending = dict(zip(ingested, run_concurrently(self.table.spark, tasks)))
        if any(pending.values()):
            new_records = (
                filter_by_kind(records, kind).filter(in_deliveries(pending[kind]))
                for kind in ingested
            )
            updated_metadata = {
                kind: sorted(ingested[kind] + pending[kind]) for kind in ingested
            }
            routed = with_decade(route_records(union_with_kind(*new_records)))
            self.table.append(routed, f"load-{uuid.uuid4().hex}", **updated_metadata)

    def typed(self) -> DataFrame:
        """Return the well-formed records. Filters on kind, corpus and decade prune partitions."""
        return self._part(TYPED, "ngram", "year", "decade", "match_count")

    def quarantine(self) -> DataFrame:
        """Return the malformed records with their raw value and rejection ``reason``."""
        return self._part(QUARANTINE, "value", "reason")

    def _part(self, destination: str, *columns: str) -> DataFrame:
        rows = self.table.read().filter(F.col("destination") == destination)
        return rows.select("kind", "corpus", "record_key", *columns)


def export_counts(
    words: DataFrame, pairs: DataFrame, out: str, codec: str | None = SNAPPY
) -> dict[str, RawCorpus]:
    """Export typed yearly counts as raw input for staged runs.

    Rows that would not round-trip are written to ``out/set_aside`` with the rejection reason.
    """
    filesystem.require_absent(words.sparkSession, out)
    formatted = union_with_kind(
        format_records(words)
        .withColumnRenamed("word", "w1")
        .withColumn("w2", F.lit("")),
        format_records(pairs),
    )
    rejected = formatted.filter("reason IS NOT NULL").drop("value")
    # Readers ignore the key, so use the year. A sequential ID would block corpus filter pushdown.
    records = formatted.filter("reason IS NULL").withColumn("record_key", F.col("year"))
    corpora, _ = run_concurrently(
        words.sparkSession,
        [
            lambda: write_raw_corpora(
                records, collect_corpus_names(formatted), out, codec
            ),
            lambda: rejected.write.parquet(f"{out}/set_aside"),
        ],
    )
    return corpora


class EditionStore:
    """Yearly counts with one row per word or pair and year, updated by upserting newer editions.

    Unigrams are stored in ``w1`` with an empty ``w2``. ``outcome`` records how the latest edition
    changed the row, and ``earlier_count`` holds the previous count. An edition updates much of the
    table, so merges rewrite it in full (copy-on-write) and readers have no deltas to apply.
    """

    def __init__(self, spark: SparkSession, path: str):
        key_ddl = "kind string, corpus string, w1 string, w2 string, year int"
        value_ddl = "match_count bigint, outcome string, earlier_count bigint"
        self.table = VersionedTable(spark, path, f"{key_ddl}, {value_ddl}")

    def merge(self, words: DataFrame, pairs: DataFrame, edition: str) -> None:
        """Upsert an edition's aggregated counts over the stored ones, without deleting rows.

        The latest edition can be merged again as it grows, which replaces its previous merge.
        Merging an edition that has been superseded is a no-op. A single aggregation both sums the
        incoming rows and matches them to the stored rows.
        """
        *key_cols, _, _, _ = self.table.columns
        editions = self.table.notes().get("editions", [])
        if edition in editions[:-1]:
            return
        incoming = union_with_kind(
            filter_valid_rows(words).selectExpr(
                *YEAR_KEY, "word AS w1", "'' AS w2", "match_count AS new"
            ),
            filter_valid_rows(pairs).selectExpr(
                *YEAR_KEY, "w1", "w2", "match_count AS new"
            ),
        )
        baseline_col = "earlier_count" if edition in editions else "match_count"
        stored = (
            self.table.read()
            .selectExpr(*key_cols, f"{baseline_col} AS stored")
            .dropna(subset="stored")
        )
        outcome = """CASE WHEN stored IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept'
                          WHEN stored = new THEN 'unchanged' ELSE 'updated' END AS outcome"""
        combined = incoming.unionByName(stored, allowMissingColumns=True)
        merged = reduce_by_key(
            combined, key_cols, new=F.sum("new"), stored=F.max("stored")
        ).selectExpr(
            "*", "nvl(new, stored) AS match_count", outcome, "stored AS earlier_count"
        )
        label = f"{edition}-{uuid.uuid4().hex}"
        self.table.replace(
            merged, label, editions=list(dict.fromkeys([*editions, edition]))
        )
