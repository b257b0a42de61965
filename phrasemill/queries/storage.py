"""Queries that build and update persisted tables: typed records, counts, editions and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.analysis.history import collect_pair_histories
from phrasemill.analysis.measures import compute_word_frequencies
from phrasemill.operators.counts import (
    DECADE_KEY,
    DECADE_PAIR_KEY,
    pair_counts,
    with_decade,
)
from phrasemill.operators.records import (
    BIGRAM,
    UNIGRAM,
    delivery_numbers,
    in_deliveries,
    parse_ngrams,
)
from phrasemill.plans.refresh import ReportStore, rebuild_report_with_stop_words
from phrasemill.plans.report_history import HistoryStore
from phrasemill.plans.storage import EditionStore, RecordStore, export_counts
from phrasemill.queries.inputs import (
    load_new_edition,
    load_raw_records,
    load_stop_words,
    load_stored_edition,
)
from phrasemill.runtime.frames import union_all, write_table
from phrasemill.runtime.scratch import new_scratch_path
from phrasemill.sources.sequence_files import read_ngram_records
from phrasemill.sources.tables import read_table


def ingest_ngram_records(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Parse raw records into a typed table and a quarantine table, and return the typed table.

    Rerunning with the same ``out`` only ingests new deliveries.
    """
    store = RecordStore(spark, out or new_scratch_path(spark, "records"))
    store.ingest(load_raw_records(spark, folder))
    return store.typed()


def export_ngram_files(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Export the typed yearly counts as raw SequenceFiles, and return the exported records."""
    words = read_table(spark, folder, "word_years")
    pairs = read_table(spark, folder, "pair_years")
    corpora = export_counts(words, pairs, out or new_scratch_path(spark, "export"))
    exported_dfs = (
        read_ngram_records(spark, path).select(F.lit(kind), F.lit(name), "value")
        for name, corpus in corpora.items()
        for kind, path in ((UNIGRAM, corpus.unigram_path), (BIGRAM, corpus.bigram_path))
    )
    return union_all(spark, exported_dfs, "kind string, corpus string, value string")


def word_decade_counts(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write each word's count and relative frequency per decade, excluding stop words."""
    edition = load_stored_edition(spark, folder)
    counts = compute_word_frequencies(edition.words, edition.stop)
    return write_table(counts, out or new_scratch_path(spark, "word-counts"))


def pair_decade_counts(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write each pair's count and number of distinct years per decade, excluding stop words."""
    # A bitmask with one bit per year of the decade avoids the extra shuffle of a distinct count.
    distinct_year_count = F.expr("bit_count(bit_or(shiftleft(1, year % 10 + 9)))")
    counts = pair_counts(
        load_stored_edition(spark, folder).stop_free_pairs, years=distinct_year_count
    )
    return write_table(counts, out or new_scratch_path(spark, "pair-counts"))


def pack_year_series(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write one row per pair, with arrays of its years and the corresponding counts."""
    histories = collect_pair_histories(load_stored_edition(spark, folder).pairs)
    return write_table(histories, out or new_scratch_path(spark, "year-series"))


def merge_new_edition(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Upsert the new edition's yearly counts into the stored one, and return each key's outcome."""
    store = EditionStore(spark, out or new_scratch_path(spark, "editions"))
    stored_edition = load_stored_edition(spark, folder)
    new_edition = load_new_edition(spark, folder)
    store.merge(stored_edition.words, stored_edition.pairs, "stored")
    store.merge(new_edition.words, new_edition.pairs, "new")
    return store.table.read().drop("earlier_count")


def refresh_changed_decades(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write counts and a report for earlier deliveries, then apply the latest one incrementally.

    Only the decades affected by the latest delivery are rescored, and ``refreshed`` flags their
    rows. Rerunning with the same ``out`` only counts new deliveries.
    """
    records = load_raw_records(spark, folder)
    store = ReportStore(
        spark,
        out or new_scratch_path(spark, "report-store"),
        load_stop_words(spark, folder),
    )
    processed_ids = store.report.deliveries()
    delivery_ids = sorted(
        processed_ids + delivery_numbers(records, besides=processed_ids)
    )
    earlier_ids = delivery_ids[:-1]
    latest_ids = delivery_ids[-1:]
    store.add_deliveries(records, earlier_ids)
    store.add_deliveries(records, latest_ids)
    affected_decades = with_decade(
        parse_ngrams(records.filter(in_deliveries(latest_ids)))
    ).select(*DECADE_KEY)
    refresh_flags = affected_decades.distinct().withColumn("refreshed", F.lit(True))
    report = store.report.read().select(*DECADE_KEY, "rank", "w1", "w2", "llr")
    return report.join(refresh_flags, DECADE_KEY, "left").fillna(False, "refreshed")


def report_history(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of the pair at each report rank, versioned by delivery.

    Rerunning with the same ``out`` only reads new deliveries.
    """
    store = HistoryStore(
        spark, out or new_scratch_path(spark, "history"), load_stop_words(spark, folder)
    )
    store.catch_up(load_raw_records(spark, folder))
    return store.history.read()


def refresh_after_stop_additions(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write all scores, then rebuild the report without the comma and capitalised stop words."""
    out = out or new_scratch_path(spark, "stop-additions")
    edition = load_stored_edition(spark, folder)
    scores = write_table(
        edition.scores().select(*DECADE_PAIR_KEY, "llr"), f"{out}/scores"
    )
    return write_table(
        rebuild_report_with_stop_words(scores, edition.stop), f"{out}/report"
    )
