"""Data quality checks for the inputs, the stop lists and the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phrasemill.analysis import audit, tuning
from phrasemill.analysis.change import compare_reports
from phrasemill.analysis.judgments import (
    select_labeled_examples,
    compute_precision_at_k,
)
from phrasemill.operators.records import find_invalid_records
from phrasemill.queries.inputs import (
    load_new_edition,
    load_raw_records,
    load_reader_labels,
    load_stored_edition,
)
from phrasemill.sources.stop_lists import all_marks, stopwords_of
from phrasemill.sources.tables import read_table


def validate_ngram_records(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Return invalid raw records with rejection reasons. ``strict`` fails on a malformed number."""
    invalid_records = find_invalid_records(load_raw_records(spark, folder), strict)
    return invalid_records.select(
        "kind", "corpus", "record_key", "value", "reason", "fatal"
    )


def pair_drop_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw bigram records dropped at each pipeline step, and those reaching the report."""
    edition = load_new_edition(spark, folder)
    records = read_table(spark, folder, "bigram_records")
    return audit.count_record_outcomes(edition.words, records, edition.stop)


def orphan_words(spark: SparkSession, folder: str) -> DataFrame:
    """Report words without a positive count in a decade, and the pairs dropped as a result."""
    edition = load_stored_edition(spark, folder)
    return audit.find_words_without_counts(edition.words, edition.pairs, edition.stop)


def inconsistent_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return scored pairs whose four counts are mutually inconsistent, with the reason."""
    return audit.find_inconsistent_pairs(load_stored_edition(spark, folder).scores())


def word_margin_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each word's count per decade that is covered by its pair counts."""
    edition = load_stored_edition(spark, folder)
    return audit.compute_marginal_coverage(edition.words, edition.pairs)


def repeated_count_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate (pair, year) keys and how much exact duplicate rows inflate their counts."""
    return audit.find_duplicate_keys(load_stored_edition(spark, folder).pairs)


def corpus_size_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up each corpus's size, vocabulary and stop word share by year, by decade and overall."""
    edition = load_stored_edition(spark, folder)
    return audit.profile_corpus(edition.words, edition.stop)


def stop_word_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much pair data each stop word filters out of each corpus."""
    edition = load_stored_edition(spark, folder)
    return tuning.compute_stop_word_impact(edition.pairs, edition.stop)


def stop_word_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 non-stop words in each corpus that pair with the most distinct words."""
    edition = load_stored_edition(spark, folder)
    return tuning.find_stop_word_candidates(
        edition.pairs, edition.report(), edition.stop
    )


def pair_frequency_spectrum(spark: SparkSession, folder: str) -> DataFrame:
    """Count the pairs and report rows retained at each possible minimum count threshold."""
    return tuning.compute_frequency_spectrum(
        load_stored_edition(spark, folder).scores()
    )


def builtin_stop_marks(spark: SparkSession, folder: str) -> DataFrame:
    """List each corpus's punctuation and symbols, flagging those missing from its stop lists."""
    edition = load_stored_edition(spark, folder)
    punctuation = stopwords_of(spark, all_marks())
    return tuning.compute_punctuation_usage(
        edition.words, edition.pairs, punctuation, edition.stop
    )


def report_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten good and ten bad pairs reported most often, as examples for a write-up."""
    return select_labeled_examples(
        load_stored_edition(spark, folder).report(), load_reader_labels(spark, folder)
    )


def report_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision at 10, 50 and 100 for each decade's report against reader labels."""
    return compute_precision_at_k(
        load_stored_edition(spark, folder).report(), load_reader_labels(spark, folder)
    )


def edition_report_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the stored and new editions' reports, returning added, removed and re-ranked pairs."""
    stored_edition = load_stored_edition(spark, folder)
    new_edition = load_new_edition(spark, folder)
    return compare_reports(stored_edition.report(), new_edition.report())
