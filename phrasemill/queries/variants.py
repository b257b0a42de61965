"""Variants of the collocation report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phrasemill.analysis import variants
from phrasemill.queries.inputs import load_stored_edition


def folded_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Build the report after applying case and Unicode normalisation to words."""
    edition = load_stored_edition(spark, folder)
    return variants.build_normalized_report(edition.words, edition.pairs, edition.stop)


def attracted_and_repelled_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most positively and 100 most negatively associated pairs per decade."""
    return variants.build_report_by_direction(
        load_stored_edition(spark, folder).scores()
    )


def own_language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Build the report with only each corpus's own stop list, to show what other lists remove."""
    edition = load_stored_edition(spark, folder)
    return variants.build_per_language_report(
        edition.words, edition.pairs, edition.stop
    )


def all_time_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 collocations per corpus across all years."""
    edition = load_stored_edition(spark, folder)
    return variants.build_all_time_report(edition.words, edition.pairs, edition.stop)


def sliding_window_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Build a report for each sliding ten-year window, to avoid depending on decade boundaries."""
    edition = load_stored_edition(spark, folder)
    return variants.build_sliding_window_report(
        edition.words, edition.pairs, edition.stop
    )


def widespread_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Build the report excluding pairs whose occurrences are concentrated in a few books."""
    edition = load_stored_edition(spark, folder)
    return variants.build_dispersion_filtered_report(
        edition.words, edition.pairs, edition.stop
    )


def pairs_only_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Build the report from pair counts alone, for a corpus that has no unigram input."""
    edition = load_stored_edition(spark, folder)
    return variants.build_pairs_only_report(edition.pairs, edition.stop)


def decade_signature_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each decade's 100 most distinctive pairs relative to all other decades."""
    edition = load_stored_edition(spark, folder)
    return variants.find_distinctive_pairs_by_decade(
        edition.words, edition.pairs, edition.stop
    )
