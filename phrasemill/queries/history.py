"""Time-series queries on how words, pairs and reports change across years and decades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phrasemill.analysis import change, history
from phrasemill.queries.inputs import load_stored_edition


def report_rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find collocations that enter, leave or change rank in the report from decade to decade."""
    return change.compute_rank_changes(load_stored_edition(spark, folder).report())


def strong_pair_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find streaks of consecutive decades in which a pair is a strong collocation."""
    return change.find_strong_pair_streaks(load_stored_edition(spark, folder).scores())


def decade_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the pairwise overlap in strong collocations between the decades of a corpus."""
    return change.compute_decade_overlap(load_stored_edition(spark, folder).scores())


def rising_and_fading_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 100 increases and top 100 decreases in pair frequency, decade over decade."""
    edition = load_stored_edition(spark, folder)
    return change.find_top_frequency_changes(edition.words, edition.stop_free_pairs)


def vocabulary_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words and pairs that appear and disappear in each decade."""
    edition = load_stored_edition(spark, folder)
    return change.compute_vocabulary_turnover(edition.words, edition.pairs)


def word_context_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute word context similarity between successive decades; a drop suggests a new sense."""
    return change.compute_context_shifts(
        load_stored_edition(spark, folder).stop_free_pairs
    )


def pair_frequency_series(spark: SparkSession, folder: str) -> DataFrame:
    """Compute yearly pair frequency per million words, raw and seven-year smoothed, for charts."""
    edition = load_stored_edition(spark, folder)
    return history.compute_frequency_series(edition.words, edition.stop_free_pairs)


def pair_lifespans(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each pair's first and last occurrence, peak, midpoint and longest gap."""
    return history.compute_pair_lifespans(
        load_stored_edition(spark, folder).stop_free_pairs
    )


def pair_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Mann-Kendall trend statistic for each pair's relative frequency."""
    edition = load_stored_edition(spark, folder)
    return history.compute_mann_kendall_trends(edition.words, edition.stop_free_pairs)


def pair_burst_years(spark: SparkSession, folder: str) -> DataFrame:
    """Detect years when a pair's frequency is at least five times its prior ten-year baseline."""
    edition = load_stored_edition(spark, folder)
    return history.detect_burst_years(edition.words, edition.stop_free_pairs)


def pair_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the year of the strongest change point in each frequent pair's usage rate."""
    edition = load_stored_edition(spark, folder)
    return history.detect_change_points(edition.words, edition.stop_free_pairs)
