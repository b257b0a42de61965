"""Alternative association measures and significance tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phrasemill.analysis import measures
from phrasemill.queries.inputs import load_stored_edition


def pair_contingency_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Build each scored pair's 2x2 contingency table, the input to any association measure."""
    return measures.build_contingency_tables(
        load_stored_edition(spark, folder).scores()
    )


def association_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pair's log-likelihood ratio, mutual information, t-score, Dice and chi-square."""
    return measures.compute_association_measures(
        load_stored_edition(spark, folder).scores()
    )


def measure_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each decade's LLR ranking with the count, Dice and mutual information rankings."""
    return measures.compute_llr_rank_agreement(
        load_stored_edition(spark, folder).scores()
    )


def significant_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return all pairs significant at a 1% false discovery rate, instead of a fixed top 100."""
    return measures.find_significant_pairs(load_stored_edition(spark, folder).scores())


def rare_pair_exact_test(spark: SparkSession, folder: str) -> DataFrame:
    """Run Fisher's exact test on positively associated pairs with an expected count below five."""
    return measures.run_fisher_exact_tests(load_stored_edition(spark, folder).scores())
