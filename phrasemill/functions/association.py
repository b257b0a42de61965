"""Association measures from pair count ``c12``, word counts ``c1`` and ``c2``, and total ``n``.

Functions that take no arguments read the columns with those four names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from phrasemill.functions import ColumnOrName, as_column
from phrasemill.functions.arithmetic import cross_product_difference


def log_likelihood_ratio(
    c12: ColumnOrName = "c12",
    c1: ColumnOrName = "c1",
    c2: ColumnOrName = "c2",
    n: ColumnOrName = "n",
) -> Column:
    """Compute the log-likelihood ratio for the null hypothesis that w2 is independent of w1.

    This is ln(lambda) from Dunning (1993), not -2 ln(lambda): it is at most 0, and lower values
    mean stronger association. The test is two-sided, so negatively associated pairs also score.
    Returns NaN, never null, if the counts imply a probability that is undefined or outside [0, 1].
    """
    c12, c1, c2, n = map(as_column, (c12, c1, c2, n))
    w2_without_w1, non_w1_count = c2 - c12, n - c1
    overall_rate = F.try_divide(c2, n)
    log_ratio = (
        _log_likelihood(c12, c1, overall_rate)
        + _log_likelihood(w2_without_w1, non_w1_count, overall_rate)
        - _log_likelihood(c12, c1, F.try_divide(c12, c1))
        - _log_likelihood(
            w2_without_w1, non_w1_count, F.try_divide(w2_without_w1, non_w1_count)
        )
    )
    return F.coalesce(log_ratio, F.lit(float("nan")))


def _log_likelihood(successes: Column, trials: Column, rate: Column) -> Column:
    """Compute the binomial log-likelihood: 0 if ``rate`` is 0 or 1, null if outside [0, 1]."""
    log_likelihood = successes * F.log(rate) + (trials - successes) * F.log(1 - rate)
    return F.when((rate == 0) | (rate == 1), 0.0).otherwise(log_likelihood)


def inconsistency_reason() -> Column:
    """Return a reason code if the four counts are mutually inconsistent, otherwise null."""
    return F.expr("""CASE WHEN c12 < 0 THEN 'negative_pair'
                WHEN c12 > c1 THEN 'above_first_word'
                WHEN c12 > c2 THEN 'above_second_word'
                WHEN c1 >= n OR c2 >= n THEN 'word_fills_decade'
                WHEN c2 - c12 > n - c1 THEN 'above_total' END""")


def scaled_excess_count() -> Column:
    """Compute ``c12 * n - c1 * c2``, whose sign gives the direction of the association."""
    return cross_product_difference("c12", "n", "c1", "c2")


def expected_count() -> Column:
    """Compute the expected pair count under independence, or null for an empty corpus."""
    return F.expr("try_divide(double(c1) * c2, n)")


def lift() -> Column:
    """Compute the ratio of observed to expected count."""
    return F.expr("(double(c12) * n) / (double(c1) * c2)")


def pmi() -> Column:
    """Compute pointwise mutual information, in bits."""
    return F.log2(lift())


def normalised_pmi() -> Column:
    """Compute pointwise mutual information scaled to [-1, 1] (Bouma, 2009)."""
    return pmi() / F.expr("log2(n / c12)")


def t_score() -> Column:
    """Compute the observed count minus the expected count, in standard errors."""
    return (F.col("c12") - expected_count()) / F.sqrt("c12")


def dice() -> Column:
    """Compute the Dice coefficient, the harmonic mean of ``c12 / c1`` and ``c12 / c2``."""
    return F.expr("2 * double(c12) / (double(c1) + c2)")


def chi_square() -> Column:
    """Compute Pearson's chi-square for the 2x2 contingency table, without continuity correction."""
    return (
        F.col("n")
        * F.pow(scaled_excess_count(), 2)
        / F.expr("double(c1) * c2 * (n - c1) * (n - c2)")
    )
