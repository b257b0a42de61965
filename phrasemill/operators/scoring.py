"""Score pairs, filter them by consistency and significance, and rank by association strength."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasemill.functions.arithmetic import round_to_six_decimals
from phrasemill.functions.association import (
    scaled_excess_count,
    inconsistency_reason,
    log_likelihood_ratio,
)
from phrasemill.operators.counts import get_decade_scope_columns
from phrasemill.operators.ordering import contenders, top_k, with_position

REPORT_SIZE = 100
STRONG_MIN_COUNT = 5
# -2 * llr is chi-square with one degree of freedom; the critical value at p = 0.001 is 10.828.
STRONG_MAX_LLR = -5.414


def score_llr(counts: DataFrame) -> DataFrame:
    """Add the log-likelihood ratio ``llr``, computed from ``c12``, ``c1``, ``c2`` and ``n``."""
    return counts.withColumn("llr", log_likelihood_ratio())


def filter_consistent_pairs(counts: DataFrame) -> DataFrame:
    """Keep pairs whose ``c12``, ``c1``, ``c2`` and ``n`` are mutually consistent."""
    return counts.filter(inconsistency_reason().isNull())


def filter_attracted_pairs(counts: DataFrame) -> DataFrame:
    """Keep consistent pairs that occur more often than expected by chance."""
    return filter_consistent_pairs(counts).filter(scaled_excess_count() > 0)


def filter_strong_pairs(scores: DataFrame) -> DataFrame:
    """Keep attracted pairs that occur at least five times and are significant at the 0.1% level."""
    return filter_attracted_pairs(
        scores.filter(F.col("c12") >= STRONG_MIN_COUNT)
    ).filter(F.col("llr") <= STRONG_MAX_LLR)


def strength_order() -> list[Column]:
    """Return sort keys for strongest first and NaN last, breaking six-decimal ties by word."""
    return [round_to_six_decimals("llr"), F.col("w1"), F.col("w2")]


def rank_by_strength(scores: DataFrame) -> DataFrame:
    """Add each pair's ``rank`` in its decade and ``top_share``, the rank divided by group size."""
    return with_position(
        scores, get_decade_scope_columns(scores), strength_order()
    ).selectExpr(
        *scores.columns, "position AS rank", "position / group_size AS top_share"
    )


def top_per_decade(
    scores: DataFrame, k: int = REPORT_SIZE, by: Sequence[str] | None = None
) -> DataFrame:
    """Return the ``k`` strongest pairs per decade, or per ``by`` group, with their ``rank``."""
    return top_k(
        scores,
        get_decade_scope_columns(scores) if by is None else by,
        strength_order(),
        k,
    )


def top_k_from_materialized(scores: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Run ``top_per_decade`` with a prefilter to reduce sorting. ``scores`` is scanned twice."""
    candidates = contenders(
        scores,
        get_decade_scope_columns(scores),
        round_to_six_decimals("llr"),
        k,
        ["w1", "w2"],
    )
    return top_per_decade(candidates, k)


def format_report(top_pairs: DataFrame) -> DataFrame:
    """Select the report columns: the scope, ``rank``, ``collocation`` and the unrounded ``llr``."""
    collocation = F.concat_ws(" ", "w1", "w2").alias("collocation")
    return top_pairs.select(
        *get_decade_scope_columns(top_pairs), "rank", collocation, "llr"
    )
