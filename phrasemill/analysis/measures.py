"""Association measures other than the log-likelihood ratio (LLR), and significance tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasemill.functions import association
from phrasemill.functions.arithmetic import (
    cross_product_difference,
    round_to_six_decimals,
)
from phrasemill.functions.distributions import chi_square_p_value, log_fisher_p_value
from phrasemill.operators.counts import (
    DECADE_KEY,
    DECADE_PAIR_KEY,
    attach_total,
    materialize_word_sums,
    compute_scope_totals,
)
from phrasemill.operators.joins import lookup_join
from phrasemill.operators.ordering import (
    contenders,
    top_k,
    with_position,
    with_reverse_running_min,
    with_running_sums,
)
from phrasemill.operators.scoring import (
    REPORT_SIZE,
    filter_attracted_pairs,
    filter_consistent_pairs,
)
from phrasemill.operators.stopwords import drop_stop_unigrams
from phrasemill.runtime.scratch import materialize

RANKING_MEASURES = ("llr", "count", "dice", "pmi")


def compute_word_frequencies(words: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return the count and ``share`` of the decade total for each non-stop word with a positive count."""
    sums = materialize_word_sums(words)
    counts = attach_total(
        drop_stop_unigrams(sums.filter("c > 0"), stopwords), compute_scope_totals(sums)
    )
    return counts.selectExpr(
        *DECADE_KEY, "word", "c", "if(n > 0, c / n, NULL) AS share"
    )


def build_contingency_tables(scores: DataFrame) -> DataFrame:
    """Return each pair's four counts, remaining 2x2 contingency table cells and expected count."""
    return scores.selectExpr(
        *DECADE_PAIR_KEY,
        "c12",
        "c1",
        "c2",
        "n",
        "c1 - c12 AS first_only",
        "c2 - c12 AS second_only",
        "(n - c1) - (c2 - c12) AS neither",
    ).withColumn("expected", association.expected_count())


def compute_association_measures(scores: DataFrame) -> DataFrame:
    """Compute the standard association measures for consistent pairs with a positive count."""
    return filter_consistent_pairs(scores.filter("c12 > 0")).select(
        *DECADE_PAIR_KEY,
        "llr",
        association.pmi().alias("pmi"),
        association.normalised_pmi().alias("npmi"),
        association.t_score().alias("t_score"),
        association.dice().alias("dice"),
        association.chi_square().alias("chi_square"),
    )


def ranking_measure_columns() -> list[Column]:
    """Return the ``RANKING_MEASURES`` for positively associated pairs as doubles; higher is stronger."""
    return [
        round_to_six_decimals(-F.col("llr")).alias("llr"),
        F.col("c12").cast("double").alias("count"),
        association.dice().alias("dice"),
        round_to_six_decimals(association.pmi()).alias("pmi"),
    ]


def compute_llr_rank_agreement(scores: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Compare each measure's ranking of a decade's positively associated pairs with the LLR ranking.

    ``spearman`` is the exact rank correlation over all pairs, and ``shared_top`` is the overlap of
    the two top ``k`` lists. Only the LLR ranks are joined back to the pairs, because the covariance
    needs just their sum over each group of pairs tied on the other measure.
    """
    measure_values = materialize(
        filter_attracted_pairs(scores).select(
            *DECADE_PAIR_KEY, *ranking_measure_columns()
        )
    )
    group_sizes = measure_values.groupBy(*DECADE_KEY).agg(F.count("*").alias("n"))
    measure_key = [*DECADE_KEY, "measure"]

    llr_key = ["llr", *DECADE_KEY]
    llr_ties = measure_values.groupBy(*llr_key).agg(F.count("*").alias("ties"))
    llr_ranks = materialize(
        _compute_centered_ranks(llr_ties, group_sizes, DECADE_KEY, "llr").select(
            *llr_key, "ties", "rank"
        )
    )
    ranked = lookup_join(
        measure_values,
        llr_ranks.drop("ties"),
        llr_key,
        ["w1", "w2"],
        llr_ranks.drop("rank"),
    )
    measure_ties = (
        ranked.unpivot(
            [*DECADE_KEY, "rank"], list(RANKING_MEASURES[1:]), "measure", "value"
        )
        .groupBy(*measure_key, "value")
        .agg(
            F.count("*").alias("ties"),
            F.sum("rank").alias("base_sum"),
            F.expr("sum(rank * rank) AS base_squares"),
        )
    )
    denominator = "sqrt(sum(ties * rank * rank) * sum(base_squares))"
    correlations = (
        _compute_centered_ranks(measure_ties, group_sizes, measure_key, "value")
        .groupBy(*measure_key)
        .agg(
            F.sum("ties").alias("pairs"),
            F.expr(f"try_divide(sum(rank * base_sum), {denominator}) AS spearman"),
        )
    )
    return correlations.join(
        _compute_top_k_overlap(measure_values, k), measure_key, "left"
    ).fillna(0, "shared_top")


def _compute_centered_ranks(
    tie_counts: DataFrame, group_sizes: DataFrame, keys: list[str], value: str
) -> DataFrame:
    """Add each distinct value's ``rank``: the average rank of its ``ties`` minus the overall mean rank."""
    cumulative = with_running_sums(
        with_position(tie_counts, keys, [value]), keys, {"reached": "ties"}
    )
    return attach_total(cumulative, group_sizes).withColumn(
        "rank", F.expr("reached - (ties + n) / 2")
    )


def _compute_top_k_overlap(measure_values: DataFrame, k: int) -> DataFrame:
    unpivoted = measure_values.unpivot(
        DECADE_PAIR_KEY, list(RANKING_MEASURES), "measure", "value"
    )
    group_keys = ["measure", *DECADE_KEY]
    sort_key = -F.col("value")
    candidates = contenders(unpivoted, group_keys, sort_key, k, ["w1", "w2"])
    return (
        top_k(candidates, group_keys, [sort_key, "w1", "w2"], k)
        .groupBy(*DECADE_PAIR_KEY)
        .agg(F.collect_list("measure").alias("measures"))
        .filter(F.array_contains("measures", "llr"))
        .select(*DECADE_KEY, F.explode("measures").alias("measure"))
        .groupBy(*DECADE_KEY, "measure")
        .agg(F.count("*").cast("int").alias("shared_top"))
    )


def find_significant_pairs(
    scores: DataFrame, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Find the pairs that are significant under the Benjamini-Hochberg procedure, per decade.

    A q-value is never below its p-value, so pairs whose p-value exceeds the false discovery rate
    count toward the number of tests but are filtered out before the sort.
    """
    p_values = materialize(
        filter_consistent_pairs(scores)
        .select(*DECADE_PAIR_KEY, "llr")
        .withColumn("p_value", chi_square_p_value(-2 * F.col("llr")))
    )
    test_counts = p_values.groupBy(*DECADE_KEY).agg(F.count("*").alias("n"))
    candidates = p_values.filter(F.col("p_value") <= false_discovery_rate)
    adjusted = attach_total(
        with_position(candidates, DECADE_KEY, ["p_value", "w1", "w2"]), test_counts
    )
    adjusted = adjusted.withColumn("adjusted", F.expr("p_value * n / position"))
    return (
        with_reverse_running_min(adjusted, DECADE_KEY, {"q_value": "adjusted"})
        .filter(F.col("q_value") <= false_discovery_rate)
        .select(*DECADE_PAIR_KEY, "llr", "p_value", "q_value")
    )


def run_fisher_exact_tests(scores: DataFrame, max_expected: int = 5) -> DataFrame:
    """Run Fisher's exact test on positively associated pairs too rare for the LLR approximation."""
    rare_pairs = filter_attracted_pairs(scores).filter(
        cross_product_difference("c1", "c2", F.lit(max_expected), "n") < 0
    )
    return rare_pairs.select(
        *DECADE_PAIR_KEY, "c12", log_fisher_p_value(max_expected).alias("log_p")
    )
