"""Find the exact top-k pairs per decade without joining or sorting the long tail.

A pair's counts bound its score. An attracted pair is strongest when its words never occur apart,
so the pair count bounds it. A repelled pair is strongest when it never occurs, so the word counts
bound it. Only frequent pairs and pairs of two very common words are therefore scored. Both
thresholds are fractions of the decade total, so the shortlist does not grow with the corpus.

A decade's result is *verified* if its k-th entry is stronger than the bound on all pruned pairs.
Unverified decades fall back to scoring every pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasemill.functions.arithmetic import checked_sum
from phrasemill.functions.association import log_likelihood_ratio
from phrasemill.operators.counts import (
    attach_first_count,
    join_marginal_counts,
    attach_second_count,
    get_scope_columns,
)
from phrasemill.operators.joins import broadcast_if_small, fits_broadcast
from phrasemill.operators.scoring import REPORT_SIZE, score_llr, top_per_decade
from phrasemill.operators.stopwords import flag_stop_words
from phrasemill.runtime.scratch import materialize

# For a top-k query, a pair is frequent above one in 3000 * k tokens, and a word is common above one
# in 100 * k. These thresholds affect only performance, never the result.
FREQUENT_PAIR_ONE_IN = 3000
COMMON_WORD_ONE_IN = 100


def select_strongest_pairs(
    counts: DataFrame, sums: DataFrame, k: int = REPORT_SIZE
) -> DataFrame:
    """Return the ``k`` strongest pairs per scope, with marginal counts, ``llr`` and ``rank``.

    ``counts`` holds the pair counts, and ``sums`` comes from ``materialize_word_sums``. Small
    inputs are scored without pruning.
    """
    if fits_broadcast(counts) and fits_broadcast(sums):
        return strongest_of_all(counts, sums, k)
    return select_strongest_via_shortlist(counts, sums, k)


def strongest_of_all(counts: DataFrame, sums: DataFrame, k: int) -> DataFrame:
    """Select the ``k`` strongest pairs per scope by scoring every pair."""
    return top_per_decade(
        score_llr(join_marginal_counts(counts, sums)), k, get_scope_columns(sums)
    )


def select_strongest_via_shortlist(
    counts: DataFrame, sums: DataFrame, k: int
) -> DataFrame:
    """Select the ``k`` strongest pairs from the shortlist, fully rescoring unverified scopes."""
    scope_cols = get_scope_columns(sums)
    bounds = materialize(_compute_pruning_bounds(sums, k))
    top_pairs = materialize(
        top_per_decade(_score_shortlist(counts, sums, bounds), k, scope_cols)
    )
    unverified_scopes = (
        bounds.join(
            top_pairs.filter(F.col("rank") == k).select(*scope_cols, "llr"),
            scope_cols,
            "left",
        )
        .filter("rare_up_to > 0 AND (llr IS NULL OR llr >= strongest_left_out)")
        .select(*scope_cols)
    )
    if unverified_scopes.isEmpty():
        return top_pairs
    unverified_scopes = broadcast_if_small(unverified_scopes)
    counts, sums = (
        df.join(unverified_scopes, scope_cols, "left_semi") for df in (counts, sums)
    )
    recomputed = strongest_of_all(counts, materialize(sums), k)
    return (
        top_pairs.join(unverified_scopes, scope_cols, "left_anti")
        .unionByName(recomputed)
        .select(*top_pairs.columns)
    )


def _compute_pruning_bounds(sums: DataFrame, k: int) -> DataFrame:
    """Compute each scope's count thresholds and the strongest score a pruned pair could have.

    Nothing is pruned from a scope so small that ``rare_up_to`` is not positive.
    """
    attraction_bound = log_likelihood_ratio(
        "rare_up_to", "rare_up_to", "rare_up_to", "n"
    )
    repulsion_bound = log_likelihood_ratio(F.lit(0), "uncommon_up_to", "commonest", "n")
    unbounded = F.lit(float("-inf"))
    bound = F.when(
        F.expr("commonest < n - uncommon_up_to"),
        F.least(attraction_bound, repulsion_bound),
    )
    return (
        sums.groupBy(*get_scope_columns(sums))
        .agg(checked_sum("c").alias("n"), F.max("c").alias("commonest"))
        .withColumn("rare_up_to", F.expr(f"n div {FREQUENT_PAIR_ONE_IN * k}"))
        .withColumn("uncommon_up_to", F.expr(f"n div {COMMON_WORD_ONE_IN * k}"))
        # The 0.1% safety margin far exceeds any rounding error in a score.
        .withColumn("strongest_left_out", F.coalesce(bound * 1.001, unbounded))
    )


def _score_shortlist(
    counts: DataFrame, sums: DataFrame, bounds: DataFrame
) -> DataFrame:
    scope_cols = get_scope_columns(sums)
    bounds = broadcast_if_small(bounds)
    # Rare words can be pruned: a frequent pair containing one has inconsistent counts, so it scores
    # NaN and sorts last.
    candidate_words = materialize(
        sums.join(bounds, scope_cols).filter("c > rare_up_to")
    )
    common_words = candidate_words.filter(
        "rare_up_to > 0 AND c > uncommon_up_to"
    ).select("word")
    shortlist = (
        flag_stop_words(counts, common_words, first_common="w1", second_common="w2")
        .join(bounds, scope_cols)
        .filter("rare_up_to <= 0 OR c12 > rare_up_to OR first_common AND second_common")
    )
    marginals = candidate_words.select(*sums.columns)
    with_marginals = attach_second_count(
        attach_first_count(shortlist, marginals), marginals
    )
    return score_llr(with_marginals.select(*counts.columns, "c1", "c2", "n"))
