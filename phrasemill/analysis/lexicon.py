"""Per-word collocation analyses and multiword expressions built from collocations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasemill.functions.arithmetic import (
    checked_sum,
    round_to_six_decimals,
    sum_where,
)
from phrasemill.operators.counts import (
    DECADE_KEY,
    DECADE_PAIR_KEY,
    symmetrize_pairs,
    pair_counts,
    with_decade,
)
from phrasemill.operators.joins import materialize_if_large
from phrasemill.operators.ordering import top_k
from phrasemill.operators.scoring import (
    REPORT_SIZE,
    filter_attracted_pairs,
    strength_order,
    filter_strong_pairs,
)
from phrasemill.operators.stopwords import drop_stop_bigrams

_WORD_SIDE_KEYS = [*DECADE_KEY, "side", "word"]


def build_collocation_dictionary(scores: DataFrame, k: int = 5) -> DataFrame:
    """Return each word's top ``k`` positively associated collocates per side and decade."""
    entries = symmetrize_pairs(filter_attracted_pairs(scores))
    return top_k(
        entries, _WORD_SIDE_KEYS, [round_to_six_decimals("llr"), "collocate"], k
    ).select(*DECADE_KEY, "word", "side", "rank", "collocate", "c12", "llr")


def find_fixed_expressions(scores: DataFrame) -> DataFrame:
    """Find the strong pairs whose words are each other's strongest collocate."""
    top_collocates = top_k(
        symmetrize_pairs(filter_strong_pairs(scores)),
        _WORD_SIDE_KEYS,
        strength_order(),
        1,
    )
    return (
        top_collocates.groupBy(*DECADE_PAIR_KEY)
        .agg(
            F.count("*").alias("sides"),
            F.max("llr").alias("llr"),
            F.expr("max(c12 / c1) AS forward_share"),
            F.expr("max(c12 / c2) AS backward_share"),
        )
        .filter("sides = 2")
        .drop("sides")
    )


def compute_word_order_preferences(pairs: DataFrame, stopwords: DataFrame) -> DataFrame:
    """For word pairs that occur in both orders, return the dominant order and its share.

    Both orders are aggregated under one canonical key, which avoids a self-join.
    """
    is_ascending = F.col("w1") < F.col("w2")
    return (
        with_decade(drop_stop_bigrams(pairs, stopwords))
        .filter("w1 <> w2")
        .groupBy(
            *DECADE_KEY, F.expr("least(w1, w2) AS a"), F.expr("greatest(w1, w2) AS b")
        )
        .agg(
            sum_where(is_ascending, "match_count").alias("ab"),
            sum_where(~is_ascending, "match_count").alias("ba"),
        )
        .filter("ab > 0 AND ba > 0")
        .selectExpr(
            *DECADE_KEY,
            "if(ab >= ba, a, b) AS w1",
            "if(ab >= ba, b, a) AS w2",
            "greatest(ab, ba) AS forward_count",
            "least(ab, ba) AS reverse_count",
            "greatest(ab, ba) / (double(ab) + ba) AS forward_share",
        )
    )


def compute_successor_entropy(pairs: DataFrame) -> DataFrame:
    """Compute each word's successor entropy in bits and its most frequent successor, per decade.

    Written as ``log2(total) - sum(c * log2(c)) / total``, the entropy supports partial aggregation,
    so words with many successors do not cause skew.
    """
    return (
        pair_counts(pairs)
        .filter("c12 > 0")
        .groupBy(F.col("w1").alias("word"), *DECADE_KEY)
        .agg(
            F.count("*").alias("successors"),
            checked_sum("c12").alias("total"),
            F.expr("sum(c12 * log2(c12)) AS weighted_bits"),
            F.expr("min(struct(-c12, w2)).w2 AS top_successor"),
        )
        .selectExpr(
            *DECADE_KEY,
            "word",
            "successors",
            "total",
            "if(successors = 1, 0D, log2(total) - weighted_bits / total) AS entropy",
            "top_successor",
        )
    )


def find_top_collocation_chains(scores: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Find each decade's top ``k`` chains of three distinct words in which both pairs are strong.

    Chains are ranked by their weaker pair. The chain formed by a word's i-th best left collocate and
    j-th best right collocate is outranked by all chains of better collocates, of which at least
    ``i * (j - 1) - 1`` have three distinct words. Only combinations with ``i * (j - 1) <= k`` and
    ``j * (i - 1) <= k`` can therefore reach the top ``k``. Pruning the rest keeps the result exact
    and limits each word to ``O(k log k)`` chains, regardless of how many collocates it has.
    """
    strong_pairs = materialize_if_large(
        filter_strong_pairs(scores).filter("w1 <> w2").select(*DECADE_PAIR_KEY, "llr")
    )
    left = top_k(strong_pairs, [*DECADE_KEY, "w2"], strength_order(), k + 1, "i")
    right = top_k(
        strong_pairs, [*DECADE_KEY, "w1"], strength_order(), k + 1, "j"
    ).selectExpr(*DECADE_KEY, "w1 AS w2", "w2 AS w3", "llr AS right_llr", "j")
    chains = (
        left.join(right, ["w2", *DECADE_KEY])
        .filter(f"w1 <> w3 AND bigint(i) * j - least(i, j) <= {k}")
        .withColumn("weaker_llr", F.greatest("llr", "right_llr"))
        .withColumn("stronger_llr", F.least("llr", "right_llr"))
    )
    sort_keys = [
        round_to_six_decimals("weaker_llr"),
        round_to_six_decimals("stronger_llr"),
        "w1",
        "w2",
        "w3",
    ]
    return top_k(chains, DECADE_KEY, sort_keys, k).select(
        *DECADE_KEY, "rank", "w1", "w2", "w3", "weaker_llr", "stronger_llr"
    )
