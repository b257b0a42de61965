"""Measure how well one decade's bigrams predict the next decade's, against a unigram baseline."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasemill.analysis.change import lag_one_decade
from phrasemill.operators.counts import (
    DECADE_KEY,
    PAIR_KEY,
    attach_first_count,
    attach_second_count,
    attach_total,
    pair_counts,
    word_counts,
)
from phrasemill.operators.joins import materialize_if_large

_BUCKETS_PER_LOG_UNIT = 4096
_BISECTION_STEPS = 50


def fit_interpolation_weights(
    words: DataFrame, pairs: DataFrame, max_weight: float = 0.99
) -> DataFrame:
    """Fit each decade's bigram/unigram interpolation ``weight`` to best predict the next decade.

    ``cross_entropy`` is the interpolated model's loss on the next decade, in bits per pair. The
    weight affects a pair only through the ratio of the two models' probabilities, so a single pass
    aggregates all pairs into narrow buckets of that ratio, with an error below 1e-8 bits. Bisection
    then runs on the buckets, whose number is bounded by the numeric range of the counts.
    """

    def minimise_cross_entropy(buckets: pd.DataFrame) -> pd.DataFrame:
        share = (buckets["later"] / buckets["later"].sum()).to_numpy()
        gain = (buckets["weighted_ratio"] / buckets["later"]).to_numpy() - 1
        low, high = 0.0, max_weight
        for _ in range(_BISECTION_STEPS):
            mid = (low + high) / 2
            is_decreasing = np.sum(share * gain / (1 + mid * gain)) > 0
            low, high = (mid, high) if is_decreasing else (low, mid)
        baseline_bits = buckets["unigram_bits"].sum() / buckets["later"].sum()
        saved_bits = np.sum(share * np.log2(1 + low * gain))
        return (
            buckets[DECADE_KEY]
            .head(1)
            .assign(weight=low, cross_entropy=baseline_bits - saved_bits)
        )

    return (
        _compute_next_decade_probabilities(words, pairs)
        .groupBy(
            *DECADE_KEY, F.floor(F.log("ratio") * _BUCKETS_PER_LOG_UNIT).alias("bucket")
        )
        .agg(
            F.expr("sum(later) AS later"),
            F.expr("sum(later * ratio) AS weighted_ratio"),
            F.expr("-sum(later * log2(unigram)) AS unigram_bits"),
        )
        .groupBy(*DECADE_KEY)
        .applyInPandas(
            minimise_cross_entropy,
            "corpus string, decade int, weight double, cross_entropy double",
        )
    )


def _compute_next_decade_probabilities(words: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each pair's count (``later``), keyed by the prior decade, with its predictions.

    ``unigram`` is the add-one smoothed probability of the second word. ``ratio`` is the conditional
    probability of that word given the first, divided by ``unigram``. If the first word starts no
    pair in the prior decade, the model backs off to the unigram and ``ratio`` is 1.
    """
    bigram_counts = materialize_if_large(pair_counts(pairs).where("c12 > 0"))
    unigram_counts = materialize_if_large(word_counts(words))
    context_counts = materialize_if_large(
        word_counts(
            bigram_counts.selectExpr(*DECADE_KEY, "w1 AS word", "c12 AS match_count")
        )
    )
    smoothed_totals = (
        unigram_counts.groupBy(*DECADE_KEY)
        .agg(F.expr("sum(double(c) + 1) + 1 AS n"))
        .join(context_counts.select(*DECADE_KEY).distinct(), DECADE_KEY)
    )
    next_decade_counts = bigram_counts.select(
        *PAIR_KEY,
        F.try_subtract("decade", F.lit(10)).alias("decade"),
        lag_one_decade("c12", PAIR_KEY).alias("c12"),
        F.col("c12").cast("double").alias("later"),
    )
    with_totals = attach_total(next_decade_counts, smoothed_totals)
    return (
        attach_second_count(
            attach_first_count(with_totals, context_counts, "left"),
            unigram_counts,
            "left",
        )
        .withColumn("unigram", F.expr("(coalesce(c2, 0) + 1D) / n"))
        .withColumn("ratio", F.expr("coalesce(coalesce(c12, 0) / c1 / unigram, 1D)"))
    )
