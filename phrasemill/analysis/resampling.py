"""Resample counts to make decades comparable and to measure a report's sampling variability.

Sampling is seeded per pair, so results do not depend on partitioning, row order or task retries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasemill.functions.association import inconsistency_reason
from phrasemill.functions.distributions import sample_binomial
from phrasemill.operators.counts import (
    DECADE_KEY,
    DECADE_PAIR_KEY,
    decade_totals,
    pair_counts,
)
from phrasemill.operators.joins import broadcast_if_small
from phrasemill.operators.scoring import (
    REPORT_SIZE,
    top_k_from_materialized,
    top_per_decade,
)
from phrasemill.runtime.scratch import materialize

# A Poisson sample deviates from its mean by more than this multiple of (1 + sqrt(mean)) with
# probability below 1e-7.
_POISSON_MAX_SIGMAS = 5.5


def downsample_to_median_size(
    words: DataFrame, pairs: DataFrame, seed: int = 0
) -> DataFrame:
    """Sample pair occurrences at the ``rate`` that reduces their decade to the median decade size.

    Scores grow with decade size, so only downsampled counts are comparable across decades.
    """
    size_window = Window.partitionBy("corpus").orderBy("n")
    corpus_window = size_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rates = (
        decade_totals(words)
        .filter("n > 0")
        .withColumn(
            "upper_half", F.when(F.cume_dist().over(size_window) >= 0.5, F.col("n"))
        )
        .withColumn("median", F.min("upper_half").over(corpus_window))
        .selectExpr(*DECADE_KEY, "least(1D, median / n) AS rate")
    )
    sampled_count = sample_binomial(
        "c12", "rate", F.xxhash64(*DECADE_PAIR_KEY, F.lit(seed))
    )
    with_rates = (
        pair_counts(pairs).filter("c12 > 0").join(broadcast_if_small(rates), DECADE_KEY)
    )
    downsampled = with_rates.filter("rate < 1").withColumn("kept", sampled_count)
    unchanged = with_rates.filter("rate = 1").withColumn("kept", F.col("c12"))
    return downsampled.union(unchanged).select(*DECADE_PAIR_KEY, "c12", "rate", "kept")


def estimate_rank_stability(
    scores: DataFrame, k: int = REPORT_SIZE, num_resamples: int = 128, seed: int = 0
) -> DataFrame:
    """Estimate the probability that each reported pair stays in the top ``k`` under resampling.

    All contingency table cells are resampled, starting with the top-ranked pairs. The weakest score
    in any of their resampled top-k lists is a threshold that every other pair must meet, since
    adding candidates can only make the cutoff stricter. Pairs that cannot plausibly meet it are
    pruned before sampling, and samples that miss it are filtered out within their task.
    """
    scores = materialize(scores.select(*DECADE_PAIR_KEY, "c12", "c1", "c2", "n", "llr"))
    top_ranked = materialize(top_k_from_materialized(scores, 2 * k))
    resample_key = [*DECADE_KEY, "redraw"]

    # Each row is small but needs hundreds of samples, so partition by core count, not data size.
    num_cores = scores.sparkSession.sparkContext.defaultParallelism
    without_threshold = top_ranked.repartition(num_cores, "w1", "w2").withColumn(
        "bar", F.lit(float("nan"))
    )
    initial_samples = _resample_scores(without_threshold, num_resamples, seed)
    initial_top_k = materialize(
        top_per_decade(initial_samples, k, resample_key).drop("rank")
    )
    thresholds = initial_top_k.groupBy(*DECADE_KEY).agg(
        (F.max("llr") + 1e-6).alias("bar")
    )
    remaining_pairs = scores.join(broadcast_if_small(thresholds), DECADE_KEY).join(
        broadcast_if_small(top_ranked.select(*DECADE_PAIR_KEY)),
        DECADE_PAIR_KEY,
        "left_anti",
    )
    score_bound = F.when(
        inconsistency_reason().isNull(), _resampled_score_bound()
    ).otherwise(F.col("llr"))
    candidates = remaining_pairs.filter(score_bound <= F.col("bar"))
    samples = initial_top_k.unionByName(
        _resample_scores(candidates, num_resamples, seed)
    )
    top_k_counts = (
        top_per_decade(samples, k, resample_key).groupBy(*DECADE_PAIR_KEY).count()
    )
    return (
        top_ranked.filter(F.col("rank") <= k)
        .join(top_k_counts, DECADE_PAIR_KEY, "left")
        .selectExpr(
            *DECADE_KEY,
            "rank",
            "w1",
            "w2",
            f"coalesce(count, 0) / {num_resamples} AS stay_chance",
        )
    )


def _resampled_score_bound() -> Column:
    """Return a lower bound on a pair's resampled ``llr``.

    A resampled -llr is at most the table's Poisson deviance from the original expected counts. The
    deviance is convex in each cell, so its maximum is at an endpoint of the cell's sampling range.
    """
    c12, c1, c2, n = (F.col(name).cast("double") for name in ("c12", "c1", "c2", "n"))

    def max_deviance(cell: Column, expected: Column) -> Column:
        max_deviation = F.signum(cell) * _POISSON_MAX_SIGMAS * (1 + F.sqrt(cell))
        return F.greatest(
            *(
                F.when(
                    endpoint > 0, endpoint * F.log(endpoint / expected) - endpoint
                ).otherwise(0.0)
                + expected
                for endpoint in (cell + max_deviation, cell - max_deviation)
            )
        )

    cells = (c12, c1 - c12, c2 - c12, n - c1 - (c2 - c12))
    expected = (
        row_total * col_total / n
        for row_total in (c1, n - c1)
        for col_total in (c2, n - c2)
    )
    return -sum(map(max_deviance, cells, expected))


def _resample_scores(scores: DataFrame, num_resamples: int, seed: int) -> DataFrame:
    """Return one row per pair and resample (``redraw``) whose ``llr`` meets the pair's threshold.

    The threshold is the ``bar`` column; NaN disables the filter. Inconsistent pairs have no valid
    contingency table to sample from and keep their original score.
    """

    def x_log_x(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.where(x > 0, x, 1))

    def compute_llr(cells: np.ndarray) -> np.ndarray:
        c1 = cells[0] + cells[1]
        c2 = cells[0] + cells[2]
        n = cells.sum(axis=0)
        marginal_terms = sum(map(x_log_x, (c1, n - c1, c2, n - c2)))
        return np.where(
            (0 < c1) & (c1 < n),
            marginal_terms - x_log_x(n) - x_log_x(cells).sum(0),
            np.nan,
        )

    def resample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_consistent = batch["drawable"].to_numpy(zero_copy_only=False)
            cells = np.where(
                is_consistent, batch["cells"].flatten().to_numpy().reshape(-1, 4).T, 1.0
            )
            llr, threshold, seeds = (
                batch[name].to_numpy() for name in ("llr", "bar", "seed")
            )
            sampled_cells = np.empty((4, len(batch), num_resamples))
            for row, row_seed in enumerate(seeds.view(np.uint64)):
                rng = np.random.default_rng(row_seed)
                sampled_cells[:, row] = rng.poisson(
                    cells[:, row, None], (4, num_resamples)
                )
            sampled_llr = np.where(
                is_consistent[:, None], compute_llr(sampled_cells), llr[:, None]
            )
            row_idx, sample_idx = np.nonzero(
                (sampled_llr <= threshold[:, None]) | np.isnan(threshold[:, None])
            )
            key_columns = batch.select(DECADE_PAIR_KEY).take(row_idx).columns
            yield pa.record_batch(
                [*key_columns, sample_idx, sampled_llr[row_idx, sample_idx]],
                [*DECADE_PAIR_KEY, "redraw", "llr"],
            )

    return scores.select(
        *DECADE_PAIR_KEY,
        "llr",
        "bar",
        inconsistency_reason().isNull().alias("drawable"),
        F.expr("array(c12, c1 - c12, c2 - c12, n - c1 - (c2 - c12)) AS cells"),
        F.xxhash64(*DECADE_PAIR_KEY, F.lit(seed)).alias("seed"),
    ).mapInArrow(
        resample_batches,
        "corpus string, decade int, w1 string, w2 string, redraw bigint, llr double",
    )
