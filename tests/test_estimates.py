"""Test that sketches and resampling estimates stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from phrasemill.analysis.resampling import downsample_to_median_size
from phrasemill.analysis.sketches import CountMinSketch, find_frequent_pairs
from phrasemill.queries import estimates
from phrasemill.queries.inputs import load_stored_edition
from tests.brute_force import group_by_key
from tests.comparing import assert_same_rows, select


@pytest.fixture
def long_tail(spark):
    """Return Zipf-distributed pairs whose cardinality far exceeds the capacity of the sketches."""
    return spark.range(0, 60_000, 1, 4).selectExpr(
        "if(id % 5 = 0, 'heb', 'eng') AS corpus",
        "string(int(exp(pmod(xxhash64(id), 10000) / 1000))) AS w1",
        "'x' AS w2",
        "id % 7 - 1 AS match_count",
    )


def compute_exact_counts(pairs_df) -> list[tuple]:
    return (
        pairs_df.filter("match_count > 0").groupBy("corpus", "w1", "w2").sum().collect()
    )


def assert_contains_frequent_pairs(
    actual_df, exact_counts: list[tuple], one_in: int
) -> None:
    totals = {
        corpus: sum(row[-1] for row in group)
        for (corpus,), group in group_by_key(exact_counts, 1).items()
    }
    rows_by_pair = {row[:3]: row for row in actual_df.collect()}
    assert rows_by_pair and rows_by_pair.keys() <= {row[:3] for row in exact_counts}
    for corpus, w1, w2, count in exact_counts:
        row, total = rows_by_pair.get((corpus, w1, w2)), totals[corpus]
        if row is None:
            assert count * one_in < total
        else:
            assert row.total == total <= count * 2 * one_in
            assert 0 <= count - row.estimate <= total / (2 * one_in)


def test_vocabulary_sizes_are_within_five_percent(spark, folder):
    ngrams = select(
        folder,
        """SELECT corpus, kind, decade, word, '' FROM new_words
           UNION SELECT corpus, kind, decade, w1, w2 FROM new_pairs""",
    )
    actual = {
        row[:3]: row[3:]
        for row in estimates.approx_vocabulary_sizes(spark, folder).collect()
    }
    for corpus_and_kind, group in group_by_key(ngrams, 2).items():
        cumulative_vocab = set()
        for decade, decade_vocab in sorted(group_by_key(group, 1).items()):
            cumulative_vocab.update(decade_vocab)
            expected = pytest.approx(
                (len(decade_vocab), len(cumulative_vocab)), rel=0.05, abs=2
            )
            assert actual.pop((*corpus_and_kind, *decade)) == expected
    assert not actual


def test_quantiles_are_observed_scores_within_rank_error(spark, folder):
    rows = select(folder, "SELECT corpus, decade, llr FROM scores WHERE NOT isnan(llr)")
    scores = {
        key: sorted(llr for (llr,) in group)
        for key, group in group_by_key(rows, 2).items()
    }
    actual = estimates.approx_score_quantiles(spark, folder).collect()
    assert len(actual) == 6 * len(scores)
    for corpus, decade, per_mille, n_pairs, llr in actual:
        decade_scores = scores[corpus, decade]
        tolerance = 1e-9 * (1 + abs(llr))
        min_rank = bisect_left(decade_scores, llr - tolerance) + 1
        max_rank = bisect_right(decade_scores, llr + tolerance)
        assert n_pairs == len(decade_scores) and min_rank <= max_rank
        assert (
            min_rank - n_pairs / 2000 - 1
            <= n_pairs * per_mille / 1000
            <= max_rank + n_pairs / 2000 + 1
        )


def test_finds_frequent_pairs_per_corpus(spark, folder):
    exact_counts = select(
        folder,
        """SELECT corpus, w1, w2, sum(match_count)
           FROM new_free_pairs WHERE match_count > 0 GROUP BY ALL""",
    )
    assert_contains_frequent_pairs(
        estimates.approx_frequent_pairs(spark, folder), exact_counts, 1000
    )


def test_finds_frequent_pairs_when_summaries_exceed_capacity(long_tail, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    actual = find_frequent_pairs(long_tail, one_in=50, buffer_rows=1000)
    assert_contains_frequent_pairs(actual, compute_exact_counts(long_tail), 50)


def test_lookups_never_underestimate_and_rarely_overestimate(spark, folder):
    expected = select(
        folder,
        """SELECT corpus, w1, w2,
                  (SELECT coalesce(sum(match_count), 0) FROM pairs
                   WHERE match_count > 0 AND corpus = p.corpus AND w1 = p.w1 AND w2 = p.w2),
                  (SELECT coalesce(sum(match_count), 0) FROM pairs
                   WHERE match_count > 0 AND corpus = p.corpus)
           FROM pair_labels p""",
    )
    actual = {
        row[:3]: row for row in estimates.approx_pair_lookups(spark, folder).collect()
    }
    assert {pair: row.total for pair, row in actual.items()} == {
        row[:3]: row[4] for row in expected
    }
    errors = np.array(
        [(actual[row[:3]].estimate - row[3]) / max(row[4], 1) for row in expected]
    )
    assert errors.min() >= 0 and np.mean(errors <= 1e-5) >= 0.99


def test_saturated_count_min_sketch_stays_within_size_and_error_bounds(long_tail):
    sketch = CountMinSketch(depth=5, width=256)
    cells = sketch.build(long_tail)
    assert cells.count() <= 2 * 5 * 256
    exact_counts = {row[:3]: row[3] for row in compute_exact_counts(long_tail)}
    actual = sketch.look_up(cells, long_tail).collect()
    errors = np.array(
        [(row.estimate - exact_counts.get(row[:3], 0)) / row.total for row in actual]
    )
    assert errors.min() >= 0 and np.mean(errors > 3 / 256) < 3**-5


def test_downsampling_keeps_expected_fraction_regardless_of_row_order(spark, folder):
    expected_sql = """
        SELECT corpus, decade, w1, w2, c12, least(1, target / n)
        FROM pair_sums JOIN (
            SELECT *, quantile_disc(n, 0.5) OVER (PARTITION BY corpus) AS target
            FROM totals WHERE n > 0
        ) USING (corpus, decade)
        WHERE c12 > 0"""
    sample = estimates.equal_size_decade_sample(spark, folder).collect()
    assert_same_rows([row[:-1] for row in sample], select(folder, expected_sql))
    for group in group_by_key(sample, 2).values():
        c12, rate, sampled_c12 = np.array([row[2:] for row in group]).T
        assert np.all(
            (0 <= sampled_c12)
            & (sampled_c12 <= c12)
            & ((rate < 1) | (sampled_c12 == c12))
        )
        for mask in (c12 > 0, c12 == 1):
            stddev = math.sqrt(np.sum(c12 * rate * (1 - rate), where=mask))
            assert abs(np.sum(sampled_c12 - c12 * rate, where=mask)) <= 5 * stddev + 3
    edition = load_stored_edition(spark, folder)
    assert_same_rows(
        downsample_to_median_size(edition.words, edition.pairs.repartition(5)), sample
    )


def test_rank_stability_matches_poisson_bootstrap_of_all_pairs(spark, folder):
    rows = select(
        folder,
        """SELECT corpus, decade, $decade_rank, w1, w2,
                  consistent, llr, c12, c1 - c12, c2 - c12, n - c1 - c2 + c12
           FROM scores""",
    )
    rng, expected = np.random.default_rng(5), {}
    for group_key, group in group_by_key(rows, 2).items():
        group.sort(key=lambda row: row[1:3])
        consistent, llr, *means = np.array([row[3:] for row in group], dtype=float).T
        cells = rng.poisson(np.maximum(means, 0), (500, 4, len(group))).astype(float)
        tables = cells.reshape(500, 2, 2, -1)
        with np.errstate(all="ignore"):
            marginal_products = tables.sum(1, keepdims=True) * tables.sum(
                2, keepdims=True
            )
            expected_counts = marginal_products / tables.sum((1, 2), keepdims=True)
            resampled_llr = -np.nansum(
                tables * np.log(tables / expected_counts), axis=(1, 2)
            )
        resampled_llr = np.where(
            consistent, np.where(tables.sum(2).min(1) > 0, resampled_llr, np.nan), llr
        )
        ranks = resampled_llr.round(6).argsort(kind="stable").argsort()
        top_k_probs = zip(group, np.mean(ranks < 100, axis=0))
        expected |= {
            (*group_key, *row[:3]): prob for row, prob in top_k_probs if row[0] <= 100
        }
    actual = {
        row[:5]: row[5]
        for row in estimates.report_rank_stability(spark, folder).collect()
    }
    assert actual.keys() == expected.keys()
    errors = np.array([actual[key] - expected[key] for key in expected])
    assert np.mean(abs(errors) <= 0.15) >= 0.99 and abs(errors.mean()) < 0.01
