"""Test top-k search against brute-force scoring of all pairs."""

import random

import numpy as np
import pytest

from phrasemill.llm.queries import nearest_vectors
from phrasemill.llm.statements import NEAREST_VECTORS_SQL
from phrasemill.llm.top_k import SortedLists, quantize, top_inner_products
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.documents import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k) -> list[tuple]:
    hits = []
    for query_id, query in queries:
        others = [row for row in candidates if row[0] != query_id]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in others
        )
        hits += [
            (query_id, rank, hit[1], -hit[0]) for rank, hit in enumerate(scored[:k], 1)
        ]
    return hits


@pytest.mark.parametrize("largest", [1, 1000, 10**9])
def test_handles_ties_ragged_vectors_and_large_scores_across_blocks(table, largest):
    rng = random.Random(largest)
    rows = [
        (i - 9, [rng.randint(-largest, largest) for _ in range(6)]) for i in range(300)
    ]
    rows += [(400 + i, rows[0][1]) for i in range(30)] + [
        (500, [0] * 6),
        (501, []),
        (502, [1]),
    ]
    invalid_rows = [(600, None), (601, [1, None]), (None, [1] * 6)]
    queries = rows[::4] + rows[-3:-1]
    queries_df, candidates_df = (
        table(VECTORS_SCHEMA, [*valid_rows, *invalid_rows, rows[4]])
        for valid_rows in (queries, rows)
    )
    candidates_df = with_conflicting_columns(candidates_df)
    actual = top_inner_products(
        queries_df, candidates_df, k=7, block_bytes=3584, list_rows=20
    )
    assert_same_rows(actual, brute_force_top_k(queries, rows, 7))


def test_scan_stops_early_when_no_unseen_vector_can_reach_top_k():
    rng = np.random.default_rng(0)
    vectors = np.floor(rng.standard_cauchy((2000, 8)) * 100)
    candidate_mask, depths = SortedLists(vectors).contenders(vectors[:50], k=5)
    expected = np.sort(np.argsort(-vectors[:50] @ vectors.T)[:, :5])
    assert np.array_equal(np.nonzero(candidate_mask)[1].reshape(50, 5), expected)
    assert depths.mean() < 0.6 * len(vectors)


def test_score_lower_bounds_shorten_scan_without_dropping_qualifying_rows():
    rng = np.random.default_rng(0)
    queries, vectors = (
        np.floor(rng.normal(size=(n_rows, 16)) * 100) for n_rows in (50, 2000)
    )
    scores = queries @ vectors.T
    sorted_lists = SortedLists(vectors)
    lower_bounds = np.sort(scores)[:, -2]
    candidate_mask, depths = sorted_lists.contenders(queries, 10, lower_bounds)
    assert candidate_mask[scores >= lower_bounds[:, None]].all()
    assert depths.mean() < 0.9 * sorted_lists.contenders(queries, 10)[1].mean()


@pytest.mark.parametrize("size", [0, 1, 3])
def test_fewer_candidates_than_k(table, size):
    rows = [(i, [i, -1]) for i in range(size)]
    vectors = table(VECTORS_SCHEMA, rows)
    assert_same_rows(
        top_inner_products(vectors, vectors), brute_force_top_k(rows, rows, 10)
    )


def test_quantize_rounds_down_and_returns_null_for_null_or_non_finite_values(table):
    embeddings = [
        [0.5, -0.0001],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
    ]
    df = table("id int, embedding array<float>", enumerate(embeddings))
    expected = [[512, -1], [], None, None, None, None]
    assert_same_rows(df.select("id", quantize("embedding")), enumerate(expected))


def test_nearest_vectors_match_sql_on_sample(spark, sample):
    assert_matches_sql(nearest_vectors(spark, sample), sample, NEAREST_VECTORS_SQL)
