"""Tests for shuffles in the matrix multiplications used to compute word embeddings."""

import random

import numpy as np

from phrasemill.learning import vectors
from tests.plans import get_exchange_columns, capture_materialized_tables


def test_block_multiplication_shuffles_once_and_preserves_all_entries(
    table, monkeypatch, at_scale
):
    rng = random.Random(7)
    counts = {(rng.randrange(12), rng.randrange(60)): 2 + i % 50 for i in range(200)}
    counts |= {(0, w2): 3 for w2 in range(60)}
    rows = [("eng", str(w1), str(w2), count) for (w1, w2), count in counts.items()]
    scores_df = table(
        "corpus string, w1 string, w2 string, c12 bigint", rows
    ).selectExpr("*", "1000L AS c1", "1000L AS c2", "1000000L AS n")
    monkeypatch.setattr(vectors, "_MAX_BLOCK_CELLS", 80, raising=False)
    materialized_dfs = capture_materialized_tables(monkeypatch)
    embeddings = sorted(
        vectors.compute_svd_embeddings(scores_df).collect(),
        key=lambda row: int(row.word),
    )
    _, _, left_vectors, right_vectors = zip(*embeddings)
    expected_matrix = np.log(
        [[counts.get((w1, w2), 1) for w2 in range(60)] for w1 in range(60)]
    )
    assert np.allclose(
        np.array(left_vectors) @ np.array(right_vectors).T, expected_matrix, atol=1e-6
    )
    shuffles_per_job = [
        get_exchange_columns(df) for df in materialized_dfs if "vector" in df.columns
    ]
    assert max(map(len, shuffles_per_job)) == vectors._PRODUCTS_PER_JOB + 1
    assert not any(
        "value" in columns for shuffles in shuffles_per_job for columns in shuffles
    )
