"""Check significance tests and similarity joins against brute-force reference results."""

import math
import random
from fractions import Fraction
from itertools import accumulate, combinations

import pytest

from phrasemill.analysis import similarity
from phrasemill.analysis.similarity import cosine_neighbours, jaccard_neighbours
from phrasemill.queries.measures import rare_pair_exact_test, significant_pairs
from tests import brute_force
from tests.comparing import assert_same_rows, select


def test_significant_pairs_match_benjamini_hochberg(spark, folder):
    scored_pairs = select(
        folder, "SELECT corpus, decade, w1, w2, llr FROM scores WHERE consistent"
    )
    expected = []
    for group_key, group in brute_force.group_by_key(scored_pairs, 2).items():
        group.sort(key=lambda pair: pair[-1])
        p_values = [math.erfc(math.sqrt(max(0, -llr))) for *_, llr in group]
        adjusted = [p * len(group) / rank for rank, p in enumerate(p_values, 1)]
        q_values = reversed(list(accumulate(reversed(adjusted), min)))
        results = zip(group, p_values, q_values)
        expected += [(*group_key, *pair, p, q) for pair, p, q in results if q <= 0.01]
    assert expected
    assert_same_rows(significant_pairs(spark, folder), expected, slack=1e-9)


def test_rare_pair_p_values_match_fisher_exact_test(spark, folder):
    rare_pairs = select(
        folder,
        """SELECT corpus, decade, w1, w2, c12, c1, c2, n
           FROM scores WHERE attracted AND c1::HUGEINT * c2 < 5 * n""",
    )
    expected = [(*row[:5], brute_force.log_fisher_tail(*row[4:])) for row in rare_pairs]
    assert_same_rows(rare_pair_exact_test(spark, folder), expected, slack=1e-6)


@pytest.fixture(scope="module")
def vectors() -> dict[str, dict[str, int]]:
    """Return clusters of overlapping context vectors of varying size; all share three contexts."""
    rng, word_vectors = random.Random(11), {}
    for cluster in range(40):
        size = 8 + cluster * 2
        pool = {f"c{rng.randrange(4000)}": rng.randrange(2, 900) for _ in range(size)}
        for member in range(5):
            contexts = {
                context: count for context, count in pool.items() if rng.random() < 0.6
            }
            word_vectors[f"w{cluster}-{member}"] = contexts | {
                "hub1": 2,
                "hub2": 3,
                "hub3": 500,
            }
    return word_vectors


def build_scores_df(table, vectors):
    rows = [
        ("eng", word, *entry)
        for word, contexts in vectors.items()
        for entry in contexts.items()
    ]
    pairs_df = table("corpus string, w1 string, w2 string, c12 bigint", rows)
    return pairs_df.selectExpr("*", "1000L AS c1", "1000L AS c2", "1000000L AS n")


def get_comparable_pairs(vectors):
    return combinations(
        sorted(item for item in vectors.items() if len(item[1]) >= 10), 2
    )


def test_jaccard_join_finds_all_pairs_meeting_threshold(table, vectors):
    expected = [
        ("eng", a, b, shared, shared / len(x | y))
        for (a, x), (b, y) in get_comparable_pairs(vectors)
        if Fraction(shared := len(x.keys() & y.keys()), len(x | y)) >= Fraction(2, 5)
    ]
    result_df = jaccard_neighbours(build_scores_df(table, vectors), chunk_contexts=8)
    assert len(expected) > 100 and any(row[-1] == 0.4 for row in expected)
    assert_same_rows(result_df.filter("word_a LIKE 'w%'"), expected)


def test_cosine_join_finds_all_pairs_meeting_threshold(table, vectors):
    def dot(x, y):
        return sum(
            math.log(x[context]) * math.log(y[context])
            for context in x.keys() & y.keys()
        )

    expected = [
        ("eng", a, b, cosine)
        for (a, x), (b, y) in get_comparable_pairs(vectors)
        if (cosine := dot(x, y) / math.sqrt(dot(x, x) * dot(y, y))) >= 0.5
    ]
    assert len(expected) > 100
    result_df = cosine_neighbours(build_scores_df(table, vectors), chunk_contexts=8)
    assert_same_rows(result_df.filter("word_a LIKE 'w%'"), expected)


@pytest.mark.parametrize("neighbours", [jaccard_neighbours, cosine_neighbours])
def test_hot_keys_generate_no_candidate_pairs(table, monkeypatch, neighbours):
    candidate_dfs = []
    generate_candidates = similarity._candidates

    def capture_candidates(**kwargs):
        candidate_dfs.append(generate_candidates(**kwargs))
        return candidate_dfs[-1]

    monkeypatch.setattr(similarity, "_candidates", capture_candidates)
    small_vectors = {
        f"w{word}": {f"c{word}-{i}": 50 for i in range(12)} for word in range(200)
    }
    with_common_context = {
        word: contexts | {"everywhere": 50} for word, contexts in small_vectors.items()
    }
    hub_vector = {
        "hub": {
            context: 50 for contexts in small_vectors.values() for context in contexts
        }
    }
    neighbours(build_scores_df(table, with_common_context | hub_vector))
    assert candidate_dfs[0].isEmpty()


def test_large_vectors_sharing_one_rare_context_are_pruned(table, monkeypatch):
    candidate_dfs = []
    generate_candidates = similarity._candidates

    def capture_candidates(**kwargs):
        candidate_dfs.append(generate_candidates(**kwargs))
        return candidate_dfs[-1]

    monkeypatch.setattr(similarity, "_candidates", capture_candidates)
    word_vectors = {
        f"w{a}": {f"c{min(a, b)}-{max(a, b)}": 50 for b in range(40) if b != a}
        for a in range(40)
    }
    result_df = cosine_neighbours(
        build_scores_df(table, word_vectors | {"twin": word_vectors["w0"]})
    )
    assert_same_rows(result_df, [("eng", "twin", "w0", 1.0)])
    assert candidate_dfs[0].count() == 1
