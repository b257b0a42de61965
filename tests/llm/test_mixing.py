"""Tests that raked samples match their target marginals."""

import random
from collections import Counter

import pytest

from phrasemill.llm.mixing import classify_topic, compute_mixture, sample_mixture
from phrasemill.llm.queries import raked_mixture
from tests.comparing import assert_same_rows
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    with_conflicting_columns,
)

MIX_DIMENSIONS = {"source": "source", "lang": "lang"}


def compute_token_shares(
    rows, dimension: str, weight_fn=lambda row: row.probability
) -> dict:
    """Return each level's weighted token count as a fraction of all tokens."""
    shares = Counter()
    total_tokens = sum(row.tokens for row in rows)
    for row in rows:
        shares[row[dimension]] += row.tokens * weight_fn(row) / total_tokens
    return dict(shares)


@pytest.fixture
def lopsided(spark):
    """Return documents skewed toward one source, with a different language mix per source."""
    rng = random.Random(0)
    lang_weights = {"web": (8, 2), "books": (5, 5), None: (3, 7)}
    sources = rng.choices(list(lang_weights), (6, 2, 2), k=6000)
    rows = [
        (
            i,
            "w " * rng.randrange(40),
            rng.choices(("en", "fr"), lang_weights[source])[0],
            source,
        )
        for i, source in enumerate(sources)
    ]
    return documents(spark, rows)


def test_probabilities_and_sample_match_target_marginals(lopsided, no_python):
    targets = {
        "source": {"web": 2, "books": 1, None: 1},
        "lang": {"en": 0.5, "fr": 0.5},
    }
    result_rows = compute_mixture(
        with_conflicting_columns(lopsided), targets=targets, token_share=0.4
    ).collect()
    expected = {
        "source": {"web": 0.2, "books": 0.1, None: 0.1},
        "lang": {"en": 0.2, "fr": 0.2},
    }
    for dimension, shares in expected.items():
        assert compute_token_shares(result_rows, dimension) == pytest.approx(
            shares, abs=1e-4
        )
        assert compute_token_shares(
            result_rows, dimension, lambda row: row.sampled
        ) == pytest.approx(shares, abs=0.015)
    odds = {
        (row.source, row.lang): row.probability / (1 - row.probability)
        for row in result_rows
    }
    odds_ratios = [
        odds[source, "fr"] / odds[source, "en"] for source in expected["source"]
    ]
    assert odds_ratios == pytest.approx([odds_ratios[0]] * 3)


def test_scarce_level_is_fully_sampled_and_level_without_target_is_excluded(
    lopsided, at_scale
):
    targets = {
        "source": {"web": 1, "books": 1, "absent": 5},
        "lang": {"en": 2, "fr": 1},
    }
    result_rows = compute_mixture(
        lopsided, MIX_DIMENSIONS, targets, 0.5, tolerance=1e-3
    ).collect()
    books_share = compute_token_shares(result_rows, "source", lambda row: 1)["books"]
    expected = {"books": books_share, "web": 0.5 - books_share, None: 0}
    assert compute_token_shares(result_rows, "source") == pytest.approx(
        expected, abs=1e-3
    )
    assert compute_token_shares(result_rows, "lang") == pytest.approx(
        {"en": 1 / 3, "fr": 1 / 6}, abs=1e-3
    )


def test_warns_on_conflicting_targets(spark):
    docs_df = documents(
        spark, [(1, "a " * 50, "en", "web"), (2, "b " * 50, "fr", "books")]
    )
    targets = {"source": {"web": 3, "books": 1}, "lang": {"en": 1, "fr": 3}}
    with pytest.warns(UserWarning, match="contradict"):
        result_rows = compute_mixture(
            docs_df, MIX_DIMENSIONS, targets, token_share=0.4
        ).collect()
    assert compute_token_shares(result_rows, "lang") == pytest.approx(
        {"en": 0.1, "fr": 0.3}
    )


def test_full_token_share_preserves_all_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (5, "one"),
        (50, None, "xx", "wordless"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert_same_rows(sample_mixture(docs_df, token_share=1), docs_df)


def test_sampling_is_independent_of_partitioning_and_avoids_shuffle(lopsided):
    expected_df = compute_mixture(
        lopsided.repartition(5), {"lang": "lang"}, seed=3
    ).filter("sampled")
    sampled_df = sample_mixture(lopsided, {"lang": "lang"}, seed=3)
    assert_same_rows(sampled_df.select("doc_id"), expected_df.select("doc_id"))
    assert "hashpartitioning" not in get_physical_plan(sampled_df)


def test_classify_topic_matches_whole_words_and_breaks_ties_by_topic_order(table):
    topics = {"COURT, law; price": "law", "court price": "commerce"}
    topics |= {"lawn": "general", None: "general"}
    result_df = table("text string", zip(topics)).select("text", classify_topic("text"))
    assert_same_rows(result_df, topics.items())


def test_empty_input_returns_no_rows(spark):
    assert compute_mixture(documents(spark, [])).collect() == []


def test_sample_data_marginals_are_smoothed_by_exponent(spark, sample):
    result_rows = raked_mixture(spark, sample).collect()
    for dimension in ("source", "lang"):
        weights = {
            level: share**0.7
            for level, share in compute_token_shares(
                result_rows, dimension, lambda _: 1
            ).items()
        }
        expected = {
            level: 0.6 * weight / sum(weights.values())
            for level, weight in weights.items()
        }
        assert compute_token_shares(result_rows, dimension) == pytest.approx(
            expected, abs=1e-4
        )
