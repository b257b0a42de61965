"""Test that shortlist pruning returns the same top-k as scoring every pair, for any counts."""

import random

import pytest

from phrasemill.operators import shortlist
from tests.comparing import assert_same_rows

WORD_COUNTS_SCHEMA = "decade int, word string, c bigint"
PAIR_COUNTS_SCHEMA = "decade int, w1 string, w2 string, c12 bigint"


@pytest.fixture
def redone(monkeypatch):
    """Record the decades that fall back to full scoring because the shortlist is inconclusive."""
    decades = set()
    original_strongest_of_all = shortlist.strongest_of_all

    def spy_strongest_of_all(pair_counts_df, word_counts_df, k):
        decades.update(
            row.decade for row in word_counts_df.select("decade").distinct().collect()
        )
        return original_strongest_of_all(pair_counts_df, word_counts_df, k)

    monkeypatch.setattr(shortlist, "strongest_of_all", spy_strongest_of_all)
    return decades


def test_falls_back_only_for_decades_where_pruned_pair_could_rank_first(table, redone):
    # With a million tokens and k=1, counts up to 333 are rare and up to 10,000 are uncommon.
    words = {"hub": 300_000, "big": 20_000, "mid": 9_400, "a": 300, "b": 300}
    words |= {f"other{i}": 67_000 for i in range(10)}
    rare_but_strong = ("a", "b", 300)
    frequent_but_weak = ("mid", "big", 400)
    pairs = {
        1900: [("mid", "big", 9000), rare_but_strong, ("hub", "mid", 0)],
        1910: [("hub", "big", 1), rare_but_strong],
        1920: [rare_but_strong, frequent_but_weak],
        1930: [("hub", "mid", 0), ("mid", "big", 1900)],
        1940: [("a", "b", 5000)],
        1950: [],
    }
    word_counts_df = table(
        WORD_COUNTS_SCHEMA,
        [(decade, *word) for decade in pairs for word in words.items()],
    )
    pair_counts_df = table(
        PAIR_COUNTS_SCHEMA,
        [(decade, *pair) for decade in pairs for pair in pairs[decade]],
    )
    top_df = shortlist.select_strongest_via_shortlist(
        pair_counts_df, word_counts_df, k=1
    )
    expected = [
        (decade, *decade_pairs[0])
        for decade, decade_pairs in pairs.items()
        if decade_pairs
    ]
    assert_same_rows(top_df.select("decade", "w1", "w2", "c12"), expected)
    assert redone == {1920, 1930, 1940, 1950}


@pytest.mark.parametrize("k", [1, 4])
def test_shortlist_matches_full_scoring_on_random_counts(table, k):
    rng = random.Random(k)
    word_counts = []
    pair_counts = []
    for decade in range(0, 3000, 10):
        max_exponent = rng.randrange(1, 9)
        words = {f"w{i}": int(10 ** rng.uniform(0, max_exponent)) for i in range(12)}
        words["correction"] = -rng.choice([0, 0, 0, 10**max_exponent])
        word_counts += [(decade, *word) for word in words.items()]
        for w1, w2 in sorted({tuple(rng.choices(list(words), k=2)) for _ in range(8)}):
            ratio = rng.choice([0, 0.001, 0.3, 1, 1, 2, -1])
            pair_counts.append((decade, w1, w2, int(ratio * min(words[w1], words[w2]))))
    pair_counts = table(PAIR_COUNTS_SCHEMA, pair_counts)
    word_counts = table(WORD_COUNTS_SCHEMA, word_counts)
    expected_df = shortlist.strongest_of_all(pair_counts, word_counts, k)
    assert_same_rows(
        shortlist.select_strongest_via_shortlist(pair_counts, word_counts, k),
        expected_df,
    )
