"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from phrasemill.llm import jaccard
from phrasemill.llm.arrays import mix64
from phrasemill.llm.jaccard import (
    drop_near_duplicates,
    cluster_by_jaccard,
    find_jaccard_pairs,
)
from phrasemill.llm.prefixes import PrefixScheme
from phrasemill.llm.queries import near_duplicate_classes, read_table
from tests.comparing import assert_same_rows
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id"]


def get_shingles(text: str | None, width: int = 5) -> frozenset:
    words = words_of(text, lower=True)
    starts = range(max(len(words) - width + 1, 1))
    return frozenset(tuple(words[i : i + width]) for i in starts) - {()}


def brute_force_components(rows, threshold=0.75, width=5) -> list[tuple]:
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = labels[a] != labels[b] and len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]

    def get_component_id(label):
        ids = (
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        )
        return min(ids, default=None)

    return [
        (row[0], len(shingles), get_component_id(label))
        for row, shingles, label in zip(rows, shingle_sets, labels)
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def generate_near_duplicate_rows() -> list[tuple]:
    """Generate ``(doc_id, text)`` rows that exercise near-duplicate detection.

    Covers exact duplicates, a chain of successive edits, a shared passage, a tiny vocabulary,
    and pairs at the similarity threshold.
    """
    rng = random.Random(1)
    base = generate_text(rng, 90)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 60)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    long_text = generate_text(rng, 30_000, 10**6)
    texts = [
        *(EDGE_CASE_TEXTS * 2),
        *([base, base.upper(), base.replace(" ", "\n")] * 5),
        *(apply_random_edits(rng, base, rng.randrange(1, 5)) for _ in range(150)),
        *(f"{passage} {generate_text(rng, rng.randrange(1, 30))}" for _ in range(120)),
        *(generate_text(rng, rng.randrange(4, 40), 2) for _ in range(150)),
        *chain,
        *("a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"),
        *(
            long_text,
            apply_random_edits(rng, long_text, 200),
            f"{long_text[:9000]} {generate_text(rng, 29_000, 10**6)}",
        ),
    ]
    ids = rng.sample(range(-50, 5000), len(texts))
    return [
        *zip(ids, texts),
        (ids[30], texts[30]),
        (None, base),
        (None, "no id"),
        (2**62, base),
    ]


@pytest.mark.parametrize("combine_from", [(), (2,), (1, 2), (2, 3, 4)])
@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(3, 4), Fraction(1)])
def test_similar_sets_share_a_signature_that_bounds_their_overlap(
    threshold, combine_from
):
    rng = random.Random(5)
    scheme = PrefixScheme(threshold, combine_from)

    def compute_signatures(tokens: set[int]) -> dict[int, tuple[int, int]]:
        values = np.array(list(tokens))
        hashes, overlap_bounds, slack = scheme.signatures(
            mix64(values), values % 4 + 1, len(tokens)
        )
        return dict(zip(hashes, zip(slack, overlap_bounds - slack)))

    for _ in range(400):
        common = set(rng.sample(range(1000), rng.choice([1, 2, 3, 6, 7, 15, 30, 120])))
        extra = rng.sample(
            range(1000, 2000), int(len(common) / threshold) - len(common)
        )
        split = rng.randint(0, len(extra))
        a, b = compute_signatures(common | set(extra[:split])), compute_signatures(
            common | set(extra[split:])
        )
        bounds = [
            sum(map(min, a[signature], b[signature]))
            for signature in a.keys() & b.keys()
        ]
        assert max(bounds) >= len(common)


def test_combined_signatures_reduce_false_candidates_from_frequent_tokens():
    rng = np.random.default_rng(0)
    token_sets = [mix64(rng.choice(2000, 100, replace=False)) for _ in range(100)]

    def count_candidates(combine_from):
        scheme = PrefixScheme(Fraction(3, 4), combine_from)
        signature_sets = [
            set(scheme.signatures(tokens, np.full(100, 12), 100)[0])
            for tokens in token_sets
        ]
        return sum(not a.isdisjoint(b) for a, b in combinations(signature_sets, 2))

    assert count_candidates((4, 10)) < count_candidates(()) / 20


def test_clusters_match_brute_force(spark, at_scale):
    rows = generate_near_duplicate_rows()
    result_df = cluster_by_jaccard(
        with_conflicting_columns(documents(spark, rows)), block_bytes=50_000
    )
    expected = brute_force_components(rows)
    assert_same_rows(result_df.select(RESULT_COLUMNS), expected)
    sizes = Counter(row[2] for row in expected)
    assert all(
        row.component_size == sizes[row.component_id] for row in result_df.collect()
    )


def test_custom_threshold_and_shingle_width(spark):
    rows = generate_near_duplicate_rows()[:-7:2]
    result_df = cluster_by_jaccard(
        documents(spark, rows), threshold=0.5, width=2, combine_from=(2, 3)
    )
    assert_same_rows(
        result_df.select(RESULT_COLUMNS), brute_force_components(rows, 0.5, 2)
    )


def test_pairs_include_all_similar_distinct_sets_and_one_edge_per_duplicate(spark):
    rows = generate_near_duplicate_rows()[:-7]
    first_ids = {}
    expected = []
    for doc_id, text in sorted(rows):
        if (shingles := get_shingles(text)) and first_ids.setdefault(
            shingles, doc_id
        ) != doc_id:
            expected.append((first_ids[shingles], doc_id, 1.0))
    pairs = (
        (first_ids[a], first_ids[b], len(a & b) / len(a | b))
        for a, b in combinations(first_ids, 2)
    )
    expected += [pair for pair in pairs if pair[2] >= 0.75]
    assert_same_rows(
        find_jaccard_pairs(documents(spark, [*rows, rows[30], (None, "one")])), expected
    )


@pytest.mark.parametrize("edits", [(0, 1, 3), (3,)])
def test_large_cluster_avoids_all_pairs_verification(spark, monkeypatch, edits):
    """Variants with three edits match the original, when present, but rarely match each other."""
    candidate_counts = []
    original_verify = jaccard._verified_links

    def count_and_verify(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard, "_verified_links", count_and_verify)
    rng = random.Random(2)
    base = generate_text(rng, 120)
    rows = [(i, apply_random_edits(rng, base, rng.choice(edits))) for i in range(1500)]
    result_df = cluster_by_jaccard(documents(spark, rows)).select(RESULT_COLUMNS)
    assert_same_rows(result_df, brute_force_components(rows))
    assert sum(candidate_counts) < 15 * len(rows)


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    rows = [
        (3, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (4, None),
        (5, ""),
        (6, ""),
        (None, "c"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert_same_rows(
        drop_near_duplicates(docs_df), docs_df.filter("NOT doc_id <=> 3").distinct()
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_jaccard(documents(spark, [])).collect() == []


def test_sample_data_matches_brute_force(spark, sample):
    rows = read_table(spark, sample, "documents").select("doc_id", "text").collect()
    result_df = near_duplicate_classes(spark, sample).select(RESULT_COLUMNS)
    assert_same_rows(result_df, brute_force_components(rows))
