"""Test collocation queries on dated passages against a brute-force scan of the tokens."""

from collections import Counter, defaultdict
from itertools import pairwise

import regex

from phrasemill.queries.passages import (
    attested_expressions,
    collocation_concordance,
    join_collocations_in_text,
)
from tests.comparing import assert_same_rows, select
from tests.corpora import write_corpus

PUNCTUATION = ".,!?;:"
TOKEN_PATTERN = regex.compile(rf"[\p{{L}}\p{{N}}]+|[{PUNCTUATION}]")


def tokenize_lines(text: str | None) -> list[list[str]]:
    return [TOKEN_PATTERN.findall(line) for line in (text or "").split("\n")]


def load_passages(folder: str) -> list[tuple]:
    rows = select(
        folder, "SELECT passage_id, corpus, year, year - year % 10, text FROM passages"
    )
    return [(*row[:4], tokenize_lines(row[4])) for row in rows]


def compute_pair_values_with_sql(
    folder: str, tmp_dir, relation: str, value: str, extra_stop_words=""
) -> dict:
    """Map (corpus, decade, w1, w2) to ``value`` by running the shared SQL on passage counts."""
    word_counts, pair_counts = Counter(), Counter()
    for _, corpus, year, _, lines in load_passages(folder):
        word_counts.update((corpus, word, year) for line in lines for word in line)
        pair_counts.update(
            (corpus, *pair, year) for line in lines for pair in pairwise(line)
        )
    stop_words = [*(word for (word,) in select(folder, "FROM stop")), *extra_stop_words]
    counts_folder = write_corpus(
        tmp_dir,
        word_years=[(*key, count) for key, count in word_counts.items()],
        pair_years=[(*key, count) for key, count in pair_counts.items()],
        stopword_lines=[("all", *line) for line in enumerate(stop_words)],
    )
    rows = select(
        counts_folder, f"SELECT corpus, decade, w1, w2, {value} FROM {relation}"
    )
    return {row[:4]: row[4] for row in rows}


def test_collocations_are_merged_strongest_first(spark, folder, tmp_path):
    llr_by_pair = compute_pair_values_with_sql(
        folder, tmp_path, "strong", "round(llr, 6)", PUNCTUATION
    )

    def merge_collocations(scope: tuple, line: list[str]) -> list[str]:
        indexed_pairs = [(i, (*scope, *pair)) for i, pair in enumerate(pairwise(line))]
        merged_positions = set()
        for *_, i in sorted(
            (llr_by_pair[key], key, i) for i, key in indexed_pairs if key in llr_by_pair
        ):
            if merged_positions.isdisjoint((i - 1, i + 1)):
                merged_positions.add(i)
        starts = (i for i in range(len(line)) if i - 1 not in merged_positions)
        return [" ".join(line[i : i + 1 + (i in merged_positions)]) for i in starts]

    expected = []
    for passage_id, corpus, year, decade, lines in load_passages(folder):
        units = [
            unit
            for line in lines
            for unit in merge_collocations((corpus, decade), line)
        ]
        expected.append(
            (passage_id, corpus, year, units, sum(" " in unit for unit in units))
        )
    assert_same_rows(join_collocations_in_text(spark, folder), expected)


def test_expressions_match_closed_frequent_sequences(spark, folder, tmp_path, at_scale):
    llr_by_pair = compute_pair_values_with_sql(
        folder, tmp_path, "strong", "llr", PUNCTUATION
    )
    occurrences = defaultdict(list)
    for passage_id, corpus, _, decade, lines in load_passages(folder):
        for line, start in (
            (line, start) for line in lines for start in range(len(line))
        ):
            for end in range(start + 2, len(line) + 1):
                words = tuple(line[start:end])
                if (corpus, decade, *words[-2:]) not in llr_by_pair or words[
                    -1
                ] in words[:-1]:
                    break
                occurrences[(corpus, decade), words].append(passage_id)
    frequent = {
        key: ids
        for key, ids in occurrences.items()
        if len(key[1]) > 2 and len(ids) >= 5
    }

    def is_subsumed(scope, words, count) -> bool:
        return any(
            other_words != words
            and f" {' '.join(words)} " in f" {' '.join(other_words)} "
            for (other_scope, other_words), ids in frequent.items()
            if (other_scope, len(ids)) == (scope, count)
        )

    expected = [
        (*scope, " ".join(words), len(words), len(ids), len(set(ids)))
        + (max(llr_by_pair[*scope, *pair] for pair in pairwise(words)),)
        for (scope, words), ids in frequent.items()
        if not is_subsumed(scope, words, len(ids))
    ]
    assert expected
    assert_same_rows(attested_expressions(spark, folder), expected)


def test_concordance_lists_every_occurrence_of_reported_pairs_with_context(
    spark, folder, tmp_path
):
    ranks = compute_pair_values_with_sql(folder, tmp_path, "report", "rank")
    expected = [
        (corpus, decade, rank, *pair, passage_id, line_no, i + 1)
        + (" ".join(line[:i][-5:]), " ".join(line[i + 2 : i + 7]))
        for passage_id, corpus, _, decade, lines in load_passages(folder)
        for line_no, line in enumerate(lines, 1)
        for i, pair in enumerate(pairwise(line))
        if (rank := ranks.get((corpus, decade, *pair)))
    ]
    assert_same_rows(collocation_concordance(spark, folder), expected)
