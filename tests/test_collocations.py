"""Test the collocation pipeline and its steps on counts that can be checked by hand."""

import math
import re

import pytest

import phrasemill
from phrasemill.queries.extraction import extract_collocations
from tests import brute_force, tiny_corpus
from tests.comparing import assert_same_rows

SCORES_SCHEMA = "decade int, w1 string, w2 string, llr double"


@pytest.fixture
def words(table):
    return phrasemill.parse_words(table("value string", zip(tiny_corpus.UNIGRAMS)))


@pytest.fixture
def pairs(table):
    return phrasemill.parse_pairs(table("value string", zip(tiny_corpus.BIGRAMS)))


def test_tiny_corpus_report_matches_expected(words, pairs, tiny_stop):
    report = phrasemill.extract_collocations(words, pairs, tiny_stop)
    assert_same_rows(report, tiny_corpus.EXPECTED_REPORT, slack=1e-6)


def test_individual_steps_produce_same_report(words, pairs, tiny_stop):
    totals = phrasemill.decade_totals(words)
    word_counts = phrasemill.word_counts(
        phrasemill.drop_stop_unigrams(words, tiny_stop)
    )
    pair_counts = phrasemill.pair_counts(phrasemill.drop_stop_bigrams(pairs, tiny_stop))
    pair_counts = phrasemill.attach_second_count(
        phrasemill.attach_first_count(pair_counts, word_counts), word_counts
    )
    scores = phrasemill.score_llr(phrasemill.attach_total(pair_counts, totals))
    report = phrasemill.format_report(phrasemill.top_per_decade(scores, k=2))
    assert_same_rows(totals, tiny_corpus.TOTALS)
    assert_same_rows(
        report, [row for row in tiny_corpus.EXPECTED_REPORT if row[1] <= 2], slack=1e-6
    )


def test_ties_are_broken_by_word_and_do_not_exceed_k(table):
    tied_rows = [(2000, f"w{i:03}", "x", -7 - i * 1e-9) for i in range(120)]
    top_df = phrasemill.top_per_decade(table(SCORES_SCHEMA, tied_rows[::-1])).select(
        "rank", "w1"
    )
    assert_same_rows(top_df, [(i + 1, f"w{i:03}") for i in range(100)])


def test_nan_scores_rank_last(table):
    llrs = {"a": math.nan, "b": 0.0, "c": -2.0}
    scores = table(
        SCORES_SCHEMA, [(1990, word, "x", llr) for word, llr in llrs.items()]
    )
    ranks = phrasemill.rank_by_strength(scores).select("w1", "rank", "top_share")
    assert_same_rows(ranks, [("c", 1, 1 / 3), ("b", 2, 2 / 3), ("a", 3, 1.0)])


def test_documents_are_not_truncated_and_bigrams_do_not_span_lines(spark, table):
    texts = [
        (1991, "red wine, red wine\nred"),
        (1999, "x\n" * 50_000 + "red wine"),
        (1999, None),
    ]
    report = phrasemill.collocations_in_documents(
        table("year int, text string", [*texts, (None, "red wine"), (2000, "")]),
        phrasemill.stopwords_of(spark, [","]),
    )
    assert_same_rows(report, [(1990, 1, "red wine", brute_force.llr(3, 4, 3, 50_008))])


def test_plan_avoids_python_udfs_and_uses_column_pruning_and_pushdown(
    spark, sample, capsys
):
    extract_collocations(spark, sample).explain("formatted")
    plan = capsys.readouterr().out
    assert not re.search("Python|Cartesian|NestedLoop|page_count|volume_count", plan)
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(match_count\)", plan)
    assert re.search(r"row_number\(\), 100, Partial", plan)
