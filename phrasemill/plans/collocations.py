"""Main pipeline: extract the top collocations per decade from yearly n-gram counts.

``words`` has columns ``word``, ``year`` and ``match_count``; ``pairs`` has ``w1`` and ``w2``
instead of ``word``. If both have a ``corpus`` column, all corpora are processed independently in
a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from phrasemill.operators.counts import (
    attach_first_count,
    join_marginal_counts,
    attach_second_count,
    attach_total,
    pair_counts,
    materialize_word_sums,
)
from phrasemill.operators.documents import count_ngrams
from phrasemill.operators.records import filter_valid_rows
from phrasemill.operators.scoring import REPORT_SIZE, format_report, score_llr
from phrasemill.operators.shortlist import select_strongest_pairs
from phrasemill.operators.stopwords import drop_stop_bigrams, drop_stop_unigrams


def score_pairs(
    words: DataFrame,
    pairs: DataFrame,
    stop_words: DataFrame,
    by: Sequence[str] | None = None,
    **more: Column,
) -> DataFrame:
    """Score each pair that contains no stop word and has unigram counts for both words.

    The result includes ``c12``, ``c1``, ``c2``, ``n`` and ``llr``. Pairs with stop words are
    filtered out before the first shuffle, but stop words still count toward ``n``. ``by`` replaces
    the decade as the grouping key, and ``more`` adds named aggregates over a pair's yearly rows.
    """
    counts = pair_counts(
        drop_stop_bigrams(filter_valid_rows(pairs), stop_words), by, **more
    )
    return score_llr(
        join_marginal_counts(
            counts, materialize_word_sums(filter_valid_rows(words), by)
        )
    )


def top_pairs(
    words: DataFrame, pairs: DataFrame, stop_words: DataFrame, k: int = REPORT_SIZE
) -> DataFrame:
    """Return the top ``k`` rows of ``score_pairs`` per decade, with their ``rank``."""
    counts = pair_counts(drop_stop_bigrams(filter_valid_rows(pairs), stop_words))
    return select_strongest_pairs(
        counts, materialize_word_sums(filter_valid_rows(words)), k
    )


def extract_collocations(
    words: DataFrame, pairs: DataFrame, stop_words: DataFrame, k: int = REPORT_SIZE
) -> DataFrame:
    """Build the report of the top ``k`` collocations per decade."""
    return format_report(top_pairs(words, pairs, stop_words, k))


def collocations_in_documents(
    documents: DataFrame, stop_words: DataFrame, k: int = REPORT_SIZE
) -> DataFrame:
    """Build the report from documents with ``year``, ``text`` and an optional ``corpus``."""
    word_counts, bigram_counts = count_ngrams(documents, stop_words)
    return format_report(select_strongest_pairs(bigram_counts, word_counts, k))


def candidate_pairs(
    word_counts: DataFrame, pairs: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Sum yearly ``pairs`` without stop words per decade and join ``c1`` from ``word_counts``.

    ``word_counts`` is the output of ``word_sums``.
    """
    return attach_first_count(
        pair_counts(drop_stop_bigrams(pairs, stop_words)), word_counts
    )


def score_candidates(
    candidates: DataFrame,
    word_counts: DataFrame,
    totals: DataFrame,
    stop_words: DataFrame,
) -> DataFrame:
    """Join ``c2`` and ``n`` to the output of ``candidate_pairs`` and score each pair.

    ``c2`` comes from ``word_counts``, the output of ``word_sums``, and ``n`` from ``totals``.
    """
    with_c2 = attach_second_count(
        candidates, drop_stop_unigrams(word_counts, stop_words)
    )
    return score_llr(attach_total(with_c2, totals))
