"""Aggregate yearly counts and join the marginal counts needed to score each pair.

Counts are grouped by *scope*: the decade, plus the corpus if the input has that column. Pass ``by``
to use a different scope, such as ``["corpus"]`` for all-time counts. The joins infer the scope from
the columns of the word counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from phrasemill.functions.arithmetic import checked_sum, decade_of, sum_where
from phrasemill.operators.joins import (
    broadcast_if_small,
    collect_at_most,
    materialize_if_large,
    lookup_join,
)

MAX_CORPORA_SETTING = "spark.phrasemill.maxCorpora"

CORPUS_KEY = ["corpus"]
DECADE_KEY = ["corpus", "decade"]
YEAR_KEY = ["corpus", "year"]
PAIR_KEY = ["corpus", "w1", "w2"]
DECADE_PAIR_KEY = ["corpus", "decade", "w1", "w2"]


def get_decade_scope_columns(df: DataFrame) -> list[str]:
    """Return the default scope columns: ``corpus`` if present, then ``decade``."""
    return list(DECADE_KEY) if "corpus" in df.columns else ["decade"]


def get_scope_columns(sums: DataFrame) -> list[str]:
    """Return the scope columns of a word count table: all except ``word`` and ``c``."""
    return [name for name in sums.columns if name not in ("word", "c")]


def with_decade(df: DataFrame) -> DataFrame:
    """Add a ``decade`` column derived from ``year``."""
    return df.withColumn("decade", decade_of("year"))


def decade_totals(words: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Return the token total ``n`` per scope. Pass all words, as stop words count toward it."""
    return _sum_counts(words, by, [], "n")


def word_sums(words: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Return the count ``c`` per word and scope, even if corrections make it zero or negative."""
    return _sum_counts(words, by, ["word"], "c")


def materialize_word_sums(
    words: DataFrame, by: Sequence[str] | None = None
) -> DataFrame:
    """Return ``word_sums``, materialized if large so ``c1``, ``c2`` and ``n`` share one scan."""
    return materialize_if_large(word_sums(words, by))


def word_counts(words: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Return the count ``c`` per word and scope, keeping only positive counts."""
    return word_sums(words, by).filter("c > 0")


def pair_counts(
    pairs: DataFrame, by: Sequence[str] | None = None, **more: Column
) -> DataFrame:
    """Return the count ``c12`` per ordered pair and scope, plus any aggregates in ``more``."""
    return _sum_counts(pairs, by, ["w1", "w2"], "c12", **more)


def volume_aggregates() -> dict[str, Column]:
    """Return volume aggregates for ``pair_counts``.

    ``volumes`` sums ``volume_count``, and ``in_volumes`` sums ``match_count`` over the rows with a
    non-null ``volume_count``.
    """
    return {
        "volumes": F.sum("volume_count"),
        "in_volumes": sum_where(F.col("volume_count").isNotNull(), "match_count"),
    }


def compute_scope_totals(sums: DataFrame) -> DataFrame:
    """Compute the token total ``n`` per scope from ``word_sums``, avoiding a second input scan."""
    return sums.groupBy(*get_scope_columns(sums)).agg(checked_sum("c").alias("n"))


def attach_first_count(
    pairs: DataFrame, words: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``c1``. An inner join drops the pairs whose first word has no positive count."""
    return _join_word_count(pairs, words, "w1", "c1", "w2", how)


def attach_second_count(
    pairs: DataFrame, words: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``c2``. An inner join drops the pairs whose second word has no positive count."""
    return _join_word_count(pairs, words, "w2", "c2", "w1", how)


def attach_total(df: DataFrame, totals: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``n``. An inner join drops the rows whose scope has no total."""
    scope_cols = [name for name in totals.columns if name != "n"]
    return df.join(broadcast_if_small(totals), scope_cols, how)


def join_marginal_counts(pairs: DataFrame, sums: DataFrame) -> DataFrame:
    """Add ``c1``, ``c2`` and ``n`` to pair counts from the output of ``materialize_word_sums``."""
    with_word_counts = attach_second_count(attach_first_count(pairs, sums), sums)
    return attach_total(with_word_counts, compute_scope_totals(sums)).select(
        *pairs.columns, "c1", "c2", "n"
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions as ``word``, ``collocate`` and the collocate's ``side``."""
    return pairs.selectExpr(
        "*", "stack(2, w1, 'right', w2, w2, 'left', w1) AS (word, side, collocate)"
    )


def collect_per_corpus(summary: DataFrame, rows_each: int = 1) -> list[Row]:
    """Collect a small per-corpus summary, for jobs that keep a directory or model per corpus.

    Raise ``ValueError`` if the row count exceeds ``rows_each`` times the session's corpus limit
    (1000 by default).
    """
    max_corpora = int(summary.sparkSession.conf.get(MAX_CORPORA_SETTING, "1000"))
    description = f"rows, at {rows_each} per corpus; raise {MAX_CORPORA_SETTING}"
    return collect_at_most(summary, max_corpora * rows_each, description)


def collect_corpus_names(df: DataFrame) -> list[str]:
    """Return the distinct corpus names in sorted order."""
    return sorted(
        row.corpus for row in collect_per_corpus(df.select("corpus").distinct())
    )


def _sum_counts(
    df: DataFrame,
    by: Sequence[str] | None,
    word_cols: list[str],
    name: str,
    **more: Column,
) -> DataFrame:
    scope_cols = get_decade_scope_columns(df) if by is None else by
    if "decade" in scope_cols and "decade" not in df.columns:
        df = with_decade(df)
    return df.groupBy(*scope_cols, *word_cols).agg(
        checked_sum("match_count").alias(name),
        *(aggregate.alias(alias) for alias, aggregate in more.items()),
    )


def _join_word_count(
    pairs: DataFrame,
    words: DataFrame,
    word_col: str,
    count_col: str,
    other_word_col: str,
    how: str,
) -> DataFrame:
    join_keys = [word_col, *get_scope_columns(words)]
    counts = (
        words.filter("c > 0")
        .withColumnsRenamed({"word": word_col, "c": count_col})
        .select(*join_keys, count_col)
    )
    # Frequent words occur in the most pairs, so the word count is a proxy for rows per join key.
    return lookup_join(
        pairs, counts, join_keys, spread_by=[other_word_col], load=counts, how=how
    )
