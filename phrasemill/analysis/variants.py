"""Report variants with alternative periods, normalization, stop lists, marginals and filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phrasemill.functions.arithmetic import checked_sum, cross_product_difference
from phrasemill.functions.association import (
    scaled_excess_count,
    expected_count,
    log_likelihood_ratio,
)
from phrasemill.functions.text import normalize_spelling, is_ascii
from phrasemill.operators.counts import (
    CORPUS_KEY,
    DECADE_KEY,
    PAIR_KEY,
    attach_first_count,
    attach_second_count,
    attach_total,
    decade_totals,
    pair_counts,
    materialize_word_sums,
    compute_scope_totals,
    volume_aggregates,
    word_sums,
)
from phrasemill.operators.joins import (
    broadcast_if_small,
    materialize_if_large,
    lookup_join,
)
from phrasemill.operators.scoring import (
    REPORT_SIZE,
    filter_consistent_pairs,
    score_llr,
    top_per_decade,
)
from phrasemill.operators.shortlist import (
    select_strongest_via_shortlist,
    select_strongest_pairs,
)
from phrasemill.operators.stopwords import drop_stop_bigrams, flag_stop_words
from phrasemill.plans.collocations import top_pairs
from phrasemill.runtime.frames import with_columns_once
from phrasemill.runtime.scratch import materialize

_REPORT_ENTRY_COLUMNS = ["rank", "w1", "w2", "c12", "llr"]


def build_normalized_report(
    words: DataFrame, pairs: DataFrame, stopwords: DataFrame, k: int = REPORT_SIZE
) -> DataFrame:
    """Build the report after normalizing case and Unicode variants, including in the stop list.

    ``spellings`` is the number of original pairs merged into each normalized pair.
    """
    raw_word_counts = materialize_word_sums(words).withColumnRenamed("c", "match_count")
    raw_pair_counts = materialize_if_large(
        pair_counts(drop_stop_bigrams(pairs, stopwords))
    )
    pair_words = raw_pair_counts.select(F.explode(F.array("w1", "w2")).alias("word"))
    all_words = (
        raw_word_counts.select("word").union(pair_words).union(stopwords.select("word"))
    )
    non_ascii_mapping = materialize(normalize_non_ascii_words(all_words))

    def normalize_columns(df: DataFrame, *columns: str) -> DataFrame:
        key_counts = non_ascii_mapping.select("word", "uses")
        for column in columns:
            lookup = non_ascii_mapping.select(F.col("word").alias(column), "folded")
            df = lookup_join(df, lookup, [column], df.columns, key_counts, "left")
            fallback = F.when(is_ascii(column), F.lower(column)).otherwise(
                F.col(column)
            )
            df = df.withColumn(column, F.coalesce("folded", fallback)).drop("folded")
        return df

    normalized_pairs = normalize_columns(
        raw_pair_counts.withColumnRenamed("c12", "match_count"), "w1", "w2"
    )
    filtered_pairs = drop_stop_bigrams(
        normalized_pairs, normalize_columns(stopwords, "word")
    )
    counts = pair_counts(filtered_pairs, spellings=F.count("*").cast("int"))
    word_counts = materialize(word_sums(normalize_columns(raw_word_counts, "word")))
    return select_strongest_pairs(counts, word_counts, k).select(
        *DECADE_KEY, *_REPORT_ENTRY_COLUMNS, "spellings"
    )


def normalize_non_ascii_words(words: DataFrame) -> DataFrame:
    """Map each non-ASCII ``word`` that normalization changes to its normalized form (``folded``).

    ``uses`` is the word's row count. Only non-ASCII words need the Python UDF, and they are
    deduplicated first so that each is processed once.
    """
    distinct_words = (
        words.filter(~is_ascii("word")).groupBy("word").agg(F.count("*").alias("uses"))
    )
    return with_columns_once(distinct_words, folded=normalize_spelling("word")).filter(
        "folded <> word"
    )


def build_report_by_direction(scores: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Rank positively (``attracted``) and negatively (``repelled``) associated pairs separately."""
    with_direction = (
        filter_consistent_pairs(scores)
        .withColumn("excess", scaled_excess_count())
        .filter("excess <> 0")
        .withColumn("direction", F.expr("if(excess > 0, 'attracted', 'repelled')"))
    )
    return (
        top_per_decade(with_direction, k, by=[*DECADE_KEY, "direction"])
        .withColumn("expected", expected_count())
        .select(*DECADE_KEY, "direction", "rank", "w1", "w2", "c12", "expected", "llr")
    )


def build_per_language_report(
    words: DataFrame, pairs: DataFrame, stop_lists: DataFrame, k: int = REPORT_SIZE
) -> DataFrame:
    """Build the report, filtering each corpus only by the stop list with the same name.

    ``stop_lists`` has ``word`` and ``list_name``. ``otherwise_stopped`` flags the pairs that the
    other lists would have removed.
    """
    corpus_stopwords = stop_lists.withColumnRenamed("list_name", "corpus")
    report = top_pairs(words, pairs, corpus_stopwords, k)
    return flag_stop_words(
        report, stop_lists, first_listed="w1", second_listed="w2"
    ).selectExpr(
        *DECADE_KEY,
        *_REPORT_ENTRY_COLUMNS,
        "first_listed OR second_listed AS otherwise_stopped",
    )


def build_all_time_report(
    words: DataFrame, pairs: DataFrame, stopwords: DataFrame, k: int = REPORT_SIZE
) -> DataFrame:
    """Return each corpus's strongest pairs overall, with the number of ``decades`` they occur in."""
    decade_counts = pair_counts(drop_stop_bigrams(pairs, stopwords))
    counts = decade_counts.groupBy(*PAIR_KEY).agg(
        checked_sum("c12").alias("c12"), F.expr("int(count_if(c12 > 0)) AS decades")
    )
    return select_strongest_pairs(
        counts, materialize_word_sums(words, CORPUS_KEY), k
    ).select(*CORPUS_KEY, *_REPORT_ENTRY_COLUMNS, "decades")


def build_sliding_window_report(
    words: DataFrame,
    pairs: DataFrame,
    stopwords: DataFrame,
    years: int = 10,
    k: int = REPORT_SIZE,
) -> DataFrame:
    """Build a report for every sliding window of ``years`` calendar years, in one-year steps.

    Windows are aggregated in blocks of ``years`` consecutive start years, one column per window.
    Each row contributes to two blocks, so it is replicated twice before the shuffle instead of
    once per window.
    """

    def aggregate_by_block(yearly_counts: DataFrame, item_cols: list[str]) -> DataFrame:
        block_start = f"bigint(year) - pmod(year, {years})"
        window_sums = (
            f"sum(match_count) FILTER (WHERE year - block BETWEEN {offset} AND {offset + years - 1})"
            for offset in range(years)
        )
        return (
            yearly_counts.selectExpr(
                "*", f"explode(array({block_start}, {block_start} - {years})) AS block"
            )
            .groupBy("corpus", "block", *item_cols)
            .agg(F.array(*map(F.expr, window_sums)).alias("sums"))
        )

    def explode_windows(blocks: DataFrame, count_col: str) -> DataFrame:
        return (
            blocks.selectExpr(
                "* EXCEPT (sums)", f"posexplode(sums) AS (start, {count_col})"
            )
            .filter(F.col(count_col).isNotNull())
            .selectExpr("* EXCEPT (block, start)", "block + start AS start_year")
        )

    word_counts = explode_windows(materialize(aggregate_by_block(words, ["word"])), "c")
    counts = explode_windows(
        aggregate_by_block(drop_stop_bigrams(pairs, stopwords), ["w1", "w2"]), "c12"
    )
    return select_strongest_via_shortlist(counts, word_counts, k).select(
        "corpus", "start_year", *_REPORT_ENTRY_COLUMNS
    )


def build_dispersion_filtered_report(
    words: DataFrame,
    pairs: DataFrame,
    stopwords: DataFrame,
    min_volumes: int = 5,
    max_per_volume: int = 5,
    k: int = REPORT_SIZE,
) -> DataFrame:
    """Build the report without pairs that are concentrated in a few books, such as running headers.

    Dispersion is measured on the rows that have a ``volume_count``; scores use all rows.
    """
    counts = pair_counts(drop_stop_bigrams(pairs, stopwords), **volume_aggregates())
    excess_matches = cross_product_difference(
        "in_volumes", F.lit(1), "volumes", F.lit(max_per_volume)
    )
    dispersed_pairs = counts.filter(
        (F.col("volumes") >= min_volumes) & (excess_matches <= 0)
    )
    return select_strongest_pairs(
        dispersed_pairs, materialize_word_sums(words), k
    ).select(*DECADE_KEY, *_REPORT_ENTRY_COLUMNS, "volumes")


def build_pairs_only_report(
    pairs: DataFrame, stopwords: DataFrame, k: int = REPORT_SIZE
) -> DataFrame:
    """Build the report without unigrams, using pair marginals for ``c1``, ``c2`` and ``n``."""
    counts = materialize_if_large(pair_counts(pairs).filter("c12 > 0"))

    def compute_marginals(word_col: str) -> DataFrame:
        word_rows = counts.selectExpr(
            *DECADE_KEY, f"{word_col} AS word", "c12 AS match_count"
        )
        return materialize_if_large(word_sums(word_rows))

    w1_marginals = compute_marginals("w1")
    with_c1 = attach_first_count(drop_stop_bigrams(counts, stopwords), w1_marginals)
    with_marginals = attach_total(
        attach_second_count(with_c1, compute_marginals("w2")),
        compute_scope_totals(w1_marginals),
    )
    return top_per_decade(score_llr(with_marginals), k).select(
        *DECADE_KEY, *_REPORT_ENTRY_COLUMNS
    )


def find_distinctive_pairs_by_decade(
    words: DataFrame, pairs: DataFrame, stopwords: DataFrame, k: int = REPORT_SIZE
) -> DataFrame:
    """Find the pairs most over-represented in each decade relative to the rest of the corpus.

    The score is the usual log-likelihood ratio, with the decade in place of the first word and the
    pair in place of the second. ``total`` is the pair's all-time count.
    """
    decade_sizes = decade_totals(words).withColumn(
        "all_n", F.sum("n").over(Window.partitionBy(*CORPUS_KEY))
    )
    overrepresented = (
        pair_counts(drop_stop_bigrams(pairs, stopwords))
        .withColumn("total", F.sum("c12").over(Window.partitionBy(*reversed(PAIR_KEY))))
        .join(broadcast_if_small(decade_sizes), DECADE_KEY)
        .filter("0 < c12 AND c12 <= total AND 0 < n AND n < all_n")
        .filter(cross_product_difference("c12", "all_n", "total", "n") > 0)
        .withColumn("llr", log_likelihood_ratio("c12", "n", "total", "all_n"))
    )
    return top_per_decade(overrepresented, k).select(
        *DECADE_KEY, *_REPORT_ENTRY_COLUMNS, "total"
    )
