"""Data quality checks on both inputs that explain what the main job silently drops or mis-scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasemill.functions.arithmetic import checked_sum, sum_where
from phrasemill.functions.association import inconsistency_reason
from phrasemill.operators.counts import (
    DECADE_KEY,
    DECADE_PAIR_KEY,
    PAIR_KEY,
    YEAR_KEY,
    attach_first_count,
    attach_second_count,
    attach_total,
    pair_counts,
    materialize_word_sums,
    compute_scope_totals,
    with_decade,
    word_sums,
)
from phrasemill.operators.joins import broadcast_if_small
from phrasemill.operators.records import validate_records, with_bigram_words
from phrasemill.operators.scoring import REPORT_SIZE, score_llr, top_k_from_materialized
from phrasemill.operators.stopwords import drop_stop_bigrams, flag_stop_words
from phrasemill.runtime.scratch import materialize


def count_record_outcomes(
    words: DataFrame,
    bigram_records: DataFrame,
    stopwords: DataFrame,
    k: int = REPORT_SIZE,
) -> DataFrame:
    """Count raw bigram records per corpus by their final outcome in the job.

    The records are scanned once. Those dropped before counting have their grouping keys set to null,
    so partial aggregation reduces them to one row per drop reason before the shuffle.
    """
    validated = with_decade(with_bigram_words(validate_records(bigram_records)))
    drop_reason = """CASE WHEN reason IS NOT NULL THEN 'malformed'
                      WHEN w1 IS NULL THEN 'not_two_words'
                      WHEN first_listed OR second_listed THEN 'stop_word' END"""
    pair_keys = [
        F.expr(f"if(dropped IS NULL, {name}, NULL) AS {name}")
        for name in DECADE_PAIR_KEY[1:]
    ]
    record_counts = (
        flag_stop_words(validated, stopwords, first_listed="w1", second_listed="w2")
        .withColumn("dropped", F.expr(drop_reason))
        .groupBy("corpus", "dropped", *pair_keys)
        .agg(
            F.count("*").alias("records"),
            sum_where(F.col("reason").isNull(), "match_count").alias("c12"),
        )
    )
    sums = materialize_word_sums(words)
    with_word_counts = attach_second_count(
        attach_first_count(record_counts, sums, "left"), sums, "left"
    )
    scored = materialize(
        score_llr(attach_total(with_word_counts, compute_scope_totals(sums), "left"))
    )
    report = top_k_from_materialized(scored.filter("c1 > 0 AND c2 > 0"), k).select(
        *DECADE_PAIR_KEY, "rank"
    )
    outcome = """CASE WHEN dropped IS NOT NULL THEN dropped
                      WHEN c1 IS NULL THEN 'no_first_count'
                      WHEN c2 IS NULL THEN 'no_second_count'
                      WHEN rank IS NOT NULL THEN 'reported'
                      WHEN isnan(llr) THEN 'nan_score' ELSE 'below_top' END"""
    return (
        scored.join(broadcast_if_small(report), DECADE_PAIR_KEY, "left")
        .groupBy("corpus", F.expr(outcome).alias("outcome"))
        .agg(F.sum("records").alias("records"), checked_sum("c12").alias("match_sum"))
    )


def find_words_without_counts(
    words: DataFrame, pairs: DataFrame, stopwords: DataFrame
) -> DataFrame:
    """Find words with no positive count in a decade, and count the pairs dropped as a result."""
    pair_totals_by_word = (
        pair_counts(drop_stop_bigrams(pairs, stopwords))
        .withColumn("word", F.explode(F.array_distinct(F.array("w1", "w2"))))
        .groupBy(*DECADE_KEY, "word")
        .agg(F.count("*").alias("lost_pairs"), checked_sum("c12").alias("lost_matches"))
    )
    return (
        pair_totals_by_word.join(word_sums(words), [*DECADE_KEY, "word"], "left")
        .filter("c IS NULL OR c <= 0")
        .selectExpr(
            *DECADE_KEY, "word", "c AS word_count", "lost_pairs", "lost_matches"
        )
    )


def find_inconsistent_pairs(scores: DataFrame) -> DataFrame:
    """Return the scored pairs with inconsistent counts, along with the ``reason``."""
    with_reason = scores.select(
        *DECADE_PAIR_KEY, "c12", "c1", "c2", "n", inconsistency_reason().alias("reason")
    )
    return with_reason.filter("reason IS NOT NULL")


def compute_marginal_coverage(words: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compare each word's count with the total counts of the pairs where it is first or second.

    Both inputs are unioned into one aggregation, so there is a single shuffle and no join.
    """
    unigram_rows = words.selectExpr(
        *YEAR_KEY,
        "word",
        "match_count AS word_count",
        "0L AS as_first",
        "0L AS as_second",
    )
    bigram_rows = pairs.selectExpr(
        *YEAR_KEY,
        "stack(2, w1, match_count, 0L, w2, 0L, match_count) AS (word, as_first, as_second)",
    )
    coverage = "if(word_count > 0, greatest(as_first, as_second) / word_count, NULL)"
    return (
        with_decade(unigram_rows.unionByName(bigram_rows, allowMissingColumns=True))
        .groupBy(*DECADE_KEY, "word")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("word_count", "as_first", "as_second")
            )
        )
        .withColumn("coverage", F.expr(coverage))
    )


def find_duplicate_keys(pairs: DataFrame) -> DataFrame:
    """Find (pair, year) keys with multiple rows, and sum them with and without exact duplicates."""
    distinct_rows = pairs.groupBy(
        *PAIR_KEY, "year", "match_count", "page_count", "volume_count"
    ).count()
    return (
        distinct_rows.groupBy(*PAIR_KEY, "year")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            checked_sum(F.col("match_count") * F.col("count")).alias("match_sum"),
            checked_sum("match_count").alias("match_sum_distinct"),
        )
        .filter("row_count > 1")
    )


def profile_corpus(words: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Compute token, stop word and vocabulary counts by year, by decade and overall.

    Each grain is rolled up from the next finer one, so the input is scanned once.
    """
    yearly = word_sums(words, YEAR_KEY).withColumnRenamed("c", "match_count")
    by_decade = word_sums(yearly, DECADE_KEY).withColumnRenamed("c", "match_count")
    rollups = (
        yearly.selectExpr(
            "corpus", "'year' AS grain", "year AS period", "word", "match_count AS c"
        )
        .union(
            by_decade.selectExpr("corpus", "'decade'", "decade", "word", "match_count")
        )
        .union(
            word_sums(by_decade, ["corpus"]).selectExpr(
                "corpus", "'all'", "0", "word", "c"
            )
        )
    )
    return (
        flag_stop_words(rollups, stopwords, listed="word")
        .groupBy("corpus", "grain", "period")
        .agg(
            checked_sum("c").alias("tokens"),
            sum_where(F.col("listed"), "c").alias("stop_tokens"),
            F.expr("count_if(c > 0) AS words"),
            F.expr("count_if(c = 1) AS words_once"),
        )
    )
