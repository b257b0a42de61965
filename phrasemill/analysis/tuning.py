"""Diagnostics for tuning stop lists and minimum count thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phrasemill.functions.arithmetic import checked_sum, sum_where
from phrasemill.operators.counts import (
    CORPUS_KEY,
    DECADE_KEY,
    DECADE_PAIR_KEY,
    pair_counts,
    word_sums,
)
from phrasemill.operators.joins import materialize_if_large
from phrasemill.operators.ordering import top_k
from phrasemill.operators.scoring import REPORT_SIZE, top_k_from_materialized
from phrasemill.operators.stopwords import drop_stop_unigrams, flag_stop_words
from phrasemill.runtime.scratch import materialize


def compute_stop_word_impact(pairs: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Count the pair rows that each stop word removes from each corpus, with 0 for unused entries.

    ``sole_rows`` counts rows with no other stop word, which would be restored if this one were
    removed from the list. Rows are pre-aggregated by the stop words they contain, so the size of
    the intermediate table depends on the stop list rather than the input.
    """
    matched_words_sql = "array_distinct(array_compact(array(first_stop, second_stop)))"
    stopword_counts = materialize(
        flag_stop_words(pairs, stopwords, first_listed="w1", second_listed="w2")
        .groupBy(
            "corpus",
            F.expr("if(first_listed, w1, NULL) AS first_stop"),
            F.expr("if(second_listed, w2, NULL) AS second_stop"),
        )
        .agg(F.count("*").alias("rows"), checked_sum("match_count").alias("matches"))
        .withColumn("held", F.expr(matched_words_sql))
    )
    removed_counts = (
        stopword_counts.withColumn("word", F.explode("held"))
        .groupBy("corpus", "word")
        .agg(
            F.sum("rows").alias("removed_rows"),
            checked_sum("matches").alias("removed_matches"),
            sum_where(F.size("held") == 1, "rows").alias("sole_rows"),
        )
    )
    all_stopwords = stopwords.agg(F.collect_set("word")).scalar()
    corpora = (
        stopword_counts.select("corpus").distinct().withColumn("listed", all_stopwords)
    )
    corpus_stopwords = corpora.select("corpus", F.explode("listed").alias("word"))
    return corpus_stopwords.join(removed_counts, ["corpus", "word"], "left").fillna(0)


def find_stop_word_candidates(
    pairs: DataFrame, report: DataFrame, stopwords: DataFrame, k: int = 100
) -> DataFrame:
    """Return the ``k`` non-stop words per corpus with the most distinct neighbours.

    ``report_rows`` is the number of ``report`` rows that making it a stop word would remove.
    """
    exploded_word = F.explode(F.array_distinct(F.array("w1", "w2"))).alias("word")

    def count_rows_per_word(df: DataFrame, count_col: str) -> DataFrame:
        counts = df.select("corpus", exploded_word).groupBy("corpus", "word").count()
        return counts.withColumnRenamed("count", count_col)

    unordered_pairs = (
        pair_counts(pairs, CORPUS_KEY)
        .filter("c12 > 0")
        .selectExpr("corpus", "least(w1, w2) AS w1", "greatest(w1, w2) AS w2")
        .distinct()
    )
    candidates = drop_stop_unigrams(
        count_rows_per_word(unordered_pairs, "neighbours"), stopwords
    )
    return (
        top_k(candidates, CORPUS_KEY, [F.desc("neighbours"), "word"], k)
        .join(count_rows_per_word(report, "report_rows"), ["corpus", "word"], "left")
        .select("corpus", "rank", "word", "neighbours", "report_rows")
        .fillna(0, "report_rows")
    )


def compute_punctuation_usage(
    words: DataFrame, pairs: DataFrame, marks: DataFrame, stopwords: DataFrame
) -> DataFrame:
    """Count each of ``marks`` per corpus, alone and in pairs, and flag those on the stop list.

    Only rows that contain a punctuation mark are shuffled.
    """
    mark_unigrams = flag_stop_words(words, marks, is_mark="word").filter("is_mark")
    unigram_usage = word_sums(mark_unigrams, CORPUS_KEY).selectExpr(
        "corpus", "word", "c AS word_count"
    )
    mark_bigrams = flag_stop_words(pairs, marks, first="w1", second="w2").filter(
        "first OR second"
    )
    matched_marks_sql = "array_distinct(array_compact(array(if(first, w1, NULL), if(second, w2, NULL))))"
    bigram_usage = pair_counts(
        mark_bigrams, [*CORPUS_KEY, "first", "second"]
    ).selectExpr(
        "corpus",
        f"explode({matched_marks_sql}) AS word",
        "1L AS pairs",
        "c12 AS pair_matches",
    )
    metric_cols = ("word_count", "pairs", "pair_matches")
    usage = (
        unigram_usage.unionByName(bigram_usage, allowMissingColumns=True)
        .fillna(0)
        .groupBy("corpus", "word")
        .agg(*(checked_sum(name).alias(name) for name in metric_cols))
    )
    return flag_stop_words(usage, stopwords, listed="word").selectExpr(
        "corpus", "word AS mark", *metric_cols, "listed"
    )


def compute_frequency_spectrum(scores: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Count the pairs and report rows per decade that each minimum ``c12`` would retain.

    The window runs over distinct counts only, and a decade of n tokens has at most sqrt(2n).
    """
    scores = materialize_if_large(scores.select(*DECADE_PAIR_KEY, "c12", "llr"))
    indicators = scores.selectExpr(
        *DECADE_KEY, "c12", "1 AS scored", "0 AS reported"
    ).union(top_k_from_materialized(scores, k).selectExpr(*DECADE_KEY, "c12", "0", "1"))
    count_desc_window = Window.partitionBy(*DECADE_KEY).orderBy(F.desc("c12"))
    return (
        indicators.groupBy(*DECADE_KEY, "c12")
        .agg(F.sum("scored").alias("pairs"), F.sum("reported").alias("reported"))
        .select(
            *DECADE_KEY,
            "c12",
            "pairs",
            F.sum("pairs").over(count_desc_window).alias("pairs_kept"),
            F.sum("reported").over(count_desc_window).alias("report_rows_kept"),
        )
    )
