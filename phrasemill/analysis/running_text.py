"""Analyze collocations in dated passages: token merging, multiword expressions and concordances.

``passages`` has a unique ``passage_id``, ``corpus``, ``year`` and ``text``. A *position* locates
two consecutive tokens in a line. All windows and arrays here are limited to a single passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from phrasemill.functions.text import SENTENCE_MARKS, tokenize_with_line_breaks
from phrasemill.operators.counts import (
    DECADE_KEY,
    DECADE_PAIR_KEY,
    join_marginal_counts,
    with_decade,
)
from phrasemill.operators.documents import (
    count_ngrams,
    repartition_if_small,
    explode_token_pairs,
)
from phrasemill.operators.joins import broadcast_if_small, lookup_join
from phrasemill.operators.scoring import (
    REPORT_SIZE,
    STRONG_MIN_COUNT,
    score_llr,
    strength_order,
    filter_strong_pairs,
)
from phrasemill.operators.shortlist import select_strongest_pairs
from phrasemill.operators.stopwords import drop_stop_bigrams
from phrasemill.runtime.frames import with_columns_once
from phrasemill.runtime.scratch import materialize
from phrasemill.sources.stop_lists import stopwords_of


def merge_collocation_tokens(passages: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Tokenize each passage into ``units``, greedily merging strong pairs, strongest first.

    ``joined`` is the number of merges. No iteration is needed: in a run of increasingly strong
    adjacent pairs every second one is merged, so a pair is merged if and only if that run has even
    length on both sides of it.
    """
    position = F.col("at")
    strength = F.col("strength")

    def has_even_run(window: WindowSpec) -> Column:
        is_adjacent = F.abs(F.lag(position).over(window) - position) == 1
        prev_is_stronger = F.nvl(
            is_adjacent & (F.lag(strength).over(window) < strength), F.lit(False)
        )
        return (
            position
            - F.last(F.when(~prev_is_stronger, position), ignorenulls=True).over(window)
        ) % 2 == 0

    positions = _find_strong_pair_positions(passages, stopwords).withColumn(
        "strength", F.struct(*strength_order(), position)
    )
    flagged = positions.withColumn(
        "chosen",
        has_even_run(_passage_window(position))
        & has_even_run(_passage_window(position.desc())),
    )
    merges_by_passage = flagged.filter("chosen").groupBy("passage_id")
    second_positions = merges_by_passage.agg(
        F.collect_list(position + 1).alias("seconds")
    )
    tokenized = with_columns_once(
        repartition_if_small(passages).join(second_positions, "passage_id", "left"),
        words=tokenize_with_line_breaks(F.expr(r"nvl(text, '') || '\n'")),
        absorbed=F.expr("nvl(seconds, array())"),
    )
    unit_starts = F.expr("array_except(sequence(0, size(words) - 1), absorbed)")
    unit_sql = (
        "if(get(starts, i + 1) = at + 2, words[at] || ' ' || words[at + 1], words[at])"
    )
    return with_columns_once(tokenized, starts=unit_starts).selectExpr(
        *("passage_id", "corpus", "year"),
        rf"array_remove(transform(starts, (at, i) -> {unit_sql}), '\n') AS units",
        "size(absorbed) AS joined",
    )


def find_repeated_expressions(
    passages: DataFrame, stopwords: DataFrame, min_occurrences: int = 5
) -> DataFrame:
    """Find recurring sequences of three or more distinct tokens linked by strong pairs.

    Sequences that occur only within a longer one are excluded. A sequence of distinct tokens is
    determined by its set of pairs, so the XOR of the pair hashes is a grouping key for any length.
    The text is reconstructed only for sequences in the result, from one occurrence of each.
    """
    chains = materialize(
        _group_into_chains(
            _find_strong_pair_positions(passages, stopwords).filter("w1 <> w2")
        )
    )
    sequence_key = [*DECADE_KEY, "words", "fingerprint"]
    occurrences = (
        chains.selectExpr("*", "explode(places) AS last")
        .filter("last.earliest < last.at AND chain < last.at")
        .withColumn(
            "at",
            F.expr("explode(sequence(greatest(last.earliest, chain), last.at - 1))"),
        )
        .withColumn("first", F.expr("places[at - chain]"))
        .filter("first.w1 <> last.w2")
        .selectExpr(
            *(*DECADE_KEY, "passage_id", "chain", "at"),
            "last.at - at + 2 AS words",
            "last.so_far ^ first.so_far ^ first.hash AS fingerprint",
            "first.hash AS first_hash",
            "last.hash AS last_hash",
        )
    )
    boundary_hash_cols = ["first_hash", "last_hash"]
    frequent_sequences = materialize(
        occurrences.groupBy(*sequence_key, *boundary_hash_cols, "passage_id")
        .agg(
            F.count("*").alias("uses"),
            F.min("chain").alias("chain"),
            F.min("at").alias("at"),
        )
        .groupBy(*sequence_key, *boundary_hash_cols)
        .agg(
            F.sum("uses").alias("occurrences"),
            F.count("*").alias("passages"),
            *(
                F.min_by(name, "passage_id").alias(name)
                for name in ("passage_id", "chain", "at")
            ),
        )
        .filter(F.col("occurrences") >= min_occurrences)
    )
    subsequence_sql = "explode(array(fingerprint ^ first_hash, fingerprint ^ last_hash)) AS fingerprint"
    subsequences = frequent_sequences.selectExpr(
        *DECADE_KEY, "words - 1 AS words", subsequence_sql, "occurrences"
    )
    closed_sequences = frequent_sequences.join(
        subsequences, [*sequence_key, "occurrences"], "left_anti"
    )
    return (
        closed_sequences.join(chains.drop(*DECADE_KEY), ["passage_id", "chain"])
        .withColumn("own", F.expr("slice(places, at - chain + 1, words - 1)"))
        .selectExpr(
            *DECADE_KEY,
            "concat_ws(' ', own[0].w1, own.w2) AS expression",
            *("words", "occurrences", "passages"),
            "array_max(own.llr) AS weakest_llr",
        )
    )


def build_concordance(
    passages: DataFrame,
    stopwords: DataFrame,
    k: int = REPORT_SIZE,
    context_size: int = 5,
) -> DataFrame:
    """Return every occurrence of each reported collocation with its surrounding context.

    The context is up to ``context_size`` tokens on each side, from the same line.
    """
    unigram_counts, bigram_counts = count_ngrams(passages, stopwords)
    report = materialize(
        select_strongest_pairs(bigram_counts, unigram_counts, k).select(
            *DECADE_PAIR_KEY, "rank"
        )
    )
    left_context_sql = f"slice(words, greatest(position - {context_size}, 1), least(position - 1, {context_size}))"
    return (
        explode_token_pairs(with_decade(passages))
        .join(broadcast_if_small(report), DECADE_PAIR_KEY)
        .selectExpr(
            *(*DECADE_KEY, "rank", "w1", "w2", "passage_id", "line_no", "position"),
            f"array_join({left_context_sql}, ' ') AS left_context",
            f"array_join(slice(words, position + 2, {context_size}), ' ') AS right_context",
        )
    )


def _passage_window(order_by: Column, *partition_cols: str) -> WindowSpec:
    return Window.partitionBy("passage_id", *partition_cols).orderBy(order_by)


def _find_strong_pair_positions(passages: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return the position (``at``) and ``llr`` of every occurrence of a strong pair.

    Positions differ by 1 only for adjacent pairs in the same line.
    """
    stopwords = stopwords.select("word").union(
        stopwords_of(stopwords.sparkSession, [*SENTENCE_MARKS, "\n"])
    )
    unigram_counts, bigram_counts = count_ngrams(passages, stopwords)
    frequent_pairs = bigram_counts.filter(F.col("c12") >= STRONG_MIN_COUNT)
    strong_pairs = materialize(
        filter_strong_pairs(
            score_llr(join_marginal_counts(frequent_pairs, unigram_counts))
        )
    )
    dated_passages = repartition_if_small(
        with_decade(passages.filter("year IS NOT NULL"))
    )
    positions = (
        with_columns_once(dated_passages, words=tokenize_with_line_breaks("text"))
        .selectExpr("*", "posexplode(words) AS (at, w1)")
        .selectExpr(*DECADE_KEY, "passage_id", "at", "w1", "get(words, at + 1) AS w2")
    )
    scores = strong_pairs.select(*DECADE_PAIR_KEY, "llr")
    key_counts = strong_pairs.select(*DECADE_PAIR_KEY, "c12")
    return lookup_join(
        drop_stop_bigrams(positions, stopwords),
        scores,
        DECADE_PAIR_KEY,
        ["passage_id"],
        key_counts,
    )


def _group_into_chains(positions: DataFrame) -> DataFrame:
    """Collect each run of two or more adjacent pairs into ``places``, starting at ``chain``.

    Each element holds the pair's ``hash``, the cumulative XOR of the hashes (``so_far``), and the
    ``earliest`` start of a sequence ending there with no duplicate ``w1`` and no duplicate ``w2``.
    """
    position = F.col("at")
    window = _passage_window(position)
    prev_occurrences = (
        F.lag(position).over(_passage_window(position, word_col))
        for word_col in ("w1", "w2")
    )
    is_chain_start = ~F.lag(position).over(window).eqNullSafe(position - 1)
    annotated = positions.repartition("passage_id").withColumns(
        {
            "hash": F.xxhash64("w1", "w2"),
            "repeat": F.greatest(*prev_occurrences, F.lit(-1)),
        }
    )
    cumulative_cols = {
        "so_far": F.bit_xor("hash").over(window),
        "earliest": F.max("repeat").over(window) + 1,
        "chain": F.max(F.when(is_chain_start, position)).over(window),
    }
    pair_struct = F.struct(position, "w1", "w2", "llr", "hash", "so_far", "earliest")
    return (
        annotated.withColumns(cumulative_cols)
        .groupBy("passage_id", *DECADE_KEY, "chain")
        .agg(F.sort_array(F.collect_list(pair_struct)).alias("places"))
        .filter("size(places) > 1")
    )
