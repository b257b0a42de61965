"""Comparisons between consecutive decades and between corpus editions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from phrasemill.functions.arithmetic import (
    checked_sum,
    cross_product_difference,
    fraction_sort_keys,
)
from phrasemill.operators.counts import (
    DECADE_KEY,
    DECADE_PAIR_KEY,
    PAIR_KEY,
    decade_totals,
    symmetrize_pairs,
    pair_counts,
    word_counts,
)
from phrasemill.operators.joins import broadcast_if_small
from phrasemill.operators.ordering import top_k
from phrasemill.operators.records import union_with_kind
from phrasemill.operators.scoring import REPORT_SIZE, filter_strong_pairs
from phrasemill.runtime.scratch import materialize


def compare_reports(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    """Diff two reports, returning each pair's old and new rank and score, and its change status."""
    status = """CASE WHEN old_rank IS NULL THEN 'added' WHEN new_rank IS NULL THEN 'removed'
                     WHEN old_rank = new_rank THEN 'same' ELSE 'moved' END AS status"""
    old_ranks = old_report.selectExpr(
        *DECADE_PAIR_KEY, "rank AS old_rank", "llr AS old_llr"
    )
    new_ranks = new_report.selectExpr(
        *DECADE_PAIR_KEY, "rank AS new_rank", "llr AS new_llr"
    )
    return old_ranks.join(new_ranks, DECADE_PAIR_KEY, "full").selectExpr(
        *DECADE_PAIR_KEY, "old_rank", "new_rank", "old_llr", "new_llr", status
    )


def compute_rank_changes(report: DataFrame) -> DataFrame:
    """Return the pairs that enter, leave or stay in the report between consecutive decades."""
    by_decade = Window.partitionBy(*DECADE_KEY)
    min_report_size = F.least(
        *(F.count(name).over(by_decade) for name in ("rank", "previous_rank"))
    )
    status = """CASE WHEN previous_rank IS NULL THEN 'entered'
                     WHEN rank IS NULL THEN 'left' ELSE 'stayed' END AS status"""
    return (
        _align_with_previous_decade(report, PAIR_KEY, "rank", "rank", "previous_rank")
        .withColumn("comparable", min_report_size > 0)
        .filter("comparable")
        .selectExpr(
            *DECADE_PAIR_KEY,
            "rank",
            "previous_rank",
            status,
            "previous_rank - rank AS places_gained",
        )
    )


def find_strong_pair_streaks(scores: DataFrame) -> DataFrame:
    """Find the runs of consecutive decades in which a pair is strong."""
    streak_id = F.col("decade") - 10 * F.row_number().over(
        _decade_window(PAIR_KEY)
    ).cast("bigint")
    return (
        filter_strong_pairs(scores)
        .withColumn("streak", streak_id)
        .groupBy(*PAIR_KEY, "streak")
        .agg(
            F.min("decade").alias("first_decade"),
            F.max("decade").alias("last_decade"),
            F.count("*").cast("int").alias("decades"),
            checked_sum("c12").alias("matches"),
            F.min("llr").alias("best_llr"),
        )
        .drop("streak")
    )


def compute_decade_overlap(scores: DataFrame) -> DataFrame:
    """Count the strong pairs shared by every two decades of a corpus.

    Pairs that are strong in the same set of decades are aggregated first, so decade combinations
    are generated only once per distinct set.
    """
    decade_set_counts = (
        filter_strong_pairs(scores)
        .groupBy(*reversed(PAIR_KEY))
        .agg(F.sort_array(F.collect_list("decade")).alias("decades"))
        .groupBy("corpus", "decades")
        .count()
    )
    shared_counts = materialize(
        decade_set_counts.selectExpr("*", "posexplode(decades) AS (i, decade_a)")
        .selectExpr("*", "explode(slice(decades, i + 1, size(decades))) AS decade_b")
        .groupBy("corpus", "decade_a", "decade_b")
        .agg(F.sum("count").alias("shared"))
    )
    following_window = _decade_window(["corpus"]).rowsBetween(
        1, Window.unboundedFollowing
    )
    return (
        shared_counts.filter("decade_a = decade_b")
        .selectExpr("corpus", "decade_a AS decade", "shared AS pairs")
        .withColumn(
            "later", F.collect_list(F.struct("decade", "pairs")).over(following_window)
        )
        .select("corpus", "decade", "pairs", F.inline("later"))
        .toDF("corpus", "decade_a", "pairs_a", "decade_b", "pairs_b")
        .join(shared_counts, ["corpus", "decade_a", "decade_b"], "left")
        .fillna(0, "shared")
        .withColumn("jaccard", F.expr("shared / (pairs_a + pairs_b - shared)"))
    )


def find_top_frequency_changes(
    words: DataFrame, pairs: DataFrame, min_count: int = 20, k: int = REPORT_SIZE
) -> DataFrame:
    """Find the top ``k`` rising and falling pairs by decade-over-decade relative frequency.

    Both counts use add-one smoothing, so pairs missing from either decade have a finite ``growth``.
    """
    totals = _align_with_previous_decade(
        decade_totals(words), ["corpus"], "n", "n", "n_before"
    )
    counts = pair_counts(pairs).filter("c12 > 0")
    current = F.col("count_now") + 1
    previous = F.col("count_before") + 1
    changes = (
        _align_with_previous_decade(
            counts, PAIR_KEY, "c12", "count_now", "count_before"
        )
        .fillna(0, ["count_now", "count_before"])
        .filter(f"count_now >= {min_count} - count_before")
        .join(broadcast_if_small(totals.filter("n > 0 AND n_before > 0")), DECADE_KEY)
        .withColumn(
            "trend",
            F.signum(cross_product_difference(current, "n_before", previous, "n")).cast(
                "int"
            ),
        )
        .filter("trend <> 0")
    )
    # Both totals are constant within a decade, so the counts alone determine the sort order.
    sort_keys = [-F.col("trend") * key for key in fraction_sort_keys(current, previous)]
    return top_k(
        changes, ["trend", *DECADE_KEY], [*sort_keys, "w1", "w2"], k
    ).selectExpr(
        *DECADE_KEY,
        "if(trend > 0, 'rising', 'fading') AS direction",
        "rank",
        "w1",
        "w2",
        "count_before",
        "count_now",
        "((count_now + 1) / n) / ((count_before + 1) / n_before) AS growth",
    )


def compute_vocabulary_turnover(words: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count the words and pairs that are present, first seen and last seen in each decade."""
    ngrams = union_with_kind(
        word_counts(words).selectExpr(*DECADE_KEY, "'' AS w1", "word AS w2"),
        pair_counts(pairs).filter("c12 > 0").select(*DECADE_PAIR_KEY),
    )
    window = _decade_window(["kind", *PAIR_KEY])
    return (
        ngrams.withColumn("is_first", F.lag("decade").over(window).isNull())
        .withColumn("is_last", F.lead("decade").over(window).isNull())
        .groupBy("corpus", "kind", "decade")
        .agg(
            F.count("*").alias("present"),
            F.count_if("is_first").alias("first_seen"),
            F.count_if("is_last").alias("last_seen"),
        )
        .withColumn(
            "seen_so_far", F.sum("first_seen").over(_decade_window(["corpus", "kind"]))
        )
    )


def compute_context_shifts(pairs: DataFrame, min_contexts: int = 5) -> DataFrame:
    """Compute the cosine similarity of each word's context counts between consecutive decades.

    Each pair's previous count comes from a lag, which reduces the cosine to simple per-word sums.
    Context vectors are never materialized.
    """
    counts = pair_counts(pairs).filter("c12 > 0")
    context_stats = (
        symmetrize_pairs(counts.withColumn("earlier", lag_one_decade("c12", PAIR_KEY)))
        .groupBy(*DECADE_KEY, "word")
        .agg(
            F.count("*").alias("contexts"),
            F.count("earlier").alias("shared"),
            F.expr("coalesce(sum(double(c12) * earlier), 0) AS dot"),
            F.expr("sum(double(c12) * c12) AS squares"),
        )
    )
    return (
        context_stats.withColumn(
            "earlier_contexts", lag_one_decade("contexts", ["corpus", "word"])
        )
        .withColumn("earlier_squares", lag_one_decade("squares", ["corpus", "word"]))
        .filter(f"contexts >= {min_contexts} AND earlier_contexts >= {min_contexts}")
        .selectExpr(
            *DECADE_KEY,
            "word",
            "shared",
            "dot / sqrt(squares * earlier_squares) AS cosine",
        )
    )


def lag_one_decade(column: str, keys: list[str]) -> Column:
    """Return ``column`` for the same ``keys`` one decade earlier, or null if that decade is missing."""
    window = _decade_window(keys)
    is_consecutive = F.lag("decade").over(window).cast("bigint") + 10 == F.col("decade")
    return F.when(is_consecutive, F.lag(column).over(window))


def _decade_window(keys: list[str]) -> WindowSpec:
    return Window.partitionBy(*reversed(keys)).orderBy("decade")


def _align_with_previous_decade(
    df: DataFrame, keys: list[str], value: str, current_col: str, previous_col: str
) -> DataFrame:
    """Return the current and previous decade's ``value`` for each key and decade that has either."""
    stack_expr = f"""stack(2, decade, {value}, NULL, try_add(decade, 10), NULL, {value})
                AS (decade, {current_col}, {previous_col})"""
    return (
        df.selectExpr(*keys, stack_expr)
        .groupBy(*keys, "decade")
        .agg(
            F.max(current_col).alias(current_col),
            F.max(previous_col).alias(previous_col),
        )
    )
