"""Each pair's use year by year.

Rows are summed per pair and year before any window or list is formed, so a pair's history is
bounded by the calendar however many rows it came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from phrasemill.functions.arithmetic import (
    WIDE_INTEGER,
    checked_sum,
    cross_product_difference,
    round_to_six_decimals,
)
from phrasemill.functions.association import log_likelihood_ratio
from phrasemill.operators.counts import CORPUS_KEY, PAIR_KEY, YEAR_KEY, decade_totals
from phrasemill.operators.joins import broadcast_if_small, materialize_if_large

# Words come first, because sorts compare a prefix of the first column before all else.
_PAIR_KEYS = ["w2", "w1", "corpus"]


def get_covered_years(words: DataFrame) -> DataFrame:
    """The years whose total ``n`` is positive, with their ``place`` from 0 among ``all_years``."""
    return (
        decade_totals(words, YEAR_KEY)
        .filter("n > 0")
        .withColumn("place", F.row_number().over(_year_window(CORPUS_KEY)) - 1)
        .withColumn("all_years", F.count("*").over(Window.partitionBy(*CORPUS_KEY)))
    )


def collect_pair_histories(pairs: DataFrame) -> DataFrame:
    """One row per pair, with its ``years`` in order, the ``counts`` in them and their ``total``."""
    return (
        _aggregate_yearly_counts(pairs)
        .groupBy(*_PAIR_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct("year", "matches"))).alias("history"),
            checked_sum("matches").alias("total"),
        )
        .selectExpr(
            *PAIR_KEY, "history.year AS years", "history.matches AS counts", "total"
        )
    )


def compute_frequency_series(
    words: DataFrame, pairs: DataFrame, reach: int = 3
) -> DataFrame:
    """Each pair's yearly frequency per million words, plain and over ``reach`` years either way."""
    calendar = get_covered_years(words).select(
        *YEAR_KEY,
        "n",
        F.sum("n")
        .over(_year_window(CORPUS_KEY).rangeBetween(-reach, reach))
        .alias("nearby_n"),
    )
    return (
        _aggregate_yearly_counts(pairs)
        .join(broadcast_if_small(calendar), YEAR_KEY)
        .withColumn(
            "nearby",
            F.sum("matches").over(_year_window(_PAIR_KEYS).rangeBetween(-reach, reach)),
        )
        .selectExpr(
            *PAIR_KEY,
            "year",
            "matches",
            "1E6 * matches / n AS per_million",
            "1E6 * nearby / nearby_n AS smoothed",
        )
    )


def compute_pair_lifespans(pairs: DataFrame) -> DataFrame:
    """First and last use, peak, midpoint and longest silence, over the years of positive count."""
    so_far = _year_window(_PAIR_KEYS)
    whole = so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        _aggregate_yearly_counts(pairs)
        .filter("matches > 0")
        .select(
            "*",
            F.sum("matches").over(so_far).alias("reached"),
            F.sum("matches").over(whole).alias("total"),
            F.max("matches").over(whole).alias("peak"),
            F.lag("year").over(so_far).alias("year_before"),
        )
        .groupBy(*PAIR_KEY)
        .agg(
            F.expr("min(year) AS first_year"),
            F.expr("max(year) AS last_year"),
            F.expr("int(count(*)) AS active_years"),
            F.expr("max(total) AS total"),
            F.expr("min(year) FILTER (WHERE matches = peak) AS peak_year"),
            F.expr(
                "min(year) FILTER (WHERE reached >= total - reached) AS median_year"
            ),
            F.expr("coalesce(max(bigint(year) - year_before - 1), 0) AS longest_gap"),
        )
    )


def compute_mann_kendall_trends(
    words: DataFrame, pairs: DataFrame, min_years: int = 10
) -> DataFrame:
    """The Mann-Kendall statistic of each pair's relative frequency over all covered years.

    Years without the pair are not filled in. They tie with one another and lose to every year with
    it, so such a year gains one for each empty year before it and loses one for each after it.
    """
    rise = "int(sign(own.rate - earlier.rate))"
    against_earlier = (
        f"aggregate(slice(used, 1, at), 0L, (total, earlier) -> total + {rise})"
    )
    against_empty = "2 * (own.place - at) - (all_years - size(used))"
    mann_kendall = f"""aggregate(transform(used, (own, at) -> {against_earlier} + {against_empty}),
                                 0L, (total, gain) -> total + gain)"""
    return (
        _aggregate_yearly_counts(pairs)
        .filter("matches > 0")
        .join(broadcast_if_small(get_covered_years(words)), YEAR_KEY)
        .groupBy(*_PAIR_KEYS, "all_years")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, matches / n AS rate))) AS used"
            )
        )
        .filter(F.size("used") >= min_years)
        .withColumn("s", F.expr(mann_kendall))
        .selectExpr(
            *PAIR_KEY,
            "size(used) AS active_years",
            "s",
            "try_divide(s, all_years * (all_years - 1) / 2) AS tau",
        )
    )


def detect_burst_years(
    words: DataFrame,
    pairs: DataFrame,
    baseline_years: int = 10,
    min_baseline_years: int = 5,
    min_matches: int = 10,
    min_ratio: int = 5,
) -> DataFrame:
    """The years in which a pair's rate is ``min_ratio`` times that of the years before, or more."""
    baseline = _year_window(CORPUS_KEY).rangeBetween(-baseline_years, -1)
    calendar = get_covered_years(words).select(
        *YEAR_KEY,
        "n",
        F.sum("n").over(baseline).alias("baseline_n"),
        F.count("*").over(baseline).alias("baseline_years"),
    )
    before = F.sum("matches").over(
        _year_window(_PAIR_KEYS).rangeBetween(-baseline_years, -1)
    )
    required = (F.col("baseline_matches").cast(WIDE_INTEGER) + 1) * min_ratio
    return (
        _aggregate_yearly_counts(pairs)
        .join(broadcast_if_small(calendar), YEAR_KEY)
        .withColumn("baseline_matches", F.greatest(before, F.lit(0)))
        .filter(f"matches >= {min_matches} AND baseline_years >= {min_baseline_years}")
        .filter(cross_product_difference("matches", "baseline_n", required, "n") >= 0)
        .selectExpr(
            *PAIR_KEY,
            "year",
            "matches",
            "baseline_matches",
            "(matches / n) / ((baseline_matches + 1) / baseline_n) AS ratio",
        )
    )


def detect_change_points(
    words: DataFrame, pairs: DataFrame, min_total: int = 50
) -> DataFrame:
    """For each frequent pair, the covered year that best splits its history into two rates.

    Each year of use stands for the candidate years up to the next one, which all have the same
    count before them. Only pairs that reach ``min_total`` are expanded in this way.
    """
    by_corpus = Window.partitionBy(*CORPUS_KEY)
    calendar = broadcast_if_small(
        materialize_if_large(get_covered_years(words))
        .withColumn("n_before", F.sum("n").over(_year_window(CORPUS_KEY)) - F.col("n"))
        .withColumn("all_n", F.sum("n").over(by_corpus))
    )
    so_far = _year_window(_PAIR_KEYS)
    whole = so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    is_first_use = F.row_number().over(so_far) == 1
    stretches = (
        _aggregate_yearly_counts(pairs)
        .join(calendar.select(*YEAR_KEY, "place", "all_years"), YEAR_KEY)
        .select(
            *PAIR_KEY,
            F.col("place").alias("used_at"),
            F.sum("matches").over(so_far).alias("reached"),
            F.sum("matches").over(whole).alias("total"),
            F.when(is_first_use, 0).otherwise(F.col("place") + 1).alias("first"),
            F.coalesce(
                F.lead("place").over(so_far), F.expr("int(all_years - 1)")
            ).alias("last"),
        )
        .filter(f"total >= {min_total} AND first <= last")
    )
    splits = (
        stretches.selectExpr("*", "explode(sequence(first, last)) AS place")
        .filter("place > 0")
        .withColumn("before", F.expr("if(place > used_at, reached, 0)"))
        .join(
            calendar.select("corpus", "place", "year", "n_before", "all_n"),
            ["corpus", "place"],
        )
        .withColumn("llr", log_likelihood_ratio("before", "n_before", "total", "all_n"))
    )
    split = F.struct(
        round_to_six_decimals("llr").alias("strength"),
        F.col("year").alias("change_year"),
        "llr",
        F.expr("before / n_before AS rate_before"),
        F.expr("(total - before) / (all_n - n_before) AS rate_after"),
    )
    best = splits.groupBy(*_PAIR_KEYS).agg(F.min(split).alias("best"))
    return best.select(*PAIR_KEY, "best.*").drop("strength").filter("NOT isnan(llr)")


def _aggregate_yearly_counts(pairs: DataFrame) -> DataFrame:
    """Each pair's ``matches`` by year, with all years of a pair in one task.

    Ten years cross the network as one row, so that the words are not sent again for each of them.
    """
    sums = (
        f"sum(match_count) FILTER (WHERE pmod(year, 10) = {digit})"
        for digit in range(10)
    )
    return (
        pairs.groupBy(*PAIR_KEY, F.expr("bigint(year) - pmod(year, 10) AS first_year"))
        .agg(F.array(*map(F.expr, sums)).alias("sums"))
        .repartition(*_PAIR_KEYS)
        .selectExpr("*", "posexplode(sums) AS (digit, matches)")
        .filter("matches IS NOT NULL")
        .selectExpr(*PAIR_KEY, "int(first_year + digit) AS year", "matches")
    )


def _year_window(group: list[str]) -> WindowSpec:
    """Years in order, as 64-bit numbers so that a frame around a stray year cannot overflow."""
    return Window.partitionBy(*group).orderBy(F.col("year").cast("bigint"))
