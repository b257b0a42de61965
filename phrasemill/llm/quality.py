"""Rule-based quality filtering of documents and their hosts, using DataFrame functions.

If most of a host's documents fail the rules, the entire host is rejected. Its failure rate is first
shrunk towards the mean of all hosts, so that a few bad pages do not reject a host with little data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasemill.functions import ColumnOrName, as_column
from phrasemill.llm.columns import WORD_PATTERN, let, null_to_empty, words
from phrasemill.operators.joins import lookup_join
from phrasemill.runtime.scratch import materialize

# Failure condition for each rule, as a SQL predicate over the fields of ``compute_text_metrics``.
QUALITY_RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
}
_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Minimum and maximum weight of the prior, as a pseudo-count of documents.
_PRIOR_WEIGHT_BOUNDS = (2.0, 1000.0)


def extract_host(url: ColumnOrName) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it has none."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def compute_text_metrics(text: ColumnOrName) -> Column:
    """Return a struct of counts over the full text, all 0 for null input.

    The fields are ``n_words``, ``word_chars`` (total word length), ``n_symbols``, ``n_lines`` (lines
    containing a word), ``n_dup_lines`` (those that duplicate an earlier line) and ``n_repeat_words``
    (words covered by a trigram that occurs more than once).
    """
    text = null_to_empty(text)

    def build_metrics(all_words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(all_words),
            "word_chars": F.length(F.array_join(all_words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(all_words),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        words(text),
        lambda all_words: let(
            lines_with_words, lambda lines: build_metrics(all_words, lines)
        ),
    )


def evaluate_document_quality(
    docs: DataFrame,
    host: ColumnOrName = "source",
    rules: Mapping[str, str] = QUALITY_RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Evaluate each document against the quality rules and its host's failure rate.

    Returns ``doc_id``, ``host``, the fields of ``compute_text_metrics``, ``failed_rules``,
    ``host_failure_rate``, ``host_kept`` and ``kept`` (true if both the text and its host pass).

    Null text has no words. Rows with a null host are evaluated on text alone and have a null rate.
    A rate equal to ``max_failure_rate`` passes. Duplicate rows are counted and returned separately,
    other columns are ignored, and empty input yields no rows.
    """
    rule_failures = [F.when(F.expr(rule), F.lit(name)) for name, rule in rules.items()]
    metrics = F.inline(F.array(compute_text_metrics("text")))
    metrics_df = docs.select("doc_id", as_column(host).alias("host"), metrics)
    evaluated_df = materialize(
        metrics_df.withColumn(
            "failed_rules",
            F.array_compact(F.array(*rule_failures).cast("array<string>")),
        )
    )
    host_stats_df = materialize(evaluate_host_quality(evaluated_df, max_failure_rate))
    host_quality_df = host_stats_df.select("host", "host_failure_rate", "host_kept")
    host_counts_df = host_stats_df.select("host", "documents")
    with_host_df = evaluated_df.filter(F.col("host").isNotNull())
    joined_df = lookup_join(
        with_host_df, host_quality_df, ["host"], ["doc_id"], host_counts_df
    ).unionByName(
        evaluated_df.filter(F.col("host").isNull()).withColumn(
            "host_kept", F.lit(True)
        ),
        allowMissingColumns=True,
    )
    is_kept = F.col("host_kept") & (F.size("failed_rules") == 0)
    return joined_df.select(
        *evaluated_df.columns, "host_failure_rate", "host_kept", is_kept.alias("kept")
    )


def evaluate_host_quality(
    evaluated_df: DataFrame, max_failure_rate: float = 0.5
) -> DataFrame:
    """Aggregate ``failed_rules`` by ``host`` into ``documents`` and ``failures`` counts, then add
    ``host_failure_rate`` (the posterior mean under ``fit_beta_prior``) and ``host_kept``.
    """
    host_counts_df = (
        evaluated_df.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"),
            F.count_if(F.size("failed_rules") > 0).alias("failures"),
        )
    )
    alpha, beta = fit_beta_prior(host_counts_df)
    rate = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    return host_counts_df.withColumns(
        {"host_failure_rate": rate, "host_kept": rate <= max_failure_rate}
    )


def fit_beta_prior(host_counts_df: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to the hosts' true failure rates by the method of moments (Kleinman, 1973).

    Hosts are weighted equally so that one very large host cannot dominate the prior. The expected
    sampling variance is subtracted from the observed variance of the rates.
    """
    rate = F.col("failures") / F.col("documents")
    mean, variance, sampling_noise = host_counts_df.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    ).first()
    min_weight, max_weight = _PRIOR_WEIGHT_BOUNDS
    if mean is None:
        return min_weight / 2, min_weight / 2
    weight = max_weight
    if variance and sampling_noise < 1:
        correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
            1 - sampling_noise
        )
        weight = max(1 / max(correlation, 1 / (max_weight + 1)) - 1, min_weight)
    return mean * weight, (1 - mean) * weight


def _count_repeated_words(all_words: Column) -> Column:
    """Count words covered by a repeated trigram, in O(n log n) by sorting the trigram hashes."""

    def hash_trigram(start: Column) -> Column:
        return F.xxhash64(*(F.get(all_words, start + offset) for offset in range(3)))

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            return trigram.hash.isin(
                F.get(sorted_trigrams, index - 1).hash,
                F.get(sorted_trigrams, index + 1).hash,
            )

        duplicate_starts = F.filter(sorted_trigrams, is_duplicate).start
        positions = F.flatten(
            F.transform(duplicate_starts, lambda start: F.sequence(start, start + 2))
        )
        return F.size(F.array_distinct(positions))

    def count_from_hashes(hashes: Column) -> Column:
        trigrams = F.arrays_zip(hashes, starts).cast(
            "array<struct<hash: bigint, start: int>>"
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            let(F.sort_array(trigrams), count_covered_words)
        )

    starts = F.sequence(F.lit(0), F.size(all_words) - 3)
    return F.when(
        F.size(all_words) > 3, let(F.transform(starts, hash_trigram), count_from_hashes)
    ).otherwise(0)
