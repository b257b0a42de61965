"""Detect credentials by pattern and other keys by randomness tests, using DataFrame functions.

Text is scanned within its partition. Only counts per encoding and length bucket are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasemill.llm.columns import let, null_to_empty, cumulative_sums
from phrasemill.llm.randomness import (
    combine_p_values,
    infer_encoding,
    run_randomness_tests,
)
from phrasemill.runtime.scratch import materialize

# Also the tie-break order for spans with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "random")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 8
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
_LONG_HEX_PATTERN = "[0-9a-f]{32,}"
_ENCODED_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
# Candidate minimum p-values for flagging a string as random. Ordinary strings rarely reach the last.
_P_VALUE_CUTOFFS = (0.0001, 0.001, 0.01, 0.05, 0.2)


def scan_secrets(
    docs: DataFrame, min_length: int = 20, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Return ``doc_id`` and ``spans``: structs of ``kind``, ``start`` and ``end``, sorted by start.

    Offsets are zero-based code points, and ``end`` is exclusive. The ``SECRET_KINDS`` are a value
    of at least eight characters assigned to a name such as ``password``, an access key id, 32 or
    more hex digits, and any other string of at least ``min_length`` characters that passes
    ``run_randomness_tests``.

    Short strings pass by chance more often than long ones, so the p-value threshold is calibrated
    over the whole corpus for each encoding and log2 length bucket. It keeps the estimated fraction
    of flagged strings that are not random at or below ``false_discovery_rate``.

    Null or empty text has no spans. Rows with null or duplicate ids are preserved, other columns
    are ignored, and empty input yields no rows.
    """
    if min_length < 2:
        raise ValueError("min_length must be 2 or more")
    text = null_to_empty("text")
    scanned_df = materialize(
        docs.select(
            "doc_id",
            _find_known_pattern_spans(text).alias("known"),
            _score_encoded_candidates(text, min_length).alias("tested"),
        )
    )
    threshold_rows = compute_fdr_thresholds(
        scanned_df.select(F.inline("tested")), false_discovery_rate
    ).collect()
    threshold_by_stratum = F.create_map(
        *(F.lit(value) for row in threshold_rows for value in row)
    )
    threshold_by_stratum = threshold_by_stratum.cast("map<string, double>")
    random_matches = F.filter(
        "tested",
        lambda candidate: candidate.p_value >= threshold_by_stratum[candidate.stratum],
    )
    spans = F.sort_array(F.concat("known", _spans(random_matches, "random")))
    return scanned_df.select("doc_id", let(spans, _drop_covered_spans).alias("spans"))


def compute_fdr_thresholds(
    candidates_df: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Return the lowest ``p_value`` cutoff per ``stratum`` that meets the false discovery rate.

    Random strings have uniform p-values, so the count at or above the last cutoff estimates their
    total (Storey, 2002). Strings that pass a cutoff in excess of the expected number of random ones
    are false discoveries. The estimate is raised by two standard errors so that sampling noise
    alone does not cause keys to be missed.
    """
    p_value = F.col("p_value")
    max_cutoff = _P_VALUE_CUTOFFS[-1]
    tail_count = F.count_if(p_value >= max_cutoff) + 1
    estimated_n_random = (tail_count + 2 * F.sqrt(tail_count * max_cutoff)) / (
        1 - max_cutoff
    )

    def cutoff_if_within_fdr(cutoff: float) -> Column:
        n_passing = F.count_if(p_value >= cutoff)
        return F.when(
            n_passing - estimated_n_random * (1 - cutoff)
            <= false_discovery_rate * n_passing,
            cutoff,
        )

    return candidates_df.groupBy("stratum").agg(
        F.coalesce(*map(cutoff_if_within_fdr, _P_VALUE_CUTOFFS)).alias("pass_mark")
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``value``, ``start`` and ``end``.

    Spark does not report match offsets, so they are derived from cumulative match and gap lengths.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.when(
            F.size(values) > 0, F.slice(F.split(text, pattern), 1, F.size(values))
        )
        offset_deltas = F.zip_with(
            gaps.otherwise(values),
            values,
            lambda gap, value: F.length(gap) + F.length(value),
        )
        return F.zip_with(
            values,
            cumulative_sums(offset_deltas),
            lambda value, end: F.struct(
                value.alias("value"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _spans(matches: Column, kind: str) -> Column:
    kind_order = F.lit(SECRET_KINDS.index(kind)).alias("order")
    return F.transform(
        matches,
        lambda match: F.struct(
            match.start.alias("start"), kind_order, match.end.alias("end")
        ),
    )


def _find_known_pattern_spans(text: Column) -> Column:
    def has_min_value_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match.value, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_VALUE_LENGTH
        )

    return F.concat(
        _spans(
            F.filter(_find_matches(text, _ASSIGNMENT_PATTERN), has_min_value_length),
            "assign",
        ),
        _spans(_find_matches(text, _ACCESS_KEY_PATTERN), "access"),
        _spans(_find_matches(text, _LONG_HEX_PATTERN), "hex"),
    )


def _score_encoded_candidates(text: Column, min_length: int) -> Column:
    """Score long strings in a known encoding for randomness. Each encoding has at most 31 strata."""

    def score_match(match: Column) -> Column:
        def score_with_encoding(encoding: Column) -> Column:
            stratum = F.concat_ws(
                ":", encoding, F.floor(F.log2(match.end - match.start))
            )
            p_value = combine_p_values(run_randomness_tests(match.value, encoding))
            span = match.dropFields("value").withField("stratum", stratum)
            return F.when(encoding.isNotNull(), span.withField("p_value", p_value))

        return let(infer_encoding(match.value), score_with_encoding)

    pattern = f"(?<!{_ENCODED_CHAR_PATTERN}){_ENCODED_CHAR_PATTERN}{{{min_length},}}"
    return F.array_compact(F.transform(_find_matches(text, pattern), score_match))


def _drop_covered_spans(ordered: Column) -> Column:
    """Drop ``random`` spans contained in the preceding span, and map kind indices to names."""

    def should_keep(span: Column, index: Column) -> Column:
        is_covered = F.nvl(F.get(ordered, index - 1).end >= span.end, F.lit(False))
        return (span.order != SECRET_KINDS.index("random")) | ~is_covered

    def with_kind_name(span: Column) -> Column:
        kind = F.get(F.lit(list(SECRET_KINDS)), span.order)
        return F.struct(
            kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
        )

    return F.transform(F.filter(ordered, should_keep), with_kind_name)
