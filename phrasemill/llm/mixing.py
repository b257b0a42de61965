"""Sample a corpus to target token shares by source, language and topic, using the DataFrame API.

Documents with the same value in every dimension form a *cell*, whose tokens are split into kept and
dropped. Iterative proportional fitting (Deming and Stephan, 1940) rakes that table to each
dimension's marginal in turn. Raking both parts makes every cell's retention rate a valid
probability, so the sample meets its targets without repeating a document. Cells stay in a DataFrame
regardless of their number.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasemill.functions import ColumnOrName, as_column
from phrasemill.functions.arithmetic import sum_where
from phrasemill.llm.columns import let, null_to_empty, row_key, words
from phrasemill.operators.joins import fits_broadcast, lookup_join
from phrasemill.runtime.scratch import (
    materialize,
    run_with_scratch_cleanup,
    materialize_and_release,
)

# Keywords per topic, for corpora without their own topic labels.
TOPIC_WORDS = {
    "commerce": "buy cart checkout discount price sale shipping",
    "computing": "api code database password server software token",
    "health": "disease doctor health medical patient symptoms treatment",
    "law": "copyright court law licence license licensed rights",
    "news": "election government minister police president reported",
    "science": "experiment hypothesis physics research species theorem",
}
DEFAULT_TOPIC = "general"
# If an iteration reduces the error by less than this fraction, the targets are inconsistent.
_MIN_PROGRESS = 0.01

Shares = Mapping[object, float]


def classify_topic(
    text: ColumnOrName, topics: Mapping[str, str] = TOPIC_WORDS
) -> Column:
    """Return the topic with the most distinct keyword matches, or "general" if none match.

    Ties go to the topic listed first.
    """
    lexicons = [F.lit(keywords.split()) for keywords in topics.values()]

    def select_topic(matches: Column) -> Column:
        match_counts = F.array(
            F.lit(0),
            *(F.size(F.array_intersect(matches, lexicon)) for lexicon in lexicons),
        )
        best_position = F.array_position(match_counts, F.array_max(match_counts)).cast(
            "int"
        )
        return F.element_at(F.lit([DEFAULT_TOPIC, *topics]), best_position)

    all_words = F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(r"\p{L}+"), 0)
    return let(F.array_intersect(all_words, F.concat(*lexicons)), select_topic)


def compute_mixture(
    docs: DataFrame,
    dimensions: Mapping[str, ColumnOrName] | None = None,
    targets: Mapping[str, Shares] | None = None,
    token_share: float = 0.6,
    exponent: float = 0.7,
    tokens: ColumnOrName | None = None,
    tolerance: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Compute each row's sampling probability and whether it is sampled.

    Returns ``doc_id``, each dimension, ``tokens``, ``probability``, ``sampled`` and ``row_key`` for
    each input row.

    In expectation the sample holds ``token_share`` of all tokens, which default to words. The
    default dimensions are ``source``, ``lang`` and the topic from ``classify_topic``. ``targets``
    assigns relative weights to a dimension's levels; unlisted levels get 0. Without targets, a
    level's weight is its token count raised to ``exponent``, which flattens the distribution. A
    level with too few tokens is kept in full, and its shortfall is redistributed to the others. If
    the targets are inconsistent, a warning is issued and the last dimension's targets are met.

    Sampling is based on the row hash and ``seed``, so it is deterministic across retries. Duplicate
    rows are each counted but are kept or dropped together. Null is a separate level, and a null
    text has no tokens. A cell without tokens derives its probability from its levels. Other columns
    are ignored, and empty input gives an empty result.
    """
    dimensions, targets = dimensions or _default_dimensions(), targets or {}
    if not 0 < token_share <= 1 or targets.keys() - dimensions.keys():
        raise ValueError(
            "token_share must be in (0, 1], and each target must name a dimension"
        )
    token_count = (
        F.size(words("text")) if tokens is None else F.nvl(as_column(tokens), F.lit(0))
    )
    join_keys = _dimension_join_keys({name: name for name in dimensions})

    def calibrate() -> DataFrame:
        profiles = materialize(
            docs.select(
                "doc_id",
                *(as_column(column).alias(name) for name, column in dimensions.items()),
                token_count.cast("bigint").alias("tokens"),
                row_key().alias("row_key"),
            )
        ).withColumns(join_keys)
        cells = materialize(
            profiles.groupBy(*join_keys).agg(F.sum("tokens").alias("tokens"))
        )
        for level_col, name in zip(join_keys, dimensions):
            quotas = materialize(
                _compute_quotas(
                    cells, level_col, targets.get(name), exponent, token_share
                )
            )
            cells = materialize_and_release(
                cells, lookup_join(cells, quotas, [level_col], list(join_keys))
            )
        raked = rake_probabilities(cells, list(join_keys), tolerance)
        lookup = raked.select(*join_keys, "probability")
        load = raked.select(*join_keys, "tokens")
        joined = lookup_join(profiles, lookup, list(join_keys), ["row_key"], load)
        sampled = _is_sampled(seed).alias("sampled")
        return joined.select(
            "doc_id", *dimensions, "tokens", "probability", sampled, "row_key"
        )

    return run_with_scratch_cleanup(docs.sparkSession, calibrate)


def sample_mixture(
    docs: DataFrame,
    dimensions: Mapping[str, ColumnOrName] | None = None,
    seed: int = 0,
    **settings,
) -> DataFrame:
    """Return the rows sampled by ``compute_mixture``, with all their columns.

    Each row looks up its cell's probability and recomputes the sampling decision, so text is only
    shuffled when there are too many cells to broadcast.
    """
    dimensions = dimensions or _default_dimensions()
    join_keys = _dimension_join_keys(dimensions)
    decisions = compute_mixture(docs, dimensions, seed=seed, **settings)
    by_cell = decisions.withColumns(
        _dimension_join_keys({name: name for name in dimensions})
    ).groupBy(*join_keys)
    agg_exprs = F.count("*").alias("rows"), F.max("probability").alias("probability")
    cells = materialize_and_release(decisions, by_cell.agg(*agg_exprs))
    key_cols = (key.alias(name) for name, key in join_keys.items())
    keyed_docs = docs.select(
        *key_cols, row_key().alias("row_key"), F.struct("*").alias("row")
    )
    lookup = cells.select(*join_keys, "probability")
    load = cells.drop("probability")
    joined = lookup_join(keyed_docs, lookup, list(join_keys), ["row_key"], load)
    return joined.filter(_is_sampled(seed)).select("row.*")


def rake_probabilities(
    cells: DataFrame, level_cols: Sequence[str], tolerance: float
) -> DataFrame:
    """Fit each cell's ``probability`` so that every level retains its ``<level_col>_quota`` share.

    Iteration stops once no marginal is off by more than ``tolerance`` of all tokens.
    """
    tokens = F.col("tokens")
    probability = F.col("probability")
    retention_rate = F.col("now")
    cells = materialize(cells.withColumn("probability", F.lit(0.5)))
    prev_error = float("inf")
    while True:
        updated = cells
        for level_col in level_cols:
            quota = F.col(f"{level_col}_quota")
            keep_weight = probability * F.try_divide(quota, retention_rate)
            drop_weight = (1 - probability) * F.try_divide(
                1 - quota, 1 - retention_rate
            )
            new_columns = {
                "probability": F.nvl(
                    F.try_divide(keep_weight, keep_weight + drop_weight), probability
                ),
                f"{level_col}_gap": tokens * F.abs(retention_rate - quota),
            }
            updated = (
                _with_retention_rate(updated, cells, level_col, level_cols)
                .withColumns(new_columns)
                .drop("now")
            )
        cells = materialize_and_release(cells, updated)
        error_exprs = (
            F.try_divide(F.sum(f"{level_col}_gap"), F.sum(tokens))
            for level_col in level_cols
        )
        max_error = max(error or 0 for error in cells.agg(*error_exprs).first())
        if max_error <= tolerance:
            return cells
        if max_error > (1 - _MIN_PROGRESS) * prev_error:
            warnings.warn(
                f"the targets contradict each other by {max_error:.2%} of all tokens"
            )
            return cells
        prev_error = max_error


def _default_dimensions() -> dict[str, ColumnOrName]:
    return {"source": "source", "lang": "lang", "topic": classify_topic("text")}


def _dimension_join_keys(dimensions: Mapping[str, ColumnOrName]) -> dict[str, Column]:
    """Build a null-safe join key per dimension by wrapping it in a struct, which is never null."""
    return {
        f"level{i}": F.struct(as_column(column).alias("value"))
        for i, column in enumerate(dimensions.values())
    }


def _is_sampled(seed: int) -> Column:
    uniform_value = (
        F.shiftrightunsigned(F.xxhash64("row_key", F.lit(seed)), 11) / 2.0**53
    )
    return uniform_value < F.col("probability")


def _with_retention_rate(
    cells: DataFrame,
    materialized_cells: DataFrame,
    level_col: str,
    level_cols: Sequence[str],
) -> DataFrame:
    """Add each level's current token retention rate as ``now``, using a window for small tables."""
    sums = F.sum(F.col("tokens") * F.col("probability")), F.sum("tokens")
    if fits_broadcast(materialized_cells):
        level_window = Window.partitionBy(level_col)
        return cells.withColumn(
            "now", F.try_divide(*(total.over(level_window) for total in sums))
        )
    rates = cells.groupBy(level_col).agg(F.try_divide(*sums).alias("now"))
    return lookup_join(
        cells,
        materialize(rates),
        [level_col],
        level_cols,
        materialized_cells.groupBy(level_col).count(),
    )


def _compute_quotas(
    cells: DataFrame,
    level_col: str,
    shares: Shares | None,
    exponent: float,
    token_share: float,
) -> DataFrame:
    """Return the fraction of each level's tokens to keep, capped at 1 for undersized levels."""
    tokens = F.col("tokens")
    weight = F.pow(tokens, exponent)
    if shares is not None:
        value = F.col(f"{level_col}.value")
        target_weights = (
            F.when(value.eqNullSafe(name), float(share))
            for name, share in shares.items()
        )
        weight = F.coalesce(*target_weights, F.lit(0.0))
    totals = cells.groupBy(level_col).agg(F.sum(tokens).alias("tokens"))
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = scale * weight >= tokens
        remaining_budget = token_share * F.sum(tokens) - sum_where(is_capped, tokens)
        num_capped, next_scale = totals.agg(
            F.count_if(is_capped),
            F.try_divide(remaining_budget, sum_where(~is_capped, weight)),
        ).first()
        if next_scale is None or num_capped <= prev_num_capped:
            quota = F.least(F.try_divide(scale * weight, tokens), F.lit(1.0))
            return totals.select(level_col, quota.alias(f"{level_col}_quota"))
        scale, prev_num_capped = next_scale, num_capped
