"""Approximate queries using fixed-size sketches, and random resampling of the counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phrasemill.analysis import resampling, sketches
from phrasemill.queries.inputs import load_new_edition, load_stored_edition
from phrasemill.runtime.frames import write_table
from phrasemill.runtime.scratch import new_scratch_path
from phrasemill.sources.tables import read_table


def approx_vocabulary_sizes(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Estimate the number of distinct words and pairs in the raw input from stored sketches."""
    edition = load_new_edition(spark, folder)
    vocab_sketches = sketches.build_vocabulary_sketches(edition.words, edition.pairs)
    stored_sketches = write_table(
        vocab_sketches, out or new_scratch_path(spark, "vocabulary-sketches")
    )
    return sketches.estimate_vocabulary_sizes(stored_sketches)


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate score quantiles per decade, for choosing thresholds without ranking every pair."""
    return sketches.compute_score_quantiles(load_stored_edition(spark, folder).scores())


def approx_frequent_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter pairs (0.1% of the raw input) without counting every pair."""
    return sketches.find_frequent_pairs(load_new_edition(spark, folder).stop_free_pairs)


def approx_pair_lookups(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Estimate the count of each pair in ``pair_judgments`` from a stored count-min sketch."""
    sketch = sketches.CountMinSketch()
    cells = sketch.build(load_stored_edition(spark, folder).pairs)
    stored_cells = write_table(cells, out or new_scratch_path(spark, "pair-sketches"))
    return sketch.look_up(stored_cells, read_table(spark, folder, "pair_judgments"))


def equal_size_decade_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly downsample pair counts to the median decade size so that scores are comparable."""
    edition = load_stored_edition(spark, folder)
    return resampling.downsample_to_median_size(edition.words, edition.pairs)


def report_rank_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each collocation's probability of staying in the report under sampling noise."""
    return resampling.estimate_rank_stability(
        load_stored_edition(spark, folder).scores()
    )
