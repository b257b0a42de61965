"""Queries that extract collocations from dated passages and locate them in the text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phrasemill.analysis import running_text
from phrasemill.queries.inputs import load_stop_words
from phrasemill.runtime.frames import write_table
from phrasemill.runtime.scratch import new_scratch_path, temporary_tables
from phrasemill.sources.tables import read_table


def join_collocations_in_text(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write each passage as a token list, with each strong collocation merged into one token."""
    passages = read_table(spark, folder, "passages")
    stop_words = load_stop_words(spark, folder)
    with temporary_tables(spark):
        tokenized_passages = running_text.merge_collocation_tokens(passages, stop_words)
        return write_table(
            tokenized_passages, out or new_scratch_path(spark, "joined-passages")
        )


def attested_expressions(spark: SparkSession, folder: str) -> DataFrame:
    """Find expressions of three or more words that occur at least five times in a decade's text."""
    passages = read_table(spark, folder, "passages")
    stop_words = load_stop_words(spark, folder)
    return running_text.find_repeated_expressions(passages, stop_words)


def collocation_concordance(spark: SparkSession, folder: str) -> DataFrame:
    """List all occurrences of each decade's top 100 collocations, with five tokens on each side."""
    passages = read_table(spark, folder, "passages")
    stop_words = load_stop_words(spark, folder)
    return running_text.build_concordance(passages, stop_words)
