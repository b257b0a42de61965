"""Stop-word filters.

A stop list is a table with a ``word`` column, and words match exactly. It applies to all corpora,
unless it also has a ``corpus`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasemill.functions.text import trim_control_chars
from phrasemill.operators.joins import broadcast_if_small


def parse_stop_lines(lines: DataFrame) -> DataFrame:
    """Parse raw stop list lines into ``word`` and ``list_name``, dropping blank lines."""
    return lines.select(trim_control_chars("line").alias("word"), "list_name").filter(
        "word <> ''"
    )


def merge_stop_lists(lines: DataFrame) -> DataFrame:
    """Return one row per ``word``, with the number of lists containing it as ``list_count``."""
    entries = parse_stop_lines(lines).distinct()
    return entries.groupBy("word").agg(F.count("*").cast("int").alias("list_count"))


def drop_stop_unigrams(words: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Remove the rows whose ``word`` is a stop word."""
    return _drop_stop_words(words, stop_words, "word")


def drop_stop_bigrams(pairs: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Remove the rows in which ``w1`` or ``w2`` is a stop word."""
    return _drop_stop_words(pairs, stop_words, "w1", "w2")


def flag_stop_words(df: DataFrame, stop_words: DataFrame, **flags: str) -> DataFrame:
    """For each ``flag=column``, add a boolean ``flag`` that is true if ``column`` is a stop word."""
    scope_cols = _get_stop_list_scope(stop_words)
    lookup = broadcast_if_small(
        stop_words.select("word", *scope_cols, F.lit(True).alias("listed")).distinct()
    )
    for flag, column in flags.items():
        df = df.join(
            lookup.toDF(column, *scope_cols, flag), [column, *scope_cols], "left"
        )
    return df.fillna(False, list(flags))


def _drop_stop_words(df: DataFrame, stop_words: DataFrame, *columns: str) -> DataFrame:
    scope_cols = _get_stop_list_scope(stop_words)
    lookup = broadcast_if_small(stop_words.select("word", *scope_cols))
    filtered = df
    for column in columns:
        filtered = filtered.join(
            lookup.toDF(column, *scope_cols), [column, *scope_cols], "left_anti"
        )
    return filtered.select(*df.columns)


def _get_stop_list_scope(stop_words: DataFrame) -> list[str]:
    return ["corpus"] if "corpus" in stop_words.columns else []
