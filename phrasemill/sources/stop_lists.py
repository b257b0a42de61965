"""Read and write stop lists (UTF-8 text, one word per line) and build the default list."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable
from functools import cache

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.operators.stopwords import parse_stop_lines
from phrasemill.runtime.frames import create_literal_df

# Common Hebrew function words: prepositions, conjunctions, pronouns and particles.
HEBREW_FUNCTION_WORDS = (
    "אבל או אחרי אין אל אלא אלה אם אנחנו אני אשר את אתה בין גם הוא היא היה הם הן "
    "זאת זה יש כדי כי כך כל כמו לא לו לפני מה מי מן עד עוד על עם רק של"
).split()


def read_stop_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read every ``line`` under ``paths``, with its source file path as ``list_name``.

    Lines may end in LF or CRLF. A missing file or invalid UTF-8 raises an error.
    """
    reader = spark.read.options(
        lineSep="\n", ignoreCorruptFiles=False, ignoreMissingFiles=False
    )
    return reader.text(list(paths)).select(
        F.validate_utf8("value").alias("line"),
        F.col("_metadata.file_path").alias("list_name"),
    )


def load_stopwords(spark: SparkSession, *paths: str) -> DataFrame:
    """Return the distinct ``word`` values from all stop lists under ``paths``."""
    return parse_stop_lines(read_stop_lines(spark, *paths)).select("word").distinct()


def write_stop_lists(lines: DataFrame, path: str) -> None:
    """Write a DataFrame of ``line`` and ``list_name`` as text files, partitioned by list.

    Entries containing a line feed are dropped: they would be read back as two words, and cannot
    occur in a single-line record.
    """
    entries = parse_stop_lines(lines).filter(~F.col("word").contains("\n"))
    entries.write.partitionBy("list_name").text(path)


def stopwords_of(spark: SparkSession, words: Iterable[str]) -> DataFrame:
    """Create a stop word DataFrame from the distinct values in ``words``."""
    return create_literal_df(
        spark, [(word,) for word in sorted(set(words))], "word string"
    )


@cache
def all_marks() -> tuple[str, ...]:
    """Return all Unicode punctuation and symbol characters, in any script."""
    characters = map(chr, range(sys.maxunicode + 1))
    return tuple(char for char in characters if unicodedata.category(char)[0] in "PS")


def default_stopwords(spark: SparkSession) -> DataFrame:
    """Return Spark ML's English stop words, common Hebrew function words and ``all_marks``."""
    english = StopWordsRemover.loadDefaultStopWords("english")
    return stopwords_of(spark, [*english, *HEBREW_FUNCTION_WORDS, *all_marks()])
