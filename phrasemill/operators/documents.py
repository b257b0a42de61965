"""Count words and pairs in raw text, for corpora without precomputed n-gram counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasemill.functions.text import tokens
from phrasemill.operators.counts import get_decade_scope_columns, with_decade
from phrasemill.operators.joins import materialize_if_large
from phrasemill.operators.stopwords import flag_stop_words
from phrasemill.runtime.frames import estimate_size_bytes, with_columns_once
from phrasemill.runtime.scratch import materialize

_ROW_GROUP_BYTES = 64 * 2**20


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores.

    Row groups are not splittable, so a table with only a few would leave most cores idle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimate_size_bytes(df) < num_cores * _ROW_GROUP_BYTES
        else df
    )


def explode_token_pairs(documents: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per token ``w1``, with the next token on its line as ``w2``.

    ``w2`` is null at the end of a line. ``line_no`` and ``position`` are 1-based, and ``words``
    holds all tokens of the line. Case and Unicode form are preserved.
    """
    passthrough_cols = [name for name in documents.columns if name != "text"]
    exploded_lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    lines = with_columns_once(
        repartition_if_small(documents).select(*passthrough_cols, exploded_lines),
        words=tokens("line"),
    )
    return lines.selectExpr("*", "posexplode(words) AS (at, w1)").selectExpr(
        *passthrough_cols,
        *("line_no + 1 AS line_no", "at + 1 AS position"),
        *("words", "w1", "get(words, at + 1) AS w2"),
    )


def count_ngrams(
    documents: DataFrame, stop_words: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return word counts ``c`` and pair counts ``c12`` per decade, skipping undated documents.

    The text is tokenized only once: a word's count is the sum of its counts over all ``w2`` values.
    Pairs containing a stop word get a null ``w2``, like the end of a line, so they still contribute
    to word counts but are never shuffled or returned as pairs.
    """
    scope_cols = get_decade_scope_columns(documents)
    dated_documents = with_decade(documents.filter("year IS NOT NULL")).select(
        *scope_cols, "text"
    )
    flagged = flag_stop_words(
        explode_token_pairs(dated_documents), stop_words, first="w1", second="w2"
    )
    masked_w2 = F.expr("if(first OR second, NULL, w2) AS w2")
    bigram_counts = materialize(
        flagged.groupBy(*scope_cols, "w1", masked_w2).agg(F.count("*").alias("c12"))
    )
    unigram_counts = bigram_counts.groupBy(*scope_cols, F.col("w1").alias("word")).agg(
        F.sum("c12").alias("c")
    )
    return materialize_if_large(unigram_counts), bigram_counts.filter("w2 IS NOT NULL")
