"""Pipeline that turns raw documents into the token ids of a training set.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory and ``docs`` is
the previous stage's output. All but the last stage return exactly the ``documents`` columns.
Every stage handles nulls in any column, texts of any length, duplicate rows and empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.llm import pieces
from phrasemill.llm.boilerplate import remove_boilerplate
from phrasemill.llm.columns import WORD_PATTERN
from phrasemill.llm.jaccard import drop_near_duplicates
from phrasemill.llm.mixing import sample_mixture
from phrasemill.llm.queries import read_table, train_toxicity_model
from phrasemill.runtime.scratch import run_with_scratch_cleanup, release

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the corpus labels. Keep null and empty texts."""
    return (
        train_toxicity_model(spark, docs, sf_dir)
        .drop_toxic(docs)
        .select(*DOCUMENT_COLUMNS)
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by at least five sources, and drop documents that contain nothing else.

    If an entire text is duplicated across that many sources, the copy with the smallest id is kept.
    """
    cleaned = remove_boilerplate(docs.select(*DOCUMENT_COLUMNS), keep_originals=True)
    is_unchanged = F.col("removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_docs = cleaned.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN))
    return filtered_docs.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts without words are always kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to balance sources, languages and topics, treating null as its own category."""
    return sample_mixture(docs.select(*DOCUMENT_COLUMNS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids`` and ``decoded`` text; null texts produce no tokens."""
    texts = docs.select("doc_id", "lang", "source", "text")
    encoded = pieces.encode(texts, pieces.load_piece_model(spark), round_trip=True)
    return encoded.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", keep_one_copy),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        input_docs = docs
        docs = run_with_scratch_cleanup(spark, lambda: stage(spark, input_docs, sf_dir))
        release(input_docs)
    return docs
