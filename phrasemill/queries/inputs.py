"""Input loaders shared by the queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.analysis.judgments import aggregate_pair_labels
from phrasemill.operators.counts import collect_corpus_names
from phrasemill.operators.records import (
    UNIGRAM,
    union_with_kind,
    parse_pairs,
    parse_words,
    filter_valid_rows,
)
from phrasemill.operators.stopwords import drop_stop_bigrams, parse_stop_lines
from phrasemill.plans.collocations import score_pairs, top_pairs
from phrasemill.plans.launch import write_raw_corpora
from phrasemill.plans.staged import RawCorpus
from phrasemill.runtime import filesystem
from phrasemill.runtime.session import run_concurrently
from phrasemill.sources.stop_lists import load_stopwords, write_stop_lists
from phrasemill.sources.tables import read_table


@dataclass(frozen=True)
class Edition:
    """One version of the corpora: non-null yearly ``words`` and ``pairs`` counts, and stop lists.

    Tables are loaded lazily, so a folder only needs the tables that its queries read.
    """

    read_words: Callable[[], DataFrame]
    read_pairs: Callable[[], DataFrame]
    read_stop: Callable[[], DataFrame]

    @cached_property
    def words(self) -> DataFrame:
        return self.read_words()

    @cached_property
    def pairs(self) -> DataFrame:
        return self.read_pairs()

    @cached_property
    def stop(self) -> DataFrame:
        return self.read_stop()

    @cached_property
    def stop_free_pairs(self) -> DataFrame:
        return drop_stop_bigrams(self.pairs, self.stop)

    def scores(self, by: Sequence[str] | None = None) -> DataFrame:
        return score_pairs(self.words, self.pairs, self.stop, by)

    def report(self) -> DataFrame:
        return top_pairs(self.words, self.pairs, self.stop)


def load_stored_edition(spark: SparkSession, folder: str) -> Edition:
    """Load an edition from the typed tables ``word_years`` and ``pair_years``."""
    return Edition(
        lambda: filter_valid_rows(read_table(spark, folder, "word_years")),
        lambda: filter_valid_rows(read_table(spark, folder, "pair_years")),
        lambda: load_stop_words(spark, folder),
    )


def load_new_edition(spark: SparkSession, folder: str) -> Edition:
    """Load an edition from the raw tables ``unigram_records`` and ``bigram_records``."""
    return Edition(
        lambda: parse_words(read_table(spark, folder, "unigram_records")),
        lambda: parse_pairs(read_table(spark, folder, "bigram_records")),
        lambda: load_stop_words(spark, folder),
    )


def load_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """Union the raw unigram and bigram tables, adding a ``kind`` column."""
    return union_with_kind(
        read_table(spark, folder, "unigram_records"),
        read_table(spark, folder, "bigram_records"),
    )


def load_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Load the stop lists as rows of ``word`` and ``list_name``."""
    return parse_stop_lines(read_table(spark, folder, "stopword_lines"))


def load_reader_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Load the majority-vote label for each pair that readers judged."""
    return aggregate_pair_labels(read_table(spark, folder, "pair_judgments"))


def prepare_input_files(
    spark: SparkSession, folder: str, output_path: str
) -> tuple[dict[str, RawCorpus], DataFrame]:
    """Write the inputs of the file-based jobs to ``output_path``, which must not exist yet.

    Returns each corpus's SequenceFiles, and the stop words read back from their text files.
    """
    filesystem.require_absent(spark, output_path)
    stop_lines = read_table(spark, folder, "stopword_lines")
    stop_lists_path = f"{output_path}/stop_lists"
    records = load_raw_records(spark, folder)
    corpora, _ = run_concurrently(
        spark,
        [
            lambda: write_raw_corpora(
                records, collect_corpus_names(records), f"{output_path}/records"
            ),
            lambda: write_stop_lists(stop_lines, stop_lists_path),
        ],
    )
    return corpora, load_stopwords(spark, stop_lists_path)


def prepare_unigram_files(
    spark: SparkSession, folder: str, output_path: str
) -> dict[str, RawCorpus]:
    """Like ``prepare_input_files``, but for jobs that only read unigrams."""
    filesystem.require_absent(spark, output_path)
    records = read_table(spark, folder, "unigram_records").withColumn(
        "kind", F.lit(UNIGRAM)
    )
    return write_raw_corpora(
        records,
        collect_corpus_names(records),
        f"{output_path}/records",
        kinds=[UNIGRAM],
    )
