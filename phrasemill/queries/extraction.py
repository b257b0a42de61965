"""Collocation extraction queries, run as a single plan or as four file-based stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phrasemill.operators.counts import DECADE_PAIR_KEY, compute_scope_totals
from phrasemill.operators.scoring import rank_by_strength
from phrasemill.operators.stopwords import merge_stop_lists
from phrasemill.plans import collocations, staged
from phrasemill.plans.launch import count_stage_lines, for_each_corpus, launch_runs
from phrasemill.plans.staged import RawCorpus, StagedRun
from phrasemill.queries.inputs import (
    prepare_input_files,
    load_stored_edition,
    prepare_unigram_files,
)
from phrasemill.runtime.scratch import new_scratch_path
from phrasemill.sources.stage_files import (
    PAIRS_STAGE,
    RANKED_REPORT_SCHEMA,
    REPORT_STAGE,
    SCORES_STAGE,
    TOTALS_STAGE,
    read_report,
    read_stage,
    write_stage,
)
from phrasemill.sources.stop_lists import read_stop_lines
from phrasemill.sources.tables import read_table


def extract_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the top 100 collocations per corpus and decade from the typed yearly counts."""
    edition = load_stored_edition(spark, folder)
    return collocations.extract_collocations(edition.words, edition.pairs, edition.stop)


def rank_all_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Rank every scored pair within its decade, without the top-100 limit."""
    return rank_by_strength(
        load_stored_edition(spark, folder).scores().select(*DECADE_PAIR_KEY, "llr")
    )


def load_stop_words(spark: SparkSession, folder: str, *text_files: str) -> DataFrame:
    """Every word on a stop list, and how many lists hold it.

    ``text_files`` are further lists, in UTF-8 with one word to a line.
    """
    lines = read_table(spark, folder, "stopword_lines").select("line", "list_name")
    if text_files:
        lines = lines.unionByName(read_stop_lines(spark, *text_files))
    return merge_stop_lists(lines)


def staged_collocation_run(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Run all four stages on each corpus's raw records and read back the final report."""
    out = out or new_scratch_path(spark, "staged-run")
    corpora, stop_words = prepare_input_files(spark, folder, out)

    def run_corpus(corpus: RawCorpus, run_dir: str) -> DataFrame:
        staged_run = StagedRun(corpus, run_dir, stop_words)
        staged_run.start()
        return staged_run.report()

    return for_each_corpus(spark, corpora, out, run_corpus, RANKED_REPORT_SCHEMA)


def decade_totals_job(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Run stage 1 standalone: total the word counts per corpus and decade, including stop words."""
    out = out or new_scratch_path(spark, "totals-job")

    def run_corpus(corpus: RawCorpus, run_dir: str) -> DataFrame:
        staged.totals_job(corpus, TOTALS_STAGE.under(run_dir))
        return read_stage(spark, TOTALS_STAGE, TOTALS_STAGE.under(run_dir))

    return for_each_corpus(
        spark,
        prepare_unigram_files(spark, folder, out),
        out,
        run_corpus,
        TOTALS_STAGE.schema,
    )


def candidate_pairs_job(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Run stage 2 standalone: sum pair and first-word counts per decade, excluding stop words."""
    out = out or new_scratch_path(spark, "pairs-job")
    corpora, stop_words = prepare_input_files(spark, folder, out)

    def run_corpus(corpus: RawCorpus, run_dir: str) -> DataFrame:
        staged.pairs_job(corpus, PAIRS_STAGE.under(run_dir), stop_words)
        return read_stage(spark, PAIRS_STAGE, PAIRS_STAGE.under(run_dir))

    return for_each_corpus(spark, corpora, out, run_corpus, PAIRS_STAGE.schema)


def pair_scores_job(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Run stage 3 standalone: write the totals and pairs it needs, then score every pair."""
    out = out or new_scratch_path(spark, "scores-job")
    corpora, stop_words = prepare_input_files(spark, folder, out)

    def run_corpus(corpus: RawCorpus, run_dir: str) -> DataFrame:
        write_stage(
            compute_scope_totals(corpus.word_sums),
            TOTALS_STAGE,
            TOTALS_STAGE.under(run_dir),
        )
        staged.pairs_job(corpus, PAIRS_STAGE.under(run_dir), stop_words)
        staged.scores_job(
            PAIRS_STAGE.under(run_dir),
            corpus,
            TOTALS_STAGE.under(run_dir),
            SCORES_STAGE.under(run_dir),
            stop_words,
        )
        return read_stage(spark, SCORES_STAGE, SCORES_STAGE.under(run_dir))

    return for_each_corpus(spark, corpora, out, run_corpus, SCORES_STAGE.schema)


def top_report_job(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Run stage 4 standalone: write the scores it needs, then produce the sorted report files."""
    out = out or new_scratch_path(spark, "report-job")
    corpora, stop_words = prepare_input_files(spark, folder, out)

    def run_corpus(corpus: RawCorpus, run_dir: str) -> DataFrame:
        scores = collocations.score_pairs(corpus.words(), corpus.pairs(), stop_words)
        write_stage(scores, SCORES_STAGE, SCORES_STAGE.under(run_dir))
        staged.report_job(
            spark, SCORES_STAGE.under(run_dir), REPORT_STAGE.under(run_dir)
        )
        return read_report(spark, REPORT_STAGE.under(run_dir))

    return for_each_corpus(spark, corpora, out, run_corpus, RANKED_REPORT_SCHEMA)


def launch_corpus_runs(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Launch a new run under ``out`` for each corpus and count the output lines per stage."""
    corpora, stop_words = prepare_input_files(
        spark, folder, new_scratch_path(spark, "launch-input")
    )
    return count_stage_lines(
        spark, launch_runs(corpora, out or new_scratch_path(spark, "runs"), stop_words)
    )
