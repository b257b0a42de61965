"""Launch staged runs for multiple corpora and count their output lines."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.operators.records import BIGRAM, UNIGRAM, filter_by_kind
from phrasemill.operators.scoring import REPORT_SIZE
from phrasemill.plans.staged import RawCorpus, StagedRun
from phrasemill.runtime import filesystem
from phrasemill.runtime.frames import union_all
from phrasemill.runtime.scratch import materialize, release
from phrasemill.runtime.session import run_concurrently
from phrasemill.sources.sequence_files import write_ngram_records
from phrasemill.sources.stage_files import STAGES, Stage

T = TypeVar("T")

LINE_COUNT_SCHEMA = (
    "corpus string, stage string, decade int, line_count bigint, run_folder string"
)
_SORT_COST_IN_SCANS = 4


class LaunchFailedError(RuntimeError):
    """Raised when one or more runs fail, after the remaining runs have completed."""

    def __init__(self, failures: Mapping[str, Exception]):
        super().__init__(
            "\n".join(f"corpus {name}: {error}" for name, error in failures.items())
        )
        self.failures = dict(failures)


def write_raw_corpora(
    records: DataFrame,
    corpus_names: Sequence[str],
    out: str,
    codec: str | None = None,
    kinds: Sequence[str] = (UNIGRAM, BIGRAM),
) -> dict[str, RawCorpus]:
    """Write the named corpora as input for staged runs, with one folder per corpus and kind.

    ``records`` has columns ``kind``, ``corpus``, ``record_key`` and ``value``. A corpus with no
    records for one of the ``kinds`` gets an empty folder for it. With more than a few corpora, the
    records are first range-partitioned, sorted and materialized, so that the scan for each folder
    can skip unrelated files.
    """
    spark = records.sparkSession
    if len(corpus_names) > _SORT_COST_IN_SCANS:
        range_cols = ("kind", "corpus", "value")
        projected = records.select(*range_cols, "record_key")
        records = materialize(
            projected.repartitionByRange(*range_cols).sortWithinPartitions(
                *range_cols[:2]
            )
        )

    def output_path(name: str, kind: str) -> str:
        return f"{_corpus_folder(out, name)}/{kind}"

    def write_records(name: str, kind: str) -> None:
        corpus_records = filter_by_kind(records, kind).filter(F.col("corpus") == name)
        write_ngram_records(corpus_records, output_path(name, kind), codec)

    run_concurrently(
        spark,
        [partial(write_records, name, kind) for name in corpus_names for kind in kinds],
    )
    if len(corpus_names) > _SORT_COST_IN_SCANS:
        release(records)
    return {
        name: RawCorpus(spark, output_path(name, UNIGRAM), output_path(name, BIGRAM))
        for name in corpus_names
    }


def for_each_corpus(
    spark: SparkSession,
    corpora: Mapping[str, T],
    out: str,
    job: Callable[[T, str], DataFrame],
    schema: str,
) -> DataFrame:
    """Run ``job(input, folder)`` concurrently for each corpus, in its own folder under ``out``.

    Each result must match ``schema``. Return their union with a leading ``corpus`` column.
    """

    def run_job(name: str) -> DataFrame:
        return job(corpora[name], _corpus_folder(out, name)).select(F.lit(name), "*")

    results = run_concurrently(spark, [partial(run_job, name) for name in corpora])
    return union_all(spark, results, f"corpus string, {schema}")


def launch_runs(
    corpora: Mapping[str, RawCorpus],
    base: str,
    stop_words: DataFrame,
    k: int = REPORT_SIZE,
) -> dict[str, StagedRun]:
    """Run each corpus in a new folder ``run_<start time in milliseconds>`` under ``base``."""
    spark = stop_words.sparkSession
    runs = {
        name: StagedRun(corpus, folder, stop_words, k)
        for (name, corpus), folder in zip(
            corpora.items(), _generate_run_folders(spark, base)
        )
    }
    failures = {}

    def try_start_run(name: str) -> None:
        try:
            runs[name].start()
        except Exception as error:
            failures[name] = error

    run_concurrently(spark, [partial(try_start_run, name) for name in runs])
    if failures:
        raise LaunchFailedError(failures) from next(iter(failures.values()))
    return runs


def count_stage_lines(spark: SparkSession, runs: Mapping[str, StagedRun]) -> DataFrame:
    """Count the output lines per run, stage and decade."""

    def read_stage_lines(name: str, run: StagedRun, stage: Stage) -> DataFrame:
        decade = F.substring_index("value", "\t", 1).cast("int")
        return spark.read.text(run.folder(stage)).select(
            F.lit(name), F.lit(stage.folder), decade, F.lit(1), F.lit(run.out)
        )

    stage_outputs = (
        read_stage_lines(name, run, stage)
        for name, run in runs.items()
        for stage in STAGES
    )
    return (
        union_all(spark, stage_outputs, LINE_COUNT_SCHEMA)
        .groupBy("corpus", "stage", "decade", "run_folder")
        .agg(F.sum("line_count").alias("line_count"))
        .select("corpus", "stage", "decade", "line_count", "run_folder")
    )


def _corpus_folder(out: str, name: str) -> str:
    return f"{out}/corpus-{filesystem.escape_path_segment(name)}"


def _generate_run_folders(spark: SparkSession, base: str) -> Iterator[str]:
    while True:
        folder = f"{base}/run_{time.time_ns() // 1_000_000}"
        if not filesystem.exists(spark, folder):
            yield folder
        time.sleep(0.001)
