"""Resumable four-stage, file-based pipeline that persists its intermediate tables.

Each stage can also run as a standalone job. A job fails if its output folder already exists.
"""

from __future__ import annotations

import json
import logging
import time
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.functions.arithmetic import WIDE_INTEGER
from phrasemill.operators.counts import decade_totals, compute_scope_totals, word_sums
from phrasemill.operators.records import parse_pairs, parse_words
from phrasemill.operators.scoring import REPORT_SIZE, format_report, top_per_decade
from phrasemill.plans.collocations import candidate_pairs, score_candidates
from phrasemill.runtime import filesystem
from phrasemill.runtime.scratch import materialize
from phrasemill.sources.sequence_files import read_ngram_records
from phrasemill.sources.stage_files import (
    PAIRS_STAGE,
    REPORT_STAGE,
    SCORES_STAGE,
    STAGES,
    TOTALS_STAGE,
    Stage,
    read_report,
    read_stage,
    write_report,
    write_stage,
)

log = logging.getLogger(__name__)

MANIFEST_FILE = "_inputs.json"


class StageFailedError(RuntimeError):
    """Raised when a stage fails. Later stages are not started."""


class InputMismatchError(ValueError):
    """Raised when a run is resumed with inputs that differ from the original ones."""


@dataclass(frozen=True)
class RawCorpus:
    """The raw SequenceFiles of one corpus. See ``parse_ngrams`` for ``on_malformed``."""

    spark: SparkSession
    unigram_path: str
    bigram_path: str | None = None
    on_malformed: str = "drop"

    def words(self) -> DataFrame:
        return parse_words(
            read_ngram_records(self.spark, self.unigram_path), self.on_malformed
        )

    def pairs(self) -> DataFrame:
        return parse_pairs(
            read_ngram_records(self.spark, self.bigram_path), self.on_malformed
        )

    @cached_property
    def word_sums(self) -> DataFrame:
        """Word counts shared by three stages, materialized so the unigram files are parsed once."""
        return materialize(word_sums(self.words()))


def totals_job(corpus: RawCorpus, out: str) -> None:
    """Stage 1: write the total word count of each decade."""
    filesystem.require_absent(corpus.spark, out)
    write_stage(decade_totals(corpus.words()), TOTALS_STAGE, out)


def pairs_job(corpus: RawCorpus, out: str, stop: DataFrame) -> None:
    """Stage 2: write per-decade pair and first-word counts, excluding pairs with stop words."""
    filesystem.require_absent(corpus.spark, out)
    write_stage(
        candidate_pairs(corpus.word_sums, corpus.pairs(), stop), PAIRS_STAGE, out
    )


def scores_job(
    pairs_path: str, corpus: RawCorpus, totals_path: str, out: str, stop: DataFrame
) -> None:
    """Stage 3: write the score of every pair, using the output of stages 1 and 2."""
    spark = corpus.spark
    filesystem.require_absent(spark, out)
    pairs = read_stage(spark, PAIRS_STAGE, pairs_path)
    totals = read_stage(spark, TOTALS_STAGE, totals_path)
    write_stage(
        score_candidates(pairs, corpus.word_sums, totals, stop), SCORES_STAGE, out
    )


def report_job(
    spark: SparkSession, scores_path: str, out: str, k: int = REPORT_SIZE
) -> None:
    """Stage 4: write the top ``k`` pairs per decade, using the output of stage 3."""
    filesystem.require_absent(spark, out)
    write_report(
        format_report(top_per_decade(read_stage(spark, SCORES_STAGE, scores_path), k)),
        out,
    )


@dataclass(frozen=True)
class StagedRun:
    """A four-stage pipeline run for one corpus, with one folder per stage under ``out``."""

    corpus: RawCorpus
    out: str
    stop: DataFrame
    k: int = REPORT_SIZE

    @property
    def spark(self) -> SparkSession:
        return self.corpus.spark

    def folder(self, stage: Stage) -> str:
        return stage.under(self.out)

    def start(self, through: Stage = REPORT_STAGE) -> None:
        """Run the stages up to and including ``through`` in a new folder."""
        filesystem.require_absent(self.spark, self.out)
        filesystem.create_text(
            self.spark, self._manifest, json.dumps(self._fingerprint())
        )
        self._run(STAGES[: STAGES.index(through) + 1])

    def resume(self) -> list[Stage]:
        """Rerun from the first uncommitted stage onward and return the stages that were run.

        Leftover output from an interrupted attempt is never reused. It is kept for inspection
        next to the stage's folder, renamed with an ``.abandoned-<timestamp>`` suffix.
        """
        self._require_same_inputs()
        pending = list(STAGES)
        while pending and filesystem.is_committed(self.spark, self.folder(pending[0])):
            pending.pop(0)
        for folder in map(self.folder, reversed(pending)):
            if filesystem.exists(self.spark, folder):
                filesystem.rename(
                    self.spark, folder, f"{folder}.abandoned-{time.time_ns()}"
                )
        self._run(pending)
        return pending

    def report(self) -> DataFrame:
        """Read the report written by the final stage."""
        return read_report(self.spark, self.folder(REPORT_STAGE))

    def _run(self, stages: list[Stage] | tuple[Stage, ...]) -> None:
        for stage in stages:
            log.info("writing %s", self.folder(stage))
            try:
                self._write(stage, self.folder(stage))
            except Exception as error:
                raise StageFailedError(
                    f"stage {self.folder(stage)} failed: {error}"
                ) from error

    def _write(self, stage: Stage, out: str) -> None:
        if stage is TOTALS_STAGE:
            write_stage(compute_scope_totals(self.corpus.word_sums), TOTALS_STAGE, out)
        elif stage is PAIRS_STAGE:
            pairs_job(self.corpus, out, self.stop)
        elif stage is SCORES_STAGE:
            scores_job(
                self.folder(PAIRS_STAGE),
                self.corpus,
                self.folder(TOTALS_STAGE),
                out,
                self.stop,
            )
        else:
            report_job(self.spark, self.folder(SCORES_STAGE), out, self.k)

    @property
    def _manifest(self) -> str:
        return f"{self.out}/{MANIFEST_FILE}"

    def _require_same_inputs(self) -> None:
        if not filesystem.exists(self.spark, self._manifest):
            raise FileNotFoundError(f"no run was started in {self.out}")
        manifest = json.loads(filesystem.read_text(self.spark, self._manifest))
        changed = [
            name
            for name, current in self._fingerprint().items()
            if manifest.get(name) != current
        ]
        if changed:
            raise InputMismatchError(
                f"cannot resume {self.out}: changed {', '.join(changed)}"
            )

    def _fingerprint(self) -> dict[str, str | int | None]:
        """Return the run settings and digests of the stop words and input files.

        File digests cover paths, sizes and modification times.
        """

        def hash_file_metadata(name: str, path: str) -> DataFrame:
            listing = self.spark.read.format("binaryFile").load(path)
            return listing.select(
                F.lit(name), F.xxhash64("path", "length", "modificationTime")
            )

        hashes = (
            hash_file_metadata("unigrams", self.corpus.unigram_path)
            .union(hash_file_metadata("bigrams", self.corpus.bigram_path))
            .union(self.stop.select(F.lit("stop words"), F.xxhash64("word")))
            .toDF("input", "hash")
        )
        digest = F.sum_distinct(F.col("hash").cast(WIDE_INTEGER)).cast("string")
        digests = dict(hashes.groupBy("input").agg(digest).collect())
        return {
            **{
                name: digests.get(name)
                for name in ("unigrams", "bigrams", "stop words")
            },
            "malformed-record policy": self.corpus.on_malformed,
            "report size": self.k,
        }


def run_staged(
    spark: SparkSession,
    unigram_path: str,
    bigram_path: str,
    out: str,
    stop: DataFrame,
    k: int = REPORT_SIZE,
) -> DataFrame:
    """Run all four stages, writing to the new folder ``out``, and return the report."""
    run = StagedRun(RawCorpus(spark, unigram_path, bigram_path), out, stop, k)
    run.start()
    return run.report()
