"""Tests for the four-stage pipeline: output folders, failures, resuming and the CLI."""

import re
from pathlib import Path

import pytest

from phrasemill.cli import main
from phrasemill.plans import staged
from phrasemill.plans.launch import LaunchFailedError, launch_runs
from phrasemill.plans.staged import (
    InputMismatchError,
    RawCorpus,
    StagedRun,
    StageFailedError,
    run_staged,
)
from phrasemill.queries.extraction import launch_corpus_runs
from phrasemill.sources.sequence_files import write_ngram_records
from phrasemill.sources.stage_files import (
    PAIRS_STAGE,
    REPORT_STAGE,
    SCORES_STAGE,
    read_report,
)
from phrasemill.sources.stop_lists import stopwords_of
from tests import tiny_corpus
from tests.comparing import assert_same_rows, select
from tests.corpora import write_corpus


def read_output_lines(folder: Path) -> list[str]:
    return sorted(
        line for part in folder.glob("part-*") for line in part.read_text().splitlines()
    )


def snapshot_mtimes(folder: Path, pattern: str = "**/*") -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.glob(pattern)}


def assert_matches_tiny_report(report) -> None:
    assert_same_rows(report, tiny_corpus.EXPECTED_REPORT, slack=1e-6)


def test_run_persists_stage_outputs_and_refuses_overwrite(
    spark, tiny_files, tiny_stop, tmp_path
):
    out = tmp_path / "run"
    assert_matches_tiny_report(run_staged(spark, *tiny_files, str(out), tiny_stop))
    assert read_output_lines(out / "step1_N") == ["1990\t1000", "2000\t500"]
    assert "1990\tnew\tghost\t3\t50" in read_output_lines(out / "step2_joinC1")
    assert len(read_output_lines(out / "step3_joinC2")) == 6
    assert read_output_lines(out / "step4_final")[2].startswith(
        "1990\tnew york\t-78.80761"
    )
    mtimes_before = snapshot_mtimes(out)
    with pytest.raises(FileExistsError):
        run_staged(spark, *tiny_files, str(out), tiny_stop)
    assert snapshot_mtimes(out) == mtimes_before


def test_failed_run_resumes_from_incomplete_stage(
    spark, tiny_files, tiny_stop, tmp_path, monkeypatch
):
    def fail_after_partial_write(pairs, corpus, totals, out, stop):
        Path(out).mkdir()
        # Synthetic output line, truncated in the middle of its score.
        Path(out, "part-00000").write_text("1990\tnew\tyork\t-7")
        raise OSError("disk full")

    def create_run() -> StagedRun:
        return StagedRun(RawCorpus(spark, *tiny_files), f"{tmp_path}/run", tiny_stop)

    with monkeypatch.context() as patch, pytest.raises(
        StageFailedError, match="step3_.*disk full"
    ):
        patch.setattr(staged, "scores_job", fail_after_partial_write)
        create_run().start()
    assert not (tmp_path / "run" / "step4_final").exists()

    completed_stage_mtimes = snapshot_mtimes(tmp_path, "run/step[12]*/*")
    assert create_run().resume() == [SCORES_STAGE, REPORT_STAGE]
    assert snapshot_mtimes(tmp_path, "run/step[12]*/*") == completed_stage_mtimes
    assert_matches_tiny_report(create_run().report())

    completed_run_mtimes = snapshot_mtimes(tmp_path)
    assert create_run().resume() == []
    assert snapshot_mtimes(tmp_path) == completed_run_mtimes


def test_resume_rejects_mismatched_inputs(spark, tiny_files, tiny_stop, tmp_path):
    corpus = RawCorpus(spark, *tiny_files)
    out = f"{tmp_path}/run"
    with pytest.raises(FileNotFoundError):
        StagedRun(corpus, out, tiny_stop).resume()
    StagedRun(corpus, out, tiny_stop).start(through=PAIRS_STAGE)
    with pytest.raises(InputMismatchError, match="stop words"):
        StagedRun(corpus, out, stopwords_of(spark, ["the"])).resume()
    with pytest.raises(InputMismatchError, match="unigrams, bigrams"):
        StagedRun(RawCorpus(spark, *reversed(tiny_files)), out, tiny_stop).resume()


def test_totals_stage_fails_on_int64_overflow(spark, table, tmp_path):
    records = [(1, f"a\t1990\t{2**63 - 1}"), (2, "b\t1991\t1")]
    write_ngram_records(
        table("record_key bigint, value string", records), f"{tmp_path}/in"
    )
    with pytest.raises(Exception, match="64 bits"):
        staged.totals_job(RawCorpus(spark, f"{tmp_path}/in"), f"{tmp_path}/out")


def test_launch_reports_failed_run_and_completes_others(
    spark, table, tiny_files, tiny_stop, tmp_path
):
    # Synthetic malformed record.
    malformed_df = table("record_key bigint, value string", [(1, "new york\t199O\t1")])
    write_ngram_records(malformed_df, f"{tmp_path}/damaged")
    corpora = {
        "broken": RawCorpus(
            spark, tiny_files[0], f"{tmp_path}/damaged", on_malformed="fail"
        ),
        "sound": RawCorpus(spark, *tiny_files),
    }
    with pytest.raises(LaunchFailedError) as exc_info:
        launch_runs(corpora, str(tmp_path), tiny_stop)
    assert list(exc_info.value.failures) == ["broken"]
    failed_dir, successful_dir = sorted(tmp_path.glob("run_*"))
    assert [marker.parent.name for marker in failed_dir.glob("*/_SUCCESS")] == [
        "step1_N"
    ]
    assert_matches_tiny_report(read_report(spark, f"{successful_dir}/step4_final"))


def test_launch_reports_line_counts_per_stage(spark, awkward, tmp_path):
    stage_views = {
        "step1_N": "new_totals",
        "step2_joinC1": "new_candidates",
        "step3_joinC2": "new_scores",
        "step4_final": "new_report",
    }
    expected_sql = " UNION ALL ".join(
        f"SELECT corpus, '{stage}', decade, count(*) FROM {view} GROUP BY ALL"
        for stage, view in stage_views.items()
    )
    summary_rows = launch_corpus_runs(spark, awkward, str(tmp_path)).collect()
    assert_same_rows([row[:4] for row in summary_rows], select(awkward, expected_sql))
    folders = {row.corpus: row.run_folder for row in summary_rows}
    assert len(set(folders.values())) == len(folders)
    assert all(re.fullmatch(r".*/run_\d{13}", folder) for folder in folders.values())


def test_cli_stage_commands_produce_report(spark, tiny_files, tmp_path):
    unigrams, bigrams = tiny_files
    (tmp_path / "stop.txt").write_text("\n".join(tiny_corpus.STOP_WORDS))
    stop_list_args = ["--stop-list", f"{tmp_path}/stop.txt"]
    totals, pairs, scores, report = (f"{tmp_path}/{stage}" for stage in range(1, 5))
    assert main(["totals", unigrams, totals]) == 0
    assert main(["pairs", unigrams, bigrams, pairs, *stop_list_args]) == 0
    assert main(["scores", pairs, unigrams, totals, scores, *stop_list_args]) == 0
    assert main(["report", scores, report]) == 0
    assert_matches_tiny_report(read_report(spark, report))
    assert main(["report", scores, report]) == 1


def test_cli_launch_resume_and_run_commands(spark, tiny_files, tmp_path, capsys):
    assert main(["launch", str(tmp_path), "--corpus", "tiny", *tiny_files]) == 0
    _, out = capsys.readouterr().out.split()
    assert_matches_tiny_report(read_report(spark, f"{out}/step4_final"))
    assert main(["resume", *tiny_files, out]) == 0
    assert main(["resume", *tiny_files, out, "--top", "5"]) == 1
    assert main(["run", *tiny_files, out]) == 1
    assert "already exists" in capsys.readouterr().err


def test_cli_extracts_collocations_from_documents(spark, table, tmp_path):
    documents_df = table(
        "year int, text string", [(1995, "the red wine and the red wine, or red meat")]
    )
    documents_df.write.parquet(f"{tmp_path}/texts")
    assert (
        main(["documents", f"{tmp_path}/texts", f"{tmp_path}/out", "--top", "1"]) == 0
    )
    assert [line.split("\t")[:2] for line in read_output_lines(tmp_path / "out")] == [
        ["1990", "red wine"]
    ]


def test_cli_lists_and_runs_query_by_name(spark, awkward, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "load_stop_words: Every word on a stop list" in capsys.readouterr().out
    assert main(["query", "load_stop_words", awkward, f"{tmp_path}/out"]) == 0
    assert ("both", 2) in spark.read.parquet(f"{tmp_path}/out").collect()


def test_cli_query_resumes_from_state_folder(spark, tmp_path):
    for run, deliveries in enumerate(([1], [2])):
        records = [("eng", "a\t1990\t5", delivery, 7) for delivery in deliveries]
        folder = write_corpus(tmp_path / f"input{run}", unigram_records=records)
        command = ["query", "ingest_ngram_records", folder, f"{tmp_path}/out{run}"]
        assert main([*command, "--state", f"{tmp_path}/state"]) == 0
    assert spark.read.parquet(f"{tmp_path}/out1").count() == 2


@pytest.mark.parametrize(
    "name, subfolder, options, complaint",
    [
        ("validate_ngram_records", "", ["--strict"], " in record "),
        ("load_stop_words", "", ["--strict"], "does not take --strict"),
        ("load_stop_words", "/missing", [], "does not exist"),
    ],
)
def test_cli_failed_query_prints_error(
    spark, awkward, tmp_path, capsys, name, subfolder, options, complaint
):
    assert main(["query", name, awkward + subfolder, f"{tmp_path}/out", *options]) == 1
    assert complaint in capsys.readouterr().err


def test_run_without_stop_list_filters_symbols_but_counts_them_in_totals(
    spark, table, tmp_path
):
    symbols = '"()-*^׳״־€😀'
    inputs = {
        "unigrams": [*symbols, "red", "wine", "7", "--"],
        "bigrams": [
            "red wine",
            "7 --",
            *(f"red {symbol}" for symbol in symbols),
            "( wine",
        ],
    }
    for name, ngrams in inputs.items():
        rows = enumerate(f"{ngram}\t1990\t10" for ngram in ngrams)
        write_ngram_records(
            table("record_key bigint, value string", rows), f"{tmp_path}/{name}"
        )
    assert main(["run", *(f"{tmp_path}/{name}" for name in (*inputs, "out"))]) == 0
    report_df = read_report(spark, f"{tmp_path}/out/step4_final")
    assert_same_rows(report_df.select("collocation"), [("red wine",), ("7 --",)])
    assert read_output_lines(tmp_path / "out" / "step1_N") == [
        f"1990\t{10 * len(inputs['unigrams'])}"
    ]


def test_cli_missing_argument_prints_usage(capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["run", "unigrams", "bigrams"])
    assert exc_info.value.code == 2
    assert "usage: phrasemill run" in capsys.readouterr().err
