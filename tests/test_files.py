"""Test I/O for SequenceFiles, stage folders and stop lists. The malformed lines are synthetic."""

import math
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from phrasemill.queries.extraction import load_stop_words
from phrasemill.sources.sequence_files import (
    DEFLATE,
    SNAPPY,
    read_ngram_records,
    write_ngram_records,
)
from phrasemill.sources.stage_files import (
    PAIRS_STAGE,
    RANKED_REPORT_SCHEMA,
    SCORES_STAGE,
    TOTALS_STAGE,
    read_report,
    read_stage,
    write_report,
    write_stage,
)
from phrasemill.sources.stop_lists import default_stopwords, load_stopwords
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("codec", [None, DEFLATE, SNAPPY])
def test_sequence_files_round_trip(spark, table, tmp_path, codec):
    values = ["x" * 5000, "בית ספר\t1990\t5", '"\\', "", None, "same", "same"]
    records = table("record_key bigint, value string", enumerate(values, 2**40))
    write_ngram_records(records.coalesce(2), f"{tmp_path}/out", codec)
    assert_same_rows(
        read_ngram_records(spark, f"{tmp_path}/out"), [(v or "",) for v in values]
    )
    header = (tmp_path / "out" / "part-00000").read_bytes()
    compression_flags = b"\x01\x01" if codec else b"\x00\x00"
    assert b"io.LongWritable" in header and b"io.Text" + compression_flags in header
    with pytest.raises(FileExistsError):
        write_ngram_records(records, f"{tmp_path}/out")


@pytest.mark.parametrize(
    "stage, rows",
    [
        (TOTALS_STAGE, [(1990, 2**40), (-10, -3), (0, 0)]),
        (PAIRS_STAGE, [(1990, '"', "\\", -1, 5), (1990, "", "null", 0, 2**40)]),
        (
            SCORES_STAGE,
            [
                (0, "a", "b", math.nan),
                (0, "", '"', -1.23456789e7),
                (0, "c", "d", -1 / 3e9),
            ],
        ),
    ],
)
def test_stage_folders_round_trip_exactly(spark, table, tmp_path, stage, rows):
    write_stage(table(stage.schema, rows), stage, f"{tmp_path}/out")
    assert len(list(tmp_path.glob("out/part-*"))) > 1
    actual = read_stage(spark, stage, f"{tmp_path}/out").collect()
    assert sorted(repr(tuple(row)) for row in actual) == sorted(map(repr, rows))


@pytest.mark.parametrize(
    "stage, text, rows",
    [
        (
            TOTALS_STAGE,
            "1990\t5\n1980\n1970\t1\t2\n\n1960\t7\t\n",
            [(1990, 5), (1960, 7)],
        ),
        (PAIRS_STAGE, "0\ta\tb\t1\n0\ta\tb\t1\t2\textra\n", [(0, "a", "b", 1, 2)]),
        (SCORES_STAGE, "0\ta\tb\n0\ta\tb\t-1.5E3\n", [(0, "a", "b", -1500.0)]),
    ],
)
def test_read_stage_skips_lines_with_wrong_field_count(
    spark, tmp_path, stage, text, rows
):
    (tmp_path / "part-0").write_text(text)
    assert_same_rows(read_stage(spark, stage, str(tmp_path)), rows)


@pytest.mark.parametrize(
    "stage, line",
    [
        (TOTALS_STAGE, "1990\tmany"),
        (PAIRS_STAGE, "0\ta\tb\t1.0\t2"),
        (SCORES_STAGE, "0\ta\tb\tstrong"),
    ],
)
def test_read_stage_raises_on_invalid_number_or_missing_folder(
    spark, tmp_path, stage, line
):
    (tmp_path / "part-0").write_text(line)
    with pytest.raises(Exception, match=f"bad number in a line of {stage.folder}"):
        read_stage(spark, stage, str(tmp_path)).collect()
    with pytest.raises(AnalysisException):
        read_stage(spark, stage, f"{tmp_path}/missing")


def test_report_writes_each_decade_contiguously_to_one_file_in_rank_order(
    spark, table, setting, tmp_path
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.files.maxPartitionBytes", 300)
    decade_ranks = product(range(0, 200, 10), range(1, 40))
    rows = [(decade, rank, f"w{99 - rank} x", -1.0) for decade, rank in decade_ranks]
    write_report(table(RANKED_REPORT_SCHEMA, rows[::-1]), f"{tmp_path}/out")
    file_contents = [f"\n{file.read_text()}" for file in tmp_path.glob("out/part-*")]
    for decade in range(0, 200, 10):
        expected_block = "".join(
            f"\n{row[0]}\t{row[2]}\t-1.0" for row in rows if row[0] == decade
        )
        assert sum(expected_block in text for text in file_contents) == 1
    assert_same_rows(read_report(spark, f"{tmp_path}/out"), rows)


def test_stop_lists_are_trimmed_and_merged(spark, tmp_path: Path):
    (tmp_path / "eng.txt").write_bytes(b' the \r\n\r\n"\r\nboth\r\nlast')
    (tmp_path / "heb.txt").write_bytes("של\n\tboth\nkept\N{NO-BREAK SPACE}\n".encode())
    words = load_stopwords(spark, f"{tmp_path}/eng.txt", f"{tmp_path}/heb.txt")
    assert_same_rows(
        words, zip(["the", '"', "both", "last", "של", "kept\N{NO-BREAK SPACE}"])
    )


def test_text_file_counts_as_one_additional_stop_list(spark, awkward, tmp_path):
    (tmp_path / "more.txt").write_text("both\nboth\nextra")
    list_counts = dict(
        load_stop_words(spark, awkward, f"{tmp_path}/more.txt").collect()
    )
    assert (list_counts["both"], list_counts["extra"], list_counts["the"]) == (3, 1, 1)


def test_load_stopwords_raises_on_invalid_utf8_or_missing_file(spark, tmp_path):
    (tmp_path / "latin.txt").write_bytes("déjà".encode("latin-1"))
    with pytest.raises(Exception, match="INVALID_UTF8_STRING"):
        load_stopwords(spark, f"{tmp_path}/latin.txt").collect()
    with pytest.raises(AnalysisException):
        load_stopwords(spark, f"{tmp_path}/missing.txt")


def test_default_stopwords_include_english_hebrew_and_punctuation(spark):
    assert {"the", "של", ","} <= {
        row.word for row in default_stopwords(spark).collect()
    }
