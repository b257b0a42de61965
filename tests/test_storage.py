"""Tests that table updates are idempotent and atomic."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from phrasemill.operators import joins
from phrasemill.plans import launch
from phrasemill.plans.refresh import ReportStore
from phrasemill.plans.storage import EditionStore, RecordStore, export_counts
from phrasemill.queries.inputs import load_raw_records, load_stored_edition
from phrasemill.queries.storage import export_ngram_files, ingest_ngram_records
from phrasemill.runtime import scratch
from phrasemill.runtime.frames import write_table
from phrasemill.sources import versioned
from phrasemill.sources.versioned import CountTable, KeyedTable, VersionedTable
from tests import tiny_corpus
from tests.comparing import assert_same_rows, select

ROWS_SCHEMA = "key string, amount bigint"
RECORDS_SCHEMA = "kind string, corpus string, value string"


def test_upsert_updates_inserts_and_deletes_across_compaction(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "COMPACT_AFTER", 3)
    keyed_table, expected = KeyedTable(spark, str(tmp_path), ROWS_SCHEMA, ["key"]), {}
    changes = [("abc", ""), ("b", "a"), ("ad", "b"), ("e", "c"), ("b", "z")]
    for i, (upserted_keys, deleted_keys) in enumerate(changes):
        updates_df = table(ROWS_SCHEMA, [(key, i) for key in upserted_keys])
        keyed_table.upsert(
            updates_df, f"change {i}", remove=table("key string", zip(deleted_keys))
        )
        expected = {
            key: amount for key, amount in expected.items() if key not in deleted_keys
        }
        expected |= dict.fromkeys(upserted_keys, i)
        assert_same_rows(keyed_table.read(), expected.items())
    assert len(keyed_table.superseded_folders()) == 4
    keyed_table.upsert(table(ROWS_SCHEMA, [("a", 99)]), "change 0")
    assert_same_rows(keyed_table.read(), expected.items())


def test_append_compaction_does_not_repeatedly_rewrite_old_rows(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "COMPACT_AFTER", 3)
    versioned_table = VersionedTable(spark, str(tmp_path), ROWS_SCHEMA)
    oldest_folders = []
    for i in range(9):
        versioned_table.append(
            table(ROWS_SCHEMA, [("a", i)]), f"change {i}", **{f"note{i}": i}
        )
        folders = sorted(
            {Path(file).parent for file in versioned_table.read().inputFiles()}
        )
        assert len(folders) <= 3
        oldest_folders.append(folders[0])
    assert len(set(oldest_folders[3:])) == 1
    versioned_table.append(table(ROWS_SCHEMA, [("again", 0)]), "change 1")
    assert_same_rows(versioned_table.read(), [("a", i) for i in range(9)])
    assert list(versioned_table.notes().values()) == list(range(9))


def test_version_without_success_marker_is_ignored(spark, table, tmp_path):
    count_table = CountTable(spark, str(tmp_path), ROWS_SCHEMA)
    count_table.append(table(ROWS_SCHEMA, [("a", 1)]), "first")
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    uncommitted_path = f"{tmp_path}/version=0000000002.change.second.00000000"
    table(ROWS_SCHEMA, [("a", 10)]).write.options(**no_marker_options).parquet(
        uncommitted_path
    )
    assert_same_rows(count_table.read(), [("a", 1)])
    for _ in range(2):
        count_table.append(table(ROWS_SCHEMA, [("a", 10), ("b", 5)]), "second")
    assert_same_rows(count_table.read(), [("a", 11), ("b", 5)])


def test_ingest_is_idempotent(spark, awkward, tmp_path, capsys):
    for _ in range(2):
        parsed_df = ingest_ngram_records(spark, awkward, str(tmp_path))
    quarantine_df = RecordStore(spark, str(tmp_path)).quarantine()
    malformed_sql = (
        "SELECT kind, corpus, record_key, value FROM records WHERE NOT well_formed"
    )
    assert_same_rows(quarantine_df.drop("reason"), select(awkward, malformed_sql))
    assert (
        parsed_df.count() + quarantine_df.count()
        == load_raw_records(spark, awkward).count()
    )
    parsed_df.filter("kind = 'bigram' AND corpus = 'eng' AND decade = 1990").explain()
    assert "DataFilters: []" in capsys.readouterr().out


def test_exported_and_rejected_counts_sum_to_input_count(spark, awkward, tmp_path):
    exported_count = export_ngram_files(spark, awkward, f"{tmp_path}/out").count()
    rejected_count = spark.read.parquet(f"{tmp_path}/out/set_aside").count()
    input_count_sql = (
        "SELECT (SELECT count(*) FROM word_years) + (SELECT count(*) FROM pair_years)"
    )
    assert rejected_count > 0 and [(exported_count + rejected_count,)] == select(
        awkward, input_count_sql
    )


def test_export_pushes_down_corpus_filter(spark, sample, tmp_path, monkeypatch, capsys):
    written_dfs = []
    monkeypatch.setattr(
        launch, "write_ngram_records", lambda df, *_: written_dfs.append(df)
    )
    edition = load_stored_edition(spark, sample)
    export_counts(edition.words, edition.pairs, f"{tmp_path}/out")
    written_dfs[0].explain("formatted")
    [pushed_filters] = re.findall("PushedFilters: .*", capsys.readouterr().out)
    assert "EqualTo(corpus" in pushed_filters


def test_merge_is_retryable_and_idempotent(spark, table, tmp_path):
    def build_words_df(**counts):
        rows = [("eng", word, 1990, count) for word, count in counts.items()]
        return table("corpus string, word string, year int, match_count bigint", rows)

    empty_pairs_df = table(
        "corpus string, w1 string, w2 string, year int, match_count bigint", []
    )
    store = EditionStore(spark, str(tmp_path))
    updates_df = build_words_df(b=2, c=-3, d=0)
    store.merge(build_words_df(a=1, b=2, c=3), empty_pairs_df, "2009")
    failing_df = updates_df.repartition(2).withColumn(
        "year", F.raise_error(F.lit("lost")).cast("int")
    )
    with pytest.raises(Exception, match="lost"):
        store.merge(failing_df, empty_pairs_df, "2012")
    for _ in range(2):
        store.merge(updates_df, empty_pairs_df, "2012")
        assert_same_rows(
            store.table.read().select("w1", "match_count", "outcome"),
            [
                ("a", 1, "kept"),
                ("b", 2, "unchanged"),
                ("c", -3, "updated"),
                ("d", 0, "inserted"),
            ],
        )


def test_merge_scales_task_count_with_input_and_aggregates_hot_key(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_TASK_ROWS", 4000, raising=False)
    words_df = spark.range(80_000).selectExpr(
        "'eng' AS corpus",
        "string(least(id, 60000)) AS word",
        "1990 AS year",
        "2L AS match_count",
    )
    empty_pairs_df = table(
        "corpus string, w1 string, w2 string, year int, match_count bigint", []
    )
    store = EditionStore(spark, str(tmp_path))
    store.merge(words_df, empty_pairs_df, "2009")
    merged_df = store.table.read()
    assert_same_rows(
        merged_df.groupBy("match_count").count(), [(2, 60_000), (40_000, 1)]
    )
    rows_per_task_df = (
        merged_df.select(F.input_file_name().alias("file")).groupBy("file").count()
    )
    assert max(row["count"] for row in rows_per_task_df.collect()) <= 4000


def test_delivery_rescores_only_affected_decades_and_is_idempotent(
    spark, table, tiny_stop, tmp_path
):
    store = ReportStore(spark, str(tmp_path), tiny_stop)
    initial_records = [("unigram", "eng", value) for value in tiny_corpus.UNIGRAMS]
    initial_records += [("bigram", "eng", value) for value in tiny_corpus.BIGRAMS]
    store.apply(table(RECORDS_SCHEMA, initial_records), "1")
    initial_report = store.report.read().collect()
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}

    # The correction zeroes a word's count, which drops its pair, but preserves the decade total.
    correction = [
        ("unigram", "eng", "vice\t2001\t-10"),
        ("unigram", "eng", "the\t2001\t10"),
    ]
    for _ in range(2):
        store.apply(table(RECORDS_SCHEMA, correction), "2")
    remaining_row = next(
        row for row in initial_report if (row.decade, row.rank) == (2000, 2)
    )
    unchanged_rows = [row for row in initial_report if row.decade == 1990]
    assert_same_rows(
        store.report.read(),
        [*unchanged_rows, ("eng", 2000, 1, *remaining_row[3:-1], "2")],
    )
    assert store.words.read().filter("word = 'vice'").first().c == 0
    assert mtimes == {path: path.stat().st_mtime_ns for path in mtimes}


def test_deliveries_are_not_double_counted_after_crash(
    spark, table, tiny_stop, tmp_path, monkeypatch
):
    rows = [("unigram", "eng", "a\t1990\t5", delivery) for delivery in (1, 2, 3)]
    records_df = table(f"{RECORDS_SCHEMA}, delivery int", rows)
    store = ReportStore(spark, str(tmp_path), tiny_stop)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store, "_rescore", lambda *_: 1 / 0)
        store.add_deliveries(records_df, [1, 2])
    store.add_deliveries(records_df, [1, 2, 3])
    assert_same_rows(store.words.read(), [("eng", 1990, "a", 15)])


def test_cleanup_deletes_only_materialized_tables(spark, tmp_path):
    def get_input_files(df):
        return [Path(file.removeprefix("file:")) for file in df.inputFiles()]

    def job():
        intermediate_dfs.append(scratch.materialize(input_df))
        return intermediate_dfs[-1]

    input_df = write_table(spark.range(3), f"{tmp_path}/given")
    intermediate_dfs = []
    first_df = scratch.materialize_and_release(input_df, input_df)
    second_df = scratch.materialize_and_release(
        first_df, scratch.run_with_scratch_cleanup(spark, job)
    )
    assert all(
        file.exists() for file in get_input_files(input_df) + get_input_files(second_df)
    )
    assert not any(
        file.exists()
        for file in get_input_files(first_df) + get_input_files(intermediate_dfs[0])
    )


def test_temporary_tables_use_shared_folder_and_are_deleted_on_exit(spark):
    with scratch.temporary_tables(spark):
        file = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file:")
        )
        shared_folder = scratch.get_shared_folder(spark).removeprefix("file:")
        assert file.exists() and file.is_relative_to(shared_folder)
    assert not file.exists()


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "a.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.get_shared_folder(spark)
