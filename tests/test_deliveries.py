"""Test that stateful queries match a full recompute after new deliveries arrive."""

import pytest

from phrasemill.plans.report_history import HistoryStore
from phrasemill.queries import get_query_catalog
from phrasemill.queries.sql import get_query_sql
from tests import corpora
from tests.comparing import assert_matches_sql, assert_same_rows

STATEFUL_QUERIES = [
    *(
        "ingest_ngram_records",
        "merge_new_edition",
        "refresh_changed_decades",
        "report_history",
    ),
    *(name for name in get_query_catalog() if name.startswith("stream_")),
]


@pytest.fixture(scope="module")
def incomplete(tmp_path_factory) -> str:
    """Write a separate edge-case corpus that lacks the last delivery and a late-arriving one."""
    tables = corpora.generate_edge_case_tables()
    for name in ("unigram_records", "bigram_records"):
        tables[name] = [record for record in tables[name] if record[2] not in (3, 6)]
    return corpora.write_corpus(tmp_path_factory.mktemp("incomplete"), **tables)


@pytest.mark.parametrize("name", STATEFUL_QUERIES)
def test_incremental_rerun_matches_full_recompute(
    spark, incomplete, awkward, tmp_path, setting, for_all_cases, name
):
    def check(name):
        query = get_query_catalog()[name]
        output_dir = f"{tmp_path}/{name}"
        query(spark, incomplete, output_dir)
        query(spark, awkward, output_dir)
        assert_matches_sql(
            query(spark, f"{awkward}/", output_dir), awkward, get_query_sql(name)
        )

    setting("spark.sql.shuffle.partitions", 2)
    for_all_cases(check)


def test_history_tracks_rank_being_lost_vacated_and_regained(
    spark, table, tiny_stop, tmp_path
):
    values_by_delivery = {
        1: ["a b\t1990\t5"],
        2: ["a\t1990\t10", "b\t1990\t10", "the\t1990\t980"],
        4: ["other\t2000\t1"],
        5: ["b a\t1990\t8"],
        6: ["a\t1990\t-10"],
        9: ["a\t1990\t10", "a b\t1990\t4"],
    }
    rows = [
        ("bigram" if " " in value else "unigram", "eng", value, delivery)
        for delivery, values in values_by_delivery.items()
        for value in values
    ]
    store = HistoryStore(spark, str(tmp_path), tiny_stop, k=1)
    store.catch_up(
        table("kind string, corpus string, value string, delivery int", rows)
    )
    intervals = [(2, 5, "a", "b"), (5, 6, "b", "a"), (9, None, "a", "b")]
    assert_same_rows(
        store.history.read(), [("eng", 1990, 1, *interval) for interval in intervals]
    )
    assert_same_rows(store.report_as_of(4), [("eng", 1990, 1, "a", "b")])
    assert store.report_as_of(6).isEmpty()
