"""Tests that word clustering never collects the vocabulary to the driver."""

from phrasemill.learning import word_classes
from phrasemill.operators import joins
from tests import plans
from tests.comparing import assert_same_rows


def test_pattern_lookup_does_not_broadcast_classes(table):
    report_df = table(
        "corpus string, decade int, rank int, w1 string, w2 string, llr double",
        [
            ("eng", 1990, 1, "red", "wine", -9.0),
            ("eng", 1990, 2, "red", "unknown", -8.0),
        ],
    )
    classes_df = table(
        "corpus string, word string, word_class int, exemplar string",
        [("eng", "red", 0, "old"), ("eng", "wine", 1, "house")],
    )
    result_df = word_classes.with_class_patterns(report_df, classes_df)
    assert plans.get_exchange_columns(result_df, "BroadcastExchange") == []
    assert {row.rank: row.pattern for row in result_df.collect()} == {
        1: "old house",
        2: None,
    }


def test_iterations_do_not_broadcast_classes_or_shuffle_pairs(table, monkeypatch):
    rows = [("eng", f"a{i % 7}", f"b{i % 11}", 1990, i + 1) for i in range(50)]
    pairs_df = table(
        "corpus string, w1 string, w2 string, year int, match_count bigint", rows
    )
    words_df = pairs_df.selectExpr(
        "corpus", "explode(array(w1, w2)) AS word", "year", "match_count"
    )
    single_task_result = word_classes.word_classes(
        words_df, pairs_df, classes=3
    ).collect()
    monkeypatch.setattr(joins, "MAX_TASK_ROWS", 40, raising=False)
    materialized_dfs = plans.capture_materialized_tables(monkeypatch)
    assert_same_rows(
        word_classes.word_classes(words_df, pairs_df, classes=3), single_task_result
    )
    iteration_dfs = [df for df in materialized_dfs if "profile" in df.columns]
    assert iteration_dfs
    for df in iteration_dfs:
        assert not any(
            "near" in columns
            for columns in plans.get_exchange_columns(df, "BroadcastExchange")
        )
        assert not any(
            "weight" in columns for columns in plans.get_exchange_columns(df)
        )
