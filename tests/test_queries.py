"""Test catalog queries against reference SQL, with large-scale settings, and on empty input."""

import re
from inspect import getmodule
from pathlib import Path

import pytest

from phrasemill.analysis.variants import normalize_non_ascii_words
from phrasemill.operators.counts import MAX_CORPORA_SETTING, collect_corpus_names
from phrasemill.queries import get_query_catalog, models, networks
from phrasemill.queries.sql import list_sql_queries, get_query_sql
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.conftest import LARGE_SCALE_CONF
from tests.corpora import write_corpus

QUERIES = get_query_catalog()
QUERY_DOCS = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
ITERATIVE_QUERIES = [
    name for name, query in QUERIES.items() if getmodule(query) in (models, networks)
]
SIZE_DEPENDENT_QUERIES = [
    *(
        "extract_collocations",
        "pair_scores_job",
        "pair_drop_reasons",
        "measure_agreement",
    ),
    *(
        "refresh_after_stop_additions",
        "sliding_window_collocations",
        "folded_collocations",
    ),
    *("similar_words", "approx_word_neighbours", "report_history", *ITERATIVE_QUERIES),
]


@pytest.mark.parametrize("corpus", ["sample", "awkward"])
@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(
    spark, sample, awkward, for_all_cases, name, corpus
):
    def check(name, corpus):
        folder = {"sample": sample, "awkward": awkward}[corpus]
        assert_matches_sql(QUERIES[name](spark, folder), folder, get_query_sql(name))

    for_all_cases(check)


# k-means initialization depends on partitioning, so test_learning.py checks its clusters at scale.
@pytest.mark.parametrize(
    "name", sorted(set(SIZE_DEPENDENT_QUERIES) - {"trajectory_clusters"})
)
def test_large_scale_plans_return_same_results(spark, awkward, for_all_cases, name):
    def check(name):
        large_scale_session = spark.newSession()
        for key, value in LARGE_SCALE_CONF.items():
            large_scale_session.conf.set(key, value)
        actual_df = QUERIES[name](large_scale_session, awkward)
        if name in list_sql_queries():
            assert_matches_sql(actual_df, awkward, get_query_sql(name))
        else:
            assert_same_rows(actual_df, QUERIES[name](spark, awkward), slack=1e-4)

    for_all_cases(check)


@pytest.mark.parametrize("name", QUERIES)
def test_query_requires_only_documented_tables_and_handles_empty_input(
    spark, empty, tmp_path, for_all_cases, name
):
    def check(name):
        (tmp_path / name).mkdir()
        for table in re.search(rf"`{name}` \|.*\| (.*) \|", QUERY_DOCS)[1].split(", "):
            (tmp_path / name / f"{table}.parquet").symlink_to(
                f"{empty}/{table}.parquet"
            )
        assert QUERIES[name](spark, f"{tmp_path}/{name}").collect() == []

    for_all_cases(check)


def test_sql_queries_are_in_catalog_and_all_queries_are_documented():
    assert set(list_sql_queries()) <= set(QUERIES)
    assert all(
        query.__doc__ and f"`{name}`" in QUERY_DOCS for name, query in QUERIES.items()
    )


def test_corpus_limit_is_configurable_and_only_applies_when_collecting_names(
    spark, tmp_path, setting
):
    pairs = [(f"corpus{i}", "the", "end", 1990, 2) for i in range(1001)]
    folder = write_corpus(
        tmp_path, pair_years=pairs, stopword_lines=[("eng", 1, "the")]
    )
    impact_df = QUERIES["stop_word_impact"](spark, folder)
    assert_same_rows(impact_df, [(pair[0], "the", 1, 2, 1) for pair in pairs])
    with pytest.raises(ValueError, match=MAX_CORPORA_SETTING):
        collect_corpus_names(impact_df)
    setting(MAX_CORPORA_SETTING, 1001)
    assert len(collect_corpus_names(impact_df)) == 1001


def test_pair_trends_uses_no_python_udfs(spark, sample, capsys):
    QUERIES["pair_trends"](spark, sample).explain()
    assert "Python" not in capsys.readouterr().out


def test_normalization_udf_only_receives_distinct_non_ascii_words(spark, capsys):
    words_df = spark.range(9).selectExpr("explode(array('The', 'CAFÉ', 'של')) AS word")
    normalize_non_ascii_words(words_df).explain()
    _, udf_input_plan = capsys.readouterr().out.split("ArrowEvalPython")
    assert "HashAggregate" in udf_input_plan and "octet_length" in udf_input_plan
    assert_same_rows(normalize_non_ascii_words(words_df), [("CAFÉ", 9, "café")])
