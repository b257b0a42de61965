"""Tests for removing boilerplate lines shared by many sites."""

import pytest

from phrasemill.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from phrasemill.llm.queries import texts_without_boilerplate
from phrasemill.llm.statements import TEXTS_WITHOUT_BOILERPLATE_SQL
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.documents import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    with_conflicting_columns,
)


@pytest.mark.parametrize("broadcast_bytes", [-1, 2**20])
def test_removes_only_lines_on_enough_distinct_sites(spark, setting, broadcast_bytes):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    long_text = "\n".join(f"line {i}\nbanner" for i in range(20_000))
    cases = [
        (1, "banner\nown\n\npair", "a", 1, "own\n\npair"),
        (2, "pair\r\n  banner\r\n\nBanner", "b", 1, "pair\r\n\nBanner"),
        (3, "banner\n\nbanner", "c", 2, ""),
        (3, "banner\n\nbanner", "c", 2, ""),
        (3, "same id\nbanner\n", "c", 1, "same id\n"),
        (None, "pair\nbanner", None, 1, "pair"),
        (4, long_text, "a", 20_000, long_text.replace("\nbanner", "")),
        *((10 + i, "menu", "a", 0, "menu") for i in range(50)),
        *((100 + i, text, "d", 0, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    rows = [(doc_id, text, None, site) for doc_id, text, site, *_ in cases]
    docs_df = with_conflicting_columns(documents(spark, rows))
    cleaned_df = remove_boilerplate(docs_df, min_sites=3)
    cleaned_rows = cleaned_df.collect()
    assert cleaned_df.columns == docs_df.columns
    assert ("Exchange" in get_physical_plan(cleaned_df)) == (broadcast_bytes < 0)
    actual = [(row.doc_id, row.removed_lines, row.text) for row in cleaned_rows]
    assert_same_rows(actual, [(case[0], *case[3:]) for case in cases])
    passthrough_columns = set(CONFLICTING_COLUMNS) - {"removed_lines"}
    assert all(
        row[name] == f"my {name}"
        for row in cleaned_rows
        for name in passthrough_columns
    )


@pytest.mark.parametrize("broadcast_bytes", [-1, 2**20])
def test_keep_originals_retains_one_article_copy_and_removes_all_banners(
    spark, setting, broadcast_bytes
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    article = "the opening paragraph\nrefrain\n\nthe closing paragraph\nrefrain"
    long_text = "\n".join(f"line {i}" for i in range(20_000))
    cases = [
        (1, "banner\na text of its own", "a", 1, "a text of its own"),
        (None, article, "a", 4, ""),
        *[(2, f"banner\n{article}", "b", 1, article)] * 2,
        (3, f"{article}\na remark", "c", 4, "\na remark"),
        (4, "banner", "c", 1, ""),
        (5, long_text, None, 0, long_text),
        *((6 + i, long_text, site, 20_000, "") for i, site in enumerate("abc")),
        *((100 + i, text, "d", 0, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    rows = [(doc_id, text, None, site) for doc_id, text, site, *_ in cases]
    docs_df = with_conflicting_columns(documents(spark, rows))
    cleaned_df = remove_boilerplate(docs_df, min_sites=3, keep_originals=True)
    assert cleaned_df.columns == docs_df.columns
    result_df = cleaned_df.select("doc_id", "removed_lines", "text")
    assert_same_rows(result_df, [(case[0], *case[3:]) for case in cases])
    assert ("Exchange hashpartitioning" in get_physical_plan(result_df)) == (
        broadcast_bytes < 0
    )


def test_site_threshold_is_exact_with_low_precision_sketches(spark):
    lines_df = spark.range(1, 600, 3).selectExpr(
        "id AS line_hash", "explode(sequence(1, 2 * id)) AS row_key"
    )
    lines_df = lines_df.selectExpr(
        "*", "xxhash64(line_hash, row_key % line_hash) AS site"
    )
    result_rows = find_boilerplate_lines(
        lines_df, min_sites=199, sketch_bits=7
    ).collect()
    assert sorted(row.line_hash for row in result_rows) == list(range(199, 600, 3))
    assert all(row.sites == row.line_hash for row in result_rows if row.exact)
    assert any(row.sites != row.line_hash for row in result_rows if not row.exact)


@pytest.mark.parametrize("keep_originals", [False, True])
def test_empty_input_returns_no_rows(spark, keep_originals):
    assert (
        remove_boilerplate(
            documents(spark, []), keep_originals=keep_originals
        ).collect()
        == []
    )


def test_sample_data_matches_reference_sql(spark, sample):
    result_df = texts_without_boilerplate(spark, sample)
    assert_matches_sql(result_df, sample, TEXTS_WITHOUT_BOILERPLATE_SQL)
