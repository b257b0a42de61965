"""Tests for text quality metrics against a pure-Python reference, and for host-level filtering."""

import random
from collections import Counter

import numpy as np
import pytest

from phrasemill.llm.quality import (
    fit_beta_prior,
    extract_host,
    evaluate_document_quality,
)
from phrasemill.llm.queries import quality_verdicts, read_table
from tests.comparing import assert_same_rows
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def compute_quality_metrics(doc_id, text) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_case_texts(spark, no_python):
    rng = random.Random(3)
    fragments = ["a", "A", "b#", "😀", " ", " ", "\n", "\r\n", "\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "a a a",
            "a a a a",
            "ab c d a bc d",
            "x\n \nx\n \nx\r",
            generate_text(rng, 100_000, 70),
        ),
        *("".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (20, texts[20])]
    result_df = evaluate_document_quality(
        with_conflicting_columns(documents(spark, rows))
    )
    assert_same_rows(
        result_df.select(METRIC_COLUMNS),
        [compute_quality_metrics(*row) for row in rows],
    )


def test_drops_all_pages_of_low_quality_host_but_keeps_host_with_few_pages(
    spark, at_scale
):
    clean_text = generate_text(random.Random(0), 80)
    host_counts = {f"fair{i}": (i % 8, 40) for i in range(30)}
    host_counts |= {"farm": (180, 200), "newcomer": (2, 3), None: (90, 100)}
    pages = [
        ("junk" if i < n_failed else clean_text, "en", host)
        for host, (n_failed, n_pages) in host_counts.items()
        for i in range(n_pages)
    ]
    result = evaluate_document_quality(
        documents(spark, [(i, *page) for i, page in enumerate(pages)])
    )
    result = result.collect()
    assert {row.host for row in result if not row.host_kept} == {"farm"}
    expected_counts = {
        host: n_pages - n_failed
        for host, (n_failed, n_pages) in host_counts.items()
        if host != "farm"
    }
    assert Counter(row.host for row in result if row.kept) == expected_counts
    failure_rates = {row.host: row.host_failure_rate for row in result}
    assert (
        failure_rates[None] is None
        and 0 < failure_rates["fair0"] < failure_rates["newcomer"] < 0.5
    )
    assert {tuple(row.failed_rules) for row in result} == {(), ("too_short",)}


def test_fit_beta_prior_recovers_true_parameters(table):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 5000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    counts_df = table(
        "documents bigint, failures bigint", zip(sizes.tolist(), failures.tolist())
    )
    assert fit_beta_prior(counts_df) == pytest.approx((2, 8), rel=0.15)


@pytest.mark.parametrize("counts", [[], [(5, 0)], [(1, 0), (1, 1)], [(4, 4), (9, 9)]])
def test_fit_beta_prior_handles_degenerate_counts(table, counts):
    assert sum(fit_beta_prior(table("documents bigint, failures bigint", counts))) >= 2


def test_extracts_host_from_url(table):
    hosts = {
        "https://WWW.Example.org:80/a?b": "example.org",
        "not a url": None,
        None: None,
    }
    assert_same_rows(
        table("url string", zip(hosts)).select("url", extract_host("url")),
        hosts.items(),
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_document_quality(documents(spark, [])).collect() == []


def test_sample_data_matches_reference_metrics_and_quality_labels(spark, sample):
    rows = read_table(spark, sample, "documents").select("doc_id", "text").collect()
    result_df = quality_verdicts(spark, sample)
    assert_same_rows(
        result_df.select(METRIC_COLUMNS),
        [compute_quality_metrics(*row) for row in rows],
    )
    assert result_df.filter("base_failed AND kept").isEmpty()
    labelled_df = result_df.join(read_table(spark, sample, "labels"), "doc_id").filter(
        "NOT base_failed"
    )
    assert np.mean([row.kept == row.quality for row in labelled_df.collect()]) > 0.99
