"""Tests for secret scanning against a Python regex reference. All credentials are fake."""

import hashlib
import random
import re
from statistics import mean

import pytest
from pyspark.sql import functions as F

from phrasemill.llm.queries import read_table, detect_secret_spans
from phrasemill.llm.randomness import (
    ENCODINGS,
    RANDOMNESS_TEST_NAMES,
    infer_encoding,
    run_randomness_tests,
)
from phrasemill.llm.secret_scan import compute_fdr_thresholds, scan_secrets
from tests.comparing import assert_same_rows
from tests.llm.documents import EDGE_CASE_TEXTS, documents, with_conflicting_columns

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def find_pattern_spans(text: str | None) -> list[tuple]:
    matches = [
        (match.start(), order, kind, match.end())
        for order, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def generate_token(rng: random.Random, encoding: str, length: int) -> str:
    return "".join(rng.choices(ENCODINGS[encoding][0], k=length))


def compute_p_values(table, tokens: list[str]) -> list[dict[str, float]]:
    token_col = F.col("token")
    p_values_col = run_randomness_tests(token_col, infer_encoding(token_col))
    p_values_df = table("token string", zip(tokens)).select(p_values_col)
    return [dict(zip(RANDOMNESS_TEST_NAMES, row[0])) for row in p_values_df.collect()]


def test_pattern_span_offsets_match_python_regex(spark, no_python):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "Secret",
        "paſſwd",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
        "AKIA",
    ]
    fragments += ["abcd", "0123456789abcdef", "QQQQ7777", "."]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "token=secret = abcdefghij",
            "AKIA" + "0" * 11,
            "AKIA" + "0" * 40,
            "f" * 31,
            "f" * 32,
        ),
        *("".join(rng.choices(fragments, k=80)) for _ in range(300)),
        "😀 password=hunter22 " * 5000,
    ]
    rows = [*enumerate(texts), (None, texts[20]), (21, texts[21])]
    result_rows = scan_secrets(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    pattern_spans = [
        (row.doc_id, [tuple(s) for s in row.spans if s.kind != "random"])
        for row in result_rows
    ]
    assert_same_rows(
        pattern_spans, [(doc_id, find_pattern_spans(text)) for doc_id, text in rows]
    )


def test_detects_random_keys_and_ignores_long_identifiers(spark):
    rng = random.Random(1)
    encodings = ["base16", "base32", "base36", "base62", "base64", "base64url"]
    keys = [
        generate_token(rng, encoding, length)
        for encoding in encodings
        for length in (32, 44, 300) * 20
    ]
    words = "get user profile settings manager factory request handler abstract default".split()
    identifiers = ["".join(map(str.title, rng.sample(words, 5))) for _ in range(300)]
    identifiers += ["/".join(rng.sample(words, 5)) + "/README" for _ in range(100)]
    identifiers += [
        "Donaudampfschifffahrtsgesellschaft",
        "A1b2" * 10,
        "1234567890" * 3,
        "Q" * 40,
    ]
    texts = [
        f"é {token} end"
        for token in (*keys, *identifiers, generate_token(rng, "hex", 40))
    ]
    spans = dict(scan_secrets(documents(spark, enumerate(texts))).collect())
    assert (
        mean(spans[i] == [("random", 2, 2 + len(key))] for i, key in enumerate(keys))
        > 0.97
    )
    assert mean(bool(spans[len(keys) + i]) for i in range(len(identifiers))) < 0.01
    assert spans[len(texts) - 1] == [("hex", 2, 42)]


def test_p_values_of_random_strings_are_approximately_uniform(table):
    rng = random.Random(2)
    results = compute_p_values(
        table,
        [generate_token(rng, encoding, 200) for encoding in ["hex", "base62"] * 500],
    )
    for test_name in RANDOMNESS_TEST_NAMES:
        assert mean(p_values[test_name] for p_values in results) == pytest.approx(
            0.5, abs=0.04
        )
        assert mean(
            p_values[test_name] < 0.05 for p_values in results
        ) == pytest.approx(0.05, abs=0.025)


def test_each_randomness_test_detects_its_target_pattern(table):
    alternating, ascending, skewed = compute_p_values(
        table, ["08192a3b4c5d6e7f" * 4, "0123456789abcdef" * 4, "00ff" * 16]
    )
    assert alternating["runs"] < 1e-9 < 0.9 < alternating["uniformity"]
    assert ascending["serial_correlation"] < 1e-5 < 0.9 < ascending["uniformity"]
    assert skewed["uniformity"] < 1e-9 < 0.5 < skewed["runs"]


def test_fdr_threshold_is_higher_in_strata_with_many_non_random_tokens(table):
    uniform = [(i + 0.5) / 100 for i in range(100)]
    rows = [("long", p) for p in uniform] + [
        ("short", p) for p in uniform + [0.004] * 500
    ]
    thresholds = compute_fdr_thresholds(
        table("stratum string, p_value double", rows), 0.05
    )
    assert_same_rows(thresholds, [("long", 0.0001), ("short", 0.01)])


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).collect() == []


def test_sample_data_matches_python_regex(spark, sample):
    def build_expected_row(doc_id, text):
        spans = find_pattern_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS)
        return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()

    rows = read_table(spark, sample, "documents").select("doc_id", "text").collect()
    result_df = detect_secret_spans(spark, sample).drop("spans", "n_random")
    assert_same_rows(result_df, [build_expected_row(*row) for row in rows])
