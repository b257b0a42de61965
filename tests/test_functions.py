import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from phrasemill.functions.arithmetic import (
    checked_sum,
    cross_product_difference,
    decade_of,
    fraction_sort_keys,
)
from phrasemill.functions.association import log_likelihood_ratio
from phrasemill.functions.distributions import sample_binomial, erfc, log_fisher_p_value
from phrasemill.functions.text import normalize_spelling, tokens
from tests import brute_force

COUNTS_SCHEMA = "c12 bigint, c1 bigint, c2 bigint, n bigint"
NAN = float("nan")

few_examples = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture
def evaluate(table):
    def evaluate_column(column, schema, rows):
        return [row[0] for row in table(schema, rows).select(column).collect()]

    return evaluate_column


@pytest.mark.parametrize("ansi", [True, False])
def test_log_likelihood_ratio_matches_known_values(evaluate, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    expected_by_counts = {
        (30, 50, 40, 1000): -78.807613,
        (10, 100, 100, 1000): 0.0,
        (1, 400, 400, 1000): -283.423552,
        (10, 10, 10, 500): -49.019557,
        (0, 50, 40, 1000): -2.095026,
        (2_000_000, 3_000_000, 2_500_000, 10**10): -15873687.819522,
        (12, 10, 20, 1000): NAN,
        (12, 20, 10, 1000): NAN,
        (5, 10, 10, 10): NAN,
        (1, 60, 60, 100): NAN,
        (-1, 10, 10, 100): NAN,
        (1, 5, 5, 0): NAN,
    }
    scores = evaluate(log_likelihood_ratio(), COUNTS_SCHEMA, expected_by_counts)
    assert scores == pytest.approx(
        list(expected_by_counts.values()), abs=1e-6, rel=0, nan_ok=True
    )


@few_examples
@given(st.lists(st.tuples(*[st.integers(1, 10**6)] * 4), min_size=50, max_size=50))
def test_log_likelihood_ratio_is_symmetric_and_non_positive(
    evaluate, contingency_tables
):
    counts = [
        (a - 1, a + b - 1, a + c - 1, a + b + c + d - 1)
        for a, b, c, d in contingency_tables
    ]
    llr_both_orders = F.array(
        log_likelihood_ratio(), log_likelihood_ratio("c12", "c2", "c1", "n")
    )
    for row, scores in zip(counts, evaluate(llr_both_orders, COUNTS_SCHEMA, counts)):
        assert scores == pytest.approx([brute_force.llr(*row)] * 2, abs=1e-7)
        assert max(scores) < 1e-7


def test_decades_round_towards_zero(evaluate):
    decade_by_year = {
        1990: 1990,
        1999: 1990,
        2000: 2000,
        5: 0,
        -5: 0,
        -15: -10,
        -(2**31): -2147483640,
    }
    assert evaluate(decade_of("year"), "year int", zip(decade_by_year)) == list(
        decade_by_year.values()
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_checked_sum_raises_on_64_bit_overflow(evaluate, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    assert evaluate(checked_sum("c"), "c bigint", [(2**62,), (2**62 - 1,)]) == [
        2**63 - 1
    ]
    with pytest.raises(Exception, match="64 bits"):
        evaluate(checked_sum("c"), "c bigint", [(2**62,), (2**62,)])


def test_cross_product_difference_is_exact_beyond_64_bits(evaluate):
    big = 2**62
    rows = [
        (big, big, big + 1, big - 1),
        (big + 1, big - 1, big, big),
        (big, 6, 12, big // 2),
    ]
    difference = cross_product_difference("c12", "c1", "c2", "n")
    assert evaluate(difference, COUNTS_SCHEMA, [*rows, (2, 3, 4, 5)]) == [1, -1, 0, -14]


def test_fraction_sort_keys_are_exact_beyond_double_precision(table):
    fractions = [(2**62 + offset + 1, 2**62 + offset) for offset in range(20)] + [
        (1, 3),
        (7, 2),
        (5, 5),
    ]
    sorted_rows = (
        table("a bigint, b bigint", fractions)
        .orderBy(*fraction_sort_keys("a", "b"))
        .collect()
    )
    assert list(map(tuple, sorted_rows)) == sorted(
        fractions, key=lambda parts: Fraction(*parts)
    )


def test_erfc_preserves_relative_precision_in_far_tail(evaluate):
    points = [0.0, 1e-9, 9e-5, 2e-4, *np.linspace(0.01, 26, 400).tolist()]
    actual = evaluate(erfc("x"), "x double", zip(points))
    assert actual == pytest.approx([math.erfc(x) for x in points], rel=1e-10, abs=0)


def test_log_fisher_p_value_matches_integer_arithmetic(evaluate):
    rows = [
        (1, 1, 1, 2),
        (3, 5, 5, 10),
        (5, 49, 100, 1000),
        (1, 30, 30, 1000),
        (900, 900, 1000, 10**6),
        (5, 2200, 2200, 10**6),
        (2, 40, 10**11, 10**12),
        (1, 3, 7, 10**15),
    ]
    expected = [brute_force.log_fisher_tail(*row) for row in rows]
    assert evaluate(log_fisher_p_value(5), COUNTS_SCHEMA, rows) == pytest.approx(
        expected, abs=1e-7
    )


@pytest.mark.parametrize(
    "trials, rate", [(1, 0.3), (40, 0.9), (64, 0.5), (10**10, 0.2), (9, 1.0)]
)
def test_binomial_samples_have_expected_mean_and_variance(spark, trials, rate):
    n_rows = 20_000
    sample_col = sample_binomial(
        F.lit(trials).cast("bigint"), F.lit(rate), F.xxhash64("id")
    )
    samples = (
        spark.range(0, n_rows, 1, 2)
        .select(sample_col.alias("x"))
        .toArrow()["x"]
        .to_numpy()
    )
    variance = trials * rate * (1 - rate)
    assert 0 <= samples.min() and samples.max() <= trials
    assert abs(samples.mean() - trials * rate) <= 4 * math.sqrt(variance / n_rows)
    assert samples.var() == pytest.approx(variance, rel=0.05)


def test_tokens_are_alphanumeric_runs_or_sentence_punctuation(evaluate):
    line = "Über-cool, isn't it?! 3.5% בית_ספר"
    assert evaluate(tokens("line"), "line string", [(line,)]) == [
        ["Über", "cool", ",", "isn", "t", "it", "?", "!", "3", ".", "5", "בית", "ספר"]
    ]


def test_normalize_spelling_lowercases_and_composes_but_keeps_accents(evaluate):
    acute = "\N{COMBINING ACUTE ACCENT}"
    caron = "\N{COMBINING CARON}"
    spellings = {
        f"CAFE{acute}": "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
        f"J{caron}": "\N{LATIN SMALL LETTER J WITH CARON}",
        "ΟΔΟΣ": "οδος",
        " NaN ": " nan ",
        None: None,
    }
    assert evaluate(normalize_spelling("w"), "w string", zip(spellings)) == list(
        spellings.values()
    )
