"""Statistical randomness tests for strings, implemented as Column expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from phrasemill.functions.distributions import erfc
from phrasemill.llm.columns import let

_ALPHANUMERIC = string.ascii_uppercase + string.ascii_lowercase + string.digits
# Each encoding's alphabet, ordered by symbol value (RFC 4648), and the regex that detects it.
# The first match wins. Strings of only digits, or only letters of a single case, match none.
ENCODINGS = {
    "hex": (string.digits + "abcdef", "(?=.*[0-9])(?=.*[a-f])[0-9a-f]+"),
    "base16": (string.digits + "ABCDEF", "(?=.*[0-9])(?=.*[A-F])[0-9A-F]+"),
    "base32": (string.ascii_uppercase + "234567", "(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+"),
    "base36": (
        string.digits + string.ascii_lowercase,
        "(?=.*[0-9])(?=.*[a-z])[0-9a-z]+",
    ),
    "base36upper": (
        string.digits + string.ascii_uppercase,
        "(?=.*[0-9])(?=.*[A-Z])[0-9A-Z]+",
    ),
    "base62": (_ALPHANUMERIC, "(?=.*[a-z])(?=.+[A-Z])[A-Za-z0-9]+"),
    "base64": (_ALPHANUMERIC + "+/", "(?=.*[a-z])(?=.+[A-Z])[A-Za-z0-9+/]+"),
    "base64url": (_ALPHANUMERIC + "-_", "(?=.*[a-z])(?=.+[A-Z])[A-Za-z0-9_-]+"),
}
RANDOMNESS_TEST_NAMES = ("uniformity", "class_balance", "runs", "serial_correlation")
_CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[+/_-]")


def infer_encoding(token: Column) -> Column:
    """Return the name of the narrowest encoding in ``ENCODINGS`` matching ``token``, or null."""
    return F.coalesce(
        *(
            F.when(token.rlike(rf"\A{pattern}\z"), name)
            for name, (_, pattern) in ENCODINGS.items()
        )
    )


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return an array with one p-value per test in ``RANDOMNESS_TEST_NAMES``.

    The null hypothesis is that symbols are independent and uniform over the alphabet. Uniformity
    is a chi-squared test on symbol counts. Those counts are too sparse for short strings, so the
    test is repeated on character classes: digits, uppercase, lowercase and punctuation. The runs
    test counts runs within one half of the alphabet, and serial correlation is the lag-1
    autocorrelation of symbol values.
    """
    alphabets = F.create_map(
        *(
            F.lit(item)
            for name, (symbols, _) in ENCODINGS.items()
            for item in (name, symbols)
        )
    )

    def run_for_alphabet(alphabet: Column) -> Column:
        def compute_p_values(values: Column) -> Column:
            alphabet_size = F.length(alphabet)
            statistics = F.array(
                _uniformity_test(values, alphabet_size),
                _class_balance_test(token, alphabet),
                _runs_test(values, alphabet_size),
                _serial_correlation_test(values, alphabet_size),
            )
            return F.transform(statistics, _chi_squared_p_value)

        symbols = F.regexp_extract_all(token, F.lit("."), 0)
        return let(
            F.transform(symbols, lambda symbol: F.instr(alphabet, symbol) - 1),
            compute_p_values,
        )

    return let(alphabets[encoding], run_for_alphabet)


def combine_p_values(p_values: Column) -> Column:
    """Return the minimum p-value, corrected for multiple independent tests (Sidak, 1967)."""
    return 1 - F.pow(1 - F.array_min(p_values), len(RANDOMNESS_TEST_NAMES))


def _chi_squared_result(statistic: Column, dof: Column | int) -> Column:
    return F.struct(
        statistic.alias("statistic"), F.lit(dof).cast("double").alias("freedom")
    )


def _sum_array(terms: Column) -> Column:
    return F.aggregate(
        terms, F.lit(0.0), lambda acc, term: acc + F.nvl(term, F.lit(0.0))
    )


def _uniformity_test(values: Column, alphabet_size: Column) -> Column:
    expected = F.size(values) / alphabet_size

    def squared_deviation(symbol: Column) -> Column:
        return F.pow(
            F.size(values) - F.size(F.array_remove(values, symbol)) - expected, 2
        )

    sum_of_squares = _sum_array(
        F.transform(F.sequence(F.lit(0), alphabet_size - 1), squared_deviation)
    )
    return _chi_squared_result(sum_of_squares / expected, alphabet_size - 1)


def _class_balance_test(token: Column, alphabet: Column) -> Column:
    def chi_squared_term(pattern: str) -> Column:
        expected = (
            F.regexp_count(alphabet, F.lit(pattern))
            / F.length(alphabet)
            * F.length(token)
        )
        return F.try_divide(
            F.pow(F.regexp_count(token, F.lit(pattern)) - expected, 2), expected
        )

    terms = F.array_compact(F.array(*map(chi_squared_term, _CHARACTER_CLASSES)))
    return let(
        terms,
        lambda class_terms: _chi_squared_result(
            _sum_array(class_terms), F.size(class_terms) - 1
        ),
    )


def _runs_test(values: Column, alphabet_size: Column) -> Column:
    """Test the number of runs, assuming each symbol starts a new run with probability 1/2."""
    return _lag_product_test(
        F.transform(values, lambda value: F.signum(value - (alphabet_size - 1) / 2))
    )


def _serial_correlation_test(values: Column, alphabet_size: Column) -> Column:
    mean = (alphabet_size - 1) / 2
    stddev = F.sqrt((alphabet_size * alphabet_size - 1) / 12)
    return _lag_product_test(F.transform(values, lambda value: (value - mean) / stddev))


def _lag_product_test(z_scores: Column) -> Column:
    """Test products of consecutive z-scores, which have mean 0 and variance 1 if independent."""

    def compute_statistic(scores: Column) -> Column:
        products = F.transform(
            scores, lambda score, index: score * F.get(scores, index + 1)
        )
        return _chi_squared_result(
            F.try_divide(F.pow(_sum_array(products), 2), F.size(scores) - 1), 1
        )

    return let(z_scores, compute_statistic)


def _chi_squared_p_value(test: Column) -> Column:
    """Return the p-value: exact for one degree of freedom, else the Wilson-Hilferty approximation."""
    variance = 2 / (9 * test.freedom)
    wilson_hilferty_z = (F.cbrt(test.statistic / test.freedom) - 1 + variance) / F.sqrt(
        variance
    )
    has_one_dof = test.freedom == 1

    def tail_probability(z_score: Column) -> Column:
        def select_tail(two_sided_p: Column) -> Column:
            return (
                F.when(has_one_dof, two_sided_p)
                .when(z_score > 0, two_sided_p / 2)
                .otherwise(1 - two_sided_p / 2)
            )

        return let(let(F.abs(z_score) / 2**0.5, erfc), select_tail)

    return let(
        F.when(has_one_dof, F.sqrt(test.statistic)).otherwise(wilson_hilferty_z),
        tail_probability,
    )
