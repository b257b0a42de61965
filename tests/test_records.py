"""Test parsing and formatting of raw records. The malformed records are synthetic."""

import pytest

from phrasemill.operators.records import (
    find_invalid_records,
    format_records,
    parse_ngrams,
    parse_pairs,
    split_bigrams,
)
from tests.comparing import assert_same_rows

WELL_FORMED_RECORDS = {
    "a\t1990\t5": ("a", 1990, 5),
    "a\t+1990\t-005\t3\tanything": ("a", 1990, -5),
    '"\t1990\t5\t\t': ('"', 1990, 5),
    "\t1990\t5": ("", 1990, 5),
    "a\t-2147483648\t9223372036854775807": ("a", -(2**31), 2**63 - 1),
}
MALFORMED_RECORDS = {
    None: "too_few_fields",
    "": "too_few_fields",
    "a\t1990": "too_few_fields",
    "a\t1990\t\t": "too_few_fields",
    "a\tyear\t5": "bad_year",
    "a\t 1990\t5": "bad_year",
    "a\t١٩٩٠\t5": "bad_year",
    "a\t2147483648\t5": "bad_year",
    "a\t1990\t5.0": "bad_count",
    "a\t1990\t\t7": "bad_count",
    "a\t1990\t9223372036854775808": "bad_count",
}


def test_only_well_formed_records_are_parsed(table):
    records_df = table("value string", zip([*WELL_FORMED_RECORDS, *MALFORMED_RECORDS]))
    assert_same_rows(parse_ngrams(records_df), WELL_FORMED_RECORDS.values())


def test_strict_parsing_skips_short_records_and_raises_on_invalid_number(table):
    records_df = table("value string", [("a\t1990",), (None,), ("a\t1990\t5",)])
    assert parse_ngrams(records_df, "fail").count() == 1
    with pytest.raises(Exception, match="bad_count in record .*culprit"):
        parse_ngrams(table("value string", [("culprit\t1990\t5.0",)]), "fail").count()
    with pytest.raises(ValueError):
        parse_ngrams(records_df, "ignore")


def test_invalid_records_report_first_failure_reason(table):
    rows = [("unigram", value) for value in [*MALFORMED_RECORDS, "a\t1\t1"]] + [
        ("bigram", "a\t1\t1")
    ]
    records_df = table("kind string, value string", rows)
    expected = [
        ("unigram", value, reason, reason.startswith("bad"))
        for value, reason in MALFORMED_RECORDS.items()
    ]
    expected.append(("bigram", "a\t1\t1", "not_two_words", False))
    assert_same_rows(find_invalid_records(records_df), expected)
    with pytest.raises(Exception, match="bad_(year|count) in record"):
        find_invalid_records(records_df, strict=True).collect()


def test_split_bigrams_requires_two_words_ignoring_trailing_spaces(table):
    ngrams = ["a b", "c d  ", " b", "a", "a ", "a  b", "a b c", "", " "]
    bigrams_df = table("ngram string", zip(ngrams))
    assert_same_rows(split_bigrams(bigrams_df), [("a", "b"), ("c", "d"), ("", "b")])


def test_format_records_round_trips_valid_rows_and_reports_rejection_reasons(table):
    cases = {
        ("a", "b", 1990, 5, 4, 3): ("a b\t1990\t5\t4\t3", None),
        ("", '"', -5, -1, 4, None): (' "\t-5\t-1\t4', None),
        ("a", "b", 1990, 5, None, 3): ("a b\t1990\t5", None),
        ("a", None, 1990, 5, 1, 1): (None, "null_field"),
        ("a\r", "b", 1990, 5, 1, 1): (None, "separator_in_word"),
        ("a", "", 1990, 5, 1, 1): (None, "not_two_words"),
        ("a b", "c", 1990, 5, 1, 1): (None, "not_two_words"),
    }
    count_fields = "match_count bigint, page_count bigint, volume_count bigint"
    formatted_df = format_records(
        table(f"w1 string, w2 string, year int, {count_fields}", cases)
    )
    assert_same_rows(formatted_df.select("value", "reason"), cases.values())
    parsed_df = parse_pairs(formatted_df.select("value")).select(
        "w1", "w2", "year", "match_count"
    )
    assert_same_rows(parsed_df, [row[:4] for row, (value, _) in cases.items() if value])
