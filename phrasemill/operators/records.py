"""Parse, validate and format raw n-gram records: ``ngram TAB year TAB match_count [TAB ...]``.

Columns other than ``value``, such as ``corpus``, pass through every operator in this module.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasemill.functions.text import split_fields, parse_strict_integer
from phrasemill.operators.joins import collect_at_most
from phrasemill.runtime.frames import with_columns_once

UNIGRAM, BIGRAM = "unigram", "bigram"
FATAL_REASONS = ("bad_year", "bad_count")
TYPED, QUARANTINE = "typed", "quarantine"
# Over a century of hourly deliveries; exceeding it means the column does not hold delivery numbers.
_MAX_DELIVERIES = 1_000_000
_MAX_RANGES = 50


def union_with_kind(unigrams: DataFrame, bigrams: DataFrame) -> DataFrame:
    """Union unigram and bigram tables with the same schema, tagging each row with its ``kind``."""
    return unigrams.withColumn("kind", F.lit(UNIGRAM)).unionByName(
        bigrams.withColumn("kind", F.lit(BIGRAM))
    )


def filter_by_kind(df: DataFrame, kind: str) -> DataFrame:
    """Filter the output of ``union_with_kind`` to one ``kind`` and drop that column."""
    return df.filter(F.col("kind") == kind).drop("kind")


def delivery_numbers(records: DataFrame, besides: Collection[int] = ()) -> list[int]:
    """Return the sorted distinct delivery numbers, without scanning those in ``besides``."""
    deliveries = records.filter(~in_deliveries(besides)).select("delivery").distinct()
    return sorted(
        row.delivery
        for row in collect_at_most(deliveries, _MAX_DELIVERIES, "deliveries")
    )


def in_deliveries(numbers: Collection[int]) -> Column:
    """Build a predicate for ``delivery`` in ``numbers``, using ranges to allow file skipping."""
    numbers = set(numbers)
    range_starts = sorted(number for number in numbers if number - 1 not in numbers)
    range_ends = sorted(number for number in numbers if number + 1 not in numbers)
    if len(range_starts) > _MAX_RANGES:
        return F.col("delivery").isin(numbers)
    return reduce(
        or_, map(F.col("delivery").between, range_starts, range_ends), F.lit(False)
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Add ``ngram``, ``year``, ``match_count`` and, for a malformed record, the ``reason``."""
    parsed = with_columns_once(
        with_columns_once(records, fields=split_fields("value", "\t")),
        ngram=F.get("fields", 0),
        year=parse_strict_integer(F.get("fields", 1), "int"),
        match_count=parse_strict_integer(F.get("fields", 2), "bigint"),
    )
    reason = """CASE WHEN get(fields, 2) IS NULL THEN 'too_few_fields'
                     WHEN year IS NULL THEN 'bad_year'
                     WHEN match_count IS NULL THEN 'bad_count' END"""
    return parsed.withColumn("reason", F.expr(reason)).drop("fields")


def route_records(records: DataFrame) -> DataFrame:
    """Validate records and add a ``destination``, so both outputs can be written in one pass.

    ``typed`` records keep only their parsed fields, and ``quarantine`` records only the raw value.
    """
    is_valid = F.col("reason").isNull()
    parsed_cols = {
        name: F.when(is_valid, F.col(name)) for name in ("ngram", "year", "match_count")
    }
    raw_value = F.when(~is_valid, F.col("value"))
    routed = validate_records(records).withColumns({**parsed_cols, "value": raw_value})
    return routed.withColumn(
        "destination", F.when(is_valid, TYPED).otherwise(QUARANTINE)
    )


def parse_ngrams(records: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Parse ``value`` into ``ngram``, ``year`` and ``match_count``, keeping well-formed records.

    Records with fewer than three fields are always dropped. Records with an invalid number are
    dropped in ``drop`` mode; in ``fail`` mode they raise an error that includes the record.
    """
    if on_malformed not in ("drop", "fail"):
        raise ValueError(f"on_malformed must be 'drop' or 'fail', not {on_malformed!r}")
    reason = (
        _reason_or_raise_on_fatal(records.columns)
        if on_malformed == "fail"
        else F.col("reason")
    )
    return validate_records(records).filter(reason.isNull()).drop("value", "reason")


def with_bigram_words(bigrams: DataFrame) -> DataFrame:
    """Add ``w1`` and ``w2``, both null unless ``ngram`` is exactly two words."""
    tokenized = with_columns_once(bigrams, pieces=split_fields("ngram", " "))
    return tokenized.selectExpr(
        "* EXCEPT (pieces)",
        "if(size(pieces) = 2, pieces[0], NULL) AS w1",
        "if(size(pieces) = 2, pieces[1], NULL) AS w2",
    )


def split_bigrams(bigrams: DataFrame) -> DataFrame:
    """Split ``ngram`` into ``w1`` and ``w2``, dropping rows that are not exactly two words."""
    return with_bigram_words(bigrams).filter("w1 IS NOT NULL").drop("ngram")


def parse_words(unigram_records: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Parse raw unigram records into ``word``, ``year`` and ``match_count``."""
    return parse_ngrams(unigram_records, on_malformed).withColumnRenamed(
        "ngram", "word"
    )


def parse_pairs(bigram_records: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Parse raw bigram records into ``w1``, ``w2``, ``year`` and ``match_count``."""
    return split_bigrams(parse_ngrams(bigram_records, on_malformed))


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null word, year or count from a typed word or pair table."""
    required_cols = ("word", "w1", "w2", "year", "match_count")
    not_null_checks = [
        f"{name} IS NOT NULL" for name in required_cols if name in df.columns
    ]
    return df.filter(" AND ".join(not_null_checks))


def find_invalid_records(records: DataFrame, strict: bool = False) -> DataFrame:
    """Return the records that parsing would reject, with a ``reason`` and a ``fatal`` flag.

    The input must have a ``kind`` column. Fatal records are those that fail a strict run; with
    ``strict``, they fail this job too.
    """
    is_invalid_bigram = (F.col("kind") == BIGRAM) & (
        F.size(split_fields("ngram", " ")) != 2
    )
    malformed_reason = (
        _reason_or_raise_on_fatal(records.columns) if strict else F.col("reason")
    )
    return (
        validate_records(records)
        .withColumn(
            "reason",
            F.coalesce(malformed_reason, F.when(is_invalid_bigram, "not_two_words")),
        )
        .filter("reason IS NOT NULL")
        .select(
            *records.columns,
            "reason",
            F.col("reason").isin(*FATAL_REASONS).alias("fatal"),
        )
    )


def format_records(df: DataFrame) -> DataFrame:
    """Serialize each typed row into ``value``, or set ``reason`` if it would not round-trip."""
    is_pair = "w1" in df.columns
    ngram = "concat(w1, ' ', w2)" if is_pair else "word"
    is_ambiguous = (
        "contains(w1, ' ') OR contains(w2, ' ') OR w2 = ''" if is_pair else "false"
    )
    reason = rf"""CASE WHEN {ngram} IS NULL OR year IS NULL OR match_count IS NULL THEN 'null_field'
                       WHEN {ngram} RLIKE '[\t\r\n]' THEN 'separator_in_word'
                       WHEN {is_ambiguous} THEN 'not_two_words' END"""
    value = rf"""concat_ws('\t', {ngram}, string(year), string(match_count), string(page_count),
                           if(page_count IS NULL, NULL, string(volume_count)))"""
    return df.withColumn("reason", F.expr(reason)).withColumn(
        "value", F.expr(f"if(reason IS NULL, {value}, NULL)")
    )


def _reason_or_raise_on_fatal(record_columns: list[str]) -> Column:
    """Return the ``reason`` column, raising an error that includes the record if it is fatal."""
    reason = F.col("reason")
    error_message = F.concat(
        reason, F.lit(" in record "), F.to_json(F.struct(*record_columns))
    )
    return F.when(reason.isin(*FATAL_REASONS), F.raise_error(error_message)).otherwise(
        reason
    )
