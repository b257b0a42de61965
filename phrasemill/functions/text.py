"""Field splitting, tokenization, strict integer parsing and word normalization."""

from unicodedata import normalize

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from phrasemill.functions import ColumnOrName, as_column

# Punctuation marks that are treated as tokens in raw text.
SENTENCE_MARKS = (".", ",", "!", "?", ";", ":")

_TOKEN_PATTERN = rf"[\p{{L}}\p{{N}}]+|[{''.join(SENTENCE_MARKS)}]"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_PADDING_PATTERN = r"\A[\x00-\x20]+|[\x00-\x20]+\z"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_fields(line: ColumnOrName, separator: str) -> Column:
    """Split on ``separator`` (a tab or a space), dropping only trailing empty fields."""
    return F.split(F.rtrim(line, F.lit(separator)), separator)


def parse_strict_integer(text: ColumnOrName, sql_type: str) -> Column:
    """Parse optionally signed ASCII digits as ``sql_type``; return null if invalid or on overflow.

    A plain cast would also accept padding, which indicates corruption in a count file.
    """
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(sql_type))


def trim_control_chars(text: ColumnOrName) -> Column:
    """Strip characters up to U+0020 from both ends. Non-breaking spaces are preserved."""
    return F.regexp_replace(text, _PADDING_PATTERN, "")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase the ASCII letters A to Z and leave all other characters unchanged."""
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def is_ascii(text: ColumnOrName) -> Column:
    return F.octet_length(text) == F.length(text)


def tokens(line: ColumnOrName) -> Column:
    """Tokenize a line of raw text into alphanumeric sequences and sentence punctuation."""
    return F.regexp_extract_all(line, F.lit(_TOKEN_PATTERN), 0)


def tokenize_with_line_breaks(text: ColumnOrName) -> Column:
    """Tokenize multiline text like ``tokens``, emitting a newline token between lines."""
    return F.regexp_extract_all(text, F.lit(rf"{_TOKEN_PATTERN}|\n"), 0)


def normalize_spelling(word: ColumnOrName) -> Column:
    """Lowercase and NFC-normalize a word so that equivalent spellings compare equal.

    Lowercasing can undo composition, so NFC is applied again afterwards. Spark has no built-in
    Unicode normalization, so this uses a pandas UDF; deduplicate words before applying it.
    """

    @F.pandas_udf("string")
    def normalize_udf(words: pd.Series) -> pd.Series:
        return words.map(
            lambda word: normalize("NFC", normalize("NFC", word).lower()), "ignore"
        )

    return normalize_udf(word)
