"""Column expressions shared by several operators. All are evaluated in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from phrasemill.functions import ColumnOrName, as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE = " \t\n\v\f\r"


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(as_column(text), F.lit(""))


def words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def assign_fold(row_id: ColumnOrName, num_folds: int) -> Column:
    """Return the CRC-32 of the id string modulo ``num_folds``, a split that any tool can reproduce."""
    return F.crc32(as_column(row_id).cast("string").cast("binary")) % num_folds


def row_key(*columns: str) -> Column:
    """Return a hash key that identifies a document's row even if its id is null or duplicated."""
    return F.xxhash64("doc_id", "text", *columns)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for each element in an array function that references it.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def cumulative_sums(numbers: Column) -> Column:
    """Compute the prefix sums of an integer array in O(log n) passes."""

    def add_shifted(sums: Column, step: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums, lambda x, i: x + F.nvl(F.get(sums, i - offset), F.lit(0))
        )

    def scan(values: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), values, add_shifted)

    return let(numbers, scan)
