"""Document builders and helpers for the tests. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasemill.llm.queries import SCHEMAS
from phrasemill.runtime.frames import create_literal_df

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\n",
        "\t\v\f\r",
        "one",
        "One  TWO\r\nthree",
        "\0 a\0 a",
        "É é İ ſ K",
    ),
    *("no break space\x85here\x1c", "😀 𝒜𝒝 😀", "x" * 5000, "la " * 400),
]
# Column names that the operators also use, for testing name collisions with the input.
CONFLICTING_COLUMNS = (
    "block count cut decoded host ids kept label level0 line predicted probability rank "
    "removed_lines row row_key sampled score site size spans tokens topic toxic"
).split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {}),
    )


def generate_text(rng: random.Random, length: int, vocab_size: int = 5000) -> str:
    return " ".join(f"word{rng.randrange(vocab_size)}" for _ in range(length))


def documents(spark, rows) -> DataFrame:
    """Create a DataFrame from rows of ``doc_id``, ``text`` and optionally ``lang`` and ``source``."""
    padded_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or None,) for row in rows
    ]
    return create_literal_df(spark, padded_rows, SCHEMAS["documents"])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
