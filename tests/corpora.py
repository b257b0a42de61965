"""Corpus directory builders for the tests. All words, counts and malformed records are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_YEARLY_COLUMNS = {
    "year": _INT,
    "match_count": _LONG,
    "page_count": _LONG,
    "volume_count": _LONG,
}
_RECORD_COLUMNS = {
    "value": _TEXT,
    "delivery": _INT,
    "record_key": _LONG,
    "counted_at": pa.timestamp("us"),
}

# Column order matches the row tuples below. Omitted trailing columns are written as null.
TABLE_SCHEMAS = {
    "word_years": {"corpus": _TEXT, "word": _TEXT, **_YEARLY_COLUMNS},
    "pair_years": {"corpus": _TEXT, "w1": _TEXT, "w2": _TEXT, **_YEARLY_COLUMNS},
    "unigram_records": {"corpus": _TEXT, **_RECORD_COLUMNS},
    "bigram_records": {"corpus": _TEXT, **_RECORD_COLUMNS},
    "stopword_lines": {"list_name": _TEXT, "line_no": _INT, "line": _TEXT},
    "pair_judgments": {
        "judgment_id": _LONG,
        "corpus": _TEXT,
        "w1": _TEXT,
        "w2": _TEXT,
        "verdict": _TEXT,
    },
    "passages": {"passage_id": _LONG, "corpus": _TEXT, "year": _INT, "text": _TEXT},
}

EDGE_CASE_WORDS = [
    *("", " ", "NaN", "null", '"', "\\", "\\N", "it's"),
    *("a b", "tab\tbed", "line\nfeed", "x" * 3000),
    *("The", "THE", "the\u00a0", "café", "cafe\u0301", "CAFÉ", "ΟΔΟΣ", "οδος", "İz"),
    # The first sorts before the second by code point, but after it by UTF-16 code unit.
    *("\uff5e", "\U0001f600"),
]
OUTLIER_YEARS = [-(2**31), -15, -5, 0, 5, 1587, 9999, 2**31 - 1]
MALFORMED_VALUES = [
    *(
        None,
        "",
        "\t\t",
        "ngram\tyear\tmatch_count",
        "{}\t1990",
        "{}\t1990\t\t",
        "{}\t1990\t\t7",
    ),
    *(
        "{}\t 1990\t5",
        "{}\t1990\t5 ",
        "{}\t1990\t5.0",
        "{}\t1990\t1e3",
        "{}\t١٩٩٠\t5",
        "{}\t-\t5",
    ),
    *(
        "{}\t2147483648\t5",
        "{}\t1990\t9223372036854775808",
        "{}\t+1990\t-0005",
        "{}\t1990\t3\t\t",
    ),
    *("{} \t1991\t2", " {}\t1991\t2", "{}  w3\t1991\t2"),
    *("\t1992\t4", "  \t1992\t4", " w2\t1992\t6"),
]
LARGE_WORD_COUNTS = {"a": 5, "b": 3, "c": 2, "d": 90}
LARGE_PAIR_COUNTS = {"ab": 2, "dc": 1, "dd": 85}
STOP_WORD_LINES = {
    "eng": ["the", " of\r", "", None, "\t", "the", "idle", "w7\u00a0", "both"],
    "heb": ["של", ".", '"', "both", "w11"],
}


def write_corpus(path: Path, **tables: Iterable[Sequence]) -> str:
    """Write a corpus directory with one Parquet file per table. Omitted tables are written empty."""
    path.mkdir(exist_ok=True)
    for name, columns in TABLE_SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), path / f"{name}.parquet"
        )
    return str(path)


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate tables for a realistic corpus with edge-case rows, plus several degenerate corpora."""
    rng = random.Random(7)
    words, pairs = _generate_edition(rng)
    new_words, new_pairs = _generate_edition(rng)
    new_words, new_pairs = new_words + words[::9], new_pairs + pairs[::9]
    judged_pairs = [row[:3] for row in rng.choices(pairs, k=900)] + [
        ("nowhere", "a", "b")
    ]
    verdicts = ["good", "good", "bad", "bad", "bad", "unsure", "Good", None]
    return {
        "word_years": words,
        "pair_years": pairs,
        "unigram_records": _generate_raw_records(rng, new_words, "w1"),
        "bigram_records": _generate_raw_records(
            rng,
            [(corpus, f"{w1} {w2}", *rest) for corpus, w1, w2, *rest in new_pairs],
            "w1 w2",
        ),
        "stopword_lines": [
            (name, *line)
            for name, lines in STOP_WORD_LINES.items()
            for line in enumerate(lines, 1)
        ],
        "pair_judgments": [
            (i, *pair, rng.choice(verdicts)) for i, pair in enumerate(judged_pairs)
        ],
        "passages": [
            (i - 3, *passage) for i, passage in enumerate(_generate_passages(rng))
        ],
    }


def _generate_passages(rng: random.Random) -> list[tuple]:
    """Generate random passages with overlapping, nested and cyclic phrases.

    Also includes edge-case texts and several duplicates of one list-like passage.
    """
    phrases = [
        "new york",
        "new york city",
        "york city hall",
        "a b c d e f",
        "b c d",
        "c d e g",
    ]
    phrases += [
        "p q r p q",
        "x y x y x",
        "ha ha ha",
        "vice, versa",
        "out of date",
        "𝒜 café ½",
    ]
    fragments = [*phrases, *(f"w{i}" for i in range(40)), "the", "The", ".", "?", '"']
    separators = [" "] * 12 + ["\n", "\r\n\n", "\t", " - ", "\u00a0"]
    passages = [
        (
            corpus,
            year,
            "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(40)),
        )
        for corpus, year in rng.choices(
            [("eng", 1990), ("eng", 2001), ("heb", -5)], k=90
        )
    ]
    edge_cases = [None, "", " \n- ", "york", "new\nyork", "ha " * 301, "x" * 3000]
    passages += [
        ("eng", year, text)
        for text in [*edge_cases, "new york"]
        for year in (1999, None)
    ]
    return passages + [("eng", 1995, " ".join(f"item{i}" for i in range(40)))] * 6


def _generate_edition(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    words, pairs = [], []
    eng_years = [year for year in range(1962, 2009) if year != 1984]
    for corpus, years in (("eng", eng_years), ("heb", [1971, 1978, 1990, 1991, 2003])):
        for year in [*years, *OUTLIER_YEARS]:
            tokens = _generate_text(
                rng, year, length=6 if year in OUTLIER_YEARS else 260
            )
            words += _generate_yearly_rows(rng, corpus, year, zip(tokens))
            pairs += _generate_yearly_rows(rng, corpus, year, zip(tokens, tokens[1:]))
    words += [
        *(("eng", None, 1990, 5), ("eng", "w1", None, 5), ("eng", "w1", 1990, None)),
        *(
            ("eng", "undone", 1990, 4),
            ("eng", "undone", 1991, -4),
            ("eng", "scarce", 1990, 2),
        ),
        ("only words", "w1", 1990, 10),
        *(
            ("", "a", 1990, 60),
            ("", "b", 1990, 60),
            ("", "c", 1990, -20),
            ("", "a", 2000, 10),
        ),
        *(
            ("", "a", 1970, 5),
            ("", "b", 1970, -5),
            ("", "a", 1960, 5),
            ("", "b", 1960, -9),
        ),
    ]
    pairs += [
        *(("eng", None, "w1", 1990, 5), ("eng", "w1", None, 1990, 5)),
        *(("eng", "w1", "w2", None, 5), ("eng", "w1", "w2", 1990, None)),
        *(("eng", "ghost", "w1", 1990, 3), ("eng", "ghost", "ghost", 1990, 3)),
        *(("eng", "w1", "undone", 1990, 3), ("eng", "w30", "w31", 1995, -40)),
        *(("eng", "scarce", "w1", 1990, 9), ("eng", "w1", "scarce", 1990, 9)),
        ("only/pairs=%ב", "w1", "w2", 1990, 10),
        *(("", "a", w2, year, 2) for w2 in "ab" for year in (1960, 1970, 1990, 2000)),
    ]
    # Products of these counts overflow 64 bits. Rates vary by year because, at this magnitude,
    # a score that should be zero would consist entirely of rounding error.
    for year, billions, percent in ((1985, 3, 100), (1995, 7, 95), (2005, 2, 30)):
        word_scale, pair_scale = billions * 10**9, billions * percent * 10**7
        words += [
            ("vast", word, year, word_scale * share)
            for word, share in LARGE_WORD_COUNTS.items()
        ]
        pairs += [
            ("vast", *pair, year, pair_scale * share)
            for pair, share in LARGE_PAIR_COUNTS.items()
        ]
    return words, pairs


def _generate_text(rng: random.Random, year: int, length: int) -> list[str]:
    """Generate Zipf-distributed tokens with a few collocations, one of which spikes in two years."""
    vocabulary = [
        "the",
        ",",
        "of",
        ".",
        "של",
        *(f"w{i}" for i in range(45)),
        *EDGE_CASE_WORDS,
    ]
    weights = [1 / (rank + 3) for rank in range(len(vocabulary))]
    tokens = ["fad", "phrase"] * (15 if year in (1976, 1997) else 0)
    for rank in rng.choices(range(len(vocabulary)), weights, k=length):
        tokens.append(vocabulary[rank])
        if rng.random() < 0.45:
            tokens.append(vocabulary[rank // 4 * 4 - rng.randrange(4)])
    return tokens


def _generate_yearly_rows(
    rng: random.Random, corpus: str, year: int, ngrams: Iterable
) -> list[tuple]:
    rows = []
    for ngram, count in Counter(ngrams).items():
        pages, volumes = (rng.choice([count, count, 1, 1, 1, None]) for _ in range(2))
        rows.append((corpus, *ngram, year, count, pages, volumes))
        if rng.random() < 0.03:
            rows.append(
                (corpus, *ngram, year, rng.choice([count, 0, -1]), pages, volumes)
            )
    return rows


def _generate_raw_records(
    rng: random.Random, rows: list[tuple], ngram: str
) -> list[tuple]:
    """Convert rows to raw records across six deliveries, with late, duplicate and malformed records.

    The date range includes 10 March 2024, the start of daylight saving time in North America.
    """
    values = [(row[0], "\t".join(map(str, row[1:])).replace("\n", "")) for row in rows]
    values += [("eng", value and value.format(ngram)) for value in MALFORMED_VALUES * 2]
    records = []
    for key, (corpus, value) in enumerate([*values, ("all damaged", "?")]):
        day = rng.randrange(6)
        counted_at = datetime(2024, 3, 7 + day) + timedelta(
            minutes=rng.randrange(0, 1440, 20)
        )
        for _ in range(2 if value is None or rng.random() < 0.02 else 1):
            delivery = min(day + rng.choice([1] * 20 + [2, 5]), 6)
            records.append((corpus, value, delivery, 2**33 + key % 5000, counted_at))
    return records
