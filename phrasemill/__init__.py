"""Collocation extraction from large n-gram corpora with Spark.

This package exports the steps of the main job. ``phrasemill.queries`` provides prebuilt jobs over a
directory of tables, and ``python -m phrasemill`` runs them from the command line.
"""

from phrasemill.operators.counts import (
    attach_first_count,
    attach_second_count,
    attach_total,
    decade_totals,
    pair_counts,
    with_decade,
    word_counts,
)
from phrasemill.operators.records import (
    parse_ngrams,
    parse_pairs,
    parse_words,
    split_bigrams,
)
from phrasemill.operators.scoring import (
    format_report,
    rank_by_strength,
    score_llr,
    top_per_decade,
)
from phrasemill.operators.stopwords import drop_stop_bigrams, drop_stop_unigrams
from phrasemill.plans.collocations import (
    candidate_pairs,
    collocations_in_documents,
    extract_collocations,
    score_candidates,
    score_pairs,
)
from phrasemill.plans.staged import run_staged
from phrasemill.runtime.session import create_session
from phrasemill.sources.sequence_files import read_ngram_records, write_ngram_records
from phrasemill.sources.stage_files import (
    read_report,
    read_stage,
    write_report,
    write_stage,
)
from phrasemill.sources.stop_lists import (
    default_stopwords,
    load_stopwords,
    stopwords_of,
)

__all__ = [
    "attach_first_count",
    "attach_second_count",
    "attach_total",
    "candidate_pairs",
    "collocations_in_documents",
    "create_session",
    "decade_totals",
    "default_stopwords",
    "drop_stop_bigrams",
    "drop_stop_unigrams",
    "extract_collocations",
    "format_report",
    "load_stopwords",
    "pair_counts",
    "parse_ngrams",
    "parse_pairs",
    "parse_words",
    "rank_by_strength",
    "read_ngram_records",
    "read_report",
    "read_stage",
    "run_staged",
    "score_candidates",
    "score_llr",
    "score_pairs",
    "split_bigrams",
    "stopwords_of",
    "top_per_decade",
    "with_decade",
    "word_counts",
    "write_ngram_records",
    "write_report",
    "write_stage",
]
