"""Queries for building dictionaries and thesauri."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phrasemill.analysis import lexicon, similarity
from phrasemill.operators.counts import CORPUS_KEY
from phrasemill.queries.inputs import load_stored_edition


def word_collocates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each word's top five left and top five right collocates per decade."""
    return lexicon.build_collocation_dictionary(
        load_stored_edition(spark, folder).scores()
    )


def mutual_best_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find fixed expressions: strong pairs whose words are each other's top collocate."""
    return lexicon.find_fixed_expressions(load_stored_edition(spark, folder).scores())


def word_order_preference(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dominant word order and its margin for pairs that occur in both orders."""
    edition = load_stored_edition(spark, folder)
    return lexicon.compute_word_order_preferences(edition.pairs, edition.stop)


def successor_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the entropy of each word's next-word distribution per decade."""
    return lexicon.compute_successor_entropy(load_stored_edition(spark, folder).pairs)


def three_word_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 three-word expressions per decade, built from overlapping strong pairs."""
    return lexicon.find_top_collocation_chains(
        load_stored_edition(spark, folder).scores()
    )


def similar_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find synonyms and spelling variants: words whose collocates have Jaccard similarity >= 0.4."""
    return similarity.jaccard_neighbours(
        load_stored_edition(spark, folder).scores(by=CORPUS_KEY)
    )


def approx_word_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Build a thesaurus of words whose weighted collocate vectors have cosine similarity >= 0.5."""
    return similarity.cosine_neighbours(
        load_stored_edition(spark, folder).scores(by=CORPUS_KEY)
    )
