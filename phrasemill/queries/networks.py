"""Queries on each decade's word graph, whose edges are strong collocations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phrasemill.analysis.judgments import get_approved_words
from phrasemill.graph.centrality import page_rank
from phrasemill.graph.communities import detect_communities
from phrasemill.graph.components import find_word_components
from phrasemill.graph.density import compute_core_numbers, count_triangles
from phrasemill.graph.expansion import find_reachable_words
from phrasemill.graph.network import Graph, build_word_graph
from phrasemill.queries.inputs import load_reader_labels, load_stored_edition


def collocation_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of each decade's word graph."""
    return find_word_components(_build_graph(spark, folder))


def collocation_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities (densely connected groups of words) in each decade's graph."""
    return detect_communities(_build_graph(spark, folder))


def collocation_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Count triangles per word to measure how interconnected its collocates are."""
    return count_triangles(_build_graph(spark, folder))


def word_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each word's weighted PageRank in its decade's graph."""
    return page_rank(_build_graph(spark, folder))


def word_core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each word's k-core number in its decade's graph."""
    return compute_core_numbers(_build_graph(spark, folder))


def expand_approved_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Find the words reachable via strong collocations from the words of reader-approved pairs."""
    return find_reachable_words(
        _build_graph(spark, folder),
        get_approved_words(load_reader_labels(spark, folder)),
    )


def _build_graph(spark: SparkSession, folder: str) -> Graph:
    return build_word_graph(load_stored_edition(spark, folder).scores())
