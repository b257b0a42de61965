"""Models trained on n-gram counts and reader labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phrasemill.analysis.judgments import find_best_thresholds
from phrasemill.learning.classifiers import (
    predict_collocation_quality,
    predict_pair_survival,
)
from phrasemill.learning.predictability import fit_interpolation_weights
from phrasemill.learning.trajectories import cluster_pair_histories
from phrasemill.learning.vectors import compute_svd_embeddings
from phrasemill.learning.word_classes import with_class_patterns, word_classes
from phrasemill.operators.counts import CORPUS_KEY
from phrasemill.queries.inputs import load_reader_labels, load_stored_edition


def collocation_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on reader labels and predict the probability that each pair is a true collocation."""
    edition = load_stored_edition(spark, folder)
    labels = load_reader_labels(spark, folder)
    return predict_collocation_quality(
        edition.words, edition.pairs, edition.stop, labels
    )


def learn_score_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each association measure against reader labels and find its best threshold."""
    scores = load_stored_edition(spark, folder).scores(by=CORPUS_KEY)
    return find_best_thresholds(scores, load_reader_labels(spark, folder))


def collocation_survival_model(
    spark: SparkSession, folder: str, decade: int = 1990
) -> DataFrame:
    """Predict the probability that each strong collocation of a decade stays strong in the next."""
    edition = load_stored_edition(spark, folder)
    return predict_pair_survival(edition.words, edition.pairs, edition.stop, decade)


def next_decade_predictability(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how well each decade's pairs predict the next decade's over a unigram baseline."""
    edition = load_stored_edition(spark, folder)
    return fit_interpolation_weights(edition.words, edition.pairs)


def word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute two 16-dimensional embeddings per word, whose dot products predict collocations."""
    return compute_svd_embeddings(
        load_stored_edition(spark, folder).scores(by=CORPUS_KEY)
    )


def trajectory_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group each corpus's frequent pairs into six clusters by the shape of their time series."""
    edition = load_stored_edition(spark, folder)
    return cluster_pair_histories(edition.words, edition.stop_free_pairs)


def induce_word_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Induce a part-of-speech-like class for each word from the classes of its neighbours."""
    edition = load_stored_edition(spark, folder)
    return word_classes(edition.words, edition.pairs)


def collocation_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Add each pair's word classes to the report so that it can be filtered by pattern."""
    edition = load_stored_edition(spark, folder)
    return with_class_patterns(
        edition.report(), word_classes(edition.words, edition.pairs)
    )
