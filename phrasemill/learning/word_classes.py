"""Language-independent induction of part-of-speech-like word classes from neighbouring words.

Implements exchange clustering for a class bigram model (Kneser and Ney, 1993), updating all words
in parallel as in Uszkoreit and Brants (2008). A word's *profile* is its co-occurrence weight with
each class on each side. Each iteration reassigns every word to the class under which its profile
is most likely.

Tables with one row per word always use shuffle joins. Their files are small enough to trigger an
automatic broadcast, which would repeatedly send the entire vocabulary through the driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phrasemill.operators.counts import (
    CORPUS_KEY,
    DECADE_KEY,
    collect_per_corpus,
    symmetrize_pairs,
    pair_counts,
    word_sums,
)
from phrasemill.operators.joins import (
    broadcast_if_small,
    materialize_if_large,
    repeated_lookup,
    choose_num_partitions,
)
from phrasemill.operators.ordering import top_k
from phrasemill.runtime.scratch import materialize, release, materialize_and_release

_WORD_KEYS = ["word", "corpus"]
_SMOOTHING = 0.1


def word_classes(
    words: DataFrame, pairs: DataFrame, classes: int = 16, min_gain: float = 0.02
) -> DataFrame:
    """Assign a ``word_class`` to every word that occurs in a pair, including stop words.

    Classes are numbered from 0, ordered by their most frequent word (the ``exemplar``).
    ``confidence`` is the probability of the word's class given its neighbours. A corpus converges
    when an iteration's relative gain in mutual information between adjacent classes is below
    ``min_gain``. Mutual information is bounded, so convergence is guaranteed.
    """
    # Log-scale the counts so that many distinct neighbours outweigh one frequent fixed expression.
    weighted_pairs = (
        pair_counts(pairs, CORPUS_KEY)
        .filter("c12 > 0")
        .withColumn("weight", F.log1p("c12"))
    )
    weighted_pairs = materialize(weighted_pairs.drop("c12"))
    edges = symmetrize_pairs(weighted_pairs).drop("w1", "w2")
    vocabulary = materialize(
        edges.groupBy(*_WORD_KEYS)
        .agg(F.count("*").alias("contexts"))
        .join(word_sums(words, CORPUS_KEY).hint("merge"), _WORD_KEYS, "left")
        .fillna(0, "c")
    )
    # Seed one class with each of the most frequent words. All other words start in class 0.
    seed_words = top_k(
        vocabulary, CORPUS_KEY, [F.desc("c"), F.desc("contexts"), "word"], classes - 1
    )
    seed_words = broadcast_if_small(seed_words.select(*_WORD_KEYS, "rank"))
    members = vocabulary.join(seed_words, _WORD_KEYS, "left").selectExpr(
        *_WORD_KEYS, "coalesce(rank, 0) AS class"
    )
    key_counts = vocabulary.drop("c")
    num_partitions = choose_num_partitions(
        pairs.sparkSession, 2 * weighted_pairs.count()
    )
    with repeated_lookup(
        edges, ["collocate", "corpus"], ["word"], key_counts, num_partitions
    ) as join_edges:
        members = _run_exchange_clustering(members, join_edges, classes, min_gain)
    release(weighted_pairs)
    return _renumber_classes(members.join(vocabulary.hint("merge"), _WORD_KEYS))


def _run_exchange_clustering(
    members: DataFrame,
    join_edges: Callable[[DataFrame], DataFrame],
    classes: int,
    min_gain: float,
) -> DataFrame:
    """Reassign words to classes until every corpus has converged."""
    members, active_mi, is_active = materialize(members), {}, F.lit(True)
    while True:
        profiles = materialize(
            _build_class_profiles(join_edges, members.filter(is_active), classes)
        )
        totals = _class_profiles(profiles, classes)
        reassigned = _assign_best_classes(profiles, totals)
        converged = members.filter(~is_active)
        members = materialize_and_release(
            members, reassigned.unionByName(converged, allowMissingColumns=True)
        )
        release(profiles)
        current_mi = {
            corpus: _mutual_information(total) for corpus, total in totals.items()
        }
        active_mi = {
            corpus: mi
            for corpus, mi in current_mi.items()
            if mi > active_mi.get(corpus, 0) * (1 + min_gain)
        }
        if not active_mi:
            return members
        is_active = F.col("corpus").isin(*active_mi)


def with_class_patterns(report: DataFrame, classes: DataFrame) -> DataFrame:
    """Add both words' classes, and a ``pattern`` of their exemplars, to each report row.

    This allows filtering pairs by pattern, such as two names or a pronoun and a verb.
    """
    classes = materialize_if_large(
        classes.select(*_WORD_KEYS, "word_class", "exemplar")
    )
    for word_col, side in (("w1", "first"), ("w2", "second")):
        side_classes = classes.toDF(word_col, "corpus", f"{side}_class", side)
        report = report.join(side_classes.hint("merge"), [word_col, "corpus"], "left")
    return report.selectExpr(
        *DECADE_KEY,
        "rank",
        "w1",
        "w2",
        "llr",
        "first_class",
        "second_class",
        "concat(first, ' ', second) AS pattern",
    )


def _build_class_profiles(
    join_edges: Callable[[DataFrame], DataFrame], members: DataFrame, classes: int
) -> DataFrame:
    """Return each word's ``class`` and ``profile`` (class weights to its right, then its left)."""
    neighbours = members.selectExpr("word AS collocate", "corpus", "class AS near")
    slot_sums = ", ".join(
        f"sum(if(slot = {slot}, weight, 0))" for slot in range(2 * classes)
    )
    return (
        join_edges(neighbours)
        .selectExpr(
            *_WORD_KEYS, "weight", f"near + if(side = 'left', {classes}, 0) AS slot"
        )
        .unionByName(members.select(*_WORD_KEYS, "class"), allowMissingColumns=True)
        .groupBy(*_WORD_KEYS)
        .agg(F.max("class").alias("class"), F.expr(f"array({slot_sums}) AS profile"))
    )


def _class_profiles(profiles: DataFrame, classes: int) -> dict[str, np.ndarray]:
    """Collect one matrix per corpus, in which each row sums the word profiles of one class."""
    slot_sums = ", ".join(f"sum(profile[{slot}])" for slot in range(2 * classes))
    class_sums = profiles.groupBy("corpus", "class").agg(F.expr(f"array({slot_sums})"))
    totals = defaultdict(lambda: np.zeros((classes, 2 * classes)))
    for corpus, class_id, profile in collect_per_corpus(class_sums, rows_each=classes):
        totals[corpus][class_id] = profile
    return dict(totals)


def _assign_best_classes(
    profiles: DataFrame, totals: Mapping[str, np.ndarray]
) -> DataFrame:
    log_probs = {
        corpus: np.log(
            (total + _SMOOTHING) / (total + _SMOOTHING).sum(axis=1, keepdims=True)
        )
        for corpus, total in totals.items()
    }

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for corpus in pc.unique(batch["corpus"]).to_pylist():
                corpus_batch = batch.filter(pc.equal(batch["corpus"], corpus))
                weights = (
                    corpus_batch["profile"]
                    .flatten()
                    .to_numpy()
                    .reshape(corpus_batch.num_rows, -1)
                )
                log_likelihood = (weights @ log_probs[corpus].T).round(6)
                confidence = 1 / np.exp(
                    log_likelihood - log_likelihood.max(axis=1, keepdims=True)
                ).sum(axis=1)
                columns = [
                    corpus_batch["word"],
                    corpus_batch["corpus"],
                    log_likelihood.argmax(axis=1),
                    confidence,
                ]
                yield pa.record_batch(columns, [*_WORD_KEYS, "class", "confidence"])

    schema = "word string, corpus string, class bigint, confidence double"
    return profiles.mapInArrow(classify_batches, schema)


def _mutual_information(class_totals: np.ndarray) -> float:
    joint = (
        class_totals[:, : len(class_totals)]
        / class_totals[:, : len(class_totals)].sum()
    )
    expected = np.outer(joint.sum(axis=1), joint.sum(axis=0))
    return float(
        np.sum(joint[joint > 0] * np.log2(joint[joint > 0] / expected[joint > 0]))
    )


def _renumber_classes(members: DataFrame) -> DataFrame:
    class_id = F.row_number().over(Window.partitionBy("corpus").orderBy("head")) - 1
    class_mapping = (
        members.groupBy("corpus", "class")
        .agg(F.expr("min(struct(-c, word)) AS head"))
        .select(
            "corpus",
            "class",
            class_id.alias("word_class"),
            F.col("head.word").alias("exemplar"),
        )
    )
    return members.join(broadcast_if_small(class_mapping), ["corpus", "class"]).select(
        "corpus", "word", "word_class", "exemplar", "confidence"
    )
