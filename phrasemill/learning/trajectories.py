"""Cluster pairs by the shape of their usage over time, such as rising, declining or short-lived."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasemill.operators.counts import (
    DECADE_KEY,
    PAIR_KEY,
    collect_corpus_names,
    decade_totals,
    pair_counts,
)
from phrasemill.operators.joins import broadcast_if_small
from phrasemill.runtime.frames import union_all
from phrasemill.runtime.scratch import materialize
from phrasemill.runtime.session import run_concurrently

_SCHEMA = "corpus string, w1 string, w2 string, cluster int, distance double"
_MAX_PASSES = 200
# Squared distances below this are rounding error, so the two curves are treated as duplicates.
_DUPLICATE_CURVE_TOLERANCE = 1e-18


def cluster_pair_histories(
    words: DataFrame, pairs: DataFrame, k: int = 6, min_total: int = 20, seed: int = 0
) -> DataFrame:
    """Assign each frequent pair a per-corpus ``cluster`` and squared ``distance`` to its centroid.

    Clusters are numbered from earliest usage (declining pairs) to latest usage (rising pairs).
    """
    spark = pairs.sparkSession
    curves = materialize(build_usage_curves(words, pairs, min_total))

    def cluster_corpus(corpus: str) -> DataFrame:
        corpus_curves = curves.filter(F.col("corpus") == corpus)
        return run_k_means(corpus_curves, k, seed).select(
            *PAIR_KEY, "cluster", "distance"
        )

    jobs = [partial(cluster_corpus, corpus) for corpus in collect_corpus_names(curves)]
    return union_all(spark, run_concurrently(spark, jobs), _SCHEMA)


def build_usage_curves(words: DataFrame, pairs: DataFrame, min_total: int) -> DataFrame:
    """Build each pair's ``curve``: an array of relative frequencies by decade that sums to 1.

    Decades smaller than 1% of the corpus's largest are excluded, because a single outlier row
    could dominate a curve.
    """
    corpus_window = Window.partitionBy("corpus")
    decades = (
        decade_totals(words)
        .withColumn("largest", F.max("n").over(corpus_window))
        .filter("n > 0 AND n > (largest - 1) div 100")
        .select(
            *DECADE_KEY,
            "n",
            F.sort_array(F.collect_list("decade").over(corpus_window)).alias("decades"),
        )
    )
    decades = broadcast_if_small(decades)
    return (
        pair_counts(pairs)
        .filter("c12 > 0")
        .join(decades.drop("decades"), DECADE_KEY)
        .groupBy(*reversed(PAIR_KEY))
        .agg(
            F.expr("map_from_entries(collect_list(struct(decade, c12 / n))) AS rates"),
            F.expr("sum(c12 / n) AS whole"),
            F.sum("c12").alias("total"),
            F.min("decade").alias("decade"),
        )
        .filter(F.col("total") >= min_total)
        .join(decades.drop("n"), DECADE_KEY)
        .selectExpr(
            *PAIR_KEY, "transform(decades, d -> coalesce(rates[d], 0) / whole) AS curve"
        )
    )


def run_k_means(
    curves: DataFrame, k: int, seed: int = 0, max_misassigned: float = 0.015
) -> DataFrame:
    """Add ``cluster`` and ``distance`` to a materialized, non-empty DataFrame of ``curve`` rows.

    Spark ML finds the initial centroids, but may stop early or leave a cluster empty. Further
    iterations run until the fraction of rows closer to another cluster's recomputed centroid is at
    most ``max_misassigned`` and there are ``k`` clusters (or one per distinct curve, if fewer).
    """
    vectors = curves.select(array_to_vector("curve").alias("features"))
    model = KMeans(k=k, seed=seed, tol=1e-3, maxIter=100).fit(vectors)
    centroids = _deduplicate_and_sort_centroids(model.clusterCenters())
    for _ in range(_MAX_PASSES):
        assigned = curves.withColumn("gaps", _squared_distances(centroids)).withColumn(
            "cluster", F.expr("int(array_position(gaps, array_min(gaps))) - 1")
        )
        new_centroids = _compute_centroids(assigned, len(centroids[0]))
        if len(new_centroids) == len(centroids):
            with_distances = assigned.withColumn(
                "gaps", _squared_distances(new_centroids)
            ).withColumn("distance", F.expr("gaps[cluster]"))
            misassigned_fraction, farthest = with_distances.selectExpr(
                "avg(int(distance > array_min(gaps)))", "max(struct(distance, curve))"
            ).first()
            if (
                len(new_centroids) < k
                and farthest.distance > _DUPLICATE_CURVE_TOLERANCE
            ):
                new_centroids.append(farthest.curve)
            elif misassigned_fraction <= max_misassigned:
                return with_distances.drop("gaps")
        centroids = new_centroids
    raise ArithmeticError(f"k-means did not settle in {_MAX_PASSES} passes")


def _deduplicate_and_sort_centroids(centroids: list[np.ndarray]) -> list[list[float]]:
    unique = []
    for centroid in sorted(centroids, key=lambda curve: -curve.cumsum().sum()):
        if all(
            np.sum((centroid - other) ** 2) > _DUPLICATE_CURVE_TOLERANCE
            for other in unique
        ):
            unique.append(centroid.tolist())
    return unique


def _squared_distances(centroids: list[list[float]]) -> Column:
    def distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"pow(curve[{i}] - {x!r}D, 2)" for i, x in enumerate(centroid)
        )

    return F.array(*(F.expr(distance_sql(centroid)) for centroid in centroids))


def _compute_centroids(assigned: DataFrame, num_dims: int) -> list[list[float]]:
    mean = F.array(*(F.avg(F.col("curve")[i]) for i in range(num_dims)))
    return [
        curve for _, curve in sorted(assigned.groupBy("cluster").agg(mean).collect())
    ]
