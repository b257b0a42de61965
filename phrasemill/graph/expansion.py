"""Multi-source breadth-first search from a list of seed words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasemill.graph.network import Graph
from phrasemill.operators.counts import DECADE_KEY
from phrasemill.operators.joins import lookup_join
from phrasemill.runtime.frames import union_all
from phrasemill.runtime.scratch import materialize

_FRONTIER_SCHEMA = "id bigint, origin_id bigint, hops int"


def find_reachable_words(graph: Graph, seed_words: DataFrame) -> DataFrame:
    """Return all words reachable from ``seed_words``, which are matched on ``corpus`` and ``word``.

    ``hops`` is the shortest path length and ``origin`` is the smallest seed word at that distance.
    Only the current frontier sends messages. In an undirected graph they reach back no further
    than the previous frontier, so the visited check never needs to read older ones.
    """
    spark = seed_words.sparkSession
    seed_vertices = graph.vertices.join(
        seed_words.distinct(), ["word", "corpus"], "left_semi"
    )
    frontiers = [
        materialize(seed_vertices.selectExpr("id", "id AS origin_id", "0 AS hops"))
    ]
    while not frontiers[-1].isEmpty():
        neighbors = (
            graph.send(frontiers[-1])
            .groupBy("id")
            .agg(F.min("origin_id").alias("origin_id"))
        )
        unvisited = neighbors.join(
            union_all(spark, frontiers[-2:], _FRONTIER_SCHEMA), "id", "left_anti"
        )
        frontiers.append(
            materialize(unvisited.withColumn("hops", F.lit(len(frontiers))))
        )
    reachable = graph.vertices.join(union_all(spark, frontiers, _FRONTIER_SCHEMA), "id")
    origins = graph.vertices.selectExpr("id AS origin_id", "word AS origin")
    with_origins = lookup_join(reachable, origins, ["origin_id"], ["id"])
    return with_origins.select(*DECADE_KEY, "word", "hops", "origin")
