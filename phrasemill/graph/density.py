"""Local density measures for the word graph: triangle counts and k-core numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasemill.graph.network import Graph
from phrasemill.operators.counts import DECADE_KEY
from phrasemill.operators.joins import fits_broadcast
from phrasemill.runtime.frames import estimate_size_bytes
from phrasemill.runtime.scratch import materialize, materialize_and_release
from phrasemill.runtime.session import changed_settings, shuffle_partitions

_STEPS_PER_JOB = 3
_CELL_BYTES = 8 * 2**20
# Allows tables co-partitioned by cell to be joined on (cell, vertex) without another shuffle.
_CO_PARTITION_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def count_triangles(graph: Graph) -> DataFrame:
    """Compute each word's triangle count and local clustering coefficient.

    Edges are oriented from lower to higher degree (Schank and Wagner, 2005). This bounds out-degree
    by sqrt(2 * edges) and leaves hubs with almost no out-edges. Each triangle is found once, as a
    common out-neighbor of an edge's endpoints. Open wedges are never enumerated.
    """
    degrees = graph.vertices.select("id", "degree")
    oriented_edges = graph.with_ends(degrees, "degree").filter(
        "src_degree < dst_degree OR src_degree = dst_degree AND src < dst"
    )
    edges = materialize(oriented_edges.select("src", "dst"))
    triangle_vertices = (
        _with_adjacency_lists(edges)
        .selectExpr(
            "src", "dst", "explode(array_intersect(src_targets, dst_targets)) AS third"
        )
        .selectExpr("explode(array(src, dst, third)) AS id")
    )
    with changed_settings(edges.sparkSession, _CO_PARTITION_JOIN_CONF):
        triangle_counts = materialize_and_release(
            edges, triangle_vertices.groupBy("id").agg(F.count("*").alias("triangles"))
        )
    return (
        graph.vertices.join(triangle_counts, "id", "left")
        .fillna(0, "triangles")
        .selectExpr(
            *DECADE_KEY,
            "word",
            "degree",
            "triangles",
            "if(degree > 1, 2 * triangles / (degree * (degree - 1)), 0D) AS clustering",
        )
    )


def compute_core_numbers(graph: Graph) -> DataFrame:
    """Compute each word's core number, the largest k for which it belongs to a k-core.

    Starting from its degree, each vertex repeatedly takes the h-index of its neighbors' values.
    These upper bounds converge for all shells at once (Montresor et al., 2013), in far fewer
    iterations than peeling shell by shell. A vertex whose bound reaches 1 has converged and cannot
    support a higher core, so the large periphery stops sending messages early.
    """
    bounds = graph.vertices.selectExpr("id", "degree AS bound").filter("bound > 1")
    total, previous_total = _sum_bounds(bounds), None
    while total != previous_total:
        previous_bounds = bounds
        for _ in range(_STEPS_PER_JOB):
            bounds = _compute_neighbor_h_index(graph, bounds).filter("bound > 1")
        bounds = materialize_and_release(previous_bounds, bounds)
        total, previous_total = _sum_bounds(bounds), total
    return graph.vertices.join(bounds, "id", "left").selectExpr(
        *DECADE_KEY, "word", "degree", "int(coalesce(bound, 1)) AS core_number"
    )


def _with_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Join each edge to both endpoints' adjacency lists without shuffling a list per edge.

    For large graphs, vertices are hashed to c colors, and each *cell* finds the triangles of one
    color triple (Afrati and Ullman, 2010). Each edge is replicated 3c times, regardless of degree.
    """

    def build_adjacency(endpoint: str, *extra_keys: Column) -> DataFrame:
        grouped = edges.groupBy(F.col("src").alias(endpoint), *extra_keys)
        return grouped.agg(F.collect_list(edges.dst).alias(f"{endpoint}_targets"))

    if fits_broadcast(edges):
        with_src_targets = edges.join(F.broadcast(build_adjacency("src")), "src")
        return with_src_targets.join(F.broadcast(build_adjacency("dst")), "dst")

    num_partitions = shuffle_partitions(edges.sparkSession)
    num_colors = math.ceil(
        max(
            math.cbrt(num_partitions),
            math.sqrt(estimate_size_bytes(edges) / _CELL_BYTES),
        )
    )

    def get_color(vertex: str) -> Column:
        return F.pmod(F.xxhash64(vertex), F.lit(num_colors))

    def replicate_to_cells(
        df: DataFrame, first: Column, second: Column, third: Column
    ) -> DataFrame:
        replicated = df.withColumn(
            "any", F.explode(F.sequence(F.lit(0), F.lit(num_colors - 1)))
        )
        cell = (first * num_colors + second) * num_colors + third
        return (
            replicated.withColumn("cell", cell)
            .drop("any", "third")
            .repartition(num_partitions, "cell")
        )

    third_color = get_color("dst").alias("third")
    any_color = F.col("any")
    src_adjacency = replicate_to_cells(
        build_adjacency("src", third_color), get_color("src"), any_color, F.col("third")
    )
    dst_adjacency = replicate_to_cells(
        build_adjacency("dst", third_color), any_color, get_color("dst"), F.col("third")
    )
    return (
        replicate_to_cells(edges, get_color("src"), get_color("dst"), any_color)
        .join(src_adjacency.hint("shuffle_hash"), ["cell", "src"])
        .join(dst_adjacency.hint("shuffle_hash"), ["cell", "dst"])
    )


def _compute_neighbor_h_index(graph: Graph, bounds: DataFrame) -> DataFrame:
    """Compute the h-index of neighbors' bounds, pre-aggregating to keep hub windows small."""
    cumulative_count = F.sum("count").over(
        Window.partitionBy("id").orderBy(F.desc("bound"))
    )
    return (
        graph.send(bounds)
        .groupBy("id", "bound")
        .count()
        .withColumn("supported", F.least("bound", cumulative_count))
        .groupBy("id")
        .agg(F.max("supported").alias("bound"))
    )


def _sum_bounds(bounds: DataFrame) -> int | None:
    return bounds.agg(F.sum("bound")).first()[0]
