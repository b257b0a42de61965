"""Weighted PageRank over each decade's word graph."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasemill.graph.network import Graph
from phrasemill.operators.counts import DECADE_KEY, attach_total
from phrasemill.runtime.scratch import materialize, release, materialize_and_release

_STEPS_PER_JOB = 5
_MAX_JOBS = 100


def page_rank(
    graph: Graph, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Compute each word's PageRank as ``centrality``, with relative error at most ``tolerance``.

    The graph is undirected, so its eigenvalues are real and Chebyshev acceleration applies (Golub
    and Varga, 1961): each step reduces the error to 56%, versus 85% for power iteration. Ranks are
    scaled to a mean of 1 during iteration.
    """
    max_residual = _residual_bound(graph.vertex_count, damping, tolerance)
    transition_graph = Graph(graph.vertices, _build_transitions(graph))
    ranks = graph.vertices.selectExpr("id", "1D AS rank", "1D AS previous")
    weights = _chebyshev_weights(damping)
    for _ in range(_MAX_JOBS):
        previous_ranks = ranks
        for _ in range(_STEPS_PER_JOB):
            ranks = _run_page_rank_step(transition_graph, ranks, damping, next(weights))
        ranks = materialize_and_release(previous_ranks, ranks)
        if ranks.filter(F.abs("residual") > max_residual).isEmpty():
            release(transition_graph.links)
            vertex_counts = graph.vertices.groupBy(*DECADE_KEY).agg(
                F.count("*").alias("n")
            )
            return attach_total(
                graph.vertices.join(ranks, "id"), vertex_counts
            ).selectExpr(*DECADE_KEY, "word", "(previous + residual) / n AS centrality")
    raise ArithmeticError(
        f"PageRank did not come within {tolerance} at a damping of {damping}"
    )


def _residual_bound(num_vertices: int, damping: float, tolerance: float) -> Column:
    """Return the residual threshold that keeps every rank's relative error within ``tolerance``.

    The bound has two terms, each allotted half of the tolerance. A residual that is a fraction of
    the teleport term changes every rank by that fraction. A residual that is a fraction of the rank
    changes it by that fraction per random walk step, until ``num_vertices * damping ** step`` is
    negligible. The second term keeps the iteration count independent of hub size.
    """
    walk_length = (
        math.log((1 - damping) / (num_vertices + 1), damping) + 1 + 1 / (1 - damping)
    )
    return tolerance / 2 * ((1 - damping) + F.col("previous") / walk_length)


def _build_transitions(graph: Graph) -> DataFrame:
    """Compute each edge's transition probability ``share`` and add zero-weight self-loops.

    The self-loop passes each vertex its own previous values, so a step reads the ranks only once
    and several steps can be chained in one job.
    """
    edges = graph.attach(graph.links, graph.vertices.select("id", "strength"))
    self_loops = graph.vertices.selectExpr("id", "id", "0D")
    return materialize(
        edges.selectExpr("src", "dst", "weight / strength AS share").union(self_loops)
    )


def _run_page_rank_step(
    transition_graph: Graph, ranks: DataFrame, damping: float, weight: float
) -> DataFrame:
    return (
        transition_graph.send(ranks.select("id", "rank", "previous"))
        .groupBy("id")
        .agg(
            (F.expr("sum(share * rank)") * damping + (1 - damping)).alias("plain"),
            F.expr("max(rank) FILTER (WHERE src = id) AS last"),
            F.expr("max(previous) FILTER (WHERE src = id) AS before_last"),
        )
        .selectExpr(
            "id",
            f"before_last + {weight}D * (plain - before_last) AS rank",
            "last AS previous",
            "plain - last AS residual",
        )
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight
