"""Community detection on the word graph using the Louvain method (Blondel et al., 2008).

With plain label propagation, a single hub such as the comma can absorb the whole graph. Modularity
penalizes a community's total weight, so hubs retain only the words strongly connected to them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasemill.graph.components import (
    resolve_label_merges,
    label_connected_components,
    with_label_aggregates,
)
from phrasemill.graph.network import Graph
from phrasemill.operators.counts import DECADE_KEY, attach_total
from phrasemill.operators.joins import (
    broadcast_if_small,
    repeated_lookup,
    choose_num_partitions,
)
from phrasemill.operators.ordering import with_ordered_id
from phrasemill.runtime.frames import cached
from phrasemill.runtime.scratch import (
    materialize,
    run_with_scratch_cleanup,
    release,
    materialize_and_release,
)

_VERTEX_COLUMNS = ["id", "graph", "degree", "strength", "n"]
# Vertices or communities with over 1/N of a task's edges are skewed and get spread across tasks.
_HUBS_PER_TASK = 8


def detect_communities(
    graph: Graph, resolution: float = 1.0, min_gain: float = 0.002
) -> DataFrame:
    """Return each word's community as ``theme``, named after its highest-strength word.

    ``theme_size`` is its word count and ``cohesion`` the fraction of its edge weight that is internal.

    Each level moves vertices to the neighboring community with the highest modularity gain, then
    contracts each community into one vertex. Sweeps and levels continue while modularity improves
    by more than ``min_gain``, evaluated separately per corpus and decade. A higher ``resolution``
    gives smaller communities. Every community is connected.
    """

    def run_louvain() -> DataFrame:
        level_labels = list(_iter_level_labels(graph, resolution, min_gain))
        return _summarize_communities(
            _build_intra_community_graph(graph, resolve_label_merges(level_labels))
        )

    return run_with_scratch_cleanup(graph.links.sparkSession, run_louvain)


def _iter_level_labels(
    graph: Graph, resolution: float, min_gain: float
) -> Iterator[DataFrame]:
    """Yield each level's ``id`` to ``label`` mapping. Later levels exclude converged graphs."""
    totals = graph.vertices.groupBy(*DECADE_KEY).agg(F.sum("strength").alias("n"))
    # Derive labels from the words so that the result does not depend on how ids were assigned.
    # Only their order matters, and the rank of a hash is cheaper to shuffle than the hash itself.
    hash_columns = {
        "graph": F.xxhash64(*DECADE_KEY),
        "hash": F.xxhash64(*DECADE_KEY, "word"),
    }
    vertices = (
        attach_total(graph.vertices, totals)
        .withColumns(hash_columns)
        .select(*_VERTEX_COLUMNS, "hash")
    )
    vertices = with_ordered_id(vertices, ["hash", "id"], "label")
    level_graph = Graph(vertices, graph.links.select("src", "dst", "weight"))
    while True:
        state, history = _sweep_until_converged(level_graph, resolution, min_gain)
        yield state.select("id", "label")
        improving_graphs = _get_improving_graphs(
            history, F.element_at("fits", -1), min_gain
        )
        if improving_graphs.isEmpty():
            return
        merged_graph = _merge_communities(
            level_graph, state.join(broadcast_if_small(improving_graphs), "graph")
        )
        release(level_graph.vertices, level_graph.links, history)
        level_graph = merged_graph


def _sweep_until_converged(
    level_graph: Graph, resolution: float, min_gain: float
) -> tuple[DataFrame, DataFrame]:
    """Sweep each graph until one sweep in each direction gains at most ``min_gain`` in total.

    Returns the vertices with their final ``label``, and the modularity history of each ``graph``:
    ``fits`` holds the modularity before each sweep, most recent first.
    """
    state, degrees = level_graph.vertices.select(
        *_VERTEX_COLUMNS, "label"
    ), level_graph.vertices.select("id", "degree")
    history = state.select("graph").distinct().withColumn("fits", F.array())
    num_partitions = choose_num_partitions(
        state.sparkSession, level_graph.links.count()
    )
    hub_threshold = None
    if num_partitions > 1:
        hub_threshold = degrees.agg(F.sum("degree")).first()[0] // (
            _HUBS_PER_TASK * num_partitions
        )
    with repeated_lookup(
        level_graph.links, ["src"], ["dst"], degrees, num_partitions
    ) as join_edges:
        for sweep in count():
            active, converged = state, state.limit(0)
            if sweep > 2:
                improving_graphs = _get_improving_graphs(
                    history, F.get("fits", 2), min_gain
                )
                if improving_graphs.isEmpty():
                    return state, history
                improving_graphs = broadcast_if_small(improving_graphs)
                active, converged = (
                    state.join(improving_graphs, "graph", how)
                    for how in ("semi", "anti")
                )
            with cached(
                _with_community_volume(active, hub_threshold).repartition(
                    num_partitions, "id"
                )
            ) as partitioned:
                updated = _move_vertices(
                    join_edges,
                    partitioned,
                    num_partitions,
                    hub_threshold,
                    resolution,
                    upward=sweep % 2 == 0,
                )
                next_state = updated.unionByName(
                    converged.drop("fit"), allowMissingColumns=True
                )
                state = materialize_and_release(state, next_state)
            history = materialize_and_release(
                history, _record_modularity(history, state)
            )


def _record_modularity(history: DataFrame, state: DataFrame) -> DataFrame:
    # Decimal sums are order-independent, so a sweep with no moves has a gain of exactly zero.
    modularity = state.groupBy("graph").agg(
        F.sum(F.col("fit").cast("decimal(38, 20)")).alias("fit")
    )
    return history.join(modularity, "graph").selectExpr(
        "graph", "if(fit IS NULL, fits, concat(array(double(fit)), fits)) AS fits"
    )


def _get_improving_graphs(
    history: DataFrame, baseline_modularity: Column, min_gain: float
) -> DataFrame:
    return history.filter(F.get("fits", 0) - baseline_modularity > min_gain).select(
        "graph"
    )


def _with_community_volume(state: DataFrame, hub_threshold: int | None) -> DataFrame:
    """Add each vertex's community ``volume``, broadcasting the largest ones to avoid window skew."""
    state = state.select(*_VERTEX_COLUMNS, "label")
    total_strength = F.sum("strength")
    if hub_threshold is None:
        return state.withColumn(
            "volume", total_strength.over(Window.partitionBy("label"))
        )
    totals = state.groupBy("label").agg(
        F.sum("degree").alias("load"), total_strength.alias("volume")
    )
    large_communities = F.broadcast(
        totals.filter(F.col("load") > hub_threshold).drop("load")
    )
    salted_window = Window.partitionBy(
        "label", F.when(F.col("volume").isNotNull(), F.col("id"))
    )
    volume = F.coalesce("volume", total_strength.over(salted_window))
    return state.join(large_communities, "label", "left").withColumn("volume", volume)


def _move_vertices(
    join_edges: Callable[[DataFrame], DataFrame],
    state: DataFrame,
    num_partitions: int,
    hub_threshold: int | None,
    resolution: float,
    upward: bool,
) -> DataFrame:
    """Run one sweep, updating the ``label`` of all vertices synchronously.

    Each edge sends one message to its destination vertex's partition, where the move is selected.
    Hubs receive too many messages for one task, so the few hubs are broadcast instead.
    """
    messages = join_edges(state.selectExpr("id AS src", "label", "volume"))
    messages = messages.selectExpr("dst AS id", "label", "volume", "weight")
    vertices = state.withColumnsRenamed({"label": "own", "volume": "own_volume"})

    def sum_community_weights(messages: DataFrame) -> DataFrame:
        return messages.groupBy("id", "label", "volume").agg(
            F.sum("weight").alias("tie")
        )

    def move_with_shuffle_join(vertices: DataFrame, messages: DataFrame) -> DataFrame:
        candidates = vertices.hint("shuffle_hash").join(
            sum_community_weights(messages.repartition(num_partitions, "id")),
            "id",
            "left",
        )
        return _select_best_moves(candidates, resolution, upward)

    if hub_threshold is None:
        return move_with_shuffle_join(vertices, messages)
    is_hub = F.col("degree") > hub_threshold
    hubs = vertices.filter(is_hub)
    hub_messages, non_hub_messages = (
        messages.join(F.broadcast(hubs), "id", how) for how in ("semi", "anti")
    )
    self_messages = hubs.selectExpr("id", "own", "own_volume", "0L")
    hub_candidates = sum_community_weights(hub_messages.union(self_messages)).join(
        F.broadcast(hubs), "id"
    )
    non_hub_moves = move_with_shuffle_join(vertices.filter(~is_hub), non_hub_messages)
    return non_hub_moves.unionByName(
        _select_best_moves(hub_candidates, resolution, upward)
    )


def _select_best_moves(
    candidates: DataFrame, resolution: float, upward: bool
) -> DataFrame:
    """Return each vertex's next ``label`` and its modularity contribution ``fit`` before the move.

    Within a sweep, moves go either only to higher-volume communities or only to lower-volume ones,
    which prevents two neighbors from swapping labels.
    """
    direction_filter = (
        f"(volume, label) {'>' if upward else '<'} (own_volume AS volume, own AS label)"
    )
    move_gain = f"tie - {resolution}D * double(strength) * volume / n"
    # A vertex's current community is always a candidate, even if it contains no neighbors.
    stay_gain = (
        f"own_tie - {resolution}D * double(strength) * (own_volume - strength) / n"
    )
    return (
        candidates.groupBy(*_VERTEX_COLUMNS, "own", "own_volume")
        .agg(
            F.expr(
                f"max(struct({move_gain} AS gain, label)) FILTER (WHERE {direction_filter}) AS best"
            ),
            F.expr("sum(if(label = own, tie, 0)) AS own_tie"),
        )
        .selectExpr(
            *_VERTEX_COLUMNS,
            f"if(best.gain > {stay_gain}, best.label, own) AS label",
            f"(own_tie - {resolution}D * double(strength) * own_volume / n) / n AS fit",
        )
    )


def _merge_communities(graph: Graph, state: DataFrame) -> Graph:
    vertices = state.groupBy("label").agg(
        F.col("label").alias("id"),
        F.sum("degree").alias("degree"),
        F.sum("strength").alias("strength"),
        F.max("n").alias("n"),
        F.max("graph").alias("graph"),
    )
    inter_community_edges = graph.relabelled_links(state).filter("src <> dst")
    edges = inter_community_edges.groupBy("src", "dst").agg(
        F.sum("weight").alias("weight")
    )
    return Graph(materialize(vertices), materialize(edges))


def _build_intra_community_graph(graph: Graph, labels: DataFrame) -> Graph:
    """Keep only intra-community edges, so each component is a connected part of one community."""
    edges = graph.with_ends(labels, "label").filter("src_label = dst_label")
    return Graph(graph.vertices, materialize(edges.select(*graph.links.columns)))


def _summarize_communities(intra_graph: Graph) -> DataFrame:
    members = label_connected_components(intra_graph)
    internal_weights = intra_graph.links.groupBy(F.col("src").alias("id")).agg(
        F.sum("weight").alias("kept")
    )
    return with_label_aggregates(
        members.join(internal_weights, "id", "left"),
        theme=F.expr("min(struct(-strength, word)).word"),
        theme_size=F.count("*"),
        cohesion=F.expr("coalesce(sum(kept), 0) / sum(strength)"),
    )
