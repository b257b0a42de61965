"""Connected components by randomized contraction (Boegeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasemill.graph.network import Graph
from phrasemill.operators.counts import DECADE_KEY
from phrasemill.operators.joins import lookup_join
from phrasemill.runtime.scratch import (
    materialize,
    run_with_scratch_cleanup,
    materialize_and_release,
)


def find_word_components(graph: Graph) -> DataFrame:
    """Return each word with the smallest word in its connected component and the component size."""
    return with_label_aggregates(
        label_connected_components(graph),
        family=F.min("word"),
        family_size=F.count("*"),
    )


def with_label_aggregates(members: DataFrame, **aggregates: Column) -> DataFrame:
    """Join per-``label`` ``aggregates`` to each word. One label may cover nearly all words."""
    agg_columns = (aggregate.alias(name) for name, aggregate in aggregates.items())
    label_stats = materialize(
        members.groupBy("label").agg(F.count("*").alias("load"), *agg_columns)
    )
    joined = lookup_join(
        members, label_stats, ["label"], ["id"], label_stats.select("label", "load")
    )
    return joined.select(*DECADE_KEY, "word", *aggregates)


def label_connected_components(graph: Graph) -> DataFrame:
    """Materialize the vertices with a ``label``: the id of their component's representative.

    In each iteration, every vertex takes the label of the lowest-hash vertex within two hops, and
    vertices with equal labels are merged. This shrinks any graph, even a long path, by a constant
    factor, so the iteration count is logarithmic and the first iteration dominates the cost.
    """
    return run_with_scratch_cleanup(
        graph.links.sparkSession, lambda: _label_by_contraction(graph)
    )


def _label_by_contraction(graph: Graph) -> DataFrame:
    vertices, label_mappings = graph.vertices, []
    graph = Graph(vertices, graph.links.select("src", "dst"))
    while not graph.links.isEmpty():
        labels = materialize(_find_min_hash_labels(graph, seed=len(label_mappings)))
        label_mappings.append(labels.select("id", "label"))
        contracted_edges = (
            graph.relabelled_links(labels).filter("src <> dst").distinct()
        )
        edges = materialize_and_release(graph.links, contracted_edges)
        contracted_vertices = labels.groupBy(F.col("label").alias("id")).agg(
            F.sum("degree").alias("degree")
        )
        graph = Graph(contracted_vertices, edges)
    if not label_mappings:
        return vertices.withColumn("label", F.col("id"))
    labeled_vertices = vertices.join(resolve_label_merges(label_mappings), "id", "left")
    return labeled_vertices.withColumn("label", F.coalesce("label", "id"))


def resolve_label_merges(label_mappings: list[DataFrame]) -> DataFrame:
    """Compose successive mappings to get the final ``label`` of each ``id`` in the first one.

    Labels missing from the next mapping are unchanged. Joins start from the last, smallest mapping.
    """
    resolved = label_mappings[-1].select("id", "label")
    for mapping in reversed(label_mappings[:-1]):
        lookup = resolved.selectExpr("id AS label", "label AS final")
        joined = lookup_join(mapping, lookup, ["label"], ["id"], how="left")
        resolved = materialize_and_release(
            resolved, joined.selectExpr("id", "coalesce(final, label) AS label")
        )
    return resolved


def _find_min_hash_labels(graph: Graph, seed: int) -> DataFrame:
    def min_by_hash(column: str) -> Column:
        return F.min_by(column, F.xxhash64(column, F.lit(seed))).alias("label")

    closed_neighborhoods = graph.links.selectExpr(
        "src AS id", "explode(array(src, dst)) AS near"
    )
    one_hop_labels = closed_neighborhoods.groupBy("id").agg(min_by_hash("near"))
    return (
        graph.send(one_hop_labels)
        .groupBy("id")
        .agg(min_by_hash("label"), F.count("*").alias("degree"))
    )
