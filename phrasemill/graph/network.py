"""Word graphs for all corpora and decades, combined into one graph for joint processing."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasemill.functions.arithmetic import checked_sum
from phrasemill.operators.counts import DECADE_KEY, symmetrize_pairs
from phrasemill.operators.joins import broadcast_threshold, lookup_join
from phrasemill.operators.ordering import with_ordered_id
from phrasemill.operators.scoring import filter_strong_pairs
from phrasemill.runtime.scratch import materialize, materialize_and_release

_NUMBER_BYTES = 8


@dataclass(frozen=True)
class Graph:
    """An undirected graph backed by two materialized DataFrames.

    ``vertices`` has ``id`` and ``degree`` columns. ``links`` has ``src`` and ``dst`` columns and
    stores every edge in both directions. Either may have additional columns.
    """

    vertices: DataFrame
    links: DataFrame

    def attach(
        self,
        df: DataFrame,
        state: DataFrame,
        join_key: str = "src",
        salt_col: str | None = None,
    ) -> DataFrame:
        """Join per-vertex ``state`` to ``df``, matching its ``id`` to the ``join_key`` column.

        ``state`` must have only numeric columns and at most one row per vertex, which bounds its
        size. It is broadcast if small enough. Otherwise, rows of high-degree vertices are salted
        by ``salt_col`` (default: the opposite endpoint) to avoid skew.
        """
        state = state.withColumnRenamed("id", join_key)
        state_bytes = self.vertex_count * _NUMBER_BYTES * len(state.columns)
        if state_bytes <= broadcast_threshold(state.sparkSession):
            return df.join(F.broadcast(state), join_key)
        salt_col = salt_col or ("dst" if join_key == "src" else "src")
        return lookup_join(
            df, state, [join_key], [salt_col], self.vertices.select("id", "degree")
        )

    def send(self, state: DataFrame) -> DataFrame:
        """Send each vertex's ``state`` to its neighbours. The output ``id`` is the recipient."""
        return self.attach(self.links, state).withColumnRenamed("dst", "id")

    def with_ends(self, state: DataFrame, col_name: str) -> DataFrame:
        """Return edges with each endpoint's ``col_name`` state, prefixed ``src_`` and ``dst_``."""
        edges = self.links
        for end in ("src", "dst"):
            edges = self.attach(
                edges, state.selectExpr("id", f"{col_name} AS {end}_{col_name}"), end
            )
        return edges

    def relabelled_links(self, labels: DataFrame) -> DataFrame:
        """Return edges with each endpoint id replaced by its ``label`` from ``labels``."""
        labelled = self.with_ends(labels, "label").drop("src", "dst")
        return labelled.withColumnsRenamed({"src_label": "src", "dst_label": "dst"})

    @cached_property
    def vertex_count(self) -> int:
        return self.vertices.count()


def build_word_graph(scores: DataFrame) -> Graph:
    """Build a graph that connects distinct words forming a strong pair in either order.

    An edge's ``weight`` is the total count of those pairs. Each vertex is a ``word`` in a corpus
    and decade, and its ``strength`` is the sum of its edge weights. Within a decade, ids follow
    word order, so algorithms can break ties by word without carrying string columns.
    """
    word_edges = materialize(
        symmetrize_pairs(filter_strong_pairs(scores).filter("w1 <> w2"))
        .groupBy(*DECADE_KEY, "word", "collocate")
        .agg(checked_sum("c12").alias("weight"))
    )
    vertices = with_ordered_id(
        word_edges.groupBy(*DECADE_KEY, "word").agg(
            F.count("*").alias("degree"), checked_sum("weight").alias("strength")
        ),
        ["word", *DECADE_KEY],
    )
    edges = word_edges
    degrees = vertices.select("word", *DECADE_KEY, "degree")
    for word_col, salt_col, id_col in (
        ("word", "collocate", "src"),
        ("collocate", "src", "dst"),
    ):
        ids = vertices.selectExpr(f"word AS {word_col}", *DECADE_KEY, f"id AS {id_col}")
        edges = lookup_join(edges, ids, [word_col, *DECADE_KEY], [salt_col], degrees)
    return Graph(
        vertices,
        materialize_and_release(word_edges, edges.select("src", "dst", "weight")),
    )
