"""Helpers for inspecting the physical plans of the tables that a job materializes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from phrasemill.runtime import scratch


def capture_materialized_tables(monkeypatch) -> list[DataFrame]:
    """Return a list that collects the source DataFrame of each table materialized from now on."""
    captured_dfs = []
    original_write = scratch.write_table

    def write_spy(df: DataFrame, path: str) -> DataFrame:
        df._jdf.queryExecution().executedPlan()
        captured_dfs.append(df)
        return original_write(df, path)

    monkeypatch.setattr(scratch, "write_table", write_spy)
    return captured_dfs


def get_exchange_columns(df: DataFrame, node_name: str = "Exchange") -> list[set[str]]:
    """Return the output columns of each shuffle, or of another node like ``BroadcastExchange``."""

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    column_sets = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        name = node.nodeName()
        if name == node_name:
            column_sets.append({column.name() for column in to_list(node.output())})
        nodes += (
            [node.initialPlan()]
            if name == "AdaptiveSparkPlan"
            else to_list(node.children())
        )
    return column_sets
