"""Predefined queries over a folder of corpus tables, each a function of ``(spark, folder)``.

``phrasemill.sources.tables.SCHEMAS`` lists the tables in that folder. Queries that persist output
also accept ``out``, which defaults to a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from phrasemill.queries import (
    estimates,
    extraction,
    history,
    lexicon,
    measures,
    models,
    networks,
    passages,
    quality,
    storage,
    streams,
    variants,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    extraction,
    storage,
    quality,
    variants,
    measures,
    lexicon,
    passages,
    history,
    streams,
    networks,
    estimates,
    models,
)


def get_query_catalog() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for topic in TOPICS
        for name, function in inspect.getmembers(topic, inspect.isfunction)
        if function.__module__ == topic.__name__ and not name.startswith("_")
    }
