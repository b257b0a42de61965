"""Helpers for creating, combining and writing DataFrames."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from phrasemill.runtime import filesystem


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has size statistics and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(spark: SparkSession, dfs: Iterable[DataFrame], schema: str) -> DataFrame:
    """Union zero or more DataFrames by column position into one with the given ``schema``."""
    return reduce(
        lambda acc, df: acc.union(df), dfs, create_literal_df(spark, [], schema)
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes. Does not trigger a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def coalesce_if_tiny(df: DataFrame) -> DataFrame:
    """Coalesce a stored table to one partition if it fits in the AQE minimum partition size.

    Aggregations, windows and joins on such tables then avoid a shuffle, whose overhead would
    dominate the final iterations of a loop over shrinking data.
    """
    spark = df.sparkSession
    min_size = spark.conf.get("spark.sql.adaptive.coalescePartitions.minPartitionSize")
    min_size_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(min_size)
    )
    return df.coalesce(1) if estimate_size_bytes(df) <= min_size_bytes else df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for the duration of the block.

    Unlike writing a table, caching preserves partitioning, so a join on the partitioning key does
    not shuffle these rows.
    """
    try:
        rows.persist().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet folder and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_atomically(rows: DataFrame, path: str, via: str) -> None:
    """Stage Parquet output under ``via``, then rename it so that ``path`` is never partial."""
    staging_path = f"{via}/arriving-{uuid.uuid4().hex}"
    rows.write.parquet(staging_path)
    filesystem.rename(rows.sparkSession, staging_path, path)


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but evaluate expensive expressions once for all downstream filters.

    Predicate pushdown inlines a projected expression into every filter that references it, which
    would split the same input line a dozen times. The output of a single-row generator is computed
    once and stays within whole-stage codegen.
    """
    fields = (column.alias(name) for name, column in columns.items())
    return rows.select("*", F.inline(F.array(F.struct(*fields))))
