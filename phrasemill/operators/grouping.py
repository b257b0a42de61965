"""Aggregation on high-cardinality keys with bounded memory per task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasemill.operators import joins
from phrasemill.runtime.scratch import materialize, release

_SAMPLES_PER_TASK = 2000
_HOT_KEY_SAMPLE_THRESHOLD = 20


def reduce_by_key(
    df: DataFrame, key: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Aggregate to one row per ``key``.

    Each aggregate must be safe to reapply to its own partial results, like a sum.

    A plain ``groupBy`` holds every key of an input split in one hash table, and then a fixed
    fraction of all keys in another. This function repartitions by key first, scaling the partition
    count with the row count, and pre-aggregates only the hot keys. The row count and hot keys are
    estimated from a sample, which does not affect the result.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregations.items()]
    key_hash = F.xxhash64(*key)
    sample_fraction = min(_SAMPLES_PER_TASK / joins.MAX_TASK_ROWS, 1.0)
    sample_counts = materialize(
        df.sample(sample_fraction, seed=0).groupBy(key_hash.alias("hash")).count()
    )
    hot_hashes = F.collect_list(
        F.when(F.col("count") > _HOT_KEY_SAMPLE_THRESHOLD, F.col("hash"))
    )
    sample_size, hot_hashes = sample_counts.agg(F.sum("count"), hot_hashes).first()
    release(sample_counts)
    if hot_hashes:
        pre_aggregated = (
            df.filter(key_hash.isin(hot_hashes)).groupBy(*key).agg(*agg_exprs)
        )
        df = df.filter(~key_hash.isin(hot_hashes)).unionByName(pre_aggregated)
    num_partitions = joins.choose_num_partitions(
        df.sparkSession, round((sample_size or 0) / sample_fraction)
    )
    return df.repartition(num_partitions, *key).groupBy(*key).agg(*agg_exprs)
