"""Corpus-wide lookups for every word of every document, without shuffling one row per word.

Documents are partitioned into *blocks* of a few megabytes, and keys are hash-partitioned into
*shards*. A block sends each shard one request row listing its distinct keys in that shard, and
receives a list of responses in the same order. Even a hot key that makes up a third of the corpus
therefore costs only one element per block.

A block depends only on its rows and its lists are sorted, so a retried task sends the same requests.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasemill.llm.arrays import iter_bounded_slices, find_equal_runs, to_list_array
from phrasemill.llm.columns import null_to_empty, row_key
from phrasemill.runtime.scratch import materialize
from phrasemill.runtime.session import changed_settings

# A Python worker needs about 30x a block's text size in memory. Large executors can use larger blocks.
BLOCK_BYTES = 4 * 2**20
_BYTES_PER_ROW = 64
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class TextBlocks:
    """Documents hash-partitioned into ``count`` blocks.

    ``rows`` has the columns ``doc_id``, ``text``, ``row_key`` and ``block`` (less than ``count``).
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> TextBlocks:
        total_bytes = (
            docs.agg(
                F.sum(F.octet_length(null_to_empty("text")) + _BYTES_PER_ROW)
            ).first()[0]
            or 0
        )
        num_blocks = max(
            total_bytes // block_bytes + 1,
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        rows = docs.select(
            F.col("doc_id").cast("bigint"), "text", row_key().alias("row_key")
        )
        return cls(
            rows.withColumn("block", F.pmod("row_key", F.lit(num_blocks)).cast("int")),
            num_blocks,
        )

    def each(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block."""
        return self.rows.groupBy("block").applyInArrow(
            lambda block: func(block), schema
        )

    def each_with(
        self,
        responses: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block and its cogrouped ``responses``, sorted by shard."""
        cogrouped = self.rows.groupBy("block").cogroup(responses.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, group: func(block, group.sort_by("shard")), schema
        )


@dataclass(frozen=True)
class LocalBlocks:
    """About ``count`` blocks of ``texts``, split from the existing partitions without a shuffle.

    The blocks depend on row order, so they suit corpus-wide sums but cannot receive lookup responses.
    """

    texts: DataFrame
    count: int
    block_bytes: int

    def each(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block."""
        block_bytes = self.block_bytes

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _split_into_blocks(batches, block_bytes):
                yield from func(block).to_batches()

        return self.texts.mapInArrow(process_partition, schema)


def build_aggregation_blocks(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> LocalBlocks | TextBlocks:
    """Build blocks for corpus-wide sums, shuffling only if a partition exceeds twice a core's share."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    size_expr = F.sum(F.octet_length(null_to_empty("text")) + _BYTES_PER_ROW).alias(
        "size"
    )
    partition_sizes = docs.groupBy(F.spark_partition_id()).agg(size_expr)
    total_bytes, max_partition_bytes = partition_sizes.agg(
        F.sum("size"), F.max("size")
    ).first()
    if not total_bytes or max_partition_bytes * cores > 2 * total_bytes:
        return TextBlocks.of(docs, block_bytes)
    return LocalBlocks(
        docs.select("text"), max(total_bytes // block_bytes + 1, cores), block_bytes
    )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    pending = []
    for batch in batches:
        rows = pa.concat_tables([*pending, pa.Table.from_batches([batch])])
        sizes = pc.binary_length(rows["text"]).fill_null(0).to_numpy() + _BYTES_PER_ROW
        blocks = [
            rows[row_slice] for row_slice in iter_bounded_slices(sizes, block_bytes)
        ]
        yield from blocks[:-1]
        pending = blocks[-1:]
    yield from pending


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Split unsigned hashes into equal-width ranges, so sorted hashes are also sorted by shard."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)).astype(
        np.int32
    )


def group_by_shard(
    block: pa.Table, shard_ids: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Return one row per shard, collecting each column into a list. ``shard_ids`` must be sorted."""
    starts, lengths = find_equal_runs(shard_ids)
    block_ids = np.full(len(starts), block["block"][0].as_py(), np.int32)
    list_columns = {
        name: to_list_array(values, lengths) for name, values in columns.items()
    }
    return pa.table({"block": block_ids, "shard": shard_ids[starts], **list_columns})


def store_and_free(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and eagerly clean up their shuffle files."""
    with changed_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)
