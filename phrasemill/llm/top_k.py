"""Exact top-k inner-product search without random access (Fagin, Lotem and Naor, 2003).

Candidates and queries are hash-partitioned into blocks of bounded size, and each pair of blocks
forms one group. Nothing is broadcast. Each group returns its local top k per query, and Spark
merges those into the global top k.

Each row is shuffled once per block of the other side, so blocks should be as large as memory
allows. A group scans its candidates as short sorted lists, using the best scores so far to stop
later scans early.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasemill.functions import ColumnOrName
from phrasemill.llm import arrays
from phrasemill.runtime.scratch import materialize

_HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_QUERY_BATCH_SIZE = 128
_BYTES_PER_ELEMENT = 8


def quantize(vector: ColumnOrName, scale: int = 1024) -> Column:
    """Quantize each component to ``floor(scale * x)``.

    Returns null if any scaled component is null, is not finite or exceeds 62 bits.
    """
    scaled = F.transform(vector, lambda component: component.cast("double") * scale)
    is_valid = F.forall(scaled, lambda component: F.abs(component) < 2.0**62)
    return F.when(is_valid, F.transform(scaled, lambda component: F.floor(component)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_bytes: int = 32 * 2**20,
    list_rows: int = 4096,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` candidates.

    Both inputs need a ``vec_id`` and an integer ``vector``, as produced by ``quantize``. Ties are
    broken by the smaller id, and a candidate with the same id as the query is excluded. If there
    are fewer than ``k`` candidates, all are returned, so empty input returns no rows.

    Rows with a null id, vector or component are dropped. Duplicate ids are deduplicated, keeping
    the smallest vector. Shorter vectors are zero-padded and other columns are ignored. An error is
    raised if a returned score overflows 64 bits.

    ``block_bytes`` and ``list_rows`` only affect performance. A Python worker needs memory for
    about ten blocks, and doubling the block size halves the shuffle volume.
    """
    if min(k, block_bytes, list_rows) < 1:
        raise ValueError("k, block_bytes and list_rows must be positive")
    sides = {
        "query_block": _prepare_vectors(queries),
        "block": _prepare_vectors(candidates),
    }
    block_counts = _choose_block_counts(sides, block_bytes, list_rows)

    def partition_and_replicate(block_col: str, other_block_col: str):
        partitioned_df = sides[block_col].withColumn(
            block_col, F.pmod(F.hash("vec_id"), F.lit(block_counts[block_col]))
        )
        other_block_ids = F.explode(
            F.sequence(F.lit(0), F.lit(block_counts[other_block_col] - 1))
        )
        return partitioned_df.withColumn(other_block_col, other_block_ids).groupBy(
            *sides
        )

    cogrouped = partition_and_replicate("query_block", "block").cogroup(
        partition_and_replicate("block", "query_block")
    )
    hits_df = cogrouped.applyInArrow(
        lambda query_block, candidate_block: _search_block(
            query_block, candidate_block, k, list_rows
        ),
        _HIT_SCHEMA,
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class SortedLists:
    """One list of all rows per dimension, sorted by descending magnitude of that component.

    Sorting by magnitude yields a query's largest positive and negative contributions first,
    regardless of the sign of its own component, so many queries can share one cursor.
    """

    def __init__(self, vectors: np.ndarray):
        self.rows = np.argsort(-np.abs(vectors), axis=0)
        self.values = np.take_along_axis(vectors, self.rows, axis=0)

    def contenders(
        self, queries: np.ndarray, k: int, min_scores: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the rows that may be in each query's top ``k``, and its scan depth.

        An unread component is no larger in magnitude than the one at its list's cursor, which gives
        a lower and an upper bound on each score. Rows are pruned when their upper bound falls below
        the k-th largest lower bound, or below the query's entry in ``min_scores``, a score that
        enough rows elsewhere are known to reach. A query stops scanning once at most ``k``
        candidates remain, and ends with more than ``k`` only if scores tie.
        """
        num_rows, num_dims = self.values.shape
        candidate_mask = np.ones((len(queries), num_rows), bool)
        depths = np.zeros(len(queries), int)
        seen_values = np.zeros_like(self.values)
        unseen_mask = np.ones_like(self.values)
        depth = 0
        while depth < num_rows and len(
            active_queries := np.flatnonzero(candidate_mask.sum(axis=1) > k)
        ):
            scan_range = slice(depth, depth := depth + (num_rows - depth + 1) // 2)
            entry_idx = self.rows[scan_range], np.arange(num_dims)
            seen_values[entry_idx], unseen_mask[entry_idx] = self.values[scan_range], 0
            cursor_magnitudes = np.abs(self.values[min(depth, num_rows - 1)])

            active_rows = np.flatnonzero(candidate_mask[active_queries].any(axis=0))
            partial_scores = queries[active_queries] @ seen_values[active_rows].T
            error_bound = (
                np.abs(queries[active_queries]) * cursor_magnitudes
            ) @ unseen_mask[active_rows].T
            kth_lower_bound = np.partition(partial_scores - error_bound, -k, axis=1)[
                :, [-k]
            ]
            if min_scores is not None:
                kth_lower_bound = np.maximum(
                    kth_lower_bound, min_scores[active_queries, None]
                )
            candidate_mask[np.ix_(active_queries, active_rows)] = (
                partial_scores + error_bound >= kth_lower_bound
            )
            depths[active_queries] = depth
        return candidate_mask, depths


def _prepare_vectors(df: DataFrame) -> DataFrame:
    is_valid = F.col("vec_id").isNotNull() & F.forall(
        "vector", lambda value: value.isNotNull()
    )
    grouped_by_id = df.filter(is_valid).groupBy(
        F.col("vec_id").cast("bigint").alias("vec_id")
    )
    return materialize(
        grouped_by_id.agg(F.min("vector").cast("array<bigint>").alias("vector"))
    )


def _choose_block_counts(
    sides: dict[str, DataFrame], block_bytes: int, list_rows: int
) -> dict[str, int]:
    """Return the fewest blocks per side that fit, splitting candidates further to use idle cores."""
    shapes = {
        name: df.agg(
            F.count("*").alias("rows"), F.max(F.size("vector")).alias("width")
        ).first()
        for name, df in sides.items()
    }
    row_bytes = _BYTES_PER_ELEMENT * (
        1 + max(shape.width or 0 for shape in shapes.values())
    )
    block_counts = {
        name: shape.rows * row_bytes // block_bytes + 1
        for name, shape in shapes.items()
    }
    parallelism = sides["block"].sparkSession.sparkContext.defaultParallelism
    min_candidate_blocks = min(
        parallelism // block_counts["query_block"],
        shapes["block"].rows // list_rows + 1,
    )
    return block_counts | {"block": max(block_counts["block"], min_candidate_blocks)}


def _search_block(
    query_block: pa.Table, candidate_block: pa.Table, k: int, list_rows: int
) -> pa.Table:
    query_ids = query_block["vec_id"].to_numpy()
    candidate_ids = candidate_block["vec_id"].to_numpy()
    queries, candidates = _to_exact_matrices(
        query_block["vector"], candidate_block["vector"]
    )
    top_ids = np.zeros((len(queries), k), np.int64)
    top_scores = np.full((len(queries), k), -np.inf, queries.dtype)

    def update_top_k(query_idx: int, row_idx: np.ndarray) -> None:
        row_idx = row_idx[candidate_ids[row_idx] != query_ids[query_idx]]
        merged_ids = np.concatenate([top_ids[query_idx], candidate_ids[row_idx]])
        merged_scores = np.concatenate(
            [top_scores[query_idx], candidates[row_idx] @ queries[query_idx]]
        )
        top_idx = np.lexsort((merged_ids, -merged_scores))[:k]
        top_ids[query_idx], top_scores[query_idx] = (
            merged_ids[top_idx],
            merged_scores[top_idx],
        )

    for row_offset in range(0, len(candidates), list_rows):
        sorted_lists = SortedLists(candidates[row_offset : row_offset + list_rows])
        for query_offset in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(query_offset, query_offset + _QUERY_BATCH_SIZE)
            # Request k + 1 rows, since one may be a self-match that is filtered out later.
            candidate_mask, _ = sorted_lists.contenders(
                queries[batch], k + 1, top_scores[batch, -1]
            )
            for query_idx, row_mask in enumerate(candidate_mask, query_offset):
                update_top_k(query_idx, row_offset + np.flatnonzero(row_mask))

    hit_mask = top_scores > -np.inf
    return pa.table(
        {
            "query_id": np.repeat(query_ids, hit_mask.sum(axis=1)),
            "vec_id": top_ids[hit_mask],
            "score": top_scores[hit_mask].astype(np.int64),
        }
    )


def _to_exact_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert list columns to zero-padded matrices of equal width.

    Uses float64 if it can represent every inner product exactly, and Python integers otherwise.
    """
    lengths_per_column = [arrays.list_lengths(column) for column in columns]
    width = max(int(lengths.max(initial=1)) for lengths in lengths_per_column)
    matrices, score_bound = [], width
    for column, lengths in zip(columns, lengths_per_column):
        matrix = np.zeros((len(lengths), width), np.int64)
        matrix[arrays.segment_ids(lengths), arrays.segment_positions(lengths)] = (
            arrays.flatten_lists(column)
        )
        score_bound *= int(np.abs(matrix).max(initial=1))
        matrices.append(matrix)
    return [
        matrix.astype(np.float64 if score_bound < 2**53 else object)
        for matrix in matrices
    ]
