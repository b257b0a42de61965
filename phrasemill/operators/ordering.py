"""Top-k, row numbering and running aggregates within groups that are too large for one task.

There are only tens of decades, so a window partitioned by decade would sort billions of pairs in a
single task. These operators avoid shuffling a whole group into one partition.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasemill.functions import ColumnOrName
from phrasemill.operators.joins import broadcast_if_small, fits_broadcast
from phrasemill.runtime.scratch import materialize
from phrasemill.runtime.session import shuffle_partitions

BLOCK_ROWS = 250_000


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per group with a 1-based rank. ``order`` must have no ties.

    Each task computes a partial top-k before the final ranking. Spark does this automatically for
    a small ``k`` (window group limit); a larger one needs an explicit salted first pass.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")

    def limit_per_group(candidates: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        # Put the highest-cardinality column first, because sorts compare a prefix of it first.
        rank = F.row_number().over(
            Window.partitionBy(*reversed(group_cols)).orderBy(*order)
        )
        return candidates.withColumn(rank_col, rank).filter(F.col(rank_col) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        non_double_cols = [column for column, dtype in df.dtypes if dtype != "double"]
        num_partitions = shuffle_partitions(df.sparkSession)
        salted = df.withColumn(
            "_salt", F.pmod(F.xxhash64(*non_double_cols), num_partitions)
        )
        df = limit_per_group(salted, [*by, "_salt"]).drop("_salt", rank_col)
    return limit_per_group(df, by)


def contenders(
    df: DataFrame, by: Sequence[str], value: Column, k: int, spread_by: Sequence[str]
) -> DataFrame:
    """Prefilter a large materialized table to candidates for each group's ``k`` lowest values.

    Rows are hashed into ``k`` buckets, and the largest bucket minimum is the threshold, since at
    least ``k`` rows are at or below it. About ``k log k`` rows pass, so one extra scan eliminates
    most of the sorting in ``top_k``.
    """
    if fits_broadcast(df):
        return df
    bucket_minima = df.groupBy(*by, F.pmod(F.hash(*spread_by), k)).agg(
        F.min(value).alias("best")
    )
    thresholds = bucket_minima.groupBy(*by).agg(
        F.when(F.count("*") == k, F.max("best")).alias("_bar")
    )
    is_candidate = F.col("_bar").isNull() | (value <= F.col("_bar"))
    return (
        df.join(broadcast_if_small(thresholds), list(by))
        .filter(is_candidate)
        .select(*df.columns)
    )


def with_ordered_id(
    df: DataFrame, order: Sequence[ColumnOrName], id_col: str = "id"
) -> DataFrame:
    """Add IDs that increase with ``order``, which must have no ties, and materialize the result.

    The rows are range-partitioned and sorted within partitions. IDs are consecutive within a
    partition, and the bits above the lowest 33 hold the partition index.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(sorted_df.withColumn(id_col, F.monotonically_increasing_id()))


def with_position(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, and the ``group_size``.

    The position is the row number within the group's part of a range partition, offset by the
    group's row count in earlier partitions.
    """
    with_ids = with_ordered_id(df, [*by, *order], "_id").withColumn(
        "_range", F.shiftright("_id", 33)
    )
    group_window = Window.partitionBy(*by)
    offsets = (
        with_ids.groupBy(*by, "_range")
        .agg(F.count("*").alias("rows"), F.max("_id").alias("last_id"))
        .select(
            *by,
            "_range",
            (
                F.sum("rows").over(group_window.orderBy("_range")) - F.col("last_id")
            ).alias("_offset"),
            F.sum("rows").over(group_window).alias("group_size"),
        )
    )
    return with_ids.join(broadcast_if_small(offsets), [*by, "_range"]).select(
        *df.columns, F.expr("_id + _offset AS position"), "group_size"
    )


def with_running_sums(
    df: DataFrame,
    by: Sequence[str],
    sums: Mapping[str, str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add cumulative sums to the output of ``with_position``.

    ``sums`` maps output column names to input columns.
    """
    return _accumulate_by_block(df, by, sums, "position", block_rows, F.sum, _add_carry)


def with_reverse_running_min(
    df: DataFrame,
    by: Sequence[str],
    minima: Mapping[str, str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add the minimum from each row to the end of its group to the output of ``with_position``.

    ``minima`` maps output column names to input columns.
    """
    return _accumulate_by_block(df, by, minima, "-position", block_rows, F.min, F.least)


def _add_carry(carried: Column, own: Column) -> Column:
    return F.coalesce(carried, F.lit(0)) + own


def _accumulate_by_block(
    df: DataFrame,
    by: Sequence[str],
    outputs: Mapping[str, str],
    order_expr: str,
    block_rows: int,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute running aggregates per block and combine them with those of all preceding blocks."""
    with_blocks = df.withColumn("_block", F.expr(f"{order_expr} div {block_rows}"))
    block_keys = [*by, "_block"]
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_aggregates = (
        with_blocks.groupBy(*block_keys)
        .agg(*(aggregate(column).alias(name) for name, column in outputs.items()))
        .withColumns({name: aggregate(name).over(preceding_window) for name in outputs})
    )
    block_window = Window.partitionBy(*block_keys).orderBy(F.expr(order_expr))
    return (
        with_blocks.join(preceding_aggregates, block_keys)
        .withColumns(
            {
                name: combine(F.col(name), aggregate(column).over(block_window))
                for name, column in outputs.items()
            }
        )
        .drop("_block")
    )
