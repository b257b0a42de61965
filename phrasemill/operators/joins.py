"""Many-to-one joins that broadcast tables known to be small and salt hot keys otherwise."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from math import ceil

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from phrasemill.runtime.frames import cached, estimate_size_bytes
from phrasemill.runtime.scratch import materialize, release
from phrasemill.runtime.session import shuffle_partitions

# Measured as compressed file size; the in-memory hash table is roughly 20 times larger.
_MAX_HASHED_BYTES_PER_TASK = 4 * 2**20
_MAX_PARTITION_FILTER_VALUES = 1000
_MIN_SALT_SLOTS = 1024
_MAX_SALT_SLOTS = 65_536
MIN_TASK_ROWS = 10_000
MAX_TASK_ROWS = 1_000_000


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast threshold in bytes, negative if it is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return estimate_size_bytes(df) <= broadcast_threshold(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the threshold; a larger table uses a shuffle join.

    Spark overestimates the size of small aggregates of large tables, such as one total per decade,
    and would shuffle the other side on those few keys. Such tables are materialized first to get
    their actual size.
    """
    if broadcast_threshold(df.sparkSession) < 0:
        return df
    df = materialize_if_large(df)
    return F.broadcast(df) if fits_broadcast(df) else df


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a table reused by several branches of a plan, unless it fits in a broadcast."""
    return df if fits_broadcast(df) else materialize(df)


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` if it exceeds ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return rows


def partition_filter(rows: DataFrame, column: str) -> Column:
    """Build a partition-pruning predicate from the distinct ``column`` values in ``rows``.

    This is only an optimization: with too many values to list, the predicate is always true.
    """
    values = (
        rows.select(column).distinct().limit(_MAX_PARTITION_FILTER_VALUES + 1).collect()
    )
    if len(values) > _MAX_PARTITION_FILTER_VALUES:
        return F.lit(True)
    return F.col(column).isin([row[column] for row in values])


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    load: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join possibly skewed ``rows`` to ``lookup``, which must have one row per join key.

    A small lookup is broadcast, and a larger one goes through ``salted_join``. If each lookup
    partition fits in memory, a shuffle hash join is used to avoid sorting either side.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    bytes_per_partition = estimate_size_bytes(lookup) / shuffle_partitions(
        rows.sparkSession
    )
    hint = "shuffle_hash" if bytes_per_partition <= _MAX_HASHED_BYTES_PER_TASK else None
    return salted_join(rows, lookup, on, spread_by, load, how, hint)


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    load: DataFrame | None = None,
    how: str = "inner",
    hint: str | None = None,
) -> DataFrame:
    """Run an inner or left join that tolerates arbitrary key skew in ``rows``.

    Rows with hot keys are salted by the hash of ``spread_by``, and their matches in ``other`` are
    replicated for each salt value. ``spread_by`` must not include computed doubles, which a retried
    task may not reproduce bit for bit. ``load`` has the ``on`` columns followed by one that is
    roughly proportional to the key's row count; if it is omitted, the rows are counted.
    """
    on = list(on)
    hot_keys = F.broadcast(
        _find_hot_keys(rows.groupBy(*on).count() if load is None else load, on)
    )
    salted = _add_salt(rows, hot_keys, on, spread_by)
    replicated = _replicate_for_salt(other, hot_keys, on)
    return salted.join(
        replicated.hint(hint) if hint else replicated, [*on, "_salt"], how
    ).drop("_salt")


def choose_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Choose a partition count that caps rows per task and uses all cores given enough rows."""
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, ceil(row_count / MIN_TASK_ROWS)
    )
    return max(ceil(row_count / MAX_TASK_ROWS), useful_parallelism, 1)


@contextmanager
def repeated_lookup(
    rows: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    load: DataFrame,
    tasks: int,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins the same ``rows`` to a new lookup on each iteration of a loop.

    The rows are salted as in ``salted_join``, split into ``tasks`` partitions and cached once. Each
    iteration shuffles only its lookup, and driver traffic does not grow with either table.
    """
    on = list(on)
    hot_keys = materialize(_find_hot_keys(load, on)) if tasks > 1 else None
    join_keys = on if hot_keys is None else [*on, "_salt"]

    def join_lookup(lookup: DataFrame) -> DataFrame:
        replicated = (
            lookup
            if hot_keys is None
            else _replicate_for_salt(lookup, F.broadcast(hot_keys), on)
        )
        return cached_rows.join(
            replicated.repartition(tasks, *join_keys).hint("shuffle_hash"), join_keys
        ).drop("_salt")

    salted = (
        rows
        if hot_keys is None
        else _add_salt(rows, F.broadcast(hot_keys), on, spread_by)
    )
    with cached(salted.repartition(tasks, *join_keys)) as cached_rows:
        yield join_lookup
    if hot_keys is not None:
        release(hot_keys)


def _add_salt(
    rows: DataFrame, hot_keys: DataFrame, on: list[str], spread_by: Sequence[str]
) -> DataFrame:
    salt = F.pmod(F.hash(*spread_by), F.coalesce("_tasks", F.lit(1)))
    return rows.join(hot_keys, on, "left").withColumn("_salt", salt).drop("_tasks")


def _replicate_for_salt(
    other: DataFrame, hot_keys: DataFrame, on: list[str]
) -> DataFrame:
    salt = F.explode(F.sequence(F.lit(0), F.coalesce("_tasks", F.lit(1)) - 1))
    return other.join(hot_keys, on, "left").withColumn("_salt", salt).drop("_tasks")


def _find_hot_keys(load: DataFrame, on: list[str]) -> DataFrame:
    """Return a bounded set of the hottest keys, with each key's salt bucket count in ``_tasks``.

    The key ranked r holds at most 1/r of the load. Giving it num_slots/r buckets limits each bucket
    to 1/num_slots of the load, and keys outside the set need only one. A key's bucket count is
    capped at its load, so replicating its matches costs no more than joining them.
    """
    num_slots = min(
        max(4 * shuffle_partitions(load.sparkSession), _MIN_SALT_SLOTS), _MAX_SALT_SLOTS
    )
    # Generic column names let Spark reuse the salted side between a join on w1 and one on w2.
    key_cols = [f"key{i}" for i in range(len(on))]
    top_keys = (
        load.toDF(*key_cols, "load").orderBy(F.desc("load"), *key_cols).limit(num_slots)
    )
    sorted_keys = F.sort_array(F.collect_list(F.struct("load", *key_cols)), asc=False)
    num_buckets_expr = f"int(greatest(least({num_slots} / (place + 1), entry.load), 1))"
    return (
        top_keys.agg(sorted_keys.alias("busy"))
        .selectExpr("posexplode(busy) AS (place, entry)")
        .selectExpr(*(f"entry.{name}" for name in key_cols), num_buckets_expr)
        .toDF(*on, "_tasks")
    )
