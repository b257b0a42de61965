"""Test joins and rankings on skewed data, where one hot key holds many of the rows."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from phrasemill.operators.joins import broadcast_if_small, collect_at_most, lookup_join
from phrasemill.operators.ordering import (
    contenders,
    top_k,
    with_position,
    with_reverse_running_min,
    with_running_sums,
)
from tests.brute_force import group_by_key
from tests.comparing import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows with many tied values, about half of them under key 0."""
    return spark.range(6000).selectExpr(
        "if(id % 2 = 0, 0, id % 101) AS key", "pmod(xxhash64(id), 500) AS value", "id"
    )


def collect_sorted_groups(df):
    return {key: sorted(rows) for (key,), rows in group_by_key(df.collect(), 1).items()}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_spreads_hot_key_across_partitions_without_losing_rows(
    spark, skewed, setting, at_scale, how
):
    setting("spark.sql.adaptive.enabled", False)
    lookup_df = spark.range(0, 200, 3).selectExpr("id AS key", "id * 7 AS found")
    joined_df = lookup_join(skewed, lookup_df, ["key"], ["id"], how=how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    hot_key_df = joined_df.select("key", F.spark_partition_id().alias("task")).filter(
        "key = 0"
    )
    partition_sizes = [
        row["count"] for row in hot_key_df.groupBy("task").count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.5 * 3000 / 8


@pytest.mark.parametrize(
    "threshold, keys, is_broadcast",
    [(50_000, 10, True), (50_000, 100_000, False), (-1, 10, False)],
)
def test_broadcasts_only_when_measured_size_is_within_threshold(
    spark, skewed, setting, capsys, threshold, keys, is_broadcast
):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    lookup_df = broadcast_if_small(
        spark.range(100_000).selectExpr(f"id % {keys} AS key").distinct()
    )
    skewed.join(lookup_df, "key").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    assert lookup_df.count() == keys


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(5), 5, "things")) == 5
    with pytest.raises(ValueError, match="more than 5 things"):
        collect_at_most(spark.range(6), 5, "things")


@pytest.mark.parametrize("k", [1, 40, 1500])
def test_candidate_pruning_preserves_exact_top_k(skewed, at_scale, k):
    candidates_df = contenders(skewed, ["key"], F.col("value"), k, ["id"])
    expected = [
        (key, *row, rank)
        for key, rows in collect_sorted_groups(skewed).items()
        for rank, row in enumerate(rows[:k], 1)
    ]
    assert_same_rows(top_k(candidates_df, ["key"], ["value", "id"], k), expected)
    assert candidates_df.filter("key = 0").count() < 15 * k


def test_positions_and_running_aggregates_are_correct_across_partitions(
    skewed, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    ranked_df = with_position(skewed, ["key"], ["value", "id"])
    summed_df = with_running_sums(ranked_df, ["key"], {"so_far": "value"}, block_rows=7)
    result_df = with_reverse_running_min(
        summed_df, ["key"], {"least": "id"}, block_rows=7
    )
    expected = []
    for key, rows in collect_sorted_groups(skewed).items():
        values, ids = zip(*rows)
        suffix_minima = reversed(list(accumulate(reversed(ids), min)))
        running_rows = zip(ids, accumulate(values), suffix_minima)
        expected += [
            (key, position, len(rows), *row)
            for position, row in enumerate(running_rows, 1)
        ]
    actual_df = result_df.select(
        "key", "position", "group_size", "id", "so_far", "least"
    )
    assert_same_rows(actual_df, expected)
