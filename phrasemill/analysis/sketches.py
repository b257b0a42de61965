"""Approximate statistics from sketches whose size does not grow with word or pair cardinality."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasemill.functions.arithmetic import checked_sum, cross_product_difference
from phrasemill.operators.counts import DECADE_KEY, PAIR_KEY, attach_total, with_decade
from phrasemill.operators.records import union_with_kind
from phrasemill.runtime.scratch import materialize

PER_MILLE_QUANTILES = (1, 10, 50, 250, 500, 900)


def build_vocabulary_sketches(
    words: DataFrame, pairs: DataFrame, log2_buckets: int = 14
) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of the distinct items per corpus, kind and decade.

    By default each sketch takes at most 16 KB and has a standard error of 0.8%.
    """
    # Hash the items first, because the sketch ignores empty strings.
    items = union_with_kind(
        words.select("corpus", "year", F.xxhash64("word").alias("item")),
        pairs.select("corpus", "year", F.xxhash64("w1", "w2").alias("item")),
    )
    sketch = F.hll_sketch_agg("item", log2_buckets).alias("sketch")
    return with_decade(items).groupBy("corpus", "kind", "decade").agg(sketch)


def estimate_vocabulary_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate per-decade and cumulative distinct counts from ``build_vocabulary_sketches``."""
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("corpus", "kind").orderBy("decade")
    )
    return sketches.select(
        "corpus",
        "kind",
        "decade",
        F.hll_sketch_estimate("sketch").alias("distinct_items"),
        F.hll_sketch_estimate(cumulative_sketch).alias("distinct_so_far"),
    )


def compute_score_quantiles(
    scores: DataFrame,
    per_mille: Sequence[int] = PER_MILLE_QUANTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute score quantiles per decade, with a relative rank error of at most 1/``accuracy``."""
    quantiles = F.percentile_approx("llr", [q / 1000 for q in per_mille], accuracy)
    return (
        scores.select(*DECADE_KEY, F.nanvl("llr", F.lit(None)).alias("llr"))
        .groupBy(*DECADE_KEY)
        .agg(F.count("llr").alias("pairs"), quantiles.alias("llr"))
        .withColumn("per_mille", F.lit(list(per_mille)))
        .select(*DECADE_KEY, "pairs", F.inline(F.arrays_zip("per_mille", "llr")))
        .select(*DECADE_KEY, "per_mille", "pairs", "llr")
    )


def find_frequent_pairs(
    pairs: DataFrame, one_in: int = 1000, buffer_rows: int = 500_000
) -> DataFrame:
    """Find the heavy hitters: all pairs with at least 1/``one_in`` of a corpus's positive counts.

    Pairs below half that share are never returned. Each task keeps a Misra-Gries summary of
    ``4 * one_in`` counters per corpus, and the summaries are merged by summing (Agarwal et al.,
    2012). ``estimate`` never overcounts, and undercounts by less than ``total / (4 * one_in)``.
    ``total`` is exact.
    """
    positive_counts = pairs.filter("match_count > 0").selectExpr(
        *PAIR_KEY, "match_count AS count"
    )
    summaries = _summarize_partitions(positive_counts, 4 * one_in, buffer_rows)
    estimates = materialize(
        summaries.groupBy(*PAIR_KEY).agg(checked_sum("count").alias("estimate"))
    )
    totals = estimates.groupBy("corpus").agg(checked_sum("estimate").alias("n"))
    return (
        attach_total(estimates.filter("w1 IS NOT NULL"), totals)
        .filter(
            cross_product_difference("estimate", F.lit(2 * one_in), "n", F.lit(1)) >= 0
        )
        .withColumnRenamed("n", "total")
    )


def _summarize_partitions(
    df: DataFrame, num_counters: int, buffer_rows: int
) -> DataFrame:
    """Build a Misra-Gries summary of at most ``num_counters`` pairs per partition and corpus.

    The discarded counts are summed into a residual row with null words.
    """

    def compact(buffer: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(buffer)
        if table["count"].to_numpy().sum(dtype=np.float64) >= 2.0**63:
            raise OverflowError("a count does not fit in 64 bits")
        sums = table.group_by(PAIR_KEY, use_threads=False).aggregate([("count", "sum")])
        for corpus in pc.unique(sums["corpus"]):
            corpus_sums = sums.filter(pc.equal(sums["corpus"], corpus))
            pair_sums = corpus_sums.drop_null()
            counts = pair_sums["count_sum"].to_numpy()
            if len(counts) > num_counters:
                decrement = np.partition(counts, -num_counters - 1)[-num_counters - 1]
                counts = np.maximum(counts - decrement, 0)
            decremented = pair_sums.select(PAIR_KEY).append_column(
                "count", pa.array(counts)
            )
            yield from decremented.filter(counts > 0).cast(table.schema).to_batches()
            residual = {
                "corpus": corpus,
                "count": corpus_sums["count_sum"].to_numpy().sum() - counts.sum(),
            }
            yield pa.RecordBatch.from_pylist([residual], table.schema)

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, pending_rows = [], 0
        for batch in batches:
            buffer.append(pa.record_batch(batch.columns, [*PAIR_KEY, "count"]))
            pending_rows += batch.num_rows
            if pending_rows >= buffer_rows:
                buffer, pending_rows = list(compact(buffer)), 0
        if buffer:
            yield from compact(buffer)

    return df.mapInArrow(
        summarize_batches, "corpus string, w1 string, w2 string, count bigint"
    )


@dataclass(frozen=True)
class CountMinSketch:
    """Weighted count-min sketches (Cormode and Muthukrishnan, 2005), one per corpus, as a table.

    Spark's built-in sketch does not support weights. Each corpus has at most ``depth * width``
    cells. Estimates never undercount. The probability of overcounting by more than a fraction e of
    the corpus total is below ``(1 / (e * width)) ** depth``: by default 0.14% for e = 1/100,000.
    """

    depth: int = 4
    width: int = 2**19

    def build(self, pairs: DataFrame) -> DataFrame:
        """Sum the positive counts of all years into a ``count`` per ``corpus`` and ``cell``."""
        return (
            pairs.filter("match_count > 0")
            .select("corpus", "match_count", self._cells().alias("cell"))
            .groupBy("corpus", "cell")
            .agg(checked_sum("match_count").alias("count"))
        )

    def look_up(self, sketch: DataFrame, query_pairs: DataFrame) -> DataFrame:
        """Return an ``estimate`` and corpus ``total`` for each distinct pair in ``query_pairs``."""
        first_row = sketch.filter(F.col("cell") < self.width)
        totals = first_row.groupBy("corpus").agg(checked_sum("count").alias("n"))
        estimates = (
            query_pairs.select(*PAIR_KEY)
            .dropna()
            .distinct()
            .withColumn("cell", self._cells())
            .join(sketch, ["cell", "corpus"], "left")
            .groupBy(*PAIR_KEY)
            .agg(F.expr("min(coalesce(count, 0)) AS estimate"))
        )
        return attach_total(estimates, totals, "left").selectExpr(
            *PAIR_KEY, "estimate", "coalesce(n, 0) AS total"
        )

    def _cells(self) -> Column:
        cells = (
            F.pmod(F.xxhash64("w1", "w2", F.lit(row)), self.width) + row * self.width
            for row in range(self.depth)
        )
        return F.explode(F.array(*cells))
