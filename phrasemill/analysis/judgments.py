"""Evaluate scores and reports against human judgments of which pairs are true collocations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasemill.analysis.measures import RANKING_MEASURES, ranking_measure_columns
from phrasemill.operators.counts import DECADE_KEY, PAIR_KEY
from phrasemill.operators.joins import broadcast_if_small
from phrasemill.operators.ordering import top_k, with_position, with_running_sums
from phrasemill.operators.scoring import filter_attracted_pairs
from phrasemill.runtime.scratch import materialize


def aggregate_pair_labels(judgments: DataFrame) -> DataFrame:
    """Return one row per judged pair with its ``first_judgment`` and majority-vote ``label``.

    The label is ``good`` or ``bad``, or null on a tie. Other verdicts do not count as votes.
    """
    net_votes = "sum(CASE verdict WHEN 'good' THEN 1 WHEN 'bad' THEN -1 END)"
    return (
        judgments.dropna(subset=["w1", "w2"])
        .groupBy(*PAIR_KEY)
        .agg(
            F.min("judgment_id").alias("first_judgment"),
            F.expr(
                f"CASE WHEN {net_votes} > 0 THEN 'good' WHEN {net_votes} < 0 THEN 'bad' END AS label"
            ),
        )
    )


def get_approved_words(labels: DataFrame) -> DataFrame:
    """Return a (``corpus``, ``word``) row for both words of each pair labeled good."""
    return labels.filter("label = 'good'").selectExpr(
        "corpus", "explode(array(w1, w2)) AS word"
    )


def compute_precision_at_k(
    report: DataFrame, labels: DataFrame, depths: Sequence[int] = (10, 50, 100)
) -> DataFrame:
    """Compute label counts and precision for each decade's top-ranked pairs at each of ``depths``."""
    return (
        report.join(labels, PAIR_KEY, "left")
        .withColumn("depth", F.explode(F.lit(list(depths))))
        .filter("rank <= depth")
        .groupBy(*DECADE_KEY, "depth")
        .agg(
            F.expr("count_if(label = 'good') AS good"),
            F.expr("count_if(label = 'bad') AS bad"),
            F.expr("count_if(label IS NULL) AS unlabelled"),
        )
        .withColumn("good_share", F.expr("try_divide(good, good + bad)"))
    )


def select_labeled_examples(
    report: DataFrame, labels: DataFrame, k: int = 10
) -> DataFrame:
    """Select the ``k`` good and ``k`` bad pairs per corpus that are reported in the most decades."""
    pair_stats = report.groupBy(*PAIR_KEY).agg(
        F.count("*").cast("int").alias("decades"), F.min("rank").alias("best_rank")
    )
    labeled = pair_stats.join(labels.filter("label IS NOT NULL"), PAIR_KEY)
    sort_keys = [F.desc("decades"), "best_rank", "w1", "w2"]
    return top_k(labeled, ["corpus", "label"], sort_keys, k).select(
        "corpus", "label", "rank", "w1", "w2", "decades", "best_rank"
    )


def find_best_thresholds(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """For each measure, find the ``cutoff`` that maximizes ``f1`` for good pairs, and the exact ``auc``.

    ``scores`` must be all-time scores. Labeled pairs are counted by measure value, and both metrics
    are derived from running sums of those counts, which avoids a cross join of good and bad pairs.
    """
    labeled = materialize(
        filter_attracted_pairs(scores)
        .join(labels.filter("label IS NOT NULL"), PAIR_KEY)
        .select("corpus", "label", *ranking_measure_columns())
    )
    label_aggs = [
        F.count_if(F.col("label") == label).alias(label) for label in ("good", "bad")
    ]
    label_totals = (
        labeled.groupBy("corpus").agg(*label_aggs).toDF("corpus", "all_good", "all_bad")
    )
    measure_key = ["corpus", "measure"]
    counts_by_value = (
        labeled.unpivot(["corpus", "label"], list(RANKING_MEASURES), "measure", "value")
        .groupBy(*measure_key, "value")
        .agg(*label_aggs)
    )
    thresholds = with_running_sums(
        with_position(counts_by_value, measure_key, [F.desc("value")]),
        measure_key,
        {"good_accepted": "good", "bad_accepted": "bad"},
    )
    return (
        thresholds.join(
            broadcast_if_small(label_totals.filter("all_good > 0 AND all_bad > 0")),
            "corpus",
        )
        .withColumn(
            "f1",
            F.expr("2 * good_accepted / (good_accepted + bad_accepted + all_good)"),
        )
        .groupBy(*measure_key, "all_good", "all_bad")
        .agg(
            F.expr("max(struct(f1, value AS cutoff)) AS best"),
            F.expr("sum(bad * (good_accepted - good / 2)) AS wins"),
        )
        .selectExpr(
            *measure_key, "best.cutoff", "best.f1", "wins / all_good / all_bad AS auc"
        )
    )
