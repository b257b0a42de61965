"""Logistic regression models that predict collocation quality and pair survival."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasemill.functions.arithmetic import sum_where
from phrasemill.operators.counts import CORPUS_KEY, PAIR_KEY, volume_aggregates
from phrasemill.operators.scoring import filter_consistent_pairs, filter_strong_pairs
from phrasemill.plans.collocations import score_pairs
from phrasemill.runtime.scratch import materialize

_MIN_FEATURE_SPREAD = 1e-6

# Pointwise mutual information and its variants are linear combinations of the four log counts.
_COUNT_FEATURES = {
    "log_pair": "ln(c12 + 0.5D)",
    "log_first_share": "ln(c1 / n)",
    "log_second_share": "ln(c2 / n)",
    "log_size": "ln(n)",
    "log_strength": "log1p(abs(llr))",
}
_QUALITY_FEATURES = {
    **_COUNT_FEATURES,
    "log_repulsion": "if(c12 / c1 < c2 / n, log1p(abs(llr)), 0D)",
    "log_per_volume": "log1p(greatest(in_volumes, 0)) - log1p(greatest(volumes, 0))",
}
_SURVIVAL_FEATURES = {
    **_COUNT_FEATURES,
    "log_late": "log1p(greatest(late, 0))",
    "log_off_peak": "log1p(greatest(c12 - peak, 0))",
    "log_before": "log1p(coalesce(before, 0))",
}


def predict_collocation_quality(
    words: DataFrame,
    pairs: DataFrame,
    stop_words: DataFrame,
    labels: DataFrame,
    holdout_modulus: int = 5,
) -> DataFrame:
    """Predict the probability (``good_chance``) that each consistent pair is labelled good.

    Features use all-time counts, and ``labels`` is the output of ``aggregate_pair_labels``. Pairs
    flagged ``held_out`` are excluded from training so they can be used for evaluation.
    """
    scores = score_pairs(words, pairs, stop_words, by=CORPUS_KEY, **volume_aggregates())
    features_df = materialize(
        filter_consistent_pairs(scores)
        .join(labels, PAIR_KEY, "left")
        .selectExpr(
            *PAIR_KEY,
            "label",
            f"label IS NOT NULL AND first_judgment % {holdout_modulus} = 0 AS held_out",
            *(f"{expr} AS {name}" for name, expr in _QUALITY_FEATURES.items()),
        )
    )
    train_df = features_df.filter("label IS NOT NULL AND NOT held_out")
    probability = fit_logistic_regression(
        train_df, list(_QUALITY_FEATURES), F.col("label") == "good"
    )
    return features_df.select(
        *PAIR_KEY, "label", "held_out", probability.alias("good_chance")
    )


def predict_pair_survival(
    words: DataFrame, pairs: DataFrame, stop_words: DataFrame, decade: int
) -> DataFrame:
    """Predict whether each strong pair of ``decade`` is still strong in the next decade.

    The model is trained on earlier decades, and its features use no future data.
    ``survival_chance`` is the predicted probability and ``survived`` is the observed outcome.
    """
    scores = score_pairs(
        words.filter(F.col("year") < decade + 20),
        pairs.filter(F.col("year") < decade + 20),
        stop_words,
        late=sum_where(F.col("year") % 10 >= 5, "match_count"),
        peak=F.max("match_count"),
    )
    pair_window = Window.partitionBy(*reversed(PAIR_KEY)).orderBy(
        F.col("decade").cast("bigint")
    )
    features_df = materialize(
        filter_strong_pairs(scores)
        .withColumn("before", F.max("c12").over(pair_window.rangeBetween(-10, -10)))
        .withColumn("survived", F.count("*").over(pair_window.rangeBetween(10, 10)) > 0)
        .selectExpr(
            *PAIR_KEY,
            "decade",
            "survived",
            *(f"{expr} AS {name}" for name, expr in _SURVIVAL_FEATURES.items()),
        )
    )
    train_df = features_df.filter(F.col("decade") < decade)
    probability = fit_logistic_regression(
        train_df, list(_SURVIVAL_FEATURES), F.col("survived")
    )
    return features_df.filter(F.col("decade") == decade).select(
        *PAIR_KEY, "survived", probability.alias("survival_chance")
    )


def fit_logistic_regression(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label: Column,
    reg_param: float = 1e-3,
) -> Column:
    """Fit a logistic regression and return the probability of ``label`` as a column expression.

    Uses iteratively reweighted least squares, which takes a few passes where gradient descent
    takes dozens. Falls back to the smoothed base rate if either class is missing from the training
    data or all features are constant.
    """
    moments = (F.struct(F.avg(name), F.stddev_pop(name)) for name in feature_cols)
    total, positives, *feature_stats = train_df.agg(
        F.count("*"), F.count_if(label), *moments
    ).first()
    # Drop constant features (e.g. corpus size with a single corpus) to avoid a singular system.
    standardised = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(feature_cols, feature_stats)
        if total and stddev > _MIN_FEATURE_SPREAD
    ]
    if positives in (0, total) or not standardised:
        return F.lit((positives + 0.5) / (total + 1))
    assembled_df = train_df.select(
        array_to_vector(F.array(*standardised)), label.cast("double")
    )
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=reg_param, tol=1e-3
    )
    model = regression.fit(assembled_df.toDF("features", "label"))
    terms = (
        feature * float(weight)
        for feature, weight in zip(standardised, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
