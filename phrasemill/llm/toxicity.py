"""A toxicity classifier trained to be invariant to the identity terms in a sentence.

Abusive text often mentions an identity group, so a naive classifier learns to flag the identity
terms themselves. Counterfactual logit pairing (Garg, Perot, Limtiaco, Taly, Chi and Beutel, 2019)
swaps those terms in the labelled sentences and penalises any resulting change in score.

Feature weights are non-negative, so padding an insult with benign text cannot lower its score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasemill.functions import ColumnOrName
from phrasemill.llm import arrays
from phrasemill.llm.columns import null_to_empty, row_key
from phrasemill.llm.counterfactuals import IDENTITY_TERMS, TermSwapper
from phrasemill.llm.cues import SparseRows, TokenizedTexts, fit_weights, sigmoid
from phrasemill.runtime.scratch import materialize, temporary_tables

TOXICITY_THRESHOLD = 0.3
_MIN_TOXIC_TEXTS = 2
# Critical value of the log-likelihood ratio at the 5% significance level.
_MIN_LOG_LIKELIHOOD_RATIO = 1.92
_SPARSE_ROW_SCHEMA = "cues array<int>, values array<float>"


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over the selected feature hashes (``cues``) and their ``weights``."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that a text is toxic. Null and empty texts get the minimum score."""
        feature_hashes = self.cues
        weights = self.weights
        bias = self.bias

        @F.arrow_udf("double")
        def predict_proba(texts: pa.Array) -> pa.Array:
            logits = np.full(len(texts), bias)
            for row_slice in arrays.text_slices(texts):
                logits[row_slice] += (
                    TokenizedTexts(texts[row_slice])
                    .features(feature_hashes)
                    .times(weights)
                )
            return pa.array(sigmoid(logits))

        return predict_proba(F.make_valid_utf8(text))

    def classify(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Add ``score`` and ``predicted``, which is 1 if the score is at least ``threshold``.

        Existing columns with those names are overwritten. Both depend only on ``text``.
        """
        scored_df = docs.withColumn("score", self.score("text"))
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unmodified."""
        return docs.filter(self.score("text") < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    pairing: float = 1.0,
    identity_terms: Mapping[str, str] = IDENTITY_TERMS,
    sparsity: float = 1.5,
    max_rows: int = 20_000,
    max_cues: int | None = None,
) -> ToxicityModel:
    """Train on the full texts in ``docs``, joined on ``doc_id`` to ``toxic`` in ``labels``.

    Uses at most ``max_rows`` labelled texts, sampled by id hash, and at most ``max_rows`` distinct
    counterfactual differences. Spark counts all features in the sample, and every feature whose
    toxicity rate is significantly above the base rate is fitted; ``max_cues`` limits this to the
    most significant ones. ``pairing`` weights the squared logit difference of each counterfactual
    pair against the log loss, and 0 disables the penalty.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Duplicate rows are
    counted each time, and null texts are treated as empty. If there are no toxic examples, no text
    reaches the default threshold.
    """
    sample_key = F.xxhash64("doc_id")
    valid_labels_df = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    sampled_labels_df = F.broadcast(
        valid_labels_df.orderBy(sample_key, "toxic").limit(max_rows)
    )
    texts_df = docs.select(
        "doc_id", F.make_valid_utf8(null_to_empty("text")).alias("text")
    )
    swapper = TermSwapper(identity_terms)

    with temporary_tables(docs.sparkSession):
        sample_df = materialize(
            texts_df.join(sampled_labels_df, "doc_id").withColumn("row_key", row_key())
        )
        feature_hashes = _select_features(sample_df, max_cues)
        examples = _map_batch_slices(
            sample_df,
            lambda rows: _build_training_examples(rows, feature_hashes),
            f"row_key bigint, toxic int, {_SPARSE_ROW_SCHEMA}",
        )
        examples = examples.orderBy("row_key", "toxic").limit(max_rows).toArrow()
        diffs = _map_batch_slices(
            sample_df,
            lambda rows: _build_counterfactual_diffs(
                rows["text"], swapper, feature_hashes
            ),
            _SPARSE_ROW_SCHEMA,
        )
        diffs = diffs.filter(F.size("cues") > 0).groupBy("cues", "values").count()
        diffs = (
            diffs.orderBy(F.desc("count"), "cues", "values").limit(max_rows).toArrow()
        )

    diff_matrix = _to_sparse_matrix(
        diffs, np.sqrt(2 * pairing * diffs["count"].to_numpy())
    )
    targets = examples["toxic"].to_numpy()
    feature_matrix = _to_sparse_matrix(examples, np.ones(len(targets)))
    weights, bias = fit_weights(
        feature_matrix, targets, diff_matrix, len(feature_hashes), sparsity
    )
    return ToxicityModel(feature_hashes[weights > 0], weights[weights > 0], bias)


def _map_batch_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                func(batch[row_slice])
                for row_slice in arrays.text_slices(batch["text"])
            )

    return df.mapInArrow(map_batches, schema)


def _select_features(sample_df: DataFrame, max_cues: int | None) -> np.ndarray:
    """Return the features significantly associated with toxicity, by descending likelihood ratio."""
    base_rate = sample_df.agg(F.avg("toxic")).first()[0]
    if not base_rate or base_rate == 1:
        return np.zeros(0, np.uint64)
    counts_df = _map_batch_slices(
        sample_df, _count_features, "cue bigint, texts bigint, toxic bigint"
    )
    totals_df = counts_df.groupBy("cue").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    doc_count = F.col("texts")
    toxic_count = F.col("toxic")
    log_likelihood_ratio = sum(
        F.when(count > 0, count * F.log(count / (doc_count * expected_rate))).otherwise(
            0.0
        )
        for count, expected_rate in (
            (toxic_count, base_rate),
            (doc_count - toxic_count, 1 - base_rate),
        )
    )
    candidates_df = totals_df.filter(
        (toxic_count >= _MIN_TOXIC_TEXTS) & (toxic_count > doc_count * base_rate)
    )
    ranked_df = (
        candidates_df.filter(log_likelihood_ratio >= _MIN_LOG_LIKELIHOOD_RATIO)
        .orderBy(F.desc(log_likelihood_ratio), "cue")
        .select("cue")
    )
    selected_df = ranked_df if max_cues is None else ranked_df.limit(max_cues)
    return selected_df.toArrow()["cue"].to_numpy().view(np.uint64)


def _count_features(rows: pa.RecordBatch) -> pa.RecordBatch:
    doc_idx, hashes = map(np.concatenate, zip(*TokenizedTexts(rows["text"]).cues()))
    encoded = pc.dictionary_encode(hashes.view(np.int64))
    pair_keys = np.sort(encoded.indices.to_numpy() * np.int64(len(rows)) + doc_idx)
    feature_idx, doc_idx = np.divmod(
        pair_keys[arrays.find_equal_runs(pair_keys)[0]], len(rows)
    )
    doc_counts = np.bincount(feature_idx)
    toxic_counts = arrays.segment_sums(
        rows["toxic"].to_numpy().astype(np.int64)[doc_idx], doc_counts
    )
    return pa.record_batch(
        {"cue": encoded.dictionary, "texts": doc_counts, "toxic": toxic_counts}
    )


def _build_training_examples(
    rows: pa.RecordBatch, feature_hashes: np.ndarray
) -> pa.RecordBatch:
    feature_columns = _to_list_arrays(
        TokenizedTexts(rows["text"]).features(feature_hashes)
    )
    return pa.record_batch(
        {"row_key": rows["row_key"], "toxic": rows["toxic"], **feature_columns}
    )


def _build_counterfactual_diffs(
    texts: pa.Array, swapper: TermSwapper, feature_hashes: np.ndarray
) -> pa.RecordBatch:
    """Return original minus counterfactual features for each sentence with an identity term."""
    pairs = [pair for text in texts.to_pylist() for pair in swapper.pairs(text)]
    original, counterfactual = (
        TokenizedTexts(pa.array([pair[side] for pair in pairs], pa.string())).features(
            feature_hashes
        )
        for side in (0, 1)
    )
    return pa.record_batch(_to_list_arrays(original.minus(counterfactual)))


def _to_list_arrays(matrix: SparseRows) -> dict[str, pa.ListArray]:
    lengths = np.bincount(matrix.rows, minlength=matrix.height)
    return {
        "cues": arrays.to_list_array(matrix.columns.astype(np.int32), lengths),
        "values": arrays.to_list_array(matrix.values.astype(np.float32), lengths),
    }


def _to_sparse_matrix(table: pa.Table, row_scales: np.ndarray) -> SparseRows:
    row_idx = arrays.segment_ids(arrays.list_lengths(table["cues"]))
    values = arrays.flatten_lists(table["values"]) * row_scales[row_idx]
    return SparseRows(row_idx, arrays.flatten_lists(table["cues"]), values, len(table))
