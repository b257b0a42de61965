"""Feature extraction and weight fitting for the toxicity classifier.

A *cue* is a word or word prefix used as a feature, ignoring case and surrounding punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from phrasemill.llm import arrays

_PREFIX_BYTES = range(3, 10)
_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\pL\pM\pN]"
_TOLERANCE = 1e-3
_IRLS_ITERATIONS = 3
_RIDGE_PENALTY = 0.05


class TokenizedTexts:
    """A batch of texts split into lowercase alphanumeric tokens."""

    def __init__(self, texts: arrays.ArrowColumn):
        normalized = pc.utf8_lower(
            pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR, " ")
        )
        is_word_byte = np.array(
            [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
        )
        self._spans = arrays.WordSpans(normalized, is_word_byte)
        self.counts = self._spans.counts

    def cues(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text indices and cue hashes for whole words, then for each prefix length."""
        text_idx = arrays.segment_ids(self.counts)
        yield text_idx, self._spans.hashes()
        for length in _PREFIX_BYTES:
            selected, hashes = self._spans.prefix_hashes(length)
            yield text_idx[selected], hashes

    def features(self, vocabulary: np.ndarray) -> SparseRows:
        """Return a sparse matrix of ``log2(1 + count)`` per text and cue in ``vocabulary``."""
        prefilter = np.zeros(2**20, bool)
        prefilter[vocabulary >> np.uint64(44)] = True
        flat_indices = []
        for text_idx, hashes in self.cues():
            is_candidate = prefilter[(hashes >> np.uint64(44)).view(np.int64)]
            cue_idx = arrays.index_in(hashes[is_candidate], vocabulary)
            flat_indices.append(
                text_idx[is_candidate][cue_idx >= 0] * len(vocabulary)
                + cue_idx[cue_idx >= 0]
            )
        unique_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        return SparseRows(
            *np.divmod(unique_indices, len(vocabulary)),
            np.log2(1 + counts),
            len(self.counts),
        )


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``height`` rows, in coordinate (COO) format and sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def minus(self, other: SparseRows) -> SparseRows:
        coords = np.c_[np.r_[self.rows, other.rows], np.r_[self.columns, other.columns]]
        unique_coords, inverse = np.unique(coords, axis=0, return_inverse=True)
        values = np.bincount(inverse, np.r_[self.values, -other.values])
        return SparseRows(
            *unique_coords[values != 0].T, values[values != 0], self.height
        )

    def by_column(self, num_columns: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the row indices and values of each column."""
        order = np.argsort(self.columns, kind="stable")
        column_entries = np.split(
            order, np.searchsorted(self.columns[order], np.arange(1, num_columns))
        )
        return [
            (self.rows[entries], self.values[entries]) for entries in column_entries
        ]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def fit_weights(
    features: SparseRows,
    labels: np.ndarray,
    pair_diffs: SparseRows,
    num_features: int,
    sparsity: float,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with non-negative weights and return the weights and bias.

    A cue can therefore only raise a text's toxicity score. Coordinate descent minimises the log
    loss, plus half the squared logit of each row of ``pair_diffs``, plus
    ``sparsity * log(1 + weight)``. That penalty drops redundant cues while barely shrinking the
    rest, and is optimised by reweighted L1 minimisation (Candes, Wakin and Boyd, 2008).
    """
    bias = prior = np.log((labels.sum() + 0.1) / (len(labels) - labels.sum() + 1))
    weights, logits, pair_logits = (
        np.zeros(num_features),
        np.full(len(labels), bias),
        np.zeros(pair_diffs.height),
    )
    columns = list(
        zip(features.by_column(num_features), pair_diffs.by_column(num_features))
    )

    def newton_step(rows, values, gradient: float, hessian: float) -> float:
        probs = sigmoid(logits[rows])
        gradient += np.sum(values * (probs - labels[rows]))
        hessian += np.sum(values**2 * probs * (1 - probs))
        # The gradient term in the denominator damps the step where the loss is nearly flat.
        return -gradient / (hessian + abs(gradient) * np.max(values, initial=1))

    def update_coordinates(cue_indices: np.ndarray, penalties: np.ndarray) -> float:
        nonlocal bias
        prev_weights = weights.copy()
        for cue in cue_indices:
            (rows, values), (pair_rows, diffs) = columns[cue]
            gradient = (
                penalties[cue]
                + _RIDGE_PENALTY * weights[cue]
                + diffs @ pair_logits[pair_rows]
            )
            step = newton_step(rows, values, gradient, _RIDGE_PENALTY + diffs @ diffs)
            step = max(step, -weights[cue])
            weights[cue] += step
            logits[rows] += step * values
            pair_logits[pair_rows] += step * diffs
        step = newton_step(
            slice(None), 1.0, _RIDGE_PENALTY * (bias - prior), _RIDGE_PENALTY
        )
        bias += step
        logits[:] += step
        return np.abs(weights - prev_weights).max(initial=abs(step))

    for _ in range(_IRLS_ITERATIONS):
        penalties = sparsity / (1 + weights)
        while update_coordinates(np.arange(num_features), penalties) > _TOLERANCE:
            while update_coordinates(np.flatnonzero(weights), penalties) > _TOLERANCE:
                pass
    return weights, float(bias)
