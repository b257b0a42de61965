"""Brute-force reference implementations of the library's formulas, for small inputs."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd


def llr(c12: int, c1: int, c2: int, n: int) -> float:
    """Return -sum(observed * ln(observed / expected)) over a consistent 2x2 contingency table."""
    cells = (c12, c1 - c12, c2 - c12, n - c1 - c2 + c12)
    margins = (c1 * c2, c1 * (n - c2), (n - c1) * c2, (n - c1) * (n - c2))
    return -sum(
        cell * math.log(cell * n / margin)
        for cell, margin in zip(cells, margins)
        if cell
    )


def log_fisher_tail(c12: int, c1: int, c2: int, n: int) -> float:
    """Return the log p-value of Fisher's one-sided exact test, using exact integer arithmetic."""
    draws, successes = sorted((c1, c2))
    tail_sum = term = math.comb(successes, c12) * math.comb(n - successes, draws - c12)
    for k in range(c12, draws):
        term = term * (successes - k) * (draws - k)
        term //= (k + 1) * (n - successes - draws + k + 1)
        tail_sum += term
    return math.log(tail_sum) - math.log(math.comb(n, draws))


def roc_auc(scores: Sequence[float], is_positive: Sequence[bool]) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    is_positive = np.array(is_positive)
    num_pos = is_positive.sum()
    num_neg = (~is_positive).sum()
    return (ranks[is_positive].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def group_by_key(rows: Iterable[Sequence], key_length: int) -> dict[tuple, list[tuple]]:
    """Group rows by their first ``key_length`` values, collecting the remaining values."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[:key_length])].append(tuple(row[key_length:]))
    return groups
