"""Tail probabilities and random sampling functions that Spark does not provide."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from phrasemill.functions import ColumnOrName, as_column
from phrasemill.functions.association import scaled_excess_count

_ERFC_STEP = 0.5
_ERFC_TERMS = 12
_LARGEST_EXACT_FACTORIAL = 20
_TAIL_PRECISION = 1e-9


def erfc(x: ColumnOrName) -> Column:
    """Compute the complementary error function for ``x >= 0`` to about 11 significant digits.

    Applies the trapezoidal rule to the integral form, with the pole correction of
    Matta and Reichel (1971), so the expression compiles to native arithmetic.
    """
    x = as_column(x)
    x_squared = x * x
    nodes = [(k * _ERFC_STEP) ** 2 for k in range(1, _ERFC_TERMS + 1)]
    series = sum(
        (math.exp(-node) / (x_squared + node) for node in nodes), 0.5 / x_squared
    )
    pole_term = F.when(
        x < math.pi / _ERFC_STEP, 2 / F.expm1(x * (2 * math.pi / _ERFC_STEP))
    )
    value = x * (2 * _ERFC_STEP / math.pi) * series * F.exp(
        -x_squared
    ) - pole_term.otherwise(0.0)
    return F.when(x < 1e-4, 1 - x * (2 / math.sqrt(math.pi))).otherwise(value)


def chi_square_p_value(statistic: ColumnOrName) -> Column:
    """Compute the upper-tail p-value of a chi-square ``statistic`` with one degree of freedom."""
    return erfc(F.sqrt(F.greatest(as_column(statistic), F.lit(0.0)) / 2))


def log_fisher_p_value(max_expected: int) -> Column:
    """Compute the log p-value of Fisher's one-sided exact test from columns c12, c1, c2 and n.

    Valid for positively associated pairs with an expected count below ``max_expected``. Their
    hypergeometric terms decay factorially from c12 onward, so the number of terms needed for
    nine-digit precision depends only on ``max_expected``. Terms are computed relative to the
    first one to avoid underflow for very small p-values.
    """
    c12, c1, c2, n = map(F.col, ("c12", "c1", "c2", "n"))
    cells = (c12, c1 - c12, c2 - c12, n - c1 - (c2 - c12))
    both, first_only, second_only, neither = (cell.cast("double") for cell in cells)

    def term_ratio(k: Column | int) -> Column:
        return (first_only - k) * (second_only - k) / (both + k + 1) / (neither + k + 1)

    # The ratio between consecutive terms decreases, so the first ratio bounds the terms needed.
    num_terms = F.when(
        term_ratio(0) < 0.5, F.ceil(math.log(_TAIL_PRECISION) / F.log(term_ratio(0)))
    )
    last_index = F.least(cells[1], cells[2], num_terms, F.lit(4 * max_expected + 30))
    relative_tail = F.aggregate(
        F.sequence(last_index, F.lit(0)),
        F.lit(1.0),
        lambda acc, k: 1 + acc * term_ratio(k),
    )
    return F.least(
        _log_hypergeometric_pmf(cells, c1, c2, n) + F.log(relative_tail), F.lit(0.0)
    )


def _log_hypergeometric_pmf(
    cells: tuple[Column, ...], c1: Column, c2: Column, n: Column
) -> Column:
    """Compute the log hypergeometric probability of a 2x2 contingency table.

    Log-factorials suffer catastrophic cancellation at a trillion tokens. Following Loader (2000),
    the leading terms are combined into the deviance and only the Stirling remainders are added.
    """
    row_totals = (c1, n - c1)
    col_totals = (c2, n - c2)
    margin_products = [
        row.cast("double") * column for row in row_totals for column in col_totals
    ]
    excess = scaled_excess_count()
    deviance = sum(
        F.when(cell > 0, cell * F.log1p(sign * excess / margin_product)).otherwise(0.0)
        for cell, margin_product, sign in zip(cells, margin_products, (1, -1, -1, 1))
    )
    numerator_remainder = sum(map(_stirling_remainder, (*row_totals, *col_totals)))
    denominator_remainder = sum(map(_stirling_remainder, (*cells, n)))
    return numerator_remainder - denominator_remainder - deviance


def _stirling_remainder(count: Column) -> Column:
    """Compute ``ln(count!) - (count * ln(count) - count)``."""
    x = count.cast("double")
    return (
        F.when(count == 0, 0.0)
        .when(
            count <= _LARGEST_EXACT_FACTORIAL,
            F.log(F.factorial(count)) - x * F.log(x) + x,
        )
        .otherwise(F.log(x * (2 * math.pi)) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x))
    )


def sample_binomial(
    trials: ColumnOrName, rate: ColumnOrName, seed: ColumnOrName
) -> Column:
    """Sample from Binomial(``trials``, ``rate``), seeded only by the row's 64-bit hash ``seed``.

    The result is deterministic across partitioning, row order and task retries. Small counts, the
    common case, use vectorized inverse transform sampling; each large count gets its own generator.
    """
    max_inversion_trials = 64

    @F.pandas_udf("bigint")
    def binomial_udf(
        trial_counts: pd.Series, rates: pd.Series, seeds: pd.Series
    ) -> pd.Series:
        n = trial_counts.to_numpy()
        p = rates.to_numpy()
        seed_bits = seeds.to_numpy().view(np.uint64)
        p_min = np.minimum(p, 1 - p)
        pmf = (1 - p_min) ** n
        remaining = (seed_bits >> np.uint64(11)) / 2.0**53 - pmf
        samples = np.zeros(len(n), dtype=np.int64)
        active = np.flatnonzero(n <= max_inversion_trials)
        while len(
            active := active[(remaining[active] >= 0) & (samples[active] < n[active])]
        ):
            odds = p_min[active] / (1 - p_min[active])
            pmf[active] *= odds * (n[active] - samples[active]) / (samples[active] + 1)
            remaining[active] -= pmf[active]
            samples[active] += 1
        for i in np.flatnonzero((n > max_inversion_trials) & (p_min > 0)):
            samples[i] = np.random.default_rng(seed_bits[i]).binomial(n[i], p_min[i])
        return pd.Series(np.where(p <= 0.5, samples, n - samples))

    return binomial_udf(trials, rate, seed)
