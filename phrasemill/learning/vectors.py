"""Word embeddings from a truncated singular value decomposition (SVD) of the collocation matrix.

Uses randomised subspace iteration (Halko, Martinsson and Tropp, 2011). The matrix and the vectors
remain DataFrames, so multiplying them is a join and an aggregation. Spark ML's SVD is not used
because it holds one side's singular vectors, for the entire vocabulary, in a single process.

A vector is much larger than a matrix cell, so the cells stay in a few large partitions (*blocks*)
and each multiplication shuffles only one partial sum per block and word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasemill.functions.association import lift
from phrasemill.operators.counts import PAIR_KEY, collect_per_corpus, symmetrize_pairs
from phrasemill.operators.scoring import filter_attracted_pairs
from phrasemill.runtime.frames import cached, create_literal_df
from phrasemill.runtime.scratch import materialize, release, materialize_and_release

_WORD_KEYS = ["word", "corpus"]
_PRODUCTS_PER_JOB = 4
_MAX_JOBS = 25
# Gram matrix eigenvalues below this fraction of the largest are rounding noise.
_EPSILON = 1e-13
# Minimum blocks per corpus, unless that would make them smaller than _MIN_BLOCK_CELLS.
_MIN_BLOCKS = 4
_MIN_BLOCK_CELLS = 2_000
_MAX_BLOCK_CELLS = 3_000_000
# A word with more than 1 / _HUBS_PER_BLOCK of a block's cells is salted across several blocks.
_HUBS_PER_BLOCK = 8


def compute_svd_embeddings(
    scores: DataFrame, size: int = 16, tolerance: float = 0.05
) -> DataFrame:
    """Compute a ``first_vector`` and ``second_vector`` for each word in an attracted pair.

    ``scores`` must be all-time scores, and ``size`` is the embedding dimension. The dot product of
    a pair's two vectors approximates its log lift if the pair is attracted, and 0 otherwise.
    Iteration stops when the estimated remaining relative gain in the explained sum of squares is
    below ``tolerance``.
    """
    cells = filter_attracted_pairs(scores).select(
        *PAIR_KEY, F.log(lift()).alias("value")
    )
    with _build_block_matrix(cells) as matrix:
        right_vectors = _compute_top_singular_vectors(matrix, size, tolerance)
        left_vectors = materialize(
            _sum_partial_vectors(matrix.times(right_vectors, size, "w2"), size)
        )
    zeros = F.array_repeat(F.lit(0.0), size)
    return (
        left_vectors.withColumnRenamed("vector", "first")
        .join(right_vectors, _WORD_KEYS, "full")
        .select(
            "corpus",
            "word",
            F.coalesce("first", zeros).alias("first_vector"),
            F.coalesce("vector", zeros).alias("second_vector"),
        )
    )


def _compute_top_singular_vectors(
    matrix: _BlockMatrix, size: int, tolerance: float
) -> DataFrame:
    """Return the top ``size`` right singular vectors, oversampling 2x for faster convergence."""
    width = 2 * size
    left = subspace = matrix.times_random(width)
    axes = {}
    for iteration in range(1, _MAX_JOBS + 1):
        right = matrix.times(left, width, "w1")
        for _ in range(_PRODUCTS_PER_JOB // 2 - 1):
            right = matrix.times(matrix.times(right, width, "w2"), width, "w1")
        subspace, prev_axes = (
            materialize_and_release(subspace, _sum_partial_vectors(right, width)),
            axes,
        )
        axes = {
            corpus: _compute_principal_axes(gram)
            for corpus, gram in _compute_gram_matrices(subspace, width)
        }
        basis = _transform_vectors(
            subspace,
            {corpus: corpus_axes.whitening for corpus, corpus_axes in axes.items()},
        )
        # The random initial vectors are not orthonormal, so the first gain is not meaningful.
        if iteration > 2:
            improvements = [
                1 - prev_axes[corpus].gain(size) / axes[corpus].gain(size)
                for corpus in axes
            ]
            # In the slowest case (a flat spectrum), the remaining gain is about iteration / 4
            # times the last improvement.
            if max(improvements, default=0) * iteration / 4 < tolerance:
                return materialize_and_release(
                    subspace, basis.withColumn("vector", F.slice("vector", 1, size))
                )
        left = matrix.times(basis, width, "w2")
    raise ArithmeticError(
        f"the word vectors did not come within {tolerance} of the best"
    )


@dataclass(frozen=True)
class _BlockLayout:
    """Partitioning of words into blocks.

    ``corpora`` gives each corpus its own range of blocks. ``hubs`` lists the skewed words, which
    are salted across several blocks.
    """

    count: int
    corpora: DataFrame
    hubs: DataFrame

    @classmethod
    def of(cls, cells: DataFrame) -> _BlockLayout:
        rows, total_blocks = [], 0
        for corpus, num_cells in collect_per_corpus(cells.groupBy("corpus").count()):
            min_blocks = min(_MIN_BLOCKS, ceil(num_cells / _MIN_BLOCK_CELLS))
            num_blocks = max(ceil(num_cells / _MAX_BLOCK_CELLS), min_blocks)
            rows.append(
                (
                    corpus,
                    total_blocks,
                    num_blocks,
                    num_cells / num_blocks / _HUBS_PER_BLOCK,
                )
            )
            total_blocks += num_blocks
        schema = "corpus string, first_block int, blocks int, piece_cells double"
        corpora = F.broadcast(create_literal_df(cells.sparkSession, rows, schema))
        cell_counts = (
            symmetrize_pairs(cells).groupBy(*_WORD_KEYS).count().join(corpora, "corpus")
        )
        salt_counts = cell_counts.selectExpr(
            *_WORD_KEYS, "least(ceil(count / piece_cells), blocks) AS pieces"
        )
        return cls(
            max(total_blocks, 1), corpora, materialize(salt_counts.filter("pieces > 1"))
        )

    def deal(self, rows: DataFrame, salt: Column) -> DataFrame:
        """Repartition rows by ``block``, using ``salt`` to select one of the word's ``pieces``."""
        block_expr = "int(first_block + pmod(hash(word) + piece, blocks)) AS block"
        return (
            rows.join(self.corpora, "corpus")
            .join(F.broadcast(self.hubs), _WORD_KEYS, "left")
            .fillna(1, "pieces")
            .withColumn("piece", salt)
            .selectExpr(*rows.columns, block_expr)
            .repartitionById(self.count, "block")
        )


@dataclass(frozen=True)
class _BlockMatrix:
    """One sparse matrix per corpus, with ``cells`` partitioned once by ``w1`` and once by ``w2``.

    Products are returned as partial sums: a word's vector is the sum of its rows, one per block.
    """

    blocks: _BlockLayout
    cells: Mapping[str, DataFrame]

    def times(self, partial_vectors: DataFrame, width: int, source: str) -> DataFrame:
        """Multiply the matrix by the vectors of the ``source`` words, returning partial sums."""
        join_keys = ["block", *_WORD_KEYS]
        replicated = self.blocks.deal(
            partial_vectors, F.expr("explode(sequence(0, pieces - 1))")
        )
        vectors = replicated.groupBy(*join_keys).agg(
            _sum_as_vector(f"vector[{i}]" for i in range(width))
        )
        return (
            self.cells[source]
            .join(vectors.hint("shuffle_hash"), join_keys)
            .groupBy("block", "other", "corpus")
            .agg(_sum_as_vector(f"value * vector[{i}]" for i in range(width)))
            .selectExpr("other AS word", "corpus", "vector")
        )

    def times_random(self, width: int) -> DataFrame:
        """Multiply the matrix by random ``w2`` vectors, derived from hashes to avoid a shuffle."""
        projection = _sum_as_vector(
            f"value * (xxhash64(other, {i + 1}) / 1E19)" for i in range(width)
        )
        return (
            self.cells["w1"].groupBy("block", *_WORD_KEYS).agg(projection).drop("block")
        )


@contextmanager
def _build_block_matrix(cells: DataFrame) -> Iterator[_BlockMatrix]:
    cells = materialize(cells)
    layout = _BlockLayout.of(cells)
    partitioned_cells = {}
    with ExitStack() as stack:
        for word_col, other_col in (("w1", "w2"), ("w2", "w1")):
            keyed_cells = cells.selectExpr(
                f"{word_col} AS word", "corpus", f"{other_col} AS other", "value"
            )
            keyed_cells = layout.deal(keyed_cells, F.expr("pmod(hash(other), pieces)"))
            partitioned_cells[word_col] = stack.enter_context(cached(keyed_cells))
        yield _BlockMatrix(layout, partitioned_cells)
    release(cells, layout.hubs)


def _sum_as_vector(terms: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(f'sum({term})' for term in terms)}) AS vector")


def _sum_partial_vectors(partial_vectors: DataFrame, width: int) -> DataFrame:
    """Sum partial vectors into one vector per word.

    Repartitions first, since words are unique within a block and map-side aggregation cannot help.
    """
    vector = _sum_as_vector(f"vector[{i}]" for i in range(width))
    return partial_vectors.repartition(*_WORD_KEYS).groupBy(*_WORD_KEYS).agg(vector)


@dataclass(frozen=True)
class _PrincipalAxes:
    """Gram matrix eigenvalues after an iteration, and the matrix that restores orthonormality."""

    squared_stretch: np.ndarray
    whitening: np.ndarray

    def gain(self, size: int) -> float:
        """Return a lower estimate of the sum of the ``size`` largest squared singular values."""
        return float(np.sum(self.squared_stretch[:size] ** (1 / _PRODUCTS_PER_JOB)))


def _compute_principal_axes(gram: np.ndarray) -> _PrincipalAxes:
    eigenvectors, eigenvalues, _ = np.linalg.svd(gram, hermitian=True)
    mask = eigenvalues > _EPSILON * eigenvalues[0]
    return _PrincipalAxes(
        eigenvalues * mask,
        eigenvectors * mask / np.sqrt(np.where(mask, eigenvalues, 1)),
    )


def _compute_gram_matrices(
    vectors: DataFrame, width: int
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield each corpus with the ``width`` by ``width`` Gram matrix of its vectors."""

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for corpus in pc.unique(batch["corpus"]).to_pylist():
                corpus_vectors = batch["vector"].filter(
                    pc.equal(batch["corpus"], corpus)
                )
                rows = corpus_vectors.flatten().to_numpy().reshape(-1, width)
                sums[corpus] = sums.get(corpus, 0) + (rows.T @ rows).ravel()
        for corpus, gram in sums.items():
            yield pa.record_batch({"corpus": [corpus], "gram": [gram]})

    grams = (
        vectors.select("corpus", "vector")
        .mapInArrow(sum_outer_products, "corpus string, gram array<double>")
        .selectExpr("corpus", "posexplode(gram) AS (cell, value)")
        .groupBy("corpus", "cell")
        .agg(F.sum("value").alias("value"))
        .groupBy("corpus")
        .agg(F.expr("sort_array(collect_list(struct(cell, value))).value"))
    )
    for corpus, cells in collect_per_corpus(grams):
        yield corpus, np.reshape(cells, (width, width))


def _transform_vectors(
    vectors: DataFrame, matrices: Mapping[str, np.ndarray]
) -> DataFrame:
    """Multiply each vector by the small square matrix for its corpus."""

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for corpus in pc.unique(batch["corpus"]).to_pylist():
                corpus_batch = batch.filter(pc.equal(batch["corpus"], corpus))
                rows = (
                    corpus_batch["vector"]
                    .flatten()
                    .to_numpy()
                    .reshape(corpus_batch.num_rows, -1)
                )
                transformed = (rows @ matrices[corpus]).ravel()
                yield corpus_batch.select(_WORD_KEYS).append_column(
                    "vector",
                    pa.ListArray.from_arrays(
                        corpus_batch["vector"].offsets, transformed
                    ),
                )

    return vectors.mapInArrow(
        transform_batches, "word string, corpus string, vector array<double>"
    )
