"""PCA whitening: project embeddings onto their leading principal components and scale to unit variance.

Executors aggregate the mean and then the centred covariance, so a large common offset causes no loss of precision.
Only that d x d matrix is collected to the driver. Its leading components are then broadcast to the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylight.functions.columns import is_true
from tallylight.llm.eigen import leading_eigenpairs
from tallylight.llm.workers import Batches, map_batches, prepare_workers

# Components below this fraction of the first one's variance are rounding noise and cannot be scaled to unit variance.
NEGLIGIBLE_VARIANCE = 1e-11

_MATRIX_ROW_SCHEMA = "row long, cells array<double>"


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on `rows` vectors. `components` has unit columns, ordered by descending `variances`.

    The mean is `origin + offset`. The terms are stored separately because adding them would lose `offset`'s precision.
    """

    rows: int
    origin: np.ndarray
    offset: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def dimensions(self) -> int:
        return len(self.origin)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1.0)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return (
            (vectors - self.origin - self.offset)
            @ self.components
            / np.sqrt(self.variances)
        )


def is_valid_vector(vector: Column | str, limit: float = math.inf) -> Column:
    """Return whether a vector is non-empty, has no null or NaN entries, and has all magnitudes below `limit`."""
    # `array_contains` returns null if nothing matches and an entry is null. Unlike `forall`, these support codegen.
    has_only_numbers = ~F.array_contains(vector, math.nan)
    return is_true(
        has_only_numbers
        & (F.array_max(vector) < limit)
        & (F.array_min(vector) > -limit)
    )


def _valid_vector_or_null(column: str, dimensions: int) -> Column:
    """Cast the vector to doubles, or return null if it is invalid or has the wrong length."""
    return F.when(
        is_valid_vector(column) & (F.size(column) == dimensions),
        F.col(column).cast("array<double>"),
    )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, width)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _to_record_batch(row_indices: np.ndarray, matrix: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"row": row_indices, "cells": _to_list_array(matrix)})


def _sum_batch_matrices(
    df: DataFrame,
    column: str,
    dimensions: int,
    batch_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Apply `batch_fn` to each batch of vectors and sum the resulting matrices.

    Each task emits one partial sum, which is shuffled by matrix row and merged, so only the total is collected.
    """
    shape = batch_fn(np.zeros((0, dimensions))).shape

    def partial_sum(batches: Batches) -> Batches:
        total = sum(
            (batch_fn(_to_matrix(batch[0], dimensions)) for batch in batches),
            np.zeros(shape),
        )
        yield _to_record_batch(np.arange(len(total)), total)

    def merge_sums(batches: Batches) -> Batches:
        total = np.zeros(shape)
        seen = np.zeros(shape[0], bool)
        for batch in batches:
            np.add.at(
                total, batch["row"].to_numpy(), _to_matrix(batch["cells"], shape[1])
            )
            seen[batch["row"].to_numpy()] = True
        yield _to_record_batch(np.flatnonzero(seen), total[seen])

    vectors_df = df.select(
        _valid_vector_or_null(column, dimensions).alias("vector")
    ).dropna()
    sums_df = map_batches(
        map_batches(vectors_df, partial_sum, _MATRIX_ROW_SCHEMA).repartition("row"),
        merge_sums,
        _MATRIX_ROW_SCHEMA,
    )
    total = np.zeros(shape)
    collected = sums_df.toArrow()
    total[collected["row"].to_numpy()] = _to_matrix(
        collected["cells"].combine_chunks(), shape[1]
    )
    return total


def _covariance(
    df: DataFrame,
    column: str,
    dimensions: int,
    centre_fn: Callable[[np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the residual mean and population covariance of the vectors after applying `centre_fn`."""

    def compute_gram_matrix(vectors: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(vectors)), centre_fn(vectors)])
        return augmented.T @ augmented

    moments = _sum_batch_matrices(df, column, dimensions, compute_gram_matrix)
    moments /= max(moments[0, 0], 1)
    return moments[0, 1:], moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])


def fit_whitening(
    df: DataFrame, n_components: int, column: str = "embedding"
) -> Whitening:
    """Fit up to `n_components` components to all vectors in the numeric array `column`. Scans `df` three times.

    Vectors that are null, empty, or contain a null or non-finite entry are excluded. If lengths differ, only vectors
    of the most common length are used, with ties going to the longer. Rows are not deduplicated. There are fewer
    components if the data has lower rank, and none for a single vector or empty input. Components with
    equal variance form an arbitrary orthonormal basis of their eigenspace.
    """
    lengths_df = (
        df.filter(is_valid_vector(column))
        .select(F.size(column).alias("length"))
        .groupBy("length")
        .count()
    )
    dimensions, count = lengths_df.orderBy(
        F.desc("count"), F.desc("length")
    ).first() or (0, 0)
    if not count:
        return Whitening(
            0, np.zeros(0), np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0
        )

    (origin,) = (
        _sum_batch_matrices(
            df, column, dimensions, lambda vectors: vectors.sum(axis=0, keepdims=True)
        )
        / count
    )
    offset, covariance = _covariance(
        df, column, dimensions, lambda vectors: vectors - origin
    )
    variances, components = leading_eigenpairs(
        covariance, n_components, NEGLIGIBLE_VARIANCE
    )
    return Whitening(
        count, origin, offset, variances, components, float(np.trace(covariance))
    )


def whiten(df: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Add or replace the array column `whitened`, keeping all rows. It is null for invalid or wrong-length vectors."""
    if not model.rows:
        return df.withColumn("whitened", F.lit(None).cast("array<double>"))
    prepare_workers(df.sparkSession)
    model_bc = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        null_mask = vectors.is_null().to_numpy(zero_copy_only=False)
        projected = model_bc.value.project(
            _to_matrix(vectors, model_bc.value.dimensions)
        )
        return _to_list_array(projected).take(
            pa.array(np.cumsum(~null_mask) - 1, mask=null_mask)
        )

    # Mark the UDF nondeterministic so the optimiser does not inline it into every filter and column that uses it.
    return df.withColumn(
        "whitened",
        project.asNondeterministic()(_valid_vector_or_null(column, model.dimensions)),
    )


def identity_error(df: DataFrame, model: Whitening, column: str = "embedding") -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity; 0 without components.

    On the training data this measures rounding error. On newer data it measures drift.
    """
    if not len(model.variances):
        return 0.0
    _, covariance = _covariance(df, column, model.dimensions, model.project)
    return float(np.abs(covariance - np.eye(len(covariance))).max())
