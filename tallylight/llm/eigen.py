"""Compute the leading eigenpairs of a symmetric matrix without a full eigendecomposition.

Householder reflections reduce the matrix to tridiagonal form, Sturm bisection finds its largest eigenvalues, and
inverse iteration finds the corresponding eigenvectors (Golub and Van Loan, Matrix Computations, ch. 8).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPSILON = np.finfo(float).eps
# Eigenvalues within this gap, relative to the matrix norm, form a cluster whose eigenvectors are reorthogonalised.
CLUSTER_GAP = 1e-3
# With a shift accurate to machine precision, one solve is nearly enough. The rest refine vectors within clusters.
INVERSE_ITERATIONS = 4


@dataclass(frozen=True)
class Tridiagonal:
    """A symmetric tridiagonal matrix, stored as its main diagonal (`diagonal`) and off-diagonal (`beside`)."""

    diagonal: np.ndarray
    beside: np.ndarray

    @property
    def norm(self) -> float:
        """An upper bound on the magnitude of every eigenvalue."""
        return float(
            np.abs(self.diagonal).max() + 2 * np.abs(self.beside).max(initial=0)
        )

    def count_below(self, shifts: np.ndarray) -> np.ndarray:
        """Return the number of eigenvalues below each shift by counting negative pivots (the Sturm count)."""
        min_pivot = np.finfo(float).tiny * max(1.0, self.norm**2)
        counts = np.zeros(len(shifts), int)
        pivots = np.ones(len(shifts))
        for diag_entry, off_diag_squared in zip(
            self.diagonal, np.r_[0, self.beside**2]
        ):
            pivots = diag_entry - shifts - off_diag_squared / pivots
            pivots[np.abs(pivots) < min_pivot] = -min_pivot
            counts += pivots < 0
        return counts

    def largest_eigenvalues(self, count: int) -> np.ndarray:
        """Return the `count` largest eigenvalues in descending order, using vectorised bisection."""
        indices = len(self.diagonal) - 1 - np.arange(count)
        low = np.full(count, -2 * self.norm)
        high = np.full(count, 2 * self.norm)
        # Bisect enough times to shrink the interval below the rounding error of the matrix itself.
        for _ in range(np.finfo(float).nmant + 12):
            middle = (low + high) / 2
            is_above = self.count_below(middle) > indices
            low = np.where(is_above, low, middle)
            high = np.where(is_above, middle, high)
        return (low + high) / 2

    def solve(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve (matrix - shift * I) x = rhs with partial pivoting, clamping tiny pivots as it may be singular."""
        size = len(self.diagonal)
        min_pivot = EPSILON * self.norm
        shifted = self.diagonal - shift
        off_diag = np.r_[self.beside, 0]
        # Each row stores three entries starting at the diagonal, followed by its right-hand side.
        upper = np.zeros((size, 4))
        pivot_row = np.array([shifted[0], off_diag[0], 0, rhs[0]])
        for i in range(1, size + 1):
            next_row = (
                np.array([off_diag[i - 1], shifted[i], off_diag[i], rhs[i]])
                if i < size
                else np.zeros(4)
            )
            if abs(next_row[0]) > abs(pivot_row[0]):
                pivot_row, next_row = next_row, pivot_row
            pivot_row[0] = np.copysign(max(abs(pivot_row[0]), min_pivot), pivot_row[0])
            upper[i - 1], next_row = (
                pivot_row,
                next_row - next_row[0] / pivot_row[0] * pivot_row,
            )
            pivot_row = np.array([next_row[1], next_row[2], 0, next_row[3]])

        solution = np.zeros(size + 2)
        for i in reversed(range(size)):
            solution[i] = (
                upper[i, 3] - upper[i, 1:3] @ solution[i + 1 : i + 3]
            ) / upper[i, 0]
        return solution[:size]

    def eigenvectors(self, values: np.ndarray) -> np.ndarray:
        """Return orthonormal eigenvectors as columns, using inverse iteration. `values` must be in descending order."""
        vectors = np.random.default_rng(0).standard_normal(
            (len(self.diagonal), len(values))
        )
        cluster_start = 0
        for i, value in enumerate(values):
            if i and values[i - 1] - value > CLUSTER_GAP * self.norm:
                cluster_start = i
            vector = vectors[:, i]
            cluster_basis = vectors[:, cluster_start:i]
            for _ in range(INVERSE_ITERATIONS):
                vector = self.solve(value, vector)
                vector /= np.abs(vector).max()
                # A second Gram-Schmidt pass removes the rounding error left by the first.
                for _ in range(2):
                    vector -= cluster_basis @ (cluster_basis.T @ vector)
                vector /= np.linalg.norm(vector)
            vectors[:, i] = vector
        return vectors


def tridiagonalise(matrix: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return a similar tridiagonal matrix and the unit Householder vectors used in the reduction."""
    work, reflectors = matrix.astype(float), []
    for column in range(len(work) - 2):
        subcolumn = work[column + 1 :, column]
        submatrix = work[column + 1 :, column + 1 :]
        if not np.linalg.norm(subcolumn[1:]) > EPSILON**2:
            continue
        reflector = subcolumn.copy()
        subcolumn[0] = -np.copysign(np.linalg.norm(reflector), reflector[0])
        reflector[0] -= subcolumn[0]
        reflector /= np.linalg.norm(reflector)
        update = submatrix @ reflector
        update -= (reflector @ update) * reflector
        submatrix -= (
            2 * np.column_stack([reflector, update]) @ np.vstack([update, reflector])
        )
        reflectors.append(reflector)
    return Tridiagonal(np.diag(work).copy(), np.diag(work, -1).copy()), reflectors


def leading_eigenpairs(
    matrix: np.ndarray, count: int, min_ratio: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `count` of the largest eigenvalues of a covariance matrix, and their unit eigenvectors as columns.

    Only eigenvalues above `min_ratio` times the largest are kept. Each vector's largest-magnitude entry is positive.
    """
    scale = np.abs(matrix).max(initial=0)
    if not scale or not count:
        return np.zeros(0), np.zeros((len(matrix), 0))
    tridiagonal, reflectors = tridiagonalise(matrix / scale)
    values = tridiagonal.largest_eigenvalues(min(count, len(matrix)))
    values = values[values > min_ratio * values[0]]
    vectors = tridiagonal.eigenvectors(values)
    for reflector in reversed(reflectors):
        trailing_rows = vectors[-len(reflector) :]
        trailing_rows -= 2 * np.outer(reflector, reflector @ trailing_rows)
    return values * scale, vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))]
    )
