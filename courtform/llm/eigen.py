"""Eigendecomposition of a scatter matrix by pivoted Cholesky and one-sided Jacobi (Veselic and Hari, 1989).

Rotating the columns of a factor L leaves L L' unchanged. Once the columns are orthogonal, their directions
are its eigenvectors and their squared norms its eigenvalues. Unlike tridiagonal reduction, this preserves
the relative accuracy of small eigenvalues when the dimensions differ widely in scale.
"""

from collections.abc import Iterator

import numpy as np

# A dimension is treated as linearly dependent once its residual is at most this fraction of its original scatter.
RANK_TOLERANCE = 1e-12

_MAX_SWEEPS = 60


def pivoted_cholesky(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a lower triangular factor of shape (n, rank) and its row permutation."""
    permutation = np.arange(len(scatter))
    factor = np.zeros(scatter.shape)
    residual_diag = scatter.diagonal().copy()
    tolerances = RANK_TOLERANCE * scatter.diagonal()
    for step in range(len(scatter)):
        residual_diag[residual_diag <= tolerances[permutation]] = 0
        pivot = step + residual_diag[step:].argmax()
        if not residual_diag[pivot]:
            return factor[:, :step], permutation
        for array in (permutation, residual_diag, factor):
            array[[step, pivot]] = array[[pivot, step]]
        trailing = slice(step + 1, None)
        factor[step, step] = np.sqrt(residual_diag[step])
        residual_column = (
            scatter[permutation[trailing], permutation[step]]
            - factor[trailing, :step] @ factor[step, :step]
        )
        factor[trailing, step] = (
            residual_column / factor[step, step] * (residual_diag[trailing] > 0)
        )
        residual_diag[trailing] -= factor[trailing, step] ** 2
    return factor, permutation


def _round_robin_pairs(num_columns: int) -> Iterator[np.ndarray]:
    """Yield rounds of disjoint column pairs, covering every pair exactly once."""
    indices = np.arange(num_columns + num_columns % 2)
    for _ in range(len(indices) - 1):
        pairs = np.stack([indices, indices[::-1]])[:, : len(indices) // 2]
        yield pairs[:, pairs.max(axis=0) < num_columns]
        indices[1:] = np.roll(indices[1:], 1)


def one_sided_jacobi(factor: np.ndarray) -> np.ndarray:
    """Orthogonalize the factor's columns to working precision using pairwise Jacobi rotations."""
    columns = factor.T.copy()
    tolerance = 2 * np.sqrt(len(factor)) * np.finfo(float).eps
    for _ in range(_MAX_SWEEPS):
        num_rotations = 0
        for pairs in _round_robin_pairs(len(columns)):
            left, right = columns[pairs]
            norms = np.linalg.norm([left, right], axis=2)
            dot_products = np.vecdot(left, right)
            needs_rotation = np.abs(dot_products) > tolerance * norms[0] * norms[1]
            cotangent = (
                norms[1, needs_rotation] ** 2 - norms[0, needs_rotation] ** 2
            ) / (2 * dot_products[needs_rotation])
            tangent = (
                np.copysign(1, cotangent) / (np.abs(cotangent) + np.hypot(1, cotangent))
            )[:, None]
            left = left[needs_rotation]
            right = right[needs_rotation]
            columns[pairs[:, needs_rotation]] = np.stack(
                [left - tangent * right, right + tangent * left]
            ) / np.hypot(1, tangent)
            num_rotations += needs_rotation.sum()
        if not num_rotations:
            return columns.T
    raise ArithmeticError(f"The columns are not orthogonal after {_MAX_SWEEPS} sweeps")


def eigenpairs(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order and their unit eigenvectors as columns.

    Signs are chosen so that each eigenvector's largest-magnitude entry is positive.
    """
    factor, permutation = pivoted_cholesky(scatter)
    rotated = one_sided_jacobi(factor)[np.argsort(permutation)]
    norms = np.linalg.norm(rotated, axis=0)
    signs = np.where(
        rotated.max(axis=0, initial=0) >= -rotated.min(axis=0, initial=0), 1, -1
    )
    descending_order = np.argsort(-norms, kind="stable")
    return norms[descending_order] ** 2, (rotated * signs / norms)[:, descending_order]
