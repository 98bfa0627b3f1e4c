"""Least squares from cross-product (Gram) matrices: one model in NumPy, or one per row in Spark."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr

# A column is collinear if earlier columns leave less than this fraction of its sum of squares
# unexplained.
TOLERANCE = 1e-11


def upper_triangle_indices(size: int) -> list[tuple[int, int]]:
    """Return the indices of the upper triangle of a square matrix, including the diagonal."""
    return list(combinations_with_replacement(range(size), 2))


def cell(i: int, j: int) -> str:
    """Return the column name for entry ``(i, j)`` of a symmetric matrix."""
    return f"cross_{min(i, j)}_{max(i, j)}"


def cells(size: int) -> list[str]:
    """Return the column names for the upper triangle of a symmetric matrix."""
    return [cell(*pair) for pair in upper_triangle_indices(size)]


def weighted_sum(weights: Sequence[float], columns: Sequence[str]) -> Column:
    """Return a column expression for the weighted sum of ``columns``."""
    pairs = zip(weights, columns, strict=True)
    return expr(
        " + ".join(
            ["0D", *(f"{float(weight)!r}D * `{name}`" for weight, name in pairs)]
        )
    )


def cross_products(columns: Sequence[str], weight: str | None = None) -> list[Column]:
    """Build aggregate expressions for the optionally weighted cross product of each column pair."""
    weight_prefix = f"`{weight}` * " if weight else ""
    return [
        expr(
            f"sum({weight_prefix}double(`{columns[i]}`) * `{columns[j]}`) AS {cell(i, j)}"
        )
        for i, j in upper_triangle_indices(len(columns))
    ]


def to_cross_product_matrix(row: Row, size: int) -> np.ndarray:
    """Convert a collected ``cross_products`` row to a matrix; all zeros if the input was empty."""
    values = row.asDict()
    return np.array(
        [[values[cell(i, j)] or 0.0 for j in range(size)] for i in range(size)]
    )


def find_independent_columns(
    gram: np.ndarray, scales: np.ndarray | None = None
) -> list[int]:
    """Return the indices of the columns that are linearly independent of earlier ones.

    The tolerance is relative to ``scales``, which defaults to each column's sum of squares.
    """
    scales = np.diag(gram) if scales is None else scales
    reduced, indices = gram, []
    for i in range(len(gram)):
        pivot = reduced[i, i]
        if pivot > TOLERANCE * scales[i]:
            indices.append(i)
            reduced = reduced - np.outer(reduced[i], reduced[i]) / pivot
    return indices


def invert_with_scaling(gram: np.ndarray) -> np.ndarray:
    """Invert a matrix, scaling it to unit diagonal so column units do not affect precision."""
    scale = np.sqrt(np.outer(np.diag(gram), np.diag(gram)))
    return np.linalg.inv(gram / scale) / scale


@dataclass(frozen=True)
class LeastSquaresFit:
    """A least squares fit. ``kept`` holds the indices of the retained regressors."""

    kept: list[int]
    estimates: np.ndarray
    inverse: np.ndarray
    rss: float


def solve_least_squares(gram: np.ndarray) -> LeastSquaresFit:
    """Regress the last column on the others, dropping those collinear with earlier ones."""
    retained = find_independent_columns(gram[:-1, :-1])
    inverse = invert_with_scaling(gram[np.ix_(retained, retained)])
    estimates = inverse @ gram[retained, -1]
    rss = float(gram[-1, -1] - estimates @ gram[retained, -1])
    return LeastSquaresFit(
        retained, estimates, inverse, rss if rss > TOLERANCE * gram[-1, -1] else 0.0
    )


def solve_least_squares_per_row(gram_df: DataFrame, n_regressors: int) -> DataFrame:
    """Solve each row of cross products like ``solve_least_squares``, using the sweep operator.

    Adds ``n_kept``, ``rss``, ``estimate_<i>`` and ``inverse_<i>`` (the diagonal of the inverse).
    The last two are null for a dropped regressor.
    """
    response_idx = n_regressors
    passthrough_cols = gram_df.drop(*cells(response_idx + 1)).columns
    swept_df = gram_df.selectExpr(
        "*",
        *(f"{TOLERANCE} * {cell(i, i)} AS floor_{i}" for i in range(response_idx + 1)),
    )
    for k in range(n_regressors):
        inv_pivot = f"IF({cell(k, k)} > floor_{k}, try_divide(1, {cell(k, k)}), 0)"
        updates = {}
        for i, j in upper_triangle_indices(response_idx + 1):
            if i == j == k:
                updates[cell(i, j)] = f"-{inv_pivot}"
            elif k in (i, j):
                updates[cell(i, j)] = f"{cell(i, j)} * {inv_pivot}"
            else:
                updates[cell(i, j)] = (
                    f"{cell(i, j)} - {cell(i, k)} * {cell(k, j)} * {inv_pivot}"
                )
        swept_df = swept_df.withColumns(
            {name: expr(update) for name, update in updates.items()}
        )
    is_retained = [f"{cell(i, i)} < 0" for i in range(n_regressors)]
    rss_col = cell(response_idx, response_idx)
    return swept_df.selectExpr(
        *passthrough_cols,
        *(
            f"IF({is_retained[i]}, {cell(i, response_idx)}, NULL) AS estimate_{i}"
            for i in range(n_regressors)
        ),
        *(
            f"IF({is_retained[i]}, -{cell(i, i)}, NULL) AS inverse_{i}"
            for i in range(n_regressors)
        ),
        " + ".join(["0", *(f"int({flag})" for flag in is_retained)]) + " AS n_kept",
        f"IF({rss_col} > floor_{response_idx}, {rss_col}, 0) AS rss",
    )
