"""Logistic regression for binary or fractional responses in [0, 1], using Newton's method.

MLlib's solvers stop silently when no finite maximum exists, and require collinear terms to be
removed beforehand. This solver detects and logs both cases, and runs one aggregation per iteration.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr

from spendpanel.models.least_squares import (
    to_cross_product_matrix,
    cross_products,
    find_independent_columns,
    invert_with_scaling,
    weighted_sum,
)

log = logging.getLogger(__name__)

MAX_STEPS = 100
# The fit has converged when the RMS change in the linear predictor is below this value. Newton's
# method converges quadratically, so the error remaining after that step is much smaller.
MIN_STEP_SIZE = 1e-6


@dataclass(frozen=True)
class LogisticFit:
    """The retained terms of a logistic regression and their coefficients."""

    terms: list[str]
    estimates: np.ndarray

    def probability(self) -> Column:
        """Return a column expression for each row's predicted probability."""
        return 1 / (1 + exp(-weighted_sum(self.estimates, self.terms)))


def fit_logistic(
    rows: DataFrame, response: str, terms: Sequence[str], penalty: float = 0.0
) -> LogisticFit | None:
    """Maximise the Bernoulli log-likelihood with an L2 penalty of ``penalty / 2 * ||beta||^2``.

    ``rows`` is scanned once per iteration and should be materialised. For an intercept, include a
    column of ones. Logs a warning and returns ``None`` if there is no finite maximum.
    """
    evaluate = partial(_compute_loss_and_derivatives, rows, response, penalty=penalty)
    n_rows, loss, neg_gradient, hessian = evaluate(terms, np.zeros(len(terms)))
    retained = find_independent_columns(hessian)
    if not retained:
        log.warning("cannot fit the logistic model of %s: there are no rows", response)
        return None
    if dropped := [name for i, name in enumerate(terms) if i not in retained]:
        log.warning(
            "dropped as collinear in the fit of %s: %s", response, ", ".join(dropped)
        )
    terms = [terms[i] for i in retained]
    hessian = hessian[np.ix_(retained, retained)]
    # With zero coefficients every row has weight 1/4, so this is the terms' mean cross product.
    mean_gram = 4 * hessian / max(n_rows, 1)

    estimates = np.zeros(len(terms))
    step = invert_with_scaling(hessian) @ neg_gradient[retained]
    for _ in range(MAX_STEPS):
        if step @ mean_gram @ step < MIN_STEP_SIZE**2:
            return LogisticFit(terms, estimates + step)
        _, new_loss, neg_gradient, hessian = evaluate(terms, estimates + step)
        if new_loss > loss * (1 + 1e-12):
            step = step / 2
        elif len(find_independent_columns(hessian)) < len(terms):
            break
        else:
            estimates = estimates + step
            loss = new_loss
            step = invert_with_scaling(hessian) @ neg_gradient
    log.warning(
        "the logistic fit of %s does not converge: it has no finite maximum", response
    )
    return None


def _compute_loss_and_derivatives(
    rows: DataFrame,
    response: str,
    terms: Sequence[str],
    estimates: np.ndarray,
    penalty: float,
) -> tuple[int, float, np.ndarray, np.ndarray]:
    """Compute the row count, loss, negative gradient and Hessian in a single pass."""
    # Compute both p and 1 - p directly so that neither rounds to 0 for extreme logits.
    scored_df = (
        rows.withColumn("_z", weighted_sum(estimates, terms))
        .withColumn("_y", col(response).cast("double"))
        .selectExpr("*", "1 / (1 + exp(-_z)) AS _p", "1 / (1 + exp(_z)) AS _q")
        .selectExpr("*", "_y * _q - (1 - _y) * _p AS _error", "_p * _q AS _weight")
    )
    sums = scored_df.select(
        expr("count(*) AS n_rows"),
        expr("sum(greatest(_z, 0) - _y * _z + log1p(exp(-abs(_z)))) AS loss"),
        *(
            expr(f"sum(_error * `{name}`) AS gradient_{i}")
            for i, name in enumerate(terms)
        ),
        *cross_products(terms, weight="_weight"),
    ).first()
    neg_gradient = np.array([sums[f"gradient_{i}"] or 0.0 for i in range(len(terms))])
    return (
        sums.n_rows,
        (sums.loss or 0.0) + penalty / 2 * estimates @ estimates,
        neg_gradient - penalty * estimates,
        to_cross_product_matrix(sums, len(terms)) + penalty * np.eye(len(terms)),
    )
