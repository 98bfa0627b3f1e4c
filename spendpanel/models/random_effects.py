"""The random-effects estimator and the Hausman test of random versus fixed effects.

Variance components follow Swamy and Arora (1972) in the form that Baltagi and Chang (1994) give
for unbalanced panels.
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendpanel.functions.distributions import chi_squared_upper_tail
from spendpanel.models.fixed_effects import WithinFit
from spendpanel.models.least_squares import (
    TOLERANCE,
    find_independent_columns,
    solve_least_squares,
)
from spendpanel.models.panel import PanelMoments
from spendpanel.runtime import create_report_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RandomEffectsFit:
    """A random-effects fit on the regressors retained by the within fit."""

    within: WithinFit
    sigma2_u: float
    thetas: list[float]
    intercept: float
    intercept_std_error: float
    slopes: np.ndarray
    covariance: np.ndarray


def fit_random_effects(
    moments: PanelMoments, within_fit: WithinFit
) -> RandomEffectsFit | None:
    """Fit random effects by feasible GLS. On failure, log the reason and return ``None``."""
    sigma2_e = within_fit.error_variance
    sigma2_u = _estimate_entity_variance(moments, within_fit)
    if sigma2_u is None:
        log.warning(
            "cannot fit random effects: the variance components are not determined"
        )
        return None

    def gls_weight(n_periods: int) -> float:
        return sigma2_e / (sigma2_e + n_periods * sigma2_u)

    variables = within_fit.model.variables
    total_weight, grand_mean, between_gram = moments.between(variables, gls_weight)
    solution = solve_least_squares(moments.within(variables) + between_gram)
    if len(solution.kept) < len(within_fit.terms):
        log.warning(
            "cannot fit random effects: the transformed regressors are collinear"
        )
        return None
    variance = solution.rss / (moments.n_rows - len(within_fit.terms) - 1)
    x_means = grand_mean[:-1]
    return RandomEffectsFit(
        within=within_fit,
        sigma2_u=sigma2_u,
        thetas=[
            1 - math.sqrt(gls_weight(group.n_periods)) for group in moments.cohorts
        ],
        intercept=grand_mean[-1] - x_means @ solution.estimates,
        intercept_std_error=math.sqrt(
            variance * (1 / total_weight + x_means @ solution.inverse @ x_means)
        ),
        slopes=solution.estimates,
        covariance=variance * solution.inverse,
    )


def _estimate_entity_variance(
    moments: PanelMoments, within_fit: WithinFit
) -> float | None:
    """Estimate the entity variance from the between regression's RSS net of idiosyncratic error."""
    n_terms = len(within_fit.terms)
    variables = within_fit.model.variables
    if (
        within_fit.df_residual < 1
        or moments.n_entities < n_terms + 2
        or within_fit.rss == 0
    ):
        return None
    n_rows, grand_mean, between_gram = moments.between(variables)
    total_squares = np.diag(between_gram + moments.within(variables))
    if len(find_independent_columns(between_gram[:-1, :-1], total_squares)) < n_terms:
        return None
    between_fit = solve_least_squares(between_gram)
    total_weight, weighted_mean, weighted_gram = moments.between(
        within_fit.terms, weight=float
    )
    shift = weighted_mean - grand_mean[:-1]
    trace = total_weight / n_rows + np.trace(
        between_fit.inverse @ (weighted_gram + total_weight * np.outer(shift, shift))
    )
    idiosyncratic_ss = (moments.n_entities - n_terms - 1) * within_fit.error_variance
    return max(0.0, float((between_fit.rss - idiosyncratic_ss) / (n_rows - trace)))


def variance_table(spark: SparkSession, fit: RandomEffectsFit | None) -> DataFrame:
    """Return both variance components and the range of the quasi-demeaning factor theta."""
    rows = []
    if fit:
        rows.append(
            (fit.within.error_variance, fit.sigma2_u, min(fit.thetas), max(fit.thetas))
        )
    schema = "sigma2_e double, sigma2_u double, theta_min double, theta_max double"
    return create_report_df(spark, rows, schema)


def random_coefficient_table(
    spark: SparkSession, fit: RandomEffectsFit | None
) -> DataFrame:
    """Return the estimate and classical standard error of the intercept and each slope."""
    rows = []
    if fit:
        rows.append(("intercept", fit.intercept, fit.intercept_std_error))
        rows += zip(
            fit.within.terms, fit.slopes, np.sqrt(np.diag(fit.covariance)), strict=True
        )
    return create_report_df(
        spark, rows, "term string, estimate double, std_error double"
    )


def compute_hausman_statistic(fit: RandomEffectsFit) -> tuple[float, int, bool] | None:
    """Compute the Hausman statistic as ``(chi_squared, degrees_of_freedom, positive_definite)``.

    The flag describes the covariance difference. Returns ``None`` if that difference is singular
    or there are no slopes.
    """
    if not fit.within.terms:
        return None
    scale = fit.within.std_errors
    coef_diff = (fit.within.estimates - fit.slopes) / scale
    cov_diff = (fit.within.covariance - fit.covariance) / np.outer(scale, scale)
    eigenvalues = np.linalg.eigvalsh(cov_diff)
    if np.abs(eigenvalues).min() <= TOLERANCE:
        return None
    return (
        abs(coef_diff @ np.linalg.solve(cov_diff, coef_diff)),
        len(coef_diff),
        bool(eigenvalues.min() > 0),
    )


def get_skip_reasons(
    moments: PanelMoments, within_fit: WithinFit, fit: RandomEffectsFit | None
) -> dict[str, str]:
    """Return the skip reasons for the ``random`` model and the ``hausman`` test, if any."""
    if fit is None:
        is_identified = _estimate_entity_variance(moments, within_fit) is not None
        reason = (
            "regressors collinear"
            if is_identified
            else "variance components not determined"
        )
        return {"random": reason, "hausman": "no random-effects fit"}
    if compute_hausman_statistic(fit) is None:
        return {
            "hausman": (
                "covariance difference singular" if within_fit.terms else "no slopes"
            )
        }
    return {}


def build_hausman_table(spark: SparkSession, fit: RandomEffectsFit | None) -> DataFrame:
    """Run the Hausman (1978) test comparing the fixed- and random-effects slopes."""
    result = fit and compute_hausman_statistic(fit)
    if fit and not result:
        log.warning(
            "cannot run the Hausman test: the covariance difference is singular"
        )
    rows = [result] if result else []
    hausman_df = create_report_df(
        spark, rows, "chi_squared double, df int, positive_definite boolean"
    )
    p_value = chi_squared_upper_tail(col("chi_squared"), col("df"))
    return hausman_df.select(
        "chi_squared", "df", p_value.alias("p_value"), "positive_definite"
    )
