"""The within estimator: least squares with a separate intercept for every entity."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from spendpanel.functions.distributions import f_upper_tail, t_two_sided_p_value
from spendpanel.models.least_squares import solve_least_squares, weighted_sum
from spendpanel.models.panel import (
    PanelModel,
    PanelMoments,
    demean,
    get_demeaned_column_names,
)
from spendpanel.operators.ranking import compute_exact_quantiles
from spendpanel.runtime import materialize, create_report_df

log = logging.getLogger(__name__)

RESIDUAL_QUANTILES = {
    "resid_min": 0.0,
    "resid_q1": 0.25,
    "resid_median": 0.5,
    "resid_q3": 0.75,
    "resid_max": 1.0,
}


@dataclass(frozen=True)
class WithinFit:
    """A fixed-effects fit. ``model`` lists the retained regressors (none if too few rows)."""

    model: PanelModel
    dropped: tuple[str, ...]
    estimates: np.ndarray
    inverse: np.ndarray
    n_rows: int
    n_entities: int
    df_residual: int
    tss: float
    rss: float

    @property
    def terms(self) -> tuple[str, ...]:
        """The regressors that have an estimate."""
        return self.model.regressors

    @property
    def error_variance(self) -> float:
        """The residual sum of squares divided by the residual degrees of freedom."""
        return self.rss / max(self.df_residual, 1)

    @property
    def covariance(self) -> np.ndarray:
        """The classical covariance matrix of the estimates."""
        return self.error_variance * self.inverse

    @property
    def std_errors(self) -> np.ndarray:
        """The classical standard errors."""
        return np.sqrt(np.diag(self.covariance))

    def residual(self) -> Column:
        """Return a column expression for the residual of each demeaned row."""
        return weighted_sum(
            [*-self.estimates, 1.0], get_demeaned_column_names(self.model.variables)
        )


def fit_within(
    moments: PanelMoments, regressors: Sequence[str] | None = None
) -> WithinFit:
    """Fit the model on all or a subset of its regressors, logging dropped terms and failures."""
    model = moments.model if regressors is None else moments.model.using(regressors)
    gram = moments.within(model.variables)
    solution = solve_least_squares(gram)
    retained = [model.regressors[i] for i in solution.kept]
    df_residual = moments.n_rows - moments.n_entities - len(retained)
    dropped = tuple(name for name in model.regressors if name not in retained)
    if df_residual < 1:
        log.warning(
            "cannot fit %s on %s: too few rows", model.response, model.regressors
        )
        retained, solution = [], solve_least_squares(gram[-1:, -1:])
    elif dropped:
        log.warning(
            "dropped as collinear in the fit of %s: %s",
            model.response,
            ", ".join(dropped),
        )
    return WithinFit(
        model=model.using(retained),
        dropped=dropped,
        estimates=solution.estimates,
        inverse=solution.inverse,
        n_rows=moments.n_rows,
        n_entities=moments.n_entities,
        df_residual=df_residual,
        tss=float(gram[-1, -1]),
        rss=solution.rss,
    )


def coefficient_table(spark: SparkSession, fit: WithinFit) -> DataFrame:
    """Return each term's estimate, classical standard error, t-value and two-sided p-value."""
    rows = zip(fit.terms, fit.estimates, fit.std_errors, strict=True)
    t_value = try_divide("estimate", "std_error")
    df_residual = lit(fit.df_residual).cast("bigint")
    p_value = t_two_sided_p_value(t_value, df_residual)
    coef_df = create_report_df(
        spark, rows, "term string, estimate double, std_error double"
    )
    return coef_df.withColumns(
        {"t_value": t_value, "p_value": p_value, "df_residual": df_residual}
    )


def score(panel_df: DataFrame, fit: WithinFit) -> DataFrame:
    """Return each row's entity ``effect``, ``fitted`` value and ``residual``.

    The result is empty if the fit has no terms.
    """
    model = fit.model
    effect = weighted_sum(
        [*-fit.estimates, 1.0], [f"mean_{name}" for name in model.variables]
    )
    scored_df = demean(panel_df, [model.entity], model.variables).select(
        model.entity,
        model.time,
        effect.alias("effect"),
        (col(model.response) - fit.residual()).alias("fitted"),
        fit.residual().alias("residual"),
    )
    return scored_df.filter(lit(bool(fit.terms)))


def goodness_of_fit(panel_df: DataFrame, fits: Mapping[str, WithinFit]) -> DataFrame:
    """Compute R-squared, the overall F-test and residual quartiles for fits on the same panel."""
    totals_df = create_report_df(
        panel_df.sparkSession,
        [
            (
                name,
                fit.n_rows,
                fit.n_entities,
                fit.df_residual,
                fit.tss,
                fit.rss,
                len(fit.terms),
            )
            for name, fit in fits.items()
            if fit.terms
        ],
        "model string, n_rows bigint, n_entities bigint, df_residual bigint,"
        " tss double, rss double, n_terms int",
    )
    stats_df = totals_df.selectExpr(
        "*",
        "1 - try_divide(rss, tss) AS r_squared",
        "1 - try_divide(rss, tss) * (n_rows - 1) / df_residual AS adj_r_squared",
        "try_divide((tss - rss) / n_terms, rss / df_residual) AS f_statistic",
    ).withColumn(
        "f_p_value", f_upper_tail(*map(col, ("f_statistic", "n_terms", "df_residual")))
    )
    residual_cols = (fit.residual().alias(name) for name, fit in fits.items())
    scored_df = _demean_for_fits(panel_df, fits).select(
        _get_entity_column(fits), *residual_cols
    )
    residuals_df = scored_df.unpivot(
        _get_entity_column(fits), list(fits), "model", "residual"
    )
    quartiles_df = compute_exact_quantiles(
        residuals_df, ["model"], "residual", RESIDUAL_QUANTILES
    )
    return stats_df.drop("n_terms").join(quartiles_df, "model")


def clustered_standard_errors(
    panel_df: DataFrame, fits: Mapping[str, WithinFit]
) -> DataFrame:
    """Compute cluster-robust standard errors, clustered by entity (Arellano, 1987).

    The diagonal of the sandwich matrix is the sum over entities of their squared influence on each
    estimate, so only one sum per term is needed. No small-sample correction is applied.
    """
    term_rows, influences = [], []
    for name, fit in fits.items():
        for term_idx, term in enumerate(fit.terms):
            term_rows.append(
                (name, term, fit.estimates[term_idx], fit.std_errors[term_idx])
            )
            weight = weighted_sum(
                fit.inverse[term_idx], get_demeaned_column_names(fit.terms)
            )
            influences.append(
                F.sum(weight * fit.residual()).alias(f"pull_{len(influences)}")
            )
    std_errors = []
    if term_rows:
        influence_df = (
            _demean_for_fits(panel_df, fits)
            .groupBy(_get_entity_column(fits))
            .agg(*influences)
        )
        std_error_exprs = (
            f"sqrt(sum(pull_{i} * pull_{i}))" for i in range(len(influences))
        )
        std_errors = influence_df.selectExpr(*std_error_exprs).first()
    return create_report_df(
        panel_df.sparkSession,
        [
            (*row, std_error)
            for row, std_error in zip(term_rows, std_errors, strict=True)
        ],
        "model string, term string, estimate double, std_error double, clustered_std_error double",
    )


def run_effect_tests(
    spark: SparkSession,
    moments: PanelMoments,
    within_fit: WithinFit,
    two_way_fit: WithinFit,
) -> DataFrame:
    """Run F-tests for ``entity`` effects (vs. pooled OLS) and ``period`` effects (vs. one-way)."""
    comparisons = []
    if within_fit.df_residual >= 1:
        variables = within_fit.model.variables
        _, _, between_gram = moments.between(variables)
        pooled_fit = solve_least_squares(moments.within(variables) + between_gram)
        comparisons = [
            (
                "entity",
                pooled_fit.rss,
                moments.n_rows - len(pooled_fit.kept) - 1,
                within_fit,
            ),
            ("period", within_fit.rss, within_fit.df_residual, two_way_fit),
        ]
    rows = []
    for effect, restricted_rss, restricted_dof, full_fit in comparisons:
        df1 = restricted_dof - full_fit.df_residual
        df2 = full_fit.df_residual
        if df1 >= 1 and df2 >= 1 and full_fit.rss > 0:
            rss_reduction = max(restricted_rss - full_fit.rss, 0.0)
            rows.append(
                (effect, rss_reduction / df1 / full_fit.error_variance, df1, df2)
            )
    tests_df = create_report_df(
        spark, rows, "effect string, f_statistic double, df1 bigint, df2 bigint"
    )
    return tests_df.withColumn(
        "p_value", f_upper_tail(*map(col, ("f_statistic", "df1", "df2")))
    )


def _get_entity_column(fits: Mapping[str, WithinFit]) -> str:
    [entity_col] = {fit.model.entity for fit in fits.values()}
    return entity_col


def _demean_for_fits(panel_df: DataFrame, fits: Mapping[str, WithinFit]) -> DataFrame:
    """Demean all variables used by the fits, unless the demeaned columns already exist."""
    variables = dict.fromkeys(
        name for fit in fits.values() for name in fit.model.variables
    )
    if set(get_demeaned_column_names(variables)) <= set(panel_df.columns):
        return panel_df
    # Recomputation after executor loss could change a residual's low-order bits, and so its rank.
    return materialize(demean(panel_df, [_get_entity_column(fits)], list(variables)))
