"""Reference implementations of the estimators, using dense matrices with one dummy per entity."""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd


@dataclass
class DenseFit:
    terms: list[str]
    estimates: np.ndarray
    covariance: np.ndarray
    residuals: np.ndarray
    df: int

    @property
    def rss(self) -> float:
        return float(self.residuals @ self.residuals)

    @property
    def errors(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariance))

    def coefficient_rows(self) -> list[tuple]:
        return [
            (term, b, se, b / se, f_tail((b / se) ** 2, 1, self.df), self.df)
            for term, b, se in zip(self.terms, self.estimates, self.errors, strict=True)
        ]


def fit_ols(x: np.ndarray, y: np.ndarray, terms: list[str]) -> DenseFit:
    """Fit ordinary least squares, reporting only the first ``len(terms)`` coefficients."""
    xtx_inv = np.linalg.inv(x.T @ x)
    coefficients = xtx_inv @ (x.T @ y)
    residuals = y - x @ coefficients
    df = len(y) - x.shape[1]
    k = len(terms)
    variance = residuals @ residuals / max(df, 1)
    return DenseFit(terms, coefficients[:k], variance * xtx_inv[:k, :k], residuals, df)


def demean(panel: pd.DataFrame, columns: list[str]) -> np.ndarray:
    return (
        panel[columns] - panel.groupby("mun_key")[columns].transform("mean")
    ).to_numpy(float)


def fit_lsdv(panel: pd.DataFrame, regressors: list[str]) -> DenseFit:
    """Fit a fixed-effects model with entity dummies, dropping collinear regressors."""
    selected = []
    for name in regressors:
        if np.linalg.matrix_rank(demean(panel, [*selected, name]), tol=1e-9) > len(
            selected
        ):
            selected.append(name)
    x = np.hstack(
        [panel[selected].to_numpy(float), pd.get_dummies(panel.mun_key).to_numpy(float)]
    )
    return fit_ols(x, panel.loyalty_adj.to_numpy(float), selected)


def add_year_dummies(panel: pd.DataFrame) -> tuple[pd.DataFrame, list[str]]:
    dummies = pd.get_dummies(
        panel.fiscal_year, prefix="year", drop_first=True, dtype=float
    )
    return panel.join(dummies), list(dummies)


def fit_random_effects(panel: pd.DataFrame, within: DenseFit) -> tuple[tuple, DenseFit]:
    """Return the Swamy-Arora variance components and the OLS fit on quasi-demeaned data."""
    columns = ["one", *within.terms, "loyalty_adj"]
    panel = panel.assign(one=1.0)
    means = panel.groupby("mun_key")[columns].transform("mean").to_numpy(float)
    group_sizes = panel.groupby("mun_key").one.transform("size").to_numpy()
    x = means[:, :-1]
    sigma2_e = within.rss / within.df
    between = fit_ols(x, means[:, -1], [])
    excess_rss = between.rss - (panel.mun_key.nunique() - x.shape[1]) * sigma2_e
    trace = np.trace(np.linalg.solve(x.T @ x, (x.T * group_sizes) @ x))
    sigma2_u = max(0.0, excess_rss / (len(panel) - trace))
    theta = 1 - np.sqrt(sigma2_e / (sigma2_e + group_sizes * sigma2_u))
    z = panel[columns].to_numpy(float) - theta[:, None] * means
    fit = fit_ols(z[:, :-1], z[:, -1], ["intercept", *within.terms])
    return (sigma2_e, sigma2_u, theta.min(), theta.max()), fit


def fit_difference_gmm(
    panel: pd.DataFrame, regressors: list[str]
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return one-step Arellano-Bond estimates, clustered standard errors and the equation count."""
    keys = zip(panel.mun_key, panel.fiscal_year, strict=True)
    obs = dict(
        zip(keys, panel[["loyalty_adj", *regressors]].to_numpy(float), strict=True)
    )
    sample_keys = [(e, t) for e, t in obs if (e, t - 1) in obs and (e, t - 2) in obs]
    years = sorted(set(panel.fiscal_year))
    instrument_pairs = [(t, s) for t in years for s in years if s <= t - 2]
    diffs, lagged_diffs = (
        np.array([obs[e, t - k] - obs[e, t - k - 1] for e, t in sample_keys])
        for k in (0, 1)
    )
    levels = [
        [obs.get((e, s), [0])[0] * (t == year) for year, s in instrument_pairs]
        for e, t in sample_keys
    ]
    y = diffs[:, 0]
    x = np.hstack([lagged_diffs[:, :1], diffs[:, 1:]])
    z = np.hstack([diffs[:, 1:], levels])
    entity, year = map(np.array, zip(*sample_keys, strict=True))
    same_entity = entity[:, None] == entity
    h = 2 * np.eye(len(sample_keys)) - same_entity * (abs(year[:, None] - year) == 1)
    weighted = x.T @ z @ np.linalg.pinv(z.T @ h @ z, rcond=1e-12) @ z.T
    influence = np.linalg.solve(weighted @ x, weighted)
    residuals = y - x @ (influence @ y)
    covariance = (
        influence @ (same_entity * np.outer(residuals, residuals)) @ influence.T
    )
    return influence @ y, np.sqrt(np.diag(covariance)), len(sample_keys)


def _integrate_upper_tail(log_density, statistic: float) -> float:
    """Integrate a density's upper tail from ``statistic``, using Simpson's rule on a log scale."""
    u, step = np.linspace(
        math.log(statistic), math.log(statistic) + 60, 200_001, retstep=True
    )
    f = np.exp(log_density(np.exp(u)) + u)
    return float(step / 3 * (f[0] + f[-1] + 4 * f[1:-1:2].sum() + 2 * f[2:-1:2].sum()))


def f_tail(statistic: float, df1: int, df2: int) -> float:
    a, b = df1 / 2, df2 / 2
    log_normalizer = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(a / b)
    )
    return _integrate_upper_tail(
        lambda x: log_normalizer + (a - 1) * np.log(x) - (a + b) * np.log1p(a * x / b),
        statistic,
    )


def chi_squared_tail(statistic: float, df: int) -> float:
    log_normalizer = -df / 2 * math.log(2) - math.lgamma(df / 2)
    return _integrate_upper_tail(
        lambda x: log_normalizer + (df / 2 - 1) * np.log(x) - x / 2, statistic
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def area_under_curve(labels, scores) -> float:
    labels = np.asarray(labels)
    ranks = pd.Series(list(scores)).rank().to_numpy()
    n_pos = labels.sum()
    return (ranks[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )
