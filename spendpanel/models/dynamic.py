"""Dynamic panel model with a lagged response (Arellano and Bond, 1991).

Demeaning would bias the coefficient on the lagged response. First differencing removes the entity
effects instead, and response levels lagged two or more periods instrument the lagged difference.

Each pair of periods is a separate instrument, so each equation is stored as a sparse vector. Spark
sums their cross products in one pass and the per-entity scores in a second. The size of these
aggregates depends only on the number of periods.
"""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    collect_list,
    expr,
    lit,
    struct,
)

from spendpanel.models.least_squares import (
    TOLERANCE,
    to_cross_product_matrix,
    cross_products,
    find_independent_columns,
    invert_with_scaling,
)
from spendpanel.models.panel import PanelModel, periods
from spendpanel.runtime import materialize, create_report_df

log = logging.getLogger(__name__)

# Vector layout: the differenced response, its lag, the differenced regressors, then lagged levels.
_RESPONSE, _LAG, _FIRST_INSTRUMENT = 0, 1, 2


@dataclass(frozen=True)
class DynamicFit:
    """Estimates for the lagged response and the regressors; empty if any term is unidentified."""

    terms: tuple[str, ...]
    estimates: np.ndarray
    covariance: np.ndarray
    n_equations: int


def fit_dynamic(df: DataFrame, model: PanelModel, lag_name: str) -> DynamicFit:
    """Fit one-step difference GMM with no intercept and standard errors clustered by entity.

    Each equation requires three consecutive periods, and the regressors are their own instruments.
    ``df`` is scanned twice. If the model cannot be fitted, log a warning and return an empty fit.
    """
    terms = (lag_name, *model.regressors)
    equations = materialize(_build_equations(df, model))
    n_equations = equations.count()
    empty_fit = DynamicFit((), np.empty(0), np.empty((0, 0)), n_equations)
    if not n_equations:
        log.warning(
            "cannot fit %s on its lag: no three consecutive periods", model.response
        )
        return empty_fit

    indices, gram, lagged_cross = _sum_cross_products(equations)
    slopes = slice(_LAG, _LAG + len(terms))
    instruments = slice(_FIRST_INSTRUMENT, None)
    weights = _pseudo_inverse(
        (2 * gram - lagged_cross - lagged_cross.T)[instruments, instruments]
    )
    weighted_cross = gram[slopes, instruments] @ weights
    normal_matrix = weighted_cross @ gram[instruments, slopes]
    identified = find_independent_columns(normal_matrix, np.diag(gram)[slopes])
    if len(identified) < len(terms):
        unidentified = ", ".join(
            term for i, term in enumerate(terms) if i not in identified
        )
        log.warning(
            "cannot fit %s on its lag: %s not identified", model.response, unidentified
        )
        return empty_fit

    influence = invert_with_scaling(normal_matrix) @ weighted_cross
    estimates = influence @ gram[instruments, _RESPONSE]
    covariance = _sandwich_covariance(
        equations, estimates, indices[instruments], influence
    )
    return DynamicFit(terms, estimates, covariance, n_equations)


def dynamic_coefficient_table(spark: SparkSession, fit: DynamicFit) -> DataFrame:
    """Return each term's estimate and sandwich standard error, with the number of equations."""
    rows = zip(fit.terms, fit.estimates, np.sqrt(np.diag(fit.covariance)), strict=True)
    table = create_report_df(
        spark, rows, "term string, estimate double, std_error double"
    )
    return table.withColumn("n_equations", lit(fit.n_equations).cast("bigint"))


def _build_equations(df: DataFrame, model: PanelModel) -> DataFrame:
    """Return each equation's ``entity``, ``vector`` and previous-period vector (``before``)."""
    window = Window.partitionBy(model.entity).orderBy(model.time)
    time = F.col(model.time).cast("long")
    response = F.col(model.response).cast("double")
    rank = array_position(lit(periods(df, model.time)).cast("array<long>"), time) - 1
    lag1, lag2 = (F.lag(response, offset).over(window) for offset in (1, 2))
    regressors = [F.col(name).cast("double") for name in model.regressors]
    diffs = [response - lag1, lag1 - lag2]
    diffs += [regressor - F.lag(regressor).over(window) for regressor in regressors]
    levels = collect_list(struct(rank.alias("rank"), response.alias("value")))
    differenced = df.select(
        F.col(model.entity).alias("entity"),
        time.alias("time"),
        rank.alias("rank"),
        array(*diffs).alias("changes"),
        levels.over(window.rowsBetween(Window.unboundedPreceding, -2)).alias("levels"),
        (F.lag(time, 2).over(window) == time - 2).alias("unbroken"),
    )
    vector_expr = f"""IF(unbroken, concat(
        transform(changes, (value, place) -> named_struct('place', place, 'value', value)),
        transform(levels, level -> named_struct(
            'place', int({len(diffs)} + rank * (rank - 1) DIV 2 + level.rank),
            'value', level.value))), NULL)"""
    prev_vector = F.lag("vector").over(Window.partitionBy("entity").orderBy("time"))
    vectors = differenced.withColumn("vector", expr(vector_expr))
    return vectors.select("entity", "vector", prev_vector.alias("before")).filter(
        "vector IS NOT NULL"
    )


def _sum_cross_products(
    equations: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vector indices in use and the summed outer products at lags 0 and 1."""
    sums = (
        equations.selectExpr(
            "vector", "posexplode(array(vector, before)) AS (lag, other)"
        )
        .selectExpr("lag", "other", "inline(vector) AS (row, left_value)")
        .selectExpr("lag", "row", "left_value", "inline(other) AS (col, right_value)")
        .groupBy("lag", "row", "col")
        .agg(expr("sum(left_value * right_value)"))
        .toArrow()
    )
    lag, row, col, total = (column.to_numpy() for column in sums.columns)
    indices = np.unique(row)
    matrices = np.zeros((2, len(indices), len(indices)))
    matrices[lag, np.searchsorted(indices, row), np.searchsorted(indices, col)] = total
    return indices, *matrices


def _pseudo_inverse(matrix: np.ndarray) -> np.ndarray:
    """Compute a generalized inverse after scaling the matrix to a unit diagonal.

    The estimates do not depend on which generalized inverse is used.
    """
    norms = np.sqrt(np.where(np.diag(matrix) > 0, np.diag(matrix), 1))
    scale = np.outer(norms, norms)
    return np.linalg.pinv(matrix / scale, rcond=TOLERANCE, hermitian=True) / scale


def _sandwich_covariance(
    equations: DataFrame,
    estimates: np.ndarray,
    instrument_indices: np.ndarray,
    influence: np.ndarray,
) -> np.ndarray:
    """Compute the cluster-robust covariance from outer products of per-entity influence scores."""
    fitted = " + ".join(
        f"{float(estimate)!r}D * vector[{i}].value"
        for i, estimate in enumerate(estimates, _LAG)
    )
    # Small enough to broadcast: one row per pair of periods, and ``periods`` caps the period count.
    influence_df = create_report_df(
        equations.sparkSession,
        zip(instrument_indices.tolist(), influence.T.tolist(), strict=True),
        "place int, effect array<double>",
    )
    score_cols = [f"score_{k}" for k in range(len(estimates))]
    scores = (
        equations.selectExpr(
            "entity", f"vector[0].value - ({fitted}) AS e", "inline(vector)"
        )
        .join(broadcast(influence_df), "place")
        .groupBy("entity")
        .agg(
            *(
                expr(f"sum(e * value * effect[{k}]) AS {name}")
                for k, name in enumerate(score_cols)
            )
        )
    )
    return to_cross_product_matrix(
        scores.agg(*cross_products(score_cols)).first(), len(score_cols)
    )
