"""Fixed-effects residual diagnostics for the assumptions behind classical standard errors."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    expr,
    lag,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from spendpanel.functions.distributions import chi_squared_upper_tail
from spendpanel.models.fixed_effects import WithinFit
from spendpanel.models.least_squares import (
    to_cross_product_matrix,
    cell,
    upper_triangle_indices,
    solve_least_squares,
)
from spendpanel.models.panel import ROUNDING_TOLERANCE, demean
from spendpanel.operators.joins import tiled_join, null_safe_join
from spendpanel.operators.series import history
from spendpanel.runtime import (
    materialize,
    materialize_as_table,
    create_report_df,
    run_concurrently,
)

_MIN_COMMON_PERIODS = 3
_MIN_SPAN = 1e-9
_PATTERNS_PER_TILE = 500


def run_residual_tests(rows: DataFrame, fit: WithinFit) -> DataFrame:
    """Return ``(test, statistic, p_value)`` for the three tests, omitting undefined statistics."""
    spark, model = rows.sparkSession, fit.model
    results = []
    if fit.terms:
        scored = demean(rows, [model.entity], model.variables).select(
            model.entity, model.time, fit.residual(), "n_periods", array(*fit.terms)
        )
        residuals = materialize(
            scored.toDF("entity", "time", "e", "n_periods", "regressors")
        )
        heteroskedasticity_stat, serial_stat, dependence_stat = run_concurrently(
            spark,
            lambda: heteroskedasticity_statistic(residuals, len(fit.terms)),
            lambda: serial_correlation(residuals),
            lambda: cross_dependence(residuals),
        )
        # The square of a standard normal statistic is chi-squared with one degree of freedom.
        results = [
            ("heteroskedasticity", heteroskedasticity_stat, 1, len(fit.terms)),
            ("serial_correlation", serial_stat, 2, 1),
            ("cross_dependence", dependence_stat, 2, 1),
        ]
    tests = create_report_df(
        spark, results, "test string, statistic double, power int, df int"
    )
    p_value = chi_squared_upper_tail(F.pow("statistic", "power"), col("df"))
    return tests.dropna().select("test", "statistic", p_value.alias("p_value"))


def heteroskedasticity_statistic(residuals: DataFrame, n_terms: int) -> float | None:
    """Compute Koenker's (1981) n * R^2 from regressing squared residuals on the regressors.

    Demeaning shrinks the residuals of shorter series more; the factor T / (T - 1) corrects this.
    """
    squared_residual = "e * e * n_periods / (n_periods - 1)"
    columns = [*(f"regressors[{i}]" for i in range(n_terms)), squared_residual]
    covar_exprs = (
        f"covar_pop({columns[i]}, {columns[j]}) AS {cell(i, j)}"
        for i, j in upper_triangle_indices(len(columns))
    )
    multi_period = residuals.filter("n_periods >= 2")
    stats = multi_period.selectExpr(
        "count(*) AS n", f"avg({squared_residual}) AS mean", *covar_exprs
    ).first()
    covariance = to_cross_product_matrix(stats, len(columns))
    if not stats.n or np.sqrt(covariance[-1, -1]) <= ROUNDING_TOLERANCE * stats.mean:
        return None
    return stats.n * max(
        1 - solve_least_squares(covariance).rss / covariance[-1, -1], 0.0
    )


def serial_correlation(residuals: DataFrame) -> float | None:
    """Compute a serial correlation statistic based on Wooldridge (2002).

    If the errors are uncorrelated, their first differences have an autocorrelation of -0.5.
    """
    window = history("entity", time="time")
    lag2 = lag("e", 2).over(window)
    lag1 = lag("e").over(window)
    is_consecutive = lag("time", 2).over(window) + 2 == col("time")
    moment = when(is_consecutive, (col("e") - lag1 / 2 - lag2 / 2) * (lag1 - lag2))
    totals = (
        residuals.withColumn("z", moment).groupBy("entity").agg(F.sum("z").alias("z"))
    )
    return totals.selectExpr("try_divide(sum(z), sqrt(sum(z * z)))").first()[0]


def cross_dependence(residuals: DataFrame) -> float | None:
    """Compute Pesaran's (2004) CD statistic over all entity pairs without enumerating the pairs.

    Over a given set of common periods, a correlation is the dot product of two standardized series.
    These series are summed over entities with the same pattern of observed periods, and only the
    sums are multiplied. The number of sums depends on the distinct patterns rather than on the
    number of entities or periods.
    """
    points = sort_array(collect_list(struct("time", "e"))).alias("points")
    series = (
        residuals.groupBy("entity")
        .agg(points)
        .selectExpr("points.time AS own", "points")
    )
    series = materialize(series.filter(size("own") >= _MIN_COMMON_PERIODS))
    overlaps = materialize_as_table(_pattern_overlaps(series.select("own").distinct()))
    overlap_keys = materialize_as_table(overlaps.select("own", "common").distinct())
    sums = materialize_as_table(
        _standardised_sums(null_safe_join(series, overlap_keys, ["own"]))
    )
    other_sums = sums.toDF("other", "common", "place", "other_total", "other_n")
    paired = overlaps.join(sums, ["own", "common"]).join(
        other_sums, ["other", "common", "place"]
    )
    # Ordered pairs count each pair twice and include self-pairs within the same pattern.
    n_self_pairs = "IF(own = other, n, 0)"
    n_common = "size(common)"
    totals = paired.selectExpr(
        f"sum((total * other_total - {n_self_pairs} / {n_common}) * sqrt({n_common})) / 2 AS correlations",
        f"sum((double(n) * other_n - {n_self_pairs}) / {n_common}) / 2 AS n_pairs",
    )
    return totals.selectExpr("try_divide(correlations, sqrt(n_pairs))").first()[0]


def _pattern_overlaps(patterns: DataFrame) -> DataFrame:
    """Return the ``common`` periods of each ``own``/``other`` pattern pair with enough overlap."""
    patterns = materialize_as_table(patterns)
    tiled = patterns.withColumn(
        "n_tiles", lit(patterns.count() // _PATTERNS_PER_TILE + 1)
    )
    pairs = tiled_join(
        tiled, tiled.withColumnRenamed("own", "other"), [], "own", "other"
    )
    overlaps = pairs.withColumn("common", array_intersect("own", "other"))
    return overlaps.filter(size("common") >= _MIN_COMMON_PERIODS)


def _standardised_sums(series: DataFrame) -> DataFrame:
    """Return the sum (``total``) and count (``n``) of the standardized residuals.

    Rows are grouped by pattern (``own``), overlap (``common``) and index within it (``place``).
    """
    common_residuals = "filter(points, point -> array_contains(common, point.time)).e"
    return (
        series.withColumn("e", expr(common_residuals))
        .withColumn("mean", expr("aggregate(e, 0D, (s, x) -> s + x) / size(e)"))
        .withColumn(
            "norm",
            expr("sqrt(aggregate(e, 0D, (s, x) -> s + (x - mean) * (x - mean)))"),
        )
        .filter(f"array_max(e) - array_min(e) > {_MIN_SPAN}")
        .selectExpr("own", "common", "mean", "norm", "posexplode(e) AS (place, value)")
        .groupBy("own", "common", "place")
        .agg(expr("sum((value - mean) / norm) AS total"), count("*").alias("n"))
    )
