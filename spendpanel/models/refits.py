"""Many fixed-effects fits at once: per group, without each entity, and on resamples.

The within cross products add up over entities. Every refit is therefore a different sum of the
same per-entity rows, and is solved in the task where that sum ends up.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    percentile,
    sequence,
    stddev_samp,
    when,
    xxhash64,
)

from spendpanel.models.least_squares import (
    cell,
    cells,
    cross_products,
    solve_least_squares_per_row,
)
from spendpanel.models.panel import PanelModel, demean, get_demeaned_column_names
from spendpanel.runtime import materialize, repartition_for_parallelism

# Poisson(1) exceeds this many draws with a chance below 1e-10.
_MAX_POISSON_DRAWS = 12


def fit_per_group(
    rows: DataFrame, groups: Sequence[str], model: PanelModel
) -> DataFrame:
    """Fit every group on its own, giving one row per group and kept regressor."""
    sums = (
        demean(rows, [model.entity, *groups], model.variables)
        .groupBy(*groups, "n_periods")
        .agg(
            count("*").alias("n_rows"),
            *cross_products(get_demeaned_column_names(model.variables)),
        )
        .groupBy(*groups)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            expr("sum(n_rows DIV n_periods) AS n_entities"),
            *(F.sum(name).alias(name) for name in cells(len(model.variables))),
        )
    )
    fits = solve_least_squares_per_row(sums, len(model.regressors)).withColumn(
        "df_residual", expr("n_rows - n_entities - n_kept")
    )
    # A filter on df_residual alone would be pushed below the solution and repeat all of it inline.
    return (
        _explode_terms(fits, model)
        .filter("IF(df_residual >= 1, estimate, NULL) IS NOT NULL")
        .selectExpr(
            *groups,
            "term",
            "n_rows",
            "n_entities",
            "estimate",
            "sqrt(inverse * rss / df_residual) AS std_error",
            "df_residual",
        )
    )


def fit_leave_one_out(rows: DataFrame, model: PanelModel) -> DataFrame:
    """The exact estimates without each entity in turn; null if the rest do not determine them.

    The rest's sums are normally the totals less the entity's own. If one entity holds most of a
    variable's variation, that difference would be mostly rounding error, so its rest is summed
    directly. There is at most one such entity per variable.
    """
    own = materialize(_aggregate_entity_cross_products(rows, model))
    names = cells(len(model.variables))
    totals = own.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in names)
    ).first()
    squares = [cell(i, i) for i in range(len(model.variables))]
    dominates = [f"{square} > {0.9 * totals[square]!r}D" for square in squares]
    direct = own.selectExpr(
        *(
            f"coalesce(sum({name}) FILTER (WHERE NOT {condition}), 0) AS {name}_without_{i}"
            for name in names
            for i, condition in enumerate(dominates)
        )
    ).first()

    def rest(name: str) -> str:
        cases = (
            f"WHEN {condition} THEN {direct[f'{name}_without_{i}']!r}D"
            for i, condition in enumerate(dominates)
        )
        return f"CASE {' '.join(cases)} ELSE {totals[name]!r}D - {name} END AS {name}"

    fits = solve_least_squares_per_row(
        own.selectExpr(model.entity, "n_rows", *map(rest, names)), len(model.regressors)
    )
    return _explode_terms(fits, model).select(
        model.entity,
        "term",
        "n_rows",
        _estimate_if_full_rank(model).alias("estimate_without"),
    )


def run_cluster_bootstrap(
    rows: DataFrame,
    model: PanelModel,
    resamples: int = 1000,
    level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Standard errors and percentile intervals from resampling whole entities.

    This is the Poisson bootstrap: an entity is drawn Poisson(1) times, decided by a hash of its
    key, so no task needs to know the others and retried tasks draw the same. Resamples are summed
    before the shuffle, and the final percentiles see only ``resamples`` values per term.
    """
    entities = repartition_for_parallelism(rows, model.entity).transform(
        _aggregate_entity_cross_products, model
    )
    drawn = (
        entities.withColumn("entity_hash", xxhash64(lit(seed), model.entity))
        .withColumn("resample", explode(sequence(lit(1), lit(resamples))))
        .withColumn("uniform", xxhash64("entity_hash", "resample") / 2.0**64 + 0.5)
        .withColumn("draws", _poisson_quantile("uniform"))
    )
    sums = drawn.groupBy("resample").agg(
        *(
            expr(f"sum(draws * {name}) AS {name}")
            for name in cells(len(model.variables))
        )
    )
    estimate = _estimate_if_full_rank(model)
    tail = (1 - level) / 2
    enough = count(estimate) >= 2
    return (
        _explode_terms(solve_least_squares_per_row(sums, len(model.regressors)), model)
        .groupBy("term")
        .agg(
            stddev_samp(estimate).alias("boot_std_error"),
            when(enough, percentile(estimate, tail)).alias("ci_low"),
            when(enough, percentile(estimate, 1 - tail)).alias("ci_high"),
        )
    )


def _aggregate_entity_cross_products(rows: DataFrame, model: PanelModel) -> DataFrame:
    demeaned = demean(rows, [model.entity], model.variables)
    return demeaned.groupBy(model.entity).agg(
        count("*").alias("n_rows"),
        *cross_products(get_demeaned_column_names(model.variables)),
    )


def _explode_terms(fits: DataFrame, model: PanelModel) -> DataFrame:
    terms = [
        expr(
            f"struct('{name}' AS term, estimate_{i} AS estimate, inverse_{i} AS inverse)"
        )
        for i, name in enumerate(model.regressors)
    ]
    typed = array(*terms).cast(
        "array<struct<term: string, estimate: double, inverse: double>>"
    )
    return fits.select("*", inline(typed))


def _estimate_if_full_rank(model: PanelModel) -> Column:
    return when(col("n_kept") == len(model.regressors), col("estimate"))


def _poisson_quantile(uniform: str) -> Column:
    steps = accumulate(
        math.exp(-1) / math.factorial(draws) for draws in range(_MAX_POISSON_DRAWS)
    )
    cases = (
        f"WHEN {uniform} < {step!r}D THEN {draws}" for draws, step in enumerate(steps)
    )
    return expr(f"CASE {' '.join(cases)} ELSE {_MAX_POISSON_DRAWS} END")
