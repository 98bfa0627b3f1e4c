"""Panel data utilities and the single-pass moment aggregation used by all linear panel models."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, grouping

from spendpanel.models.least_squares import (
    to_cross_product_matrix,
    cross_products,
    upper_triangle_indices,
)
from spendpanel.runtime import materialize

# Deviations below this fraction of the mean are rounding error from averaging equal values.
ROUNDING_TOLERANCE = 1e-12
# Each period becomes a regressor, so a time column with more distinct values is rejected.
MAX_PERIODS = 100


@dataclass(frozen=True)
class PanelModel:
    """The columns of a panel regression. Rows must be non-null and unique per entity and period."""

    entity: str
    time: str
    response: str
    regressors: tuple[str, ...]

    @property
    def variables(self) -> tuple[str, ...]:
        """The regressors followed by the response."""
        return (*self.regressors, self.response)

    def using(self, regressors: Sequence[str]) -> "PanelModel":
        """Return a copy of this model with the given regressors."""
        return replace(self, regressors=tuple(regressors))


def find_index_violations(df: DataFrame, entity_col: str, time_col: str) -> DataFrame:
    """Return the duplicate or null (entity, time) keys with their row counts."""
    key_counts_df = df.groupBy(entity_col, time_col).agg(count("*").alias("n_rows"))
    return key_counts_df.filter(
        f"n_rows > 1 OR `{entity_col}` IS NULL OR `{time_col}` IS NULL"
    )


def validate_panel(df: DataFrame, model: PanelModel) -> DataFrame:
    """Materialise the model's columns and drop incomplete rows. Raise on duplicate or null keys."""
    panel_df = materialize(df.select(model.entity, model.time, *model.variables))
    if violation := find_index_violations(panel_df, model.entity, model.time).first():
        raise ValueError(f"not a panel, for example: {violation.asDict()}")
    return panel_df.dropna()


def get_panel_dimensions(df: DataFrame, entity_col: str, time_col: str) -> DataFrame:
    """Return the panel's row, entity and period counts, and whether it is balanced."""
    counts_df = df.groupingSets([[entity_col], [time_col]], entity_col, time_col).agg(
        count("*").alias("size"), (grouping(time_col) == 1).alias("is_entity")
    )
    dimensions_df = counts_df.selectExpr(
        "coalesce(sum(size) FILTER (WHERE is_entity), 0) AS n_rows",
        "count_if(is_entity) AS n_entities",
        "count_if(NOT is_entity) AS n_periods",
        "min(size) FILTER (WHERE is_entity) AS min_periods",
        "max(size) FILTER (WHERE is_entity) AS max_periods",
    )
    return dimensions_df.withColumn("balanced", expr("n_rows = n_entities * n_periods"))


def periods(df: DataFrame, time_col: str) -> list[int]:
    """Return the panel's distinct periods in ascending order."""
    period_rows = df.select(time_col).distinct().orderBy(time_col).take(MAX_PERIODS + 1)
    if len(period_rows) > MAX_PERIODS:
        raise ValueError(f"{time_col} has more than {MAX_PERIODS} periods")
    return [row[time_col] for row in period_rows]


def with_period_effects(
    df: DataFrame, model: PanelModel
) -> tuple[DataFrame, PanelModel]:
    """Add a ``year_<t>`` dummy for each period except the first to the DataFrame and the model.

    Subtracting period means instead would give different slopes in an unbalanced panel.
    """
    dummy_periods = periods(df, model.time)[1:]
    dummies = {
        f"year_{t}": (col(model.time) == t).cast("double") for t in dummy_periods
    }
    return df.withColumns(dummies), model.using([*model.regressors, *dummies])


def get_demeaned_column_names(variables: Sequence[str]) -> list[str]:
    """Return the names of the deviation columns added by ``demean``."""
    return [f"within_{name}" for name in variables]


def demean(
    df: DataFrame, entity_cols: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Add ``n_periods`` and each variable's entity mean ``mean_<v>`` and deviation ``within_<v>``.

    This absorbs the entity effects without a dummy column per entity. Demeaning before summing
    products avoids the catastrophic cancellation caused by subtracting raw sums.
    """
    over_clause = f"OVER (PARTITION BY {', '.join(f'`{key}`' for key in entity_cols)})"
    means_df = df.selectExpr(
        "*",
        f"count(*) {over_clause} AS n_periods",
        *(
            f"avg(double(`{name}`)) {over_clause} AS `mean_{name}`"
            for name in variables
        ),
    )
    deviation_exprs = []
    for name, alias in zip(
        variables, get_demeaned_column_names(variables), strict=True
    ):
        diff = f"`{name}` - `mean_{name}`"
        deviation_exprs.append(
            f"IF(abs({diff}) <= {ROUNDING_TOLERANCE} * abs(`mean_{name}`), 0, {diff}) AS `{alias}`"
        )
    return means_df.selectExpr("*", *deviation_exprs)


@dataclass(frozen=True)
class PeriodCountGroup:
    """The mean and covariance of entity means, for entities with the same number of periods."""

    n_periods: int
    n_rows: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class PanelMoments:
    """The within-entity and between-entity cross products of a panel."""

    model: PanelModel
    within_cross: np.ndarray
    between_variables: tuple[str, ...]
    cohorts: list[PeriodCountGroup]

    @property
    def n_rows(self) -> int:
        """The number of observations."""
        return sum(group.n_rows for group in self.cohorts)

    @property
    def n_entities(self) -> int:
        """The number of entities, including those with a single row."""
        return sum(group.n_rows // group.n_periods for group in self.cohorts)

    def within(self, variables: Sequence[str]) -> np.ndarray:
        """Return the within-entity cross-product matrix of ``variables``."""
        indices = [self.model.variables.index(name) for name in variables]
        return self.within_cross[np.ix_(indices, indices)]

    def between(
        self,
        variables: Sequence[str],
        weight: Callable[[int], float] = lambda n_periods: 1.0,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the total weight, weighted mean and centred cross products of the entity means.

        Sums run over rows. ``weight`` maps an entity's period count to the weight of each row.
        """
        indices = [self.between_variables.index(name) for name in variables]
        weights = np.array(
            [group.n_rows * weight(group.n_periods) for group in self.cohorts]
        )
        means = np.array([group.mean for group in self.cohorts])
        grand_mean = weights @ means / weights.sum()
        within_group_gram = np.tensordot(
            weights, [group.covariance for group in self.cohorts], axes=1
        )
        gram = within_group_gram + (means - grand_mean).T * weights @ (
            means - grand_mean
        )
        return float(weights.sum()), grand_mean[indices], gram[np.ix_(indices, indices)]


def compute_panel_moments(
    df: DataFrame, model: PanelModel, between: Sequence[str] = ()
) -> PanelMoments:
    """Compute panel moments. ``between`` lists the variables for random-effects or pooled fits."""
    return compute_demeaned_moments(
        demean(df, [model.entity], model.variables), model, between
    )


def compute_demeaned_moments(
    demeaned_df: DataFrame, model: PanelModel, between: Sequence[str] = ()
) -> PanelMoments:
    """Compute the same moments as ``compute_panel_moments`` from the output of ``demean``.

    Random-effects and pooled fits weight an entity only by its period count. Grouping by that count
    yields at most one row per period and lets all of them be solved without another pass.
    """
    mean_cols = [f"`mean_{name}`" for name in between]
    group_rows = (
        demeaned_df.groupBy("n_periods")
        .agg(
            count("*").alias("n_rows"),
            *cross_products(get_demeaned_column_names(model.variables)),
            *(
                expr(f"avg({mean_col}) AS centre_{i}")
                for i, mean_col in enumerate(mean_cols)
            ),
            *(
                expr(f"covar_pop({mean_cols[i]}, {mean_cols[j]}) AS spread_{i}_{j}")
                for i, j in upper_triangle_indices(len(mean_cols))
            ),
        )
        .collect()
    )
    n_variables = len(model.variables)
    indices = range(len(between))
    within_gram = np.zeros((n_variables, n_variables))
    groups = []
    for row in sorted(group_rows):
        within_gram += to_cross_product_matrix(row, n_variables)
        mean = [row[f"centre_{i}"] for i in indices]
        covariance = [
            [row[f"spread_{min(i, j)}_{max(i, j)}"] for j in indices] for i in indices
        ]
        groups.append(
            PeriodCountGroup(
                row.n_periods, row.n_rows, np.array(mean), np.array(covariance)
            )
        )
    return PanelMoments(model, within_gram, tuple(between), groups)
