"""Descriptive statistics for panel data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, stddev_samp, var_pop

from spendpanel.models.panel import PanelModel
from spendpanel.operators.joins import union_by_name
from spendpanel.operators.ranking import compute_exact_quantiles
from spendpanel.runtime import materialize, create_report_df

_STAT_COLUMNS = (
    "n_rows",
    "mean_value",
    "min_value",
    "median_value",
    "max_value",
    "overall_sd",
    "between_sd",
    "within_sd",
)


def describe_panel(df: DataFrame, model: PanelModel) -> DataFrame:
    """Summarize each variable, including its between- and within-entity standard deviations."""
    variables = [model.response, *model.regressors]
    numeric_df = materialize(
        df.select(model.entity, *(col(v).cast("double") for v in variables))
    )
    long_df = numeric_df.unpivot(model.entity, variables, "variable", "value")
    overall_stats = long_df.groupBy("variable").agg(
        count("*").alias("n_rows"),
        avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        stddev_samp("value").alias("overall_sd"),
    )
    entity_stats = long_df.groupBy("variable", model.entity).agg(
        count("*").alias("n"),
        avg("value").alias("mean"),
        var_pop("value").alias("variance"),
    )
    between_within_stats = entity_stats.groupBy("variable").agg(
        stddev_samp("mean").alias("between_sd"),
        expr("sqrt(try_divide(sum(n * variance), sum(n) - 1)) AS within_sd"),
    )
    medians = compute_exact_quantiles(
        long_df, ["variable"], "value", {"median_value": 0.5}
    )
    # Ensure that an empty panel still yields one row per variable, with a count of 0.
    fallback = create_report_df(
        df.sparkSession,
        [(name, 0) for name in variables],
        "variable string, n_rows bigint",
    )
    all_stats = union_by_name([fallback, overall_stats, between_within_stats, medians])
    return all_stats.groupBy("variable").agg(
        *(F.max(name).alias(name) for name in _STAT_COLUMNS)
    )
