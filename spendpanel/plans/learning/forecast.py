"""Forecast each municipality's loyalty one year ahead."""

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, last, lit, tanh, when

from spendpanel.functions.arithmetic import clamp, null_as_zero
from spendpanel.functions.text import mun_key
from spendpanel.models.least_squares import (
    to_cross_product_matrix,
    cross_products,
    weighted_sum,
)
from spendpanel.operators.joins import union_by_name
from spendpanel.operators.series import history
from spendpanel.plans.covariates.costs import read_cost_features
from spendpanel.plans.covariates.results import read_result_features
from spendpanel.plans.loyalty.panel import read_panel
from spendpanel.plans.study.frame import MODEL_KEY
from spendpanel.runtime import materialize
from spendpanel.sources.store import Store

log = logging.getLogger(__name__)

# Prior weight, in years, for shrinking a municipality's baseline towards the global mean.
PRIOR_YEARS = 3
# With few training rows, this ridge penalty keeps the forecast close to the baseline.
L2_PENALTY = 5.0


def forecast_loyalty(
    panel: DataFrame, costs: DataFrame, results: DataFrame, year: int
) -> DataFrame:
    """Forecast loyalty in ``year``, returning ``actual``, ``predicted`` and ``baseline``.

    A ridge regression is fitted to the baseline's residuals. To avoid leakage, each row's features
    come from earlier years, and only rows before ``year`` are used for training.
    """
    df = materialize(
        _with_lagged_features(panel.filter(col("fiscal_year") <= year), costs, results)
    )
    is_training = col("fiscal_year") < year
    global_mean = (
        df.filter(is_training).selectExpr("coalesce(avg(actual), 0.5D)").first()[0]
    )
    baseline = (col("past_sum") + PRIOR_YEARS * global_mean) / (
        col("past_years") + PRIOR_YEARS
    )
    raw_features = {
        "intercept": lit(1.0),
        "own_level": baseline - global_mean,
        "last_departure": col("last_loyalty") - baseline,
        "suppliers": col("last_log_suppliers"),
        "suppliers_if_new": col("last_log_suppliers") / (1 + col("past_years")),
        "newness": 1 / (1 + col("past_years")),
        "supplier_excess": col("last_log_suppliers") - col("usual_log_suppliers"),
        "surplus": col("last_surplus") - 0.5,
        "cost_change": tanh("last_cost_change"),
    }
    features = {name: null_as_zero(value) for name, value in raw_features.items()}
    df = df.withColumns(
        {**features, "baseline": baseline, "gap": col("actual") - baseline}
    )

    sums = df.filter(is_training).select(*cross_products([*features, "gap"])).first()
    gram = to_cross_product_matrix(sums, len(features) + 1)
    weights = np.linalg.solve(
        gram[:-1, :-1] + L2_PENALTY * np.eye(len(features)), gram[:-1, -1]
    )
    predicted = clamp(
        F.round(col("baseline") + weighted_sum(weights, list(features)), 9)
    )
    return df.filter(~is_training).select(
        "municipality", "actual", predicted.alias("predicted"), "baseline"
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the mean squared error of the forecast and the baseline."""
    return forecasts.selectExpr(
        "count(*) AS n_rows",
        "avg(pow(predicted - actual, 2)) AS model_error",
        "avg(pow(baseline - actual, 2)) AS baseline_error",
    )


def _with_lagged_features(
    panel: DataFrame, costs: DataFrame, results: DataFrame
) -> DataFrame:
    """Return rows with a valid loyalty value, with features computed from prior years only."""
    covariates = (
        union_by_name([costs, results.withColumn("mun_key", mun_key("mun_name"))])
        .groupBy(*MODEL_KEY)
        .agg(avg("surplus").alias("surplus"), avg("hcpi_change").alias("cost_change"))
    )
    window = history("municipality")
    prior_window = window.rowsBetween(Window.unboundedPreceding, -1)
    keyed_panel = panel.withColumn("mun_key", mun_key("municipality"))
    suppliers_if_active = when(col("active"), col("log_num_suppliers"))
    df = keyed_panel.join(covariates, MODEL_KEY, "left").select(
        "municipality",
        "fiscal_year",
        col("loyalty_adj").alias("actual"),
        null_as_zero(F.sum("loyalty_adj").over(prior_window)).alias("past_sum"),
        count("loyalty_adj").over(prior_window).alias("past_years"),
        last("loyalty_adj", ignorenulls=True).over(prior_window).alias("last_loyalty"),
        lag("log_num_suppliers").over(window).alias("last_log_suppliers"),
        avg(suppliers_if_active).over(prior_window).alias("usual_log_suppliers"),
        lag("surplus").over(window).alias("last_surplus"),
        lag("cost_change").over(window).alias("last_cost_change"),
    )
    return df.filter("actual IS NOT NULL")


def loyalty_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, year: int = 2024
) -> DataFrame:
    """Predict loyalty in ``year`` from prior years.

    The model and baseline errors are written to ``forecast_errors``.
    """
    forecasts = forecast_loyalty(
        read_panel(spark, data_dir),
        read_cost_features(spark, data_dir),
        read_result_features(spark, data_dir),
        year,
    )
    errors_table = Store(spark, out_dir)["forecast_errors"].replace(
        forecast_errors(forecasts)
    )
    log.info("loyalty forecast for %d: %s", year, errors_table.read().first().asDict())
    return forecasts.drop("baseline")
