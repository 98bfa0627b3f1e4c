"""Predict the churn risk of municipality-supplier relationships."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lead, lit, row_number

from spendpanel.functions.arithmetic import null_as_zero
from spendpanel.models.logistic import fit_logistic
from spendpanel.models.scoring import compute_roc_auc
from spendpanel.operators.joins import null_safe_join
from spendpanel.operators.series import history, lag_one_period
from spendpanel.plans.market.ledger import (
    RELATION_KEY,
    cast_decimals_to_double,
    read_purchases,
)
from spendpanel.runtime import materialize
from spendpanel.sources.store import Store

log = logging.getLogger(__name__)

# Light L2 regularization guarantees a finite optimum on any data.
L2_PENALTY = 1.0


def predict_exit_risk(purchases: DataFrame, year: int) -> DataFrame:
    """Return ``risk``, the ``exited`` label and a ``baseline`` score for each purchase in ``year``.

    A logistic regression is trained on earlier years, whose outcomes were known by ``year``. The
    baseline is one minus the purchase's market share, so smaller shares score as riskier.
    """
    relation_window = history(*RELATION_KEY)
    outcomes = cast_decimals_to_double(purchases).withColumns(
        {
            "exited": ~(lead("fiscal_year").over(relation_window) - 1).eqNullSafe(
                col("fiscal_year")
            ),
            "previous_revenue": lag_one_period("revenue", relation_window),
            "years_bought": row_number().over(relation_window),
        }
    )
    outcomes = materialize(outcomes.filter(col("fiscal_year") <= year))
    df = outcomes
    for entity_col in RELATION_KEY:
        df = null_safe_join(
            df,
            _compute_exit_history(outcomes, entity_col),
            [entity_col, "fiscal_year"],
            "left",
        )
    features = _build_features()
    df = materialize(
        df.withColumns(features).select(
            *RELATION_KEY, "fiscal_year", "exited", *features
        )
    )
    model = fit_logistic(
        df.filter(col("fiscal_year") < year), "exited", list(features), L2_PENALTY
    )
    baseline = 1 - col("weight")
    risk = F.round(model.probability() if model else baseline, 9)
    return df.filter(col("fiscal_year") == year).select(
        *RELATION_KEY, "exited", risk.alias("risk"), baseline.alias("baseline")
    )


def _compute_exit_history(outcomes: DataFrame, entity_col: str) -> DataFrame:
    """Compute revenue, purchase count and prior-year exit log odds per entity and year."""
    yearly = outcomes.groupBy(entity_col, "fiscal_year").agg(
        F.sum("revenue").alias("revenue"),
        count_if("exited").alias("ended"),
        count_if(~col("exited")).alias("lasted"),
    )
    prior_window = history(entity_col).rowsBetween(Window.unboundedPreceding, -1)
    n_exited, n_retained = (
        null_as_zero(F.sum(name).over(prior_window)) for name in ("ended", "lasted")
    )
    return yearly.select(
        entity_col,
        "fiscal_year",
        col("revenue").alias(f"{entity_col}_revenue"),
        (col("ended") + col("lasted")).alias(f"{entity_col}_purchases"),
        # Smooth the cumulative counts with a prior of one exit in four relationships.
        F.log((n_exited + 1) / (n_retained + 3)).alias(f"{entity_col}_exit_odds"),
    )


def _build_features() -> dict[str, Column]:
    weight = col("revenue") / col("municipality_revenue")
    return {
        "intercept": lit(1.0),
        "weight": weight,
        "log_weight": F.log(weight),
        "log_rivals": F.log("municipality_purchases"),
        "log_customers": F.log("supplier_purchases"),
        "log_years_bought": F.log("years_bought"),
        "log_growth": null_as_zero(F.log(col("revenue") / col("previous_revenue"))),
        "municipality_exit_odds": col("municipality_exit_odds"),
        "supplier_exit_odds": col("supplier_exit_odds"),
    }


def supplier_exit_risk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, year: int = 2023
) -> DataFrame:
    """Predict the exit risk of each staffing purchase in ``year``.

    The ROC AUC of the model and the baseline is written to ``exit_risk_scores``.
    """
    predictions = predict_exit_risk(read_purchases(spark, data_dir), year)
    scores = compute_roc_auc(predictions, "exited", ["risk", "baseline"])
    scores_table = Store(spark, out_dir)["exit_risk_scores"].replace(scores)
    log.info(
        "ROC areas for exits in %d: %s", year + 1, dict(scores_table.read().collect())
    )
    return predictions.drop("baseline")
