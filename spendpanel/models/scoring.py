"""Ranking metrics for binary classification scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from spendpanel.operators.ranking import with_running_sum


def compute_roc_auc(
    df: DataFrame, label_col: str, score_cols: Sequence[str]
) -> DataFrame:
    """Compute the exact area under the ROC curve for each score column, as ``(predictor, auc)``.

    Tied scores get half credit. The AUC is null unless both classes are present.
    """
    class_counts_df = (
        df.unpivot(label_col, list(score_cols), "predictor", "score")
        .groupBy("predictor", "score")
        .agg(
            count_if(label_col).cast("double").alias("hits"),
            count_if(~col(label_col)).alias("misses"),
        )
    )
    cumulative_df = with_running_sum(
        class_counts_df, "misses", ["score"], "reached", within=["predictor"]
    )
    return cumulative_df.groupBy("predictor").agg(
        expr(
            "try_divide(sum(hits * (reached - misses / 2)), sum(hits) * sum(misses)) AS auc"
        )
    )
