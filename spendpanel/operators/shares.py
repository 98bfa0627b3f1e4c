"""Market shares and period-over-period share retention."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, try_divide

from spendpanel.functions.arithmetic import clamp, null_as_zero, rounded_ratio
from spendpanel.operators.joins import with_group_aggregates
from spendpanel.operators.series import align_previous_period


def with_rounded_share(
    df: DataFrame,
    market_keys: Sequence[str],
    value_col: str,
    total_col: str,
    share_col: str,
) -> DataFrame:
    """Add the exact market total and each row's share of it, rounded to four decimal places."""
    with_totals = with_group_aggregates(
        df, market_keys, **{total_col: F.sum(value_col)}
    )
    return with_totals.withColumn(
        share_col, rounded_ratio(col(value_col), col(total_col))
    )


def with_weight(
    df: DataFrame, market_keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add each row's unrounded share of its market total, or null if that total is 0."""
    with_totals = with_group_aggregates(
        df, market_keys, _total=F.sum(value_col).cast("double")
    )
    fraction = try_divide(col(value_col).cast("double"), col("_total"))
    return with_totals.withColumn(weight_col, fraction).drop("_total")


def total_variation_distance(share: Column | str, other_share: Column | str) -> Column:
    """Aggregate to half the sum of absolute share differences over members, treating null as 0."""
    return F.sum(F.abs(null_as_zero(share) - null_as_zero(other_share))) / 2


def loyalty_from_distance(distance: Column) -> Column:
    """Return one minus the total variation distance, with a lower bound of 0."""
    return clamp(1 - distance)


def compute_retained_share(
    amounts: DataFrame,
    buyer_keys: Sequence[str],
    member_keys: Sequence[str],
    value_col: str,
    time_col: str = "fiscal_year",
) -> DataFrame:
    """Compute the overlap between each buyer's member shares in consecutive periods.

    ``amounts`` has one row with a positive value per buyer, period and member. The result has
    ``n_members``, the summed value and ``loyalty`` for each period that follows an active one.
    """
    weights = with_weight(amounts, [*buyer_keys, time_col], value_col, "weight")
    aligned = align_previous_period(
        weights, [*buyer_keys, *member_keys], [value_col, "weight"], time_col
    )
    period_stats = aligned.groupBy(*buyer_keys, time_col).agg(
        count("weight").alias("n_members"),
        count("previous_weight").alias("n_previous"),
        F.sum(value_col).alias(value_col),
        F.sum(least(null_as_zero("weight"), null_as_zero("previous_weight"))).alias(
            "loyalty"
        ),
    )
    return period_stats.filter("n_members > 0 AND n_previous > 0").drop("n_previous")
