"""Market structure per buyer and year: supplier concentration and market leaders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, struct, when

from spendpanel.functions.arithmetic import rounded_ratio
from spendpanel.operators.series import history, lag_one_period
from spendpanel.plans.market.ledger import (
    is_purchase,
    read_purchases,
    read_staffing_sales,
)

_BUYER_YEAR_KEY = ["municipality", "fiscal_year"]


def compute_concentration(purchases: DataFrame) -> DataFrame:
    """Compute the Herfindahl-Hirschman index and the top-1 and top-4 shares per market."""
    # Spark also applies the rank limit map-side, so a task shuffles at most four rows per market.
    rank = row_number().over(
        Window.partitionBy(*_BUYER_YEAR_KEY).orderBy(desc("revenue"))
    )
    top_four = (
        purchases.withColumn("place", rank)
        .filter("place <= 4")
        .groupBy(*_BUYER_YEAR_KEY)
        .agg(F.sum("revenue").cast("double").alias("top_four"))
    )
    revenue = col("revenue").cast("double")
    market_stats = purchases.groupBy(*_BUYER_YEAR_KEY).agg(
        count("*").alias("n_suppliers"),
        F.sum("revenue").cast("double").alias("total"),
        F.sum(revenue * revenue).alias("squares"),
        F.max(revenue).alias("largest"),
    )
    return market_stats.join(top_four, _BUYER_YEAR_KEY).selectExpr(
        *_BUYER_YEAR_KEY,
        "n_suppliers",
        "squares / (total * total) AS hhi",
        "largest / total AS largest_share",
        "top_four / total AS top_four_share",
    )


def find_market_leaders(sales: DataFrame) -> DataFrame:
    """Find each market's largest supplier and compare it with the previous calendar year's."""
    sort_key = struct((-col("revenue")).alias("negated_revenue"), "supplier")
    market_stats = (
        sales.groupBy(*_BUYER_YEAR_KEY)
        .agg(
            F.min(when(is_purchase(), sort_key)).alias("top"),
            F.sum("revenue").alias("total"),
        )
        .filter("top IS NOT NULL")
    )
    leaders = market_stats.select(
        *_BUYER_YEAR_KEY,
        col("top.supplier").alias("leader"),
        rounded_ratio(-col("top.negated_revenue"), col("total")).alias("leader_share"),
        lag_one_period("top.supplier", history("municipality")).alias(
            "previous_leader"
        ),
    )
    leader_change = (
        when(col("previous_leader").isNull(), "Unclear")
        .when(col("previous_leader") == col("leader"), "NoChange")
        .otherwise("Changed")
    )
    return leaders.withColumn("leader_change", leader_change)


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure supplier concentration per municipality and year.

    Only purchases count, so credit notes cannot push a share outside [0, 1]. An ``hhi`` of 1 means
    a single supplier.
    """
    return compute_concentration(read_purchases(spark, data_dir))


def market_leader_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's top supplier per year, and whether it changed year over year.

    The change is ``Unclear`` after a year without purchases. Revenue ties are broken by name.
    """
    return find_market_leaders(read_staffing_sales(spark, data_dir))
