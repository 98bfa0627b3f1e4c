"""Find municipalities with a similar supplier mix for peer benchmarking."""

from pyspark.sql import DataFrame, SparkSession

from spendpanel.operators.shares import with_weight
from spendpanel.operators.similarity import find_nearest_by_overlap
from spendpanel.plans.market.ledger import MARKET_KEY, read_purchases


def find_nearest_buyers(purchases: DataFrame, exact: bool = False) -> DataFrame:
    """Return a similar peer and its supplier mix overlap for each municipality and year."""
    weights = with_weight(purchases, MARKET_KEY, "revenue", "weight")
    return find_nearest_by_overlap(
        weights, "municipality", "fiscal_year", "supplier", "weight", exact
    )


def approx_nearest_buyers(
    spark: SparkSession, data_dir: str, exact: bool = False
) -> DataFrame:
    """Find the approximate nearest neighbor by supplier mix for each municipality and year.

    ``overlap`` is the fraction of spending that the two allocate identically, from 0 to 1. Setting
    ``exact`` guarantees the best match, but the cost is superlinear in the input size.
    """
    return find_nearest_buyers(read_purchases(spark, data_dir), exact)
