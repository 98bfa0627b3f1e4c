"""Decompose purchase size into buyer and supplier effects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, log

from spendpanel.models.two_way import fit_two_way_effects
from spendpanel.plans.market.ledger import RELATION_KEY, read_purchases


def estimate_size_factors(purchases: DataFrame) -> DataFrame:
    """Estimate the multiplicative effect of each municipality and supplier on purchase size."""
    log_purchases = purchases.withColumn("log_revenue", log("revenue"))
    return fit_two_way_effects(log_purchases, *RELATION_KEY, "log_revenue").select(
        "side",
        "name",
        col("n_rows").alias("n_purchases"),
        exp("effect").alias("size_factor"),
    )


def buyer_supplier_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a purchase size factor for every municipality and supplier.

    Each factor controls for trading partner effects. A factor of 2 means twice the typical purchase
    size. Estimates based on few purchases are shrunk towards 1.
    """
    return estimate_size_factors(read_purchases(spark, data_dir))
