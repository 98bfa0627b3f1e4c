"""Each supplier's share of each municipality's yearly spending, and supplier rankings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, desc_nulls_last

from spendpanel.functions.arithmetic import rounded_ratio
from spendpanel.operators.ranking import with_rank
from spendpanel.operators.shares import with_rounded_share
from spendpanel.plans.market.ledger import (
    MARKET_KEY,
    cast_decimals_to_double,
    read_staffing_lines,
    read_staffing_sales,
    sum_revenue_by,
    aggregate_supplier_sales,
)
from spendpanel.runtime import materialize, run_concurrently
from spendpanel.sources.store import Store
from spendpanel.sources.tables import SUPPLIER_WATCHLIST

MARKET_SHARE_SCHEMA = (
    "supplier string, fiscal_year int, municipality string,"
    " revenue double, total_revenue double, market_share double"
)


def with_market_share(sales: DataFrame) -> DataFrame:
    """Add each market's exact total revenue and the supplier's share of it.

    Credit notes can push a share below 0 or above 1; it is not clamped.
    """
    return with_rounded_share(
        sales, MARKET_KEY, "revenue", "total_revenue", "market_share"
    )


def compute_market_shares(sales: DataFrame) -> DataFrame:
    """Compute the market share table, with decimal columns cast to double."""
    return cast_decimals_to_double(with_market_share(sales))


def sort_for_report(shares: DataFrame) -> DataFrame:
    """Sort market shares by year, municipality and descending share, nulls last.

    Most shares in a very large market round to 0. Breaking ties by supplier avoids skew, since
    rows with equal sort keys end up in the same partition.
    """
    return shares.orderBy(
        *map(asc_nulls_last, MARKET_KEY), desc_nulls_last("market_share"), "supplier"
    )


def filter_by_watchlist(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Keep only the rows whose supplier is on the watchlist."""
    return df.join(watchlist, "supplier", "left_semi")


def compute_watchlist_shares(lines: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Compute watchlist suppliers' market shares in one scan, grouping all others together."""
    watchlist_suppliers = watchlist.select(col("supplier").alias("listed")).distinct()
    joined = lines.join(watchlist_suppliers, col("supplier") == col("listed"), "left")
    sales = aggregate_supplier_sales(joined.withColumn("supplier", col("listed")))
    # Window partitions stay small: a market now has at most one row more than the watchlist.
    market_total = F.sum("revenue").over(Window.partitionBy(*MARKET_KEY))
    watchlist_sales = sales.withColumn("total_revenue", market_total).filter(
        "supplier IS NOT NULL"
    )
    share = rounded_ratio(col("revenue"), col("total_revenue"))
    return cast_decimals_to_double(watchlist_sales.withColumn("market_share", share))


def rank_suppliers(sales: DataFrame) -> DataFrame:
    """Rank all suppliers by descending total revenue, breaking ties by name."""
    totals = sales.groupBy("supplier").agg(F.sum("revenue").alias("total_revenue"))
    return cast_decimals_to_double(
        with_rank(totals, _revenue_desc_order("total_revenue"), "revenue_rank")
    )


def rank_suppliers_by_county(lines: DataFrame) -> DataFrame:
    """Compute each supplier's revenue, share, rank and buyer count per county and year."""
    group_cols = ("county", "fiscal_year")
    sales = (
        sum_revenue_by(lines, *group_cols, "supplier", "municipality")
        .groupBy(*group_cols, "supplier")
        .agg(
            F.sum("revenue").alias("revenue"),
            count("municipality").alias("n_municipalities"),
        )
    )
    ranked = with_rank(
        sales, _revenue_desc_order("revenue"), "revenue_rank", within=group_cols
    )
    shares = with_rounded_share(
        ranked, group_cols, "revenue", "total_revenue", "market_share"
    )
    return cast_decimals_to_double(shares).select(
        *group_cols,
        "supplier",
        "revenue",
        "market_share",
        "revenue_rank",
        "n_municipalities"
    )


def _revenue_desc_order(revenue_col: str) -> list[Column]:
    return [desc(revenue_col), asc_nulls_last("supplier")]


def ledger_market_share(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute and store each supplier's share of each municipality's yearly staffing spending.

    Returns one row per supplier, year and municipality, with names spelled as in the ledger. That
    table is written together with ``supplier_ranking`` and ``watchlist_market_share``, all from one
    scan of the ledger. A rerun overwrites them.
    """
    watchlist = SUPPLIER_WATCHLIST.read(spark, data_dir)
    decimal_shares = materialize(
        with_market_share(read_staffing_sales(spark, data_dir))
    )
    shares = cast_decimals_to_double(decimal_shares)
    store = Store(spark, out_dir)
    run_concurrently(
        spark,
        lambda: store["ledger_market_share"].replace(sort_for_report(shares)),
        lambda: store["supplier_ranking"].replace(rank_suppliers(decimal_shares)),
        lambda: store["watchlist_market_share"].replace(
            filter_by_watchlist(shares, watchlist)
        ),
    )
    return store["ledger_market_share"].read()


def supplier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank staffing suppliers by national revenue over the whole period.

    Every supplier gets a unique rank, even if its total is zero or negative.
    """
    return rank_suppliers(
        sum_revenue_by(read_staffing_lines(spark, data_dir), "supplier")
    )


def watchlist_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market shares of the suppliers on the watchlist.

    Totals still include every supplier, so a share does not depend on the rest of the watchlist.
    """
    watchlist = SUPPLIER_WATCHLIST.read(spark, data_dir)
    return compute_watchlist_shares(read_staffing_lines(spark, data_dir), watchlist)


def county_supplier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank staffing suppliers by revenue within each county and year.

    Includes market share and buyer count. The latter distinguishes suppliers with a broad customer
    base from those with one large customer.
    """
    return rank_suppliers_by_county(read_staffing_lines(spark, data_dir))
