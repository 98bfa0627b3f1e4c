"""Alternative loyalty metrics: by corporate group, firm, service area and time horizon."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, nullif, struct, when

from spendpanel.functions.arithmetic import finite_max
from spendpanel.functions.text import panel_key
from spendpanel.operators.joins import null_safe_join
from spendpanel.operators.reshape import find_year_columns
from spendpanel.operators.shares import (
    loyalty_from_distance,
    compute_retained_share,
    total_variation_distance,
)
from spendpanel.plans.loyalty.reported import read_deduplicated_shares
from spendpanel.plans.market.ledger import (
    RELATION_KEY,
    filter_market_lines,
    cast_decimals_to_double,
    read_staffing_lines,
    sum_revenue_by,
    aggregate_supplier_sales,
)
from spendpanel.plans.names.lineage import resolve_firm_identities
from spendpanel.sources.tables import INVOICE_LEDGER, POPULATION


def compute_loyalty_by_corporate_group(lines: DataFrame) -> DataFrame:
    """Compute loyalty, treating each corporate group or independent firm as one supplier."""
    group = nullif("supplier_group", lit(""))
    independent = when(group.isNull(), col("supplier"))
    sales = _aggregate_positive_revenue(
        lines, group.alias("parent"), independent.alias("independent")
    )
    retention = compute_retained_share(
        sales, ["municipality"], ["parent", "independent"], "revenue"
    )
    return retention.drop("revenue")


def compute_loyalty_by_function_area(lines: DataFrame) -> DataFrame:
    """Compute loyalty, treating each service area of a municipality as a separate buyer."""
    sales = _aggregate_positive_revenue(lines, "function_area", "supplier")
    retention = compute_retained_share(
        sales, ["municipality", "function_area"], ["supplier"], "revenue"
    )
    return cast_decimals_to_double(
        retention.withColumnRenamed("n_members", "n_suppliers")
    )


def compute_loyalty_by_firm(lines: DataFrame, identities: DataFrame) -> DataFrame:
    """Compute loyalty after mapping supplier names to canonical firms using ``identities``."""
    sales = aggregate_supplier_sales(lines).withColumnRenamed("revenue", "amount")
    firm_sales = null_safe_join(
        sales, identities.select("supplier", "firm"), ["supplier"], "left"
    )
    retention = compute_retained_share(
        _aggregate_positive_revenue(firm_sales, "firm"),
        ["municipality"],
        ["firm"],
        "revenue",
    )
    return retention.drop("revenue").withColumnRenamed("n_members", "n_firms")


def _aggregate_positive_revenue(lines: DataFrame, *keys: Column | str) -> DataFrame:
    valid_lines = lines.filter("municipality IS NOT NULL AND fiscal_year IS NOT NULL")
    buyer = panel_key("municipality").alias("municipality")
    return sum_revenue_by(valid_lines, buyer, "fiscal_year", *keys).filter(
        "revenue > 0"
    )


def compute_loyalty_between_years(
    shares: DataFrame, population: DataFrame
) -> DataFrame:
    """Compute loyalty for every pair of years in which a panel municipality was active.

    The years come from the population table's columns. Pivoting to one column per year makes each
    comparison a sum over suppliers and avoids a self-join.
    """
    years = list(find_year_columns(population.columns))
    pivot_aggs = [
        expr(f"max({metric}) FILTER (WHERE fiscal_year = {year})").alias(
            f"{metric}_{year}"
        )
        for metric in ("share", "total_revenue")
        for year in years
    ]
    pivoted = (
        shares.filter(col("fiscal_year").isin(years))
        .groupBy(*RELATION_KEY)
        .agg(*pivot_aggs)
    )
    is_active = {year: finite_max(col(f"total_revenue_{year}")) > 0 for year in years}
    year_pairs = [
        struct(
            lit(base_year),
            lit(year),
            when(
                is_active[base_year] & is_active[year],
                total_variation_distance(f"share_{base_year}", f"share_{year}"),
            ),
        )
        for base_year, year in combinations(years, 2)
    ]
    pairs_array = array(*year_pairs).cast(
        "array<struct<base_year: int, fiscal_year: int, tvd: double>>"
    )
    panel_municipalities = population.select(
        panel_key("municipality").alias("municipality")
    )
    return (
        pivoted.groupBy("municipality")
        .agg(pairs_array.alias("spans"))
        .join(panel_municipalities, "municipality", "left_semi")
        .select("municipality", inline("spans"))
        .filter("tvd IS NOT NULL")
        .select(
            "municipality",
            "base_year",
            "fiscal_year",
            expr("fiscal_year - base_year").alias("horizon"),
            "tvd",
            loyalty_from_distance(col("tvd")).alias("loyalty"),
        )
    )


def corporate_group_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loyalty from the ledger, ignoring supplier switches within a corporate group.

    Returns one row per municipality and year that follows a year with purchases.
    """
    return compute_loyalty_by_corporate_group(read_staffing_lines(spark, data_dir))


def firm_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loyalty by firm so that supplier name changes do not count as switching."""
    ledger = INVOICE_LEDGER.read(spark, data_dir)
    return compute_loyalty_by_firm(
        filter_market_lines(ledger), resolve_firm_identities(ledger)
    )


def function_area_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loyalty per service area, since a municipality's areas may purchase independently.

    Uses the ledger and returns one row per municipality, area and year that follows a year with
    purchases.
    """
    return compute_loyalty_by_function_area(read_staffing_lines(spark, data_dir))


def loyalty_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loyalty over multiple horizons to distinguish persistent from temporary switching.

    Returns one row per municipality and pair of active years. Horizon 1 matches the panel's
    ``loyalty_adj``.
    """
    population = POPULATION.read(spark, data_dir)
    return compute_loyalty_between_years(
        read_deduplicated_shares(spark, data_dir), population
    )
