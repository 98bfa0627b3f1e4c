"""Parse ledger amounts and aggregate staffing revenue at any grain.

Amounts are aggregated as exact decimals and cast to double only in a job's output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import DecimalType

from spendpanel.functions.arithmetic import sum_or_zero
from spendpanel.functions.numbers import parse_ledger_amount
from spendpanel.operators.reshape import aggregate_grouping_sets
from spendpanel.sources.tables import INVOICE_LEDGER

# The ledger's main_area for temporary staffing.
STAFFING_AREA = "Bemanning"

MARKET_KEY = ("fiscal_year", "municipality")
RELATION_KEY = ("municipality", "supplier")

REVENUE_GRAINS = {
    "detail": ("supplier", "fiscal_year", "municipality", "function_area", "county"),
    "supplier_market": ("supplier", "fiscal_year", "municipality"),
    "market": ("fiscal_year", "municipality"),
    "supplier": ("supplier",),
}


def is_in_market(main_area: str = STAFFING_AREA) -> Column:
    """Return a predicate for ledger lines that match ``main_area`` exactly."""
    return col("main_area") == main_area


def amount_in_market(main_area: str = STAFFING_AREA) -> Column:
    """Parse the amount for lines in the market; skip parsing and return null for other lines."""
    return parse_ledger_amount(when(is_in_market(main_area), col("revenue")))


def with_amount(ledger: DataFrame) -> DataFrame:
    """Add ``amount`` by parsing the ``revenue`` string as a decimal."""
    return ledger.withColumn("amount", parse_ledger_amount("revenue"))


def filter_market_lines(ledger: DataFrame, main_area: str = STAFFING_AREA) -> DataFrame:
    """Filter the ledger to one market and parse its amounts, as input to the market analyses."""
    return with_amount(ledger.filter(is_in_market(main_area)))


def sum_revenue_by(lines: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum the amounts per key as ``revenue``, ignoring unparseable amounts."""
    return lines.groupBy(*keys).agg(sum_or_zero("amount").alias("revenue"))


def aggregate_supplier_sales(lines: DataFrame) -> DataFrame:
    """Sum decimal revenue per supplier, year and municipality, without normalizing the keys."""
    return sum_revenue_by(lines, "supplier", *MARKET_KEY)


def is_purchase() -> Column:
    """Return a predicate for sales with positive revenue and non-null buyer, supplier and year."""
    return expr(
        "revenue > 0 AND supplier IS NOT NULL AND municipality IS NOT NULL"
        " AND fiscal_year IS NOT NULL"
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Call after aggregation to keep sums exact."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})


def read_staffing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staffing lines from the ledger in ``data_dir``."""
    return filter_market_lines(INVOICE_LEDGER.read(spark, data_dir))


def read_staffing_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger in ``data_dir`` and sum staffing revenue per supplier, year and municipality."""
    return aggregate_supplier_sales(read_staffing_lines(spark, data_dir))


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staffing sales in ``data_dir`` that satisfy ``is_purchase``."""
    return read_staffing_sales(spark, data_dir).filter(is_purchase())


def ledger_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed amount of each ledger line, across all markets.

    Start here when debugging an incorrect total: unparseable values have a null amount and are
    excluded from all sums.
    """
    lines = with_amount(INVOICE_LEDGER.read(spark, data_dir))
    return cast_decimals_to_double(lines.select("line_no", "amount"))


def revenue_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up staffing revenue from service area to supplier level for drill-down analysis.

    ``grain`` identifies each row's aggregation level, and keys outside that level are null. Every
    level sums to the same total.
    """
    detail = sum_revenue_by(
        read_staffing_lines(spark, data_dir), *REVENUE_GRAINS["detail"]
    )
    return cast_decimals_to_double(
        aggregate_grouping_sets(
            detail, REVENUE_GRAINS, F.sum("revenue").alias("revenue")
        )
    )
