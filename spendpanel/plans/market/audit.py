"""Data quality checks for the ledger: unparseable amounts, lost negative signs and duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from spendpanel.functions.arithmetic import rounded_ratio, sum_or_zero
from spendpanel.functions.numbers import parse_amount_lenient
from spendpanel.functions.text import fingerprint
from spendpanel.operators.joins import with_group_aggregates
from spendpanel.plans.market.ledger import (
    MARKET_KEY,
    is_in_market,
    cast_decimals_to_double,
    with_amount,
)
from spendpanel.sources.tables import INVOICE_LEDGER, LEDGER_SOURCE_COLUMNS


def deduplicate_lines(ledger: DataFrame) -> DataFrame:
    """Deduplicate identical lines and record the occurrence count in ``copies``.

    Resent lines are exact duplicates, so no ordering within a group is needed.
    """
    row_fingerprint = fingerprint(LEDGER_SOURCE_COLUMNS).alias("fingerprint")
    grouped = with_amount(ledger).groupBy(
        row_fingerprint, "supplier", *MARKET_KEY, "revenue", "amount"
    )
    return grouped.agg(count("*").alias("copies"))


def audit_amounts(ledger: DataFrame) -> DataFrame:
    """Count and sum lines with data quality issues per municipality and year."""
    markets = deduplicate_lines(ledger).groupBy("municipality", "fiscal_year")
    copies = col("copies")
    amount = col("amount")
    raw_amount = col("revenue")
    has_digit = coalesce(raw_amount.rlike("[0-9]"), lit(False))
    is_sign_lost = (amount > 0) & (
        raw_amount.contains("\N{MINUS SIGN}") | raw_amount.contains("(")
    )

    def count_lines_if(condition: Column) -> Column:
        return sum_or_zero(when(condition, copies))

    audit = markets.agg(
        F.sum(copies).alias("n_lines"),
        count_lines_if(~has_digit).alias("n_missing"),
        count_lines_if(has_digit & amount.isNull()).alias("n_unreadable"),
        count_lines_if(is_sign_lost).alias("n_sign_lost"),
        sum_or_zero(when(is_sign_lost, amount * copies)).alias("sign_lost_amount"),
        F.sum(copies - 1).alias("n_resent"),
        sum_or_zero(amount * (copies - 1)).alias("resent_amount"),
        sum_or_zero(amount * copies).alias("total_revenue"),
    )
    return cast_decimals_to_double(audit)


def compute_corrected_shares(ledger: DataFrame) -> DataFrame:
    """Compute revenue and share with and without lenient amount parsing and deduplication."""
    sales = (
        deduplicate_lines(ledger)
        .groupBy("supplier", *MARKET_KEY)
        .agg(
            sum_or_zero(col("amount") * col("copies")).alias("revenue"),
            sum_or_zero(parse_amount_lenient("revenue")).alias("corrected_revenue"),
        )
    )
    totals = with_group_aggregates(
        sales,
        MARKET_KEY,
        total=F.sum("revenue"),
        corrected_total=F.sum("corrected_revenue"),
    )
    share_cols = {
        "market_share": rounded_ratio(col("revenue"), col("total")),
        "corrected_share": rounded_ratio(
            col("corrected_revenue"), col("corrected_total")
        ),
    }
    return cast_decimals_to_double(
        totals.withColumns(share_cols).drop("total", "corrected_total")
    )


def ledger_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for each municipality-year's staffing total.

    Counts missing or unparseable amounts, lost negative signs and duplicate lines, and sums the
    amounts affected by lost signs and duplicates.
    """
    return audit_amounts(INVOICE_LEDGER.read(spark, data_dir).filter(is_in_market()))


def corrected_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare staffing shares before and after correcting the issues found by the audit."""
    return compute_corrected_shares(
        INVOICE_LEDGER.read(spark, data_dir).filter(is_in_market())
    )
