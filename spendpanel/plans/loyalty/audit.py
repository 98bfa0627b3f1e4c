"""Data quality checks for the share report and reconciliation against the invoice ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    when,
)

from spendpanel.functions.arithmetic import finite_or_null, nan_as_null, sum_or_zero
from spendpanel.functions.text import panel_key
from spendpanel.operators.joins import union_by_name
from spendpanel.plans.loyalty.reported import PANEL_KEY, SHARE_KEY, normalize_shares
from spendpanel.plans.market.ledger import read_staffing_lines
from spendpanel.sources.tables import REPORTED_SHARES


def audit_reported_shares(reported: DataFrame) -> DataFrame:
    """Count duplicate keys, missing shares and distinct totals per municipality and year.

    Lines are first counted by key and reported revenue. Any line outside the group containing a
    key's first line is a conflict, so conflicts are detected without a self-join.
    """
    first_line_aggs = [
        min_by(name, "line_no").alias(name) for name in ("share", "total_revenue")
    ]
    revenue_groups = (
        normalize_shares(reported)
        .groupBy(*SHARE_KEY, nan_as_null(col("revenue")))
        .agg(
            count("*").alias("n_lines"),
            F.min("line_no").alias("line_no"),
            *first_line_aggs,
        )
    )
    supplier_stats = revenue_groups.groupBy(*SHARE_KEY).agg(
        F.sum("n_lines").alias("n_lines"),
        min_by("n_lines", "line_no").alias("n_agreeing"),
        *first_line_aggs,
    )
    return supplier_stats.groupBy(*PANEL_KEY).agg(
        count("*").alias("n_kept"),
        F.sum(col("n_lines") - 1).alias("n_dropped"),
        F.sum(col("n_lines") - col("n_agreeing")).alias("n_conflicting"),
        count_if(col("share").isNull()).alias("n_no_share"),
        count_distinct(finite_or_null(col("total_revenue"))).alias("n_totals"),
        sum_or_zero("share").alias("share_sum"),
    )


def reconcile_revenue(ledger_lines: DataFrame, reported: DataFrame) -> DataFrame:
    """Compare each supplier's revenue in ``ledger_lines`` with its first reported revenue."""
    combined = union_by_name(
        [
            ledger_lines.select(*SHARE_KEY, "amount", lit(True).alias("invoiced")),
            reported.select(*SHARE_KEY, "line_no", "revenue"),
        ]
    )
    in_ledger = count("invoiced") > 0
    in_report = count("line_no") > 0
    found_in = (
        when(in_ledger & in_report, "both")
        .when(in_ledger, "ledger")
        .otherwise("report")
    )
    comparison = (
        combined.withColumn("municipality", panel_key("municipality"))
        .groupBy(*SHARE_KEY)
        .agg(
            found_in.alias("found_in"),
            when(in_ledger, sum_or_zero("amount"))
            .cast("double")
            .alias("ledger_revenue"),
            finite_or_null(min_by("revenue", "line_no")).alias("reported_revenue"),
        )
    )
    return comparison.withColumn(
        "difference", col("reported_revenue") - col("ledger_revenue")
    )


def reported_share_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for the share report per municipality and year.

    A valid market has no dropped lines, one distinct total, and a ``share_sum`` near 1. A conflict
    is a duplicate line whose revenue differs from the first line for its key.
    """
    return audit_reported_shares(REPORTED_SHARES.read(spark, data_dir))


def share_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile supplier revenue between the share report and the ledger.

    Returns one row per municipality, year and supplier in either source. ``found_in`` indicates
    which sources contain the key.
    """
    reported = REPORTED_SHARES.read(spark, data_dir)
    return reconcile_revenue(read_staffing_lines(spark, data_dir), reported)
