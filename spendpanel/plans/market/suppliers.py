"""Supplier metrics over time: revenue trends, customer acquisition and churn, and tenure."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    first,
    lag,
    sequence,
    when,
)

from spendpanel.functions.arithmetic import growth_rate, sum_or_zero
from spendpanel.operators.series import (
    align_previous_period,
    history,
    rolling_stddev,
    with_streak_id,
)
from spendpanel.operators.shares import with_weight
from spendpanel.plans.market.ledger import (
    RELATION_KEY,
    cast_decimals_to_double,
    read_purchases,
    read_staffing_lines,
    sum_revenue_by,
)


def compute_supplier_trends(lines: DataFrame) -> DataFrame:
    """Compute national revenue, share, growth and three-year volatility per supplier and year."""
    sales = sum_revenue_by(
        lines.filter("fiscal_year IS NOT NULL"), "supplier", "fiscal_year"
    )
    shares = cast_decimals_to_double(
        with_weight(sales, ["fiscal_year"], "revenue", "national_share")
    )
    supplier_window = history("supplier")
    previous_revenue = lag("revenue").over(supplier_window)
    return shares.withColumns(
        {
            "previous_year": lag("fiscal_year").over(supplier_window),
            "revenue_lag1": previous_revenue,
            "revenue_pct": growth_rate(col("revenue"), previous_revenue),
            "revenue_vol3": rolling_stddev("revenue", supplier_window, 3),
        }
    )


def decompose_revenue_change(purchases: DataFrame) -> DataFrame:
    """Decompose each supplier's yearly revenue change by won, retained and lost municipalities."""
    revenue = col("revenue")
    previous_revenue = col("previous_revenue")
    is_won = previous_revenue.isNull()
    is_lost = revenue.isNull()
    changes = (
        align_previous_period(purchases, RELATION_KEY, ["revenue"])
        .groupBy("supplier", "fiscal_year")
        .agg(
            count_if(is_won).alias("n_won"),
            count_if(~is_won & ~is_lost).alias("n_kept"),
            count_if(is_lost).alias("n_lost"),
            sum_or_zero(when(is_won, revenue)).alias("won_revenue"),
            sum_or_zero(revenue - previous_revenue).alias("kept_change"),
            sum_or_zero(when(is_lost, previous_revenue)).alias("lost_revenue"),
        )
    )
    return cast_decimals_to_double(
        changes.filter(col("fiscal_year") <= _latest_year(purchases))
    )


def build_tenure_spells(purchases: DataFrame) -> DataFrame:
    """Build one row per spell of consecutive years that a municipality bought from a supplier."""
    spells = (
        with_streak_id(purchases, RELATION_KEY, "run")
        .groupBy(*RELATION_KEY, "run")
        .agg(
            F.min("fiscal_year").alias("first_year"),
            F.max("fiscal_year").alias("last_year"),
            count("*").cast("int").alias("n_years"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
    )
    return spells.drop("run").withColumn(
        "ongoing", col("last_year") == _latest_year(purchases)
    )


def compute_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute the number and share of spells still active each year, per start-year cohort.

    A cohort has rows for as long as any of its spells is active. The earliest cohort is
    left-censored: it includes relationships that began before the ledger's first year.
    """
    spell_counts = (
        build_tenure_spells(purchases).groupBy("first_year", "last_year").count()
    )
    active_counts = (
        spell_counts.withColumn(
            "fiscal_year", explode(sequence("first_year", "last_year"))
        )
        .groupBy("first_year", "fiscal_year")
        .agg(F.sum("count").alias("n_lasting"))
    )
    cohort_size = first("n_lasting").over(history("first_year"))
    return active_counts.withColumn("retention", col("n_lasting") / cohort_size)


def _latest_year(purchases: DataFrame) -> Column:
    return purchases.select(F.max("fiscal_year")).scalar()


def supplier_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's yearly national revenue, share, growth and volatility.

    Years without sales are not gap-filled, so ``previous_year`` gives each row's comparison year.
    """
    return compute_supplier_trends(read_staffing_lines(spark, data_dir))


def supplier_wins_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each supplier's revenue change to new, retained and churned customers.

    Returns one row per supplier and year. The total change equals
    ``won_revenue + kept_change - lost_revenue``.
    """
    return decompose_revenue_change(read_purchases(spark, data_dir))


def supplier_tenure_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return supplier-buyer relationship durations, one row per spell of consecutive years.

    A spell is ``ongoing`` if it reaches the ledger's last year. It is then right-censored, so its
    true length is not known yet.
    """
    return build_tenure_spells(read_purchases(spark, data_dir))


def supplier_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly retention of staffing relationships by start-year cohort."""
    return compute_cohort_retention(read_purchases(spark, data_dir))
