"""Point-in-time snapshots (vintages) of each market's metrics at past month ends."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, last_day, lead

from spendpanel.functions.arithmetic import null_as_zero, sum_or_zero
from spendpanel.operators.joins import null_safe_join
from spendpanel.operators.series import history
from spendpanel.plans.market.ledger import read_staffing_lines
from spendpanel.runtime import materialize

_MARKET_KEY = ["municipality", "fiscal_year"]


def build_market_vintages(lines: DataFrame) -> DataFrame:
    """Build one cumulative snapshot per market and month in which it received lines.

    Window partitions hold one row per month, so large markets or suppliers do not skew them.
    """
    revenue_history = materialize(_build_supplier_revenue_history(lines))
    deltas = revenue_history.groupBy(*_MARKET_KEY, col("since").alias("as_of")).agg(
        expr("sum(n_lines) AS n_lines"),
        expr("sum(known - before) AS total_revenue"),
        expr("count_if(known > 0) - count_if(before > 0) AS n_suppliers"),
        expr("sum(greatest(known, 0) - greatest(before, 0)) AS joint"),
    )
    market_window = history(*_MARKET_KEY, time="as_of")
    running_totals = {
        name: F.sum(name).over(market_window)
        for name in deltas.drop(*_MARKET_KEY, "as_of").columns
    }
    final_totals = {
        "final_joint": F.sum("joint").over(Window.partitionBy(*_MARKET_KEY))
    }
    vintages = deltas.withColumns(running_totals | final_totals)

    positive_balances = revenue_history.filter("known > 0 AND final > 0").drop(
        "n_lines"
    )
    overlap_sql = "least(try_divide(double(known), joint), try_divide(double(final), final_joint))"
    overlaps = (
        null_safe_join(positive_balances, vintages, _MARKET_KEY)
        .filter("as_of >= since AND (as_of < until OR until IS NULL)")
        .groupBy(*_MARKET_KEY, "as_of")
        .agg(expr(f"sum({overlap_sql}) AS overlap"))
    )
    return vintages.join(overlaps, [*_MARKET_KEY, "as_of"], "left").select(
        *_MARKET_KEY,
        "as_of",
        "n_lines",
        col("total_revenue").cast("double"),
        "n_suppliers",
        null_as_zero("overlap").alias("overlap"),
    )


def _build_supplier_revenue_history(lines: DataFrame) -> DataFrame:
    """Compute running revenue (``known``) per market and supplier, valid in ``[since, until)``."""
    month_end = last_day(col("received_at").cast("date")).alias("since")
    monthly_totals = (
        lines.dropna(subset=_MARKET_KEY)
        .groupBy(*_MARKET_KEY, "supplier", month_end)
        .agg(count("*").alias("n_lines"), sum_or_zero("amount").alias("amount"))
    )
    supplier_window = history(*_MARKET_KEY, "supplier", time="since")
    running_revenue = F.sum("amount").over(supplier_window).cast("decimal(30,2)")
    return monthly_totals.withColumns(
        {
            "known": running_revenue,
            "before": running_revenue - col("amount"),
            "final": F.sum("amount").over(Window.partitionBy(*_MARKET_KEY, "supplier")),
            "until": lead("since").over(supplier_window),
        }
    ).drop("supplier", "amount")


def ledger_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how late-arriving lines revise each municipality's yearly totals and shares.

    ``overlap`` is the fraction of the final supplier mix that was already present at ``as_of``. Use
    it to judge how soon after year end the figures are reliable.
    """
    return build_market_vintages(read_staffing_lines(spark, data_dir))
