"""Normalize and deduplicate reported shares, and compute supplier turnover per municipality-year."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from spendpanel.functions.arithmetic import (
    clamp,
    finite_or_null,
    finite_max,
    nan_as_null,
    null_as_zero,
    divide_if_positive,
)
from spendpanel.functions.numbers import decimal_point_number
from spendpanel.functions.text import panel_key
from spendpanel.operators.ranking import keep_first
from spendpanel.operators.reshape import aggregate_by_year
from spendpanel.operators.series import align_previous_period
from spendpanel.operators.shares import loyalty_from_distance
from spendpanel.plans.market.ledger import RELATION_KEY
from spendpanel.sources.tables import REPORTED_SHARES

PANEL_KEY = ["municipality", "fiscal_year"]
SHARE_KEY = ["municipality", "fiscal_year", "supplier"]


def normalize_shares(lines: DataFrame) -> DataFrame:
    """Normalize municipality names and add ``share``, clamped to [0, 1].

    The share is the first non-null of the reported fraction, revenue divided by total, and the
    reported percentage. Reported shares may be strings or numbers, and ``share_pct`` is optional.
    """
    dtypes = dict(lines.dtypes)

    def parse_numeric(name: str) -> Column:
        if name not in dtypes:
            return lit(None)
        return (
            decimal_point_number(name)
            if dtypes[name] == "string"
            else nan_as_null(col(name))
        )

    computed_share = nan_as_null(
        divide_if_positive(col("revenue"), finite_or_null(col("total_revenue")))
    )
    share = coalesce(
        parse_numeric("market_share"), computed_share, parse_numeric("share_pct") / 100
    )
    normalized = lines.withColumns(
        {"municipality": panel_key("municipality"), "share": share}
    )
    return normalized.withColumn("share", clamp(col("share")))


def deduplicate_shares(lines: DataFrame, order_col: str = "line_no") -> DataFrame:
    """Keep the first line per municipality, year and supplier, with its share and reported total."""
    normalized = normalize_shares(lines).select(
        *SHARE_KEY, order_col, "share", "total_revenue"
    )
    return keep_first(normalized, SHARE_KEY, order_col)


def deduplicate_shares_for_years(lines: DataFrame, years: Collection[int]) -> DataFrame:
    """Deduplicate shares for ``years``, partitioned so that alignment needs no extra shuffle."""
    first_line_aggs = {
        name: f"min_by({name}, line_no)" for name in ("share", "total_revenue")
    }
    return aggregate_by_year(
        normalize_shares(lines), RELATION_KEY, years, **first_line_aggs
    )


def align_shares(shares: DataFrame) -> DataFrame:
    """Pair each supplier's share with the previous calendar year's, filling missing shares with 0."""
    return align_previous_period(shares, RELATION_KEY, ["share"]).select(
        *SHARE_KEY,
        null_as_zero("share").alias("share_t"),
        null_as_zero("previous_share").alias("share_tm1"),
    )


def aggregate_yearly_facts(shares: DataFrame) -> DataFrame:
    """Compute the supplier count and reported total per municipality and year."""
    total = finite_max(col("total_revenue")).alias("total_revenue")
    return shares.groupBy(*PANEL_KEY).agg(count("*").alias("num_suppliers"), total)


def build_aligned_facts(shares: DataFrame) -> DataFrame:
    """Return each relationship's yearly ``present`` flag and absolute share change (``moved``)."""
    return align_previous_period(
        shares, RELATION_KEY, ["share", "total_revenue"]
    ).select(
        *PANEL_KEY,
        "present",
        nan_as_null(col("total_revenue")).alias("total_revenue"),
        F.abs(null_as_zero("share") - null_as_zero("previous_share")).alias("moved"),
    )


def aggregate_yearly_loyalty(
    aligned_facts: DataFrame,
    known_years: Collection[int] | None = None,
    **extra_aggs: str,
) -> DataFrame:
    """Aggregate ``build_aligned_facts`` output by year with ``tvd``, ``loyalty`` and ``extra_aggs``.

    The result includes a municipality's first year and the year after its last, where every share
    appears as a gain or loss. The panel masks both.
    """
    yearly = aggregate_by_year(
        aligned_facts,
        ["municipality"],
        known_years,
        num_suppliers="count_if(present)",
        total_revenue="max(total_revenue)",
        tvd="sum(moved / 2)",
        **extra_aggs,
    )
    return yearly.withColumns(
        {
            "total_revenue": finite_or_null(col("total_revenue")),
            "loyalty": loyalty_from_distance(col("tvd")),
        }
    )


def read_deduplicated_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the share report in ``data_dir``."""
    return deduplicate_shares(REPORTED_SHARES.read(spark, data_dir))


def resolved_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated share report with one normalized share per line.

    The first line per municipality, year and supplier is kept, even if its share is null.
    ``line_no`` identifies the source line in the report.
    """
    return read_deduplicated_shares(spark, data_dir).drop("total_revenue")


def aligned_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each relationship's current and prior-year share, the inputs to turnover.

    A supplier that exits gets a row for the following year with a share of 0.
    """
    return align_shares(read_deduplicated_shares(spark, data_dir))


def share_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unadjusted loyalty: one minus the year-over-year turnover in supplier shares.

    Returns one row per municipality and year. Market entry and exit count as turnover here; use
    ``loyalty_panel`` for analysis.
    """
    turnover = aggregate_yearly_loyalty(
        build_aligned_facts(read_deduplicated_shares(spark, data_dir))
    )
    return turnover.select(*PANEL_KEY, "tvd", "loyalty")


def market_year_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's supplier count and total revenue from the share report.

    The report repeats the total on every line, sometimes inconsistently, so the maximum is used.
    """
    return aggregate_yearly_facts(read_deduplicated_shares(spark, data_dir))
