"""Approximate profiling of the whole ledger, using fixed-size sketches and a single scan."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
)

from spendpanel.operators.reshape import aggregate_grouping_sets
from spendpanel.plans.market.ledger import with_amount
from spendpanel.sources.tables import INVOICE_LEDGER

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION_BITS = 14
# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000

_GRAINS = {
    "county_year": ("county", "fiscal_year"),
    "county": ("county",),
    "year": ("fiscal_year",),
    "all": (),
}
_DISTINCT_COUNT_COLUMNS = {
    "n_suppliers": ("supplier",),
    "n_municipalities": ("municipality",),
    "n_relations": ("supplier", "municipality"),
}
_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def estimate_distinct_counts(ledger: DataFrame) -> DataFrame:
    """Estimate distinct suppliers, buyers and their pairs; subtotals merge county-year sketches."""
    sketches = ledger.groupBy(*_GRAINS["county_year"]).agg(
        count("*").alias("n_lines"),
        *(
            _build_hll_sketch(columns).alias(name)
            for name, columns in _DISTINCT_COUNT_COLUMNS.items()
        ),
    )
    merged = aggregate_grouping_sets(
        sketches,
        _GRAINS,
        F.sum("n_lines").alias("n_lines"),
        *(hll_union_agg(name).alias(name) for name in _DISTINCT_COUNT_COLUMNS),
    )
    # The estimate of an unmerged sketch depends on insertion order. Unioning the sketch with
    # itself makes the estimate depend only on the set of values.
    return merged.withColumns(
        {
            name: hll_sketch_estimate(hll_union(name, name))
            for name in _DISTINCT_COUNT_COLUMNS
        }
    )


def _build_hll_sketch(columns: tuple[str, ...]) -> Column:
    all_not_null = expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))
    return hll_sketch_agg(when(all_not_null, xxhash64(*columns)), HLL_PRECISION_BITS)


def estimate_amount_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate line amount quantiles per market and year, with exact count, min and max."""
    amount = col("amount").cast("double")
    grouped = with_amount(ledger).groupBy("main_area", "fiscal_year")
    summary = grouped.agg(
        count(amount).alias("n_amounts"),
        F.min(amount).alias("min_amount"),
        percentile_approx(amount, list(_QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "found"
        ),
        F.max(amount).alias("max_amount"),
    )
    return summary.filter("n_amounts > 0").select(
        "main_area",
        "fiscal_year",
        "n_amounts",
        "min_amount",
        *(col("found")[index].alias(name) for index, name in enumerate(_QUANTILES)),
        "max_amount",
    )


def approx_market_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct suppliers, buyers and supplier-buyer pairs in the whole health market.

    Returns counts per county and year, per county, per year and overall. Line counts are exact; the
    distinct counts have a standard error below 1%.
    """
    return estimate_distinct_counts(INVOICE_LEDGER.read(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of line amounts for each market and year.

    A maximum far above ``p99`` usually indicates a misparsed decimal separator. Only the four
    quantiles are approximate.
    """
    return estimate_amount_quantiles(INVOICE_LEDGER.read(spark, data_dir))
