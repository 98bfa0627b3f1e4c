"""Population-weighted health costs and operating results for constant-border areas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    bround,
    coalesce,
    col,
    expr,
    lag,
    lit,
    upper,
    when,
)

from spendpanel.functions.arithmetic import growth_rate, null_as_zero
from spendpanel.functions.text import mun_key
from spendpanel.operators.joins import null_safe_join, union_by_name
from spendpanel.operators.reshape import unpivot_years
from spendpanel.operators.series import history, lag_one_period
from spendpanel.plans.covariates.costs import NAME_YEAR_KEY, parse_costs
from spendpanel.plans.covariates.results import parse_results
from spendpanel.plans.names.lineage import (
    build_constant_border_areas,
    extract_name_links,
)
from spendpanel.plans.study.frame import MODEL_KEY
from spendpanel.sources import tables

_INPUT_TABLES = (
    tables.INVOICE_LEDGER,
    tables.FORMER_POPULATION,
    tables.POPULATION,
    tables.HEALTH_COSTS,
    tables.OPERATING_RESULTS,
)


def build_population_weights(former_df: DataFrame, present_df: DataFrame) -> DataFrame:
    """Build the population ``weight`` per municipality key and year, using that year's borders.

    The table of former municipalities takes precedence, because a name reused by a successor has
    the successor's larger population in the present table.
    """
    populations = union_by_name(
        unpivot_years(
            wide_df.withColumn("mun_key", mun_key("municipality")), ["mun_key"], name
        )
        for name, wide_df in (("former", former_df), ("present", present_df))
    )
    return populations.groupBy(*MODEL_KEY).agg(
        expr("coalesce(max(former), max(present)) AS weight")
    )


def compute_area_statistics(
    costs: DataFrame, results: DataFrame, lineage: DataFrame, weights: DataFrame
) -> DataFrame:
    """Average costs and results per area and year, and add the cost change and lagged surplus."""
    name_totals = (
        union_by_name([costs, results.withColumn("in_results", lit(True))])
        .groupBy(*NAME_YEAR_KEY)
        .agg(
            F.sum("cost").alias("cost"),
            bround(F.sum("counted_value"), 2).alias("result"),
            bool_or("in_results").alias("in_results"),
        )
        .withColumn("mun_key", mun_key("mun_name"))
    )
    areas = lineage.groupBy(mun_key("mun_name").alias("mun_key")).agg(
        F.min("area").alias("area")
    )
    members = null_safe_join(
        null_safe_join(name_totals, weights, MODEL_KEY, "left"),
        areas,
        ["mun_key"],
        "left",
    )
    area = coalesce("area", upper("mun_key")).alias("area")
    area_means = members.groupBy(area, "fiscal_year").agg(
        _weighted_mean("cost").alias("cost"),
        when(bool_or("in_results"), null_as_zero(_weighted_mean("result"))).alias(
            "operating_result"
        ),
    )
    area_window = history("area")
    return area_means.withColumns(
        {
            "hcpi_change": F.abs(
                growth_rate(col("cost"), lag("cost").over(area_window))
            ),
            "surplus_lag1": (lag_one_period("operating_result", area_window) > 0).cast(
                "int"
            ),
        }
    )


def _weighted_mean(value_col: str) -> Column:
    """Aggregate to the weighted mean, or the unweighted one if any value lacks a positive weight.

    Decimals are summed before casting to double, so the mean operating result has the exact sign.
    """
    not_null_filter = f"FILTER (WHERE {value_col} IS NOT NULL)"
    return expr(f"""IF(
        bool_and(coalesce(weight, 0) > 0) {not_null_filter},
        try_divide(double(sum({value_col} * weight)), sum(weight) {not_null_filter}),
        try_divide(double(sum({value_col})), count({value_col})))""")


def merged_area_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return costs and operating results per area and year, comparable across the 2020 mergers.

    Both are ratios, so an area's former and present municipalities are combined with a
    population-weighted mean rather than a sum.
    """
    ledger, former_df, present_df, costs, results = tables.read_all(
        spark, data_dir, _INPUT_TABLES
    )
    return compute_area_statistics(
        parse_costs(costs),
        parse_results(results),
        build_constant_border_areas(extract_name_links(ledger)),
        build_population_weights(former_df, present_df),
    )
