"""Health cost per inhabitant features: level, lag, change and volatility."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag

from spendpanel.functions.arithmetic import growth_rate
from spendpanel.functions.numbers import parse_european_number
from spendpanel.functions.text import mun_key
from spendpanel.operators.reshape import (
    aggregate_by_year,
    split_coded_labels,
    unpivot_years,
    find_year_columns,
)
from spendpanel.operators.series import history, rolling_stddev
from spendpanel.sources.store import Store
from spendpanel.sources.tables import HEALTH_COSTS

CELL_KEY = ["mun_code", "mun_name", "fiscal_year"]
NAME_YEAR_KEY = ["mun_name", "fiscal_year"]


def unpivot_raw_cells(wide_df: DataFrame) -> DataFrame:
    """Unpivot a wide statistics table to one row per coded row and year, leaving ``cell`` raw."""
    return unpivot_years(
        split_coded_labels(wide_df, "municipality"), ["mun_code", "mun_name"], "cell"
    )


def parse_costs(wide_df: DataFrame) -> DataFrame:
    """Unpivot the wide health cost table and parse its cells as numbers."""
    return unpivot_raw_cells(wide_df).select(
        *CELL_KEY, parse_european_number("cell").alias("cost")
    )


def build_cost_features(
    cells: DataFrame, known_years: Collection[int] | None = None, **extra_aggs: str
) -> DataFrame:
    """Sum costs by municipality name and year, and add lag, change and volatility features.

    Codes are ignored, so a municipality whose code changed remains a single series. SQL aggregates
    in ``extra_aggs`` become the last columns. Passing ``known_years`` avoids a shuffle.
    """
    totals = aggregate_by_year(
        cells, ["mun_name"], known_years, total_cost="sum(cost)", **extra_aggs
    )
    window = history("mun_name")
    cost = col("total_cost")
    previous_cost = lag(cost).over(window)
    relative_change = growth_rate(cost, previous_cost)
    return totals.select(
        *NAME_YEAR_KEY,
        cost,
        previous_cost.alias("total_cost_lag1"),
        (cost - previous_cost).alias("hcpi_diff"),
        relative_change.alias("hcpi_pct"),
        rolling_stddev(cost, window, 3).alias("hcpi_vol3"),
        mun_key("mun_name").alias("mun_key"),
        F.abs(relative_change).alias("hcpi_change"),
        *extra_aggs,
    )


def build_cost_features_from_wide(wide_df: DataFrame) -> DataFrame:
    """Build cost features from a wide health cost table."""
    return build_cost_features(parse_costs(wide_df), find_year_columns(wide_df.columns))


def read_cost_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the health cost table from ``data_dir`` and build its cost features."""
    return build_cost_features_from_wide(HEALTH_COSTS.read(spark, data_dir))


def cost_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed health costs before aggregation.

    One row per coded row and year. A missing or unparseable cell has a null cost.
    """
    return parse_costs(HEALTH_COSTS.read(spark, data_dir))


def cost_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute cost level, change and three-year volatility per municipality and year.

    ``hcpi`` stands for health cost per inhabitant, and the models use the absolute relative change.
    The table is written sorted by name and year, and a rerun overwrites it.
    """
    features = read_cost_features(spark, data_dir).orderBy(*NAME_YEAR_KEY)
    return Store(spark, out_dir)["cost_features"].replace(features).read()
