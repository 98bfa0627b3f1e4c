"""Operating results and surplus flags per municipality."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bround, col, lag, when

from spendpanel.functions.arithmetic import null_as_zero
from spendpanel.functions.numbers import HIGH_PRECISION_DECIMAL, parse_accounting_number
from spendpanel.operators.reshape import aggregate_by_year, find_year_columns
from spendpanel.operators.series import history
from spendpanel.plans.covariates.costs import CELL_KEY, NAME_YEAR_KEY, unpivot_raw_cells
from spendpanel.sources.store import Store
from spendpanel.sources.tables import OPERATING_RESULTS


def adjust_zero_result(value: Column, raw_cell: Column) -> Column:
    """Replace a reported 0 with 1, treating it as a small surplus that was rounded down.

    The raw text is checked because a nonzero number too small for the data type also parses as 0.
    """
    return when((value == 0) & ~raw_cell.rlike("[1-9]"), 1).otherwise(value)


def parse_results(
    wide_df: DataFrame, data_type: str = HIGH_PRECISION_DECIMAL
) -> DataFrame:
    """Unpivot the wide operating result table and parse its cells, as exact decimals by default."""
    cells = unpivot_raw_cells(wide_df).withColumn(
        "value", parse_accounting_number(col("cell"), data_type)
    )
    adjusted_value = adjust_zero_result(col("value"), col("cell"))
    return cells.select(*CELL_KEY, "value", adjusted_value.alias("counted_value"))


def build_result_features(
    cells: DataFrame, known_years: Collection[int] | None = None
) -> DataFrame:
    """Sum results by municipality name and year, round to two decimals, and flag surpluses.

    A year with only missing cells sums to 0, which is neither a surplus nor a deficit. Passing
    ``known_years`` avoids a shuffle.
    """
    sums = aggregate_by_year(
        cells, ["mun_name"], known_years, total_value="sum(counted_value)"
    )
    totals = sums.withColumn(
        "total_value", bround(null_as_zero("total_value"), 2).cast("double")
    )
    surplus = (col("total_value") > 0).cast("int")
    return totals.withColumns(
        {
            "surplus": surplus,
            "surplus_ge0": (col("total_value") >= 0).cast("int"),
            "surplus_lag1": lag(surplus).over(history("mun_name")),
        }
    )


def build_result_features_from_wide(wide_df: DataFrame) -> DataFrame:
    """Build surplus features from a wide operating result table."""
    return build_result_features(
        parse_results(wide_df), find_year_columns(wide_df.columns)
    )


def read_result_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the operating result table from ``data_dir`` and build its surplus features."""
    return build_result_features_from_wide(OPERATING_RESULTS.read(spark, data_dir))


def operating_result_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed operating results before aggregation.

    ``value`` is the parsed cell, and ``counted_value`` is the adjusted value used in sums.
    """
    return parse_results(OPERATING_RESULTS.read(spark, data_dir), "double")


def operating_result_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the operating result and surplus flags per municipality and year.

    The models use the previous year's flag, which was known when the current year's purchases were
    made. The table is written sorted by name and year, and a rerun overwrites it.
    """
    features = read_result_features(spark, data_dir).orderBy(*NAME_YEAR_KEY)
    return Store(spark, out_dir)["operating_result_features"].replace(features).read()
