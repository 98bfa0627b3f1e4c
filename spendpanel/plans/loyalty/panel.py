"""Build the municipality-year loyalty panel and its analysis sample."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, log1p, when

from spendpanel.functions.arithmetic import divide_if_positive
from spendpanel.functions.text import panel_key
from spendpanel.operators.joins import union_by_name
from spendpanel.operators.reshape import (
    aggregate_and_unpivot_years,
    unpivot_years,
    find_year_columns,
)
from spendpanel.operators.series import history
from spendpanel.plans.loyalty.reported import (
    PANEL_KEY,
    build_aligned_facts,
    deduplicate_shares,
    deduplicate_shares_for_years,
    aggregate_yearly_loyalty,
)
from spendpanel.plans.market.ledger import read_staffing_sales
from spendpanel.plans.market.shares import MARKET_SHARE_SCHEMA, compute_market_shares
from spendpanel.sources.store import Store
from spendpanel.sources.tables import POPULATION, REPORTED_SHARES, read_all

MIN_VALID_YEARS = 2


def build_population_spine(population: DataFrame) -> DataFrame:
    """Unpivot the wide population table to one row per municipality and year.

    If several names normalize to the same municipality, the maximum population is used.
    """
    normalized = population.withColumn("municipality", panel_key("municipality"))
    return aggregate_and_unpivot_years(normalized, "municipality", F.max, "inhabitants")


def build_panel(
    shares: DataFrame, spine: DataFrame, known_years: Collection[int] | None = None
) -> DataFrame:
    """Add supplier counts, totals and loyalty to the spine, and derive the panel metrics.

    ``loyalty_adj`` is null unless the municipality was active in both years. Otherwise, turnover
    would measure market entry or exit rather than supplier switching.

    The spine and deduplicated shares are unioned and aggregated to avoid a join. If the spine's
    ``known_years`` are provided, the lag window reuses the aggregation's shuffle.
    """
    combined = union_by_name(
        [build_aligned_facts(shares), spine.withColumn("in_spine", lit(True))]
    )
    spine_aggs = {"inhabitants": "max(inhabitants)", "in_spine": "bool_or(in_spine)"}
    yearly = aggregate_yearly_loyalty(combined, known_years, **spine_aggs).filter(
        "in_spine"
    )
    facts = yearly.fillna(0, ["total_revenue"])
    window = history("municipality")
    n_suppliers = col("num_suppliers")
    revenue = col("total_revenue")
    is_active = revenue > 0
    was_active = lag(is_active).over(window)
    return facts.select(
        *PANEL_KEY,
        n_suppliers,
        revenue,
        "inhabitants",
        "tvd",
        "loyalty",
        is_active.alias("active"),
        was_active.alias("active_lag"),
        when(is_active & was_active, col("loyalty")).alias("loyalty_adj"),
        (n_suppliers - lag(n_suppliers).over(window)).alias("delta_num_suppliers"),
        divide_if_positive(revenue, col("inhabitants")).alias("revenue_per_capita"),
        log1p(n_suppliers).alias("log_num_suppliers"),
    )


def build_panel_from_report(reported: DataFrame, population: DataFrame) -> DataFrame:
    """Build the loyalty panel from raw share lines and a wide population table."""
    years = find_year_columns(population.columns)
    normalized = population.withColumn("municipality", panel_key("municipality"))
    spine = unpivot_years(normalized, ["municipality"], "inhabitants")
    required_years = sorted({year - offset for year in years for offset in (0, 1)})
    return build_panel(
        deduplicate_shares_for_years(reported, required_years), spine, years
    )


def with_valid_years(panel: DataFrame) -> DataFrame:
    """Add ``valid_years``, the count of non-null ``loyalty_adj`` values per municipality."""
    count = F.count("loyalty_adj").over(Window.partitionBy("municipality"))
    return panel.withColumn("valid_years", count)


def select_sample(
    panel: DataFrame, min_valid_years: int = MIN_VALID_YEARS
) -> DataFrame:
    """Select valid loyalty rows for municipalities with at least ``min_valid_years`` of them."""
    valid_rows = with_valid_years(panel.filter("loyalty_adj IS NOT NULL"))
    return valid_rows.filter(col("valid_years") >= min_valid_years).drop("valid_years")


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the loyalty panel from the share report and population table in ``data_dir``."""
    return build_panel_from_report(
        *read_all(spark, data_dir, [REPORTED_SHARES, POPULATION])
    )


def population_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel spine: population per municipality and year.

    Years with zero or null population are kept so that lags never skip a year.
    """
    return build_population_spine(POPULATION.read(spark, data_dir))


def loyalty_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the study's main table: loyalty, supplier count and spending per municipality-year.

    Includes every municipality and year in the population table, even those with no purchases.
    Each run overwrites the stored table.
    """
    return (
        Store(spark, out_dir)["loyalty_panel"]
        .replace(read_panel(spark, data_dir))
        .read()
    )


def analysis_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_valid_years: int = MIN_VALID_YEARS,
) -> DataFrame:
    """Build the panel subset used to fit within-municipality models.

    Includes years with a valid loyalty value, for municipalities with at least ``min_valid_years``
    of them. Each run overwrites the stored table.
    """
    sample = select_sample(read_panel(spark, data_dir), min_valid_years)
    return Store(spark, out_dir)["analysis_sample"].replace(sample).read()


def ledger_loyalty_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the loyalty panel from the invoice ledger, independently of the share report.

    Intermediate market shares are exported as CSV for use outside Spark. They are computed per raw
    municipality name; if keys collide after normalization, the name that sorts first is kept.
    """
    store = Store(spark, out_dir)
    spine = population_long(spark, data_dir)
    csv_export = store.csv("market_share_csv", MARKET_SHARE_SCHEMA)
    shares = csv_export.replace(
        compute_market_shares(read_staffing_sales(spark, data_dir))
    ).read()
    deduplicated = deduplicate_shares(
        shares.withColumn("spelling", col("municipality")), "spelling"
    )
    return (
        store["ledger_loyalty_panel"].replace(build_panel(deduplicated, spine)).read()
    )
