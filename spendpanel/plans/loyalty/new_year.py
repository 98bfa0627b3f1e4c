"""Incrementally load one year into the stored panel and sample without a full recompute."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from spendpanel.operators.reshape import find_year_columns
from spendpanel.plans.loyalty.panel import (
    MIN_VALID_YEARS,
    build_panel,
    build_panel_from_report,
    build_population_spine,
    select_sample,
)
from spendpanel.plans.loyalty.reported import PANEL_KEY, deduplicate_shares
from spendpanel.sources.store import Store

_TABLES = ("loyalty_panel", "analysis_sample")


def store_panel_and_sample(
    store: Store,
    reported: DataFrame,
    population: DataFrame,
    min_valid_years: int = MIN_VALID_YEARS,
) -> None:
    """Build and store the panel and the sample that ``add_year`` later extends."""
    panel_table, sample_table = (store.maintained(name, PANEL_KEY) for name in _TABLES)
    panel_table.replace(build_panel_from_report(reported, population))
    sample_table.replace(select_sample(panel_table.read(), min_valid_years))


def add_year(
    store: Store,
    reported: DataFrame,
    population: DataFrame,
    year: int,
    min_valid_years: int = MIN_VALID_YEARS,
) -> DataFrame:
    """Upsert ``year`` into the stored panel and sample, and return the sample.

    Only share lines for that year and the previous one are read. Earlier rows of newly qualifying
    municipalities are backfilled into the sample. ``added`` flags the rows inserted by this year's
    load. Years must be loaded in order, and each load is idempotent.
    """
    years = list(find_year_columns(population.columns))
    if year not in years:
        raise ValueError(f"the population table has no column for {year}")
    previous_year = max((y for y in years if y < year), default=year - 1)
    year_filter = col("fiscal_year").between(previous_year, year)
    recent_panel = build_panel(
        deduplicate_shares(reported.filter(year_filter)),
        build_population_spine(population).filter(year_filter),
    )
    panel_table, sample_table = map(store.maintained, _TABLES)
    panel_table.upsert(recent_panel.filter(col("fiscal_year") == year))

    eligible_rows = select_sample(panel_table.read(), min_valid_years)
    new_rows = eligible_rows.join(sample_table.read(), PANEL_KEY, "left_anti")
    sample_table.upsert(new_rows.withColumn("entered_with", lit(year)))
    is_added = col("entered_with").eqNullSafe(year)
    return sample_table.read().withColumn("added", is_added).drop("entered_with")
