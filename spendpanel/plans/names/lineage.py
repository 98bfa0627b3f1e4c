"""Entity resolution across municipality mergers and splits, and supplier name changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, count_distinct, lit, nullif

from spendpanel.functions.arithmetic import sum_or_zero
from spendpanel.functions.text import panel_key
from spendpanel.operators.components import with_connected_component
from spendpanel.operators.joins import null_safe_join, with_group_aggregates
from spendpanel.plans.market.ledger import amount_in_market
from spendpanel.runtime import materialize
from spendpanel.sources.tables import INVOICE_LEDGER


def extract_name_links(ledger: DataFrame) -> DataFrame:
    """Extract distinct pairs of a buyer's ``present`` and ``former`` name; either may be null."""
    raw_names = ledger.select("municipality", "original_municipality").distinct()
    normalized_cols = (
        nullif(panel_key(column), lit("")) for column in raw_names.columns
    )
    return materialize(
        raw_names.select(*normalized_cols).toDF("present", "former").distinct()
    )


def build_constant_border_areas(links: DataFrame) -> DataFrame:
    """Map each name to its ``area``, the name that sorts first in its connected component."""
    names = (
        links.selectExpr(
            "stack(2, present, true, former, false) AS (mun_name, is_present)"
        )
        .dropna()
        .groupBy("mun_name")
        .agg(bool_or("is_present").alias("is_present"))
    )
    areas = with_connected_component(names, "mun_name", links, "area")
    areas_with_counts = with_group_aggregates(areas, ["area"], n_names=count("*"))
    return areas_with_counts.select("mun_name", "area", "n_names", "is_present")


def resolve_firm_identities(ledger: DataFrame) -> DataFrame:
    """Group supplier names that are transitively linked by shared registration numbers."""
    registrations = materialize(
        ledger.filter("supplier IS NOT NULL")
        .groupBy("supplier", "org_number")
        .agg(F.sum(amount_in_market()).alias("revenue"))
    )
    # Linking each name to the minimum name per org_number connects them without pairwise edges.
    edges = with_group_aggregates(
        registrations.filter("org_number IS NOT NULL"),
        ["org_number"],
        first_name=F.min("supplier"),
    )
    components = with_connected_component(
        registrations, "supplier", edges.select("supplier", "first_name"), "firm"
    )
    totals = components.groupBy("firm").agg(
        count_distinct("supplier").alias("n_names"),
        count_distinct("org_number").alias("n_org_numbers"),
        sum_or_zero("revenue").cast("double").alias("firm_revenue"),
    )
    return null_safe_join(
        components.select("supplier", "firm").distinct(), totals, ["firm"], "left"
    )


def municipality_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group former and present municipalities into constant-border areas.

    Each ledger line has the buyer's original and present name. Names that are linked this way,
    directly or transitively, form one area.
    """
    return build_constant_border_areas(
        extract_name_links(INVOICE_LEDGER.read(spark, data_dir))
    )


def supplier_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve supplier names to firms and add each firm's total staffing revenue.

    Returns one row per name. A firm's canonical name is the first of its names in sort order.
    """
    return resolve_firm_identities(INVOICE_LEDGER.read(spark, data_dir))
