"""The model frame for constant-border areas.

The study joins on present names. A merged municipality therefore loses the costs, results and
seats that its predecessors reported under their own names. This module first maps every source
to the areas derived from the ledger's lineage, then computes the study's measures per area.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    regexp_replace,
    split,
    struct,
    upper,
    when,
)

from spendpanel.functions.arithmetic import finite_max
from spendpanel.functions.numbers import (
    HIGH_PRECISION_DECIMAL,
    parse_accounting_number,
    parse_european_number,
)
from spendpanel.functions.text import mun_key, trim_whitespace, strip_parenthetical
from spendpanel.models.fixed_effects import coefficient_table, fit_within
from spendpanel.models.panel import validate_panel, compute_panel_moments
from spendpanel.operators.joins import (
    null_safe_join,
    union_by_name,
    with_group_aggregates,
)
from spendpanel.operators.reshape import split_coded_labels, unpivot_years
from spendpanel.plans.covariates.costs import build_cost_features
from spendpanel.plans.covariates.results import (
    build_result_features,
    adjust_zero_result,
)
from spendpanel.plans.elections.blocs import (
    classify_majority_change,
    aggregate_seats_by_bloc,
)
from spendpanel.plans.loyalty.panel import (
    build_panel,
    build_population_spine,
    select_sample,
)
from spendpanel.plans.loyalty.reported import PANEL_KEY, deduplicate_shares
from spendpanel.plans.names.lineage import (
    build_constant_border_areas,
    extract_name_links,
)
from spendpanel.plans.study.frame import LOYALTY_MODEL
from spendpanel.runtime import materialize, run_concurrently
from spendpanel.sources import tables

AREA_YEAR_KEY = ["area", "fiscal_year"]

_INPUT_TABLES = (
    tables.INVOICE_LEDGER,
    tables.REPORTED_SHARES,
    tables.POPULATION,
    tables.HEALTH_COSTS,
    tables.OPERATING_RESULTS,
    tables.ELECTION_2015,
    tables.ELECTION_2019,
)


def estimate_member_sizes(links: DataFrame, spine: DataFrame) -> DataFrame:
    """Estimate the population of each municipality name, as ``size``.

    A present municipality uses its mean population. Former populations are unknown, so each
    successor's is split equally among its predecessors. Sizes are constant across years; otherwise
    a shift of weight between members would look like a change in cost.
    """
    present_sizes = (
        spine.filter("inhabitants > 0")
        .groupBy(col("municipality").alias("present"))
        .agg(avg("inhabitants").alias("size"))
    )
    successions = links.filter("present != former")
    predecessor_counts = successions.groupBy("present").agg(
        count("*").alias("n_former")
    )
    former_sizes = null_safe_join(
        successions, predecessor_counts.join(present_sizes, "present"), ["present"]
    ).selectExpr("former AS mun_name", "size / n_former AS inherited")
    return (
        union_by_name(
            [present_sizes.withColumnRenamed("present", "mun_name"), former_sizes]
        )
        .groupBy("mun_name")
        .agg(coalesce(F.max("size"), F.sum("inherited")).alias("size"))
    )


def build_area_lookup(links: DataFrame, spine: DataFrame) -> DataFrame:
    """Map each ``mun_key`` in the ledger to its ``area`` and ``size``.

    Some sources omit a parenthetical qualifier or one half of a bilingual name. Those aliases are
    included too, unless they collide with another full name or would map to more than one area.
    """
    members = build_constant_border_areas(links).join(
        estimate_member_sizes(links, spine), "mun_name", "left"
    )
    full_key = mun_key("mun_name")
    base_key = mun_key(strip_parenthetical("mun_name"))
    aliases = array_union(array(full_key, base_key), split(base_key, " - "))
    keys = members.select(
        explode(aliases).alias("mun_key"), full_key.alias("full"), "area", "size"
    )
    member = struct("area", "size")
    best_match = coalesce(
        F.max(when(col("mun_key") == col("full"), member)),
        when(F.min("area") == F.max("area"), F.max(member)),
    )
    area_lookup = (
        keys.groupBy("mun_key")
        .agg(best_match.alias("member"))
        .filter("member IS NOT NULL")
    )
    return materialize(area_lookup.select("mun_key", "member.*"))


def with_area(
    df: DataFrame, name_col: Column | str, area_lookup: DataFrame
) -> DataFrame:
    """Add ``mun_key``, ``area`` and ``size``. An unmatched name becomes its own area of size 1."""
    joined = null_safe_join(
        df.withColumn("mun_key", mun_key(name_col)), area_lookup, ["mun_key"], "left"
    )
    return joined.withColumn("area", coalesce("area", upper("mun_key"))).fillna(
        {"size": 1}
    )


def build_area_sample(
    shares: DataFrame, spine: DataFrame, area_lookup: DataFrame
) -> DataFrame:
    """Build the area-level loyalty sample, weighting members' deduplicated shares by spending."""
    spending = (
        shares.groupBy(*PANEL_KEY)
        .agg(finite_max(col("total_revenue")).alias("spending"))
        .filter("spending > 0")
    )
    members = with_group_aggregates(
        with_area(spending, "municipality", area_lookup),
        AREA_YEAR_KEY,
        total=F.sum("spending"),
    )
    area_shares = (
        null_safe_join(shares, members, PANEL_KEY)
        .groupBy(col("area").alias("municipality"), "fiscal_year", "supplier")
        .agg(
            expr("sum(share * (spending / total)) AS share"),
            F.max("total").alias("total_revenue"),
        )
    )
    area_spine = (
        with_area(spine, "municipality", area_lookup)
        .groupBy(col("area").alias("municipality"), "fiscal_year")
        .agg(F.sum("inhabitants").alias("inhabitants"))
    )
    return select_sample(build_panel(area_shares, area_spine)).withColumnRenamed(
        "municipality", "area"
    )


def build_area_cells(
    wide_df: DataFrame, value_expr: Column, area_lookup: DataFrame
) -> DataFrame:
    """Add each member's area and size, unpivot the years and parse each ``cell`` into ``value``."""
    # Strip the code and validity years, but keep a county that disambiguates identical names.
    code_or_years_pattern = r"^[0-9]{4}|\([^()]*[0-9][^()]*\)"
    name = regexp_replace(trim_whitespace("municipality"), code_or_years_pattern, "")
    members = with_area(split_coded_labels(wide_df, "municipality"), name, area_lookup)
    return unpivot_years(members, ["area", "mun_key", "size"], "cell").withColumn(
        "value", value_expr
    )


def compute_area_means(cells: DataFrame) -> DataFrame:
    """Compute the size-weighted mean ``value`` over each area's reporting members, per year.

    Costs and results are both ratios, so members are averaged rather than summed. Duplicate rows
    for a member are averaged first, so that it counts once.
    """
    members = cells.groupBy(*AREA_YEAR_KEY, "mun_key", "size").agg(
        avg("value").alias("value")
    )
    return members.groupBy(col("area").alias("mun_name"), "fiscal_year").agg(
        expr("sum(size * value) / sum(size) FILTER (WHERE value IS NOT NULL) AS value")
    )


def compute_area_majorities(
    election_2015: DataFrame, election_2019: DataFrame, area_lookup: DataFrame
) -> DataFrame:
    """Compute each area's seats and leading bloc in 2015 and 2019, across all of its councils."""

    def aggregate_area_seats(election: DataFrame, year: int) -> DataFrame:
        seat_winners = with_area(
            election.filter("antall_mandater > 0"), "kommunenavn", area_lookup
        )
        seats = aggregate_seats_by_bloc(seat_winners, ["area"])
        return seats.withColumnsRenamed(
            {name: f"{name}_{year}" for name in seats.columns[1:]}
        )

    return aggregate_area_seats(election_2015, 2015).join(
        aggregate_area_seats(election_2019, 2019), "area", "full"
    )


def build_area_frame(
    sample: DataFrame, costs: DataFrame, results: DataFrame, majorities: DataFrame
) -> DataFrame:
    """Join the area-level sample with mean costs, operating results and election majorities."""
    cost_features = build_cost_features(
        costs.withColumnRenamed("value", "cost")
    ).selectExpr(
        "mun_name AS area",
        "fiscal_year",
        "total_cost AS cost_per_inhabitant",
        "hcpi_change",
    )
    decimal_value = col("value").cast(HIGH_PRECISION_DECIMAL)
    result_features = build_result_features(
        results.withColumn("counted_value", decimal_value)
    ).selectExpr(
        "mun_name AS area",
        "fiscal_year",
        "total_value AS operating_result",
        "surplus_lag1",
    )
    measures = (
        "inhabitants",
        "num_suppliers",
        "total_revenue",
        "loyalty_adj",
        "log_num_suppliers",
    )
    majority_change = classify_majority_change(
        col("majority_2015"), col("majority_2019")
    )
    return (
        sample.select(*AREA_YEAR_KEY, *measures)
        .join(cost_features.filter("hcpi_change IS NOT NULL"), AREA_YEAR_KEY)
        .join(result_features, AREA_YEAR_KEY, "left")
        .join(majorities, "area", "left")
        .withColumn("change_majority", majority_change)
    )


def merged_area_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a model frame that is comparable across mergers, with one row per area and year.

    In addition to the model variables, it includes the area's population, spending, mean cost and
    operating result, and its seats in both elections.
    """
    (
        ledger,
        reported_shares,
        population,
        costs,
        results,
        election_2015,
        election_2019,
    ) = tables.read_all(spark, data_dir, _INPUT_TABLES)
    spine = build_population_spine(population)
    area_lookup, deduplicated_shares = run_concurrently(
        spark,
        lambda: build_area_lookup(extract_name_links(ledger), spine),
        lambda: materialize(deduplicate_shares(reported_shares)),
    )
    result_expr = adjust_zero_result(parse_accounting_number(col("cell")), col("cell"))
    return build_area_frame(
        build_area_sample(deduplicated_shares, spine, area_lookup),
        compute_area_means(
            build_area_cells(costs, parse_european_number("cell"), area_lookup)
        ),
        compute_area_means(build_area_cells(results, result_expr, area_lookup)),
        compute_area_majorities(election_2015, election_2019, area_lookup),
    )


def merged_area_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fixed-effects loyalty model on constant-border areas."""
    model = replace(LOYALTY_MODEL, entity="area")
    panel = validate_panel(merged_area_panel(spark, data_dir), model)
    return coefficient_table(spark, fit_within(compute_panel_moments(panel, model)))
