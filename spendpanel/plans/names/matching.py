"""Municipality name coverage across sources, and fuzzy match suggestions for unmatched names."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, regexp_replace, struct, trim

from spendpanel.functions.arithmetic import null_as_zero
from spendpanel.functions.text import mun_key, panel_key, upper_key
from spendpanel.operators.edit_distance import find_fuzzy_matches
from spendpanel.operators.joins import null_safe_join, union_by_name
from spendpanel.operators.reshape import split_coded_labels
from spendpanel.runtime import materialize
from spendpanel.sources import tables


def build_spelling_keys(sources: Iterable[DataFrame]) -> DataFrame:
    """Count the rows per spelling in the single-column ``sources`` and add the three join keys."""
    spellings = union_by_name(names.toDF("spelling") for names in sources).dropna()
    spelling_counts = spellings.groupBy("spelling").agg(count("*").alias("n_rows"))
    return spelling_counts.withColumns(
        {
            "upper_key": upper_key("spelling"),
            "panel_key": panel_key("spelling"),
            "mun_key": mun_key("spelling"),
        }
    )


def compute_source_coverage(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per ``mun_key``, with a presence flag for each single-column source."""
    flagged_names = union_by_name(
        names.toDF("name").dropna().withColumn(flag, lit(True))
        for flag, names in sources.items()
    )
    presence_flags = [(count(flag) > 0).alias(flag) for flag in sources]
    return flagged_names.groupBy(mun_key("name").alias("mun_key")).agg(*presence_flags)


def suggest_matches(names: DataFrame, other_names: DataFrame) -> DataFrame:
    """For each unmatched key in ``names``, suggest the nearest unmatched key in ``other_names``.

    The search ignores parenthetical qualifiers, since the statistics tables' names lack them.
    """
    keys = materialize(
        compute_source_coverage({"own": names, "other": other_names}).filter(
            "own != other"
        )
    )
    search_key = trim(regexp_replace("mun_key", r"(?s)\(.*\)", ""))
    unmatched = keys.filter("own").select("mun_key", search_key.alias("search"))
    best_matches = (
        find_fuzzy_matches(
            unmatched.select("search"), keys.filter("other").select("mun_key")
        )
        .groupBy("search", "distance")
        .agg(F.min("candidate").alias("suggestion"), count("*").alias("n_nearest"))
        .groupBy("search")
        .agg(F.min(struct("distance", "suggestion", "n_nearest")).alias("best"))
    )
    return null_safe_join(unmatched, best_matches, ["search"], "left").select(
        "mun_key",
        "best.suggestion",
        "best.distance",
        null_as_zero("best.n_nearest").alias("n_nearest"),
    )


def _read_names(
    spark: SparkSession, data_dir: str, sources: Collection[tables.InputTable]
) -> list[DataFrame]:
    """Read each input table's municipality names as a single-column DataFrame."""
    name_dfs = []
    for table, df in zip(
        sources, tables.read_all(spark, data_dir, sources), strict=True
    ):
        if table in (tables.HEALTH_COSTS, tables.OPERATING_RESULTS):
            name_dfs.append(split_coded_labels(df, "municipality").select("mun_name"))
        elif table in (tables.ELECTION_2015, tables.ELECTION_2019):
            name_dfs.append(df.select("kommunenavn"))
        else:
            name_dfs.append(df.select("municipality"))
    return name_dfs


def municipality_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the join keys of each municipality spelling, for debugging join mismatches.

    Returns one row per spelling in the ledger, share report, population table and elections.
    """
    sources = (
        tables.INVOICE_LEDGER,
        tables.REPORTED_SHARES,
        tables.POPULATION,
        tables.ELECTION_2015,
        tables.ELECTION_2019,
    )
    return build_spelling_keys(_read_names(spark, data_dir, sources))


def name_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the six sources contain each municipality name.

    A name that is in the population table but not in the cost table is silently dropped from the
    models.
    """
    sources = {
        "in_population": tables.POPULATION,
        "in_shares": tables.REPORTED_SHARES,
        "in_costs": tables.HEALTH_COSTS,
        "in_results": tables.OPERATING_RESULTS,
        "in_election_2015": tables.ELECTION_2015,
        "in_election_2019": tables.ELECTION_2019,
    }
    return compute_source_coverage(
        dict(zip(sources, _read_names(spark, data_dir, sources.values()), strict=True))
    )


def name_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest cost-table name for each unmatched municipality, to find misspellings.

    Suggestions have an edit distance of at most 2. Review them manually, especially where
    ``n_nearest`` is greater than 1.
    """
    return suggest_matches(
        *_read_names(spark, data_dir, [tables.POPULATION, tables.HEALTH_COSTS])
    )
