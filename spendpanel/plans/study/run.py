"""Run the full study, from raw tables to model results, as a resumable pipeline."""

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, count, count_distinct, lit, when

from spendpanel.operators.joins import union_by_name
from spendpanel.plans.covariates.costs import (
    NAME_YEAR_KEY,
    build_cost_features_from_wide,
)
from spendpanel.plans.covariates.results import build_result_features_from_wide
from spendpanel.plans.elections.blocs import compare_elections
from spendpanel.plans.loyalty.panel import build_panel_from_report, select_sample
from spendpanel.plans.market.ledger import filter_market_lines, aggregate_supplier_sales
from spendpanel.plans.market.shares import (
    filter_by_watchlist,
    sort_for_report,
    compute_market_shares,
    rank_suppliers,
)
from spendpanel.plans.study.frame import Prepared, join_covariates
from spendpanel.plans.study.regressions import run_models
from spendpanel.runtime import materialize, create_report_df, run_concurrently
from spendpanel.sources import tables
from spendpanel.sources.store import Store

STAGES = (
    "ledger_market_share",
    "supplier_ranking",
    "watchlist_market_share",
    "loyalty_panel",
    "analysis_sample",
    "cost_features",
    "operating_result_features",
    "bloc_change",
    "model_frame",
    "loyalty_study",
)
_INPUT_TABLES = (
    tables.INVOICE_LEDGER,
    tables.SUPPLIER_WATCHLIST,
    tables.REPORTED_SHARES,
    tables.POPULATION,
    tables.HEALTH_COSTS,
    tables.OPERATING_RESULTS,
    tables.ELECTION_2015,
    tables.ELECTION_2019,
)


def run_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    stop_before_models: bool = False,
) -> Store:
    """Compute and store every stage missing from ``out_dir``.

    Completed stages are skipped and partially written ones count as missing, so rerunning resumes
    an interrupted run. A stage is also recomputed if an upstream stage has since been replaced.
    To start from scratch, use a new directory.
    """
    store = Store(spark, out_dir)
    _run_preparation_stages(store, data_dir)
    if not stop_before_models:
        run_concurrently(
            spark, partial(ensure_model_frame, store), partial(ensure_results, store)
        )
    return store


def ensure_model_frame(store: Store) -> None:
    """Build ``model_frame`` from the stored prepared tables if it is missing or stale."""
    upstream_versions = store.versions(*Prepared._fields)
    store["model_frame"].ensure(
        lambda: join_covariates(Prepared.load(store)), upstream_versions
    )


def ensure_results(store: Store) -> None:
    """Build ``loyalty_study`` from the stored prepared tables if it is missing or stale."""
    store["loyalty_study"].ensure(
        lambda: run_models(store), store.versions(*Prepared._fields)
    )


def _run_preparation_stages(store: Store, data_dir: str) -> None:
    """Run the eight preparation stages concurrently as five independent branches."""
    spark = store.spark
    # Reading the inputs validates all their columns before anything is written.
    (
        ledger,
        watchlist,
        reported,
        population,
        costs,
        results,
        election_2015,
        election_2019,
    ) = tables.read_all(spark, data_dir, _INPUT_TABLES)

    @cache
    def get_supplier_sales() -> DataFrame:
        return materialize(aggregate_supplier_sales(filter_market_lines(ledger)))

    def run_market_stages() -> None:
        shares = store["ledger_market_share"]
        shares.ensure(
            lambda: sort_for_report(compute_market_shares(get_supplier_sales()))
        )
        store["supplier_ranking"].ensure(lambda: rank_suppliers(get_supplier_sales()))
        upstream_versions = store.versions("ledger_market_share")
        store["watchlist_market_share"].ensure(
            lambda: filter_by_watchlist(shares.read(), watchlist), upstream_versions
        )

    def run_loyalty_stages() -> None:
        panel = store["loyalty_panel"].ensure(
            lambda: build_panel_from_report(reported, population)
        )
        upstream_versions = store.versions("loyalty_panel")
        store["analysis_sample"].ensure(
            lambda: select_sample(panel.read()), upstream_versions
        )

    def build_sorted_cost_features() -> DataFrame:
        return build_cost_features_from_wide(costs).orderBy(*NAME_YEAR_KEY)

    def build_sorted_result_features() -> DataFrame:
        return build_result_features_from_wide(results).orderBy(*NAME_YEAR_KEY)

    run_concurrently(
        spark,
        run_market_stages,
        run_loyalty_stages,
        partial(store["cost_features"].ensure, build_sorted_cost_features),
        partial(
            store["operating_result_features"].ensure, build_sorted_result_features
        ),
        partial(
            store["bloc_change"].ensure,
            lambda: compare_elections(election_2015, election_2019),
        ),
    )


def describe_stages(store: Store) -> DataFrame:
    """Return the row count and number of distinct years for each stored stage."""
    stage_dfs = dict(
        zip(
            STAGES,
            run_concurrently(store.spark, *(store[name].read for name in STAGES)),
        )
    )
    has_year = {name: "fiscal_year" in df.columns for name, df in stage_dfs.items()}
    # Add a placeholder row per stage so that empty stages are still reported.
    parts = [
        create_report_df(store.spark, has_year.items(), "stage string, dated boolean")
    ]
    for name, df in stage_dfs.items():
        year_columns = ["fiscal_year"] if has_year[name] else []
        parts.append(df.select(lit(name).alias("stage"), *year_columns))
    return (
        union_by_name(parts)
        .groupBy("stage")
        .agg(
            (count("*") - 1).alias("n_rows"),
            when(bool_or("dated"), count_distinct("fiscal_year")).alias("n_years"),
        )
    )


def full_study_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store all ten stages of the study, stopping and resuming before the modelling stages.

    This exercises recovery and returns the size of each stored stage. For a normal run, call
    ``run_study``.
    """
    partial_store = run_study(spark, data_dir, out_dir, stop_before_models=True)
    return describe_stages(run_study(spark, data_dir, partial_store.root))
