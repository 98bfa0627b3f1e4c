"""Refresh a stored study with revised costs and report how its results changed."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from spendpanel.operators.differences import diff_tables
from spendpanel.operators.joins import null_safe_join, union_by_name
from spendpanel.plans.covariates.costs import (
    CELL_KEY,
    NAME_YEAR_KEY,
    build_cost_features,
    parse_costs,
)
from spendpanel.plans.deliveries.loads import COST_DELIVERY, load_files
from spendpanel.plans.deliveries.merges import get_latest_revisions
from spendpanel.plans.study.frame import store_prepared_tables
from spendpanel.plans.study.run import ensure_model_frame, ensure_results
from spendpanel.runtime import materialize_as_table
from spendpanel.sources import tables
from spendpanel.sources.store import (
    RETIRED,
    InjectedFailureError,
    Store,
    compute_content_version,
    fail_after,
)

STATISTIC_KEY = ["model", "term", "statistic"]
REVISED_STAGES = ("cost_features", "model_frame")

_INPUT_TABLES = (
    tables.REPORTED_SHARES,
    tables.POPULATION,
    tables.HEALTH_COSTS,
    tables.OPERATING_RESULTS,
    tables.COST_FILES,
)


def store_loyalty_study(
    store: Store,
    reported: DataFrame,
    population: DataFrame,
    costs: DataFrame,
    results: DataFrame,
) -> None:
    """Write the six stages from the loyalty panel to the results, overwriting any previous output."""
    store_prepared_tables(store, reported, population, costs, results)
    ensure_model_frame(store)
    ensure_results(store)


def refresh_costs(
    store: Store, published_costs: DataFrame, cost_files: DataFrame
) -> None:
    """Apply revisions to the wide ``published_costs`` table and rebuild the dependent stages.

    ``cost_files`` are merged with the files of earlier refreshes, regardless of arrival order.
    ``cost_features`` records the version of its revisions, and each downstream stage records its
    upstream versions. Only stale stages are recomputed, so rerunning completes an interrupted
    refresh, and files with no new values change nothing.
    """
    _revise_stages(store, published_costs, cost_files)
    ensure_results(store)


def _revise_stages(
    store: Store, published_costs: DataFrame, cost_files: DataFrame
) -> None:
    loaded_df = load_files(store, COST_DELIVERY, cost_files).read()
    revisions = materialize_as_table(get_latest_revisions(loaded_df).drop("file_id"))

    def build_revised_features() -> DataFrame:
        unrevised_df = null_safe_join(
            parse_costs(published_costs), revisions, CELL_KEY, "left_anti"
        )
        return build_cost_features(union_by_name([unrevised_df, revisions])).orderBy(
            *NAME_YEAR_KEY
        )

    store["cost_features"].ensure(
        build_revised_features, {"revisions": compute_content_version(revisions)}
    )
    ensure_model_frame(store)


def diff_stages(store: Store) -> DataFrame:
    """Compare each cost-dependent ``stage`` with its previous version using ``diff_tables``."""

    def diff_stage(stage: str) -> DataFrame:
        diff_df = diff_tables(
            store[stage].previous(), store[stage].read(), NAME_YEAR_KEY
        )
        return diff_df.select(lit(stage).alias("stage"), "*")

    return union_by_name(map(diff_stage, REVISED_STAGES))


def diff_results(store: Store) -> DataFrame:
    """Return the previous and current value of every statistic in the stored results."""
    study = store["loyalty_study"]
    versions = {"value_before": study.previous(), "value_after": study.read()}
    statistics_df = union_by_name(
        df.withColumnRenamed("value", name) for name, df in versions.items()
    )
    return statistics_df.groupBy(*STATISTIC_KEY).agg(
        *(F.max(name).alias(name) for name in versions)
    )


def study_revision_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every study statistic before and after applying the delivered cost revisions.

    The unrevised study is stored first. This also exercises recovery: a failure is injected while
    the ``model_frame`` path holds no data, and the refresh is restarted. To refresh a study that is
    already stored, call ``refresh_costs``.
    """
    reported, population, costs, results, cost_files = tables.read_all(
        spark, data_dir, _INPUT_TABLES
    )
    root = Store(spark, out_dir).root
    store_loyalty_study(Store(spark, root), reported, population, costs, results)
    with suppress(InjectedFailureError):
        refresh_costs(
            Store(spark, root, on_step=fail_after("model_frame", RETIRED)),
            costs,
            cost_files,
        )
    restarted_store = Store(spark, root)
    refresh_costs(restarted_store, costs, cost_files)
    return diff_results(restarted_store)


def revision_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every cell of the stored cost features and model frame changed by the revisions.

    A single revised cost also affects the lags and volatility of later years, and can add or remove
    a model frame row. Use this to trace a change in the study's results back to those rows.
    """
    reported, population, costs, results, cost_files = tables.read_all(
        spark, data_dir, _INPUT_TABLES
    )
    store = Store(spark, out_dir)
    store_prepared_tables(store, reported, population, costs, results)
    ensure_model_frame(store)
    _revise_stages(store, costs, cost_files)
    return diff_stages(store)
