"""Build the model frame and report which rows it includes and excludes."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lag, lit, when

from spendpanel.functions.text import mun_key
from spendpanel.models.descriptives import describe_panel
from spendpanel.models.panel import PanelModel, get_panel_dimensions
from spendpanel.operators.joins import null_safe_join, union_by_name
from spendpanel.operators.series import history
from spendpanel.plans.covariates.costs import (
    NAME_YEAR_KEY,
    build_cost_features_from_wide,
    read_cost_features,
)
from spendpanel.plans.covariates.results import (
    read_result_features,
    build_result_features_from_wide,
)
from spendpanel.plans.loyalty.panel import (
    MIN_VALID_YEARS,
    build_panel_from_report,
    read_panel,
    select_sample,
    with_valid_years,
)
from spendpanel.runtime import (
    collect_as_report,
    materialize,
    materialize_as_table,
    ensure_min_shuffle_partitions,
    run_concurrently,
    create_capped_session,
)
from spendpanel.sources import tables
from spendpanel.sources.folders import get_total_bytes
from spendpanel.sources.store import Store

LOYALTY_MODEL = PanelModel(
    entity="mun_key",
    time="fiscal_year",
    response="loyalty_adj",
    regressors=("log_num_suppliers", "surplus_lag1", "hcpi_change"),
)
MODEL_KEY = ["mun_key", "fiscal_year"]

# Alternative measures for each of the three regressors; the main model uses the first of each.
SUPPLIER_MEASURES = ("log_num_suppliers", "delta_num_suppliers")
SURPLUS_MEASURES = ("surplus_lag1", "surplus_ge0_lag1")
COST_MEASURES = ("hcpi_change", "hcpi_pct", "hcpi_diff", "hcpi_vol3")

# Spark sizes tasks by compressed bytes. To build the index, a task aggregates all years in wide
# format, unpivots and sorts them, and aggregates again, which needs up to 20 times that size.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 * 2**20,
}
_INPUT_BYTES_PER_PARTITION = 4 * 2**20
_INPUT_TABLES = (
    tables.REPORTED_SHARES,
    tables.POPULATION,
    tables.HEALTH_COSTS,
    tables.OPERATING_RESULTS,
)


class Prepared(NamedTuple):
    """The three input tables of the modelling stage. Field names match the stored table names."""

    analysis_sample: DataFrame
    cost_features: DataFrame
    operating_result_features: DataFrame

    @classmethod
    def from_tables(
        cls,
        reported: DataFrame,
        population: DataFrame,
        costs: DataFrame,
        results: DataFrame,
    ) -> "Prepared":
        """Build the prepared tables from the raw reported shares and the three wide tables."""
        return cls(
            select_sample(build_panel_from_report(reported, population)),
            build_cost_features_from_wide(costs),
            build_result_features_from_wide(results),
        )

    @classmethod
    def from_inputs(cls, spark: SparkSession, data_dir: str) -> "Prepared":
        """Build the prepared tables from the inputs in ``data_dir`` without storing them."""
        dfs = run_concurrently(
            spark,
            lambda: select_sample(read_panel(spark, data_dir)),
            lambda: read_cost_features(spark, data_dir),
            lambda: read_result_features(spark, data_dir),
        )
        return cls(*dfs)

    @classmethod
    def load(cls, store: Store) -> "Prepared":
        """Read the prepared tables written by upstream stages."""
        return cls(*(store[name].read() for name in cls._fields))

    def stored_in(self, store: Store) -> "Prepared":
        """Write the prepared tables to ``store`` and return the stored copies."""
        store.replace_all(**self._asdict())
        return self.load(store)


def store_prepared_tables(
    store: Store,
    reported: DataFrame,
    population: DataFrame,
    costs: DataFrame,
    results: DataFrame,
    min_valid_years: int = MIN_VALID_YEARS,
) -> None:
    """Write the panel, its sample and both covariate tables, overwriting any previous output."""

    def save_panel_and_sample() -> None:
        panel = store["loyalty_panel"].replace(
            build_panel_from_report(reported, population)
        )
        store["analysis_sample"].replace(select_sample(panel.read(), min_valid_years))

    def save_covariates() -> None:
        store.replace_all(
            cost_features=build_cost_features_from_wide(costs).orderBy(*NAME_YEAR_KEY),
            operating_result_features=build_result_features_from_wide(results).orderBy(
                *NAME_YEAR_KEY
            ),
        )

    run_concurrently(store.spark, save_panel_and_sample, save_covariates)


def join_covariates(prepared: Prepared) -> DataFrame:
    """Build the model frame by joining the sample to all matching cost changes and lagged surpluses."""
    sample, costs, results = _prepare_join_inputs(prepared)
    joined_df = sample.join(costs, MODEL_KEY).join(results, MODEL_KEY, "left")
    columns = (
        "mun_key",
        *NAME_YEAR_KEY,
        LOYALTY_MODEL.response,
        *LOYALTY_MODEL.regressors,
    )
    return joined_df.select(*columns).orderBy(*NAME_YEAR_KEY)


def index_frame(prepared: Prepared) -> DataFrame:
    """Return one row per model frame key, with ``n_rows``, ``n_names`` and all measures.

    Names that share a key cause join fan-out. Multiplying the per-key counts of the three tables
    gives the row count without running the join. The measures are only valid where ``n_rows`` is 1.
    """
    sample, costs, results = _prepare_join_inputs(prepared)
    n_names = count("mun_name")
    n_rows = n_names * count("hcpi_change") * greatest(count("has_result"), lit(1))
    value_columns = (
        "mun_name",
        "loyalty_adj",
        *SUPPLIER_MEASURES,
        *SURPLUS_MEASURES,
        *COST_MEASURES,
    )
    per_key_df = (
        union_by_name([sample, costs, results.withColumn("has_result", lit(True))])
        .groupBy(*MODEL_KEY)
        .agg(
            n_rows.alias("n_rows"),
            n_names.alias("n_names"),
            *(F.max(name).alias(name) for name in value_columns),
        )
    )
    return per_key_df.filter("n_rows > 0")


def repeated_keys(index: DataFrame) -> DataFrame:
    """Return the duplicate keys of the model frame. Their rows are excluded from the models."""
    return index.filter("n_rows > 1").select(*MODEL_KEY, "n_rows", "n_names")


def frame_dimensions(index: DataFrame) -> DataFrame:
    """Return the panel dimensions after excluding duplicate keys."""
    return get_panel_dimensions(index.filter("n_rows = 1"), *MODEL_KEY).toDF(
        "n_rows", "n_municipalities", "n_years", "min_years", "max_years", "balanced"
    )


def select_estimation_rows(index: DataFrame) -> DataFrame:
    """Return the complete cases of the model frame that have a unique key."""
    return index.filter("n_rows = 1 AND surplus_lag1 IS NOT NULL").drop(
        "n_rows", "n_names"
    )


def trace_exclusions(
    panel: DataFrame, costs: DataFrame, results: DataFrame
) -> DataFrame:
    """Label each panel row with the first reason it is excluded from the regression, or ``used``."""
    index = index_frame(Prepared(select_sample(panel), costs, results))
    joined_df = null_safe_join(
        with_valid_years(panel).withColumn("mun_key", mun_key("municipality")),
        index.select(*MODEL_KEY, "n_rows", "surplus_lag1"),
        MODEL_KEY,
        "left",
    )
    outcome = (
        when(col("active_lag").isNull(), "first_year")
        .when(~col("active"), "inactive")
        .when(~col("active_lag"), "previous_inactive")
        .when(col("valid_years") < MIN_VALID_YEARS, "too_few_years")
        .when(col("n_rows").isNull(), "no_cost_change")
        .when(col("n_rows") > 1, "repeated_key")
        .when(col("surplus_lag1").isNull(), "no_surplus")
        .otherwise("used")
    )
    return joined_df.select("municipality", "fiscal_year", outcome.alias("outcome"))


def _prepare_join_inputs(prepared: Prepared) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the sample, costs with a non-null change, and operating results, keyed by ``MODEL_KEY``."""
    sample = prepared.analysis_sample.withColumnRenamed("municipality", "mun_name")
    join_key = [mun_key("mun_name").alias("mun_key"), "fiscal_year"]
    results = prepared.operating_result_features.withColumn(
        "surplus_ge0_lag1", lag("surplus_ge0").over(history("mun_name"))
    )
    return (
        sample.select(*join_key, "mun_name", "loyalty_adj", *SUPPLIER_MEASURES),
        prepared.cost_features.filter("hcpi_change IS NOT NULL").select(
            *MODEL_KEY, *COST_MEASURES
        ),
        results.select(*join_key, *SURPLUS_MEASURES),
    )


def create_sized_session(spark: SparkSession, data_dir: str) -> SparkSession:
    """Clone ``spark`` with capped partition sizes and a partition count that scales with the input."""
    input_bytes = sum(
        get_total_bytes(spark, tables.table_path(data_dir, table.name))
        for table in _INPUT_TABLES
    )
    session = create_capped_session(spark, _SMALL_PARTITION_SETTINGS)
    ensure_min_shuffle_partitions(session, input_bytes // _INPUT_BYTES_PER_PARTITION)
    return session


def read_from_index(
    spark: SparkSession, data_dir: str, pick: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``pick`` to the ``index_frame`` built from ``data_dir`` and materialize the result."""
    prepared = Prepared.from_inputs(create_sized_session(spark, data_dir), data_dir)
    return materialize_as_table(pick(index_frame(prepared)), spark)


def read_estimation_rows(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Return the materialized estimation rows with the key, model variables and ``extra`` columns."""
    columns = dict.fromkeys([*MODEL_KEY, *LOYALTY_MODEL.variables, *extra])
    return read_from_index(
        spark, data_dir, lambda index: select_estimation_rows(index).select(*columns)
    )


def read_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the estimation rows using ``create_sized_session``, so downstream tasks also stay small.

    Derived DataFrames are bound to that session until they are transferred back to ``spark``.
    """
    return read_estimation_rows(create_sized_session(spark, data_dir), data_dir)


def model_frame(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the regression table of loyalty, supplier count, lagged surplus and cost change.

    The three prepared tables are stored first. Rows without a cost change are dropped. Names that
    share a key cause join fan-out; ``panel_key_violations`` lists the affected keys.
    """
    return join_covariates(
        Prepared.from_inputs(spark, data_dir).stored_in(Store(spark, out_dir))
    )


def panel_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the municipality-years excluded from the models because of duplicate keys.

    Duplicates arise when different spellings share a key. An empty result means the panel is valid.
    """
    return read_from_index(spark, data_dir, repeated_keys)


def panel_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimensions of the modelling panel as a single row.

    Duplicate keys are excluded. The panel is ``balanced`` if every municipality has every year.
    """
    return read_from_index(spark, data_dir, frame_dimensions)


def sample_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each municipality-year is used in the regression and, if not, why.

    Counting by ``outcome`` gives the attrition table for a report.
    """
    return trace_exclusions(
        materialize(read_panel(spark, data_dir)),
        read_cost_features(spark, data_dir),
        read_result_features(spark, data_dir),
    )


def model_frame_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return descriptive statistics for the four model variables.

    A fixed-effects model uses only within variation, so a small ``within_sd`` suggests an imprecise slope.
    """
    return collect_as_report(
        spark, describe_panel(read_model_rows(spark, data_dir), LOYALTY_MODEL)
    )
