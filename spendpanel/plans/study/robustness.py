"""Robustness checks using alternative measures, samples, controls and link function."""

from collections import defaultdict
from collections.abc import Mapping
from functools import partial
from itertools import chain, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from spendpanel.functions.text import mun_key
from spendpanel.models.fixed_effects import coefficient_table, fit_within
from spendpanel.models.logistic import fit_logistic
from spendpanel.models.panel import (
    PanelModel,
    demean,
    compute_panel_moments,
    periods,
    with_period_effects,
)
from spendpanel.models.refits import (
    run_cluster_bootstrap,
    fit_per_group,
    fit_leave_one_out,
)
from spendpanel.plans.elections.blocs import (
    FLIP_LABELS,
    bloc_change,
    get_change_per_municipality,
)
from spendpanel.plans.study.frame import (
    COST_MEASURES,
    LOYALTY_MODEL,
    SUPPLIER_MEASURES,
    SURPLUS_MEASURES,
    read_estimation_rows,
    read_model_rows,
)
from spendpanel.runtime import (
    collect_as_report,
    materialize,
    materialize_as_table,
    create_report_df,
    run_concurrently,
)
from spendpanel.sources.tables import INVOICE_LEDGER

# A new council's first budget is for the year after its election.
ELECTION_YEAR = 2019

_MEASURES = (*SUPPLIER_MEASURES, *SURPLUS_MEASURES, *COST_MEASURES)


def sweep_specifications(df: DataFrame) -> DataFrame:
    """Fit every combination of measures on its own complete cases in the materialized ``df``.

    Specifications that drop the same rows share one pass that computes moments for all their measures.
    """
    spark = df.sparkSession
    null_checks = (f"bool_or({name} IS NULL) AS {name}" for name in _MEASURES)
    has_nulls = df.selectExpr(*null_checks).first()
    specs_by_null_columns = defaultdict(list)
    for measures in product(SUPPLIER_MEASURES, SURPLUS_MEASURES, COST_MEASURES):
        specs_by_null_columns[
            tuple(name for name in measures if has_nulls[name])
        ].append(measures)

    def fit_specs(specs: list[tuple[str, ...]]) -> list[tuple]:
        regressors = list(dict.fromkeys(chain(*specs)))
        moments = compute_panel_moments(
            df.dropna(subset=regressors), LOYALTY_MODEL.using(regressors)
        )
        coefficient_rows = []
        for measures in specs:
            fit = fit_within(moments, measures)
            for term, estimate, std_error in zip(
                fit.terms, fit.estimates, fit.std_errors, strict=True
            ):
                coefficient_rows.append(
                    (*measures, term, fit.n_rows, estimate, std_error)
                )
        return coefficient_rows

    results = run_concurrently(
        spark, *(partial(fit_specs, group) for group in specs_by_null_columns.values())
    )
    return create_report_df(
        spark,
        chain(*results),
        "supplier_term string, surplus_term string, cost_term string, term string,"
        " n_rows bigint, estimate double, std_error double",
    )


def get_modal_counties(ledger: DataFrame) -> DataFrame:
    """Return the most frequent ledger county for each ``mun_key``, breaking ties by name ascending."""
    grouped = (
        ledger.select("municipality", "county")
        .dropna()
        .groupBy("municipality", "county")
    )
    return (
        grouped.count()
        .groupBy(mun_key("municipality").alias("mun_key"), "county")
        .agg((-F.sum("count")).alias("negated_count"))
        .groupBy("mun_key")
        .agg(F.min(struct("negated_count", "county"))["county"].alias("county"))
    )


def with_majority_flip(df: DataFrame, bloc_changes: DataFrame) -> DataFrame:
    """Filter to municipalities with an unambiguous election outcome and add a ``flipped`` flag."""
    change = col("change_majority")
    unambiguous_df = get_change_per_municipality(bloc_changes).filter(
        change.isin("NoChange", *FLIP_LABELS)
    )
    outcomes = unambiguous_df.select("municipality", change.isin(*FLIP_LABELS)).toDF(
        "mun_name", "flipped"
    )
    return df.join(outcomes, "mun_name").drop("mun_name")


def estimate_flip_effects(
    df: DataFrame, period_conditions: Mapping[str, Column]
) -> DataFrame:
    """Fit the model with year effects and a ``flipped`` interaction term for each named period."""
    design_df, model = with_period_effects(df, LOYALTY_MODEL)
    terms = {
        name: (col("flipped") & in_period).cast("int")
        for name, in_period in period_conditions.items()
    }
    moments = compute_panel_moments(
        design_df.withColumns(terms), model.using([*model.regressors, *terms])
    )
    return coefficient_table(df.sparkSession, fit_within(moments))


def fit_fractional_logit(df: DataFrame, model: PanelModel) -> DataFrame:
    """Return fractional logit coefficients, with entity means as controls (Papke and Wooldridge)."""
    terms = [
        "intercept",
        *model.regressors,
        *(f"mean_{name}" for name in model.regressors),
    ]
    design_df = demean(df, [model.entity], model.regressors).withColumn(
        "intercept", lit(1.0)
    )
    fit = fit_logistic(
        materialize(design_df.select(model.response, *terms)), model.response, terms
    )
    estimates = zip(fit.terms, fit.estimates, strict=True) if fit else []
    return create_report_df(df.sparkSession, estimates, "term string, estimate double")


def specification_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 16 specifications of the main model to test sensitivity to the choice of measures.

    Returns one row per specification and regressor. Measures with nulls reduce the sample size.
    """
    return sweep_specifications(read_estimation_rows(spark, data_dir, *_MEASURES))


def county_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the main model separately for each county to check whether slopes differ by region.

    Each municipality is assigned its most frequent county in the ledger. Counties with too few rows
    are excluded.
    """
    df = read_model_rows(spark, data_dir)
    counties = get_modal_counties(INVOICE_LEDGER.read(df.sparkSession, data_dir))
    fits = fit_per_group(df.join(counties, "mun_key"), ["county"], LOYALTY_MODEL)
    return materialize_as_table(
        fits.withColumnRenamed("n_entities", "n_municipalities"), spark
    )


def _read_flip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_estimation_rows(spark, data_dir, "mun_name")
    return materialize(with_majority_flip(df, bloc_change(spark, data_dir)))


def bloc_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of a majority change on loyalty using difference-in-differences.

    ``flipped_after`` compares councils whose majority flipped in 2019 with those whose majority did
    not, from 2020 onward.
    """
    is_post_election = col("fiscal_year") > ELECTION_YEAR
    return estimate_flip_effects(
        _read_flip_rows(spark, data_dir), {"flipped_after": is_post_election}
    )


def bloc_change_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly loyalty gap of flipped municipalities, relative to the election year.

    A gap before the election would cast doubt on ``bloc_change_effect``.
    """
    df = _read_flip_rows(spark, data_dir)
    years = [year for year in periods(df, "fiscal_year") if year != ELECTION_YEAR]
    return estimate_flip_effects(
        df, {f"flipped_{year}": col("fiscal_year") == year for year in years}
    )


def municipality_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave-one-out estimates of the main model's slopes for each municipality.

    Returns one row per municipality and term. A value far from the full-sample estimate indicates
    that the result is driven by that municipality.
    """
    df = read_model_rows(spark, data_dir)
    fit = fit_within(compute_panel_moments(df, LOYALTY_MODEL))
    return materialize_as_table(fit_leave_one_out(df, fit.model), spark)


def bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nonparametric 95% confidence intervals for the main model's slopes.

    Uses a deterministic bootstrap with 1,000 resamples, clustered by municipality.
    """
    df = read_model_rows(spark, data_dir)
    fit = fit_within(compute_panel_moments(df, LOYALTY_MODEL))
    estimates = coefficient_table(spark, fit).select("term", "estimate")
    return estimates.join(
        collect_as_report(spark, run_cluster_bootstrap(df, fit.model)), "term"
    )


def fractional_logit_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the loyalty model with a logit link, since loyalty is bounded between 0 and 1.

    Municipality means of the regressors replace the fixed effects. If the fit does not converge,
    a warning is issued and the result is empty.
    """
    return collect_as_report(
        spark, fit_fractional_logit(read_model_rows(spark, data_dir), LOYALTY_MODEL)
    )
