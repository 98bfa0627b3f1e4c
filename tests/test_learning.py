"""Test the ML models for holdout accuracy, temporal leakage and optimality conditions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from spendpanel.models import scoring
from spendpanel.models.kmeans import assign_clusters
from spendpanel.plans.covariates.costs import read_cost_features
from spendpanel.plans.covariates.results import read_result_features
from spendpanel.plans.learning import exit_risk, forecast, segments, size_effects
from spendpanel.plans.loyalty.panel import read_panel, select_sample
from spendpanel.plans.market.ledger import read_purchases
from spendpanel.sources.store import Store
from tests.brute_force import area_under_curve
from tests.helpers import assert_same_rows, collect_dicts, collect_tuples


def test_forecast_beats_baseline_without_leakage(spark, data_dir, defined, tmp_path):
    result = forecast.loyalty_forecast(spark, data_dir, str(tmp_path))
    predictions = (
        pd.DataFrame(collect_dicts(result)).set_index("municipality").sort_index()
    )
    valid = pd.DataFrame(collect_dicts(defined("loyalty_panel"))).dropna(
        subset="loyalty_adj"
    )
    actual = (
        valid[valid.fiscal_year == 2024]
        .set_index("municipality")
        .loyalty_adj.sort_index()
    )
    history = valid[valid.fiscal_year < 2024]
    buyer_stats = history.groupby("municipality").loyalty_adj.agg(["sum", "count"])
    buyer_stats = buyer_stats.reindex(actual.index).fillna(0)
    baseline = (buyer_stats["sum"] + 3 * history.loyalty_adj.mean()) / (
        buyer_stats["count"] + 3
    )
    errors = [
        ((y_pred - actual) ** 2).mean() for y_pred in (predictions.predicted, baseline)
    ]

    assert predictions.actual.to_dict() == pytest.approx(actual.to_dict())
    assert predictions.predicted.between(0, 1).all()
    assert errors[0] <= errors[1]
    assert_same_rows(
        Store(spark, tmp_path)["forecast_errors"].read(), [(len(actual), *errors)]
    )

    def halve_2024(df, *columns):
        factor = when(col("fiscal_year") == 2024, 0.5).otherwise(1)
        return df.withColumns({name: col(name) * factor for name in columns})

    perturbed_df = forecast.forecast_loyalty(
        halve_2024(read_panel(spark, data_dir), "loyalty_adj", "log_num_suppliers"),
        halve_2024(read_cost_features(spark, data_dir), "hcpi_change"),
        halve_2024(read_result_features(spark, data_dir), "surplus"),
        2024,
    )
    assert_same_rows(
        perturbed_df.select("municipality", "predicted"), predictions.predicted.items()
    )


def test_exit_risk_beats_baseline_without_leakage(spark, data_dir, defined, tmp_path):
    result = exit_risk.supplier_exit_risk(spark, data_dir, str(tmp_path))
    predictions = (
        pd.DataFrame(collect_dicts(result))
        .set_index(["municipality", "supplier"])
        .sort_index()
    )
    purchases = (
        pd.DataFrame(collect_dicts(defined("purchases")))
        .set_index(predictions.index.names)
        .sort_index()
    )
    revenue = purchases[purchases.fiscal_year == 2023].revenue.astype(float)
    exited = ~revenue.index.isin(purchases[purchases.fiscal_year == 2024].index)
    baseline = -revenue / revenue.groupby("municipality").transform("sum")
    auc_scores = {
        "risk": area_under_curve(exited, predictions.risk),
        "baseline": area_under_curve(exited, baseline),
    }

    assert list(predictions.index) == list(revenue.index)
    assert list(predictions.exited) == list(exited)
    assert predictions.risk.between(0, 1).all()
    assert auc_scores["risk"] > auc_scores["baseline"]
    assert_same_rows(
        Store(spark, tmp_path)["exit_risk_scores"].read(), auc_scores.items()
    )

    history_only_df = exit_risk.predict_exit_risk(
        read_purchases(spark, data_dir).where("fiscal_year < 2024"), 2023
    )
    assert_same_rows(history_only_df.drop("exited", "baseline"), result.drop("exited"))


def test_roc_auc_is_exact_for_ties_and_scores_near_one(table, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame({"hit": rng.random(2000) < 0.3})
    pdf["perfect"] = 1 - 1e-7 * (rng.random(2000) + ~pdf.hit)
    pdf["tied"] = 1 - 1e-12 * rng.integers(0, 40 + 10 * ~pdf.hit)
    scored_df = table(
        "hit boolean, perfect double, tied double", pdf.itertuples(index=False)
    )
    expected = [("perfect", 1.0), ("tied", area_under_curve(pdf.hit, pdf.tied))]
    assert_same_rows(
        scoring.compute_roc_auc(scored_df, "hit", ["perfect", "tied"]), expected
    )


def test_kmeans_assigns_rare_outliers_to_separate_cluster(spark):
    points = spark.range(20_000).selectExpr("IF(id < 3, 1e6 + id, id / 20000D) AS x")
    cluster_sizes = (
        points.groupBy(assign_clusters(points, ["x"], 2)).count().select("count")
    )
    assert_same_rows(cluster_sizes, [(3,), (19_997,)])


def test_size_effects_satisfy_normal_equations(spark, data_dir, defined):
    purchases = pd.DataFrame(collect_dicts(defined("purchases")))
    effects = pd.DataFrame(
        collect_dicts(size_effects.buyer_supplier_effects(spark, data_dir))
    )
    by_side = {
        side: group.set_index("name").sort_index()
        for side, group in effects.groupby("side")
    }
    log_revenue = np.log(purchases.revenue.astype(float))
    fitted = sum(
        purchases[side].map(np.log(group.size_factor))
        for side, group in by_side.items()
    )
    for side in ("municipality", "supplier"):
        residuals = (log_revenue - log_revenue.mean() - fitted).groupby(purchases[side])
        assert by_side[side].n_purchases.to_dict() == residuals.size().to_dict()
        errors = (residuals.sum() - np.log(by_side[side].size_factor)) / (
            residuals.size() + 1
        )
        assert errors.abs().max() < 1e-8


def test_segments_are_converged_ordered_and_independent_of_partitioning(
    spark, data_dir
):
    result = segments.buyer_segments(spark, data_dir)
    actual = pd.DataFrame(collect_dicts(result))
    features = actual.filter(like="mean_")
    points = (features - features.mean()) / features.std()
    centroids = points.groupby(actual.segment).mean()
    nearest = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)

    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert centroids.mean_loyalty.is_monotonic_increasing
    assert np.mean(nearest + 1 == actual.segment) >= 0.98
    repartitioned_df = select_sample(read_panel(spark, data_dir)).repartition(
        5, "fiscal_year"
    )
    assert_same_rows(segments.segment_buyers(repartitioned_df), result)


@pytest.mark.parametrize(
    "loyalties", [[], [0.5] * 3, [0.9, 0.1, 0.9], [0.0] * 50 + [0.1, 0.2, 0.3, 1.0]]
)
def test_at_most_k_distinct_profiles_get_one_segment_each(table, loyalties):
    sample = table(
        "municipality string, loyalty_adj double, log_num_suppliers double, total_revenue double",
        [(f"m{i}", loyalty, 0.7, 10.0) for i, loyalty in enumerate(loyalties)],
    )
    actual = collect_tuples(
        segments.segment_buyers(sample).select("mean_loyalty", "segment")
    )
    levels = sorted(set(loyalties))
    assert sorted(actual) == [
        (loyalty, levels.index(loyalty) + 1) for loyalty in sorted(loyalties)
    ]
