"""Test that physical plans scale to large and skewed data."""

import re

import pytest

from spendpanel.plans.covariates.costs import read_cost_features
from spendpanel.plans.covariates.results import read_result_features
from spendpanel.plans.loyalty.panel import build_panel_from_report, read_panel
from spendpanel.plans.market.ledger import (
    filter_market_lines,
    read_staffing_sales,
    aggregate_supplier_sales,
)
from spendpanel.plans.market.peers import approx_nearest_buyers
from spendpanel.plans.market.shares import (
    compute_market_shares,
    supplier_ranking,
    watchlist_market_share,
)
from spendpanel.plans.market.structure import market_concentration
from spendpanel.plans.study.robustness import county_fixed_effects
from spendpanel.sources.store import Store
from spendpanel.sources.tables import SUPPLIER_WATCHLIST
from spendpanel.streaming.sink import start_merge_query
from tests.helpers import assert_same_rows, get_final_plan, get_shuffle_sizes

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITIONS_CONF = NO_BROADCAST_CONF | {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


def test_market_shares_scan_five_ledger_columns_once(spark, data_dir):
    shares_df = compute_market_shares(read_staffing_sales(spark, data_dir))
    [scan] = re.findall(r"FileScan parquet \[(.*?)\](.*)", get_final_plan(shares_df))
    assert len(scan[0].split(",")) == 5
    assert "EqualTo(main_area,Bemanning)" in scan[1]


def test_skewed_market_is_split_across_tasks(spark, settings):
    settings(SMALL_PARTITIONS_CONF)
    ledger_df = spark.range(90_000).selectExpr(
        "md5(string(id)) AS supplier",
        "2020 AS fiscal_year",
        "IF(id % 3 = 0, 'hot', string(id DIV 10)) AS municipality",
        "string(id) AS revenue",
        "'Bemanning' AS main_area",
    )
    assert "skew=true" in get_final_plan(
        compute_market_shares(aggregate_supplier_sales(filter_market_lines(ledger_df)))
    )


def test_watchlist_scans_ledger_once(spark, data_dir):
    plan = get_final_plan(watchlist_market_share(spark, data_dir))
    assert len(re.findall("FileScan.*main_area", plan)) == 1


@pytest.mark.parametrize("read_features", [read_cost_features, read_result_features])
def test_covariate_features_shuffle_once(spark, data_dir, read_features):
    assert get_final_plan(read_features(spark, data_dir)).count("Exchange") == 1


def test_panel_scans_each_input_once_and_shuffles_twice(spark, data_dir):
    plan = get_final_plan(read_panel(spark, data_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 2)


def test_skewed_buyer_is_partially_aggregated_before_shuffle_by_buyer(spark, settings):
    settings(SMALL_PARTITIONS_CONF)
    reported_df = spark.range(90_000).selectExpr(
        "id AS line_no",
        "IF(id % 3 = 0, '0', string(id DIV 900)) AS municipality",
        "md5(string(id)) AS supplier",
        "2020 AS fiscal_year",
        "1D AS revenue",
        "1e5 AS total_revenue",
    )
    population_df = spark.range(100).selectExpr(
        "string(id) AS municipality", "9 AS x2020"
    )
    panel_df = build_panel_from_report(reported_df, population_df)
    assert max(row.num_suppliers for row in panel_df.collect()) == 30_600
    buyer_shuffle_sizes, relation_shuffle_sizes = get_shuffle_sizes(panel_df)
    assert max(relation_shuffle_sizes) < 1.2 * sum(relation_shuffle_sizes) / 32
    assert max(buyer_shuffle_sizes) < min(relation_shuffle_sizes) / 4


def test_top_suppliers_limit_is_applied_before_shuffle(spark, data_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_final_plan(market_concentration(spark, data_dir)),
    )


@pytest.mark.parametrize("job", [supplier_ranking, county_fixed_effects])
def test_plan_has_no_python_udf_single_partition_cartesian_or_broadcast(
    spark, data_dir, settings, job
):
    settings(NO_BROADCAST_CONF)
    plan = get_final_plan(job(spark, data_dir))
    assert not re.search("Python|InPandas|SinglePartition|Cartesian|Broadcast", plan)


@pytest.mark.parametrize("job", [supplier_ranking, approx_nearest_buyers])
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, data_dir, settings, job
):
    settings(
        NO_BROADCAST_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    result_df = job(spark, data_dir)
    expected = result_df.collect()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df.collect(), expected)


def test_micro_batches_use_adaptive_execution(spark, table, tmp_path):
    table("supplier string", [("A",)]).write.parquet(str(tmp_path / "inbox"))
    plans = []
    start_merge_query(
        SUPPLIER_WATCHLIST.stream(spark, str(tmp_path / "inbox")),
        Store(spark, tmp_path),
        "probe",
        lambda batch_df, batch_id: plans.append(get_final_plan(batch_df.distinct())),
    ).awaitTermination()
    assert "AdaptiveSparkPlan" in plans[0]
