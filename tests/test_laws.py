"""Test invariants across the outputs of different jobs on the sample tables."""

import pandas as pd
import pyarrow.parquet as pq
import pytest

from spendpanel.cli import discover_jobs
from tests.helpers import assert_same_rows, collect_dicts, collect_tuples

JOBS = discover_jobs()
MARKET_KEY = ["municipality", "fiscal_year"]


@pytest.fixture(scope="module")
def result(spark, data_dir):
    cache = {}

    def run_job(name):
        if name not in cache:
            cache[name] = pd.DataFrame(collect_dicts(JOBS[name](spark, data_dir)))
        return cache[name]

    return run_job


@pytest.fixture(scope="module")
def purchases(result):
    return (
        result("ledger_market_share")
        .dropna(subset=[*MARKET_KEY, "supplier"])
        .query("revenue > 0")
    )


def test_revenue_totals_reconcile_across_ledger_reports(result):
    totals = [
        result("supplier_ranking").total_revenue.sum(),
        result("county_supplier_ranking").revenue.sum(),
        result("ledger_amount_audit").total_revenue.sum(),
        *result("revenue_levels").groupby("grain").revenue.sum(),
    ]
    assert totals == pytest.approx(
        [result("ledger_market_share").revenue.sum()] * 7, rel=1e-12
    )


def test_latest_vintage_matches_market_share_table(result):
    latest = result("ledger_vintages").sort_values("as_of").groupby(MARKET_KEY).last()
    totals = result("ledger_market_share").groupby(MARKET_KEY).total_revenue.first()
    assert latest.total_revenue.to_dict() == totals.to_dict()
    assert list(latest.overlap) == pytest.approx(list(latest.n_suppliers.clip(upper=1)))


def test_hhi_is_bounded_by_equal_share_and_largest_share(result):
    markets = result("market_concentration")
    assert markets.hhi.between(
        1 / markets.n_suppliers - 1e-12, markets.largest_share + 1e-12
    ).all()


def test_wins_and_losses_reconcile_with_revenue_changes(result, purchases):
    revenue = purchases.groupby(["supplier", "fiscal_year"]).revenue.sum().to_dict()
    for row in result("supplier_wins_losses").itertuples():
        current, previous = (
            revenue.get((row.supplier, row.fiscal_year - k), 0) for k in (0, 1)
        )
        net_change = row.won_revenue + row.kept_change - row.lost_revenue
        assert net_change == pytest.approx(
            current - previous, abs=1e-9 * (current + previous)
        )


def test_tenure_spells_cover_each_purchase_once_and_are_not_adjacent(result, purchases):
    spells = result("supplier_tenure_spells").loc[:, :"last_year"]
    covered = [
        (*pair, y)
        for *pair, first, last in spells.values
        for y in range(first, last + 1)
    ]
    purchase_keys = purchases[["municipality", "supplier", "fiscal_year"]]
    assert sorted(covered) == sorted(map(tuple, purchase_keys.values))
    assert not {(*pair, last + 1) for *pair, _, last in spells.values} & set(covered)


def test_one_year_horizon_matches_panel_loyalty(result):
    one_year = (
        result("loyalty_horizons").query("horizon == 1").set_index(MARKET_KEY).loyalty
    )
    panel = result("loyalty_panel").set_index(MARKET_KEY).loyalty_adj.dropna()
    assert one_year.to_dict() == pytest.approx(panel.to_dict(), abs=1e-9)


def test_reported_share_audit_matches_source_row_count(result, duck):
    n_audited = result("reported_share_audit")[["n_kept", "n_dropped"]].to_numpy().sum()
    assert [(n_audited,)] == collect_tuples(
        duck.sql("SELECT count(*) FROM reported_shares")
    )


@pytest.mark.parametrize(
    "name",
    [
        "ledger_market_share",
        "loyalty_panel",
        "analysis_sample",
        "cost_features",
        "operating_result_features",
        "ledger_loyalty_panel",
    ],
)
def test_rerun_is_idempotent_for_plain_parquet_readers(spark, data_dir, tmp_path, name):
    first_run_df = JOBS[name](spark, data_dir, str(tmp_path))
    dtypes = first_run_df.dtypes
    rows = collect_tuples(first_run_df)
    JOBS[name](spark, data_dir, str(tmp_path))
    parquet_df = spark.read.parquet(str(tmp_path / name))
    assert parquet_df.dtypes == dtypes
    assert_same_rows(parquet_df, rows)
    arrow_table = pq.read_table(tmp_path / name)
    assert len(arrow_table) == len(rows)
    if "mun_name" in arrow_table.column_names:
        sort_keys = [("mun_name", "ascending"), ("fiscal_year", "ascending")]
        assert arrow_table.equals(arrow_table.sort_by(sort_keys))


def test_model_frame_is_sorted_by_name_and_year(result):
    keys = list(map(tuple, result("model_frame")[["mun_name", "fiscal_year"]].values))
    assert keys == sorted(keys)
