"""Test loyalty metrics on small cases that can be verified by hand."""

import pytest

from spendpanel.plans.elections.blocs import Blocs, compare_elections
from spendpanel.plans.loyalty.flows import compute_supplier_flows
from spendpanel.plans.loyalty.new_year import add_year, store_panel_and_sample
from spendpanel.plans.loyalty.panel import build_panel_from_report, select_sample
from spendpanel.plans.loyalty.reported import aligned_shares
from spendpanel.sources.store import Store
from spendpanel.sources.tables import REPORTED_SHARES, as_ddl
from tests.helpers import assert_same_rows, collect_tuples

MARKETS = {
    ("a", 2017): {"X": 0.6, "Y": 0.4},
    (" A", 2018): {"X": 0.7, "Z": 0.3},
    ("A", 2019): {"X": 0.7, "Z": 0.3},
    ("A", 2021): {"X": 1.0},
    ("B", 2017): {"X": 1.0},
    ("B", 2018): {"Y": 1.0},
    ("B", 2020): {"Y": 1.0},
    ("B", 2021): {"Y": 0.5, None: 0.5},
}


@pytest.fixture
def reported(table):
    records = [
        (*key, *share) for key, shares in MARKETS.items() for share in shares.items()
    ]
    rows = [
        (row_id, name, supplier, year, None, 100.0, str(share), None)
        for row_id, (name, year, supplier, share) in enumerate(records)
    ]
    return table(as_ddl(REPORTED_SHARES.columns), rows)


@pytest.fixture
def population(table):
    year_columns = ", ".join(f"x{year} int" for year in range(2017, 2022))
    return table(
        f"municipality string, {year_columns}", [(name, *[10] * 5) for name in "ABC"]
    )


def test_loyalty_is_null_on_market_entry_and_exit(reported, population):
    panel = build_panel_from_report(reported, population)
    actual = panel.filter("municipality = 'A'").select(
        "fiscal_year", "num_suppliers", "tvd", "loyalty_adj"
    )
    expected = [
        (2017, 2, 0.5, None),
        (2018, 2, 0.4, 0.6),
        (2019, 2, 0.0, 1.0),
        (2020, 0, 0.5, None),
        (2021, 1, 0.5, None),
    ]
    assert_same_rows(actual, expected)
    assert collect_tuples(select_sample(panel, min_valid_years=3)) == []


def test_add_year_backfills_sample_and_is_idempotent(spark, reported, population):
    store = Store(spark)
    store_panel_and_sample(
        store, reported.filter("fiscal_year < 2021"), population.drop("x2021")
    )
    expected = [
        ("A", 2018, 0.6, False),
        ("A", 2019, 1.0, False),
        ("B", 2018, 0.0, True),
        ("B", 2021, 0.5, True),
    ]
    for _ in range(2):
        sample = add_year(store, reported, population, 2021)
        assert_same_rows(
            sample.select("municipality", "fiscal_year", "loyalty_adj", "added"),
            expected,
        )
    panel = store.maintained("loyalty_panel").read()
    assert_same_rows(panel, build_panel_from_report(reported, population))
    with pytest.raises(ValueError, match="no column for 2022"):
        add_year(store, reported, population, 2022)


def test_flows_are_independent_of_tile_size(spark, data_dir, defined):
    flows = compute_supplier_flows(aligned_shares(spark, data_dir), tile_size=3)
    assert_same_rows(flows, defined("share_flows"))


def test_party_blocs_are_configurable(table):
    earlier, later = (
        table(
            "kommunenavn string, partikode string, antall_mandater int",
            [("Aby", party, 5)],
        )
        for party in ("A", "SP")
    )
    actual = compare_elections(earlier, later, Blocs(left=["A"], right=["SP"]))
    assert_same_rows(actual, [("ABY", "Left", "Right", "Left_to_Right")])
