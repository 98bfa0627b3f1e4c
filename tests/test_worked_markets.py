"""Test the market and loyalty jobs on a synthetic ledger and report against hand-computed results."""

from datetime import date, datetime
from statistics import stdev

import pytest

from spendpanel.plans.loyalty import audit as share_audit
from spendpanel.plans.loyalty import flows, variants
from spendpanel.plans.market import (
    audit,
    ledger,
    shares,
    structure,
    suppliers,
    vintages,
)
from spendpanel.sources import tables
from tests.helpers import assert_same_rows, write_input

# X2 is X under a new name. Y and Z belong to the same corporate group.
FIRMS = {"X": (1, None), "X2": (1, ""), "Y": (2, "G"), "Z": (3, "G")}


def make_sale_row(municipality, year, supplier, revenue, **overrides):
    org_number, supplier_group = FIRMS.get(supplier, (None, None))
    return {
        "municipality": municipality,
        "fiscal_year": year,
        "supplier": supplier,
        "revenue": revenue,
        "main_area": "Bemanning",
        "function_area": "Care",
        "county": "South" if municipality == "C" else "North",
        "org_number": org_number,
        "supplier_group": supplier_group,
        "received_at": datetime(year + 1, 1, 31, 23, 59),
    } | overrides


LEDGER = [
    make_sale_row("A", 2018, "X", "60"),
    make_sale_row("A", 2018, "Y", "40"),
    make_sale_row("A", 2019, "X", "30"),
    make_sale_row("A", 2019, "X", "999", main_area="Behandling"),
    make_sale_row("A", 2019, "Z", "50"),
    make_sale_row(
        "A", 2019, "Z", "20", function_area="Home", received_at=datetime(2020, 3, 1)
    ),
    make_sale_row("A", 2021, "X", "10"),
    make_sale_row("B", 2018, "X", "100"),
    make_sale_row("B", 2019, "X2", "50"),
    make_sale_row("B", 2019, "Y", "50"),
    make_sale_row("B", 2019, None, "-20"),
    make_sale_row("C", 2020, "Q", "1 234,56"),
    make_sale_row("C", 2020, "Q", "(10)"),
    make_sale_row("C", 2020, "R", "35"),
    make_sale_row("C", 2020, "R", "35"),
    make_sale_row("C", 2020, "R", "n/a"),
]
REPORT_COLUMNS = (
    "municipality fiscal_year supplier market_share revenue total_revenue".split()
)
REPORTED_SHARE_ROWS = [
    ("A", 2018, "X", "0.6", 60, 100),
    ("A", 2018, "Y", "0.4", 45, 100),
    (" a", 2018, "Y", "0.9", 90, 100),
    ("A", 2018, "X", "0.6", 60, 100),
    ("A", 2019, "X", "0.3", 30, 100),
    ("A", 2019, "Z", "0.5", 50, 100),
    ("A", 2019, "W", "0.2", float("nan"), 120),
    ("A", 2019, "V", None, None, 100),
    ("A", 2021, "X", "1", 10, 10),
]

# Maps each job to (SQL filter on its output, expected rows).
EXPECTED = {
    shares.supplier_ranking: (
        "true",
        [
            ("X", 200.0, 1),
            ("Y", 90.0, 2),
            ("R", 70.0, 3),
            ("Z", 70.0, 4),
            ("X2", 50.0, 5),
            ("Q", 10.0, 6),
            (None, -20.0, 7),
        ],
    ),
    shares.watchlist_market_share: (
        "true",
        [("Y", 2018, "A", 40.0, 100.0, 0.4), ("Y", 2019, "B", 50.0, 80.0, 0.625)],
    ),
    shares.county_supplier_ranking: (
        "fiscal_year < 2020",
        [
            ("North", 2018, "X", 160.0, 0.8, 1, 2),
            ("North", 2018, "Y", 40.0, 0.2, 2, 1),
            ("North", 2019, "Z", 70.0, 0.3889, 1, 1),
            ("North", 2019, "X2", 50.0, 0.2778, 2, 1),
            ("North", 2019, "Y", 50.0, 0.2778, 3, 1),
            ("North", 2019, "X", 30.0, 0.1667, 4, 1),
            ("North", 2019, None, -20.0, -0.1111, 5, 1),
        ],
    ),
    ledger.revenue_levels: (
        "supplier = 'Z' OR supplier IS NULL AND fiscal_year = 2019",
        [
            ("detail", "Z", 2019, "A", "Care", "North", 50.0),
            ("detail", "Z", 2019, "A", "Home", "North", 20.0),
            ("detail", None, 2019, "B", "Care", "North", -20.0),
            ("supplier_market", "Z", 2019, "A", None, None, 70.0),
            ("supplier_market", None, 2019, "B", None, None, -20.0),
            ("market", None, 2019, "A", None, None, 100.0),
            ("market", None, 2019, "B", None, None, 80.0),
            ("supplier", "Z", None, None, None, None, 70.0),
        ],
    ),
    structure.market_concentration: (
        "municipality < 'C'",
        [
            ("A", 2018, 2, 0.52, 0.6, 1.0),
            ("A", 2019, 2, 0.58, 0.7, 1.0),
            ("A", 2021, 1, 1.0, 1.0, 1.0),
            ("B", 2018, 1, 1.0, 1.0, 1.0),
            ("B", 2019, 2, 0.5, 0.5, 1.0),
        ],
    ),
    structure.market_leader_changes: (
        "municipality < 'C'",
        [
            ("A", 2018, "X", 0.6, None, "Unclear"),
            ("A", 2019, "Z", 0.7, "X", "Changed"),
            ("A", 2021, "X", 1.0, None, "Unclear"),
            ("B", 2018, "X", 1.0, None, "Unclear"),
            ("B", 2019, "X2", 0.625, "X", "Changed"),
        ],
    ),
    suppliers.supplier_trends: (
        "supplier = 'X'",
        [
            ("X", 2018, 160.0, 0.8, None, None, None, None),
            ("X", 2019, 30.0, 1 / 6, 2018, 160.0, -0.8125, None),
            ("X", 2021, 10.0, 1.0, 2019, 30.0, -2 / 3, stdev([160, 30, 10])),
        ],
    ),
    suppliers.supplier_wins_losses: (
        "supplier IN ('X', 'Y')",
        [
            ("X", 2018, 2, 0, 0, 160.0, 0.0, 0.0),
            ("X", 2019, 0, 1, 1, 0.0, -30.0, 100.0),
            ("X", 2020, 0, 0, 1, 0.0, 0.0, 30.0),
            ("X", 2021, 1, 0, 0, 10.0, 0.0, 0.0),
            ("Y", 2018, 1, 0, 0, 40.0, 0.0, 0.0),
            ("Y", 2019, 1, 0, 1, 50.0, 0.0, 40.0),
            ("Y", 2020, 0, 0, 1, 0.0, 0.0, 50.0),
        ],
    ),
    suppliers.supplier_tenure_spells: (
        "municipality = 'A'",
        [
            ("A", "X", 2018, 2019, 2, 90.0, False),
            ("A", "X", 2021, 2021, 1, 10.0, True),
            ("A", "Y", 2018, 2018, 1, 40.0, False),
            ("A", "Z", 2019, 2019, 1, 70.0, False),
        ],
    ),
    suppliers.supplier_retention_cohorts: (
        "first_year < 2021",
        [
            (2018, 2018, 3, 1.0),
            (2018, 2019, 1, 1 / 3),
            (2019, 2019, 3, 1.0),
            (2020, 2020, 2, 1.0),
        ],
    ),
    audit.ledger_amount_audit: (
        "fiscal_year >= 2020",
        [
            ("C", 2020, 5, 1, 1, 1, 10.0, 1, 35.0, 80.0),
            ("A", 2021, 1, 0, 0, 0, 0.0, 0, 0.0, 10.0),
        ],
    ),
    audit.corrected_market_share: (
        "municipality = 'C'",
        [
            ("Q", 2020, "C", 10.0, 1224.56, 0.125, 0.9722),
            ("R", 2020, "C", 70.0, 35.0, 0.875, 0.0278),
        ],
    ),
    vintages.ledger_vintages: (
        "fiscal_year = 2019",
        [
            ("A", 2019, date(2020, 1, 31), 2, 80.0, 2, 0.3 + 0.625),
            ("A", 2019, date(2020, 3, 31), 3, 100.0, 2, 1.0),
            ("B", 2019, date(2020, 1, 31), 3, 80.0, 2, 1.0),
        ],
    ),
    variants.corporate_group_loyalty: (
        "true",
        [("A", 2019, 2, 0.7), ("B", 2019, 2, 0.0)],
    ),
    variants.firm_loyalty: ("true", [("A", 2019, 2, 0.3), ("B", 2019, 2, 0.5)]),
    variants.function_area_loyalty: (
        "true",
        [("A", "Care", 2019, 2, 80.0, 0.375), ("B", "Care", 2019, 2, 100.0, 0.0)],
    ),
    variants.loyalty_horizons: (
        "true",
        [
            ("A", 2018, 2019, 1, 0.7, 0.3),
            ("A", 2018, 2021, 3, 0.4, 0.6),
            ("A", 2019, 2021, 2, 0.7, 0.3),
        ],
    ),
    flows.share_flows: (
        "true",
        [
            ("X", "Z", 0.3 * 0.5 / 0.7, 1),
            ("X", "W", 0.3 * 0.2 / 0.7, 1),
            ("Y", "Z", 0.4 * 0.5 / 0.7, 1),
            ("Y", "W", 0.4 * 0.2 / 0.7, 1),
        ],
    ),
    share_audit.reported_share_audit: (
        "fiscal_year < 2021",
        [("A", 2018, 2, 2, 1, 0, 1, 1.0), ("A", 2019, 4, 0, 0, 1, 2, 1.0)],
    ),
    share_audit.share_reconciliation: (
        "fiscal_year = 2018 OR supplier IN ('W', 'Z')",
        [
            ("A", 2018, "X", "both", 60.0, 60.0, 0.0),
            ("A", 2018, "Y", "both", 40.0, 45.0, 5.0),
            ("B", 2018, "X", "ledger", 100.0, None, None),
            ("A", 2019, "Z", "both", 70.0, 50.0, -20.0),
            ("A", 2019, "W", "report", None, None, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked")
    write_input(input_dir, tables.INVOICE_LEDGER, LEDGER)
    write_input(
        input_dir,
        tables.REPORTED_SHARES,
        [dict(zip(REPORT_COLUMNS, row)) for row in REPORTED_SHARE_ROWS],
    )
    write_input(
        input_dir, tables.SUPPLIER_WATCHLIST, [{"supplier": name} for name in "YxN"]
    )
    population_row = {"municipality": "A"} | {
        f"x{year}": 10 for year in range(2018, 2022)
    }
    write_input(input_dir, tables.POPULATION, [population_row])
    return str(input_dir)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(spark, worked_dir, job):
    row_filter, expected = EXPECTED[job]
    assert_same_rows(job(spark, worked_dir).filter(row_filter), expected)


def test_concentration_ratio_uses_top_four_and_is_scale_invariant(spark, tmp_path):
    amounts = list(zip("UVWXYZ", [4, 2, 1, 1, 1, 1], strict=True))
    ledger_rows = [
        make_sale_row("A", 2000 + k, name, str(k * amount))
        for k in (1, 2)
        for name, amount in amounts
    ]
    write_input(tmp_path, tables.INVOICE_LEDGER, ledger_rows)
    expected = [("A", year, 6, 0.24, 0.4, 0.8) for year in (2001, 2002)]
    assert_same_rows(structure.market_concentration(spark, str(tmp_path)), expected)


def test_ledger_market_share_writes_ranking_and_watchlist_outputs(
    spark, worked_dir, tmp_path
):
    shares.ledger_market_share(spark, worked_dir, str(tmp_path))
    for job in (shares.supplier_ranking, shares.watchlist_market_share):
        assert_same_rows(
            spark.read.parquet(str(tmp_path / job.__name__)), EXPECTED[job][1]
        )
