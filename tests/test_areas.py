"""Test that constant-border areas retain the data reported by their former municipalities."""

import math

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spendpanel.plans.study.areas import merged_area_coefficients, merged_area_panel
from spendpanel.plans.study.frame import LOYALTY_MODEL
from tests.brute_force import fit_lsdv
from tests.helpers import assert_same_rows, collect_dicts


def test_merged_and_split_municipalities_form_one_area(spark, data_dir, tmp_path):
    # Old was split between North and South in 2020, and Isle was also merged into North.
    def make_wide_rows(*rows):
        return [
            {"municipality": label, "x2019": before, "x2020": after, "x2021": after}
            for label, before, after in rows
        ]

    def make_election_rows(*rows):
        return [
            dict(zip(("kommunenavn", "partikode", "antall_mandater"), row, strict=True))
            for row in rows
        ]

    links = [("North", "Old"), ("South (Shire)", "Old"), ("North", "Isle - Suolu")]
    sales = [
        ("North", 2019, "X", 30.0),
        ("North", 2020, "X", 10.0),
        ("North", 2021, "X", 10.0),
    ]
    sales += [("South (Shire)", year, "Y", 10.0) for year in (2019, 2020, 2021)]
    inputs = {
        "invoice_ledger": [
            {"municipality": current, "original_municipality": former}
            for current, former in links
        ],
        "reported_shares": [
            {
                "line_no": n,
                "municipality": buyer,
                "fiscal_year": year,
                "supplier": supplier,
            }
            | {"market_share": "1", "total_revenue": total}
            for n, (buyer, year, supplier, total) in enumerate(sales)
        ],
        "population_wide": make_wide_rows(
            ("North", 0, 200), ("South (Shire)", 200, 200)
        ),
        "health_costs_wide": make_wide_rows(
            *[("0001 Old (-2019)", "100", ".")] * 2,
            ("0002 Isle (-2019)", "200", "."),
            ("0003 North", ".", "140"),
            ("0004 South (Shire) (2020-)", ".", "160"),
            ("0005 South (Elsewhere)", "999", "999"),
        ),
        "operating_results_wide": make_wide_rows(
            ("0001 Old", "1", "."), ("0002 Isle", "(2)", "."), ("0003 North", ".", "-1")
        ),
        "election_2015": make_election_rows(("OLD", "A", 5), ("Isle", "H", 3)),
        "election_2019": make_election_rows(("North", "A", 4), ("South", "H", 6)),
    }
    for name, rows in inputs.items():
        schema = pa.schema(
            field.with_nullable(True)
            for field in pq.read_schema(f"{data_dir}/{name}.parquet")
        )
        pq.write_table(pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet")

    [actual] = collect_dicts(
        merged_area_panel(spark, str(tmp_path)).where("fiscal_year = 2020")
    )
    expected = {
        "area": "ISLE - SUOLU",
        "fiscal_year": 2020,
        "inhabitants": 400,
        "loyalty_adj": 0.75,
        "log_num_suppliers": math.log(3),
        "cost_per_inhabitant": 150,
        "hcpi_change": 150 / 125 - 1,
        "surplus_lag1": 1,
        "left_seats_2015": 5,
        "right_seats_2019": 6,
        "change_majority": "Left_to_Right",
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_area_panel_is_valid_with_no_gap_in_merger_year(spark, data_dir):
    areas = pd.DataFrame(collect_dicts(merged_area_panel(spark, data_dir)))
    assert not areas.duplicated(["area", "fiscal_year"]).any()
    counts_by_year = areas.fiscal_year.value_counts()
    assert counts_by_year[2020] >= 0.9 * counts_by_year.max()

    complete_cases = areas.rename(columns={"area": "mun_key"}).dropna(
        subset="surplus_lag1"
    )
    expected = fit_lsdv(
        complete_cases, list(LOYALTY_MODEL.regressors)
    ).coefficient_rows()
    assert_same_rows(merged_area_coefficients(spark, data_dir), expected)
