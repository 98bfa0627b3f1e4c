"""Test covariates and the model frame on synthetic municipalities against hand-computed results."""

import math
from statistics import stdev

import pytest

from spendpanel.plans.covariates.costs import cost_features
from spendpanel.plans.covariates.results import operating_result_features
from spendpanel.plans.study.area_statistics import merged_area_statistics
from spendpanel.plans.study.frame import model_frame, sample_exclusions
from spendpanel.sources import tables
from tests.helpers import assert_same_rows, write_input

YEARS = range(2017, 2021)
ACTIVE_YEARS = {"Used": YEARS, "Twin": YEARS, "Poor": YEARS, "Brief": (2018, 2019)}


def make_wide_rows(values_by_label):
    return [
        {"municipality": label}
        | {f"x{year}": value for year, value in zip(YEARS, values)}
        for label, values in values_by_label.items()
    ]


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked")
    sole_supplier = {"supplier": "X", "market_share": "1", "total_revenue": 5.0}
    reported_shares = [
        {"municipality": name, "fiscal_year": year} | sole_supplier
        for name, years in ACTIVE_YEARS.items()
        for year in years
    ]
    costs = {
        "0001 Used (-2018)": ["1.000", "1 100,0", ".", "."],
        "0002 Used": [".", ".", "990", ".."],
        "0003 Twin": ["1"] * 4,
        "0003 TWIN": ["1", "2", "4", "8"],
        "0004 Poor": ["1"] * 4,
        "Total": ["9"] * 4,
    }
    operating_results = {
        "0001 Used": ["0,0", "(2,5)", "-0,0000000000000004", "."],
        "0003 Twin": ["0,005", "0,005000000000000001", "0,015", "0," + "0" * 40 + "1"],
    }
    write_input(input_dir, tables.REPORTED_SHARES, reported_shares)
    write_input(
        input_dir,
        tables.POPULATION,
        make_wide_rows(dict.fromkeys(ACTIVE_YEARS, [10] * 4)),
    )
    write_input(input_dir, tables.HEALTH_COSTS, make_wide_rows(costs))
    write_input(input_dir, tables.OPERATING_RESULTS, make_wide_rows(operating_results))
    return str(input_dir)


def test_cost_features_span_municipality_code_change(spark, worked_dir):
    expected = [
        ("Used", 2017, 1000.0, None, None, None, None, "used", None),
        ("Used", 2018, 1100.0, 1000.0, 100.0, 0.1, None, "used", 0.1),
        (
            "Used",
            2019,
            990.0,
            1100.0,
            -110.0,
            -0.1,
            stdev([1000, 1100, 990]),
            "used",
            0.1,
        ),
        ("Used", 2020, None, 990.0, None, None, stdev([1100, 990]), "used", None),
    ]
    assert_same_rows(
        cost_features(spark, worked_dir).filter("mun_name > 'Twin'"), expected
    )


def test_reported_zero_is_surplus_but_rounded_or_imputed_zero_is_not(spark, worked_dir):
    expected = [
        ("Used", 2017, 1.0, 1, 1, None),
        ("Used", 2018, -2.5, 0, 0, 1),
        ("Used", 2019, 0.0, 0, 1, 0),
        ("Used", 2020, 0.0, 0, 1, 0),
        ("Twin", 2017, 0.0, 0, 1, None),
        ("Twin", 2018, 0.01, 1, 1, 0),
        ("Twin", 2019, 0.02, 1, 1, 1),
        ("Twin", 2020, 0.0, 0, 1, 1),
    ]
    assert_same_rows(operating_result_features(spark, worked_dir), expected)


def test_model_frame_requires_cost_change_and_fans_out_on_duplicate_keys(
    spark, worked_dir
):
    covariates = [
        ("used", 2019, 0, 0.1),
        *(("twin", year, 1, change) for year in (2019, 2020) for change in (0.0, 1.0)),
        *(("poor", year, None, 0.0) for year in (2019, 2020)),
    ]
    expected = [
        (key, key.upper(), year, 1.0, math.log(2), *rest)
        for key, year, *rest in covariates
    ]
    assert_same_rows(
        model_frame(spark, worked_dir).filter("fiscal_year >= 2019"), expected
    )


def test_sample_exclusions_assigns_first_matching_reason(spark, worked_dir):
    outcomes = {
        "USED": ["first_year", "used", "used", "no_cost_change"],
        "TWIN": ["first_year"] + ["repeated_key"] * 3,
        "POOR": ["first_year"] + ["no_surplus"] * 3,
        "BRIEF": ["first_year", "previous_inactive", "too_few_years", "inactive"],
    }
    expected = [
        (name, *row)
        for name, reasons in outcomes.items()
        for row in zip(YEARS, reasons)
    ]
    assert_same_rows(sample_exclusions(spark, worked_dir), expected)


def test_merged_area_statistics_weights_by_historical_population(spark, tmp_path):
    # Isle merged into Town in 2020. The current population table counts both under Town in every year.
    merger = [{"municipality": "Town", "original_municipality": "Isle"}]
    former_population = {"Town": [300, 300, 300], "ISLE ": [100, 100, 0]}
    costs = {"0001 Town": ["10", "10", "10", "30"], "0002 Isle": ["50", ".", "50", "."]}
    operating_results = {
        "0001 Town": ["0,1", "1", ".", "2"],
        "0002 Isle": ["-0,3", ".", ".", "."],
    }
    write_input(tmp_path, tables.INVOICE_LEDGER, merger)
    write_input(tmp_path, tables.FORMER_POPULATION, make_wide_rows(former_population))
    write_input(tmp_path, tables.POPULATION, make_wide_rows({"Town": [400] * 4}))
    write_input(
        tmp_path,
        tables.HEALTH_COSTS,
        make_wide_rows(costs | {"0003 Far  away": ["."] * 4}),
    )
    write_input(tmp_path, tables.OPERATING_RESULTS, make_wide_rows(operating_results))
    expected = [
        ("ISLE", 2017, 20.0, 0.0, None, None),
        ("ISLE", 2018, 10.0, 1.0, 0.5, 0),
        ("ISLE", 2019, 30.0, 0.0, 2.0, 1),
        ("ISLE", 2020, 30.0, 2.0, 0.0, 0),
        *(("FAR AWAY", year, None, None, None, None) for year in YEARS),
    ]
    assert_same_rows(merged_area_statistics(spark, str(tmp_path)), expected)
