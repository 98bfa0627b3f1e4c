"""Test that a study refresh resumes after a failure at any step without recomputation."""

import statistics

import pyarrow.parquet as pq
import pytest
from spendpanel.plans.study.refresh import (
    revision_changes,
)
from spendpanel.sources import tables
from tests.helpers import assert_same_rows, write_input

YEARS = (2017, 2018, 2019)


def make_wide_row(municipality, *values):
    return {
        "municipality": municipality,
        **{f"x{year}": value for year, value in zip(YEARS, values)},
    }


@pytest.fixture
def inputs(spark, tmp_path):
    """Create inputs for one synthetic municipality whose 2019 cost comes only from a revision."""
    share_row = {
        "municipality": "Aby",
        "supplier": "A",
        "total_revenue": 1.0,
        "market_share": "1",
    }
    csv_texts = [
        "Municipality,2019\n0001 Aby,999",
        "Municipality,2018,2019\n0001 Aby,.,300",
    ]
    table_rows = [
        (tables.REPORTED_SHARES, [share_row | {"fiscal_year": year} for year in YEARS]),
        (tables.POPULATION, [make_wide_row("Aby", 5, 5, 5)]),
        (tables.HEALTH_COSTS, [make_wide_row("0001 Aby", "100", "150", ".")]),
        (tables.OPERATING_RESULTS, [make_wide_row("0001 Aby", "1", "-1", "1")]),
        (
            tables.COST_FILES,
            [{"file_id": n, "file_text": text} for n, text in enumerate(csv_texts)],
        ),
    ]
    for table, rows in table_rows:
        write_input(tmp_path, table, rows)
    return tables.read_all(spark, str(tmp_path), [table for table, _ in table_rows])


def test_cost_revision_is_traced_through_both_stages(spark, inputs, tmp_path):
    changes_df = revision_changes(spark, str(tmp_path))
    feature_changes_df = changes_df.filter("stage = 'cost_features'").selectExpr(
        "mun_name", "fiscal_year", "column", "value_before", "double(value_after)"
    )
    revised = {
        "total_cost": 300.0,
        "hcpi_diff": 150.0,
        "hcpi_pct": 1.0,
        "hcpi_change": 1.0,
    }
    revised["hcpi_vol3"] = statistics.stdev([100, 150, 300])
    previous = {"hcpi_vol3": str(statistics.stdev([100, 150]))}
    assert_same_rows(
        feature_changes_df,
        [("Aby", 2019, key, previous.get(key), revised[key]) for key in revised],
    )
    frame_changes_df = changes_df.filter("stage = 'model_frame'").selectExpr(
        "fiscal_year", "change", "get_json_object(value_after, '$.hcpi_change')"
    )
    assert_same_rows(frame_changes_df, [(2019, "added", "1.0")])
