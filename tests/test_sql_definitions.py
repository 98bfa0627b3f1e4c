"""Test that each job with a SQL definition returns the same rows as that definition."""

import re

import pytest

from spendpanel.definitions import load_definition
from spendpanel.plans.covariates import costs, results
from spendpanel.plans.deliveries import columns
from spendpanel.plans.elections import blocs
from spendpanel.plans.loyalty import audit as share_audit
from spendpanel.plans.loyalty import flows, panel, reported, variants
from spendpanel.plans.market import (
    audit,
    ledger,
    shares,
    structure,
    suppliers,
    vintages,
)
from spendpanel.plans.names import lineage, matching
from spendpanel.plans.study import area_statistics, frame
from tests.helpers import assert_same_rows, connect_duckdb

JOBS = [
    ledger.ledger_amounts,
    ledger.revenue_levels,
    shares.ledger_market_share,
    shares.supplier_ranking,
    shares.watchlist_market_share,
    shares.county_supplier_ranking,
    structure.market_concentration,
    structure.market_leader_changes,
    suppliers.supplier_trends,
    suppliers.supplier_wins_losses,
    suppliers.supplier_tenure_spells,
    suppliers.supplier_retention_cohorts,
    audit.ledger_amount_audit,
    audit.corrected_market_share,
    reported.resolved_shares,
    reported.aligned_shares,
    reported.share_turnover,
    reported.market_year_facts,
    panel.population_long,
    panel.loyalty_panel,
    panel.analysis_sample,
    variants.corporate_group_loyalty,
    variants.firm_loyalty,
    variants.function_area_loyalty,
    variants.loyalty_horizons,
    flows.share_flows,
    share_audit.reported_share_audit,
    share_audit.share_reconciliation,
    costs.cost_cells,
    costs.cost_features,
    results.operating_result_cells,
    results.operating_result_features,
    columns.delivery_columns,
    blocs.bloc_seats,
    blocs.bloc_change,
    blocs.loyalty_by_bloc_change,
    matching.municipality_keys,
    matching.name_coverage,
    lineage.municipality_lineage,
    lineage.supplier_identity,
    vintages.ledger_vintages,
    area_statistics.merged_area_statistics,
    frame.model_frame,
    frame.panel_key_violations,
    frame.panel_dimensions,
    frame.sample_exclusions,
    frame.model_frame_summary,
]


def test_ledger_panel_matches_sql_panel_built_from_ledger_shares(
    spark, data_dir, tmp_path
):
    with connect_duckdb(data_dir) as conn:
        conn.execute(f"""
            CREATE OR REPLACE VIEW reported_shares AS
            SELECT row_number() OVER (ORDER BY municipality, fiscal_year, supplier) AS line_no,
                * REPLACE (market_share::VARCHAR AS market_share), NULL::VARCHAR AS share_pct
            FROM ({load_definition("ledger_market_share")})
        """)
        result_df = panel.ledger_loyalty_panel(spark, data_dir, str(tmp_path))
        assert_same_rows(result_df, conn.sql(load_definition("loyalty_panel")))
    exported_csv = next((tmp_path / "market_share_csv").glob("*.csv")).read_text(
        encoding="utf-8"
    )
    assert exported_csv.startswith(
        "supplier,fiscal_year,municipality,revenue,total_revenue,"
    )
