"""Test loads against a character-level reference parser, and merges against full recomputation."""

import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from spendpanel.definitions import load_definition
from spendpanel.plans.covariates import costs
from spendpanel.plans.deliveries import loads, merges
from spendpanel.sources.store import Store
from spendpanel.sources.tables import (
    COST_FILES,
    LEDGER_FILES,
    LEDGER_SOURCE_COLUMNS,
    as_ddl,
)
from tests.delivered_files import election_rows, read_files
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    collect_dicts,
)
from tests.odd_rows import make_ledger_line


def whole(text, bit_width):
    if (
        text
        and re.fullmatch(" *[+-]?[0-9]+ *", text)
        and abs(int(text) + 0.5) < 2 ** (bit_width - 1)
    ):
        return int(text)
    return None


@pytest.fixture(scope="module")
def ledger_lines(duck):
    """Return ``((file_id, file_line, accepted, 23 values), raw_text)`` for each ledger line."""
    bit_widths = [
        {"int": 32, "bigint": 64}.get(dtype) for dtype in LEDGER_SOURCE_COLUMNS.values()
    ]
    parsed_lines = []
    for line in read_files(duck, "ledger_files", ","):
        accepted = line.fields is not None and len(line.fields) == 23
        texts = [line.text(index) for index in range(23)] if accepted else [None] * 23
        values = [
            whole(text, n) if n else text
            for text, n in zip(texts, bit_widths, strict=True)
        ]
        parsed_lines.append(((line.file_id, line.number, accepted, *values), line.raw))
    return parsed_lines


@pytest.fixture(scope="module")
def cost_lines(duck):
    cells = []
    for line in read_files(duck, "cost_files", ","):
        if line.fits_header and "Municipality" in line.header:
            years = [
                name[-4:] if re.fullmatch("X?[0-9]{4}", name) else None
                for name in line.header
            ]
            label = line.text(line.header.index("Municipality"))
            for year in set(years) - {None}:
                cells.append(
                    (
                        line.file_id,
                        line.number,
                        int(year),
                        label,
                        line.text(years.index(year)),
                    )
                )
    return cells


def test_ledger_load_quarantines_invalid_rows_and_is_idempotent(
    spark, data_dir, ledger_lines, tmp_path
):
    for _ in range(2):
        result = loads.ledger_file_load(spark, data_dir, str(tmp_path))
    assert_same_rows(result, [row for row, _ in ledger_lines])
    store = Store(spark, tmp_path)
    accepted = [row[:2] + row[3:] for row, _ in ledger_lines if row[2]]
    assert_same_rows(store.maintained("ledger_rows").read(), accepted)
    quarantine = store.maintained("ledger_quarantine").read()[
        "file_id", "file_line", "raw_text"
    ]
    assert_same_rows(
        quarantine, [(*row[:2], raw) for row, raw in ledger_lines if not row[2]]
    )


def test_cost_load_uses_per_file_headers(spark, data_dir, cost_lines, tmp_path):
    assert_same_rows(loads.cost_file_load(spark, data_dir, str(tmp_path)), cost_lines)
    quarantine = collect_dicts(
        Store(spark, tmp_path).maintained("cost_quarantine").read()
    )
    assert {(row["raw_text"], row["reason"]) for row in quarantine} >= {
        ("municipality,2019", "no Municipality column"),
        ("0001 Tie,1", "no Municipality column"),
        ("0001 Tie,1", "broken quoting in the header"),
    }


def test_election_load_selects_columns_by_name(spark, data_dir, duck):
    assert_same_rows(loads.election_file_load(spark, data_dir), election_rows(duck))


@pytest.fixture(scope="module")
def restated_shares(data_dir, ledger_lines, tmp_path_factory):
    """Recompute the expected market shares from the ledger with restatements applied."""
    columns = ["file_id", "file_line", "accepted", *LEDGER_SOURCE_COLUMNS]
    path = tmp_path_factory.mktemp("restated") / "lines.parquet"
    lines = [dict(zip(columns, row, strict=True)) for row, _ in ledger_lines]
    pq.write_table(pa.Table.from_pylist(lines), path)
    with connect_duckdb(data_dir) as duck:
        duck.execute(f"""
            CREATE VIEW winners AS FROM '{path}'
            WHERE municipality IS NOT NULL AND fiscal_year IS NOT NULL
            QUALIFY file_id = max(file_id) OVER (PARTITION BY municipality, fiscal_year)
        """)
        duck.execute(f"""
            CREATE OR REPLACE VIEW invoice_ledger AS
            FROM '{data_dir}/invoice_ledger.parquet'
            ANTI JOIN winners USING (municipality, fiscal_year)
            UNION ALL BY NAME FROM winners
        """)
        return duck.sql(f"""
            SELECT *, EXISTS (
                FROM winners w
                WHERE w.municipality = s.municipality AND w.fiscal_year = s.fiscal_year
            )
            FROM ({load_definition("ledger_market_share")}) s
        """).fetchall()


def test_restatement_ignores_redelivered_older_files(
    spark, data_dir, restated_shares, tmp_path
):
    assert_same_rows(
        merges.market_share_restatement(spark, data_dir, str(tmp_path)), restated_shares
    )
    older_files = LEDGER_FILES.read(spark, data_dir).filter("file_id <= 40")
    assert_same_rows(
        merges.restate_market_shares(Store(spark, tmp_path), older_files),
        restated_shares,
    )


@pytest.fixture(scope="module")
def revised_costs(defined, cost_lines, tmp_path_factory):
    """Recompute the expected cost features after upserting each cell's latest valid revision."""
    latest_revisions = {}
    for _, _, year, label, cell in sorted(cost_lines):
        label_match = re.fullmatch(
            "([0-9]{4})(.*)", re.sub(r"\s*\(.*\)", "", label or "").strip()
        )
        cost_text = re.sub(r"[\s.]", "", cell or "").replace(",", ".")
        if label_match and re.fullmatch(r"[+-]?[0-9]+\.?[0-9]*", cost_text):
            latest_revisions[label_match[1], label_match[2].strip(), year] = float(
                cost_text
            )
    cells = [
        cell
        for cell in defined("cost_cells").fetchall()
        if cell[:3] not in latest_revisions
    ]
    cells += [(*key, cost) for key, cost in latest_revisions.items()]
    path = tmp_path_factory.mktemp("revised") / "cost_cells.parquet"
    pq.write_table(
        pa.table(list(zip(*cells, strict=True)), [*costs.CELL_KEY, "cost"]), path
    )
    features_sql = (
        Path(costs.__file__).with_name("cost_features.sql").read_text(encoding="utf-8")
    )
    revised_keys = {key[1:] for key in latest_revisions}
    with connect_duckdb(path.parent) as duck:
        return [
            (*row, row[:2] in revised_keys) for row in duck.sql(features_sql).fetchall()
        ]


def test_cost_revisions_refresh_later_years(spark, data_dir, revised_costs):
    assert_same_rows(merges.cost_revision_merge(spark, data_dir), revised_costs)


def test_restatement_reads_only_affected_markets(
    spark, data_dir, table, tmp_path, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    merges.market_share_restatement(spark, data_dir, str(tmp_path))
    # Corrupt the row data in all other year partitions so that reading any of them would fail.
    # Keep the Parquet footers intact because Spark infers the table schema from one of them.
    for file in tmp_path.rglob("year=2???/*/*.parquet"):
        if file.parts[-3] != "year=2020":
            content = file.read_bytes()
            footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
            file.write_bytes(footer.rjust(len(content), b"x"))
            file.with_name(f".{file.name}.crc").unlink()
    text = "header\n" + make_ledger_line(supplier="New")
    files = table(as_ddl(LEDGER_FILES.columns), [(10**6, "late.csv", text)])
    store = Store(spark, tmp_path)
    merges.restate_market_shares(store, files)
    market = table("fiscal_year int, municipality string", [(2020, "Tie")])
    restated = store.maintained("ledger_market_share").read(market)
    assert_same_rows(restated, [("New", 2020, "Tie", 5.0, 5.0, 1.0, True)])
    change_batch = pq.read_table(
        tmp_path / "maintained" / "ledger_market_share" / "batch=3"
    )
    assert sorted(change_batch["retracts"].to_pylist()) == [False, True]
    plan = get_physical_plan(
        loads.read_rows_for_files(files, store.maintained("ledger_rows"))
    )
    assert "GreaterThanOrEqual(file_id,1000000)" in plan


def test_cost_revisions_handle_out_of_order_files(spark, data_dir, revised_costs):
    store = Store(spark)
    files = COST_FILES.read(spark, data_dir)
    merges.store_cost_tables(store, costs.cost_cells(spark, data_dir))
    is_newer = col("file_id") > 3
    merges.apply_cost_revisions(store, files.filter(is_newer))
    result = merges.apply_cost_revisions(store, files.filter(~is_newer))
    assert_same_rows(result, revised_costs)
