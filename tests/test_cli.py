"""End-to-end CLI tests, from importing CSV exports to saving results."""

import pyarrow.parquet as pq
import pytest

from spendpanel import cli
from spendpanel.plans.market.ledger import filter_market_lines, aggregate_supplier_sales
from spendpanel.sources import ingest, tables
from tests.helpers import assert_same_rows
from tests.odd_rows import make_ledger_line

LEDGER_HEADER = ",".join(map(str, range(23)))


@pytest.fixture
def imported(spark, tmp_path):
    """Return a helper that imports CSV text as an input table in ``tmp_path`` and reads it back."""

    def import_and_read(table, text):
        (tmp_path / f"{table.name}.csv").write_bytes(text.encode())
        cli.main(
            ["import", table.name, str(tmp_path / f"{table.name}.csv"), str(tmp_path)]
        )
        return table.read(spark, str(tmp_path))

    return import_and_read


def test_bloc_change_from_semicolon_delimited_files(imported, tmp_path):
    imported(
        tables.ELECTION_2015,
        '\ufeffKommunenavn;;Partikode;Antall mandater\r\n" Å;by";x; RØDT ;1.000,0\r\n',
    )
    imported(
        tables.ELECTION_2019,
        'Antall mandater;Partikode;Kommunenavn\n2;H;"å;by"\nNA;A;"å;by"\n',
    )
    cli.main(["run", "bloc_change", str(tmp_path), "--save", str(tmp_path / "result")])
    actual = [
        tuple(row.values()) for row in pq.read_table(tmp_path / "result").to_pylist()
    ]
    assert actual == [("Å;BY", "Left", "Right", "Left_to_Right")]


def test_wide_import_preserves_text_and_drops_extra_columns(imported):
    text = (
        '\ufeffMunicipality,X2018, 2017 ,Note\r\n0101 Aby,12.500,"",n\r\nBby,NA,7,n\r\n'
    )
    assert_same_rows(
        imported(tables.HEALTH_COSTS, text),
        [("0101 Aby", None, "12.500"), ("Bby", "7", None)],
    )
    assert_same_rows(
        imported(tables.POPULATION, text), [("0101 Aby", None, 12), ("Bby", 7, None)]
    )


def test_share_lines_are_numbered_in_file_order_across_splits(imported, settings):
    settings({"spark.sql.files.maxPartitionBytes": "512"})
    lines = "".join(f"S{line_no},Aby,2020,1e2,Inf,0.5\n" for line_no in range(1, 201))
    shares = imported(
        tables.REPORTED_SHARES,
        "Name,Municipality,Year,Revenue,TotalRevenue,MarketShare\n" + lines,
    )
    expected = [
        (n, "Aby", f"S{n}", 2020, 100.0, float("inf"), "0.5", None)
        for n in range(1, 201)
    ]
    assert_same_rows(shares, expected)


def test_ledger_columns_are_mapped_by_position(imported):
    text = (
        ",".join(f"col. {index}" for index in range(23))
        + "\n"
        + make_ledger_line(revenue='"1,50"')
    )
    ledger = imported(tables.INVOICE_LEDGER, text).dropna(
        subset=["line_no", "received_at"]
    )
    actual = ledger.select(
        "supplier", "fiscal_year", "municipality", "revenue", "org_number"
    )
    assert_same_rows(actual, [("A", 2020, "Tie", "1,50", None)])


def test_embedded_newline_raises_unless_multi_line_is_enabled(spark, tmp_path):
    path = tmp_path / "ledger.csv"
    path.write_text(
        ",".join(map(str, range(23))) + "\n" + make_ledger_line(supplier='"two\nlines"')
    )
    with pytest.raises(Exception, match="MALFORMED"):
        ingest.import_csv(spark, "invoice_ledger", str(path), str(tmp_path))
    ledger = ingest.read_export(spark, "invoice_ledger", str(path), multi_line=True)
    assert_same_rows(ledger.select("supplier", "revenue"), [("two\nlines", "5")])


@pytest.fixture
def folder_of(spark, tmp_path):
    """Return a helper that writes each CSV text to a file and reads the whole directory."""

    def write_and_read(name, *texts):
        for index, text in enumerate(texts):
            (tmp_path / f"part [{index}] å%.csv").write_bytes(text.encode())
        return ingest.read_export(spark, name, str(tmp_path))

    return write_and_read


def test_each_comma_delimited_file_uses_its_own_header(folder_of):
    costs = folder_of(
        "health_costs_wide",
        "Municipality,X2017,X2018\n0001 Aby,1,2\n2017 is final, checked, signed, sealed",
        "X2020,Municipality,X2018\n3,0002 Bby,4\nA footnote\n",
        "",
    )
    expected = [("0001 Aby", "1", "2", None), ("0002 Bby", None, "4", "3")]
    assert_same_rows(costs.select("municipality", "x2017", "x2018", "x2020"), expected)


def test_each_semicolon_delimited_file_uses_its_own_header(folder_of):
    standard_csv = "Kommunenavn;Partikode;Antall mandater\nAby;A;1"
    actual = folder_of(
        "election_2015",
        standard_csv,
        "Antall mandater;Partikode;;Kommunenavn\n2;H;x;Bby",
    )
    assert_same_rows(actual, [("Aby", "A", 1), ("Bby", "H", 2)])
    with pytest.raises(tables.MissingColumnsError, match="Partikode"):
        folder_of(
            "election_2015", standard_csv, "Kommunenavn;Parti;Antall mandater\nCby;A;1"
        )


def test_extra_field_raises_regardless_of_column_pruning(folder_of):
    ledger = folder_of(
        "invoice_ledger", f"{LEDGER_HEADER}\n{make_ledger_line(revenue='1,50')}"
    )
    with pytest.raises(Exception, match="MALFORMED"):
        aggregate_supplier_sales(filter_market_lines(ledger)).collect()
    costs = folder_of("health_costs_wide", "Municipality,2017,2018\n0001 Aby,1,5,2")
    with pytest.raises(Exception, match="MALFORMED"):
        costs.select("municipality").collect()


def test_ledger_line_numbers_are_unique_across_imports(spark, tmp_path):
    for name in ("first", "second"):
        path = tmp_path / f"{name}.csv"
        path.write_text(
            "\n".join([LEDGER_HEADER, *[make_ledger_line(supplier=name)] * 3])
        )
        cli.main(
            ["import", "invoice_ledger", str(path), str(tmp_path / "apart" / name)]
        )
        cli.main(
            ["import", "invoice_ledger", str(path), str(tmp_path / "joint"), "--append"]
        )
    for pattern in ("apart/*", "joint"):
        lines = tables.INVOICE_LEDGER.read(spark, f"{tmp_path}/{pattern}")
        assert lines.select("line_no").distinct().count() == 6
    assert [row.supplier for row in lines.orderBy("line_no").take(4)] == [
        "first"
    ] * 3 + ["second"]


@pytest.mark.parametrize("name", ingest.EXPORT_SPECS)
def test_rejects_files_missing_required_columns(spark, tmp_path, name):
    (tmp_path / "other.csv").write_text("a,b\n1,2\n")
    with pytest.raises(tables.MissingColumnsError):
        ingest.read_export(spark, name, str(tmp_path / "other.csv"))
