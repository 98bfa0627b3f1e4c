"""Synthetic edge-case rows appended to the sample tables for testing."""

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

YEARS = range(2017, 2025)

# Names that CSV quoting, trimming or null markers could corrupt.
EDGE_CASE_NAMES = [
    "",
    " ",
    "NA",
    "\\N",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "#hash",
    "end\\",
]
EDGE_CASE_AMOUNTS = [
    "999999999999999,99",
    "1000000000000000",
    "-,5",
    "- 5",
    "1,2,3",
    ". 5,5",
    "5.",
]


def _make_sale_row(municipality, year, supplier, revenue, **overrides):
    key = {"municipality": municipality, "fiscal_year": year, "supplier": supplier}
    return {
        **key,
        "revenue": revenue,
        "main_area": "Bemanning",
        "county": "Oddshire",
        **overrides,
    }


def _make_share_row(
    municipality, year, supplier, share, revenue=1.0, total=10.0, pct=None
):
    key = {"municipality": municipality, "fiscal_year": year, "supplier": supplier}
    reported = {"market_share": share, "share_pct": pct}
    return key | reported | {"revenue": revenue, "total_revenue": total}


def _make_wide_row(label, *values):
    return {"municipality": label} | {
        f"x{y}": values[i % len(values)] for i, y in enumerate(YEARS)
    }


def _seats(municipality, party, seats):
    return {"kommunenavn": municipality, "partikode": party, "antall_mandater": seats}


def _files(*texts):
    return [{"file_name": "odd.csv", "file_text": text} for text in texts]


def make_ledger_line(
    municipality="Tie", year="2020", supplier="A", revenue="5", area="Bemanning"
):
    """Build a 23-field CSV line for a ledger file."""
    fields = {1: supplier, 3: year, 6: municipality, 9: revenue, 16: area}
    return ",".join(fields.get(index, "") for index in range(23))


EDGE_CASE_ROWS = {
    "invoice_ledger": [
        # Shares of 1/32 and 3/32 are exact rounding ties; the next market is 5e-15 from a tie.
        *(
            _make_sale_row("Tie", 2021, name, amount)
            for name, amount in (("A", "1"), ("B", "3"), ("C", "28"))
        ),
        _make_sale_row("Tie", 2022, "A", "100000000,01"),
        _make_sale_row("Tie", 2022, "B", "1999899999999,99"),
        _make_sale_row("Tie", 2023, "A", "70"),
        _make_sale_row("Tie", 2023, "B", "70"),
        _make_sale_row("Tie", 2023, None, "-140"),
        _make_sale_row("Tie", 2024, "A", "1"),
        _make_sale_row("Tie", 2024, "B", "-33"),
        _make_sale_row("TIE ", 2024, "A", "9"),
        *(_make_sale_row("Amounts", 2020, text, text) for text in EDGE_CASE_AMOUNTS),
        *(
            _make_sale_row("Odd  Town", year, name, "10")
            for name in EDGE_CASE_NAMES
            for year in (2019, 2020)
        ),
        *(_make_sale_row(name, 2020, "A", "10") for name in EDGE_CASE_NAMES),
        _make_sale_row("Groups", 2019, "Parent", "10"),
        _make_sale_row("Groups", 2020, "Child", "10", supplier_group="Parent"),
        _make_sale_row("Groups", 2021, "Sister", "10", supplier_group="Parent"),
        *[_make_sale_row("Copies", 2020, "A", "(7)")] * 3,
        *[{}] * 2,
    ],
    "reported_shares": [
        *(_make_share_row("odd  town ", y, "A", f"0.{y % 7}") for y in YEARS),
        *(
            _make_share_row("ODD TOWN", y, "A", f"0.{y % 5}")
            for y in YEARS
            if y != 2020
        ),
        *(_make_share_row("Tie", y, None, None, float(y % 3), 4.0) for y in YEARS),
        _make_share_row("Tie", 2020, "A", "1d", math.inf, 5.0),
        _make_share_row("Tie", 2020, "A", "0.5", math.nan),
        _make_share_row("Tie", 2020, "B", "-INFINITY"),
        _make_share_row("Tie", 2020, "C", "NaN", math.nan, 5.0, "\t12.5\n"),
        _make_share_row("Tie", 2021, "C", "0x1p-2", 1.0, math.inf, "1e999"),
        _make_share_row("Tie", 2022, "C", None, None, math.nan),
        _make_share_row("Tie", 2022, "C", ".5", math.nan),
        {},
    ],
    "former_population_wide": [
        _make_wide_row("TIE ", 0, None, 4),
        _make_wide_row("tie", None, None, 2),
    ],
    "population_wide": [
        _make_wide_row("Tie", 10, 0, None, -3),
        _make_wide_row(" tie", None, 7),
        _make_wide_row("Odd  Town", 5),
        _make_wide_row("Odd Town", None),
        *(_make_wide_row(name, 1) for name in EDGE_CASE_NAMES),
    ],
    "health_costs_wide": [
        _make_wide_row(
            "0001 Tie (a) and (b)", "1e3", "+2,5", "0", "-4", "1e15", "7d", "9", "1 0"
        ),
        _make_wide_row("(new) 0002 Odd Town", "100", "110", "121", "150"),
        _make_wide_row("0002ODD TOWN", ".", ".", "5", "6"),
        _make_wide_row("0003", "1"),
        _make_wide_row("00045 Five digits (two\nlines)", "1", "NaN", "Infinity"),
        _make_wide_row("123 Three digits", "1"),
        {},
    ],
    "operating_results_wide": [
        _make_wide_row(
            "0001 Tie",
            "0,125",
            "0,135",
            "0,004",
            "(-0,005)",
            "-0,0",
            "(1-2)",
            "()",
            "2,675",
        ),
        *[_make_wide_row("0002 Odd Town", "0,0", "(1,5)", "1000000000000000")] * 2,
        {},
    ],
    "election_2015": [
        _seats("Tie", "A\t", 3),
        _seats("Tie", "H", 3),
        _seats("Odd Town", "FRP", 9),
        _seats("ODD TOWN", "H", 1),
        _seats("Negative", "A", -1),
        _seats(None, None, 1),
    ],
    "election_2019": [
        _seats("\tTIE", None, 3),
        _seats("odd town", "A", 1),
        _seats("Odd town", "A", 1),
        _seats(None, "V", 1),
    ],
    "ledger_files": _files(
        "\n" + make_ledger_line(year="2023", area="Other"),
        '"broken header\r\n'
        + "\r\n".join(
            [
                make_ledger_line(supplier='"' + 'long ""name"", ' * 2000 + '"'),
                make_ledger_line(supplier='"NA"', year=" +2020 "),
                make_ledger_line(supplier='""', year="2147483648"),
                make_ledger_line(supplier='""""', year="2020.0"),
                make_ledger_line(supplier=' "padded"'),
                make_ledger_line(supplier='"a"b'),
                make_ledger_line(supplier="lone\rreturn"),
                make_ledger_line() + ",",
                '"a",b,' * 20_000,
                " ",
            ]
        ),
    ),
    "cost_files": _files(
        '2019,"\tX2019",x2020,Municipality,Municipality,2026\n'
        "1,2,3,0001 Tie,b,4\n5,6,7,0001 Tie,c,NA",
        "municipality,2019\n0001 Tie,1",
        'Municipality,"2019\n0001 Tie,1',
        "Municipality,Note\n0001 Tie,1",
        "Municipality,2017,2021,2024\n0009 New,1,2,4",
    ),
    "election_files": _files(
        'Antall mandater;" Kommunenavn";Partikode\n'
        '+1.0,5;" NA ";A\n1e3;Tie;A\n,5;Tie; H\n1,2,3;Tie;V',
        "\nonly one field",
        'Kommunenavn;"Partikode\nTie;A',
        "Kommunenavn;Antall mandater\nGone;3",
        "Kommunenavn;Antall mandater\nGone;0",
    ),
    "supplier_watchlist": [{"supplier": "A"}, {"supplier": "Never sold"}],
}


def copy_with_edge_case_rows(source: Path, target: Path) -> None:
    """Copy each input table to ``target``, appending the edge-case rows with new IDs."""
    for name, rows in EDGE_CASE_ROWS.items():
        source_table = pq.read_table(source / f"{name}.parquet")
        first_column = source_table.column_names[0]
        if first_column in ("line_no", "file_id"):
            next_id = max(source_table[first_column].to_pylist()) + 1
            rows = [
                row | {first_column: row_id} for row_id, row in enumerate(rows, next_id)
            ]
        if "received_at" in source_table.column_names:
            rows = [
                row | {"received_at": source_table["received_at"][0].as_py()}
                for row in rows
            ]
        extended = pa.concat_tables(
            [source_table, pa.Table.from_pylist(rows, source_table.schema)]
        )
        pq.write_table(extended, target / f"{name}.parquet")
