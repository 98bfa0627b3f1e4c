"""Test that CSV files are parsed in one scan with per-file headers, matching Python's CSV reader.

All test files are synthetic.
"""

import csv
import gzip
import io
import math
import random
import re
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameReader

from spendpanel.plans.elections.blocs import compare_elections
from spendpanel.plans.market.ledger import filter_market_lines, aggregate_supplier_sales
from spendpanel.plans.market.shares import compute_market_shares
from spendpanel.plans.study.frame import Prepared, join_covariates
from spendpanel.sources import text_files
from spendpanel.sources.csv_files import COMMA, ORIGIN, SEMICOLON, CsvFiles
from spendpanel.sources.ingest import read_export
from spendpanel.sources.tables import MissingColumnsError
from tests.delivered_files import BOM
from tests.helpers import (
    assert_same_rows,
    get_final_plan,
    get_shuffle_sizes,
    collect_tuples,
)
from tests.odd_rows import make_ledger_line

SMALL_BLOCKS_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}


@pytest.fixture
def folder(tmp_path_factory):
    """Return a helper that writes each text to a CSV file in a new temporary directory."""

    def write_csv_files(*texts):
        path = tmp_path_factory.mktemp("csv")
        for number, text in enumerate(texts):
            (path / f"{number:04d}.csv").write_bytes(text.encode())
        return str(path)

    return write_csv_files


@pytest.fixture
def effort(spark, monkeypatch):
    """Return a context manager that counts the text file scans and Spark jobs started in it."""
    scans, original_text = [], DataFrameReader.text
    monkeypatch.setattr(DataFrameReader, "csv", None)
    monkeypatch.setattr(
        DataFrameReader,
        "text",
        lambda *args, **kwargs: scans.append(1) or original_text(*args, **kwargs),
    )

    @contextmanager
    def count_scans_and_jobs():
        scheduler = spark._jsc.sc().dagScheduler()
        counts = {}
        scans.clear()
        jobs_before = scheduler.numTotalJobs()
        yield counts
        counts.update(scans=len(scans), jobs=scheduler.numTotalJobs() - jobs_before)

    return count_scans_and_jobs


def ledger_file(number):
    header = ",".join(f"h{number}.{index}" for index in range(23))
    return f"{header}\n{make_ledger_line(supplier=f'S{number}')}", (
        f"S{number}",
        2020,
        "5",
    )


def election_file(number):
    seats = f"1.{number:03d},0"
    cells = {"Kommunenavn": f"By {number}", "Partikode": "A", "Antall mandater": seats}
    cells |= {f"Other {number}.{index}": "x" for index in range(1 + number % 4)}
    columns = random.Random(number).sample(list(cells), len(cells))
    text = f"{';'.join(columns)}\r\n{';'.join(cells[name] for name in columns)}\r\n"
    return text, (f"By {number}", "A", 1000 + number)


@pytest.mark.parametrize(
    ("name", "make", "columns"),
    [
        ("invoice_ledger", ledger_file, ["supplier", "fiscal_year", "revenue"]),
        ("election_2019", election_file, ["*"]),
    ],
)
def test_scan_and_job_counts_do_not_scale_with_distinct_headers(
    spark, folder, effort, name, make, columns
):
    metrics = []
    for n_files in (2, 1000):
        texts, expected = zip(*map(make, range(n_files)), strict=True)
        with effort() as counts:
            df = read_export(spark, name, folder(*texts)).select(*columns)
            assert_same_rows(df, expected)
        assert get_final_plan(df).count("FileScan") == 2
        metrics.append(counts)
    small_run, large_run = metrics
    assert (
        large_run["scans"] == small_run["scans"] == 1
        and large_run["jobs"] <= small_run["jobs"] + 2
    )


@pytest.mark.parametrize("dialect", [COMMA, SEMICOLON])
@pytest.mark.parametrize("multi_line", [False, True])
def test_random_files_round_trip_across_blocks(
    spark, folder, settings, dialect, multi_line
):
    settings(SMALL_BLOCKS_CONF)
    rng = random.Random(0)
    columns = ["a", "b c", "Ø"]
    tokens = [
        "x",
        "å",
        "1",
        ",",
        ";",
        '"',
        " ",
        "NA",
        *(["\n", "\r\n", "\n\n"] * multi_line),
    ]
    texts, expected = [], []
    for number in range(8):
        header = rng.sample([*columns, "other", "", "a"], rng.randint(2, 6))
        buffer = io.StringIO()
        buffer.write(BOM * (number % 2))
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        newline = "\n" if number % 3 == 1 else "\r\n"
        writer = csv.writer(
            buffer, delimiter=dialect.separator, quoting=quoting, lineterminator=newline
        )
        writer.writerow(header)
        for _ in range(rng.choice([0, 3, 90])):
            cells = ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in header]
            line_no = buffer.getvalue().count("\n") + 1
            writer.writerow(cells)
            values = [cell.strip(" ") if dialect.trims else cell for cell in cells]
            row = [
                values[header.index(name)] if name in header else "" for name in columns
            ]
            expected.append(
                (
                    *(None if cell in ("", "NA") else cell for cell in row),
                    number,
                    line_no,
                )
            )
        texts.append(buffer.getvalue())
    df = CsvFiles(spark, folder(*texts), dialect, multi_line).read(columns)
    actual = [
        (*row, int(origin["file"][-8:-4]), origin["file_line"])
        for *row, origin in collect_tuples(df)
    ]
    assert len(expected) > 100
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize(
    ("line", "fault"),
    [
        ("1,2,3", "3 fields instead of 2"),
        ("1", "1 fields instead"),
        ('1,"2', "broken quoting"),
    ],
)
def test_malformed_line_error_reports_file_and_line_number(
    spark, folder, multi_line, line, fault
):
    path = folder("a,b,c\n1,2,3\n", f'\na,b\n1,2\n\n{line}\n3,4\n5,"x"')
    df = CsvFiles(spark, path, multi_line=multi_line).read(["a", "b"])
    with pytest.raises(Exception, match=f"MALFORMED: line 5 of .*0001.csv has {fault}"):
        df.filter("a = 'no such value'").count()


def test_quotes_in_unquoted_fields_do_not_merge_lines(spark, folder):
    path = folder('a,b\n1,5" pipe\n2,plain\n3,7" pipe\n4,"two\nlines"\n')
    expected = [("1", '5" pipe'), ("2", "plain"), ("3", '7" pipe'), ("4", "two\nlines")]
    assert_same_rows(
        CsvFiles(spark, path, multi_line=True).read("ab").drop(ORIGIN), expected
    )


def test_handles_cr_line_endings_padded_quotes_gzip_and_subdirectories(
    spark, folder, tmp_path
):
    (tmp_path / "old.csv").write_bytes(b'a;b\r "1;" ;2\r')
    (tmp_path / "year=2020").mkdir()
    (tmp_path / "year=2020" / "packed.csv.gz").write_bytes(gzip.compress(b"b;a\n3;4"))
    (tmp_path / "_upload.csv").write_text("a;b\nnot yet;whole")
    df = CsvFiles(spark, str(tmp_path), SEMICOLON).read("ab")
    assert_same_rows(df.drop(ORIGIN), [("1;", "2"), ("4", "3")])
    with pytest.raises(MissingColumnsError, match="broken quoting in its header"):
        CsvFiles(spark, folder("a,b\r1,2\r"), multi_line=True).require("a")


def test_missing_columns_error_reports_count_and_first_invalid_file(spark, folder):
    files = CsvFiles(spark, folder("a,b\n", "c\n", " \n\n", "", "b,c\n"))
    with pytest.raises(
        MissingColumnsError, match=r"2 of 3 files do not fit: .*1.csv lacks a, b"
    ):
        files.require("ab")
    with pytest.raises(MissingColumnsError, match="no file has a header"):
        CsvFiles(spark, folder("", "\n")).require()


def test_large_file_does_not_skew_partitions_without_broadcast(
    spark, folder, settings, monkeypatch
):
    monkeypatch.setattr(text_files, "MAX_BROADCAST_BLOCKS", 0)
    settings(SMALL_BLOCKS_CONF)
    large_csv = "a,b\n" + "".join(f"{n},{n * n}\n" for n in range(3000))
    df = CsvFiles(spark, folder(large_csv, "b,a\n0,-1")).read("ab").drop(ORIGIN)
    assert not re.search("Broadcast", get_final_plan(df))
    partition_sizes = max(get_shuffle_sizes(df), key=sum)
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)
    assert_same_rows(df, [("-1", "0"), *((str(n), str(n * n)) for n in range(3000))])


def test_market_shares_from_two_ledger_files_match_manual_calculation(spark, folder):
    first_lines = [
        make_ledger_line(revenue='"1.000,50"'),
        make_ledger_line(revenue="9", area="Behandling"),
    ]
    second_lines = [
        make_ledger_line(revenue="kr 499.50"),
        make_ledger_line(supplier="B", revenue="500"),
    ]
    headers = ("," * 22, ",".join("x" * 23))
    path = folder(
        *(
            "\n".join([header, *lines])
            for header, lines in zip(headers, (first_lines, second_lines))
        )
    )
    shares = compute_market_shares(
        aggregate_supplier_sales(
            filter_market_lines(read_export(spark, "invoice_ledger", path))
        )
    )
    expected = [
        ("A", 2020, "Tie", 1500.0, 2000.0, 0.75),
        ("B", 2020, "Tie", 500.0, 2000.0, 0.25),
    ]
    assert_same_rows(shares, expected)


def test_model_frame_from_csv_files_matches_manual_calculation(spark, folder):
    exports = {
        # Deduplication keeps the first row, so the second file's row for A in 2018 is ignored.
        "reported_shares": [
            "Municipality,Name,Year,Revenue,TotalRevenue,MarketShare\n"
            "Aby,A,2017,10,10,1\nAby,A,2018,3,4,0.75\n",
            "Year,Name,Municipality,MarketShare,SharePct,TotalRevenue,Revenue\n"
            "2018,A,aby ,0.1,NA,4,NA\n2018,B,Aby,NA,25,4,NA\n2019,B,Aby,,,8,8\n",
        ],
        "population_wide": [f"{BOM}Municipality,2017,2018,2019\r\nAby,100,100,100\r\n"],
        "health_costs_wide": [
            'Municipality,X2017\n0001 Aby (-2017),"1.000,0"\nSource: made up',
            "X2019,X2018,Municipality\n600,1 200,0002 Aby",
        ],
        "operating_results_wide": [
            'Municipality, 2017 , 2018 , 2019 \n0001 Aby,"(1,5)",2,.'
        ],
    }
    inputs = (
        read_export(spark, name, folder(*texts)) for name, texts in exports.items()
    )
    expected = [
        ("aby", "ABY", 2018, 0.75, math.log(3), 0, 0.2),
        ("aby", "ABY", 2019, 0.25, math.log(2), 1, 0.5),
    ]
    assert_same_rows(join_covariates(Prepared.from_tables(*inputs)), expected)


def test_majority_changes_from_files_with_different_column_orders(spark, folder):
    earlier_path = folder(
        "Kommunenavn;Partikode;Antall mandater\nAby;A;5\nAby;H;4,0\nBby;H;1",
        "Antall mandater;;Partikode;Kommunenavn;Partikode\n2;;V;Aby;A",
    )
    later_path = folder(
        'Partikode;Kommunenavn;Antall mandater\nSV; "aby" ;1.000\nH;aby;999'
    )
    actual = compare_elections(
        read_export(spark, "election_2015", earlier_path),
        read_export(spark, "election_2019", later_path),
    )
    expected = [
        ("ABY", "Right", "Left", "Right_to_Left"),
        ("BBY", "Right", None, "Unclear"),
    ]
    assert_same_rows(actual, expected)
