"""Ingest source CSV exports into the input tables that the jobs read."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from spendpanel.functions.numbers import (
    decimal_comma_number,
    decimal_point_number,
    whole_number,
)
from spendpanel.operators.ranking import with_rank
from spendpanel.sources import tables
from spendpanel.sources.csv_files import (
    COMMA,
    ORIGIN,
    SEMICOLON,
    CsvFiles,
    Dialect,
    header_fault,
)
from spendpanel.sources.delivered import header_position
from spendpanel.sources.encodings import WINDOWS_WESTERN
from spendpanel.sources.folders import exists
from spendpanel.sources.header_search import HeaderSearch
from spendpanel.sources.screening import Layout, ValidationResult, validate_files
from spendpanel.sources.store import Store

SHARE_HEADERS = (
    "Municipality",
    "Name",
    "Year",
    "Revenue",
    "TotalRevenue",
    "MarketShare",
)
ELECTION_HEADERS = ("Kommunenavn", "Partikode", "Antall mandater")
MUNICIPALITY_HEADER = "Municipality"


class TooManyRejectsError(ValueError):
    """Raised when a delivery's share of rejected lines exceeds the allowed threshold."""


class Tolerance(NamedTuple):
    """An import's report directory and the maximum share of lines that it may reject."""

    report_dir: str
    max_rejected_share: float = 0.0


def _make_truncating_parser(
    parser: Callable[[Column], Column],
) -> Callable[[Column], Column]:
    """Wrap a number parser so that its result is truncated to an integer."""
    return lambda text: parser(text).try_cast("int")


def _build_ledger_layout(files: CsvFiles) -> Layout:
    """Build the ledger layout, mapping its 23 columns by position."""
    column_types = tables.LEDGER_SOURCE_COLUMNS
    integer_types = {
        name: dtype for name, dtype in column_types.items() if dtype != "string"
    }
    return Layout(
        {name: lit(position) for position, name in enumerate(column_types, 1)},
        {
            name: partial(whole_number, data_type=dtype)
            for name, dtype in integer_types.items()
        },
    )


def _build_shares_layout(files: CsvFiles) -> Layout:
    amount_parsers = dict.fromkeys(("Revenue", "TotalRevenue"), decimal_point_number)
    return Layout(
        [*SHARE_HEADERS, "SharePct"],
        amount_parsers | {"Year": _make_truncating_parser(decimal_point_number)},
    )


def _build_statistics_layout(files: CsvFiles) -> Layout:
    """Build a wide-table layout with the municipality and an ``x<year>`` string column per year."""
    label_position = header_position(MUNICIPALITY_HEADER)
    year_positions = files.year_positions(among=label_position.isNotNull())
    positions = {"municipality": label_position} | {
        f"x{year}": position for year, position in year_positions.items()
    }
    return Layout(positions, {}, has_footnotes=True)


def _build_population_layout(files: CsvFiles) -> Layout:
    _, *year_cols = positions = _build_statistics_layout(files).positions
    return Layout(
        positions,
        dict.fromkeys(year_cols, _make_truncating_parser(decimal_point_number)),
    )


def _build_election_layout(files: CsvFiles) -> Layout:
    return Layout(
        ELECTION_HEADERS,
        {"Antall mandater": _make_truncating_parser(decimal_comma_number)},
    )


def _build_watchlist_layout(files: CsvFiles) -> Layout:
    return Layout({"supplier": header_position("Name")}, {})


class _ExportSpec(NamedTuple):
    """The column layout, header requirements, final transform and dialect of a table's export."""

    layout: Callable[[CsvFiles], Layout]
    required: Sequence[str] = ()
    finish: Callable[[DataFrame], DataFrame] = lambda df: df
    dialect: Dialect = COMMA
    width: int | None = None


_STATISTICS_SPEC = _ExportSpec(_build_statistics_layout, [MUNICIPALITY_HEADER])
_POPULATION_SPEC = _ExportSpec(
    _build_population_layout,
    [MUNICIPALITY_HEADER],
    lambda df: df.dropna(subset="municipality"),
)
_ELECTION_SPEC = _ExportSpec(
    _build_election_layout,
    ELECTION_HEADERS,
    lambda df: df.toDF(*tables.ELECTION_2015.columns),
    SEMICOLON,
)
_WATCHLIST_SPEC = _ExportSpec(
    _build_watchlist_layout, ["Name"], lambda df: df.dropna().distinct()
)

EXPORT_SPECS = {
    tables.INVOICE_LEDGER.name: _ExportSpec(
        _build_ledger_layout, width=len(tables.LEDGER_SOURCE_COLUMNS)
    ),
    tables.REPORTED_SHARES.name: _ExportSpec(_build_shares_layout, SHARE_HEADERS),
    tables.POPULATION.name: _POPULATION_SPEC,
    tables.FORMER_POPULATION.name: _POPULATION_SPEC,
    tables.HEALTH_COSTS.name: _STATISTICS_SPEC,
    tables.OPERATING_RESULTS.name: _STATISTICS_SPEC,
    tables.ELECTION_2015.name: _ELECTION_SPEC,
    tables.ELECTION_2019.name: _ELECTION_SPEC,
    tables.SUPPLIER_WATCHLIST.name: _WATCHLIST_SPEC,
}


def build_header_search(
    table_name: str, aliases: Mapping[str, str] | None = None
) -> HeaderSearch:
    """Build the header ``search`` for an input table whose files vary in titles and separators.

    ``aliases`` maps alternative column names to canonical ones. Numbers are still parsed in the
    table's own format, regardless of a file's separator.
    """
    spec = EXPORT_SPECS[table_name]
    return HeaderSearch(
        spec.required, aliases or {}, spec in (_STATISTICS_SPEC, _POPULATION_SPEC)
    )


def read_export(
    spark: SparkSession,
    table_name: str,
    path: str,
    multi_line: bool = False,
    after_line: int | None = None,
    legacy_encoding: str = WINDOWS_WESTERN,
    search: HeaderSearch | None = None,
) -> DataFrame:
    """Read a CSV file, or a directory of them, as the input table ``table_name``.

    Each file is parsed using its own header, and a line with the wrong field count raises an error.
    Unparseable numbers become null. A ledger row's ``received_at`` is its file's modification time.

    Line numbers start above ``after_line``. Share rows are numbered by file name, then line order.
    Ledger line numbers only need to be unique: without ``after_line`` they start at a 62-bit hash
    of the file names and modification times, which avoids collisions between imports.
    """
    spec = EXPORT_SPECS[table_name]
    files = CsvFiles(spark, path, spec.dialect, multi_line, legacy_encoding, search)
    layout = spec.layout(files.require(spec.required, spec.width))
    lines_df = files.read(layout.positions, layout.has_footnotes).withColumns(
        layout.typed()
    )
    return _conform_to_table_schema(table_name, lines_df, files, after_line)


def validate_export(
    spark: SparkSession,
    table_name: str,
    path: str,
    multi_line: bool = False,
    after_line: int | None = None,
    legacy_encoding: str = WINDOWS_WESTERN,
    search: HeaderSearch | None = None,
) -> ValidationResult:
    """Like ``read_export``, but report malformed lines and invalid headers instead of raising."""
    spec = EXPORT_SPECS[table_name]
    files = CsvFiles(spark, path, spec.dialect, multi_line, legacy_encoding, search)
    result = validate_files(
        files, spec.layout(files), header_fault(spec.required, spec.width)
    )
    return result._replace(
        rows=_conform_to_table_schema(table_name, result.rows, files, after_line)
    )


def import_csv(
    spark: SparkSession,
    table_name: str,
    path: str,
    data_dir: str,
    multi_line: bool = False,
    append: bool = False,
    legacy_encoding: str = WINDOWS_WESTERN,
    reject_policy: Tolerance | None = None,
    search: HeaderSearch | None = None,
) -> None:
    """Import a CSV export into ``data_dir`` as the input table ``table_name``.

    The table must not exist unless ``append`` is set, which adds ledger or share rows numbered
    after the highest existing ``line_no``. With ``reject_policy``, the files are validated and the
    ``<table_name>_problems`` and ``<table_name>_account`` reports are written first. If too many
    lines are rejected, nothing else is written.
    """
    target_path = tables.table_path(data_dir, table_name)
    after_line = None
    if append and table_name not in (
        tables.INVOICE_LEDGER.name,
        tables.REPORTED_SHARES.name,
    ):
        raise ValueError(f"{table_name} has no numbered lines to append to")
    if append and exists(spark, target_path):
        [after_line] = spark.read.parquet(target_path).agg(F.max("line_no")).first()
    read_args = (
        spark,
        table_name,
        path,
        multi_line,
        after_line,
        legacy_encoding,
        search,
    )
    df = (
        _apply_reject_policy(table_name, validate_export(*read_args), reject_policy)
        if reject_policy
        else read_export(*read_args)
    )
    df.write.parquet(target_path, mode="append" if append else "error")


def _apply_reject_policy(
    table_name: str, result: ValidationResult, reject_policy: Tolerance
) -> DataFrame:
    """Write the validation reports, then return the valid rows if the delivery meets the policy."""
    report_store = Store(result.rows.sparkSession, reject_policy.report_dir)
    problems_table = f"{table_name}_problems"
    summary_table = f"{table_name}_account"
    report_store.replace_all(
        **{problems_table: result.problems, summary_table: result.account}
    )
    agg_exprs = ("count_if(header_fault IS NULL)", "sum(n_lines)", "sum(n_rejected)")
    n_valid_headers, n_lines, n_rejected = (
        report_store[summary_table].read().selectExpr(*agg_exprs).first()
    )
    if not n_valid_headers:
        raise tables.MissingColumnsError(f"no file has the header of {table_name}")
    if n_lines and n_rejected / n_lines > reject_policy.max_rejected_share:
        raise TooManyRejectsError(
            f"{n_rejected} of {n_lines} lines are rejected; {report_store[problems_table].path} lists them"
        )
    return result.rows


def _conform_to_table_schema(
    table_name: str, lines_df: DataFrame, files: CsvFiles, after_line: int | None
) -> DataFrame:
    """Conform typed lines to the table's schema, assigning line numbers if the table has them."""
    origin = col(ORIGIN)
    if table_name == tables.INVOICE_LEDGER.name:
        line_offset = (
            _compute_delivery_id(files) if after_line is None else after_line + 1
        )
        received_at = origin["modified"].cast("timestamp_ntz")
        metadata_cols = {
            "line_no": origin["place"] + line_offset,
            "received_at": received_at,
        }
        return lines_df.withColumns(metadata_cols).select(
            *tables.INVOICE_LEDGER.columns
        )
    if table_name == tables.REPORTED_SHARES.name:
        ranked_df = with_rank(lines_df, [origin.asc()], "rank")
        numbered_df = ranked_df.select(
            col("rank") + (after_line or 0), *lines_df.drop(ORIGIN).columns
        )
        return numbered_df.toDF(*tables.REPORTED_SHARES.columns)
    return EXPORT_SPECS[table_name].finish(lines_df.drop(ORIGIN))


def _compute_delivery_id(files: CsvFiles) -> int:
    return (
        files.headers.selectExpr("bit_xor(xxhash64(file, modified))").first()[0] or 0
    ) % 2**62
