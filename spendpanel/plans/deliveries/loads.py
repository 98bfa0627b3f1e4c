"""Load delivered files into typed tables and quarantine invalid lines."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    col,
    get,
    inline,
    lit,
    size,
    struct,
    substring,
    transform,
    when,
)

from spendpanel.functions.numbers import decimal_comma_number, whole_number
from spendpanel.functions.text import trim_padding
from spendpanel.operators.joins import null_safe_join, union_by_name
from spendpanel.sources.delivered import (
    accepted,
    split_and_validate_lines,
    field_at,
    header_position,
    missing_as_null,
    select_rejected_lines,
    unquote,
    with_header,
)
from spendpanel.sources.maintained import MaintainedTable
from spendpanel.sources.store import Store
from spendpanel.sources.tables import (
    COST_FILES,
    ELECTION_FILES,
    LEDGER_FILES,
    LEDGER_SOURCE_COLUMNS,
)

# Map each output column to its source header in election files.
ELECTION_TEXT_COLUMNS = {"kommunenavn": "Kommunenavn", "partikode": "Partikode"}
ELECTION_NUMERIC_COLUMNS = {
    "stemmer": "Stemmer",
    "andel": "Andel",
    "antall_mandater": "Antall mandater",
}


def check_ledger_files(files: DataFrame) -> DataFrame:
    """Split and validate the lines of ledger files, ignoring their headers."""
    return split_and_validate_lines(
        files, ",", lit(len(LEDGER_SOURCE_COLUMNS)), file_fault=lit(None)
    )


def ledger_rows(lines: DataFrame, file_key: Sequence[str] = ("file_id",)) -> DataFrame:
    """Parse each accepted ledger line into a typed row, mapping fields to columns by position."""
    cleaned_fields = transform("fields", lambda field: missing_as_null(unquote(field)))
    columns = []
    for index, (name, data_type) in enumerate(LEDGER_SOURCE_COLUMNS.items()):
        text = get("texts", index)
        value = text if data_type == "string" else whole_number(text, data_type)
        columns.append(value.alias(name))
    return (
        accepted(lines)
        .withColumn("texts", cleaned_fields)
        .select(*file_key, "file_line", *columns)
    )


def with_cost_layout(files: DataFrame) -> DataFrame:
    """Add the positions of the label and year columns in a cost file's ``header``."""
    return (
        files.withColumn("header_years", transform("header", header_year))
        .withColumns(
            {
                "label_position": header_position("Municipality"),
                "year_positions": transform(
                    array_distinct(array_compact("header_years")), _year_and_position
                ),
            }
        )
        .drop("header_years")
    )


def check_cost_files(files: DataFrame) -> DataFrame:
    """Split and validate the lines of wide cost files, adding each file's header layout."""
    file_error = _malformed_header_reason().when(
        col("label_position").isNull(), "no Municipality column"
    )
    return split_and_validate_lines(
        with_cost_layout(with_header(files, ",")), ",", size("header"), file_error
    )


def cost_rows(lines: DataFrame, file_key: Sequence[str] = ("file_id",)) -> DataFrame:
    """Unpivot accepted cost lines to one row per line and year, keeping values as raw text."""
    cells = accepted(lines).select("*", inline("year_positions"))
    return cells.select(
        *file_key,
        "file_line",
        "fiscal_year",
        missing_as_null(field_at(col("label_position"))).alias("label"),
        missing_as_null(field_at(col("position"))).alias("cell"),
    )


def with_election_layout(files: DataFrame) -> DataFrame:
    """Add the positions of the expected columns in an election file's ``header``."""
    headers = ELECTION_TEXT_COLUMNS | ELECTION_NUMERIC_COLUMNS
    return files.withColumn("positions", array(*map(header_position, headers.values())))


def check_election_files(files: DataFrame) -> DataFrame:
    """Split and validate the lines of election files, adding the expected columns' positions."""
    layouts = with_election_layout(with_header(files, ";"))
    return split_and_validate_lines(
        layouts, ";", size("header"), _malformed_header_reason()
    )


def election_rows(
    lines: DataFrame, file_key: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Parse each accepted election line into a typed row."""
    cleaned_fields = transform(
        "positions", lambda pos: missing_as_null(trim_padding(field_at(pos)))
    )
    columns = []
    for index, name in enumerate(ELECTION_TEXT_COLUMNS | ELECTION_NUMERIC_COLUMNS):
        text = get("texts", index)
        value = decimal_comma_number(text) if name in ELECTION_NUMERIC_COLUMNS else text
        columns.append(value.alias(name))
    return (
        accepted(lines)
        .withColumn("texts", cleaned_fields)
        .select(*file_key, "file_line", *columns)
    )


def header_year(name: Column) -> Column:
    """Parse the year from a cost file's column name, or return null if it is not a year column."""
    return when(name.rlike(r"\AX?[0-9]{4}\z"), substring(name, -4, 4).try_cast("int"))


def _malformed_header_reason() -> Column:
    return when(col("header").isNull(), "broken quoting in the header")


def _year_and_position(year: Column) -> Column:
    position = array_position("header_years", year).cast("int")
    return struct(year.alias("fiscal_year"), position.alias("position"))


class DeliverySpec(NamedTuple):
    """The target table, quarantine table, validator and row parser for one kind of file."""

    table: str
    quarantine: str
    check: Callable[[DataFrame], DataFrame]
    rows: Callable[[DataFrame], DataFrame]


LEDGER_DELIVERY = DeliverySpec(
    "ledger_rows", "ledger_quarantine", check_ledger_files, ledger_rows
)
COST_DELIVERY = DeliverySpec(
    "cost_rows", "cost_quarantine", check_cost_files, cost_rows
)
ELECTION_DELIVERY = DeliverySpec(
    "election_rows", "election_quarantine", check_election_files, election_rows
)


def load_files(store: Store, spec: DeliverySpec, files: DataFrame) -> MaintainedTable:
    """Incrementally load new files and return the table of all accepted rows.

    The quarantine is written first, so a file with accepted rows is known to be fully loaded. A
    load can therefore be rerun, or resumed after an interruption, without creating duplicates.
    """
    table = store.maintained(spec.table)
    quarantine = store.maintained(spec.quarantine)
    lines = spec.check(_exclude_loaded_files(files, table, files))
    quarantine.append(
        _exclude_loaded_files(select_rejected_lines(lines), quarantine, files)
    )
    return table.append(spec.rows(lines))


def read_rows_for_files(files: DataFrame, table: MaintainedTable) -> DataFrame:
    """Read the stored rows that belong to ``files``.

    File ids increase across deliveries, so a range filter lets the scan skip earlier deliveries.
    """
    min_id, max_id = files.agg(F.min("file_id"), F.max("file_id")).first()
    rows_in_range = table.read().filter(col("file_id").between(min_id, max_id))
    return null_safe_join(
        rows_in_range, files.select("file_id"), ["file_id"], "left_semi"
    )


def _exclude_loaded_files(
    df: DataFrame, table: MaintainedTable, files: DataFrame
) -> DataFrame:
    if not table.exists():
        return df
    loaded_ids = read_rows_for_files(files, table).select("file_id").distinct()
    return null_safe_join(df, loaded_ids, ["file_id"], "left_anti")


def ledger_file_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load delivered ledger files and report the validation status of every line.

    Valid lines go to ``ledger_rows`` and invalid lines to ``ledger_quarantine``. The result
    contains both, distinguished by the ``accepted`` flag.
    """
    store = Store(spark, out_dir)
    accepted_rows = load_files(
        store, LEDGER_DELIVERY, LEDGER_FILES.read(spark, data_dir)
    ).read()
    quarantined_rows = store.maintained(LEDGER_DELIVERY.quarantine).read()
    return union_by_name([accepted_rows, quarantined_rows]).selectExpr(
        "file_id", "file_line", "reason IS NULL AS accepted", *LEDGER_SOURCE_COLUMNS
    )


def cost_file_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load delivered cost files as one row per line and year.

    Cells remain strings so that ``cost_rows`` preserves the source values. Invalid lines and files
    go to ``cost_quarantine``.
    """
    files = COST_FILES.read(spark, data_dir)
    return load_files(Store(spark, out_dir), COST_DELIVERY, files).read()


def election_file_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load delivered election files, regardless of column order.

    Valid lines go to ``election_rows``, which is returned. Invalid lines and files go to
    ``election_quarantine``.
    """
    files = ELECTION_FILES.read(spark, data_dir)
    return load_files(Store(spark, out_dir), ELECTION_DELIVERY, files).read()
