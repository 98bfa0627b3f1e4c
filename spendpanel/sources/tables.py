"""The input tables and their declared schemas."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spendpanel.operators.reshape import find_year_columns
from spendpanel.runtime import run_concurrently


class MissingColumnsError(ValueError):
    """Raised when an input table is missing required columns."""


@dataclass(frozen=True)
class InputTable:
    """A Parquet table at ``<data_dir>/<name>.parquet``.

    ``columns`` maps the required columns to their types. A wide table also has one column of
    ``year_type`` per year; the years are inferred from the stored column names.
    """

    name: str
    columns: dict[str, str]
    year_type: str | None = None

    def types(self, available_columns: Sequence[str]) -> dict[str, str]:
        """Validate that all required columns are present and return their declared types."""
        missing = [name for name in self.columns if name not in available_columns]
        year_columns = find_year_columns(available_columns) if self.year_type else {}
        if self.year_type and not year_columns:
            missing.append("a year column")
        if missing:
            raise MissingColumnsError(f"{self.name} lacks {', '.join(missing)}")
        return self.columns | dict.fromkeys(year_columns.values(), self.year_type)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema.

        Column names are validated first, as Spark would read a missing column as all null.
        """
        path = table_path(data_dir, self.name)
        df = spark.read.parquet(path)
        column_types = self.types(df.columns)
        if df.dtypes == list(column_types.items()):
            return df
        return spark.read.schema(as_ddl(column_types)).parquet(path)

    def stream(
        self, spark: SparkSession, input_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream Parquet files from ``input_dir`` using this table's declared columns."""
        reader = spark.readStream.schema(as_ddl(self.columns))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(input_dir)


def read_all(
    spark: SparkSession, data_dir: str, tables: Iterable[InputTable]
) -> list[DataFrame]:
    """Read and validate tables concurrently, as each needs a file listing and a small Spark job."""
    return run_concurrently(
        spark, *(partial(table.read, spark, data_dir) for table in tables)
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def as_ddl(column_types: dict[str, str]) -> str:
    """Format column types as a DDL schema string."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


# The 23 ledger columns delivered by the accounting system, in source order.
LEDGER_SOURCE_COLUMNS = {
    "org_form": "string",
    "supplier": "string",
    "larger_companies": "string",
    "fiscal_year": "int",
    "original_municipality_id": "string",
    "new_municipality_id": "string",
    "municipality": "string",
    "county_number": "string",
    "county": "string",
    "revenue": "string",
    "num_invoices": "int",
    "function_code": "string",
    "account_code": "string",
    "ncode1": "string",
    "regi_friv": "string",
    "regi_vat": "string",
    "main_area": "string",
    "industry_text": "string",
    "function_area": "string",
    "account_name": "string",
    "original_municipality": "string",
    "supplier_group": "string",
    "org_number": "bigint",
}
_ELECTION_COLUMNS = {
    "kommunenavn": "string",
    "partikode": "string",
    "antall_mandater": "int",
}
_FILE_COLUMNS = {"file_id": "bigint", "file_name": "string", "file_text": "string"}

INVOICE_LEDGER = InputTable(
    "invoice_ledger",
    {"line_no": "bigint", **LEDGER_SOURCE_COLUMNS, "received_at": "timestamp_ntz"},
)
REPORTED_SHARES = InputTable(
    "reported_shares",
    {
        "line_no": "bigint",
        "municipality": "string",
        "supplier": "string",
        "fiscal_year": "int",
        "revenue": "double",
        "total_revenue": "double",
        "market_share": "string",
        "share_pct": "string",
    },
)
POPULATION = InputTable("population_wide", {"municipality": "string"}, year_type="int")
FORMER_POPULATION = InputTable(
    "former_population_wide", {"municipality": "string"}, "int"
)
HEALTH_COSTS = InputTable(
    "health_costs_wide", {"municipality": "string"}, year_type="string"
)
OPERATING_RESULTS = InputTable(
    "operating_results_wide", {"municipality": "string"}, year_type="string"
)
ELECTION_2015 = InputTable("election_2015", _ELECTION_COLUMNS)
ELECTION_2019 = InputTable("election_2019", _ELECTION_COLUMNS)
LEDGER_FILES = InputTable("ledger_files", _FILE_COLUMNS)
COST_FILES = InputTable("cost_files", _FILE_COLUMNS)
ELECTION_FILES = InputTable("election_files", _FILE_COLUMNS)
SUPPLIER_WATCHLIST = InputTable("supplier_watchlist", {"supplier": "string"})
