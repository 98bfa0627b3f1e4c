"""Helpers for writing test inputs and comparing Spark, DuckDB and plain Python results."""

import math
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendpanel.sources.tables import InputTable, as_ddl, table_path


def write_input(directory: Path, table: InputTable, rows: list[dict]) -> None:
    """Write rows as a Parquet input table with a sequential line_no. Omitted columns are null."""
    schema = to_arrow_schema(
        StructType.fromDDL(as_ddl(table.types([*table.columns, *rows[0]])))
    )
    numbered_rows = [row | {"line_no": line_no} for line_no, row in enumerate(rows)]
    pq.write_table(
        pa.Table.from_pylist(numbered_rows, schema), table_path(directory, table.name)
    )


def write_files(directory: Path, *contents: str | bytes) -> str:
    """Write the contents to numbered CSV files (strings as UTF-8) and return the directory."""
    directory.mkdir(exist_ok=True)
    for index, content in enumerate(contents):
        data = content.encode() if isinstance(content, str) else content
        (directory / f"{index}.csv").write_bytes(data)
    return str(directory)


def connect_duckdb(data_dir: str):
    """Open a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def collect_tuples(result) -> list[tuple]:
    """Collect the rows of a DataFrame, DuckDB relation or list as tuples."""
    if isinstance(result, DataFrame):
        return list(zip(*result.toArrow().to_pydict().values(), strict=True))
    return [
        tuple(row)
        for row in (result.fetchall() if hasattr(result, "fetchall") else result)
    ]


def collect_dicts(result) -> list[dict]:
    """Collect the rows of a DataFrame or DuckDB relation as dicts keyed by column name."""
    columns = list(result.columns)
    return [dict(zip(columns, row, strict=True)) for row in collect_tuples(result)]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert rows match in any order, including duplicates. Floats may differ by ``tolerance``."""
    if hasattr(actual, "columns") and hasattr(expected, "columns"):
        assert list(actual.columns) == list(expected.columns)
    actual_rows, expected_rows = (
        sorted(collect_tuples(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the query's current physical plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return get_physical_plan(df)


def get_shuffle_sizes(df: DataFrame) -> list[list[int]]:
    """Return partition sizes in bytes for each shuffle of an executed query, last shuffle first."""
    sizes = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        if node.nodeName() == "ShuffleQueryStage":
            sizes.append(list(node.mapStats().get().bytesByPartitionId()))
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return sizes


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int | Decimal):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _sort_key(row: tuple):
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        float(f"{value:.7e}") for value in row if isinstance(value, float)
    ]
