"""Fixtures for the sample corpus with edge-case rows and for small, hand-built DataFrames."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import connect_duckdb
from tests.llm.samples import DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS

# Synthetic rows per table. Values map to the leading columns; the remaining columns are null.
EDGE_CASE_ROWS = {
    "documents": EDGE_CASE_DOCUMENTS[:6],
    "benchmark": [(-1, None), (-2, "")],
    "pages": [(-1, None, None), (-2, "no scheme", ""), (-3, "http://A.NET/", None)],
    "conversations": [(-2, None, None, None), *[(-2, 0, "assistant", "twice")] * 2],
    "labels": [],
}


@pytest.fixture(scope="package")
def data_dir(tmp_path_factory) -> str:
    source_dir = Path(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_TABLES", "sf0.01")
    )
    target_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in EDGE_CASE_ROWS.items():
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        records = [
            dict(zip(source_table.column_names, row, strict=False)) for row in rows
        ]
        combined_table = pa.concat_tables(
            [source_table, pa.Table.from_pylist(records, source_table.schema)]
        )
        pq.write_table(combined_table, target_dir / f"{name}.parquet")
    return str(target_dir)


@pytest.fixture(scope="package")
def duck(data_dir):
    with connect_duckdb(data_dir) as connection:
        yield connection


@pytest.fixture(scope="session")
def documents(table):
    """Build (doc_id, text) DataFrames with extra columns that collide with output or temp names."""
    colliding_columns = "fingerprint score kept words row seed length found sequence identity _salt".split()

    def build_documents(rows):
        schema = ", ".join(
            [DOCUMENT_SCHEMA, *(f"{name} string" for name in colliding_columns)]
        )
        return table(schema, [(*row, *colliding_columns) for row in rows])

    return build_documents
