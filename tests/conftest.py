"""Shared fixtures: a Spark session, sample tables with edge-case rows, and DuckDB views of them."""

import os
from pathlib import Path

import pytest

from spendpanel.definitions import load_definition
from spendpanel.runtime import create_report_df
from spendpanel.session import build_session
from spendpanel.sources.maintained import MaintainedTable
from tests.helpers import connect_duckdb, get_physical_plan, collect_tuples
from tests.odd_rows import copy_with_edge_case_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Short queries on small datasets finish before the optimising JIT compiler pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        " -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose time zone dependencies.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        # Fail on codegen compile errors instead of silently falling back to slower execution.
        "spark.sql.codegen.fallback": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    target_dir = tmp_path_factory.mktemp("tables")
    scale_factor = os.environ.get("TEST_TABLES", "sf0.01")
    copy_with_edge_case_rows(
        Path(os.environ["TEST_DATA_DIR"]) / scale_factor, target_dir
    )
    return str(target_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    with connect_duckdb(data_dir) as connection:
        yield connection


@pytest.fixture(scope="session")
def defined(duck):
    """Return a function that runs a named SQL definition in DuckDB."""
    return lambda name: duck.sql(load_definition(name))


@pytest.fixture(scope="session")
def table(spark):
    """Return a function that builds a DataFrame from a schema string and rows."""
    return lambda schema, rows: create_report_df(spark, rows, schema)


@pytest.fixture
def scanned_partitions(monkeypatch):
    """Record the years and buckets that maintained table scans read after partition pruning."""
    original_scan = MaintainedTable._scan
    partitions = set()

    def scan_and_record(*args):
        df = original_scan(*args)
        assert "DataFilters: [(" not in get_physical_plan(df)
        partitions.update(
            collect_tuples(
                df.selectExpr("'year=' || year", "'bucket=' || bucket").distinct()
            )
        )
        return df

    monkeypatch.setattr(MaintainedTable, "_scan", scan_and_record)
    return partitions


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
