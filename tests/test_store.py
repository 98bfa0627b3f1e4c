"""Test that table writes are atomic and temporary data goes to the shared directory."""

from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq
import pytest

from spendpanel import cli
from spendpanel.runtime import materialize, run_concurrently, ensure_shared_dir
from spendpanel.sources import maintained
from spendpanel.sources.store import (
    PUBLISHED,
    RETIRED,
    STEPS,
    WRITTEN,
    InjectedFailureError,
    Store,
    compute_content_version,
    fail_after,
)
from tests.helpers import assert_same_rows, collect_tuples
from tests.odd_rows import EDGE_CASE_NAMES

SCHEMA = "key string, n int"


def make_failing_df(spark):
    failing_expr = "IF(id < 3, 9, int(raise_error('made-up failure'))) AS n"
    return spark.range(0, 4, numPartitions=4).selectExpr("'a' AS key", failing_expr)


def test_replace_overwrites_table_and_hides_partial_writes(spark, table, tmp_path):
    stored = Store(spark, tmp_path)["t"]
    assert not stored.exists()
    with pytest.raises(FileNotFoundError):
        stored.read()
    stored.replace(table(SCHEMA, [("a", 1)]))
    stored.replace(stored.read().selectExpr("key", "n + 1 AS n"))
    with pytest.raises(Exception, match="made-up failure"):
        stored.replace(make_failing_df(spark))
    assert_same_rows(Store(spark, tmp_path)["t"].read(), [("a", 2)])
    assert_same_rows(spark.read.parquet(str(tmp_path / "t")), [("a", 2)])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/history/t/*-replaced"), [("a", 1)])
    empty_df = stored.replace(table(SCHEMA, [])).read()
    assert (empty_df.dtypes, empty_df.count()) == ([("key", "string"), ("n", "int")], 0)


def replace_with_injected_failure(spark, root, step, df, input_versions=None):
    with pytest.raises(InjectedFailureError):
        Store(spark, root, on_step=fail_after("t", step))["t"].replace(
            df, input_versions
        )


def never():
    raise AssertionError("computed again")


@pytest.mark.parametrize("step", STEPS)
@pytest.mark.parametrize("is_first", [True, False])
def test_reopening_table_completes_interrupted_replace(
    spark, table, tmp_path, step, is_first
):
    if not is_first:
        Store(spark, tmp_path)["t"].replace(table(SCHEMA, [("old", 1)]))
    replace_with_injected_failure(
        spark, tmp_path, step, table(SCHEMA, [("new", 2)]), {"input": "2"}
    )
    assert (tmp_path / "t").exists() == (
        step == PUBLISHED or (step == WRITTEN and not is_first)
    )
    written_files = sorted(file.name for file in tmp_path.rglob("*.parquet"))

    reopened = Store(spark, tmp_path)["t"].ensure(never, {"input": "2"})
    assert sorted(file.name for file in tmp_path.rglob("*.parquet")) == written_files
    assert pq.read_table(tmp_path / "t").to_pylist() == [{"key": "new", "n": 2}]
    if is_first:
        with pytest.raises(FileNotFoundError, match="no earlier version"):
            reopened.previous()
    else:
        assert_same_rows(reopened.previous(), [("old", 1)])


def test_last_write_wins_after_interrupted_recovery(spark, table, tmp_path):
    Store(spark, tmp_path)["t"].replace(table(SCHEMA, [("a", 1)]))
    replace_with_injected_failure(spark, tmp_path, WRITTEN, table(SCHEMA, [("a", 2)]))
    replace_with_injected_failure(
        spark, tmp_path, RETIRED, table(SCHEMA, [("never written", 0)])
    )
    stored = Store(spark, tmp_path)["t"].replace(table(SCHEMA, [("a", 3)]))
    assert_same_rows(Store(spark, tmp_path)["t"].read(), [("a", 3)])
    assert_same_rows(stored.previous(), [("a", 2)])


@pytest.mark.parametrize("moment", STEPS)
def test_table_is_readable_during_replace(spark, table, tmp_path, moment):
    observed_rows = []

    def read_during_write(name, step):
        if step == moment:
            observed_rows.extend(collect_tuples(Store(spark, tmp_path)[name].read()))

    for n in (1, 2):
        Store(spark, tmp_path, on_step=read_during_write)["t"].replace(
            table(SCHEMA, [("a", n)])
        )
    assert observed_rows == [("a", 1), ("a", 2)]
    assert_same_rows(Store(spark, tmp_path)["t"].previous(), [("a", 1)])


def test_concurrent_readers_all_see_recovered_table(spark, table, tmp_path):
    Store(spark, tmp_path)["t"].replace(table(SCHEMA, [("a", 1)]))
    replace_with_injected_failure(spark, tmp_path, WRITTEN, table(SCHEMA, [("a", 2)]))
    store = Store(spark, tmp_path)
    assert (
        run_concurrently(spark, *[lambda: collect_tuples(store["t"].read())] * 6)
        == [[("a", 2)]] * 6
    )


def test_cli_recovers_tables_for_external_readers(spark, table, tmp_path, capsys):
    store = Store(spark, tmp_path, on_step=fail_after("hand_over", RETIRED))
    store["whole"].replace(table(SCHEMA, [("a", 1)]))
    with pytest.raises(InjectedFailureError):
        store.csv("hand_over", SCHEMA).replace(table(SCHEMA, [("a", 2)]).coalesce(1))
    cli.main(["recover", str(tmp_path)])
    assert capsys.readouterr().out == "hand_over\n"
    assert next(tmp_path.glob("hand_over/*.csv")).read_text() == "key,n\na,2\n"


def test_table_is_recomputed_only_when_input_versions_change(spark, table):
    store = Store(spark)

    def double_input():
        return store["input"].read().selectExpr("key", "2 * n AS n")

    for n in (1, 2):
        store["input"].replace(table(SCHEMA, [("a", n)]))
        store["t"].ensure(double_input, store.versions("input")).ensure(
            never, store.versions("input")
        )
        assert_same_rows(store["t"].ensure(never).read(), [("a", 2 * n)])


def test_content_version_ignores_row_order_but_not_duplicates_or_null_positions(table):
    rows = [("a", None), (None, "b")]
    variants = [rows, rows[::-1], rows * 2, [(None, "a"), ("b", None)], []]
    first, *others = (
        compute_content_version(table("x string, y string", variant))
        for variant in variants
    )
    assert first == others[0] and len(set(others)) == 4


def test_recovery_does_not_overwrite_directory_created_after_failure(
    spark, table, tmp_path
):
    replace_with_injected_failure(spark, tmp_path, RETIRED, table(SCHEMA, [("a", 1)]))
    (tmp_path / "t").mkdir()
    with pytest.raises(FileExistsError):
        Store(spark, tmp_path)["t"].read()
    assert not any((tmp_path / "t").iterdir())


def test_replace_does_not_overwrite_unmanaged_directory(spark, table, tmp_path):
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        Store(spark, tmp_path)["t"].replace(table(SCHEMA, []))
    assert (tmp_path / "t" / "notes.txt").read_text() == "mine"


def assert_external_readers_match(spark, stored, expected):
    """Assert that the query documented in `maintained` returns `expected` in Spark and DuckDB."""
    [documented_sql] = [
        part for part in maintained.__doc__.split("\n\n") if "SELECT" in part
    ]
    query = f"SELECT key, n FROM ({documented_sql})"
    spark.read.parquet(stored.path).createOrReplaceTempView("log")
    assert_same_rows(spark.sql(query), expected)
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW log AS FROM '{stored.path}/batch=*/*/*/*.parquet'")
        assert_same_rows(conn.sql(query), expected)


@pytest.mark.parametrize("buckets", [1, 64])
def test_upsert_replaces_all_rows_for_each_key(spark, table, tmp_path, buckets):
    stored = Store(spark, tmp_path, buckets).maintained("t", ["key"])
    stored.upsert(
        table(SCHEMA, [("a", 1), ("a", 2), (None, 3), ("b", 4), ("c", 5), ("e", 0)])
    )
    stored.upsert(table(SCHEMA, [("a", 6), ("d", 7)]), table("key string", zip("abd")))
    stored.upsert(table(SCHEMA, [(None, 8)]), table("key string", [(None,), ("c",)]))
    with pytest.raises(Exception, match="made-up failure"):
        stored.upsert(make_failing_df(spark), table("key string", zip("ae")))
    reopened = Store(spark, tmp_path).maintained("t").upsert(table(SCHEMA, [("b", 9)]))
    expected = [("a", 6), (None, 8), ("b", 9), ("d", 7), ("e", 0)]
    assert_same_rows(reopened.read(), expected)
    assert_external_readers_match(spark, stored, expected)
    assert_same_rows(stored.read(table("key string", [(None,), ("c",)])), [(None, 8)])
    assert_external_readers_match(
        spark, stored.replace(table(SCHEMA, [("a", 0)])), [("a", 0)]
    )
    empty_df = (
        stored.replace(table(SCHEMA, []))
        .append(table(f"{SCHEMA}, note string", []))
        .read()
    )
    assert (empty_df.columns, empty_df.count()) == (["key", "n", "note"], 0)


def test_batch_append_is_idempotent_across_compaction(spark, table):
    stored = Store(spark).maintained("t")
    for batch_id in (0, 0, 1, 1, 2):
        stored.append(table(SCHEMA, [("a", batch_id)]), batch_id)
    stored.compact().append(table(SCHEMA, [("a", 2)]), 2)
    assert_same_rows(stored.read(), [("a", 0), ("a", 1), ("a", 2)])
    assert {file.split("/")[-4] for file in stored.read().inputFiles()} == {"batch=4"}


def test_csv_round_trip_is_lossless(spark, table):
    schema = "name string, n int, x double"
    rows = [
        (name, 1, 1 / 3)
        for name in [*EDGE_CASE_NAMES, '"', '""', "\r", "a\0b", "\ufeffø "]
    ]
    rows += [(None, None, None), ("tiny", -1, 1e-300)]
    stored = Store(spark).csv("t", schema).replace(table(schema, rows).coalesce(2))
    assert_same_rows(stored.read(), rows, tolerance=0)


def test_temporary_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialize(spark.range(1))
    assert Store(spark).root.startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
