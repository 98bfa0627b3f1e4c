"""Test that streaming jobs match batch results regardless of arrival order or failures."""

from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spendpanel.cli import STREAMING_JOBS
from spendpanel.plans.loyalty.panel import build_panel_from_report
from spendpanel.sources import tables
from spendpanel.sources.maintained import MaintainedTable
from spendpanel.sources.store import Store
from spendpanel.streaming import elections, ledger, loyalty
from tests.helpers import assert_same_rows


@pytest.fixture
def read_input(data_dir):
    return lambda table: pq.read_table(tables.table_path(data_dir, table.name))


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Stream batches to a job, fail it after the last batch's first commit, then restart it."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    original_commit = MaintainedTable._commit

    def commit_and_fail(*args):
        original_commit(*args)
        raise OSError("made-up failure")

    def run(table, start_query, batches):
        def process_available_files():
            stream = table.stream(spark, str(input_dir), files_per_batch=1)
            start_query(stream, Store(spark, tmp_path / "out")).awaitTermination()

        for batch_index, batch in enumerate(batches):
            if batch_index == len(batches) - 1:
                process_available_files()
            pq.write_table(batch, input_dir / f"{batch_index}.parquet")
        with monkeypatch.context() as patch:
            patch.setattr(MaintainedTable, "_commit", commit_and_fail)
            with pytest.raises(StreamingQueryException, match="made-up"):
                process_available_files()
        process_available_files()
        return Store(spark, tmp_path / "out")

    return run


def split_into_interleaved_batches(rows: pa.Table) -> list[pa.Table]:
    return [rows.take(list(range(start, len(rows), 2))) for start in (1, 0)]


def test_market_shares_count_each_line_once(deliver, read_input, defined):
    batches = split_into_interleaved_batches(read_input(tables.INVOICE_LEDGER))
    store = deliver(tables.INVOICE_LEDGER, ledger.maintain_market_shares, batches)
    assert_same_rows(
        ledger.read_current_market_shares(store), defined("ledger_market_share")
    )


def test_arrivals_count_each_line_once(deliver, read_input, defined):
    batches = split_into_interleaved_batches(read_input(tables.INVOICE_LEDGER))
    store = deliver(tables.INVOICE_LEDGER, ledger.maintain_arrivals, batches)
    assert_same_rows(
        store.maintained("ledger_arrivals").read(), defined("daily_arrivals")
    )


def test_late_share_lines_update_panel(spark, data_dir, deliver, read_input, defined):
    population_df = tables.POPULATION.read(spark, data_dir)
    lines = read_input(tables.REPORTED_SHARES)
    # Keep the last batch sparse so it affects only isolated municipality-years.
    is_late = np.arange(len(lines)) % 25 == 0
    store = deliver(
        tables.REPORTED_SHARES,
        lambda stream, store: loyalty.maintain_loyalty_panel(
            stream, population_df, store
        ),
        [lines.filter(~is_late), lines.filter(is_late)],
    )
    assert_same_rows(store.maintained("loyalty_panel").read(), defined("loyalty_panel"))


def test_late_lines_propagate_across_missing_panel_year(
    spark, data_dir, deliver, read_input
):
    population_df = tables.POPULATION.read(spark, data_dir).drop("x2020")
    lines = read_input(tables.REPORTED_SHARES)
    is_late = lines["fiscal_year"].to_numpy() == 2019
    store = deliver(
        tables.REPORTED_SHARES,
        lambda stream, store: loyalty.maintain_loyalty_panel(
            stream, population_df, store
        ),
        [lines.filter(~is_late), lines.filter(is_late)],
    )
    expected_df = build_panel_from_report(
        tables.REPORTED_SHARES.read(spark, data_dir), population_df
    )
    assert_same_rows(store.maintained("loyalty_panel").read(), expected_df)


def find_non_empty_partitions(root):
    files = root.rglob("bucket=*/*.parquet")
    return {file.parent for file in files if pq.read_metadata(file).num_rows}


@pytest.mark.parametrize(
    ("name", "most_partitions"),
    [("market_share", 1), ("resent_lines", 1), ("loyalty_panel", 3)],
)
def test_single_line_batch_reads_and_writes_only_affected_partitions(
    spark, data_dir, read_input, scanned_partitions, tmp_path, name, most_partitions
):
    source, start_query = STREAMING_JOBS[name]
    static_dfs = (
        [tables.POPULATION.read(spark, data_dir)] if name == "loyalty_panel" else []
    )
    lines = read_input(source)
    late_lines = lines.filter(
        (pc.field("municipality") == "Tie") & (pc.field("fiscal_year") > 2017)
    )
    (tmp_path / "inbox").mkdir()
    for batch_index, batch in enumerate(
        [lines, late_lines[:1].set_column(0, "line_no", [[10**9]])]
    ):
        scanned_partitions.clear()
        existing_partitions = find_non_empty_partitions(tmp_path)
        pq.write_table(batch, tmp_path / "inbox" / f"{batch_index}.parquet")
        stream = source.stream(spark, str(tmp_path / "inbox"))
        start_query(
            stream, *static_dfs, Store(spark, tmp_path / "out", buckets=3)
        ).awaitTermination()
    written_partitions = {
        path.parts[-2:]
        for path in find_non_empty_partitions(tmp_path) - existing_partitions
    }
    assert len({path.parts[-2:] for path in existing_partitions}) >= 24
    assert (
        written_partitions
        and 1 <= len(scanned_partitions | written_partitions) <= most_partitions
    )


def test_duplicates_are_reassigned_to_late_arriving_original(deliver, read_input):
    schema = read_input(tables.INVOICE_LEDGER).schema

    def make_timestamp(day):
        return datetime(2020, 1, day)

    def make_batch(*lines):
        rows = [
            {"line_no": n, "received_at": make_timestamp(d), "supplier": name}
            for n, d, name in lines
        ]
        return pa.Table.from_pylist(rows, schema)

    batches = [
        make_batch((1, 5, "A"), (2, 6, "A"), (3, 5, None), (4, 5, "")),
        make_batch(),
        make_batch((9, 3, "A")),
        make_batch((5, 1, "A"), (6, 5, None), (7, 9, "B"), (8, 7, "A")),
    ]
    store = deliver(tables.INVOICE_LEDGER, ledger.maintain_resent_lines, batches)
    duplicates = [(1, 5, 5, 1), (2, 6, 5, 1), (8, 7, 5, 1), (9, 3, 5, 1), (6, 5, 3, 5)]
    expected = [
        (line, make_timestamp(day), original, make_timestamp(original_day))
        for line, day, original, original_day in duplicates
    ]
    assert_same_rows(ledger.read_current_resent_lines(store), expected)


def make_batches_with_duplicates(schema):
    """Return two batches and the expected duplicates: one within the first, one across both."""
    received_at = datetime(2020, 1, 1)
    supplier_overrides = {7: "3", 150: "20"}
    rows = [
        {
            "line_no": n,
            "received_at": received_at,
            "supplier": supplier_overrides.get(n, str(n)),
        }
        for n in range(200)
    ]
    lines = pa.Table.from_pylist(rows, schema)
    return [lines[:100], lines[100:]], [
        (7, received_at, 3, received_at),
        (150, received_at, 20, received_at),
    ]


def test_unique_lines_are_stored_without_full_comparison(
    deliver, read_input, monkeypatch
):
    original_materialize = ledger.materialize
    row_counts = []

    def materialize_and_count(df):
        materialized_df = original_materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(ledger, "materialize", materialize_and_count)
    batches, expected = make_batches_with_duplicates(
        read_input(tables.INVOICE_LEDGER).schema
    )
    store = deliver(tables.INVOICE_LEDGER, ledger.maintain_resent_lines, batches)
    assert_same_rows(ledger.read_current_resent_lines(store), expected)
    assert store.maintained("original_lines").read().count() == 198
    assert max(row_counts) == 2


def test_deduplication_handles_hash_collisions_without_broadcast(
    deliver, read_input, monkeypatch
):
    monkeypatch.setattr(ledger, "MAX_BROADCAST_MARKS", 0)
    monkeypatch.setattr(
        ledger,
        "_marked",
        lambda df: df.selectExpr("*", "hash(fingerprint) % 50 AS mark"),
    )
    batches, expected = make_batches_with_duplicates(
        read_input(tables.INVOICE_LEDGER).schema
    )
    store = deliver(tables.INVOICE_LEDGER, ledger.maintain_resent_lines, batches)
    assert_same_rows(ledger.read_current_resent_lines(store), expected)
    assert store.maintained("original_lines").read().count() == 198


def test_latest_election_file_is_used_regardless_of_arrival_order(deliver, read_input):
    schema = read_input(tables.ELECTION_FILES).schema

    def make_batch(files):
        header = "Kommunenavn;Partikode;Antall mandater\n"
        rows = [
            {"file_id": file_id, "file_name": "f", "file_text": header + text}
            for file_id, text in files.items()
        ]
        return pa.Table.from_pylist(rows, schema)

    batches = [
        make_batch(
            {
                2: "Aby;A;1\nBby;A;1\nCby;A;9",
                3: "Aby;H;2,5\nAby;H;2,5\nAby;FRP;1\nCby;A;0\nNA;A;4",
            }
        ),
        make_batch({1: "Aby;A;9\nCby;A;9\nDby;A;3\nDby;V;3", 4: "Bby;SV;7\ntoo;short"}),
    ]
    store = deliver(tables.ELECTION_FILES, elections.maintain_majorities, batches)
    expected = [
        ("Aby", 3, 0.0, 5.0, 1.0, "Right"),
        ("Bby", 4, 7.0, 0.0, 0.0, "Left"),
        ("Dby", 1, 3.0, 3.0, 0.0, "Other"),
    ]
    assert_same_rows(elections.read_current_majorities(store), expected)
    quarantined = [(4, "f", 3, "wrong number of fields", "too;short")]
    assert_same_rows(store.maintained("election_quarantine").read(), quarantined)
