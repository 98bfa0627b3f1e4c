"""Test table recovery from interrupted moves on storage without atomic directory renames."""

import shutil
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from spendpanel.sources import store
from spendpanel.sources.store import RETIRED, InjectedFailureError, Store, fail_after

# A replace makes two moves, each copying and then deleting two data files and two metadata files.
OPERATIONS_PER_REPLACE = 16


def make_non_atomic_move(num_operations):
    """Return a move function that copies and deletes in batches, failing after `num_operations`."""
    remaining_operations = iter(range(num_operations - 1))

    def run_operation(operation, *paths):
        operation(*paths)
        if next(remaining_operations, None) is None:
            raise InjectedFailureError("stopped inside a move")

    def move(spark, source, target):
        source, target = (Path(urlparse(path).path) for path in (source, target))
        files = sorted(source.glob("[!.]*")) if source.is_dir() else [source]
        for batch in (files[start : start + 2] for start in range(0, len(files), 2)):
            for file in batch:
                target_file = target / file.relative_to(source)
                target_file.parent.mkdir(parents=True, exist_ok=True)
                run_operation(shutil.copy, file, target_file)
            for file in batch:
                run_operation(file.unlink)
        if source.exists():
            shutil.rmtree(source)

    return move


def read_sorted_ids(path):
    return sorted(pq.read_table(path)["id"].to_pylist())


def stopped(monkeypatch, num_operations, action):
    with monkeypatch.context() as patch, pytest.raises(InjectedFailureError):
        patch.setattr(store, "move", make_non_atomic_move(num_operations))
        action()


@pytest.fixture
def stored(spark, tmp_path):
    return Store(spark, tmp_path)["t"].replace(spark.range(0, 4, numPartitions=2))


@pytest.mark.parametrize("n_acts", range(1, OPERATIONS_PER_REPLACE + 1))
def test_recovers_both_versions_after_failure_at_any_file_operation(
    spark, stored, tmp_path, monkeypatch, n_acts
):
    stopped(
        monkeypatch, n_acts, lambda: stored.replace(spark.range(4, 8, numPartitions=2))
    )
    assert Store(spark, tmp_path).recover() == ["t"]
    assert read_sorted_ids(tmp_path / "t") == [4, 5, 6, 7]
    assert read_sorted_ids(
        tmp_path / "history" / "t" / f"{stored.version()}-replaced"
    ) == [0, 1, 2, 3]
    assert Store(spark, tmp_path).recover() == []


@pytest.mark.parametrize("first_stop", [1, 5, 9, 13])
def test_interrupted_recovery_can_be_resumed(
    spark, stored, tmp_path, monkeypatch, first_stop
):
    stopped(
        monkeypatch,
        first_stop,
        lambda: stored.replace(spark.range(4, 8, numPartitions=2)),
    )
    for num_operations in (1, 3):
        stopped(monkeypatch, num_operations, stored.exists)
    assert sorted(row.id for row in stored.read().collect()) == [4, 5, 6, 7]
    assert sorted(row.id for row in stored.previous().collect()) == [0, 1, 2, 3]


def test_externally_written_files_are_not_mistaken_for_partial_move(
    spark, stored, tmp_path
):
    with pytest.raises(InjectedFailureError):
        Store(spark, tmp_path, on_step=fail_after("t", RETIRED))["t"].replace(
            spark.range(4, 8)
        )
    spark.range(8, 10).write.parquet(stored.path)
    with pytest.raises(FileExistsError, match="not a stored table"):
        stored.read()
    assert read_sorted_ids(tmp_path / "t") == [8, 9]
