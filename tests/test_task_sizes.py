"""Test that estimation rows are prepared in small tasks regardless of session settings."""

from pathlib import Path

import pytest

from spendpanel.plans.study import frame

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
INPUT_TABLES = (
    "reported_shares",
    "population_wide",
    "health_costs_wide",
    "operating_results_wide",
)
TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


class StopAfterPlanningError(Exception):
    """Raised to abort a job once the task sizes for its index frame are known."""


@pytest.fixture
def inputs_worth(data_dir, monkeypatch):
    """Return a function that patches the partition size so the inputs fill `num_partitions`."""
    paths = [Path(data_dir, f"{name}.parquet") for name in INPUT_TABLES]
    files = [
        file for path in paths for file in (path, *path.rglob("*")) if file.is_file()
    ]
    total_bytes = sum(file.stat().st_size for file in files)
    return lambda num_partitions: monkeypatch.setattr(
        frame, "_INPUT_BYTES_PER_PARTITION", total_bytes // num_partitions
    )


@pytest.fixture(scope="module")
def estimation_files(spark, data_dir):
    return frame.read_estimation_rows(spark, data_dir).inputFiles()


@pytest.mark.parametrize(("filled", "expected"), [(2, 8), (20, 20), (60, 60)])
def test_index_shuffle_partitions_scale_with_input_size(
    spark, data_dir, inputs_worth, monkeypatch, filled, expected
):
    def stop_after_planning(prepared):
        raise StopAfterPlanningError(
            prepared.analysis_sample.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING)
        )

    inputs_worth(filled)
    monkeypatch.setattr(frame, "index_frame", stop_after_planning)
    with pytest.raises(StopAfterPlanningError, match=f"^{expected}$"):
        frame.read_estimation_rows(spark, data_dir)
    assert spark.conf.get(SHUFFLE_PARTITIONS_SETTING) == "8"
