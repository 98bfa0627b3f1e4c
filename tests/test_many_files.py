"""Test that listing and reading many small synthetic files across folders uses few tasks."""

import gzip
from itertools import product

import pytest
from pyspark.sql import DataFrameReader

from spendpanel.plans.deliveries.intake import create_folder_source
from spendpanel.sources.ingest import validate_export
from spendpanel.sources.text_files import scan_files
from tests.helpers import assert_same_rows, collect_tuples, write_files


@pytest.fixture
def n_files(spark):
    return 20 * max(spark.sparkContext.defaultParallelism, 8)


@pytest.fixture
def inbox(tmp_path, n_files):
    for n in range(n_files):
        write_files(
            tmp_path / str(n), f"Kommunenavn;Partikode;Antall mandater\nAby;A;x{n}"
        )
    return str(tmp_path)


@pytest.fixture
def widest_stage(spark):
    """Return a callable giving the maximum task count of any stage in the test's Spark jobs."""
    scheduler = spark._jsc.sc().dagScheduler()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = scheduler.numTotalJobs()

    def get_max_task_count():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = filter(
            None, map(tracker.getJobInfo, range(first_job_id, scheduler.numTotalJobs()))
        )
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        return max(stage.numTasks for stage in stages if stage)

    return get_max_task_count


def test_ingestion_avoids_one_task_per_folder(spark, inbox, n_files, widest_stage):
    source = create_folder_source(spark, inbox)
    assert source.read(source.listing).lines.count() == 2 * n_files
    assert widest_stage() <= n_files / 4


def test_validation_avoids_one_task_per_folder(spark, inbox, n_files, widest_stage):
    errors_df = validate_export(spark, "election_2019", inbox).problems
    assert_same_rows(
        errors_df.select("file_line", "text"), [(2, f"x{n}") for n in range(n_files)]
    )
    assert widest_stage() <= n_files / 4


def test_small_files_bypass_text_reader(spark, inbox, n_files, monkeypatch):
    read_text = DataFrameReader.text
    fail_on_read = "assert_true(value IS NULL) IS NULL"
    monkeypatch.setattr(
        DataFrameReader,
        "text",
        lambda *args, **kwargs: read_text(*args, **kwargs).filter(fail_on_read),
    )
    assert validate_export(spark, "election_2019", inbox).problems.count() == n_files


@pytest.mark.parametrize("lone_returns_end_lines", [False, True])
def test_small_file_reads_match_text_reader_bytes(
    spark, tmp_path, settings, lone_returns_end_lines
):
    # Synthetic corruption: stray BOMs, null bytes and invalid UTF-8 around every line ending.
    fragments = [b"", b"\xef\xbb\xbf", b"\r", b"\n", "å ".encode(), b"\x00\x85\xd8"]
    path = write_files(
        tmp_path, *sorted(set(map(b"".join, product(fragments, repeat=4))))
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"a\nb"))
    (tmp_path / "large.csv").write_bytes(b"x" * 70_000 + b"\r\ny")
    (tmp_path / "odd name 5%.TXT").write_bytes(bytes(range(256)))

    def read_lines():
        files = scan_files(spark, path, lone_returns_end_lines)
        assert files.lines.count() == files.lines.select("place").distinct().count()
        columns = (
            "file",
            "file_line",
            "hex(raw_text)",
            "header_line",
            "encoding",
            "modified",
        )
        return files.lines_with(files.headers).selectExpr(*columns)

    actual = read_lines()
    settings({"spark.sql.files.openCostInBytes": "1"})
    assert_same_rows(actual, collect_tuples(read_lines()))
