"""Test that temporary tables are deleted once superseded, and never earlier."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import SparkSession

from spendpanel.runtime import (
    RollingCheckpoint,
    materialize_as_table,
    ensure_min_shuffle_partitions,
    create_capped_session,
    ensure_shared_dir,
)
from tests.helpers import assert_same_rows


def test_rolling_checkpoint_keeps_only_latest_and_preserves_other_tables(spark):
    other_df = materialize_as_table(spark.range(1))
    shared_dir = Path(ensure_shared_dir(spark))
    paths_before = set(shared_dir.iterdir())
    checkpoint = RollingCheckpoint()
    df = other_df
    for _ in range(3):
        df = checkpoint.store(df.selectExpr("id + 1 AS id"))
    assert len(set(shared_dir.iterdir()) ^ paths_before) == 1
    assert_same_rows(df.union(other_df), [(3,), (0,)])


def test_failed_checkpoint_leaves_previous_checkpoint_readable(spark):
    checkpoint = RollingCheckpoint()
    first_df = checkpoint.store(spark.range(1))
    with pytest.raises(SparkRuntimeException, match="stopped"):
        checkpoint.store(first_df.selectExpr("bigint(raise_error('stopped')) AS id"))
    assert_same_rows(first_df, [(0,)])


def test_capped_session_lowers_settings_without_changing_parent(spark, settings):
    large_key = "spark.sql.files.maxPartitionBytes"
    small_key = "spark.sql.files.openCostInBytes"
    parent_conf = {
        large_key: "1g",
        small_key: "1k",
        "spark.sql.session.timeZone": "Europe/Oslo",
    }
    settings(parent_conf)
    capped_session = create_capped_session(spark, {large_key: 5000, small_key: 5000})
    assert [capped_session.conf.get(key) for key in parent_conf] == [
        "5000",
        "1024",
        "Europe/Oslo",
    ]
    assert {key: spark.conf.get(key) for key in parent_conf} == parent_conf
    assert materialize_as_table(capped_session.range(1), spark).sparkSession is spark


def test_capped_session_inherits_shared_dir_configured_after_startup(spark, tmp_path):
    options = {"spark.checkpoint.dir": str(tmp_path)}
    parent_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.newSession(), options
    )
    assert ensure_shared_dir(create_capped_session(parent_session, {})) == str(tmp_path)


def test_partition_counts_are_raised_where_set_and_never_lowered(spark):
    shuffle_key = "spark.sql.shuffle.partitions"
    initial_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    session = create_capped_session(spark, {})
    session.conf.unset(shuffle_key)
    ensure_min_shuffle_partitions(session, 300)
    assert (session.conf.get(shuffle_key), session.conf.get(initial_key)) == (
        "300",
        None,
    )
    session.conf.set(initial_key, 10)
    ensure_min_shuffle_partitions(session, 20)
    assert (session.conf.get(shuffle_key), session.conf.get(initial_key)) == (
        "300",
        "20",
    )
