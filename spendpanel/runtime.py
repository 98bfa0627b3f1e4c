"""Spark runtime utilities for shared storage, reliable checkpoints and concurrent actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendpanel.sources.folders import delete_scratch_dir

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
_MIN_REPARTITION_BYTES = 64 * 1024
_MIN_REPARTITION_COUNT = 8
_setup_lock = threading.Lock()


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting the checkpoint directory if needed.

    Clusters configure it with ``spark.checkpoint.dir``. Only a local session, whose executors share
    this machine's disk, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_SETTING, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {SHARED_DIR_SETTING} to a folder all executors share"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="spendpanel-")
            )
    return configured_dir or sc.getCheckpointDir()


def new_run_dir(spark: SparkSession) -> str:
    """Return a unique run directory path under the shared directory."""
    return f"{ensure_shared_dir(spark).rstrip('/')}/run-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` and truncate the lineage with a checkpoint that survives executor loss."""
    ensure_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(
    rows: DataFrame, target_session: SparkSession | None = None
) -> DataFrame:
    """Materialize ``rows`` as Parquet so that Spark has accurate size statistics for the result.

    A checkpoint inherits its plan's size estimate, and a join is estimated as the product of its
    input sizes. With iterative self-joins, that soon reaches millions of digits and stalls planning.
    The result is bound to ``target_session``, if given.
    """
    return _materialize_to_parquet(rows, new_run_dir(rows.sparkSession), target_session)


def create_capped_session(
    spark: SparkSession, limits: Mapping[str, int]
) -> SparkSession:
    """Clone ``spark``, capping each size or count setting at its value in ``limits``.

    This lets a step tune its task sizes without changing the settings of concurrent jobs.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    for key, limit in limits.items():
        cloned_session.conf.set(key, min(parse_bytes(spark.conf.get(key)), limit))
    return cloned_session


def ensure_min_shuffle_partitions(session: SparkSession, min_partitions: int) -> None:
    """Raise the session's initial shuffle partition count to at least ``min_partitions``.

    Adaptive execution coalesces small partitions but never splits those of an aggregate or window.
    """
    for key in _PARTITION_SETTINGS:
        if configured_partitions := session.conf.get(key):
            session.conf.set(key, max(int(configured_partitions), min_partitions))


class RollingCheckpoint:
    """Parquet checkpoint for iterative jobs that retains only the latest result.

    At most two checkpoints exist at a time, regardless of the number of iterations. Only
    directories created by this instance are ever deleted.
    """

    def __init__(self):
        self._folder: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet, then delete the previous checkpoint, making it unreadable."""
        checkpoint_dir = new_run_dir(rows.sparkSession)
        materialized_df = _materialize_to_parquet(rows, checkpoint_dir)
        if self._folder:
            delete_scratch_dir(rows.sparkSession, self._folder)
        self._folder = checkpoint_dir
        return materialized_df


def repartition_for_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` ahead of a step that has high fan-out or is compute-intensive.

    Adaptive execution sizes partitions by input bytes, so it would run such a step with very few
    tasks. Only inputs that Spark estimates to be tiny get fewer than the maximum partition count.
    """
    spark = rows.sparkSession
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_partitions = max(configured_partitions, spark.sparkContext.defaultParallelism)
    estimated_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    target_partitions = max(
        estimated_bytes // _MIN_REPARTITION_BYTES, _MIN_REPARTITION_COUNT
    )
    return rows.repartition(min(max_partitions, target_partitions), *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small driver-side result, such as model coefficients."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_as_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Collect a small DataFrame in its own session and recreate it in ``spark``."""
    return create_report_df(spark, df.collect(), df.schema.toDDL())


def _materialize_to_parquet(
    rows: DataFrame, path: str, target_session: SparkSession | None = None
) -> DataFrame:
    rows.write.parquet(path)
    return (target_session or rows.sparkSession).read.schema(rows.schema).parquet(path)
