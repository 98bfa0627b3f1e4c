"""Tables updated incrementally by merges and streams, stored as an append-only Parquet log.

A table is a plain directory of ``batch=/year=/bucket=`` partitions, and each write adds one batch.
The batch holds the new rows plus a tombstone (a row with ``retracts`` set) for each replaced key.
Files are never rewritten or deleted, and any reader can get the current rows with one query::

    SELECT * FROM log AS old WHERE NOT retracts AND NOT EXISTS (
        SELECT 1 FROM log AS new
        WHERE new.retracts AND new.batch > old.batch AND new.key IS NOT DISTINCT FROM old.key)

Each batch is staged in a hidden directory and then renamed, so partial writes are never visible.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from spendpanel.operators.joins import null_safe_join, union_by_name
from spendpanel.runtime import materialize
from spendpanel.sources.folders import (
    list_paths,
    move,
    read_text_file,
    write_text_file_atomic,
)

_COMMIT_MARKER = "_COMMIT"
_LOG_COLUMNS = ("retracts", "batch", "year", "bucket")
_YEAR_COLUMN = "fiscal_year"


@dataclass(frozen=True)
class _Commit:
    """Metadata in a batch's commit marker. Batches before ``first_live`` hold no current rows."""

    keys: Sequence[str]
    buckets: int
    batch: int = 0
    first_live: int = 1
    has_upserts: bool = False
    batch_id: int = -1

    def partition(self) -> dict[str, Column]:
        """Return year and bucket columns. Out-of-range years map to 0 to limit partition count."""
        year = col(_YEAR_COLUMN) if _YEAR_COLUMN in self.keys else lit(0)
        key_hash = xxhash64(lit(0), *(key for key in self.keys if key != _YEAR_COLUMN))
        return {
            "year": when(year.between(1900, 2099), year).otherwise(0),
            "bucket": pmod(key_hash, lit(self.buckets)).cast("int"),
        }

    def touched_by(self, keys_df: DataFrame) -> Column:
        """Build a partition pruning filter for the keys in ``keys_df``."""
        partition_id = col("year") * self.buckets + col("bucket")
        partition_rows = (
            keys_df.withColumns(self.partition())
            .select(partition_id)
            .distinct()
            .collect()
        )
        return partition_id.isin([value for (value,) in partition_rows])

    def has(self, batch_id: int | None) -> bool:
        return batch_id is not None and batch_id <= self.batch_id


class MaintainedTable:
    """A single-writer, log-structured table whose keys and bucket count are fixed at creation.

    ``batch_id`` makes writes idempotent: if a numbered unit of work, such as a micro-batch, is
    replayed after a restart, the write is skipped when the table has already committed it.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int
    ):
        self.spark = spark
        self.path = path
        self._blank = _Commit(list(keys), buckets)

    def exists(self) -> bool:
        """Check whether any write has been committed."""
        return self._last() is not self._blank

    def last_batch_id(self) -> int:
        """Return the highest committed ``batch_id``, or -1 if there is none."""
        return self._last().batch_id

    def read(self, match_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``match_df`` on all of its columns.

        ``match_df`` must include the table's key columns and be cheap to compute twice. Only the
        partitions containing its keys are read.
        """
        return self._current(match_df, match_df)

    def read_partitions(self, keys_df: DataFrame) -> DataFrame:
        """Read all current rows in the partitions for ``keys_df``, without ``read``'s semi-join."""
        return self._current(keys_df, None)

    def replace(self, df: DataFrame) -> "MaintainedTable":
        """Overwrite the table's contents with ``df``."""
        last_commit = self._last()
        old_keys_df = (
            None
            if last_commit is self._blank
            else self.read().select(*last_commit.keys)
        )
        base_commit = replace(
            last_commit, first_live=last_commit.batch + 1, has_upserts=False
        )
        return self._commit(base_commit, df, old_keys_df, None)

    def compact(self) -> "MaintainedTable":
        """Rewrite the current rows as one batch so that reads can skip all earlier batches."""
        return self.replace(self.read())

    def append(self, df: DataFrame, batch_id: int | None = None) -> "MaintainedTable":
        """Append ``df`` to the table."""
        last_commit = self._last()
        return (
            self
            if last_commit.has(batch_id)
            else self._commit(last_commit, df, None, batch_id)
        )

    def upsert(
        self,
        df: DataFrame,
        match_df: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> "MaintainedTable":
        """Upsert ``df``, replacing the existing rows that match a row of ``match_df``.

        By default, rows are matched on the keys in ``df``. ``match_df`` works as in ``read``, and
        may include keys that are absent from ``df``, in which case the matching rows are deleted.
        """
        last_commit = self._last()
        if last_commit is self._blank or last_commit.has(batch_id):
            return self.append(df, batch_id)
        if match_df is None:
            df = materialize(df)
            match_df = df.select(*last_commit.keys)
        keys_df = match_df.select(*last_commit.keys)
        if len(match_df.columns) > len(last_commit.keys):
            df = union_by_name(
                [
                    null_safe_join(
                        self.read(keys_df), match_df, match_df.columns, "left_anti"
                    ),
                    df,
                ]
            )
        return self._commit(
            replace(last_commit, has_upserts=True), df, keys_df, batch_id
        )

    def _current(self, keys: DataFrame | None, match_df: DataFrame | None) -> DataFrame:
        last_commit = self._last()
        if last_commit is self._blank:
            raise FileNotFoundError(f"no finished table at {self.path}")
        log_df = self._scan(
            last_commit, lit(True) if keys is None else last_commit.touched_by(keys)
        )
        df = log_df.filter("NOT retracts")
        if match_df is not None:
            df = null_safe_join(df, match_df, match_df.columns, "left_semi")
        if last_commit.has_upserts:
            tombstones_df = (
                log_df.filter("retracts")
                .groupBy(*last_commit.keys)
                .agg(F.max("batch").alias("_end"))
            )
            df = null_safe_join(df, tombstones_df, last_commit.keys, "left").filter(
                "batch >= coalesce(_end, 0)"
            )
        return df.drop("_end", *_LOG_COLUMNS)

    def _commit(
        self,
        last_commit: _Commit,
        df: DataFrame,
        retracted_keys_df: DataFrame | None,
        batch_id: int | None,
    ) -> "MaintainedTable":
        """Commit a new batch whose schema includes all columns of the earlier live batches."""
        dfs = [df.withColumn("retracts", lit(False))]
        if last_commit.first_live <= last_commit.batch:
            dfs.insert(
                0, self.spark.read.parquet(self._folder(last_commit.batch)).limit(0)
            )
        if retracted_keys_df is not None:
            dfs.append(retracted_keys_df.withColumn("retracts", lit(True)).distinct())
        log_df = union_by_name(dfs)
        staging_dir = f"{self.path}/_draft-{uuid.uuid4().hex}"
        log_df = log_df.withColumns(last_commit.partition())
        # Rebalancing writes one file per partition, or several if a hot key makes it large.
        output_df = (
            log_df.hint("rebalance", "year", "bucket") if last_commit.keys else log_df
        )
        output_df.write.partitionBy("year", "bucket").parquet(staging_dir)
        if not list_paths(self.spark, f"{staging_dir}/year=*"):
            log_df.drop("year", "bucket").limit(0).write.parquet(
                f"{staging_dir}/year=0/bucket=0"
            )
        batch_id = last_commit.batch_id if batch_id is None else batch_id
        commit = replace(last_commit, batch=last_commit.batch + 1, batch_id=batch_id)
        write_text_file_atomic(
            self.spark, f"{staging_dir}/{_COMMIT_MARKER}", json.dumps(asdict(commit))
        )
        move(self.spark, staging_dir, self._folder(commit.batch))
        return self

    def _scan(self, last_commit: _Commit, partition_filter: Column) -> DataFrame:
        reader = self.spark.read.option("basePath", self.path)
        latest_batch_df = reader.parquet(self._folder(last_commit.batch))
        live_dirs = map(
            self._folder, range(last_commit.first_live, last_commit.batch + 1)
        )
        return (
            reader.schema(latest_batch_df.schema)
            .parquet(*live_dirs)
            .filter(partition_filter)
        )

    def _folder(self, batch: int | str) -> str:
        return f"{self.path}/batch={batch}"

    def _last(self) -> _Commit:
        batch_dirs = list_paths(self.spark, self._folder("*"))
        if not batch_dirs:
            return self._blank
        latest_dir = self._folder(
            max(int(path.rpartition("=")[2]) for path in batch_dirs)
        )
        return _Commit(
            **json.loads(read_text_file(self.spark, f"{latest_dir}/{_COMMIT_MARKER}"))
        )
