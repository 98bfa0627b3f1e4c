"""Result tables stored at fixed paths, as plain directories that any tool can read.

A table is replaced in three steps: the new rows are written to a staging directory under
``history``, the old table is archived to ``history``, and the staged data is published to the
table's path. The first step is the commit point. A failure before it completes leaves the old table
in place. After that, the next process to open the table completes the remaining steps, so fully
written rows are never recomputed.

Object stores move a directory file by file, so a failure can also leave a partial move. The next
open then moves the remaining files. On such a store, only one process should open a table at a time.
"""

import json
import logging
import re
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, xxhash64
from pyspark.sql.types import StructType

from spendpanel.functions.text import fingerprint
from spendpanel.runtime import new_run_dir, run_concurrently
from spendpanel.sources.folders import (
    exists,
    list_paths,
    mark,
    move,
    list_dir_names,
    read_text_file,
    write_text_file_atomic,
)
from spendpanel.sources.hand_over import read_typed_csv, write_csv
from spendpanel.sources.maintained import MaintainedTable

log = logging.getLogger(__name__)

WRITTEN, RETIRED, PUBLISHED = STEPS = ("written", "retired", "published")
HISTORY_FOLDER = "history"

_VERSION_MARKER = "_VERSION"
# Spark creates this file as the final step of a write, so it reliably marks the write as committed.
_COMPLETE = "_SUCCESS"
_COMPLETE_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# All part files from the same write share a UUID in their names.
_PART_FILE_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})")


def log_step(name: str, step: str) -> None:
    """Log that a table replacement has completed one of the ``STEPS``."""
    log.debug("%s is %s", name, step)


class InjectedFailureError(Exception):
    """Raised deliberately to test failure recovery."""


def fail_after(name: str, step: str) -> Callable[[str, str], None]:
    """Return a ``Store`` callback that fails the run after table ``name`` completes ``step``."""

    def inject_failure(*event: str) -> None:
        if event == (name, step):
            raise InjectedFailureError(f"stopped when {name} was {step}")

    return inject_failure


def compute_content_version(rows: DataFrame) -> str:
    """Return a short content checksum that is independent of row order and partitioning."""
    row_hash = xxhash64(fingerprint(rows.columns)).cast("decimal(38,0)")
    return "{}:{}".format(
        *rows.agg(count("*"), coalesce(F.sum(row_hash), lit(0))).first()
    )


class StoredTable:
    """A table that only supports full overwrites, by one writer at a time.

    Its path never exposes an incomplete write or a mix of two runs, and no data is deleted. Each
    table records its ``version`` and its ``basis``: the versions of its upstream inputs.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        on_step: Callable[[str, str], None] = log_step,
    ):
        self.spark = spark
        self.path = f"{root}/{name}"
        self._history = f"{root}/{HISTORY_FOLDER}/{name}"
        self._signs = f"{root}/{HISTORY_FOLDER}/_cleared"
        self._passed = partial(on_step, name)
        self._schema: StructType | None = None
        self._moving = threading.Lock()

    def exists(self) -> bool:
        """Complete any interrupted replacement, then return whether a complete table exists."""
        with self._moving:
            for version in self.unfinished():
                log.warning("finishing the stopped replacement of %s", self.path)
                self._publish(version)
            return exists(self.spark, f"{self.path}/{_VERSION_MARKER}")

    def unfinished(self) -> list[str]:
        """Return the versions that are committed but not yet fully published."""
        staging_dirs = list_paths(self.spark, self._draft("*"))
        versions = sorted(
            path.split("/")[-1].removesuffix("-new") for path in staging_dirs
        )
        return [version for version in versions if self._is_written(version)]

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        self._open()
        return self._scan(self.path, self._schema)

    def version(self) -> str:
        """Return the current version ID, which changes on every replacement."""
        return self._note()["version"]

    def previous(self) -> DataFrame:
        """Read the previous version of the table."""
        archive_dir = self._retired(self.version())
        if not exists(self.spark, archive_dir):
            raise FileNotFoundError(f"{self.path} has no earlier version")
        return self._scan(archive_dir, None)

    def replace(
        self, rows: DataFrame, basis: Mapping[str, str] | None = None
    ) -> "StoredTable":
        """Overwrite the table with ``rows``. Fail if the path holds data not written by a store."""
        if not self.exists():
            self._refuse_foreign_folder()
        version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        metadata = json.dumps({"version": version, "basis": dict(basis or {})})
        write_text_file_atomic(
            self.spark, f"{self._draft(version)}/{_VERSION_MARKER}", metadata
        )
        self._save(rows, self._draft(version))
        self._passed(WRITTEN)
        with self._moving:
            self._publish(version)
        return self

    def ensure(
        self, compute: Callable[[], DataFrame], basis: Mapping[str, str] | None = None
    ) -> "StoredTable":
        """Compute and write the table unless it already exists and is up to date with ``basis``."""
        if self.exists() and (basis or {}).items() <= self._note()["basis"].items():
            return self
        return self.replace(compute(), basis)

    def _open(self) -> None:
        if not self.exists():
            raise FileNotFoundError(f"no finished table at {self.path}")

    def _note(self) -> dict:
        self._open()
        return json.loads(read_text_file(self.spark, f"{self.path}/{_VERSION_MARKER}"))

    def _is_written(self, version: str) -> bool:
        markers = (f"{self._draft(version)}/{_COMPLETE}", self._cleared(version))
        return any(exists(self.spark, marker) for marker in markers)

    def _publish(self, version: str) -> None:
        """Complete the remaining steps. Another process may be running them concurrently.

        A move is partial if both its target and its source exist. They are checked in that order,
        and before the cleared marker, so that a completed move is never mistaken for a partial one.
        """
        staging_dir = self._draft(version)
        archive_dir = self._retired(version)
        archive_exists = exists(self.spark, archive_dir)
        path_exists = exists(self.spark, self.path)
        if path_exists and not exists(self.spark, self._cleared(version)):
            if archive_exists:
                self._mend_move(self.path, archive_dir)
            else:
                self._refuse_foreign_folder()
                self._move_once(self.path, archive_dir)
        mark(self.spark, self._cleared(version))
        self._passed(RETIRED)
        if not exists(self.spark, self.path):
            self._move_once(staging_dir, self.path)
        elif exists(self.spark, staging_dir):
            self._mend_move(staging_dir, self.path)
        self._passed(PUBLISHED)

    def _mend_move(self, source: str, target: str) -> None:
        """Resume a partial move. Source files that already exist in the target are archived."""
        source_files = list_dir_names(self.spark, source)
        target_files = list_dir_names(self.spark, target)
        matches = [
            _PART_FILE_PATTERN.match(name)
            for name in (source_files | target_files) - {_VERSION_MARKER, _COMPLETE}
        ]
        if (
            not target_files
            or not all(matches)
            or len({match[1] for match in matches}) > 1
        ):
            raise self._foreign_folder()
        for name in sorted(source_files - target_files):
            move(self.spark, f"{source}/{name}", f"{target}/{name}")
        if exists(self.spark, source):
            move(self.spark, source, f"{self._history}/{uuid.uuid4().hex}-copies")

    def _move_once(self, source: str, target: str) -> None:
        try:
            move(self.spark, source, target)
        except (OSError, Py4JJavaError):
            if not exists(self.spark, f"{target}/{_VERSION_MARKER}"):
                raise

    def _refuse_foreign_folder(self) -> None:
        if not exists(self.spark, f"{self.path}/{_VERSION_MARKER}") and exists(
            self.spark, self.path
        ):
            raise self._foreign_folder()

    def _foreign_folder(self) -> FileExistsError:
        return FileExistsError(
            f"{self.path} is not a stored table; choose another folder"
        )

    def _draft(self, version: str) -> str:
        return f"{self._history}/{version}-new"

    def _retired(self, version: str) -> str:
        return f"{self._history}/{version}-replaced"

    def _cleared(self, version: str) -> str:
        """Return the cleared marker's path. Once it exists, any files at the table path are new."""
        return f"{self._signs}/{version}"

    def _save(self, rows: DataFrame, draft: str) -> None:
        _create_staging_writer(rows).parquet(draft)
        self._schema = rows.schema

    def _scan(self, path: str, schema: StructType | None) -> DataFrame:
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            path
        )


class CsvTable(StoredTable):
    """A table exported as comma-delimited CSV with a header."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: str,
        on_step: Callable[[str, str], None] = log_step,
    ):
        super().__init__(spark, root, name, on_step)
        self._schema = StructType.fromDDL(schema)

    def _save(self, rows: DataFrame, draft: str) -> None:
        write_csv(_create_staging_writer(rows.select(*self._schema.names)), draft)

    def _scan(self, path: str, schema: StructType | None) -> DataFrame:
        return read_typed_csv(self.spark, path, self._schema)


class Store:
    """An output directory with one subdirectory per table.

    ``root`` defaults to a new directory under the cluster's shared directory. ``buckets`` is the
    number of partitions per year for new maintained tables; its default is derived from the
    session's shuffle partitions. ``on_step`` is called with the table name and the step after each
    of the ``STEPS``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        buckets: int | None = None,
        on_step: Callable[[str, str], None] = log_step,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_run_dir(spark)
        self.buckets = buckets or max(
            int(spark.conf.get("spark.sql.shuffle.partitions")) // 32, 2
        )
        self._on_step = on_step
        self._tables: dict[str, StoredTable] = {}

    def __getitem__(self, name: str) -> StoredTable:
        table = StoredTable(self.spark, self.root, name, self._on_step)
        return self._tables.setdefault(name, table)

    def csv(self, name: str, schema: str) -> CsvTable:
        """Return the named CSV table, which is read with the declared ``schema``."""
        return CsvTable(self.spark, self.root, name, schema, self._on_step)

    def maintained(self, name: str, keys: Sequence[str] = ()) -> MaintainedTable:
        """Return the named incrementally updated table. A new one is partitioned by ``keys``."""
        return MaintainedTable(
            self.spark, f"{self.root}/maintained/{name}", keys, self.buckets
        )

    def versions(self, *names: str) -> dict[str, str]:
        """Return the named tables' versions, for use as a downstream table's ``basis``."""
        return {name: self[name].version() for name in names}

    def replace_all(self, **tables: DataFrame) -> None:
        """Replace several independent tables concurrently."""
        writes = [partial(self[name].replace, df) for name, df in tables.items()]
        run_concurrently(self.spark, *writes)

    def recover(self) -> list[str]:
        """Complete all interrupted replacements and return the recovered table names.

        This is needed for tools that read the table paths directly.
        """
        staging_dirs = list_paths(self.spark, f"{self.root}/{HISTORY_FOLDER}/*/*-new")
        names = sorted({path.split("/")[-2] for path in staging_dirs})
        return [
            name for name in names if self[name].unfinished() and self[name].exists()
        ]


def _create_staging_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a writer for a staging directory that contains only its version metadata."""
    return rows.write.mode("append").option(_COMPLETE_OPTION, "true")
