"""Ingest mixed CSV deliveries: classify, load and audit each file.

A file's kind is detected from its header alone. These maintained tables are written in order:

- ``intake_files`` registers each new file with the id of the batch that loads it.
- ``intake_election``, ``intake_cost`` and ``intake_ledger`` hold the accepted rows, typed by the
  three file loaders. ``intake_quarantine`` holds rejected lines and all lines of unknown files.
- ``intake_account`` is the audit table, with each file's kind, line counts and control total.

Appends are idempotent per batch, and the audit table is written last. A batch can therefore be
rerun, or resumed after an interruption, without loading duplicates.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    asc,
    col,
    concat_ws,
    exists,
    expr,
    isnull,
    lit,
    size,
    timestamp_micros,
    unix_micros,
    when,
)

from spendpanel.functions.numbers import parse_european_number, parse_ledger_amount
from spendpanel.operators.joins import null_safe_join, union_by_name
from spendpanel.operators.ranking import with_rank
from spendpanel.plans.deliveries.loads import (
    cost_rows,
    election_rows,
    header_year,
    ledger_rows,
    with_cost_layout,
    with_election_layout,
)
from spendpanel.runtime import materialize_as_table, run_concurrently
from spendpanel.sources import tables
from spendpanel.sources.delivered import (
    parse_header_names,
    validate_lines,
    select_rejected_lines,
    split_fields,
)
from spendpanel.sources.ingest import ELECTION_HEADERS
from spendpanel.sources.store import Store
from spendpanel.sources.text_files import TextFiles, list_files, scan_files, split_texts

FILE_KEY = ["source", "file_id"]
REGISTER = "intake_files"
QUARANTINE = "intake_quarantine"
ACCOUNT = "intake_account"
ROW_PARSERS_BY_KIND = {
    "election": election_rows,
    "cost": cost_rows,
    "ledger": ledger_rows,
}
DELIVERY_TABLES = (tables.LEDGER_FILES, tables.COST_FILES, tables.ELECTION_FILES)


class FileSource(NamedTuple):
    """A ``listing`` of available files, their key columns, and a function to read a subset."""

    listing: DataFrame
    identity: Sequence[str]
    read: Callable[[DataFrame], TextFiles]


def create_text_source(files: DataFrame) -> FileSource:
    """Create a source from rows of ``source``, ``file_id``, ``file_name`` and ``file_text``.

    Files are keyed by source and id.
    """

    def read(requested: DataFrame) -> TextFiles:
        selected = files.join(requested, FILE_KEY, "left_semi")
        return split_texts(selected.withColumn("file", concat_ws("/", *FILE_KEY)))

    listing = files.select(
        *FILE_KEY, "file_name", lit(None).cast("timestamp").alias("modified")
    )
    return FileSource(listing, FILE_KEY, read)


def create_folder_source(
    spark: SparkSession, path: str, source: str = "inbox"
) -> FileSource:
    """Create a source for the files at or below ``path``, keyed by path and modification time.

    Files older than all new files are not reopened. To publish a file atomically, upload it under
    a name that starts with ``_`` and then rename it. Files may be UTF-8 or Windows-1252.
    """

    def read(requested: DataFrame) -> TextFiles:
        [oldest_micros] = requested.agg(F.min(unix_micros("modified"))).first()
        since = timestamp_micros(lit(oldest_micros).cast("long"))
        files = scan_files(spark, path, modified_since=since)
        keyed_files = requested.withColumn("file", col("file_name"))
        headers = keyed_files.join(
            files.headers.drop("modified", "encoding"), "file", "left"
        )
        return replace(files, headers=headers)

    file_metadata = list_files(spark, path).toDF("file_name", "modified")
    listing = file_metadata.withColumn("source", lit(source))
    return FileSource(listing, listing.columns, read)


def ingest_files(store: Store, *sources: FileSource) -> DataFrame:
    """Load unregistered files and return the audit table for all files ingested so far.

    Files without an id get their source's next ids, ordered by modification time and name. An
    interrupted batch is completed first, so its files must still be available in ``sources``.
    """
    registry = store.maintained(REGISTER)
    audit_table = store.maintained(ACCOUNT)
    batch_id = registry.last_batch_id()

    def get_batch_files() -> DataFrame:
        return registry.read().filter(col("intake") == batch_id).drop("intake")

    if batch_id > audit_table.last_batch_id():
        _load(
            store,
            _find_source_containing(get_batch_files(), sources).read(get_batch_files()),
            batch_id,
        )
    for listing, identity, read in sources:
        registered = registry.read() if registry.exists() else None
        new_files = (
            listing
            if registered is None
            else null_safe_join(listing, registered, identity, "left_anti")
        )
        if registered is None or not new_files.isEmpty():
            batch_id += 1
            entries = _assign_file_ids(new_files, registered).select(
                *FILE_KEY, "file_name", "modified"
            )
            registry.append(entries.withColumn("intake", lit(batch_id)), batch_id)
            _load(store, read(get_batch_files()), batch_id)
    return audit_table.read()


def recognise(headers: DataFrame) -> DataFrame:
    """Detect each file's ``kind`` and split its ``header`` on that kind's delimiter.

    The first matching rule determines the kind.
    """
    first_line = when(col("header_line") == 1, col("header_text"))
    comma_fields = col("at_commas")
    semicolon_fields = col("at_semicolons")
    has_year = exists(comma_fields, lambda name: header_year(name).isNotNull())
    kind = (
        when(
            size(array_except(lit(list(ELECTION_HEADERS)), semicolon_fields)) == 0,
            "election",
        )
        .when(array_contains(comma_fields, "Municipality") & has_year, "cost")
        .when(size(comma_fields) == len(tables.LEDGER_SOURCE_COLUMNS), "ledger")
        .otherwise("unknown")
    )
    return (
        headers.withColumn("at_commas", parse_header_names(first_line, ","))
        .withColumn("at_semicolons", parse_header_names(first_line, ";"))
        .withColumn("kind", kind)
        .withColumn("header", _select_by_dialect(comma_fields, semicolon_fields))
        .drop("at_commas", "at_semicolons")
    )


def split_fields_by_kind() -> Column:
    """Split a line on the delimiter for its file's ``kind``, or return null for an unknown kind."""
    return _select_by_dialect(
        *(split_fields(col("raw_text"), separator) for separator in ",;")
    )


def _select_by_dialect(comma_fields: Column, semicolon_fields: Column) -> Column:
    kind = col("kind")
    return when(kind == "election", semicolon_fields).when(
        kind != "unknown", comma_fields
    )


def _find_source_containing(
    files: DataFrame, sources: Sequence[FileSource]
) -> FileSource:
    for source in sources:
        if null_safe_join(
            files, source.listing, source.identity, "left_anti"
        ).isEmpty():
            return source
    raise FileNotFoundError(
        f"offer the stopped intake's files again; {REGISTER} lists them last"
    )


def _assign_file_ids(new_files: DataFrame, registered: DataFrame | None) -> DataFrame:
    if "file_id" in new_files.columns:
        return new_files
    ranked = with_rank(
        new_files, [asc("modified"), asc("file_name")], "file_id", ["source"]
    )
    if registered is None:
        return ranked
    last_ids = registered.groupBy("source").agg(F.max("file_id").alias("last_id"))
    file_id = expr("file_id + coalesce(last_id, 0)")
    return null_safe_join(ranked, last_ids, ["source"], "left").withColumn(
        "file_id", file_id
    )


def _load(store: Store, files: TextFiles, batch_id: int) -> None:
    layouts = with_election_layout(with_cost_layout(recognise(files.headers))).select(
        "file",
        *FILE_KEY,
        "file_name",
        "kind",
        "label_position",
        "year_positions",
        "positions",
        size("header").alias("width"),
        when(col("kind") == "unknown", "unknown kind of file").alias("file_fault"),
    )
    layouts = materialize_as_table(layouts)
    lines = files.lines_with(layouts).filter("raw_text != ''")
    lines = lines.filter("file_line > 1 OR kind = 'unknown'")
    validation_results = validate_lines(lines, split_fields_by_kind())
    validated_lines = materialize_as_table(
        validation_results.drop("file", "block", "place")
    )
    rows_by_kind = {
        kind: parse_rows(validated_lines.filter(col("kind") == kind), FILE_KEY)
        for kind, parse_rows in ROW_PARSERS_BY_KIND.items()
    }
    outputs = {f"intake_{kind}": rows for kind, rows in rows_by_kind.items()}
    outputs[QUARANTINE] = select_rejected_lines(validated_lines, "source")
    appends = [
        partial(store.maintained(name).append, outputs[name], batch_id)
        for name in outputs
    ]
    run_concurrently(store.spark, *appends)
    store.maintained(ACCOUNT).append(
        _account(layouts, validated_lines, rows_by_kind), batch_id
    )


def _account(
    layouts: DataFrame, validated_lines: DataFrame, rows_by_kind: dict[str, DataFrame]
) -> DataFrame:
    """Compute line counts and control totals per file in one aggregation, summing money exactly."""
    parts = [
        layouts.select(*FILE_KEY),
        validated_lines.filter("file_line > 1").select(
            *FILE_KEY, isnull("reason").alias("accepted")
        ),
        rows_by_kind["election"].select(
            *FILE_KEY, col("antall_mandater").alias("figure")
        ),
        rows_by_kind["cost"].select(
            *FILE_KEY, parse_european_number("cell").alias("figure")
        ),
        rows_by_kind["ledger"].select(
            *FILE_KEY, parse_ledger_amount("revenue").alias("money")
        ),
    ]
    file_totals = (
        union_by_name(parts)
        .groupBy(*FILE_KEY)
        .agg(
            expr("count_if(accepted) AS n_accepted"),
            expr("count_if(NOT accepted) AS n_rejected"),
            expr("coalesce(sum(figure), double(sum(money)), 0D) AS control_total"),
        )
    )
    return layouts.select(*FILE_KEY, "file_name", "kind").join(file_totals, FILE_KEY)


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three delivery tables, tagging each file with its table's name as ``source``."""
    dfs = tables.read_all(spark, data_dir, DELIVERY_TABLES)
    table_df_pairs = zip(DELIVERY_TABLES, dfs, strict=True)
    return union_by_name(
        files.withColumn("source", lit(table.name)) for table, files in table_df_pairs
    )


def delivery_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Ingest delivered files of every kind and return their audit records.

    One row per file in the three delivery tables and, if given, the ``inbox`` folder.
    ``control_total`` sums the accepted seats, cost cells or revenue for the sender to reconcile.
    """
    sources = [create_text_source(read_deliveries(spark, data_dir))]
    sources += [create_folder_source(spark, inbox)] if inbox else []
    return ingest_files(Store(spark, out_dir), *sources).drop("file_name")
