"""Parallel WARC reader that validates record boundaries by following offsets.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Tasks
therefore emit only candidates, each with the offset at which the next record must start. The real
records are those reachable from the start of the file. They are found by pointer jumping: first
within each byte range, then across ranges in a number of joins that is logarithmic in the number
of ranges per file. Only offsets are shuffled; payloads are read once the boundaries are known.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, lower, regexp_extract_all, regexp_replace

from spendpanel.llm.chains import find_reachable
from spendpanel.llm.warc_ranges import read_range, scan_range
from spendpanel.runtime import materialize_as_table


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = 8 << 20, strict: bool = True
) -> DataFrame:
    """Read the archives at ``path`` (a file, directory or glob) into one row per record.

    Archives are uncompressed, or gzipped per record and named ``*.gz``, as web crawls publish them.
    Rows have ``file``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``url``, a
    ``fields`` map keyed by lowercase name (the first value wins for duplicates), the
    ``http_header`` if present, and the ``payload`` that follows it. Missing fields are null, and
    empty files yield no records. A truncated or corrupt record raises an error; with
    ``strict=False``, the rest of that file is skipped instead. Headers and payloads may have any
    length.
    """
    files = spark.read.format("binaryFile").load(path).filter("length > 0")
    files = files.selectExpr("_metadata.file_path AS file", "length AS size")
    ranges = files.withColumn(
        "start", expr(f"explode(sequence(0, size - 1, {range_bytes}))")
    )
    n_ranges = max(ranges.count(), 1)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield scan_range(row["file"], row["start"], range_bytes)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from read_range(row["file"], row["offset"], range_bytes, strict)

    partitioned_ranges = ranges.repartition(n_ranges)
    pointers = partitioned_ranges.mapInArrow(
        scan_partition, "file string, offset long, target long"
    )
    file_starts = files.selectExpr("file", "0L AS offset")
    entry_offsets = find_reachable(file_starts, materialize_as_table(pointers))
    schema = "file string, offset long, header string, block binary"
    return _parse_records(
        entry_offsets.repartition(n_ranges).mapInArrow(read_partition, schema)
    )


def _parse_records(records: DataFrame) -> DataFrame:
    parsed = records.withColumn(
        "lines", regexp_replace("header", r"\r\n[ \t]+", " ")
    ).withColumns(
        {
            "names": regexp_extract_all(lower("lines"), lit(r"\n([\w-]+):")),
            "values": regexp_extract_all("lines", lit(r"\n[\w-]+:[ \t]*([^\r]*)")),
        }
    )
    fields_expr = """map_from_entries(transform(array_distinct(names),
        name -> struct(name, element_at(values, int(array_position(names, name))))))"""
    # Safe for non-UTF-8 data: the cast preserves bytes, and the blank-line search is bytewise.
    http_header_expr = r"substring_index(string(block), '\r\n\r\n', 1)"
    is_http = "lower(fields['content-type']) LIKE 'application/http%'"
    return (
        parsed.withColumn("fields", expr(fields_expr))
        .withColumn("http_header", expr(f"IF({is_http}, {http_header_expr}, NULL)"))
        .selectExpr(
            "file",
            "offset",
            "fields['warc-type'] AS record_type",
            "fields['warc-record-id'] AS record_id",
            "fields['warc-refers-to'] AS refers_to",
            "fields['warc-target-uri'] AS url",
            "fields",
            "make_valid_utf8(http_header) AS http_header",
            "substring(block, coalesce(octet_length(http_header) + 5, 1)) AS payload",
        )
    )
