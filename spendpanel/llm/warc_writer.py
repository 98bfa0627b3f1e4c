"""Write web pages as WARC 1.1 archives with payload deduplication."""

import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha1,
    transform,
    translate,
    when,
)

from spendpanel.llm.blocks import limit_arrow_batch_size
from spendpanel.llm.corpus import broadcast_if_small, salt
from spendpanel.llm.warc_ranges import resolve_uri
from spendpanel.operators.joins import with_group_aggregates
from spendpanel.sources.folders import create_dir, move, write_text_file_atomic

PAGE_ID_FIELD = "WARC-Page-ID"

_LINE_END = "\r\n"
_RECORD_END = 2 * _LINE_END
_GZIP_WBITS = zlib.MAX_WBITS | 16
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, as used in WARC headers."""

    def hex_to_base32(hex_chunk: Column) -> Column:
        return lpad(conv(hex_chunk, 16, 32), 8, "0")

    chunks = transform(
        regexp_extract_all(sha1(payload), lit(".{10}"), 0), hex_to_base32
    )
    return translate(
        array_join(chunks, ""),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: str,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Each task writes one archive, which becomes visible only once complete. Archives are
    uncompressed unless ``gzip_level`` is set, which produces ``.warc.gz`` files with one gzip
    member per record, as web crawls publish them. ``captured_at`` is the timestamp of all records,
    such as ``2024-01-31T12:00:00Z``.

    The payload is the UTF-8 encoded HTML, or empty if null. Among identical payloads of at least
    ``min_revisit_bytes``, the page with the largest id becomes the response record and the others
    become revisit records. Duplicate rows are written as identical records. A null id sorts lowest
    and is omitted from the header. A null URL becomes ``about:blank``, and line breaks in URLs are
    percent-encoded. Empty input produces a directory with no records.
    """
    df = pages.select("page_id", "url", coalesce("html", lit("")).alias("payload"))
    df = df.withColumns(
        {"digest": payload_digest(col("payload")), "salt": salt(df, "page_id")}
    )
    dedup_candidates = df.filter(octet_length("payload") >= min_revisit_bytes)
    joined = df.join(
        _find_duplicate_payloads(dedup_candidates), ["digest", "salt"], "left"
    )
    records = joined.select(_format_record(captured_at).alias("record"))
    if gzip_level is None:
        records.write.text(output_dir, "none", lineSep=_RECORD_END)
    else:
        _write_gzipped(records, output_dir, gzip_level)


def _write_gzipped(records: DataFrame, output_dir: str, level: int) -> None:
    """Write a hidden temp file per task attempt, then rename those whose attempt Spark accepted."""
    spark = records.sparkSession
    output_dir = create_dir(spark, output_dir)
    limit_arrow_batch_size(spark)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        temp_uri = f"{output_dir}/_draft-{uuid.uuid4().hex}"
        fs, path = resolve_uri(temp_uri.replace("%", "%25"))
        with fs.open_output_stream(path) as archive:
            for batch in chain([first_batch], batches):
                raw_records = batch[0].to_pylist()
                archive.write(
                    b"".join(zlib.compress(r, level, _GZIP_WBITS) for r in raw_records)
                )
        yield pa.record_batch({"draft": [temp_uri]})

    encoded = records.select(
        concat("record", lit(_RECORD_END)).cast("binary").alias("record")
    )
    for i, (temp_uri,) in enumerate(
        encoded.mapInArrow(write_partition, "draft string").collect()
    ):
        move(spark, temp_uri, f"{output_dir}/part-{i:05}.warc.gz")
    write_text_file_atomic(spark, f"{output_dir}/_SUCCESS", "")


def _find_duplicate_payloads(df: DataFrame) -> DataFrame:
    """Return the ``response_id`` of each duplicated digest, with one row per digest and salt."""
    salted = df.groupBy("digest", "salt").agg(
        count("*").alias("n"), F.max("page_id").alias("largest")
    )
    totals = with_group_aggregates(
        salted, ["digest"], copies=F.sum("n"), response_id=F.max("largest")
    )
    return broadcast_if_small(
        totals.filter("copies > 1").select("digest", "salt", "response_id")
    )


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so a revisit can reference its response without a lookup."""
    name_hash = md5(concat_ws(" ", col(page_id_col).cast("string"), "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format the header lines and the terminating blank line, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws(_LINE_END, lit(first_line), *lines, lit(_LINE_END))


def _format_record(captured_at: str) -> Column:
    is_revisit = expr("response_id IS NOT NULL AND NOT page_id <=> response_id")
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": octet_length("payload"),
        },
    )
    body = when(is_revisit, "").otherwise(col("payload"))
    url = coalesce("url", lit("about:blank"))
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id("page_id"),
            "WARC-Date": lit(captured_at),
            "WARC-Target-URI": regexp_replace(
                regexp_replace(url, "\r", "%0D"), "\n", "%0A"
            ),
            PAGE_ID_FIELD: col("page_id"),
            "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, _record_id("response_id")),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": octet_length(http_header) + octet_length(body),
        },
    )
    return concat(warc_header, http_header, body)
