"""Tests that WARC archives round-trip pages with adversarial payloads and arbitrary range splits."""

import base64
import gzip
import hashlib
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from spendpanel.llm.jobs import archived_pages
from spendpanel.llm.warc_reader import read_warc
from spendpanel.llm.warc_writer import write_warc
from tests.helpers import assert_same_rows

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = "2024-01-31T12:00:00Z"


def record(block: bytes, fields: bytes = b"WARC-Type: resource\r\n") -> bytes:
    return b"WARC/1.0\r\n%scontent-length: %d\r\n\r\n%s\r\n\r\n" % (
        fields,
        len(block),
        block,
    )


def reference_records(data: bytes):
    """Parse an archive sequentially, yielding each record's offset and content block."""
    offset = 0
    while offset < len(data):
        start = data.index(b"\r\n\r\n", offset) + 4
        end = start + int(
            data[offset:start].lower().split(b"\ncontent-length:")[1].split()[0]
        )
        assert data.startswith(b"WARC/1.", offset) and data.startswith(b"\r\n\r\n", end)
        yield offset, data[start:end]
        offset = end + 4


def reference_listing(rows):
    response_ids = {
        html or "": page_id
        for page_id, _, html in sorted(rows, key=lambda row: row[0] or 0)
    }
    for page_id, _, html in rows:
        payload = (html or "").encode()
        response_id = response_ids[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if page_id == response_id else ("revisit", response_id)
        )
        yield page_id, len(payload), digest, *type_and_reference


# Synthetic payloads that mimic WARC records. The second ends exactly where its enclosing record ends.
ADVERSARIAL_PAYLOADS = [
    record(b"inner") * 40,
    b"\r\n\r\n" + record(b"tail")[:-4],
    b"WARC/1.1\r\nContent-Length: 99999999\r\n\r\n",
    b"WARC/1.1\r\n" * 30,
    record(record(b"deep") * 5) * 5,
]


@pytest.mark.parametrize("range_bytes", [97, 1 << 20])
def test_reads_only_top_level_records(spark, tmp_path, range_bytes):
    blocks = [
        *ADVERSARIAL_PAYLOADS,
        b"",
        bytes(range(256)),
        *(b"x" * n for n in range(20)),
    ]
    files = {
        "å b%.warc": b"".join(map(record, blocks)),
        "c.warc": record(b"c"),
        "d.warc": b"",
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    records_df = read_warc(spark, str(tmp_path), range_bytes).select(
        "offset", "payload"
    )
    assert_same_rows(
        records_df, [row for data in files.values() for row in reference_records(data)]
    )


def test_gzip_members_inside_payloads_are_not_parsed_as_records(spark, tmp_path):
    # At compression level 0, the gzip members nested in these payloads appear verbatim in the file.
    blocks = [gzip.compress(record(b"inner")) * n for n in (0, 1, 40, 400)] + [
        b"\x1f\x8b\x08"
    ]
    members = [
        gzip.compress(record(block), level) for level in (0, 9) for block in blocks
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    records_df = read_warc(spark, str(tmp_path / "a.warc.gz"), 4096)
    assert_same_rows(records_df[["payload"]], zip(blocks * 2))
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(record(b"one") + record(b"two"))
    )
    with pytest.raises(PythonException, match="no whole record at byte 0"):
        read_warc(spark, str(tmp_path / "whole.warc.gz")).collect()


def test_unfolds_header_fields_and_preserves_binary_payloads(spark, tmp_path):
    fields = (
        b"X-Note: one\r\n two\r\nX-Note: again\r\nCONTENT-TYPE: application/http\r\n"
    )
    payload = b"\xff\xfe\r\n\r\n\xc3" * 300_000
    (tmp_path / "a.warc").write_bytes(
        record(b"HTTP/1.0 200 \xe5\r\n\r\n" + payload, fields)
    )
    records_df = read_warc(spark, str(tmp_path), 1 << 19)
    assert_same_rows(
        records_df.select("fields.x-note", "url", "payload"),
        [("one two", None, payload)],
    )


def test_truncated_record_raises_in_strict_mode_and_otherwise_stops_reading(
    spark, tmp_path
):
    (tmp_path / "cut.warc").write_bytes(
        record(b"whole") + record(record(b"inner") * 3)[:-9]
    )
    with pytest.raises(PythonException, match="no whole record at byte 61"):
        read_warc(spark, str(tmp_path), 64).collect()
    assert_same_rows(
        read_warc(spark, str(tmp_path), 64, strict=False)[["payload"]], [(b"whole",)]
    )


@pytest.mark.parametrize("gzip_level", [None, 1])
def test_pages_round_trip_with_deduplicated_payloads(
    spark, table, tmp_path, gzip_level
):
    rows = [
        (n, f"http://a.test/{n}", html.decode())
        for n, html in enumerate(ADVERSARIAL_PAYLOADS * 2, 1)
    ]
    rows += [
        (20, None, None),
        (21, "http://a.test/\r\nWARC-Type: x\r\n\r\n", ""),
        (22, "", "å😀"),
    ]
    rows += [
        (22, "", "å😀"),
        (None, "u", "å😀"),
        (None, "u", "alone"),
        (23, "u", "long " * 500_000),
    ]
    rows += [(n, "u", "common") for n in range(100, 400)]
    conflicting_columns = dict.fromkeys(
        ["digest", "payload", "salt", "response_id"], lit("x")
    )
    table(PAGE_SCHEMA, rows).withColumns(conflicting_columns).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    listing_df = archived_pages(spark, str(tmp_path), str(tmp_path / "out"), gzip_level)
    assert_same_rows(listing_df, list(reference_listing(rows)))

    data = b"".join(path.read_bytes() for path in (tmp_path / "out").glob("part-*"))
    data = data if gzip_level is None else gzip.decompress(data)
    assert len(list(reference_records(data))) == len(rows)
    assert data.count(b"common") == 1


def test_payloads_below_size_threshold_are_not_deduplicated(spark, table, tmp_path):
    pages_df = table(
        PAGE_SCHEMA,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u\n", "abc"), (4, None, "abc")],
    )
    write_warc(
        pages_df.withColumn("digest", lit(0)), str(tmp_path / "out"), CAPTURED_AT, 3
    )
    records_df = read_warc(spark, str(tmp_path / "out")).select(
        "record_type", "url", "payload"
    )
    expected = [("revisit", "u%0A", b""), ("response", "about:blank", b"abc")]
    assert_same_rows(records_df, [("response", "u", b"ab")] * 2 + expected)


@pytest.mark.parametrize("rows", [[], [(1, "u", "ab"), (2, "u", "cd")]])
def test_gzip_read_ignores_temp_files_and_write_rejects_overwrite(
    spark, table, tmp_path, rows
):
    output_dir = tmp_path / "å b%20c"
    write_warc(table(PAGE_SCHEMA, rows), str(output_dir), CAPTURED_AT, gzip_level=6)
    assert all(archive.stat().st_size for archive in output_dir.glob("*.warc.gz"))
    # Simulate the partial file a task leaves behind when its executor is lost.
    (output_dir / "_draft-lost").write_bytes(gzip.compress(record(b"ab"))[:-9])
    expected = [(html.encode(),) for *_, html in rows]
    assert_same_rows(read_warc(spark, str(output_dir))[["payload"]], expected)
    with pytest.raises(FileExistsError):
        write_warc(table(PAGE_SCHEMA, rows), str(output_dir), CAPTURED_AT, gzip_level=6)


@pytest.mark.parametrize("gzip_level", [None, 1])
def test_multi_megabyte_header_round_trips(spark, table, tmp_path, gzip_level):
    long_url = f"https://example.org/{random.Random(0).randbytes(1_500_000).hex()}"
    rows = [
        (1, "https://example.org/", "a"),
        (2, long_url, "b"),
        (3, "https://example.org/", "c"),
    ]
    pages_df = table(PAGE_SCHEMA, rows).coalesce(1)
    write_warc(pages_df, f"{tmp_path}/out", CAPTURED_AT, gzip_level=gzip_level)
    records_df = read_warc(spark, f"{tmp_path}/out", 400_000).filter(
        "record_type = 'response'"
    )
    assert_same_rows(
        records_df.selectExpr("url", "string(payload)"), [row[1:] for row in rows]
    )
