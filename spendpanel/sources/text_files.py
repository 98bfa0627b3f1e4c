"""Read any number of text files into a DataFrame of headers and a DataFrame of lines.

Files on storage are scanned once, in blocks, regardless of their headers. Per-file metadata is
derived from the headers and then joined to the lines by block, so neither a large number of files
nor a single huge file becomes a bottleneck.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count,
    decode,
    encode,
    explode,
    expr,
    floor,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    struct,
    when,
)

from spendpanel.runtime import (
    materialize_as_table,
    create_capped_session,
    repartition_for_parallelism,
)
from spendpanel.sources.encodings import (
    UTF_8,
    WINDOWS_WESTERN,
    decode_single_byte,
    score_utf8_validity,
)

# Block metadata is a file URI and a few offsets, so this many blocks take tens of megabytes.
MAX_BROADCAST_BLOCKS = 100_000

_BLOCK_KEY = ["file", "block"]
_LINES_PER_BLOCK = 100_000
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_OPEN_COST_BYTES = 64 * 1024
_LISTING_TASKS_PER_CORE = 4
_UNCOMPRESSED_FILE_PATTERN = r"(?i)\.(csv|tsv|txt)\z"
_LATIN_1 = "ISO-8859-1"


@dataclass(frozen=True)
class TextFiles:
    """The headers, blocks and lines of a set of text files.

    ``headers`` has one row per ``file``, with its ``header_text`` and header line number. A line's
    number is its ``place`` plus its block's ``offset``. If ``legacy_encoding`` is set, ``blocks``
    also has an ``is_legacy`` flag, and ``lines`` holds the undecoded bytes of flagged files.
    """

    headers: DataFrame
    blocks: DataFrame
    lines: DataFrame
    legacy_encoding: str | None = None

    def lines_with(self, file_metadata: DataFrame) -> DataFrame:
        """Return each line's ``file_line``, ``raw_text`` and ``place`` with its file's metadata.

        This is an inner join on ``file``, so files missing from ``file_metadata`` are dropped.
        """
        lines = _add_line_numbers(self.lines, self.blocks.join(file_metadata, "file"))
        return (
            _decode_legacy_text(lines, "raw_text", self.legacy_encoding)
            if self.legacy_encoding
            else lines
        )

    def with_headers_at(self, is_header: Callable[[Column], Column]) -> "TextFiles":
        """Set each file's header to its first non-blank line matching ``is_header``, if any."""
        line = col("raw_text")
        lines = self.lines_with(self.headers.select("file"))
        candidates = lines.filter(~is_blank(line) & is_header(line))
        first_matches = candidates.groupBy("file").agg(
            F.min(struct("file_line", line)).alias("found")
        )
        header_updates = {
            "header_line": coalesce("found.file_line", "header_line"),
            "header_text": coalesce("found.raw_text", "header_text"),
        }
        headers = (
            self.headers.join(first_matches, "file", "left")
            .withColumns(header_updates)
            .drop("found")
        )
        return replace(self, headers=materialize_as_table(headers))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the URI and ``modified`` timestamp of each ``file`` at or below ``path``.

    Empty files have a null timestamp. Names starting with ``.`` or ``_`` are ignored, as in Spark.
    """
    session = _tune_session_for_small_files(spark)
    scan = session.read.format("binaryFile").load(path, recursiveFileLookup=True)
    non_empty_files = scan.select(
        _normalize_file_uri(col("_metadata.file_path")), "modificationTime"
    )
    # Scans skip empty files, but Spark's underlying file index still includes them.
    input_files = spark._jvm.scala.Predef.genericWrapArray(
        scan._jdf.inputFiles()
    ).toSeq()
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    all_files = DataFrame(
        session._jsparkSession.createDataset(input_files, string_encoder).toDF(),
        session,
    )
    files = all_files.select(_normalize_file_uri(col("value"))).join(
        non_empty_files, "file", "left"
    )
    return materialize_as_table(
        files.withColumnRenamed("modificationTime", "modified"), spark
    )


def scan_files(
    spark: SparkSession,
    path: str,
    lone_returns_end_lines: bool = False,
    join_lines: Callable[[DataFrame], DataFrame] | None = None,
    modified_since: Column | None = None,
    legacy_encoding: str = WINDOWS_WESTERN,
) -> TextFiles:
    """Read the files at or below ``path``, plain or compressed, in one scan.

    A leading byte order mark is dropped, and lines end in LF or CRLF. A file's header is its first
    non-blank line; files without one have a null header, and empty files produce no row. Headers
    also include the file's ``modified`` timestamp, and ``place`` is unique across all lines.

    A file's ``encoding`` is ``legacy_encoding`` if its invalid UTF-8 lines outnumber those that
    indicate UTF-8. A few corrupt lines therefore stay invalid without garbling the rest of a UTF-8
    file.

    ``join_lines`` may merge numbered lines, keeping the first line's other columns. Files older
    than ``modified_since`` are not opened. Lines are materialized in the shared directory, so line
    numbers stay stable even if the files change or a second scan would split them differently.
    """
    raw_lines = _read_lines(
        _tune_session_for_small_files(spark),
        path,
        lone_returns_end_lines,
        modified_since,
    )
    materialized_lines = materialize_as_table(
        raw_lines.select(
            *_BLOCK_KEY,
            monotonically_increasing_id().alias("place"),
            col("value").alias("raw_text"),
            "modified",
            (~is_blank(col("value"))).alias("filled"),
            score_utf8_validity(col("value")).alias("vote"),
        ),
        spark,
    )
    blocks = _compute_block_offsets(materialized_lines)
    offsets = blocks.select(*_BLOCK_KEY, "offset", "is_legacy")
    lines = materialized_lines.drop("modified", "filled", "vote")
    if join_lines:
        lines = join_lines(_add_line_numbers(lines, offsets.drop("is_legacy"))).select(
            lines.columns
        )
    raw = col("raw_text")
    without_last_byte = left(raw.cast("binary"), octet_length(raw) - 1).cast("string")
    lines = lines.withColumn(
        "raw_text", when(raw.endswith("\r"), without_last_byte).otherwise(raw)
    )

    files = blocks.groupBy("file").agg(
        F.max("modified").alias("modified"),
        F.max("is_legacy").alias("is_legacy"),
        when(F.max("is_legacy"), legacy_encoding).otherwise(UTF_8).alias("encoding"),
        expr("min(first_filled + offset) AS header_line"),
        expr("min_by(first_filled, first_filled + offset) AS place"),
    )
    header_lines = lines.join(_broadcast_if_small(files.select("place")), "place")
    headers = files.join(
        header_lines.selectExpr("file", "raw_text AS header_text"), "file", "left"
    )
    headers = _decode_legacy_text(headers.drop("place"), "header_text", legacy_encoding)
    return TextFiles(materialize_as_table(headers), offsets, lines, legacy_encoding)


def split_texts(files: DataFrame) -> TextFiles:
    """Split files into lines, given one row per ``file`` with its full ``file_text``.

    Line 1 is the header, and null text is treated as empty. Other columns are kept in ``headers``.
    """
    text = regexp_replace(coalesce("file_text", lit("")), r"\A\x{FEFF}", "")
    first_line = regexp_extract(text, r"(?s)\A(.*?)(?:\r?\n|\z)", 1)
    headers = files.withColumns({"header_line": lit(1), "header_text": first_line})
    last_block = floor(regexp_count(text, lit("\n")) / _LINES_PER_BLOCK)
    blocks = files.select("file", explode(sequence(lit(0), last_block)).alias("block"))
    lines = files.select(
        "file", posexplode(split(text, r"\r?\n")).alias("place", "raw_text")
    )
    lines = repartition_for_parallelism(lines, "file", "place").selectExpr(
        "*", f"place DIV {_LINES_PER_BLOCK} AS block"
    )
    return TextFiles(
        headers.drop("file_text"), blocks.withColumn("offset", lit(1)), lines
    )


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces, tabs and carriage returns."""
    return btrim(line, lit(" \t\r")) == ""


def _tune_session_for_small_files(spark: SparkSession) -> SparkSession:
    """Return a session that uses fewer tasks to list and read small files.

    By default, Spark starts one task per listed directory and one per 32 small files.
    """
    listing_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    config_limits = {
        _OPEN_COST_SETTING: _OPEN_COST_BYTES,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks,
    }
    return create_capped_session(spark, config_limits)


def _read_lines(
    session: SparkSession,
    path: str,
    lone_returns_end_lines: bool,
    modified_since: Column | None,
) -> DataFrame:
    """Read each line's ``value``, ``file``, ``block`` and ``modified`` time, ordered within blocks.

    Spark's line reader takes longer to initialize than a small file takes to read. Uncompressed
    files smaller than ``openCostInBytes`` are therefore read whole, and only the rest use it.
    """
    line_sep = None if lone_returns_end_lines else "\n"
    text_df = session.read.text(path, lineSep=line_sep, recursiveFileLookup=True)
    binary_df = session.read.format("binaryFile").load(path, recursiveFileLookup=True)
    modified = col("_metadata.file_modification_time")
    should_read = lit(True) if modified_since is None else modified >= modified_since
    is_small = col("_metadata.file_size") < int(session.conf.get(_OPEN_COST_SETTING))
    use_binary_reader = is_small & col("_metadata.file_name").rlike(
        _UNCOMPRESSED_FILE_PATTERN
    )
    metadata_columns = (
        _normalize_file_uri(col("_metadata.file_path")),
        col("_metadata.file_block_start").alias("block"),
        modified.alias("modified"),
    )
    # Latin-1 maps every byte to a character, so invalid UTF-8 passes through the regexes unchanged.
    content = regexp_replace(decode("content", _LATIN_1), r"\A\xEF\xBB\xBF", "")
    line_pattern = r"([^\r\n]*+)\r?\n?" if lone_returns_end_lines else r"([^\n]*+)\n?"
    lines = explode(regexp_extract_all(content, lit(rf"(?!\z){line_pattern}"), 1))
    return (
        binary_df.filter(should_read & use_binary_reader)
        .select(*metadata_columns, lines.alias("value"))
        .withColumn("value", encode("value", _LATIN_1).cast("string"))
        .union(
            text_df.filter(should_read & ~use_binary_reader).select(
                *metadata_columns, "value"
            )
        )
    )


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Compute each block's ``offset`` from cumulative line counts, and its file's ``is_legacy``."""
    blocks = lines.groupBy(*_BLOCK_KEY).agg(
        count("*").alias("size"),
        F.sum("vote").alias("votes"),
        F.max("place").alias("last_place"),
        F.max("modified").alias("modified"),
        expr("min(place) FILTER (WHERE filled) AS first_filled"),
    )
    file_window = Window.partitionBy("file")
    offset = F.sum("size").over(file_window.orderBy("block")) - col("last_place")
    is_legacy = F.sum("votes").over(file_window) < 0
    return materialize_as_table(
        blocks.withColumns({"offset": offset, "is_legacy": is_legacy})
    )


def _decode_legacy_text(rows: DataFrame, text: str, legacy_encoding: str) -> DataFrame:
    decoded = when(col("is_legacy"), decode_single_byte(col(text), legacy_encoding))
    return rows.withColumn(text, decoded.otherwise(col(text))).drop("is_legacy")


def _add_line_numbers(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    file_line = expr("bigint(place) + offset")
    return (
        lines.join(_broadcast_if_small(blocks), _BLOCK_KEY)
        .withColumn("file_line", file_line)
        .drop("offset")
    )


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it if it is within the row limit."""
    materialized_df = materialize_as_table(df)
    return materialized_df.hint(
        "broadcast"
        if materialized_df.count() <= MAX_BROADCAST_BLOCKS
        else "shuffle_hash"
    )


def _normalize_file_uri(file: Column) -> Column:
    """Normalize a URI, as Spark uses ``file:///a`` in listings but ``file:/a`` in scans."""
    return F.replace(file, lit(":///"), lit(":/")).alias("file")
