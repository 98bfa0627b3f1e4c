"""Parse delivered CSV files, loaded as one row of text per file, into validated lines.

Spark's CSV reader repairs or skips malformed lines, has no line numbers and applies one header to
all files. Deliveries need strict validation, line numbers and per-file headers, so lines are split
with regexes instead. Fields may be double-quoted, with inner quotes doubled, but cannot span lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    is_valid_utf8,
    length,
    lit,
    make_valid_utf8,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    try_element_at,
    when,
)

from spendpanel.functions.text import trim_padding
from spendpanel.runtime import materialize, repartition_for_parallelism

QUARANTINE_COLUMNS = ["file_id", "file_name", "file_line", "reason", "raw_text"]
QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
INVALID_UTF8_REASON = "invalid UTF-8"


def split_fields(
    line: Column, separator: str, field_pattern: str | None = None
) -> Column:
    """Split a line into fields, keeping their quotes, or return null if its quoting is malformed.

    ``field_pattern`` is the regex for one field. By default, only quoted fields may contain quotes.
    """
    field_pattern = field_pattern or f'"{QUOTED_TEXT_PATTERN}"|[^"{separator}]*+'
    terminated_line = concat(line, lit(separator))
    is_well_formed = terminated_line.rlike(
        rf"\A(?:(?:{field_pattern})[{separator}])*+\z"
    )
    is_plain = ~line.contains('"') & ~line.contains("\r")
    return when(is_plain, split(line, separator)).when(
        is_well_formed,
        regexp_extract_all(terminated_line, lit(f"({field_pattern})[{separator}]"), 1),
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a ``split_fields`` field and unescape its inner quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def missing_as_null(text: Column) -> Column:
    """Convert the missing-value markers (empty string and ``NA``) to null."""
    return when(~text.isin("", "NA"), text)


def parse_header_names(line: Column, separator: str) -> Column:
    """The unquoted and trimmed names in a header line; null for broken quoting."""
    return transform(
        split_fields(line, separator), lambda name: trim_padding(unquote(name))
    )


def with_header(files_df: DataFrame, separator: str) -> DataFrame:
    """Add a ``header`` array of the column names parsed from each file's first line."""
    first_line = regexp_extract("file_text", r"(?s)\A\x{FEFF}?(.*?)(?:\r?\n|\z)", 1)
    return files_df.withColumn("header", parse_header_names(first_line, separator))


def header_position(name: str) -> Column:
    """Return the 1-based position of the first column called ``name``, or null if it is missing."""
    return nullif(array_position("header", name), lit(0)).cast("int")


def field_at(position: Column) -> Column:
    """Return the unquoted field at a 1-based position."""
    return unquote(try_element_at("fields", position))


def split_and_validate_lines(
    files_df: DataFrame, separator: str, width: Column, file_fault: Column
) -> DataFrame:
    """Split files into lines, adding the parsed ``fields`` and any rejection ``reason``.

    ``width`` is the expected field count for a file's lines. A non-null ``file_fault`` rejects the
    whole file, including its header. Empty lines and the headers of valid files are dropped.
    Rejected lines keep their ``raw_text``, and other columns of ``files_df`` are passed through.

    Lines are repartitioned before parsing so that one very large file does not cause task skew.
    The result is checkpointed because accepted and rejected lines are consumed separately.
    """
    text = regexp_replace("file_text", r"\A\x{FEFF}", "")
    lines_df = (
        files_df.withColumns({"width": width, "file_fault": file_fault.cast("string")})
        .select("*", posexplode(split(text, r"\r?\n")).alias("index", "raw_text"))
        .filter("raw_text != '' AND (index > 0 OR file_fault IS NOT NULL)")
        .withColumn("file_line", col("index") + 1)
        .drop("file_text", "header", "index")
    )
    fields = split_fields(col("raw_text"), separator)
    return materialize(
        validate_lines(
            repartition_for_parallelism(lines_df, "file_id", "file_line"), fields
        )
    )


def validate_lines(lines_df: DataFrame, fields: Column) -> DataFrame:
    """Add ``fields`` and any rejection ``reason``, then drop ``width`` and ``file_fault``."""
    line_error = (
        when(~is_valid_utf8("raw_text"), INVALID_UTF8_REASON)
        .when(col("fields").isNull(), "broken quoting")
        .when(size("fields") != col("width"), "wrong number of fields")
    )
    parsed_df = lines_df.withColumn("fields", fields)
    validated_df = parsed_df.withColumn("reason", coalesce("file_fault", line_error))
    raw_text = when(col("reason").isNotNull(), make_valid_utf8("raw_text"))
    return validated_df.withColumn("raw_text", raw_text).drop("width", "file_fault")


def accepted(lines_df: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return lines_df.filter("reason IS NULL")


def select_rejected_lines(lines_df: DataFrame, *leading_cols: str) -> DataFrame:
    """Return the rejected lines, with ``leading_cols`` followed by the quarantine columns."""
    return lines_df.filter("reason IS NOT NULL").select(
        *leading_cols, *QUARANTINE_COLUMNS
    )
