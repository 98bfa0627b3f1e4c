"""Read CSV files in the two source dialects, resolving columns from each file's own header.

Spark's CSV reader applies one header to all files. This module loads the headers into a DataFrame,
resolves the requested column positions per file, and joins those positions to the lines. A single
scan can therefore handle any number of different headers.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_max,
    array_position,
    array_size,
    asc,
    coalesce,
    col,
    concat,
    explode,
    format_string,
    get,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    min_by,
    nullif,
    octet_length,
    raise_error,
    regexp_extract,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from spendpanel.functions.text import trim_padding
from spendpanel.operators.ranking import with_rank
from spendpanel.runtime import materialize_as_table
from spendpanel.sources.delivered import (
    INVALID_UTF8_REASON,
    QUOTED_TEXT_PATTERN,
    header_position,
    missing_as_null,
    split_fields,
    unquote,
)
from spendpanel.sources.encodings import WINDOWS_WESTERN
from spendpanel.sources.header_search import (
    SEPARATORS,
    YEAR_HEADER_PATTERN,
    HeaderSearch,
)
from spendpanel.sources.tables import MissingColumnsError
from spendpanel.sources.text_files import is_blank, scan_files

ORIGIN, FAULT = "_origin", "_fault"


@dataclass(frozen=True)
class Dialect:
    """A CSV dialect: the field separator and whether to trim spaces and tabs around fields.

    Fields may be double-quoted, with inner quotes doubled. Quotes in unquoted fields are literal.
    """

    separator: str
    trims: bool

    def split(self, line: Column) -> Column:
        """Split a line into raw fields, or return null if its quoting is malformed."""
        padding = self.padding
        field_pattern = rf'{padding}"{QUOTED_TEXT_PATTERN}"{padding}|(?!{padding}")[^\r\n{self.separator}]*+'
        return split_fields(line, self.separator, field_pattern)

    def text(self, field: Column) -> Column:
        """Return a field's unquoted value, or null if it is empty or ``NA``."""
        unquoted = (
            trim_padding(unquote(trim_padding(field))) if self.trims else unquote(field)
        )
        return missing_as_null(unquoted)

    def names(self, line: Column) -> Column:
        """Parse a header line into trimmed column names, or null if its quoting is malformed."""
        return transform(
            self.split(line), lambda name: trim_padding(unquote(trim_padding(name)))
        )

    def has_figure(self, line: Column) -> Column:
        """Check whether any field after the first looks numeric (has a digit and no letters)."""
        separator = self.separator
        return line.rlike(
            rf"{separator}[^\p{{L}}\d{separator}]*+\d\P{{L}}*?({separator}|$)"
        )

    @property
    def padding(self) -> str:
        """Regex for the whitespace allowed between a separator and a quote."""
        if not self.trims:
            return ""
        return " *+" if "\t" in self.separator else r"[ \t]*+"


COMMA = Dialect(",", trims=False)
SEMICOLON = Dialect(";", trims=True)


class CsvFiles:
    """Reader for the CSV files at or under a path. Skips empty files and blank lines.

    ``headers`` holds each ``file``'s trimmed column names in the ``header`` array. With
    ``multi_line``, quoted fields may contain line breaks; large files are still read in parallel.
    A file's ``encoding`` is UTF-8, or the single-byte ``legacy_encoding`` if detected as non-UTF-8.

    With ``search``, the ``separator`` is detected per file and title lines may precede the header.
    The dialect's separator takes precedence when several match equally well.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dialect: Dialect = COMMA,
        multi_line: bool = False,
        legacy_encoding: str = WINDOWS_WESTERN,
        search: HeaderSearch | None = None,
    ):
        separators = "".join(
            dict.fromkeys(dialect.separator + (SEPARATORS if search else ""))
        )
        self.dialect = dialect
        self._variants = [
            replace(dialect, separator=separator) for separator in separators
        ]
        combined_dialect = replace(dialect, separator=separators)
        merge_lines = (
            partial(_merge_multiline_records, dialect=combined_dialect)
            if multi_line
            else None
        )
        self._files = scan_files(
            spark, path, not multi_line, merge_lines, legacy_encoding=legacy_encoding
        )
        header_text = col("header_text")
        header_cols = {
            "header": dialect.names(header_text),
            "has_zero_bytes": header_text.contains("\0"),
        }
        if search:
            detect_header = partial(
                _detect_header_and_separator, search, self._variants
            )
            self._files = self._files.with_headers_at(
                lambda line: when(
                    search.is_worth_splitting(line), detect_header(line)["fits"]
                )
            )
            header_cols |= {
                name: detect_header(header_text)[name]
                for name in ("header", "separator")
            }
        headers_df = self._files.headers.filter(header_text.isNotNull())
        self.headers = headers_df.withColumns(header_cols).drop("header_text")

    def require(
        self, names: Sequence[str] = (), width: int | None = None
    ) -> "CsvFiles":
        """Raise unless every file has the named columns and, if given, ``width`` columns in all."""
        header_error = header_fault(names, width)
        errors_df = self.headers.select(
            concat("file", lit(" "), header_error).alias("fault")
        )
        summary_df = errors_df.selectExpr("count(*)", "count(fault)", "min(fault)")
        n_files, n_invalid, first_error = summary_df.first()
        if not n_files:
            raise MissingColumnsError("no file has a header")
        if n_invalid:
            raise MissingColumnsError(
                f"{n_invalid} of {n_files} files do not fit: {first_error}"
            )
        return self

    def year_positions(self, among: Column | bool = True) -> dict[int, Column]:
        """Map each year found in any header, in ascending order, to its first column position.

        ``among`` filters the headers to consider. Years have four digits, so at most 10,000 values
        are collected to the driver.
        """
        years = transform(
            "header", lambda name: regexp_extract(name, YEAR_HEADER_PATTERN, 1)
        )
        years = years.try_cast("array<int>")
        years_df = self.headers.filter(lit(among)).select(explode(years))
        year_rows = years_df.dropna().distinct().collect()
        positions = {year: array_position(years, year) for (year,) in sorted(year_rows)}
        return {year: nullif(position, lit(0)) for year, position in positions.items()}

    def read(
        self,
        positions: Mapping[str, Column] | Sequence[str],
        has_footnotes: bool = False,
    ) -> DataFrame:
        """Read string columns, selected by name or by 1-based position in each ``header``.

        Duplicate names resolve to the first match, and missing columns are null. Types are never
        inferred, as that would turn ``12.500`` into 12.5 and ``0301`` into 301. A final ``ORIGIN``
        column holds each line's ``file``, ``file_line``, unique ``place`` and ``modified`` time.

        A line with invalid bytes, malformed quoting or a different field count from its header
        raises an error, regardless of downstream projections or filters. With ``has_footnotes``,
        such a line is skipped instead if no field after the first looks numeric. Lines above the
        header are skipped as titles, but raise if they have the header's width and a numeric field.
        """
        return self._read(
            positions, has_footnotes, lit(None), _raise_malformed_line_error()
        ).drop(FAULT)

    def read_leniently(
        self,
        positions: Mapping[str, Column] | Sequence[str],
        has_footnotes: bool,
        file_fault: Column,
    ) -> DataFrame:
        """Like ``read``, but return malformed lines as null rows with a ``FAULT`` struct.

        The struct holds ``reason`` and ``raw_text``. ``file_fault`` applies to all lines of a file.
        """
        null_row = array(lit(None).cast("array<string>"))
        return self._read(positions, has_footnotes, file_fault, null_row)

    def _read(
        self,
        positions: Mapping[str, Column] | Sequence[str],
        has_footnotes: bool,
        file_fault: Column,
        on_malformed: Column,
    ) -> DataFrame:
        if not isinstance(positions, Mapping):
            positions = {name: header_position(name) for name in positions}
        layouts_df = self.headers.withColumns(
            {
                "width": size("header"),
                "places": array(*positions.values()).cast("array<int>"),
                "file_fault": concat(lit("file "), file_fault),
            }
        )
        line = col("raw_text")
        lines_df = (
            self._files.lines_with(layouts_df.drop("header"))
            .filter((col("file_line") != col("header_line")) & ~is_blank(line))
            .withColumn(
                "fields", self._by_separator(lambda dialect: dialect.split(line))
            )
        )
        selected_fields = transform(
            "places", lambda position: try_element_at("fields", position)
        )
        values = transform(selected_fields, lambda field: self.dialect.text(field))
        has_numeric_field = self._by_separator(lambda dialect: dialect.has_figure(line))
        is_data = when(
            _is_above_header(), has_numeric_field & (size("fields") == col("width"))
        )
        is_data = is_data.otherwise(has_numeric_field if has_footnotes else True)
        # Validate inside a generator: Spark cannot prune it or push down filters on its output.
        row = when(_rejection_reason().isNull(), array(values)).when(
            is_data, on_malformed
        )
        origin = struct("file", "file_line", "place", "modified").alias(ORIGIN)
        error_details = struct(
            _rejection_reason().alias("reason"), make_valid_utf8(line).alias("raw_text")
        )
        fault = when(col("texts").isNull(), error_details).alias(FAULT)
        value_cols = (
            get("texts", index).alias(name) for index, name in enumerate(positions)
        )
        return lines_df.withColumn("texts", explode(row)).select(
            *value_cols, origin, fault
        )

    def _by_separator(self, build_expr: Callable[[Dialect], Column]) -> Column:
        expr = build_expr(self.dialect)
        for variant in self._variants[1:]:
            expr = when(
                col("separator") == variant.separator, build_expr(variant)
            ).otherwise(expr)
        return expr


def header_fault(names: Sequence[str] = (), width: int | None = None) -> Column:
    """Check a ``CsvFiles.headers`` row against ``names`` and ``width``; return an error or null."""
    missing_names = array_except(lit(list(names)).cast("array<string>"), "header")
    return (
        when(col("has_zero_bytes"), "is binary or UTF-16")
        .when(col("header").isNull(), "has broken quoting in its header")
        .when(
            size(missing_names) > 0,
            concat(lit("lacks "), array_join(missing_names, ", ")),
        )
        .when(size("header") != width, f"must have {width} columns")
    )


def _detect_header_and_separator(
    search: HeaderSearch, dialects: Sequence[Dialect], line: Column
) -> Column:
    """Return a line's best ``header`` and ``separator``, ranked by ``fits``, then column count."""

    def score_candidate(header: Column, index: Column) -> Column:
        return struct(
            search.fits(header).alias("fits"),
            array_size(header).alias("width"),
            (-index).alias("preference"),
            lit([dialect.separator for dialect in dialects])[index].alias("separator"),
            header.alias("header"),
        )

    candidates = array(*(search.respelled(dialect.names(line)) for dialect in dialects))
    return array_max(transform(candidates, score_candidate))


def _is_above_header() -> Column:
    return col("file_line") < col("header_line")


def _rejection_reason() -> Column:
    """Return the reason for rejecting a parsed line, or null if it is valid."""
    field_count_error = format_string(
        "%d fields instead of %d", size("fields"), "width"
    )
    return coalesce(
        "file_fault",
        when(~is_valid_utf8("raw_text"), INVALID_UTF8_REASON)
        .when(_is_above_header(), "figures above the header")
        .when(col("fields").isNull(), "broken quoting")
        .when(size("fields") != col("width"), field_count_error),
    )


def _raise_malformed_line_error() -> Column:
    message = "MALFORMED: line %d of %s has %s: %.200s"
    return raise_error(
        format_string(message, "file_line", "file", _rejection_reason(), "raw_text")
    )


def _merge_multiline_records(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Merge the lines spanned by a multiline quoted field into one record.

    The opening and closing lines both have an odd number of quotes, so such lines are paired in
    order within each file, and only the lines in those spans are shuffled. A pair that does not
    open and close a field is left unmerged and rejected later.
    """
    line = col("raw_text")
    separator = f"[{dialect.separator}]"
    padding = dialect.padding
    n_quotes = octet_length(line) - octet_length(F.replace(line, lit('"')))
    boundaries_df = lines.filter(n_quotes % 2 == 1).select(
        "file",
        "file_line",
        line.rlike(rf'(?:\A|{separator}){padding}"{QUOTED_TEXT_PATTERN}\z').alias(
            "opens"
        ),
        line.rlike(rf'\A{QUOTED_TEXT_PATTERN}"{padding}(?:{separator}|\r?\z)').alias(
            "closes"
        ),
    )
    boundaries_df = materialize_as_table(boundaries_df.filter("opens OR closes"))
    if boundaries_df.isEmpty():
        return lines
    spans_df = (
        with_rank(boundaries_df, [asc("file_line")], "rank", ["file"])
        .groupBy("file", F.expr("(rank + 1) DIV 2"))
        .agg(
            F.min("file_line").alias("first_line"),
            F.max("file_line").alias("last_line"),
            F.expr("min_by(opens, file_line) AND max_by(closes, file_line) AS sound"),
        )
        .filter("sound")
    )
    span_lines_df = materialize_as_table(
        spans_df.selectExpr(
            "file", "first_line", "explode(sequence(first_line, last_line)) file_line"
        )
    )
    sorted_lines_sql = "sort_array(collect_list(struct(file_line, raw_text)))"
    merged_df = (
        lines.join(span_lines_df, ["file", "file_line"])
        .groupBy("file", "first_line")
        .agg(
            *(
                min_by(name, "file_line").alias(name)
                for name in ("file_line", "block", "place")
            ),
            F.expr(rf"array_join({sorted_lines_sql}.raw_text, '\n') AS raw_text"),
        )
    )
    single_line_df = lines.join(span_lines_df, ["file", "file_line"], "left_anti")
    return single_line_df.unionByName(merged_df.drop("first_line"))
