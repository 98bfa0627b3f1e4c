"""Validate CSV files in full, reporting every problem instead of failing fast.

Large deliveries invariably contain malformed lines, and a strict read reports only the first.
Validation parses each line once, separates out the invalid ones and summarizes each file, so a
single run tells the sender everything that needs fixing.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    lit,
    size,
    struct,
    when,
)

from spendpanel.runtime import materialize_as_table
from spendpanel.sources.csv_files import FAULT, ORIGIN, CsvFiles

UNREADABLE_NUMBER = "unreadable number"

_PROBLEMS = "_problems"
_IS_REJECTED = "_is_rejected"


class Layout(NamedTuple):
    """The columns to select, as passed to ``CsvFiles.read``, and parsers for the numeric ones."""

    positions: Mapping[str, Column] | Sequence[str]
    numbers: Mapping[str, Callable[[Column], Column]]
    has_footnotes: bool = False

    def typed(self) -> dict[str, Column]:
        """Return the parsed numeric columns by name. Missing or unparseable values become null."""
        return {name: parser(col(name)) for name, parser in self.numbers.items()}


class ValidationResult(NamedTuple):
    """The accepted lines as typed ``rows``, plus two validation reports.

    ``problems`` lists the ``file``, ``file_line``, ``column``, ``problem`` and ``text`` of each
    value nulled by a failed numeric parse, and of each rejected line (with a null ``column``).
    ``account`` has each ``file``'s ``encoding``, ``header_fault``, ``n_lines``, ``n_rejected`` and
    ``n_unreadable`` values. Line counts exclude headers, blank lines and footnotes.
    """

    rows: DataFrame
    problems: DataFrame
    account: DataFrame


def validate_files(
    files: CsvFiles, layout: Layout, header_fault: Column
) -> ValidationResult:
    """Validate files against a layout. A non-null ``header_fault`` rejects all lines of a file."""
    lines_df = files.read_leniently(
        layout.positions, layout.has_footnotes, header_fault
    )
    fault, numeric_cols = col(FAULT), layout.typed()
    problem_exprs = [
        when(
            fault.isNotNull(),
            _build_problem_struct(None, fault["reason"], fault["raw_text"]),
        )
    ]
    for name, parsed_value in numeric_cols.items():
        is_unparseable = col(name).isNotNull() & parsed_value.isNull()
        problem_exprs.append(
            when(
                is_unparseable,
                _build_problem_struct(name, lit(UNREADABLE_NUMBER), col(name)),
            )
        )
    validation_cols = {
        _PROBLEMS: array_compact(array(*problem_exprs)),
        _IS_REJECTED: fault.isNotNull(),
    }
    validated_df = materialize_as_table(
        lines_df.withColumns(numeric_cols | validation_cols).drop(FAULT)
    )

    counts_df = validated_df.groupBy(col(ORIGIN)["file"].alias("file")).agg(
        count("*").alias("n_lines"),
        count_if(_IS_REJECTED).alias("n_rejected"),
        (F.sum(size(_PROBLEMS)) - count_if(_IS_REJECTED)).alias("n_unreadable"),
    )
    file_metadata_df = files.headers.select(
        "file", "encoding", header_fault.alias("header_fault")
    )
    return ValidationResult(
        rows=validated_df.filter(~col(_IS_REJECTED)).drop(*validation_cols),
        problems=validated_df.select(
            f"{ORIGIN}.file", f"{ORIGIN}.file_line", inline(_PROBLEMS)
        ),
        account=file_metadata_df.join(counts_df, "file", "left").fillna(0),
    )


def _build_problem_struct(column: str | None, problem: Column, text: Column) -> Column:
    column_name = lit(column).cast("string")
    return struct(
        column_name.alias("column"), problem.alias("problem"), text.alias("text")
    )
