"""Reshaping operators that unpivot wide statistical tables and compute subtotals."""

import re
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline_outer, lit, substr, substring, when

from spendpanel.functions.text import trim_whitespace, strip_parenthetical

_YEAR_HEADER_PATTERN = re.compile(r"[xX]?([0-9]{4})")


def find_year_columns(columns: Sequence[str]) -> dict[int, str]:
    """Map each year, in order, to the first column named like ``2019``, ``X2019`` or `` 2019 ``."""
    year_cols: dict[int, str] = {}
    for name in columns:
        if match := _YEAR_HEADER_PATTERN.fullmatch(name.strip()):
            year_cols.setdefault(int(match[1]), name)
    return dict(sorted(year_cols.items()))


def unpivot_years(
    wide_df: DataFrame, id_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Unpivot year columns to one row per input row and ``fiscal_year``, keeping null values."""
    # Passing ids through the generator evaluates computed ids once per row instead of per cell.
    return wide_df.select(
        _explode_year_cells(_require_year_columns(wide_df), value_col, id_cols)
    )


def aggregate_and_unpivot_years(
    wide_df: DataFrame, key: str, agg_func: Callable[[str], Column], value_col: str
) -> DataFrame:
    """Apply ``agg_func`` to each year column, then unpivot to one row per key and ``fiscal_year``.

    Aggregating before the unpivot shuffles one row per key instead of one per cell, and a
    downstream window over the key needs no extra shuffle.
    """
    year_cols = _require_year_columns(wide_df)
    aggregated = wide_df.groupBy(key).agg(
        *(agg_func(name).alias(name) for name in year_cols.values())
    )
    return aggregated.select(key, _explode_year_cells(year_cols, value_col))


def aggregate_by_year(
    rows: DataFrame,
    keys: Sequence[str],
    years: Collection[int] | None,
    **aggregates: str,
) -> DataFrame:
    """Compute the given SQL aggregate expressions per key and ``fiscal_year``.

    If ``years`` is given, other years are excluded and the aggregation runs in wide format. Rows
    are still combined map-side, and a downstream window over the keys needs no extra shuffle.
    """
    if years is None:
        agg_exprs = (F.expr(expr).alias(name) for name, expr in aggregates.items())
        return rows.groupBy(*keys, "fiscal_year").agg(*agg_exprs)

    def build_year_struct(year: int) -> str:
        named_exprs = {**aggregates, "_n_rows": "count(*)"}.items()
        fields = (
            f"{expr} FILTER (WHERE fiscal_year = {year}) AS {name}"
            for name, expr in named_exprs
        )
        return f"struct({year} AS fiscal_year, {', '.join(fields)})"

    wide_df = rows.groupBy(*keys).agg(
        F.expr(f"array({', '.join(map(build_year_struct, years))}) AS _years")
    )
    return (
        wide_df.select(*keys, inline_outer("_years"))
        .filter("_n_rows > 0")
        .drop("_n_rows")
    )


def _explode_year_cells(
    year_cols: Mapping[int, str], value_col: str, id_cols: Sequence[str] = ()
) -> Column:
    cells = (
        ", ".join([*id_cols, f"{year} AS fiscal_year", f"`{name}` AS `{value_col}`"])
        for year, name in year_cols.items()
    )
    return F.expr(f"inline(array({', '.join(f'struct({cell})' for cell in cells)}))")


def _require_year_columns(wide_df: DataFrame) -> dict[int, str]:
    year_cols = find_year_columns(wide_df.columns)
    if not year_cols:
        raise ValueError(f"no year columns among {wide_df.columns}")
    return year_cols


def split_coded_labels(
    rows: DataFrame,
    label_col: str,
    code_col: str = "mun_code",
    name_col: str = "mun_name",
) -> DataFrame:
    """Split labels like ``0301 Name (note)`` into code and name, dropping the note.

    Rows without a four-digit code, such as subtotals and most footnotes, are filtered out.
    """
    clean_label = strip_parenthetical(label_col)
    return rows.filter(clean_label.rlike("^[0-9]{4}")).withColumns(
        {
            code_col: substring(clean_label, 1, 4),
            name_col: trim_whitespace(substr(clean_label, lit(5))),
        }
    )


def aggregate_grouping_sets(
    rows: DataFrame, grains: Mapping[str, Sequence[str]], *agg_exprs: Column
) -> DataFrame:
    """Aggregate at several named grains; ``grain`` distinguishes subtotals from null keys."""
    keys = list(dict.fromkeys(key for grain in grains.values() for key in grain))
    grain_label = lit(None)
    for name, grain in grains.items():
        grouping_id = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in grain
        )
        grain_label = when(F.grouping_id() == grouping_id, name).otherwise(grain_label)
    grouping_sets = [list(grain) for grain in grains.values()]
    totals = rows.groupingSets(grouping_sets, *keys).agg(
        *agg_exprs, grain_label.alias("grain")
    )
    return totals.select("grain", *totals.columns[:-1])
