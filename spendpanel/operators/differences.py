"""What changed between two versions of a table, down to the cell."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

from spendpanel.operators.joins import join_on, stack
from spendpanel.runtime import materialize_as_table

CHANGE_COLUMNS = ["change", "n_rows", "column", "value_before", "value_after"]

_CELLS = "array<struct<column: string, value_before: string, value_after: string>>"


def table_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str], tolerance: float = 1e-9
) -> DataFrame:
    """The ``keys`` and the ``CHANGE_COLUMNS`` of every difference, with values as text.

    Equal rows cancel one for one, and null is a value like any other. A key that is left with one
    row on each side is ``changed`` in each differing ``column``. Any other row that is left was
    ``added`` or ``removed``, ``n_rows`` times, and its value is a JSON object of its cells.

    A column that one version lacks is null there. Changed floats must differ by more than the
    ``tolerance``, absolute or relative, as sums vary in their last bits from run to run. Each
    version is read and shuffled once, and copies of a row are combined before the shuffle.
    """
    if not keys or set(keys) - (set(before.columns) & set(after.columns)):
        raise ValueError(
            f"both versions must have the keys {list(keys)}, and at least one"
        )
    names = list(dict.fromkeys([*keys, *after.columns, *before.columns]))
    left = materialize_as_table(_uncancelled(before, after, names, len(keys)))
    surplus = col("surplus")
    cell_names = names[len(keys) :]
    pairs = (
        left.groupBy("key")
        .agg(
            ((F.sum(F.abs(surplus)) == 2) & (F.sum(surplus) == 0)).alias("is_pair"),
            min_by("cells", surplus).alias("old"),
            max_by("cells", surplus).alias("new"),
        )
        .filter("is_pair")
    )
    fields = dict(
        zip(cell_names, left.schema["cells"].dataType.fields[1:], strict=True)
    )
    cells = array(*(_if_changed(name, own, tolerance) for name, own in fields.items()))
    changed = pairs.select("key", inline(array_compact(cells.cast(_CELLS))))
    changed = changed.withColumns(
        {"change": lit("changed"), "n_rows": lit(1).cast("long")}
    )

    named = (col("cells")[own.name].alias(name) for name, own in fields.items())
    whole = to_json(struct(*named))
    unpaired = join_on(left, pairs.select("key"), ["key"], "left_anti").select(
        "key",
        when(surplus > 0, "added").otherwise("removed").alias("change"),
        F.abs(surplus).alias("n_rows"),
        when(surplus < 0, whole).alias("value_before"),
        when(surplus > 0, whole).alias("value_after"),
    )
    return (
        stack([changed, unpaired])
        .select("key.*", *CHANGE_COLUMNS)
        .toDF(*keys, *CHANGE_COLUMNS)
    )


def _uncancelled(
    before: DataFrame, after: DataFrame, names: list[str], n_keys: int
) -> DataFrame:
    """Each distinct ``key`` and ``cells`` with its ``surplus`` of later over earlier copies.

    Columns go by their places, so that none can clash. The cells start with a filler, because a
    table may have nothing but keys and Parquet cannot hold an empty struct.
    """
    places = {name: f"c{place}" for place, name in enumerate(names)}
    signed = stack(
        rows.toDF(*map(places.get, rows.columns)).withColumn("sign", lit(sign))
        for rows, sign in ((before, -1), (after, 1))
    )
    columns = list(places.values())
    key = struct(*columns[:n_keys])
    cells = struct(lit(0), *columns[n_keys:])
    summed = (
        signed.groupBy(*columns)
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus != 0")
    )
    return summed.select(key.alias("key"), cells.alias("cells"), "surplus")


def _if_changed(name: str, cell: StructField, tolerance: float) -> Column:
    old = col("old")[cell.name]
    new = col("new")[cell.name]
    is_same = old.eqNullSafe(new)
    if isinstance(cell.dataType, DoubleType | FloatType):
        scale = greatest(least(F.abs(old), F.abs(new)), lit(1.0))
        is_same |= coalesce(F.abs(new - old) / scale <= tolerance, lit(False))
    return when(~is_same, struct(lit(name), old.cast("string"), new.cast("string")))
