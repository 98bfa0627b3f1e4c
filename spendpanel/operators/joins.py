"""Null-safe and skew-tolerant joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, struct, xxhash64

from spendpanel.runtime import repartition_for_parallelism


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null-safe equality, keeping the left side's key columns.

    Spark shuffles a null-safe join on derived keys, so the join gets its own exchanges and does
    not share them with an adjacent aggregation. Adaptive query execution only splits skewed
    partitions for joins with that plan shape, so use this join wherever a key may be skewed.
    Two consecutive joins on the same keys do share an exchange and should be merged into one.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), F.expr(condition), how)
    return joined.drop(*right_aliases.values())


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Inner-join keys skewed on both sides by salting each into a grid of tiles across tasks.

    Both inputs must have an ``n_tiles`` column with the key's number of tiles per grid dimension.
    Rows are salted by id hash along one dimension and replicated along the other.
    """
    tile_cols = [*keys, "_row", "_column"]
    all_salts = F.expr("explode(sequence(0L, n_tiles - 1))")

    def assign_tiles(
        rows: DataFrame, id_col: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        salted = rows.withColumn(
            salt_col, pmod(xxhash64(id_col), "n_tiles")
        ).withColumn(replica_col, all_salts)
        return repartition_for_parallelism(
            salted.withColumn("_tile", struct(*tile_cols)).drop("n_tiles", *tile_cols),
            "_tile",
        )

    left_tiled = assign_tiles(left, left_id, "_row", "_column")
    right_tiled = assign_tiles(right, right_id, "_column", "_row")
    joined = left_tiled.join(right_tiled.hint("merge"), "_tile")
    return joined.withColumns({key: col("_tile")[key] for key in keys}).drop("_tile")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates as columns on every row.

    A window would process each group in a single task. This aggregates map-side and joins the
    result back, so it scales to groups of any size.
    """
    aggregated = rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return null_safe_join(rows, aggregated, keys, "left")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Grouping the result gives a full outer join of any number of tables in a single shuffle.
    """
    return reduce(lambda rows, df: rows.unionByName(df, allowMissingColumns=True), dfs)
