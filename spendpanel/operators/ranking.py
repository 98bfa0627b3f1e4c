"""Deduplication, ranks, running sums and quantiles for groups that may not fit in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from spendpanel.operators.joins import null_safe_join
from spendpanel.runtime import materialize

_SLICE_KEY = ["_group", "_slice"]


def keep_first(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_col``.

    ``order_col`` must be unique within a key. Using an aggregation removes duplicates before the
    shuffle, even for heavily skewed keys.
    """
    value_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(min_by(name, order_col).alias(name) for name in value_cols)
    )


def keep_last(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Like ``keep_first``, but keep the row with the highest ``order_col``."""
    value_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(max_by(name, order_col).alias(name) for name in value_cols)
    )


def with_rank(
    df: DataFrame,
    order_by: Sequence[Column],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number in the given sort order, globally or ``within`` groups.

    The sort key should be unique: tied rows are numbered arbitrarily and sorted in a single task.
    """
    return _rank_across_slices(df, order_by, within).select(
        *df.columns, col("_rank").alias(output_col)
    )


def with_rank_and_size(
    df: DataFrame,
    order_by: Sequence[Column | str],
    rank_col: str,
    size_col: str,
    within: Sequence[str],
) -> DataFrame:
    """Like ``with_rank``, but also add the row count of each group."""
    output_exprs = col("_rank").alias(rank_col), col("_group_size").alias(size_col)
    return _rank_across_slices(df, order_by, within).select(*df.columns, *output_exprs)


def with_running_sum(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive running sum of ``value_col``. The sort order must have no ties.

    Each window covers only one slice of the sorted rows, or the per-slice totals.
    """
    sorted_df = _sort_into_slices(df, order_by, within)
    slice_totals = sorted_df.groupBy(*_SLICE_KEY).agg(F.sum(value_col).alias("total"))
    preceding_sum = F.sum("total").over(
        Window.partitionBy("_group").orderBy("_slice")
    ) - col("total")
    local_sum = F.sum(value_col).over(Window.partitionBy(*_SLICE_KEY).orderBy("_place"))
    joined = sorted_df.join(
        slice_totals.select(*_SLICE_KEY, preceding_sum.alias("_earlier")), _SLICE_KEY
    )
    return joined.select(*df.columns, (col("_earlier") + local_sum).alias(output_col))


def compute_exact_quantiles(
    df: DataFrame, within: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per group, one column per quantile.

    Spark's ``percentile`` collects all of a group's values in one task. This ranks them across
    tasks and interpolates between the two values around each target rank. A hash of the other
    columns of ``df`` breaks ties, so the sort can spread even a skewed value over several tasks.
    """
    tiebreaker = xxhash64(
        lit(0), *(name for name in df.columns if name != value_col)
    ).alias("_tie")
    values = df.select(*within, col(value_col).alias("_value"), tiebreaker).filter(
        "_value IS NOT NULL"
    )
    agg_exprs = []
    for name, probability in quantiles.items():
        position = f"1 + {probability}D * (_group_size - 1)"
        lower = f"max(_value) FILTER (WHERE _rank = floor({position}))"
        upper = f"max(_value) FILTER (WHERE _rank = ceil({position}))"
        fraction = f"max({position} - floor({position}))"
        agg_exprs.append(
            expr(f"{lower} + {fraction} * ({upper} - {lower})").alias(name)
        )
    return (
        _rank_across_slices(values, ["_value", "_tie"], within)
        .groupBy(*within)
        .agg(*agg_exprs)
    )


def _sort_into_slices(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str]
) -> DataFrame:
    """Sort globally, splitting each ``_group`` into one ``_slice`` per partition.

    The result is checkpointed because range partition boundaries are sampled and would change on
    recomputation.
    """
    return materialize(
        df.orderBy(*within, *order_by).withColumns(
            {
                "_group": struct(*within) if within else lit(0),
                "_slice": spark_partition_id(),
                "_place": monotonically_increasing_id(),
            }
        )
    )


def _rank_across_slices(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str]
) -> DataFrame:
    """Add ``_rank`` and ``_group_size``.

    A row's rank is its position within its slice plus the sizes of the preceding slices, so
    windows run only over the per-slice counts.
    """
    sorted_df = _sort_into_slices(df, order_by, within)
    slice_stats = sorted_df.groupBy(*_SLICE_KEY).agg(
        count("*").alias("size"), F.max("_place").alias("last_place")
    )
    group_window = Window.partitionBy("_group")
    offsets = slice_stats.select(
        "_group",
        "_slice",
        (F.sum("size").over(group_window.orderBy("_slice")) - col("last_place")).alias(
            "_offset"
        ),
        F.sum("size").over(group_window).alias("_group_size"),
    )
    return null_safe_join(sorted_df, offsets, _SLICE_KEY, "left").withColumn(
        "_rank", col("_place") + col("_offset")
    )
