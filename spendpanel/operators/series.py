"""Time series operators for period-over-period comparisons.

The input has one row per key and period, so a window partition holds at most one row per period,
regardless of the key's underlying data volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, stddev_samp, when


def history(*keys: str, time: str = "fiscal_year") -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``time``."""
    return Window.partitionBy(*keys).orderBy(time)


def lag_one_period(
    value: Column | str, window: WindowSpec, time: str = "fiscal_year"
) -> Column:
    """Return the value exactly one period earlier. Unlike ``lag``, this is null after a gap."""
    return when(lag(time).over(window) + 1 == col(time), lag(value).over(window))


def rolling_stddev(value: Column | str, window: WindowSpec, window_size: int) -> Column:
    """Return the sample standard deviation of the last ``window_size`` rows, or null if fewer."""
    stddev = stddev_samp(value).over(window.rowsBetween(1 - window_size, 0))
    return when(F.row_number().over(window) >= window_size, stddev)


def align_previous_period(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    time: str = "fiscal_year",
) -> DataFrame:
    """Align each key's values with those of the previous period, including entries and exits.

    This is equivalent to a full outer self-join offset by one period, in a single shuffle. The
    result has the keys, the period, ``present``, and each value as ``v`` and ``previous_v``, null
    where that period has no row. Rows with a null period are dropped.
    """
    window = history(*keys, time=time)
    has_next_period = lead(time).over(window) - 1 == col(time)
    lagged = df.filter(col(time).isNotNull()).select(
        *keys,
        time,
        *value_cols,
        *(
            lag_one_period(name, window, time).alias(f"previous_{name}")
            for name in value_cols
        ),
        has_next_period.alias("_continues"),
    )
    # If the key has no row in the next period, emit an exit row there with present = false.
    presence_flags = expr("explode(IF(_continues, array(true), array(true, false)))")
    aligned = lagged.withColumn("present", presence_flags).selectExpr(
        *keys,
        f"IF(present, {time}, try_add({time}, 1)) AS {time}",
        "present",
        *(f"IF(present, {name}, NULL) AS {name}" for name in value_cols),
        *(
            f"IF(present, previous_{name}, {name}) AS previous_{name}"
            for name in value_cols
        ),
    )
    return aligned.filter(col(time).isNotNull())


def with_streak_id(
    df: DataFrame, keys: Sequence[str], output_col: str, time: str = "fiscal_year"
) -> DataFrame:
    """Add an id for each run of consecutive periods within a key (gaps and islands)."""
    row_number = F.row_number().over(history(*keys, time=time))
    return df.withColumn(output_col, col(time).cast("bigint") - row_number)
