"""Arithmetic helpers that preserve nulls and guard against division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, rint, signum, try_divide, when


def nan_as_null(value: Column) -> Column:
    """Replace NaN with null; Spark would otherwise sort it above every number."""
    return nanvl(value, lit(None))


def finite_or_null(value: Column) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return when(F.abs(value) < math.inf, value)


def clamp(value: Column, low: float = 0.0, high: float = 1.0) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value <= low, low).when(value >= high, high).otherwise(value)


def null_as_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return null_as_zero(F.sum(value))


def finite_max(value: Column) -> Column:
    """Aggregate function: return the maximum ignoring NaN, or null if that maximum is infinite."""
    return finite_or_null(F.max(nan_as_null(value)))


def divide_if_positive(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null unless the denominator is above 0."""
    return when(
        denominator > 0,
        try_divide(numerator.cast("double"), denominator.cast("double")),
    )


def growth_rate(value: Column, previous: Column) -> Column:
    """Return the relative change as a fraction, or null unless the previous value is above 0."""
    return divide_if_positive(value, previous) - 1


def rounded_ratio(part: Column, total: Column, places: int = 4) -> Column:
    """Return the exact ratio of two decimals rounded half-even, as a double; null if total is 0.

    Spark's decimal division already rounds, so rounding its result again can be wrong near a tie.
    This uses doubles for unambiguous cases and exact decimal multiplication to resolve near-ties.
    """
    scale = 10**places
    scaled = try_divide(part.cast("double"), total.cast("double")) * scale
    lower_bound = rint(scaled - 0.5)
    midpoint = lower_bound + 0.5
    residual = (
        part * (2 * scale) - (lower_bound * 2 + 1).try_cast("decimal(18,0)") * total
    )
    tie_adjusted = midpoint + signum(residual) * signum(total) / 4
    near_tie = F.abs(scaled - midpoint) <= F.abs(scaled) * 1e-14
    return rint(coalesce(when(near_tie, tie_adjusted), scaled)) / scale + 0.0
