"""Ridge regression on two crossed factors, with one effect per factor level.

Vectors are DataFrames of ``(id, pieces, value)`` with one row per level. ``pieces`` is the number
of salt buckets for the level's matrix entries, which spreads skewed levels across tasks.
"""

import logging
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    monotonically_increasing_id,
    sqrt,
    struct,
)

from spendpanel.operators.joins import null_safe_join, union_by_name
from spendpanel.runtime import materialize, repartition_for_parallelism

log = logging.getLogger(__name__)

MAX_STEPS = 500
# Convergence threshold for the relative residual norm of the normal equations.
TOLERANCE = 1e-10
# A vector with this many levels takes about 50 MB when broadcast; larger ones are shuffled.
MAX_BROADCAST_LEVELS = 1_000_000
ENTRIES_PER_PIECE = 250_000

_LEVEL_KEY = ("id", "pieces")


def fit_two_way_effects(
    rows: DataFrame,
    first_col: str,
    second_col: str,
    response: str,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit two-way effects to the centred response and return ``(side, name, n_rows, effect)``.

    The effects minimise the sum of squared errors plus an L2 term weighted by ``penalty``. With
    each effect scaled by the square root of its level's penalised row count, the normal equations
    are ``a + W b = f`` and ``W'a + b = g``. Eliminating ``a`` gives ``(I - W'W) b = g - W'f``,
    which is solved by conjugate gradient. Each iteration collects only two dot products.
    """
    grouped = rows.groupBy(first_col, second_col)
    cells = materialize(
        grouped.agg(count("*").alias("n_rows"), F.sum(response).alias("total"))
    )
    levels = materialize(
        cells.unpivot(["n_rows", "total"], [first_col, second_col], "side", "name")
        .groupBy("side", "name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("total").alias("total"),
            sqrt(F.sum("n_rows") + penalty).alias("scale"),
            ceil(count("*") / ENTRIES_PER_PIECE).alias("pieces"),
        )
        .withColumn("id", monotonically_increasing_id())
    )
    n_levels, mean = levels.selectExpr("count(*)", "sum(total) / sum(n_rows)").first()
    first_levels, second_levels = (
        levels.filter(col("side") == side) for side in (first_col, second_col)
    )
    centred = ((col("total") - col("n_rows") * mean) / col("scale")).alias("value")
    f = first_levels.select(*_LEVEL_KEY, centred)
    g = second_levels.select(*_LEVEL_KEY, centred)

    entries = _build_scaled_entries(cells, first_levels, second_levels)
    use_broadcast = n_levels <= MAX_BROADCAST_LEVELS
    with (
        closing(_SparseMatrix(entries, "first", "second", use_broadcast)) as w,
        closing(
            _SparseMatrix(entries, "second", "first", use_broadcast)
        ) as w_transposed,
    ):
        b = _solve_conjugate_gradient(
            lambda vector: w_transposed.terms(_sum_by_level(w.terms(vector))),
            right_side=materialize(_subtract_terms(g, w_transposed.terms(f))),
        )
        effects = materialize(b.union(_subtract_terms(f, w.terms(b))))
    return levels.join(effects, "id").selectExpr(
        "side", "name", "n_rows", "value / scale AS effect"
    )


def _build_scaled_entries(
    cells: DataFrame, first_levels: DataFrame, second_levels: DataFrame
) -> DataFrame:
    """Return the non-zero entries of ``W``, keyed by the levels of both factors."""
    entries = cells.toDF("first_name", "second_name", "weight", "total")
    for side, levels in (("first", first_levels), ("second", second_levels)):
        level_lookup = levels.select("name", struct(*_LEVEL_KEY), "scale").toDF(
            f"{side}_name", side, "scale"
        )
        entries = null_safe_join(entries, level_lookup, [f"{side}_name"], "left")
        entries = entries.withColumn("weight", col("weight") / col("scale")).drop(
            "scale"
        )
    return materialize(entries.select("first", "second", "weight"))


class _SparseMatrix:
    """A cached sparse matrix that can be multiplied repeatedly without reshuffling its entries.

    Small vectors are broadcast. For large ones, the entries are partitioned by column up front.
    """

    def __init__(self, entries: DataFrame, row: str, column: str, use_broadcast: bool):
        self._broadcast = use_broadcast
        entries = entries.selectExpr(
            f"{row}.*",
            f"{column}.id AS source",
            f"pmod(xxhash64({row}.id), {column}.pieces) AS piece",
            "weight",
        )
        if not use_broadcast:
            entries = repartition_for_parallelism(
                entries, "source", "piece"
            ).sortWithinPartitions("source", "piece")
        self._entries = entries.persist()

    def terms(self, vector: DataFrame) -> DataFrame:
        """Return the terms of the matrix-vector product, which the caller must sum per level."""
        if self._broadcast:
            factors = vector.selectExpr("id AS source", "value")
            joined = self._entries.join(broadcast(factors), "source")
        else:
            salt_expr = "explode(sequence(0, pieces - 1)) AS piece"
            factors = vector.selectExpr("id AS source", salt_expr, "value")
            joined = self._entries.join(factors.hint("merge"), ["source", "piece"])
        return joined.selectExpr(*_LEVEL_KEY, "weight * value AS value")

    def close(self) -> None:
        """Unpersist the cached entries."""
        self._entries.unpersist()


def _sum_by_level(terms: DataFrame) -> DataFrame:
    return terms.groupBy(*_LEVEL_KEY).agg(F.sum("value").alias("value"))


def _subtract_terms(vector: DataFrame, terms: DataFrame) -> DataFrame:
    return _sum_by_level(vector.union(terms.withColumn("value", -col("value"))))


def _solve_conjugate_gradient(
    matvec: Callable[[DataFrame], DataFrame], right_side: DataFrame
) -> DataFrame:
    """Solve ``x - matvec(x) = right_side`` with the single-reduction Chronopoulos-Gear variant.

    ``image`` and ``direction_image`` hold the left-hand operator applied to the residual and the
    search direction, respectively.
    """
    state_cols = ("residual", "solution", "direction", "direction_image")
    state = right_side.selectExpr("*", "0D", "0D", "0D").toDF(*_LEVEL_KEY, *state_cols)
    agg_exprs = [F.sum(name).alias(name) for name in state_cols]
    agg_exprs.append(expr("sum(residual) - sum(value) AS image"))
    threshold = previous_norm_sq = alpha = None
    for _ in range(MAX_STEPS):
        terms = matvec(state.selectExpr(*_LEVEL_KEY, "residual AS value"))
        state = materialize(
            union_by_name([state, terms]).groupBy(*_LEVEL_KEY).agg(*agg_exprs)
        )
        dot_products = state.selectExpr(
            "sum(residual * residual)", "sum(residual * image)"
        )
        norm_sq, curvature = dot_products.first()
        if not norm_sq or (threshold and norm_sq <= threshold):
            break
        if threshold is None:
            threshold = norm_sq * TOLERANCE**2
            beta = 0.0
            alpha = norm_sq / curvature
        else:
            beta = norm_sq / previous_norm_sq
            alpha = norm_sq / (curvature - beta * norm_sq / alpha)
        previous_norm_sq = norm_sq
        direction = f"(residual + {beta!r}D * direction)"
        direction_image = f"(image + {beta!r}D * direction_image)"
        state = state.selectExpr(
            *_LEVEL_KEY,
            f"residual - {alpha!r}D * {direction_image} AS residual",
            f"solution + {alpha!r}D * {direction} AS solution",
            f"{direction} AS direction",
            f"{direction_image} AS direction_image",
        )
    else:
        log.warning("the two-way effects have not converged after %d steps", MAX_STEPS)
    return state.selectExpr(*_LEVEL_KEY, "solution AS value")
