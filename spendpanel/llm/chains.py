"""Traverse chains of any length by pointer jumping, so no single task scans a whole chain."""

from pyspark.sql import DataFrame

from spendpanel.runtime import materialize_as_table


def find_reachable(starts: DataFrame, pointers: DataFrame) -> DataFrame:
    """Return all positions reachable from ``starts`` via ``pointers``, including the starts.

    ``starts`` has a non-null chain id and a position. ``pointers`` adds a later target position as
    its third column. Each iteration doubles both the visited length of a chain and the distance
    that each pointer spans.
    """
    key_cols = ["chain", "place"]
    reached = starts.toDF(*key_cols)
    pointers = pointers.toDF(*key_cols, "target")
    candidates = (
        pointers.select("chain", "target").toDF(*key_cols).union(reached).distinct()
    )
    pointers = pointers.join(candidates, key_cols, "left_semi")
    while not (pointers := materialize_as_table(pointers)).isEmpty():
        newly_reached = reached.join(pointers, key_cols).select("chain", "target")
        reached = materialize_as_table(reached.union(newly_reached))
        two_hop = pointers.join(
            pointers.toDF("chain", "target", "further"), ["chain", "target"]
        )
        pointers = two_hop.selectExpr(*key_cols, "further AS target")
    return reached.toDF(*starts.columns)
