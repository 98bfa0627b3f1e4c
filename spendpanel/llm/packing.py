"""Bin-pack token pieces into as few training sequences as possible, without splitting any piece.

Spark computes a histogram of piece lengths, and ``packing_plan`` turns it into sequence layouts.
Each piece is then assigned to a slot by its rank among pieces of the same length.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from spendpanel.llm.corpus import broadcast_if_small
from spendpanel.llm.packing_plan import plan_layouts
from spendpanel.runtime import materialize_as_table, create_report_df

_SLOT_SCHEMA = """_length long, _first_rank long, _end_rank long, _each long, _first_sequence long,
    _first_offset long, from_pattern boolean"""


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, based on its ``length``.

    A sequence's pieces are contiguous from offset 0 and total at most ``capacity`` tokens.
    ``from_pattern`` is true if the sequence follows a fitted pattern and false if it holds
    leftovers. Existing columns with these three names are replaced, and all others are preserved.
    Duplicate rows are packed separately, and empty input gives no rows.

    Raises ValueError if a length is null or outside the range 1 to ``capacity``.
    """
    input_df = pieces.drop("sequence_id", "offset", "from_pattern")
    rows_df = input_df.select(struct("*").alias("row"), col("length").cast("long"))
    indexed_df = rows_df.sortWithinPartitions("length").withColumns(
        {"part": spark_partition_id(), "place": monotonically_increasing_id()}
    )
    materialized_df = materialize_as_table(indexed_df)

    # Derive ranks from per-partition counts so the most common length never lands in a single task.
    counts_df = materialized_df.groupBy("length", "part").agg(
        F.count("*").alias("n"), F.max("place").alias("to")
    )
    running_count = F.sum("n").over(Window.partitionBy("length").orderBy("part"))
    counts_df = broadcast_if_small(
        counts_df.withColumn("shift", running_count - col("to") - 1)
    )
    slots_df = create_report_df(
        pieces.sparkSession,
        _slots(_length_histogram(counts_df, capacity)),
        _SLOT_SCHEMA,
    )

    ranked_df = materialized_df.join(counts_df, ["length", "part"]).withColumn(
        "rank", expr("place + shift")
    )
    join_condition = expr(
        "length = _length AND rank >= _first_rank AND rank < _end_rank"
    )
    return ranked_df.join(broadcast(slots_df), join_condition).selectExpr(
        "row.*",
        "_first_sequence + (rank - _first_rank) DIV _each AS sequence_id",
        "_first_offset + (rank - _first_rank) % _each * length AS offset",
        "from_pattern",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids``, ``doc_ids`` and ``offsets``.

    A sequence has at most as many pieces as tokens, so the collected lists stay small.
    """
    sorted_pieces = expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, more) -> concat(joined, more)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _length_histogram(counts_df: DataFrame, capacity: int) -> np.ndarray:
    length_bin = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in counts_df.groupBy(length_bin).sum("n").collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram


def _slots(histogram: np.ndarray) -> Iterator[tuple]:
    """Yield a slot row with the assigned rank range for each run of equal lengths in each layout.

    The row count is bounded by the capacity alone: tens of thousands for a capacity of 2048.
    """
    next_rank = [0] * len(histogram)
    next_sequence_id = 0
    for layouts, from_pattern in zip(
        plan_layouts(histogram), (True, False), strict=True
    ):
        for runs, n_sequences in layouts:
            offset = 0
            for length, n_pieces in runs:
                first_rank = next_rank[length]
                next_rank[length] += n_sequences * n_pieces
                yield length, first_rank, next_rank[
                    length
                ], n_pieces, next_sequence_id, offset, from_pattern
                offset += length * n_pieces
            next_sequence_id += n_sequences
