"""A ``foreachBatch`` sink that merges each micro-batch into stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendpanel.sources.store import Store


def start_merge_query(
    stream: DataFrame,
    store: Store,
    name: str,
    merge_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``merge_batch`` per micro-batch, checkpointing under the store root.

    If ``every`` is a trigger interval, such as ``"5 minutes"``, the query runs until stopped.
    Otherwise it processes all available data and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(merge_batch)
        .option("checkpointLocation", f"{store.root}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )
