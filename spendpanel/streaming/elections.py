"""Incrementally update seats by bloc as election result files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendpanel.operators.ranking import keep_last
from spendpanel.plans.deliveries.loads import check_election_files, election_rows
from spendpanel.plans.elections.blocs import (
    NATIONAL_BLOCS,
    Blocs,
    aggregate_seats_by_bloc,
)
from spendpanel.runtime import materialize
from spendpanel.sources.delivered import select_rejected_lines
from spendpanel.sources.store import Store
from spendpanel.streaming.sink import start_merge_query


def maintain_majorities(
    files: DataFrame,
    store: Store,
    every: str | None = None,
    blocs: Blocs = NATIONAL_BLOCS,
) -> StreamingQuery:
    """Upsert each council's seat counts from the latest file that includes it.

    A council with no seats in its latest file is still stored, so that a late-arriving older file
    cannot restore stale counts. Rejected lines are appended to ``election_quarantine``.
    """
    table = store.maintained("election_seats", ["kommunenavn"])

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = check_election_files(batch_df)
        store.maintained("election_quarantine").append(
            select_rejected_lines(lines), batch_id
        )
        council_results = election_rows(lines).filter("kommunenavn IS NOT NULL")
        seats = materialize(
            aggregate_seats_by_bloc(council_results, ["kommunenavn", "file_id"], blocs)
        )
        councils = seats.select("kommunenavn").distinct()
        if table.exists():
            seats = table.read(councils).unionByName(seats)
        table.upsert(keep_last(seats, ["kommunenavn"], "file_id"), councils, batch_id)

    return start_merge_query(files, store, "election_majority", merge_batch, every)


def read_current_majorities(store: Store) -> DataFrame:
    """Read the latest output of ``maintain_majorities``, excluding councils with no seats."""
    councils = store.maintained("election_seats").read()
    return councils.filter("left_seats + right_seats + other_seats > 0")
