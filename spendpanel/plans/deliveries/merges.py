"""Merge delivered corrections into stored tables.

Both merges track the latest file id per key in a version table, and compare only the new files
against it. Merges are therefore idempotent and order-independent, and each reads and writes only
the affected partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from spendpanel.functions.numbers import parse_european_number
from spendpanel.operators.joins import null_safe_join
from spendpanel.operators.reshape import split_coded_labels
from spendpanel.plans.covariates.costs import CELL_KEY, build_cost_features, cost_cells
from spendpanel.plans.deliveries.loads import (
    COST_DELIVERY,
    LEDGER_DELIVERY,
    load_files,
    read_rows_for_files,
)
from spendpanel.plans.market.ledger import (
    MARKET_KEY,
    filter_market_lines,
    read_staffing_sales,
    aggregate_supplier_sales,
)
from spendpanel.plans.market.shares import compute_market_shares
from spendpanel.runtime import materialize
from spendpanel.sources.maintained import MaintainedTable
from spendpanel.sources.store import Store
from spendpanel.sources.tables import COST_FILES, LEDGER_FILES


def restate_market_shares(store: Store, files: DataFrame) -> DataFrame:
    """Apply ledger files to the maintained ``ledger_market_share`` table, and return that table.

    The latest file containing a municipality-year replaces all of its rows, even if that leaves it
    without suppliers. All replacements are one atomic write, so a failure leaves no partial update.
    """
    delivered_rows = read_rows_for_files(
        files, load_files(store, LEDGER_DELIVERY, files)
    )
    updates = (
        delivered_rows.dropna(subset=MARKET_KEY)
        .groupBy(*MARKET_KEY)
        .agg(F.max("file_id").alias("file_id"))
    )
    latest = _upsert_latest_versions(
        store.maintained("restating_files", MARKET_KEY), updates, MARKET_KEY
    )
    latest_lines = null_safe_join(
        delivered_rows, latest, [*MARKET_KEY, "file_id"], "left_semi"
    )
    shares = compute_market_shares(
        aggregate_supplier_sales(filter_market_lines(latest_lines))
    )
    table = store.maintained("ledger_market_share", MARKET_KEY)
    table.upsert(shares.withColumn("restated", lit(True)), latest.select(*MARKET_KEY))
    return table.read().fillna({"restated": False})


def store_cost_tables(store: Store, cells: DataFrame) -> None:
    """Write the baseline cells and features that ``apply_cost_revisions`` later updates."""
    stored_cells = store.maintained("cost_cells", ["mun_name"]).replace(cells).read()
    store.maintained("cost_features", ["mun_name"]).replace(
        build_cost_features(stored_cells)
    )


def get_latest_revisions(delivered_rows: DataFrame) -> DataFrame:
    """Return the latest parseable ``cost`` and its ``file_id`` for each code, name and year."""
    revisions = split_coded_labels(delivered_rows, "label").withColumn(
        "cost", parse_european_number("cell")
    )
    return (
        revisions.filter("cost IS NOT NULL")
        .groupBy(*CELL_KEY)
        .agg(F.max(struct("file_id", "file_line", "cost")).alias("last"))
        .select(*CELL_KEY, "last.file_id", "last.cost")
    )


def apply_cost_revisions(store: Store, files: DataFrame) -> DataFrame:
    """Apply cost files to the maintained ``cost_cells``, and return the updated ``cost_features``.

    The latest parseable value for each code, name and year is kept. All years of a revised name
    are recomputed, because lags and volatility depend on earlier years.
    """
    updates = get_latest_revisions(
        read_rows_for_files(files, load_files(store, COST_DELIVERY, files))
    )
    latest = _upsert_latest_versions(
        store.maintained("revising_files", CELL_KEY), updates, CELL_KEY
    )
    cells = store.maintained("cost_cells")
    features = store.maintained("cost_features")
    cells.upsert(
        latest.drop("file_id").withColumn("revised", lit(True)), latest[CELL_KEY]
    )
    affected_names = latest.select("mun_name").distinct()
    recomputed = build_cost_features(
        cells.read(affected_names), revised="bool_or(revised)"
    )
    return features.upsert(recomputed, affected_names).read().fillna({"revised": False})


def _upsert_latest_versions(
    version_table: MaintainedTable, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop stale updates, upsert the rest's file ids into ``version_table``, and return them.

    Only a strictly later file makes an update stale, so an interrupted delivery can be reapplied.
    """
    updates = materialize(updates)
    if version_table.exists():
        current = version_table.read(updates.select(*keys)).withColumnRenamed(
            "file_id", "held_by"
        )
        stale_keys = (
            null_safe_join(updates, current, keys)
            .filter("held_by > file_id")
            .select(*keys)
        )
        updates = materialize(null_safe_join(updates, stale_keys, keys, "left_anti"))
    version_table.upsert(updates.select(*keys, "file_id"), updates.select(*keys))
    return updates


def market_share_restatement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restate market shares using the municipalities' corrected ledgers.

    The baseline ledger shares are written first, then the files are merged into them. ``restated``
    flags the rows that come from a file.
    """
    files = LEDGER_FILES.read(spark, data_dir)
    store = Store(spark, out_dir)
    shares = compute_market_shares(read_staffing_sales(spark, data_dir))
    store.maintained("ledger_market_share", MARKET_KEY).replace(shares)
    return restate_market_shares(store, files)


def cost_revision_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the cost features with the delivered revisions.

    The published cells and features are written first, then the files are merged into them.
    ``revised`` flags the years whose own cost was revised.
    """
    files = COST_FILES.read(spark, data_dir)
    store = Store(spark, out_dir)
    store_cost_tables(store, cost_cells(spark, data_dir))
    return apply_cost_revisions(store, files)
