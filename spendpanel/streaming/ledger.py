"""Streaming ledger jobs: market shares, daily arrivals and duplicate detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct, xxhash64
from pyspark.sql.streaming import StreamingQuery

from spendpanel.functions.arithmetic import sum_or_zero
from spendpanel.functions.text import fingerprint
from spendpanel.operators.joins import null_safe_join, union_by_name
from spendpanel.plans.market.ledger import (
    MARKET_KEY,
    amount_in_market,
    is_in_market,
    cast_decimals_to_double,
    aggregate_supplier_sales,
    with_amount,
)
from spendpanel.plans.market.shares import with_market_share
from spendpanel.runtime import RollingCheckpoint, materialize
from spendpanel.sources.store import Store
from spendpanel.sources.tables import LEDGER_SOURCE_COLUMNS
from spendpanel.streaming.sink import start_merge_query

# Each ``mark`` is a 64-bit hash, so broadcasting this many takes about 100 MB.
MAX_BROADCAST_MARKS = 2_000_000

# A fixed type stops the precision of running sums from widening with each merge.
_RUNNING_SUM_TYPE = "decimal(38,2)"
_DAY_KEY = ["received_day", "fiscal_year"]
# Duplicates share a fiscal year, so a batch only needs the fingerprints for its own years.
_CONTENT_KEY = ["fiscal_year", "fingerprint"]


def maintain_market_shares(
    ledger: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Merge incoming lines into the stored market shares, reading only the affected partitions.

    A batch replayed after a restart is not counted twice. The source must deliver each ``line_no``
    exactly once; a re-sent line has its own ``line_no`` and is counted again.
    """
    table = store.maintained("running_market_share", MARKET_KEY)

    def select_amounts(sales: DataFrame) -> DataFrame:
        return sales.selectExpr(
            "supplier", *MARKET_KEY, f"CAST(revenue AS {_RUNNING_SUM_TYPE}) AS amount"
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        amounts = materialize(
            select_amounts(aggregate_supplier_sales(with_amount(batch_df)))
        )
        markets = amounts.select(*MARKET_KEY).distinct()
        if table.exists():
            amounts = amounts.union(select_amounts(table.read(markets)))
        table.upsert(
            with_market_share(aggregate_supplier_sales(amounts)), markets, batch_id
        )

    lines = ledger.filter(is_in_market()).select("supplier", *MARKET_KEY, "revenue")
    return start_merge_query(lines, store, "market_share", merge_batch, every)


def read_current_market_shares(store: Store) -> DataFrame:
    """Read the latest market shares written by ``maintain_market_shares``."""
    return cast_decimals_to_double(store.maintained("running_market_share").read())


def daily_arrivals(ledger: DataFrame) -> DataFrame:
    """Aggregate line counts and staffing revenue by received date and fiscal year.

    Accepts a batch or streaming DataFrame.
    """
    lines = ledger.select(
        col("received_at").cast("date").alias("received_day"),
        "fiscal_year",
        is_in_market().alias("staffing"),
        amount_in_market().alias("amount"),
    )
    return lines.groupBy(*_DAY_KEY).agg(
        count("*").alias("n_lines"),
        count_if("staffing").alias("n_staffing"),
        (count_if("staffing") - count("amount")).alias("n_no_amount"),
        sum_or_zero("amount").cast("double").alias("staffing_revenue"),
    )


def maintain_arrivals(
    ledger: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert daily totals into ``ledger_arrivals``. State is one small row per day and year."""
    table = store.maintained("ledger_arrivals", _DAY_KEY)

    def merge_batch(updated_totals: DataFrame, batch_id: int) -> None:
        # Upserting totals is idempotent. A replayed batch must not be skipped, as Spark commits the
        # aggregation state only when the batch is evaluated.
        table.upsert(updated_totals)

    return start_merge_query(
        daily_arrivals(ledger), store, "arrivals", merge_batch, every
    )


def maintain_resent_lines(
    ledger: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Flag lines that duplicate an earlier line, with no limit on the lookback period.

    Each line that is the earliest with its content on arrival is logged by fingerprint. If an even
    earlier one arrives late, the previous original is flagged and its duplicates are updated to
    reference the new original.

    Lines are first counted by a 64-bit hash of their fingerprint. A line with a unique hash has no
    duplicates and is logged directly, so only the rest are shuffled to compare full fingerprints.
    """
    originals_table = store.maintained("original_lines", _CONTENT_KEY)
    duplicates_table = store.maintained("resent_lines", _CONTENT_KEY)
    batch_checkpoint = RollingCheckpoint()
    hash_checkpoint = RollingCheckpoint()

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = new_lines = batch_checkpoint.store(batch_df).withColumn(
            "logged", lit(False)
        )
        if originals_table.exists():
            existing_originals = originals_table.read_partitions(new_lines)
            lines = lines.union(existing_originals.withColumn("logged", lit(True)))
        duplicate_hashes = _find_duplicate_keys(lines, hash_checkpoint)
        candidates = materialize(
            _marked(lines).join(duplicate_hashes, "mark", "left_semi")
        )
        content_groups = materialize(
            candidates.groupBy(*_CONTENT_KEY).agg(
                count("*").alias("n_lines"),
                F.min("line").alias("original"),
                expr("min(line) FILTER (WHERE logged) AS former"),
            )
        )
        duplicate_groups = content_groups.filter("n_lines > 1").select(
            *_CONTENT_KEY, "original"
        )
        superseded = content_groups.filter("former != original")
        duplicate_dfs = [
            null_safe_join(
                candidates.filter("NOT logged"), duplicate_groups, _CONTENT_KEY
            ).filter("line != original"),
            superseded.withColumnRenamed("former", "line"),
        ]
        if duplicates_table.exists():
            existing_duplicates = duplicates_table.read(
                superseded.select(*_CONTENT_KEY)
            ).drop("original")
            duplicate_dfs.append(
                null_safe_join(existing_duplicates, superseded, _CONTENT_KEY)
            )
        duplicates = materialize(
            union_by_name(
                df.select(*_CONTENT_KEY, "line", "original") for df in duplicate_dfs
            )
        )
        # Write the originals last: until they are written, a replay finds the same duplicates.
        duplicates_table.upsert(duplicates, duplicates.drop("original"), batch_id)
        new_originals = content_groups.filter("former IS DISTINCT FROM original")
        unique_lines = (
            _marked(new_lines)
            .join(duplicate_hashes, "mark", "left_anti")
            .select(*_CONTENT_KEY, "line")
        )
        originals_table.append(
            unique_lines.union(new_originals.select(*_CONTENT_KEY, "original")),
            batch_id,
        )

    fingerprinted_lines = ledger.select(
        "fiscal_year",
        fingerprint(LEDGER_SOURCE_COLUMNS).alias("fingerprint"),
        struct("received_at", "line_no").alias("line"),
    )
    return start_merge_query(
        fingerprinted_lines, store, "resent_lines", merge_batch, every
    )


def _marked(lines: DataFrame) -> DataFrame:
    return lines.withColumn("mark", xxhash64("fingerprint"))


def _find_duplicate_keys(lines: DataFrame, checkpoint: RollingCheckpoint) -> DataFrame:
    """Return the hashes a new line shares with any other line, broadcast if within the limit."""
    hash_groups = (
        _marked(lines)
        .groupBy("mark")
        .agg(expr("count(*) > 1 AND NOT bool_and(logged) AS is_shared"))
    )
    duplicate_hashes = checkpoint.store(hash_groups.filter("is_shared").select("mark"))
    return duplicate_hashes.hint(
        "broadcast"
        if duplicate_hashes.count() <= MAX_BROADCAST_MARKS
        else "shuffle_hash"
    )


def read_current_resent_lines(store: Store) -> DataFrame:
    """Read the duplicates flagged by ``maintain_resent_lines``, each with its original line."""
    return (
        store.maintained("resent_lines")
        .read()
        .selectExpr(
            "line.line_no",
            "line.received_at",
            "original.line_no AS original_line_no",
            "original.received_at AS original_received_at",
        )
    )
