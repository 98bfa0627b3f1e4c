"""Shared helpers for document tables: text cleanup, skew-aware joins and row filtering."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    transform,
    xxhash64,
)

from spendpanel.runtime import materialize_as_table

# Assumes fixed-width rows, for which this limits a broadcast to a few tens of megabytes.
MAX_BROADCAST_ROWS = 250_000

_SMALL_INPUT_BYTES = 256 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings.

    Invalid UTF-8 bytes become replacement characters so that a malformed row cannot fail the job.
    A small table with too few files to use the available cores is repartitioned across all of them.
    """
    text = make_valid_utf8(coalesce("text", lit("")))
    df = documents.select("doc_id", text.alias("text"))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if (
        estimated_bytes < _SMALL_INPUT_BYTES
        and 0 < len(df.inputFiles()) < parallelism / 2
    ):
        return df.repartition(parallelism)
    return df


def assign_fold(n_folds: int) -> Column:
    """Assign each document to a fold by the CRC-32 of its id, or to -1 if the id is null."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds, lit(-1))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` uses it inside a higher-order function."""
    return transform(array(value), lambda bound: body(bound))[0]


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action, for jobs that materialize every step."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize fixed-width rows and add a broadcast hint if the table is small enough."""
    materialized_df = materialize_as_table(df)
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_ROWS
        else materialized_df
    )


def salt(df: DataFrame, *columns: str) -> Column:
    """Return a salt that spreads a key's rows over as many buckets as there are shuffle partitions."""
    return pmod(xxhash64(*columns), lit(_num_shuffle_partitions(df)))


def join_salted(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_col: str, how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` on ``key``, salting by ``salt_col`` to spread out hot keys.

    Lookup rows are replicated only for the salts present for their key, so rare keys add no overhead.
    """
    salted_df = df.withColumn("_salt", salt(df, salt_col))
    replicated_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def join_broadcast_or_salted(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_col: str
) -> DataFrame:
    """Inner-join a materialized table of fixed-width rows: broadcast if small, otherwise salted."""
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), key)
    return join_salted(materialize_as_table(df), lookup_df, key, salt_col, "inner")


def row_key() -> Column:
    """Return a key that distinguishes documents with duplicate or null ids. Sorts by id, nulls last."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("no_id"), doc_id, xxhash64("text").alias("text_hash")
    )


def with_row_key(documents: DataFrame) -> DataFrame:
    """Select ``row_key`` as ``doc_id``, along with ``text``, for row-level filtering."""
    return documents.select(row_key().alias("doc_id"), "text")


def filter_by_row_key(
    documents: DataFrame, keys_df: DataFrame, keep: bool
) -> DataFrame:
    """Keep or drop the documents whose ``row_key`` appears in the ``doc_id`` column of ``keys_df``."""
    row_keys = broadcast_if_small(keys_df.select(col("doc_id").alias("identity")))
    how = "left_semi" if keep else "left_anti"
    return documents.join(row_keys, row_key() == row_keys["identity"], how)


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
