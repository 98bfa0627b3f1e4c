"""Exact set membership without a join, using a Bloom filter cascade built on DataFrame functions.

The first filter contains the member keys. The second contains the first filter's false positives
over the universe (all keys that will be queried), the third the members that pass the second, and
so on until a level has no false positives (Larisch et al., "CRLite", 2017). A key is a member if it
passes an odd number of levels before being rejected. Results may be wrong outside the universe.
"""

import struct
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    conv,
    explode,
    expr,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    substring,
    xxhash64,
)

from spendpanel.runtime import RollingCheckpoint, materialize_as_table

# The first level is probed with the whole universe and has a false positive rate of about 1/1000;
# later levels have 1/16. At 1.44 bits per key per hash, each hash halves the false positive rate.
_FIRST_HASHES, _LATER_HASHES = 10, 4
_BITS_PER_KEY_AND_HASH = 1.45
_MIN_CASCADE_BYTES = 64


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter, sent to executors as a binary literal. ``depth`` seeds its hashes."""

    depth: int
    hashes: int
    bits: bytes

    def passes(self, key: Column) -> Column:
        """Check whether all of the key's bits are set, short-circuiting on the first unset bit."""

        def is_bit_set(hash_index: Column) -> Column:
            bit = _bit_index(key, self.depth, hash_index, len(self.bits))
            byte = substring(lit(self.bits), shiftright(bit, 3).cast("int") + 1, 1)
            return (
                getbit(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int"))
                == 1
            )

        return forall(sequence(lit(1), lit(self.hashes)), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters whose levels alternate between member and non-member keys."""

    levels: tuple[BloomLevel, ...]

    def contains(self, key: Column) -> Column:
        """Check whether a key from the universe is a member."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return is_member


def filter_listed_keys(
    df: DataFrame, column: str, members: DataFrame, max_bytes: int
) -> DataFrame:
    """Filter the array in ``column`` to the elements found in the ``key`` column of ``members``.

    If the cascade would exceed ``max_bytes``, the keys are repeatedly split by hash until each
    shard's cascade fits. Each shard takes one pass over ``df``, so no key set size requires a join.
    """
    shards, checkpoint = [(0, 1)], RollingCheckpoint()
    while shards:
        shard, n_shards = shards.pop()
        filtered_df = _filter_shard(df, column, members, max_bytes, shard, n_shards)
        if filtered_df is None:
            shards += [(shard, 2 * n_shards), (shard + n_shards, 2 * n_shards)]
        else:
            df = checkpoint.store(filtered_df) if shards else filtered_df
    return df


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int
) -> BloomCascade | None:
    """Build a cascade, or return None if it would exceed ``max_bytes``.

    Both inputs must have a non-null ``key`` column. The universe is scanned once, and only its few
    false positives are shuffled.
    """
    if max_bytes < _MIN_CASCADE_BYTES:
        raise ValueError(f"a cascade needs at least {_MIN_CASCADE_BYTES} bytes")
    levels = []
    level_keys = materialize_as_table(members.distinct())
    probe_keys = universe
    while n_keys := level_keys.count():
        n_hashes = _LATER_HASHES if levels else _FIRST_HASHES
        n_bytes = 8 * (int(n_keys * n_hashes * _BITS_PER_KEY_AND_HASH) // 64 + 1)
        if n_bytes + sum(len(level.bits) for level in levels) > max_bytes:
            return None
        level = _build_level(level_keys, len(levels), n_hashes, n_bytes)
        false_positives = probe_keys.filter(level.passes(col("key")))
        if not levels:
            false_positives = _subtract_keys(false_positives, level_keys)
        levels.append(level)
        level_keys, probe_keys = materialize_as_table(false_positives), level_keys
    return BloomCascade(tuple(levels))


def _filter_shard(
    df: DataFrame,
    column: str,
    members: DataFrame,
    max_bytes: int,
    shard: int,
    n_shards: int,
) -> DataFrame | None:
    def in_shard(key: Column) -> Column:
        return lit(n_shards == 1) | (pmod(xxhash64(key), lit(n_shards)) == shard)

    universe = df.select(explode(column).alias("key"))
    shard_filter = in_shard(col("key"))
    cascade = build_cascade(
        members.filter(shard_filter), universe.filter(shard_filter), max_bytes
    )
    if cascade is None:
        return None
    return df.withColumn(
        column, F.filter(column, lambda k: ~in_shard(k) | cascade.contains(k))
    )


def _bit_index(key: Column, depth: int, hash_index: Column, n_bytes: int) -> Column:
    return pmod(xxhash64(lit(depth), hash_index, key), lit(8 * n_bytes))


def _build_level(
    keys: DataFrame, depth: int, n_hashes: int, n_bytes: int
) -> BloomLevel:
    exploded = keys.withColumn("number", expr(f"explode(sequence(1, {n_hashes}))"))
    bits = exploded.select(
        _bit_index(col("key"), depth, col("number"), n_bytes).alias("bit")
    )
    bitmap = bytearray(n_bytes)
    words = bits.groupBy(expr("bit >> 6")).agg(expr("bit_or(1L << bit % 64)"))
    for word_index, word in words.collect():
        struct.pack_into("<q", bitmap, 8 * word_index, word)
    return BloomLevel(depth, n_hashes, bytes(bitmap))


def _subtract_keys(keys: DataFrame, members: DataFrame) -> DataFrame:
    """Compute a set difference by aggregation, so hot keys are combined before the shuffle."""
    tagged = keys.withColumn("listed", lit(False)).union(
        members.withColumn("listed", lit(True))
    )
    return (
        tagged.groupBy("key")
        .agg(bool_or("listed").alias("listed"))
        .filter("NOT listed")[["key"]]
    )
