"""Exact n-gram counting.

In a table, an n-gram is identified solely by its token ids, packed at five bytes each. Hashes are
used only to partition n-grams across tasks and to prune those that cannot affect the result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spendpanel.llm.blocks import share
from spendpanel.llm.bundles import pack_by_bucket, unpack_ints
from spendpanel.llm.key_table import KeyTable, keys_differ, hash_keys
from spendpanel.llm.word_ids import TokenBlock, Vocabulary, WordCounts, iter_blocks

ID_BYTES = 5
# Target number of n-grams that a task holds in memory at a time.
RUNS_PER_BUCKET = 1 << 18
# 16 MB. An overfull Bloom filter has more false positives, but never false negatives.
MAX_SIEVE_CELLS = 1 << 21

_NGRAMS_PER_CELL = 4
_FILTER_BIT_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class Sieve:
    """A blocked Bloom filter of 64-bit hashes, where each hash sets bits in a single cell."""

    cells: np.ndarray

    @staticmethod
    def of(df: DataFrame, column: str, n_rows: int) -> "Sieve":
        """Build a Bloom filter from the hashes in ``column``."""
        n_cells = min(n_rows // _NGRAMS_PER_CELL + 1, MAX_SIEVE_CELLS)
        bitmask = " | ".join(
            f"shiftleft(1L, int({column} >> {shift} & 63))"
            for shift in _FILTER_BIT_SHIFTS
        )
        cell_index = expr(f"int(({column} >> 8 & {2**32 - 1}) * {n_cells} >> 32)")
        cell_masks = df.groupBy(cell_index).agg(expr(f"bit_or({bitmask})")).toArrow()
        cells = np.zeros(n_cells, np.int64)
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
        return Sieve(cells)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible; false negatives are not."""
        hashes = hashes.view(np.int64)
        cells = self.cells[(hashes >> 8 & 2**32 - 1) * len(self.cells) >> 32]
        present = 1
        for shift in _FILTER_BIT_SHIFTS:
            present &= cells >> (hashes >> shift & 63)
        return present.astype(bool)


@dataclass(frozen=True)
class CommonRuns:
    """Counts of same-length n-grams, broadcast to every task.

    ``counts`` ends with a sentinel 0, which is returned for lookup misses.
    """

    table: KeyTable
    counts: np.ndarray

    @staticmethod
    def of(ngrams: DataFrame, length: int) -> "CommonRuns":
        """Collect a table of ``run`` and ``count`` to the driver. The caller must bound its size."""
        collected = ngrams.select("run", "count").toArrow()
        table = KeyTable(keys_to_ids(collected["run"], length))
        return CommonRuns(table, np.append(collected["count"].to_numpy(), 0))

    def count(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's count, or 0 if it is not in the table."""
        return self.counts[self.table.find(ngrams)]


def count_ngrams(
    encoded: DataFrame,
    length: int,
    vocabulary: Vocabulary,
    lower_order_counts: CommonRuns | WordCounts,
    bloom_filter: Sieve | None,
) -> DataFrame:
    """Count the n-grams (``run``) of ``length`` tokens that occur at least ``min_count`` times.

    ``seen`` is the count of the n-gram's context (all but the last token). ``suffix_count`` is the
    count of its suffix (all but the first token), if present in ``lower_order_counts``.
    ``bloom_filter`` must contain the ``hash`` of every frequent (n-1)-gram, since only those can be
    part of a frequent n-gram.

    N-grams are pre-aggregated per block and shuffled in packed bundles. They are bucketed by
    context so that ``seen`` can be summed within a bucket. If ``lower_order_counts`` already has the
    context's count, they are bucketed by the full n-gram instead, avoiding skew on hot contexts.
    """
    min_count = vocabulary.min_count
    n_buckets = choose_bucket_count(encoded, vocabulary.n_tokens)
    counts_bc = share(lower_order_counts)
    filter_bc = share(bloom_filter)

    def count_block(tokens: TokenBlock) -> pa.RecordBatch:
        is_candidate = tokens.ids >= min_count
        if filter_bc.value:
            is_candidate &= filter_bc.value.passes(hash_keys(tokens.runs(length - 1)))
        positions = (
            np.flatnonzero((tokens.n_before[1:] >= length - 1) & is_candidate[:-1]) + 1
        )
        ngrams = tokens.runs(length, positions)
        # An n-gram that cannot be frequent only adds to its context's count, so zero its last token.
        ngrams[:, -1] *= is_candidate[positions]
        ngrams, inverse = distinct_ngrams(ngrams)
        is_hot_context = counts_bc.value.count(ngrams[:, :-1]) > 0
        hashes = np.where(is_hot_context, hash_keys(ngrams), hash_keys(ngrams[:, :-1]))
        needed = np.flatnonzero(~is_hot_context | (ngrams[:, -1] > 0))
        records = np.column_stack([ngrams, np.bincount(inverse)]).take(needed, axis=0)
        return pack_by_bucket(records, hashes[needed].view(np.int64) % n_buckets)

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        records = unpack_ints(bucket["bundle"])[0].reshape(-1, length + 1)
        ngrams, inverse = distinct_ngrams(records[:, :-1])
        counts = np.bincount(inverse, records[:, -1]).astype(np.int64)
        frequent_idx = np.flatnonzero(counts >= min_count)
        frequent_idx = frequent_idx[(ngrams[frequent_idx] >= min_count).all(axis=1)]
        frequent = ngrams[frequent_idx]
        context_counts = counts_bc.value.count(frequent[:, :-1])
        if not context_counts.all():
            _, context_idx = distinct_ngrams(ngrams[:, :-1])
            totals = np.bincount(context_idx, counts).astype(np.int64)
            context_counts = np.where(
                context_counts > 0, context_counts, totals[context_idx[frequent_idx]]
            )
        columns = {
            "run": ids_to_keys(frequent),
            "hash": hash_keys(frequent).view(np.int64),
        }
        columns |= {"count": counts[frequent_idx], "seen": context_counts}
        return pa.table(
            columns | {"suffix_count": counts_bc.value.count(frequent[:, 1:])}
        )

    bucketed = encoded.select("sizes", "ids").mapInArrow(
        lambda batches: (
            count_block(TokenBlock(block)) for block in iter_blocks(batches)
        ),
        "bucket long, bundle binary",
    )
    schema = "run binary, hash long, count long, seen long, suffix_count long"
    return bucketed.groupBy("bucket").applyInArrow(aggregate_bucket, schema)


def choose_bucket_count(rows: DataFrame, n_ngrams: int) -> int:
    """Return a bucket count large enough for ``n_ngrams`` and to use all shuffle partitions."""
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(n_ngrams // RUNS_PER_BUCKET, 4 * n_partitions)


def distinct_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of an id matrix and the inverse index of each input row.

    Rows are sorted by hash to make duplicates adjacent. On a hash collision, all rows are sorted
    by value instead.
    """
    index_bits = len(ngrams).bit_length()
    hashes = hash_keys(ngrams).view(np.int64) >> index_bits
    sort_keys = np.sort(hashes << index_bits | np.arange(len(ngrams)))
    order = sort_keys & (1 << index_bits) - 1
    sorted_ngrams = ngrams.take(order, axis=0)
    is_first = np.ones(len(ngrams), bool)
    is_first[1:] = keys_differ(sorted_ngrams[1:], sorted_ngrams[:-1])
    if (is_first[1:] & (np.diff(sort_keys >> index_bits) == 0)).any():
        order = np.lexsort(ngrams.T)
        sorted_ngrams = ngrams.take(order, axis=0)
        is_first[1:] = keys_differ(sorted_ngrams[1:], sorted_ngrams[:-1])
    inverse = np.empty(len(ngrams), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_ngrams.take(np.flatnonzero(is_first), axis=0), inverse


def ids_to_keys(ngrams: np.ndarray) -> pa.Array:
    """Pack each row of an id matrix into the binary key used in tables."""
    n_ngrams, length = ngrams.shape
    data = pa.py_buffer(
        ngrams.astype("<i8").reshape(-1, 1).view(np.uint8)[:, :ID_BYTES].tobytes()
    )
    keys = pa.Array.from_buffers(pa.binary(ID_BYTES * length), n_ngrams, [None, data])
    return keys.cast(pa.binary())


def keys_to_ids(keys: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Unpack binary keys into an id matrix. This is the inverse of ``ids_to_keys``."""
    padded = np.zeros((len(keys) * length, 8), np.uint8)
    padded[:, :ID_BYTES] = np.frombuffer(b"".join(keys.to_pylist()), np.uint8).reshape(
        -1, ID_BYTES
    )
    return padded.view("<i8").reshape(-1, length)
