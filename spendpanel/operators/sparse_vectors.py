"""Executor-side operations on Arrow batches of sparse vectors (``members`` and ``weights``)."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Earlier samples separate the most vectors, so they get the most bits of the sort key.
_SAMPLE_BITS = (20, 12, 8, 5, 5, 4)
KEY_BITS = sum(_SAMPLE_BITS)

_MERGED_BATCH_BYTES = 8 * 2**20
_CELLS_AT_ONCE = 2**17
_ROUNDING_TOLERANCE = 1e-6


def with_sort_keys(
    batches: Iterable[pa.RecordBatch], orders: range
) -> Iterator[pa.RecordBatch]:
    """Add ``keys``: one sort key per order, bit-packed from consistent weighted samples."""
    for batch in batches:
        members, weights, sizes = _entries(batch)
        distinct, inverse = np.unique(members.astype(np.uint64), return_inverse=True)
        seeds = _splitmix64(distinct)
        log_weights = np.log(weights)
        starts = np.cumsum(sizes) - sizes
        keys = np.zeros((len(orders), len(sizes)), np.uint64)
        for key, order in zip(keys, orders, strict=True):
            for sample_id, bits in enumerate(_SAMPLE_BITS, order * len(_SAMPLE_BITS)):
                draw_ids = np.arange(5 * sample_id, 5 * sample_id + 5, dtype=np.uint64)[
                    :, None
                ]
                uniform = (
                    (_splitmix64(seeds + draw_ids) >> 12).view(np.int64) + 0.5
                ) / 2**52
                rate = -np.log(uniform[0] * uniform[1])[inverse]
                phase = uniform[2][inverse]
                level = np.floor(log_weights / rate + phase)
                cost = np.log(-np.log(uniform[3] * uniform[4]))[inverse] - rate * (
                    level - phase + 1
                )
                min_idx = np.flatnonzero(
                    cost == np.minimum.reduceat(cost, starts).repeat(sizes)
                )
                sampled = min_idx[min_idx.searchsorted(starts)]
                levels = level[sampled].astype(np.int64).view(np.uint64)
                key <<= bits
                key |= _splitmix64(
                    _splitmix64(seeds[inverse[sampled]] + levels) + sample_id
                ) >> (64 - bits)
        key_lists = pa.FixedSizeListArray.from_arrays(
            keys.T.ravel().view(np.int64), len(orders)
        )
        yield batch.append_column("keys", key_lists.cast(pa.list_(pa.int64())))


def closest_within(
    batches: Iterable[pa.RecordBatch], reach: int
) -> Iterator[pa.RecordBatch]:
    """Find each row's highest-overlap neighbour (``other``) within ``reach`` rows on either side.

    The overlap (``estimate``) must meet the row's threshold, ``bar``. Rows without a threshold are
    only used as candidates for other rows.
    """
    for rows in _coalesce_batches(batches):
        thresholds = rows["bar"].to_numpy(zero_copy_only=False)
        for query_idx, match_idx, overlaps in _iter_best_matches(
            rows, np.flatnonzero(~np.isnan(thresholds)), reach
        ):
            is_match = overlaps > np.maximum(
                thresholds[query_idx] - _ROUNDING_TOLERANCE, 0
            )
            matches = rows.select(["scope", "id"]).take(query_idx[is_match])
            matches = matches.append_column(
                "other", rows["id"].take(match_idx[is_match])
            )
            yield matches.append_column("estimate", pa.array(overlaps[is_match]))


def _iter_best_matches(
    rows: pa.RecordBatch, query_idx: np.ndarray, reach: int
) -> Iterator[tuple]:
    """Yield query row indices, best-match row indices and their overlaps, in chunks.

    Entries form an inverted index sorted by member and then row, so the rows within ``reach`` that
    share a member are a contiguous slice.
    """
    members, weights, sizes = _entries(rows)
    reach = min(reach, len(sizes))
    width = 2 * reach + 1
    starts = np.cumsum(sizes) - sizes
    row_idx = np.arange(len(sizes)).repeat(sizes)
    keys = (members.astype(np.int64) << 31) + row_idx
    sort_idx = keys.argsort()
    sorted_keys = keys[sort_idx]
    sorted_row_idx = row_idx[sort_idx]
    sorted_weights = weights[sort_idx]
    chunk_size = max(_CELLS_AT_ONCE // width, 1)
    for chunk_start in range(0, len(query_idx), chunk_size):
        chunk = query_idx[chunk_start : chunk_start + chunk_size]
        entry_idx = _concat_ranges(starts[chunk], sizes[chunk])
        offsets = (np.arange(len(chunk)) * width + reach - chunk).repeat(sizes[chunk])
        low = sorted_keys.searchsorted(keys[entry_idx] - reach)
        counts = sorted_keys.searchsorted(keys[entry_idx] + reach, "right") - low
        sums = np.zeros(len(chunk) * width)
        split_points = np.flatnonzero(np.diff(np.cumsum(counts) // _CELLS_AT_ONCE)) + 1
        for part in np.split(np.arange(len(entry_idx)), split_points):
            hit_idx = _concat_ranges(low[part], counts[part])
            min_weights = np.minimum(
                weights[entry_idx[part]].repeat(counts[part]), sorted_weights[hit_idx]
            )
            cell_idx = offsets[part].repeat(counts[part]) + sorted_row_idx[hit_idx]
            sums += np.bincount(cell_idx, min_weights, len(sums))
        overlaps = sums.reshape(-1, width)
        overlaps[:, reach] = 0
        yield chunk, chunk + overlaps.argmax(axis=1) - reach, overlaps.max(axis=1)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches up to a few megabytes, so few rows are near a boundary."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _MERGED_BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _entries(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened members and weights (clamped positive), and each row's entry count."""
    members, weights = (
        rows[name].flatten().to_numpy() for name in ("members", "weights")
    )
    clamped_weights = np.maximum(weights, np.finfo(np.float32).tiny, dtype=np.float64)
    return members, clamped_weights, rows["members"].value_lengths().to_numpy()


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    return (starts - np.cumsum(sizes) + sizes).repeat(sizes) + np.arange(sizes.sum())


def _splitmix64(bits: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 mixing function."""
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return bits ^ (bits >> 31)
