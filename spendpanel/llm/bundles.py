"""Varint-encode small integers into binary bundles that Spark can store and shuffle in bulk.

Each integer uses seven bits per byte, least significant first, with the continuation (high) bit
set on every byte but the last.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendpanel.llm.blocks import sizes_to_offsets


def pack_ints(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Encode non-negative integers as a single bundle, or as one per slice between ``bounds``."""
    widths = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << shift
    starts = sizes_to_offsets(widths)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(positions):
        data[positions] = values.astype(np.uint8) | 128
        pending = np.flatnonzero(values > 127)
        positions = positions[pending] + 1
        values = values[pending] >> 7
    data[starts[1:] - 1] &= 127
    offsets = starts[[0, -1] if bounds is None else bounds]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_ints(bundles: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the bundles and return all integers in order, along with the count per bundle."""
    data = np.frombuffer(b"".join(bundles.to_pylist()), np.uint8)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    pending = np.flatnonzero(data[ends - 1] > 127)
    positions = ends[pending] - 1
    while len(positions):
        values[pending] = values[pending] << 7 | data[positions] & 127
        still_pending = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[still_pending]
        positions = positions[still_pending] - 1
    return values, np.diff(
        np.searchsorted(ends, sizes_to_offsets(pc.binary_length(bundles).to_numpy()))
    )


def pack_by_bucket(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Encode the rows of a matrix as one ``bundle`` per non-empty ``bucket``."""
    order = np.argsort(buckets)
    bucket_starts = np.flatnonzero(np.diff(buckets[order], prepend=-1))
    bounds = np.append(bucket_starts, len(order)) * records.shape[1]
    bundles = pack_ints(records.take(order, axis=0).ravel(), bounds)
    return pa.record_batch(
        [buckets[order[bucket_starts]], bundles], ["bucket", "bundle"]
    )
