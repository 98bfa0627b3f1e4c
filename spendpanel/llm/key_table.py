"""A compact hash table that looks up whole arrays of keys at once, inside tasks."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_SLOT = -1
# Working arrays for this many keys stay in the processor's cache.
_KEYS_PER_BATCH = 1 << 14

Keys = pa.Array | np.ndarray


class KeyTable:
    """Distinct strings, or distinct rows of an integer matrix, under open addressing.

    Beside the keys it takes at most 32 bytes for each. A hash only picks the first slot to try, and
    a hit is confirmed on the key itself, so lookups are exact.
    """

    def __init__(self, keys: Keys):
        self.keys = keys
        self._slots = np.full(4 << len(keys).bit_length(), _EMPTY_SLOT, np.int32)
        waiting = np.arange(len(keys))
        at = self._first_slots(keys)
        while len(waiting):
            free = self._slots[at] == _EMPTY_SLOT
            self._slots[at[free]] = waiting[free]
            lost = self._slots[at] != waiting
            waiting = waiting[lost]
            at = (at[lost] + 1) % len(self._slots)

    def find(self, keys: Keys) -> np.ndarray:
        """Each key's position in ``self.keys``, or -1."""
        found = np.full(len(keys), _EMPTY_SLOT)
        for first in range(0, len(keys) if len(self.keys) else 0, _KEYS_PER_BATCH):
            step = slice(first, first + _KEYS_PER_BATCH)
            found[step] = self._probe(keys[step])
        return found

    def _probe(self, keys: Keys) -> np.ndarray:
        found = np.empty(len(keys), int)
        asking = np.arange(len(keys))
        at = self._first_slots(keys)
        while len(asking):
            found[asking] = entries = self._slots.take(at, mode="wrap")
            held = _take(self.keys, np.maximum(entries, 0))
            further = np.flatnonzero((entries != _EMPTY_SLOT) & keys_differ(keys, held))
            keys = _take(keys, further)
            asking = asking[further]
            at = at[further] + 1
        return found

    def _first_slots(self, keys: Keys) -> np.ndarray:
        return (hash_keys(keys) >> np.uint64(65 - len(self._slots).bit_length())).view(
            np.int64
        )


def hash_keys(keys: Keys) -> np.ndarray:
    """A 64-bit hash of each string or row, which is the same in every process."""
    if isinstance(keys, pa.Array):
        steps = (
            keys[at : at + _KEYS_PER_BATCH]
            for at in range(0, len(keys), _KEYS_PER_BATCH)
        )
        encoded = (
            step.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
            for step in steps
        )
        hashes = map(xxhash.xxh3_64_intdigest, chain.from_iterable(encoded))
        return np.fromiter(hashes, np.uint64, len(keys))
    hashes = np.ones(len(keys), np.uint64)
    for column in keys.T:
        hashes += column.astype(np.uint64)
        hashes *= _MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes * _MULTIPLIER


def keys_differ(keys: Keys, others: Keys) -> np.ndarray:
    """Whether each string or row is unlike the other at its place."""
    if isinstance(keys, pa.Array):
        return pc.not_equal(keys, others).to_numpy(zero_copy_only=False)
    unlike = np.zeros(len(keys), bool)
    for column, other in zip(keys.T, others.T, strict=True):
        unlike |= column != other
    return unlike


def _take(keys: Keys, places: np.ndarray) -> Keys:
    return (
        keys.take(places) if isinstance(keys, pa.Array) else keys.take(places, axis=0)
    )
