"""CRC-32 feature hashing of word unigrams and bigrams for blocks of texts."""

import string
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendpanel.llm.blocks import split_words, sizes_to_offsets

# Bigrams whose second word exceeds this many bytes are hashed directly instead of by table lookup.
_MAX_CRC_TABLE_BYTES = 63
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


class FeatureHasher:
    """Hash word unigrams and bigrams into ``n_buckets`` buckets.

    A word is a run of ASCII letters (lowercased), ASCII digits and non-ASCII characters. Each
    distinct word in a block is hashed once. Because CRC-32 is linear, the hash of a space-separated
    bigram is derived from its word hashes with four table lookups, without building the string.
    """

    def __init__(self, n_buckets: int):
        self.n_buckets = n_buckets
        # Precompute the contribution of each CRC byte after hashing 0, 1, 2, ... additional bytes.
        crc_table = np.array(
            [zlib.crc32(b"\0", byte) ^ zlib.crc32(b"\0") for byte in range(256)], "u4"
        )
        shift_tables = [
            np.arange(256, dtype="u4") << np.arange(0, 32, 8, dtype="u4")[:, None]
        ]
        for _ in range(_MAX_CRC_TABLE_BYTES):
            shift_tables.append(
                shift_tables[-1] >> 8 ^ crc_table[shift_tables[-1] & 255]
            )
        self._carried = np.stack(shift_tables, axis=1).reshape(4, -1)

    def buckets(self, block: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return (bucket ids in text order, count per text) for unigrams and then for bigrams."""
        content = b"".join(block.cast(pa.large_binary()).to_pylist()).translate(
            _NORMALIZATION_TABLE
        )
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(pc.binary_length(block))),
            pa.py_buffer(content),
        ]
        words, row_indices = split_words(
            pa.Array.from_buffers(pa.large_string(), len(block), buffers)
        )
        encoded = words.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        vocab = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(map(zlib.crc32, vocab), np.uint32, len(vocab))

        is_same_row = row_indices[:-1] == row_indices[1:]
        left_ids = word_ids[:-1][is_same_row]
        right_ids = word_ids[1:][is_same_row]
        right_sizes = (
            pc.binary_length(encoded.dictionary).to_numpy().astype(np.uint32)[right_ids]
        )
        prefix_hashes = self._extend(hashes, np.uint32(zlib.crc32(b" ")), np.uint32(1))
        bigram_hashes = self._extend(
            prefix_hashes[left_ids],
            hashes[right_ids],
            np.minimum(right_sizes, _MAX_CRC_TABLE_BYTES),
        )
        oversized = np.flatnonzero(right_sizes > _MAX_CRC_TABLE_BYTES)
        bigram_hashes[oversized] = list(
            map(
                zlib.crc32,
                vocab[right_ids[oversized]],
                prefix_hashes[left_ids[oversized]].tolist(),
            )
        )

        n_words = np.bincount(row_indices, minlength=len(block))
        return [
            ((hashes % self.n_buckets)[word_ids], n_words),
            (bigram_hashes % self.n_buckets, np.maximum(n_words - 1, 0)),
        ]

    def _extend(
        self, prefix_crcs: np.ndarray, suffix_crcs: np.ndarray, suffix_sizes: np.ndarray
    ) -> np.ndarray:
        """Compute the CRC of two concatenated byte strings from their CRCs and the suffix length."""
        table_offsets = suffix_sizes << 8
        for byte_idx, shift_table in enumerate(self._carried):
            suffix_crcs = suffix_crcs ^ shift_table.take(
                table_offsets | prefix_crcs >> 8 * byte_idx & 255
            )
        return suffix_crcs
