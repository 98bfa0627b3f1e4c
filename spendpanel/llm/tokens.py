"""Tokenize documents and split the token ids into pieces that fit a training sequence.

Ids are stored as four-byte little-endian integers, which trainers can memory-map directly.
"""

import os
import struct
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit
from tokenizers import Tokenizer

from spendpanel.llm.blocks import map_text_blocks, share, split_words, sizes_to_offsets
from spendpanel.llm.corpus import texts

ID_BYTES = 4

# Limits for the per-worker word cache. Uncached words are re-encoded when they recur.
_CACHED_WORDS, _CACHED_WORD_CHARS = 220_000, 40
_WORDS_PER_CALL = 256
_BLOCK_BYTES = 1 << 21


def tokenize_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int = 2048,
    by_word: bool = False,
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids``.

    Each full ``text`` is encoded with the tokenizer file, without added special tokens, and
    ``end_id`` is appended. Documents longer than ``max_length`` are split into full-length pieces
    plus a remainder. A null or empty text yields only ``end_id``. Rows with null or duplicate ids
    are encoded too, and empty input gives an empty result.

    Set ``by_word`` if the tokenizer ignores case, drops whitespace and splits letters from
    punctuation. Workers then cache each word's ids, which gives the same result much faster.
    """
    broadcast_encoder = share(
        _LazyEncoder(Path(tokenizer_path).read_text(encoding="utf-8"), by_word)
    )

    def encode(block: pa.Array) -> pa.Array:
        # Otherwise Arrow retains memory from earlier blocks, on top of the word cache.
        pa.default_memory_pool().release_unused()
        return broadcast_encoder.value.encode(block)

    ids = map_text_blocks(encode, col("text"), "binary", _BLOCK_BYTES)
    ids_with_end = concat(ids, lit(_ids_to_bytes([end_id]))).alias("all_ids")
    piece_bytes = ID_BYTES * max_length
    piece_indices_sql = f"sequence(0, int((length(all_ids) - 1) DIV {piece_bytes}))"
    pieces_sql = f"transform({piece_indices_sql}, cut -> substring(all_ids, cut * {piece_bytes} + 1, {piece_bytes}))"
    return (
        texts(documents)
        .select("doc_id", ids_with_end)
        .selectExpr("doc_id", f"posexplode({pieces_sql}) AS (piece, ids)")
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {max_length}L AS start",
            f"length(ids) DIV {ID_BYTES} AS length",
            "ids",
        )
    )


class _LazyEncoder:
    """A tokenizer that is initialized on first use and reused for the worker's lifetime."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._definition = tokenizer_json
        self._by_word = by_word
        self._known: dict[str, bytes] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, block: pa.Array) -> pa.Array:
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                block.to_pylist(), add_special_tokens=False
            )
            return pa.array(
                [_ids_to_bytes(encoding.ids) for encoding in encodings], pa.binary()
            )
        words, text_indices = split_words(block)
        dict_encoded = words.dictionary_encode()
        part_ids = map(
            self._look_up, _split_stems_and_suffixes(dict_encoded.dictionary)
        )
        ids_per_word = pc.binary_join_element_wise(*part_ids, b"").take(
            dict_encoded.indices
        )
        offsets = sizes_to_offsets(np.bincount(text_indices, minlength=len(block)))
        return pc.binary_join(pa.ListArray.from_arrays(offsets, ids_per_word), b"")

    def _look_up(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = np.fromiter(
            map(self._known.get, distinct_words), object, len(distinct_words)
        )
        miss_indices = np.flatnonzero(np.equal(ids, None))
        for start in range(0, len(miss_indices), _WORDS_PER_CALL):
            batch_indices = miss_indices[start : start + _WORDS_PER_CALL]
            ids[batch_indices] = np.fromiter(
                self._encode_words(distinct_words[batch_indices]), object
            )
        new_entries = zip(distinct_words[miss_indices], ids[miss_indices], strict=True)
        cacheable = (
            entry for entry in new_entries if len(entry[0]) <= _CACHED_WORD_CHARS
        )
        self._known.update(islice(cacheable, _CACHED_WORDS - len(self._known)))
        return pa.array(ids, pa.binary()).take(dict_encoded.indices)

    def _encode_words(self, words: Sequence[str]) -> Iterator[bytes]:
        """Return each word's ids from one batched call, since a call costs as much as a word."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        space_offsets = sizes_to_offsets([len(word) + 1 for word in words]) - 1
        byte_offsets = ID_BYTES * np.searchsorted(
            [start for start, _ in encoding.offsets], space_offsets
        )
        ids = _ids_to_bytes(encoding.ids)
        return (ids[start:end] for start, end in pairwise(byte_offsets.tolist()))


def _ids_to_bytes(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _split_stems_and_suffixes(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split ``Word,`` into ``word`` and ``,`` to improve the cache hit rate.

    Only words of Latin-1 letters are split. Some other letters normalize to a letter and a mark,
    and that mark would merge with the punctuation.
    """
    matches = pc.extract_regex(words, "^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<ending>[.,]*)$")
    stems, suffixes = matches.flatten()
    return pc.coalesce(pc.ascii_lower(stems), words), suffixes.fill_null("")
