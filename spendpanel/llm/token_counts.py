"""Exact token counts, with caching to avoid re-tokenizing repeated words.

A text's count is the sum over its pre-tokens, which each task looks up in two cache tiers. The
first is a broadcast hash table of token counts for frequent pre-tokens. Misses fall through to a
worker-local cache, and only pre-tokens missing from both are encoded. There is no shuffle, and the
cache contents affect only performance, never the counts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from spendpanel.llm.blocks import (
    BATCH_BYTES,
    limit_arrow_batch_size,
    map_text_blocks,
    share,
    sizes_to_offsets,
)
from spendpanel.llm.corpus import texts
from spendpanel.llm.key_table import KeyTable
from spendpanel.llm.pre_tokens import TokenCounter, load_counter

# Longer pre-tokens are not cached in either tier, which bounds memory use.
MAX_CACHED_PIECE_BYTES = 32

_PREVIEW_TASKS = 8
_CACHE_GENERATION = 250_000


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    table_size: int = 1 << 17,
    preview_bytes: int = 1 << 26,
) -> DataFrame:
    """Return each row's ``doc_id`` with the ``n_bytes`` (UTF-8) and ``n_tokens`` of its ``text``.

    The tokenizer is a ``.json``, ``.model`` or ``.tiktoken`` file.

    Counts match the tokenizer's library, without added special tokens, truncation or padding.
    Special-token strings in a text are counted as the library counts them. Null and empty texts
    have 0 bytes and 0 tokens. Rows are counted independently and in full, regardless of length or
    of null or duplicate ids. Other columns are ignored, and empty input gives an empty result.

    The broadcast table has at most ``table_size`` entries, sampled from about ``preview_bytes`` of
    text. Pre-tokenization is supported for byte-level tokenizers, tokenizers that drop whitespace
    and SentencePiece models that never merge across words. Others encode each distinct text whole.
    """
    rows = texts(documents)
    counter = load_counter(tokenizer_path)
    limit_arrow_batch_size(rows.sparkSession)
    frequent_pre_tokens = _sample_frequent_pre_tokens(
        rows, share(counter), table_size, preview_bytes
    )
    broadcast_cache = share(TwoTierCache(counter, frequent_pre_tokens))
    text = col("text")
    n_tokens = map_text_blocks(
        lambda block: broadcast_cache.value.count(block), text, "long", BATCH_BYTES
    )
    n_bytes = octet_length(text).cast("long")
    return rows.select("doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))


class TwoTierCache:
    """A ``piece`` to ``length`` lookup table, plus a cache that lasts for the worker's lifetime.

    The cache has two generations. When the young generation is full it replaces the old one, which
    evicts pre-tokens that have not been used recently.
    """

    def __init__(self, counter: TokenCounter, frequent_pre_tokens: pa.Table):
        self._counter = counter
        self._table = KeyTable(
            frequent_pre_tokens["piece"].combine_chunks().cast(pa.large_string())
        )
        # A miss has index -1, which selects a placeholder length of 0 until the cache is queried.
        self._lengths = np.append(frequent_pre_tokens["length"].to_numpy(), 0).astype(
            np.int32
        )
        self._young: dict[str, int] = {}
        self._old: dict[str, int] = {}

    def count(self, block: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        pre_tokens, offsets = self._counter.cut(block)
        dict_encoded = pre_tokens.dictionary_encode()
        table_indices = self._table.find(dict_encoded.dictionary)
        lengths = self._lengths[table_indices]
        miss_indices = np.flatnonzero(table_indices < 0)
        lengths[miss_indices] = self._through_cache(
            dict_encoded.dictionary.take(miss_indices)
        )
        return pa.array(
            np.diff(sizes_to_offsets(lengths[dict_encoded.indices.to_numpy()])[offsets])
        )

    def _through_cache(self, table_misses: pa.Array) -> np.ndarray:
        pre_tokens = table_misses.to_numpy(zero_copy_only=False)
        young = self._young
        old = self._old
        lengths = np.array(
            [
                young.get(pre_token) or old.get(pre_token, -1)
                for pre_token in pre_tokens
            ],
            np.int32,
        )
        miss_indices = np.flatnonzero(lengths < 0)
        lengths[miss_indices] = self._counter.count(pre_tokens[miss_indices].tolist())
        cacheable = np.flatnonzero(
            pc.binary_length(table_misses).to_numpy() <= MAX_CACHED_PIECE_BYTES
        )
        young.update(
            zip(pre_tokens[cacheable], lengths[cacheable].tolist(), strict=True)
        )
        if len(young) >= _CACHE_GENERATION:
            self._young, self._old = {}, young
        return lengths


def _sample_frequent_pre_tokens(
    rows: DataFrame, counter: Broadcast, table_size: int, preview_bytes: int
) -> pa.Table:
    """Return the most frequent pre-tokens in a bounded sample of text, read by a few tasks."""
    schema = "piece string, count long, length int"

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_tables = []
        remaining_bytes = preview_bytes // _PREVIEW_TASKS
        for batch in batches:
            value_counts = pc.value_counts(counter.value.cut(batch["text"])[0])
            batch_counts = pa.table(value_counts.flatten(), ["piece", "count"])
            count_tables.append(
                batch_counts.filter(
                    pc.binary_length(pc.field("piece")) <= MAX_CACHED_PIECE_BYTES
                )
            )
            if (remaining_bytes := remaining_bytes - batch.nbytes) <= 0:
                break
        if count_tables:
            top_counts = _merge_top_counts(pa.concat_tables(count_tables), table_size)
            top_counts = top_counts.filter(pc.field("count") > 1)
            lengths = pa.array(
                counter.value.count(top_counts["piece"].to_pylist()), pa.int32()
            )
            columns = [
                top_counts["piece"].cast(pa.string()),
                top_counts["count"],
                lengths,
            ]
            yield from pa.table(columns, ["piece", "count", "length"]).to_batches()

    partition_counts = (
        rows.select("text")
        .coalesce(_PREVIEW_TASKS)
        .mapInArrow(sample_partition, schema)
    )
    return _merge_top_counts(partition_counts.toArrow(), table_size)


def _merge_top_counts(counts: pa.Table, size: int) -> pa.Table:
    keys = [name for name in counts.column_names if name != "count"]
    totals = counts.group_by(keys, use_threads=False).aggregate([("count", "sum")])
    return totals.rename_columns([*keys, "count"]).sort_by([("count", "descending")])[
        :size
    ]
