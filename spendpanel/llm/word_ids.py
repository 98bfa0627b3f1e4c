"""Build a corpus vocabulary of any size and encode texts as exact integer token ids.

Words that occur at least ``min_count`` times get ids from ``min_count`` upwards, in descending
order of frequency. A rarer word's id is its count, and an out-of-vocabulary word's id is 0. The
count is therefore a step function of the id, with at most sqrt(2 N) steps for N tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
)

from spendpanel.llm.blocks import (
    BATCH_BYTES,
    limit_arrow_batch_size,
    share,
    split_words,
    sizes_to_offsets,
    iter_text_blocks,
)
from spendpanel.llm.bundles import pack_ints, unpack_ints
from spendpanel.llm.corpus import texts
from spendpanel.llm.key_table import KeyTable
from spendpanel.operators.ranking import with_rank
from spendpanel.runtime import (
    RollingCheckpoint,
    materialize_as_table,
    repartition_for_parallelism,
)

# End-of-text token, also the context of a text's first word. Words are never empty, so it cannot
# collide with one.
END = ""

_COUNT_FLUSH_ROWS = 1 << 20
_TABLED_IDS = 1 << 20


@dataclass(frozen=True)
class IdRange:
    """A contiguous id range that supports lookups like a unigram ``KeyTable``, without hashing."""

    keys: range

    def find(self, unigrams: np.ndarray) -> np.ndarray:
        """Return each id's index in the range, or -1 if it is out of range."""
        indices = unigrams.ravel() - self.keys.start
        return (indices + 1) * ((indices >= 0) & (indices < len(self.keys))) - 1


@dataclass(frozen=True)
class WordCounts:
    """A step function from token id to word count.

    ``counts`` holds the distinct counts, and ``first_ids`` holds the first id with each count,
    followed by the exclusive upper bound of the ids.
    """

    first_ids: np.ndarray
    counts: np.ndarray

    def count(self, ids: np.ndarray) -> np.ndarray:
        """Return the corpus count of each token id."""
        ids = ids.ravel()
        counts = self._tabled.take(ids, mode="clip")
        uncached = np.flatnonzero(ids >= _TABLED_IDS)
        counts[uncached] = self._search(ids[uncached])
        return counts

    def ids_reaching(self, threshold: int) -> IdRange:
        """Return the ids of words that occur at least ``threshold`` times.

        ``threshold`` must be at least ``min_count``.
        """
        steps = np.flatnonzero(self.counts >= threshold)
        bounds = self.first_ids[[steps[0], steps[-1] + 1]] if len(steps) else (0, 0)
        return IdRange(range(*bounds))

    @cached_property
    def _tabled(self) -> np.ndarray:
        return self._search(np.arange(_TABLED_IDS))

    def _search(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids[:-1], ids, "right") - 1]


@dataclass(frozen=True)
class Vocabulary:
    """A token-to-id mapping split into a broadcast part and a distributed part.

    ``commonest`` is a broadcast ``KeyTable`` of the most frequent words, and ``others`` holds the
    remaining words with their ``id``.
    """

    min_count: int
    n_tokens: int
    n_distinct: int
    counts: WordCounts
    commonest: Broadcast
    others: DataFrame


class TokenBlock:
    """The token ids of one ``encode`` output row, with ``END`` before and after each text."""

    def __init__(self, block: pa.RecordBatch):
        self.sizes = block["sizes"][0].values.to_numpy()
        self.ids, _ = unpack_ints(block["ids"])
        self.owners = np.repeat(np.arange(len(self.sizes)), self.sizes + 1)
        self.n_before = (
            np.arange(len(self.ids)) - sizes_to_offsets(self.sizes + 1)[self.owners]
        )

    def runs(self, length: int, positions: np.ndarray | None = None) -> np.ndarray:
        """Return the n-grams ending at ``positions`` (default: all), ignoring text boundaries."""
        if positions is not None:
            lagged_positions = (positions - lag for lag in reversed(range(length)))
            return np.column_stack(
                [self.ids.take(idx, mode="clip") for idx in lagged_positions]
            )
        padded = np.concatenate([np.zeros(length - 1, np.int64), self.ids])
        return np.lib.stride_tricks.sliding_window_view(padded, length)


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``encode`` output one row at a time, since each row holds megabytes of text."""
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def to_single_row_list(values: pa.Array | np.ndarray) -> pa.Array:
    """Wrap ``values`` in a single-row list column."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def build_vocabulary(
    documents: DataFrame, min_count: int, max_broadcast: int
) -> Vocabulary:
    """Count all tokens, including ``END``, and assign their ids.

    Texts are split on ASCII whitespace, and only A-Z are lowercased.
    """
    limit_arrow_batch_size(documents.sparkSession)
    partial_counts = (
        texts(documents)
        .select("text")
        .mapInArrow(_count_partition_tokens, "token string, count long")
    )
    words = materialize_as_table(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    is_frequent = col("count") >= min_count
    ranked = with_rank(words.filter(is_frequent), [desc("count"), asc("token")], "id")
    frequent = materialize_as_table(
        ranked.withColumn("id", col("id") + (min_count - 1))
    )
    is_broadcast = col("id") < min_count + max_broadcast
    top_words = (
        frequent.filter(is_broadcast).select("id", "token").toArrow().sort_by("id")
    )
    rare = words.filter(~is_frequent).withColumn("id", col("count"))

    histogram = words.groupBy("count").agg(F.count("*")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    counts, n_words = (column.to_numpy() for column in histogram.columns)
    frequent_mask = counts >= min_count
    rare_ids = np.arange(min_count)
    first_ids = np.append(
        rare_ids, min_count + sizes_to_offsets(n_words[frequent_mask])
    )
    return Vocabulary(
        min_count,
        int(counts @ n_words),
        int(n_words.sum()),
        WordCounts(first_ids, np.append(rare_ids, counts[frequent_mask])),
        share(KeyTable(top_words["token"].combine_chunks())),
        frequent.filter(~is_broadcast).union(rare).drop("count"),
    )


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode texts and materialize one row per ``block``, with ``doc_ids``, ``sizes`` and ``ids``.

    The most frequent words are resolved from the broadcast table. The rest are deduplicated per
    block and resolved with a join, so even a heavily repeated word does not become a hot key.
    """
    df = texts(documents)
    top_words = vocabulary.commonest
    first_id = vocabulary.min_count

    def encode_top_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, block in iter_text_blocks(batch["text"], BATCH_BYTES):
                doc_ids = to_single_row_list(batch["doc_id"].slice(start, len(block)))
                yield pa.record_batch(
                    {"doc_ids": doc_ids, **_draft(block, top_words.value)}
                )

    def resolve_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            codes = unpack_ints(block["codes"])[0]
            n_misses = block["n_asked"][0].as_py()
            resolved_ids = np.zeros(n_misses, np.int64)
            matched_codes, matched_ids = block["answers"].flatten().flatten()
            resolved_ids[matched_codes.to_numpy()] = matched_ids.to_numpy()
            ids = codes + (first_id - n_misses)
            miss_positions = np.flatnonzero(codes < n_misses)
            ids[miss_positions] = resolved_ids[codes[miss_positions]]
            yield block.select(["block", "doc_ids", "sizes"]).append_column(
                "ids", pack_ints(ids)
            )

    doc_schema = f"doc_ids array<{df.schema['doc_id'].dataType.simpleString()}>, sizes array<long>"
    checkpoint = RollingCheckpoint()
    partial_df = df.mapInArrow(
        encode_top_words, f"{doc_schema}, codes binary, asked array<string>"
    )
    partial_df = checkpoint.store(
        partial_df.withColumn("block", monotonically_increasing_id())
    )
    lookup_results = (
        partial_df.select("block", posexplode("asked").alias("place", "token"))
        .join(vocabulary.others.hint("merge"), "token")
        .groupBy("block")
        .agg(collect_list(struct("place", "id")).alias("answers"))
    )
    unresolved = repartition_for_parallelism(
        partial_df.withColumn("n_asked", size("asked")).drop("asked"), "block"
    )
    joined = unresolved.join(lookup_results.hint("merge"), "block", "left")
    return checkpoint.store(
        joined.mapInArrow(resolve_ids, f"block long, {doc_schema}, ids binary")
    )


def _draft(block: pa.Array, top_words: KeyTable) -> dict[str, pa.Array]:
    """Encode a block's tokens as provisional codes.

    Words missing from ``top_words`` are listed in ``asked`` and take the lowest codes. The codes of
    the words in ``top_words`` follow.
    """
    words, doc_indices = split_words(pc.ascii_lower(block))
    dict_encoded = words.dictionary_encode()
    distinct_tokens = pa.concat_arrays(
        [pa.array([END], words.type), dict_encoded.dictionary]
    )
    code_map = top_words.find(distinct_tokens)
    misses = np.flatnonzero(code_map < 0)
    code_map += len(misses)
    code_map[misses] = np.arange(len(misses))
    codes = np.full(len(words) + 2 * len(block), code_map[0])
    codes[np.arange(len(words)) + 2 * doc_indices + 1] = code_map[1:][
        dict_encoded.indices.to_numpy()
    ]
    return {
        "sizes": to_single_row_list(np.bincount(doc_indices, minlength=len(block)) + 1),
        "codes": pack_ints(codes),
        "asked": to_single_row_list(distinct_tokens.take(misses)),
    }


def _count_partition_tokens(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial token counts, pre-aggregated across batches before they leave Python."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(tables).group_by("token", use_threads=False)
        return (
            grouped.aggregate([("count", "sum")])
            .rename_columns(["token", "count"])
            .to_batches()
        )

    buffer = []
    for batch in batches:
        words = split_words(pc.ascii_lower(batch["text"]))[0]
        tokens = pa.chunked_array([words, pa.array([END] * len(batch), words.type)])
        buffer.append(pa.table(pc.value_counts(tokens).flatten(), ["token", "count"]))
        if sum(map(len, buffer)) > _COUNT_FLUSH_ROWS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)
