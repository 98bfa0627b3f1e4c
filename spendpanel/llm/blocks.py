"""Helpers for processing text in size-bounded blocks inside Spark tasks."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

BLOCK_BYTES, BATCH_BYTES = 1 << 20, 1 << 22

# Operators have a memory overhead of a few kilobytes per row, regardless of text length.
_MIN_ROW_BYTES = 1 << 11
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the user has configured a size."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


class _PickleByValue:
    """Wrapper that serializes an object and its class with cloudpickle and unpickles unwrapped."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each worker loads it once and caches it across tasks."""
    return SparkSession.active().sparkContext.broadcast(_PickleByValue(model))


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(start_row, block)`` slices of whole texts, replacing nulls with empty strings."""
    texts = texts.fill_null("")
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        max_end = (
            int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1
        )
        end = min(max(max_end, start + 1), start + block_bytes // _MIN_ROW_BYTES)
        yield start, texts[start:end]
        start = end


def map_text_blocks(
    func: Callable[[pa.Array], pa.Array],
    text: Column,
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to blocks of texts in an Arrow UDF. It must return one value per text."""
    limit_arrow_batch_size(SparkSession.active())

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(block) for _, block in iter_text_blocks(batch, block_bytes)]
        )

    return arrow_udf(process_batch, result_type)(text)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the non-empty words and their row indices."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.not_equal(pc.binary_length(words), 0)
    return (
        words.filter(non_empty),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )


def to_lowercase_code_points(
    texts: pa.Array, keep_char: Callable[[str], bool]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a flat array of lowercase code points, with the offset of each text.

    Characters rejected by ``keep_char`` map to 0, and each text is padded with a 0 on both sides.
    """
    padded = [
        f"\0{text.decode(errors='replace')}\0"
        for text in texts.cast("binary").to_pylist()
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    counts = np.bincount(code_points)
    casefold_table = np.zeros(len(counts), np.uint32)
    for code_point in np.flatnonzero(counts).tolist():
        if keep_char(chr(code_point)):
            casefold_table[code_point] = ord(chr(code_point).casefold()[0])
    return casefold_table[code_points], sizes_to_offsets(
        np.fromiter(map(len, padded), np.int64)
    )
