"""Detect benchmark passages in a corpus using spaced seeds, tolerating word substitutions.

A mask selects which positions in a word sequence are hashed, so a substitution affects only the
seeds that include that position (Ma, Tromp and Li, "PatternHunter", 2002). Benchmark and corpus
seeds are joined, and each hit is verified by comparing the surrounding words. Corpus seeds are
prefiltered with a Bloom filter of the benchmark seeds, so only a small fraction is shuffled; the
filter has no false negatives. A small benchmark is broadcast. A large one uses a salted join to
spread the seeds of heavily duplicated passages across tasks.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, shiftrightunsigned
from pyspark.sql.types import StructType

from spendpanel.llm.blocks import (
    to_lowercase_code_points,
    limit_arrow_batch_size,
    sizes_to_offsets,
    iter_text_blocks,
)
from spendpanel.llm.corpus import (
    with_row_key,
    join_broadcast_or_salted,
    filter_by_row_key,
    texts,
)
from spendpanel.operators.joins import null_safe_join
from spendpanel.runtime import materialize_as_table

# Shorter items, such as "yes or no", match uncontaminated texts by chance.
MIN_SIGNIFICANT_WORDS = 5

# The Bloom filter is capped at 2 ** 22 64-bit words (32 MB). A benchmark with tens of millions of
# seeds only increases its false positive rate.
_FILTER_ADDRESS_BITS = (16, 22)
# Offsets of the six-bit hash fields that select which bits a seed sets in its filter word.
_FILTER_BIT_SHIFTS = (16, 22, 28, 34)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Code point range boundaries for kana and Han characters, which are written without spaces.
_UNSPACED_SCRIPT_BOUNDS = np.ravel(
    [
        (0x3040, 0x3100),
        (0x3400, 0xA000),
        (0xF900, 0xFB00),
        (0xFF66, 0xFFA0),
        (0x20000, 0x40000),
    ]
)
_SEED_SCHEMA = (
    "mask string, seed long, position long, n_words long, context array<long>"
)

# Maps each mask to the text lengths it applies to, capped at the window size. None means all.
_Masks = Mapping[str, list[int] | None]


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed settings for matching ``window`` aligned words with up to ``substitutions`` mismatches.

    In a mask, ``#`` positions are hashed and ``-`` positions are ignored. The masks are rejected
    unless they guarantee a hit for every such overlap. Items shorter than the window use separate
    masks and must match in full, with proportionally fewer substitutions.
    """

    masks: tuple[str, ...] = ("#######", "###-#--###", "##--###-#-#")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        if self.window + self.reach > 62 or any(
            mask.strip("-") != mask for mask in self.masks
        ):
            raise ValueError(
                "masks must start and end with #, and the window must be short"
            )
        placements = [
            {shift + offset for offset in offsets}
            for offsets in map(_hashed_positions, self.masks)
            for shift in range(self.window - offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(f"no mask survives substitutions at {mismatches}")

    @property
    def reach(self) -> int:
        """Maximum distance, in words, from the start of a window to a seed it contains."""
        return max(self.window - min(map(len, self.masks)), 2 * self.substitutions)

    def masks_for(self, n_words: int) -> list[str]:
        """Return the masks for an item of ``n_words`` words.

        For a short item with t allowed substitutions, positions are assigned round-robin to 2t + 1
        classes. Each mask ignores t classes, so at least one mask ignores every mismatch.
        """
        if n_words >= self.window:
            return list(self.masks)
        max_substitutions = n_words * self.substitutions // self.window
        period = 2 * max_substitutions + 1
        return [
            "".join(
                "-" if i % period in ignored else "#" for i in range(n_words)
            ).strip("-")
            for ignored in combinations(range(period), max_substitutions)
        ]


def _hashed_positions(mask: str) -> list[int]:
    return [i for i, char in enumerate(mask) if char == "#"]


def find_benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    min_words: int = 1,
) -> DataFrame:
    """Find every span in a document's full ``text`` that overlaps a benchmark item's ``text``.

    Returns ``doc_id``, ``item_id``, ``start``, ``end`` (exclusive) and ``item_start``, with offsets
    in words. A word is an alphanumeric run or a single Han or kana character, compared
    case-insensitively by 64-bit hash. Only items with at least ``min_words`` words are searched
    for, and null or empty texts never match. Null is a valid id, and duplicate rows do not produce
    duplicate spans. Other columns are ignored. The result is empty if either input is empty.
    """
    lengths_by_mask: dict[str, list[int]] = {}
    for n_words in range(min(max(min_words, 1), seeds.window), seeds.window + 1):
        for mask in seeds.masks_for(n_words):
            lengths_by_mask.setdefault(mask, []).append(n_words)
    item_seeds = _extract_seeds(
        benchmark.select("item_id", "text").distinct(), seeds, lengths_by_mask
    )
    benchmark_seeds = materialize_as_table(
        item_seeds.filter(col("n_words") >= min_words)
    )
    used_masks = {
        mask: None for (mask,) in benchmark_seeds.select("mask").distinct().collect()
    }
    candidates = _extract_seeds(
        texts(documents), seeds, used_masks, _build_seed_filter(benchmark_seeds)
    )
    benchmark_seeds = benchmark_seeds.withColumnsRenamed(
        {"position": "item_position", "context": "item_context"}
    )
    hits = join_broadcast_or_salted(
        candidates.drop("mask", "n_words"),
        benchmark_seeds.drop("mask"),
        "seed",
        "doc_id",
    )
    return _merge_spans(_verify_hits(hits, seeds))


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    min_words: int = MIN_SIGNIFICANT_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``longest_overlap`` (in words) per row.

    The statistics cover all results of ``find_benchmark_overlaps``, but a row is flagged only if an
    overlap has at least ``min_words`` words. Rows with the same id get the same statistics.
    """
    overlaps_by_doc = find_benchmark_overlaps(documents, benchmark, seeds).groupBy(
        "doc_id"
    )
    overlap_stats = overlaps_by_doc.agg(
        expr("count(DISTINCT struct(item_id)) AS n_items"),
        expr("max(end - start) AS longest"),
    )
    return null_safe_join(
        documents.select("doc_id"), overlap_stats, ["doc_id"], "left"
    ).selectExpr(
        "doc_id",
        f"coalesce(longest >= {min_words}, false) AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(longest, 0) AS longest_overlap",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    min_words: int = MIN_SIGNIFICANT_WORDS,
) -> DataFrame:
    """Drop rows whose own text overlaps an item of at least ``min_words`` words. Keeps all columns."""
    overlaps = find_benchmark_overlaps(
        with_row_key(documents), benchmark, seeds, min_words
    )
    return filter_by_row_key(documents, overlaps, keep=False)


def _extract_seeds(
    df: DataFrame,
    seeds: SpacedSeeds,
    masks: _Masks,
    bloom_filter: Broadcast | None = None,
) -> DataFrame:
    """Extract seeds and their context from (id, text) rows, applying ``bloom_filter`` if given."""
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType([df.schema[0], *StructType.fromDDL(_SEED_SCHEMA)])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_offset, block in iter_text_blocks(batch["text"]):
                for row_indices, *columns in _iter_block_seeds(
                    block, seeds, masks, bloom_filter and bloom_filter.value
                ):
                    yield pa.record_batch(
                        [batch[0].take(row_offset + row_indices), *columns],
                        schema.names,
                    )

    return df.mapInArrow(process_batches, schema)


def _iter_block_seeds(
    block: pa.Array, seeds: SpacedSeeds, masks: _Masks, bloom_filter: np.ndarray | None
) -> Iterator[tuple]:
    word_hashes, row_indices = _hash_words(block)
    word_counts = np.bincount(row_indices, minlength=len(block))
    positions = np.arange(len(word_hashes)) - sizes_to_offsets(word_counts)[row_indices]
    padded = np.append(
        word_hashes, np.zeros(max(map(len, masks), default=0), np.uint64)
    )
    context_offsets = np.arange(-seeds.reach, seeds.window)
    for mask, lengths in masks.items():
        mask_offsets = _hashed_positions(mask)
        hashes = np.full(
            len(word_hashes), sum(1 << offset for offset in mask_offsets), np.uint64
        )
        for offset in mask_offsets:
            hashes += padded[offset : offset + len(word_hashes)]
            hashes *= np.uint64(_HASH_MULTIPLIER)
        indices = (
            np.arange(len(word_hashes))
            if bloom_filter is None
            else _probe_filter(hashes, bloom_filter)
        )
        indices = indices[
            positions[indices] + mask_offsets[-1] < word_counts[row_indices[indices]]
        ]
        if lengths:
            indices = indices[
                np.isin(
                    np.minimum(word_counts[row_indices[indices]], seeds.window), lengths
                )
            ]
        context_positions = positions[indices, None] + context_offsets
        n_words = word_counts[row_indices[indices]]
        in_bounds = (context_positions >= 0) & (context_positions < n_words[:, None])
        context = (
            word_hashes.take(indices[:, None] + context_offsets, mode="clip")
            * in_bounds
        ).view(np.int64)
        contexts = pa.ListArray.from_arrays(
            np.arange(len(indices) + 1) * len(context_offsets), context.ravel()
        )
        seed_hashes = hashes[indices].view(np.int64)
        yield row_indices[indices], pa.repeat(
            mask, len(indices)
        ), seed_hashes, positions[indices], n_words, contexts


def _hash_words(block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a nonzero polynomial hash and the source row index for each word."""
    code_points, text_starts = to_lowercase_code_points(block, str.isalnum)
    in_word = code_points != 0
    is_joinable = in_word.copy()
    high_indices = np.flatnonzero(code_points >= _UNSPACED_SCRIPT_BOUNDS[0])
    is_joinable[high_indices] = (
        np.searchsorted(_UNSPACED_SCRIPT_BOUNDS, code_points[high_indices], "right") % 2
        == 0
    )
    word_starts = (
        np.flatnonzero(in_word[1:] & ~(is_joinable[1:] & is_joinable[:-1])) + 1
    )
    powers = np.full(len(code_points), _HASH_MULTIPLIER, np.uint64).cumprod()
    # Rescale each sum to a common power so that a word's hash is independent of its position.
    inverse_power = np.uint64(pow(_HASH_MULTIPLIER, -len(code_points), 1 << 64))
    hashes = (
        np.add.reduceat(code_points * powers, word_starts)
        * powers[::-1][word_starts]
        * inverse_power
    )
    row_indices = np.repeat(
        np.arange(len(block)), np.diff(np.searchsorted(word_starts, text_starts))
    )
    return (hashes ^ (hashes >> np.uint64(29))) | np.uint64(1), row_indices


def _build_seed_filter(benchmark_seeds: DataFrame) -> Broadcast:
    """Build and broadcast a blocked Bloom filter in which each seed sets four bits of one word."""
    min_bits, max_bits = _FILTER_ADDRESS_BITS
    address_bits = min(
        max((4 * benchmark_seeds.count()).bit_length(), min_bits), max_bits
    )
    bitmask = " | ".join(
        f"shiftleft(1L, int(seed >> {shift} & 63))" for shift in _FILTER_BIT_SHIFTS
    )
    address = shiftrightunsigned("seed", 64 - address_bits)
    nonzero_words = (
        benchmark_seeds.groupBy(address).agg(expr(f"bit_or({bitmask})")).toArrow()
    )
    filter_words = np.zeros(1 << address_bits, np.int64)
    filter_words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return benchmark_seeds.sparkSession.sparkContext.broadcast(
        filter_words.view(np.uint64)
    )


def _probe_filter(hashes: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that the Bloom filter might contain."""
    filter_words = bloom_filter[
        (hashes >> np.uint64(65 - len(bloom_filter).bit_length())).view(np.int64)
    ]
    indices = np.flatnonzero(filter_words)
    for shift in _FILTER_BIT_SHIFTS:
        indices = indices[
            filter_words[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
        ]
    return indices


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Keep hits that fall in a window with enough matching words, and return the matched spans."""
    match_bits = """aggregate(
        transform(context, (word, k) -> IF(word = item_context[k] AND word != 0, 1L << k, 0L)),
        0L, (bits, bit) -> bits | bit)"""
    window_masks = ", ".join(
        f"{(1 << seeds.window) - 1 << shift}L" for shift in range(seeds.reach + 1)
    )
    n_compared = f"least(n_words, {seeds.window})"
    min_matches = (
        f"{n_compared} - {n_compared} * {seeds.substitutions} DIV {seeds.window}"
    )
    verified_bits = f"""aggregate(
        array({window_masks}), 0L,
        (bits, span) -> bits | IF(bit_count(equal & span) >= {min_matches}, equal & span, 0L))"""
    nonzero_bits = (
        f"array_remove(transform(array({match_bits}), equal -> {verified_bits}), 0L)"
    )
    return hits.withColumn("bits", explode(expr(nonzero_bits))).selectExpr(
        "doc_id",
        "item_id",
        "position - item_position AS shift",
        f"position - {seeds.reach} + bit_count((bits & -bits) - 1) AS start",
        f"position - {seeds.reach} + length(bin(bits)) AS end",
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each alignment.

    Window partitions stay small, as an alignment has at most one distinct start per item word.
    """
    alignment_keys = ["doc_id", "item_id", "shift"]
    window_spec = Window.partitionBy(*alignment_keys).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(*alignment_keys, "start")
        .agg(F.max("end").alias("end"))
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("stretch", count_if("after_gap").over(window_spec))
        .groupBy(*alignment_keys, "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .selectExpr("doc_id", "item_id", "start", "end", "start - shift AS item_start")
    )
