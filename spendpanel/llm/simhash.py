"""Near-duplicate detection by SimHash, with a meet-in-the-middle search for close fingerprints.

Two fingerprints are within Hamming distance r if and only if some value is within r/2 of both. Each
distinct fingerprint therefore emits every variant in its Hamming ball of half the radius.
Fingerprints that share a variant become candidate pairs, which are verified and linked.

A ball is large (2,081 variants for a distance of 4), so it is shuffled in factored form. Variants
are bucketed by their low bits; one row represents all of a fingerprint's variants in one bucket,
and the task processing that bucket expands them. Skewed buckets are split on additional bits.
Every variant is generated, so the search is exact.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, collect_list, explode, lit

from spendpanel.llm.blocks import map_text_blocks, split_words, sizes_to_offsets
from spendpanel.llm.corpus import (
    broadcast_if_small,
    with_row_key,
    join_salted,
    filter_by_row_key,
    texts,
)
from spendpanel.operators.components import with_connected_component
from spendpanel.runtime import materialize_as_table, repartition_for_parallelism

FINGERPRINT_BITS = 64
HASH_SEED = 42
# Maximum number of variants a task sorts at once.
MAX_BUCKET_VARIANTS = 1 << 21

_MIN_BUCKET_BITS = 12
_SPLIT_BITS = 12


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Return the SimHash as a signed long: a bitwise majority vote over the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. Repeated shingles count every time. A
    text shorter than ``shingle_words`` is one shingle; a null or blank text has fingerprint zero.
    """
    return map_text_blocks(
        partial(_compute_fingerprints, shingle_words=shingle_words), text, "long"
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, the ``fingerprint`` of ``text``, and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. Null and blank texts are linked like any others.
    Duplicate rows are preserved. Null ids are ignored when labeling components, so a component with
    only null ids has a null ``component_id``. Empty input gives an empty result.
    """
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    fingerprinted = materialize_as_table(texts(documents).select("doc_id", fingerprint))
    distinct = fingerprinted.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")
    )
    distinct = materialize_as_table(
        repartition_for_parallelism(distinct, "fingerprint")
    )
    edges = link_fingerprints(distinct.select("fingerprint"), max_distance)
    components = materialize_as_table(
        with_connected_component(distinct, "fingerprint", edges, "root")
    )
    component_ids = components.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labeled = join_salted(components, component_ids, "root", "fingerprint").select(
        "fingerprint", "component_id"
    )
    grouped = join_salted(fingerprinted, labeled, "fingerprint", "doc_id")
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep exactly one row, with the smallest id, per group from ``find_near_duplicate_groups``."""
    groups = find_near_duplicate_groups(with_row_key(documents), **options)
    is_canonical = (col("doc_id") == col("component_id")).alias("stays")
    key_counts = groups.groupBy("doc_id", is_canonical).count()
    duplicate_keys = materialize_as_table(key_counts.filter("NOT stays OR count > 1"))
    unique_docs = filter_by_row_key(documents, duplicate_keys, keep=False)
    repeated_canonical_keys = duplicate_keys.filter("stays")
    if repeated_canonical_keys.count() == 0:
        return unique_docs
    deduplicated = filter_by_row_key(
        documents, repeated_canonical_keys, keep=True
    ).dropDuplicates(["doc_id", "text"])
    return unique_docs.union(deduplicated)


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges giving the same components as all distinct pairs within ``max_distance``."""
    radius = (max_distance + 1) // 2
    n_variants = fingerprints.count() * _hamming_ball_size(FINGERPRINT_BITS, radius)
    bucket_bits = max(
        (8 * n_variants // MAX_BUCKET_VARIANTS).bit_length(), _MIN_BUCKET_BITS
    )
    rows = _expand_bucket_variants(
        fingerprints.withColumn("bucket", lit(0).cast("long")), 0, bucket_bits, radius
    )
    edge_dfs = []
    while bucket_bits < FINGERPRINT_BITS:
        bucket_size = F.sum(
            _remaining_ball_size(bucket_bits, FINGERPRINT_BITS - bucket_bits, radius)
        ).alias("load")
        bucket_sizes = rows.groupBy("bucket").agg(bucket_size)
        skewed_buckets = broadcast_if_small(
            bucket_sizes.filter(f"load > {MAX_BUCKET_VARIANTS}")
        )
        if skewed_buckets.count() == 0:
            break
        edge_dfs.append(
            _link_bucket_collisions(
                rows.join(skewed_buckets, "bucket", "left_anti"),
                bucket_bits,
                max_distance,
            )
        )
        skewed_rows = materialize_as_table(
            rows.join(skewed_buckets, "bucket", "left_semi")
        )
        next_bits = min(bucket_bits + _SPLIT_BITS, FINGERPRINT_BITS)
        rows = _expand_bucket_variants(skewed_rows, bucket_bits, next_bits, radius)
        bucket_bits = next_bits
    return reduce(
        DataFrame.union,
        edge_dfs,
        _link_bucket_collisions(rows, bucket_bits, max_distance),
    )


def _compute_fingerprints(block: pa.Array, shingle_words: int) -> pa.Array:
    words, text_indices = split_words(pc.ascii_lower(block))
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")
    joined_bytes = joined.cast(pa.binary())[0].as_py()
    word_starts = sizes_to_offsets(pc.binary_length(words).to_numpy() + 1)
    text_starts = sizes_to_offsets(np.bincount(text_indices, minlength=len(block)))
    window_starts = np.arange(len(words))
    window_ends = np.minimum(
        window_starts + shingle_words, text_starts[text_indices + 1]
    )
    is_shingle = (window_ends - window_starts == shingle_words) | (
        window_starts == text_starts[text_indices]
    )
    byte_starts = word_starts[window_starts[is_shingle]]
    byte_ends = word_starts[window_ends[is_shingle]] - 1
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    spans = zip(byte_starts.tolist(), byte_ends.tolist(), strict=True)
    hashes = np.array(
        [digest(joined_bytes[start:end], seed) for start, end in spans], "<u8"
    )

    # Count set bits using a histogram of each of the hashes' eight bytes.
    text_indices = text_indices[is_shingle]
    byte_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=256 * len(block)).reshape(
            -1, 256
        )
        @ byte_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(block))[:, None]
    )
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _hamming_ball_size(n_bits: int, radius: int) -> int:
    return sum(math.comb(n_bits, n_flips) for n_flips in range(radius + 1))


def _flip_masks(low: int, high: int, radius: int) -> np.ndarray:
    """Return all masks with up to ``radius`` bits set in ``[low, high)``, ordered by popcount."""
    bits = [1 << bit for bit in range(low, high)]
    masks = [
        sum(subset) for size in range(radius + 1) for subset in combinations(bits, size)
    ]
    return np.array(masks, np.uint64)


def _low_bits(n_bits: int) -> Column:
    return col("fingerprint").bitwiseAND(
        -1 if n_bits == FINGERPRINT_BITS else (1 << n_bits) - 1
    )


def _remaining_ball_size(bucket_bits: int, width: int, radius: int) -> Column:
    """Count the variants of the next ``width`` bits, given the flips already used by the bucket."""
    flips_used = bit_count(col("bucket").bitwiseXOR(_low_bits(bucket_bits)))
    return lit(
        [_hamming_ball_size(width, radius - n_flips) for n_flips in range(radius + 1)]
    )[flips_used]


def _expand_bucket_variants(
    rows: DataFrame, low: int, high: int, radius: int
) -> DataFrame:
    """Extend each row's bucket key with every variant of the bits in ``[low, high)``."""
    masks = lit(_flip_masks(low, high, radius).view(np.int64).tolist()).cast(
        "array<long>"
    )
    flip = explode(F.slice(masks, 1, _remaining_ball_size(low, high - low, radius)))
    variant_bits = _low_bits(high).bitwiseXOR(_low_bits(low)).bitwiseXOR(col("flip"))
    bucket = col("bucket").bitwiseOR(variant_bits).alias("bucket")
    return rows.withColumn("flip", flip).select("fingerprint", bucket)


def _link_bucket_collisions(
    rows: DataFrame, bucket_bits: int, max_distance: int
) -> DataFrame:
    """Shuffle by bucket and link the fingerprints that share a variant."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = _flip_masks(bucket_bits, FINGERPRINT_BITS, (max_distance + 1) // 2)
        for batch in batches:
            buckets = batch["bucket"].to_numpy().view(np.uint64)
            bucket_members = (
                members.values.to_numpy().view(np.uint64)
                for members in batch["holders"]
            )
            edges = [
                _link_within_bucket(
                    bucket, bucket_bits, np.sort(members), masks, max_distance
                )
                for bucket, members in zip(buckets, bucket_members, strict=True)
            ]
            yield pa.record_batch(list(np.hstack(edges).view(np.int64)), ["a", "b"])

    fingerprints = collect_list("fingerprint").alias("holders")
    buckets = (
        repartition_for_parallelism(rows, "bucket")
        .groupBy("bucket")
        .agg(fingerprints)
        .filter("size(holders) > 1")
    )
    return buckets.mapInArrow(link_partition, "a long, b long")


def _link_within_bucket(
    bucket: np.uint64,
    bucket_bits: int,
    fingerprints: np.ndarray,
    masks: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return a bucket's edges as a 2 x N array of fingerprints, at most one edge per fingerprint.

    Fingerprints sharing a variant are paired with the one nearest to that variant, not all-to-all.
    If any two have distances to the variant that sum to at most ``max_distance``, both are also
    within ``max_distance`` of the nearest one.
    """
    radius = (max_distance + 1) // 2
    base_variants = fingerprints & ~np.uint64((1 << bucket_bits) - 1) | bucket
    flips_used = np.bitwise_count(base_variants ^ fingerprints)
    variants, source_indices = [], []
    for n_flips in range(radius + 1):
        rows = np.flatnonzero(flips_used == n_flips)
        ball = masks[
            : _hamming_ball_size(FINGERPRINT_BITS - bucket_bits, radius - n_flips)
        ]
        variants.append((base_variants[rows, None] ^ ball).ravel())
        source_indices.append(np.repeat(rows, len(ball)))
    variants = np.concatenate(variants)
    source_indices = np.concatenate(source_indices)

    order = np.argsort(variants)
    equals_next = np.diff(variants[order]) == 0
    collisions = order[np.append(equals_next, False) | np.append(False, equals_next)]
    variants = variants[collisions]
    source_indices = source_indices[collisions]
    order = np.lexsort(
        (
            source_indices,
            np.bitwise_count(variants ^ fingerprints[source_indices]),
            variants,
        )
    )
    source_indices = source_indices[order]
    nearest = source_indices[np.searchsorted(variants, variants)]

    a, b = np.divmod(
        np.unique(source_indices * len(fingerprints) + nearest), len(fingerprints)
    )
    within_distance = (
        np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
    )
    roots = _connected_components(
        len(fingerprints), a[within_distance], b[within_distance]
    )
    non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
    return fingerprints[np.stack([non_roots, roots[non_roots]])]


def _connected_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label ``size`` nodes with the smallest node in their component, given edges ``(a, b)``."""
    roots = np.arange(size)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
