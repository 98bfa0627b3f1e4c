"""Tests that SimHash fingerprints and near-duplicate groups match an all-pairs reference."""

import random
from itertools import combinations

import pytest
import xxhash

from spendpanel.llm import simhash
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.samples import EDGE_CASE_DOCUMENTS, generate_text, words

UINT64_MASK = (1 << 64) - 1


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    tokens = words(text)
    shingles = (
        [tokens[i : i + 4] for i in range(max(len(tokens) - 3, 1))] if tokens else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_close_pairs(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


def reference_groups(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {value for _, value in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_close_pairs(fingerprints, 4)
    )
    rows_with_id = sorted(
        (row for row in doc_fingerprints if row[0] is not None), reverse=True
    )
    min_doc_ids = {components[value]: doc_id for doc_id, value in rows_with_id}
    return [
        (doc_id, value, min_doc_ids.get(components[value]))
        for doc_id, value in doc_fingerprints
    ]


def generate_random_walks(seed, n_walks, n_steps):
    """Generate fingerprints by flipping 1-6 bits per step, including low- and high-order bits."""
    rng, fingerprints = random.Random(seed), set()
    for walk in range(n_walks):
        value = [0, UINT64_MASK, rng.getrandbits(64)][min(walk, 2)]
        bit_positions = [range(64), range(12), range(54, 64)][walk % 3]
        for _ in range(n_steps):
            fingerprints.add(to_signed_int64(value))
            value ^= sum(
                1 << bit for bit in rng.sample(bit_positions, rng.randint(1, 6))
            )
    return fingerprints


def test_groups_match_all_pairs_reference(documents):
    rows = [(n, generate_text(n % 12, 400) + " extra" * (n // 12)) for n in range(72)]
    rows += [
        (80, "One two THREE"),
        (81, "one\ttwo\nthree "),
        (82, generate_text(99, 200_000)),
    ]
    rows += EDGE_CASE_DOCUMENTS
    expected = reference_groups(rows)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) > 12
    assert_same_rows(simhash.find_near_duplicate_groups(documents(rows)), expected)


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_components_match_all_pairs_within_hamming_distance(table, distance):
    fingerprints = generate_random_walks(distance, 30, 12)
    edges = collect_tuples(
        simhash.link_fingerprints(
            table("fingerprint long", zip(fingerprints)), distance
        )
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_splitting_oversized_buckets_preserves_components(table, monkeypatch):
    monkeypatch.setattr(simhash, "MAX_BUCKET_VARIANTS", 2000)
    fingerprints = {
        value >> 40 << 40 for value in generate_random_walks(1, 12, 15)
    } | generate_random_walks(2, 4, 8)
    edges = collect_tuples(
        simhash.link_fingerprints(table("fingerprint long", zip(fingerprints)), 4)
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, 4)
    )


def test_deduplication_keeps_one_row_per_group(documents):
    text = generate_text(1, 2000)
    expected = [
        (1, text),
        (5, generate_text(2, 50)),
        (6, None),
        (None, generate_text(3, 50)),
        (1, generate_text(4, 50)),
    ]
    duplicates = [(n, text + " end" * (n % 2)) for n in range(10, 300)] + [
        (None, text),
        expected[1],
        (7, " "),
    ]
    assert_same_rows(
        simhash.drop_near_duplicates(documents(duplicates + expected)),
        documents(expected),
    )
