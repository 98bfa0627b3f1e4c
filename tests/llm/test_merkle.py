"""Test Merkle roots and proofs against a reference implementation, and test tamper detection."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from spendpanel.llm import merkle
from spendpanel.llm.merkle import (
    audit_copy,
    build_manifest,
    leaf_hash,
    find_manifest_gaps,
    proof_digest,
    verify_leaves,
)
from spendpanel.runtime import materialize_as_table
from tests.helpers import assert_same_rows, get_final_plan, get_shuffle_sizes
from tests.llm.samples import EDGE_CASE_DOCUMENTS, generate_text


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def reference_leaf_hash(*fields):
    return digest(
        *("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    )


def reference_merkle_tree(nodes, fan_out):
    """Return the Merkle root and the sibling hashes on each node's path to the root."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        chunks = [nodes[i : i + fan_out] for i in range(0, len(nodes), fan_out)]
        for proof, pos in zip(proofs, positions, strict=True):
            proof += [
                node
                for k, node in enumerate(chunks[pos // fan_out])
                if k != pos % fan_out
            ]
        nodes, positions = [digest(*chunk) for chunk in chunks], [
            pos // fan_out for pos in positions
        ]
    return nodes[0], proofs


def reference_manifest(leaves, fan_out=2):
    """Build (id, leaf, subroot, root, proof digest) manifest rows from (group, id, leaf) tuples."""
    groups = defaultdict(list)
    for group, key, leaf in leaves:
        groups[group is not None, (group or "").encode()].append(
            (key is not None, key, leaf)
        )
    sorted_groups = [sorted(groups[group]) for group in sorted(groups)]
    subtrees = [
        reference_merkle_tree([leaf for *_, leaf in members], fan_out)
        for members in sorted_groups
    ]
    root, group_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return [
        (key, leaf, subroot, root, digest(*leaf_proof, *group_proof))
        for members, (subroot, leaf_proofs), group_proof in zip(
            sorted_groups, subtrees, group_proofs, strict=True
        )
        for (_, key, leaf), leaf_proof in zip(members, leaf_proofs, strict=True)
    ]


def summarize_manifest(manifest_df):
    verified_df = verify_leaves(manifest_df).filter("verified")
    return verified_df.select("doc_id", "leaf", "subroot", "root", proof_digest())


@pytest.mark.parametrize(("fan_out", "tile_rows"), [(2, 4096), (2, 4), (3, 9)])
def test_manifest_matches_reference_for_boundary_group_sizes(
    table, monkeypatch, fan_out, tile_rows
):
    monkeypatch.setattr(merkle, "MAX_TILE_ROWS", tile_rows)
    group_names = [
        None,
        "",
        "B",
        "a",
        "é",
        "\N{FULLWIDTH TILDE}",
        "😀",
        "en",
        "en ",
        "z",
    ]
    group_sizes = dict(
        zip(group_names, [1, 2, 3, 4, 5, 9, 10, 16, 17, 37], strict=True)
    )
    keys = [
        (name, 7 * n % size - 3)
        for name, size in group_sizes.items()
        for n in range(size)
    ]
    leaves = [(*key, reference_leaf_hash(*key)) for key in keys]
    leaves_df = table("lang string, doc_id long, leaf string", leaves)
    manifest_df = build_manifest(leaves_df, "lang", "doc_id", fan_out)
    assert_same_rows(
        summarize_manifest(manifest_df), reference_manifest(leaves, fan_out)
    )


def test_manifest_includes_edge_case_rows_and_preserves_colliding_columns(documents):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (None, None),
        (1, "-"),
        (2, generate_text(0, 200_000)),
    ]
    colliding_columns = dict.fromkeys(
        ["group", "node", "size", "position", "tile", "root"], lit("mine")
    )
    leaves_df = documents(rows).withColumns(
        colliding_columns | {"leaf": leaf_hash(["doc_id", "text"])}
    )
    manifest_df = build_manifest(leaves_df.drop("text"), "node", "doc_id")
    preserved_df = manifest_df.filter(
        "group = 'mine' AND size = 'mine' AND row = 'row'"
    )
    expected = reference_manifest(
        [("", row[0], reference_leaf_hash(*row)) for row in rows]
    )
    assert_same_rows(summarize_manifest(preserved_df), expected)


def test_single_leaf_is_its_own_root(table):
    manifest_df = build_manifest(
        table("doc_id long, leaf string", [(1, "ab")]), "doc_id", "doc_id"
    )
    assert_same_rows(summarize_manifest(manifest_df), [(1, "ab", "ab", "ab", digest())])


def test_audit_reports_all_differences_and_rejects_forged_entries(documents):
    def build_leaves(rows):
        return documents(rows).select(
            "doc_id", "seed", leaf_hash(["doc_id", "text"]).alias("leaf")
        )

    original_rows = [
        (1, "same"),
        (2, "old"),
        (3, "gone"),
        (4, "twice"),
        (4, "twice"),
        (None, "same"),
    ]
    copy_df = build_leaves(
        [(1, "same"), (2, "new"), (4, "twice"), (5, "more"), (None, "same")]
    )
    manifest_df = build_manifest(build_leaves(original_rows), "seed", "doc_id")
    root = manifest_df.first().root
    other_diffs = [(3, "missing"), (4, "missing"), (5, "added")]
    assert_same_rows(
        audit_copy(copy_df, manifest_df, "doc_id", root), [(2, "changed"), *other_diffs]
    )
    # Forge the manifest entry so that it matches the changed row.
    forged_df = manifest_df.replace(
        reference_leaf_hash(2, "old"), reference_leaf_hash(2, "new"), "leaf"
    )
    assert_same_rows(
        verify_leaves(forged_df).filter("NOT verified")[["doc_id"]], [(2,)]
    )
    assert_same_rows(
        audit_copy(copy_df, forged_df, "doc_id", root), [(2, "added"), *other_diffs]
    )


def test_identical_rows_do_not_cause_partition_skew(spark, monkeypatch, settings):
    monkeypatch.setattr(merkle, "MAX_TILE_ROWS", 64)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    leaves_df = spark.range(4000).selectExpr(
        "'en' AS lang", "1 AS doc_id", "'ab' AS leaf"
    )
    manifest_df = build_manifest(leaves_df, "lang", "doc_id")
    assert "SinglePartition" not in get_final_plan(manifest_df)
    large_shuffles = [
        sizes for sizes in get_shuffle_sizes(manifest_df) if sum(sizes) > 9999
    ]
    assert large_shuffles and all(
        max(sizes) < 0.4 * sum(sizes) for sizes in large_shuffles
    )


@pytest.mark.parametrize(
    ("fan_out", "paths"),
    [
        (2, [[], [0, 0, 0, 1], [0, 0, 1], [0, 0, 1, 1], [0, 1], [1]]),
        (3, [[], [0, 0, 1], [0, 0, 2], [0, 1], [0, 1, 1], [1]]),
    ],
)
def test_detects_row_deleted_along_with_its_manifest_entry(table, fan_out, paths):
    # Five identical leaves in one group and a single leaf in another.
    leaves = [(n // 5, n, reference_leaf_hash(n // 5)) for n in range(6)]
    leaves_df = table("path int, slots int, leaf string", leaves)
    manifest_df = materialize_as_table(
        build_manifest(leaves_df, "path", "slots", fan_out)
    )
    root = manifest_df.first().root
    assert find_manifest_gaps(manifest_df.union(manifest_df), root).isEmpty()
    for deleted_id, path in enumerate(paths):
        assert_same_rows(
            find_manifest_gaps(manifest_df.filter(f"slots != {deleted_id}"), root),
            [(path,)],
        )
    assert_same_rows(find_manifest_gaps(manifest_df, digest("another root")), [([],)])


def test_detects_row_duplicated_along_with_its_manifest_entry(table):
    leaves_df = table(
        "doc_id long, leaf string", [(n, reference_leaf_hash(n)) for n in (1, 1, 2)]
    )
    manifest_df = materialize_as_table(build_manifest(leaves_df, "doc_id", "doc_id"))
    tampered_dfs = (
        df.union(df.filter("doc_id = 2")) for df in (leaves_df, manifest_df)
    )
    assert_same_rows(
        audit_copy(*tampered_dfs, "doc_id", manifest_df.first().root), [(2, "added")]
    )
