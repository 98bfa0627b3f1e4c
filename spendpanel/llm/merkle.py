"""Merkle tree over a dataset, with a single root hash and an inclusion proof for every row.

Hashes are lowercase hex SHA-256 digests of the concatenated input strings. On each level, every
``fan_out`` consecutive nodes (or fewer, at the end) are hashed into a parent until one remains.

Nodes are numbered across partitions and split into tiles, each an entire subtree. One window per
tile then computes several levels without another shuffle. A node is stored in the row of its first
leaf, so lag and lead can fetch its siblings at fixed offsets, and the first child's row computes
the parent hash. The tile roots are the input nodes of the next pass. No window partition or join
key has more rows than a tile.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    reverse,
    sha2,
    struct,
    transform,
    when,
)

from spendpanel.operators.joins import null_safe_join, union_by_name
from spendpanel.operators.ranking import with_rank_and_size
from spendpanel.runtime import materialize_as_table

MAX_TILE_ROWS = 4096

_DIGEST_CHARS = 64
_PROOF_STEP_TYPE = "struct<before: string, after: string>"
_TILE_KEY = ["group", "tile"]


def leaf_hash(fields: Sequence[str | Column]) -> Column:
    """Hash the fields, encoding each as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
    parts = []
    for field in fields:
        text = (col(field) if isinstance(field, str) else field).cast("string")
        length_prefix = concat(octet_length(text).cast("string"), lit(":"))
        parts += [coalesce(length_prefix, lit("-")), text]
    return sha2(concat_ws("", *parts), 256)


def build_manifest(
    leaves: DataFrame, group: str, order: str, fan_out: int = 2
) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` columns to rows whose hash is in ``leaf``.

    The leaves of each ``group`` are sorted by ``order`` and hashed into a subroot; a single leaf is
    its own subroot. The subroots are then sorted by group and hashed into the root. Sorting is
    ascending with nulls first, strings are compared bytewise, and ties are broken by leaf hash.
    Duplicate rows are separate leaves. A proof has one step per level up to the root, holding the
    siblings ``before`` and ``after`` the node.

    Existing columns with the three output names are replaced, and all others are preserved. They
    are shuffled with the leaves, so drop large text columns first. Empty input gives no rows.
    """
    if not 2 <= fan_out <= MAX_TILE_ROWS:
        raise ValueError(f"fan_out must be from 2 to {MAX_TILE_ROWS}")
    input_df = leaves.drop("subroot", "root", "proof")
    rows_df = input_df.select(col(group), col(order), "leaf", struct("*"))
    # A unique tiebreaker lets the sort spread identical rows across partitions, avoiding skew.
    row_id = monotonically_increasing_id()
    rows_df = rows_df.toDF("group", "order", "node", "row").withColumn("serial", row_id)
    nodes_df = _with_positions(
        materialize_as_table(rows_df), ["order", "node", "serial"]
    )

    def build_root_proof(root_df: DataFrame) -> DataFrame:
        return root_df.selectExpr(
            "*", "node AS root", f"CAST(array() AS array<{_PROOF_STEP_TYPE}>) AS proof"
        )

    def build_subroot_proofs(subroots_df: DataFrame) -> DataFrame:
        top_nodes_df = _with_positions(
            subroots_df.selectExpr("0 AS group", "node", "group AS row"), ["row"]
        )
        return _build_proofs(top_nodes_df, fan_out, build_root_proof).selectExpr(
            "row AS group", "0L AS position", "node AS subroot", "root", "proof"
        )

    return _build_proofs(nodes_df, fan_out, build_subroot_proofs).select(
        "row.*", "subroot", "root", "proof"
    )


def root_from_proof(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """Recompute the root hash from a leaf and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(proof: Column | str = "proof") -> Column:
    """Hash a proof's siblings, concatenated level by level and left to right."""
    siblings = transform(proof, lambda step: concat(step["before"], step["after"]))
    return sha2(array_join(siblings, ""), 256)


def verify_leaves(manifest: DataFrame, leaf_col: str = "leaf") -> DataFrame:
    """Add ``folded_root``, recomputed from ``leaf_col``, and ``verified``, true if it is the root."""
    recomputed_df = manifest.withColumn("folded_root", root_from_proof(leaf_col))
    return recomputed_df.withColumn(
        "verified", col("folded_root").eqNullSafe(col("root"))
    )


def audit_copy(
    leaves: DataFrame, manifest: DataFrame, key: str, trusted_root: str
) -> DataFrame:
    """Return each ``key`` whose leaves differ between a copy and a manifest, with a ``status``.

    The status is ``added``, ``missing`` or ``changed``. Only manifest entries that verify against
    the trusted root are used, so a changed row with a matching forged entry is reported as
    ``added``. Duplicate rows in the copy each count, while manifest entries are deduplicated by
    tree position. Null is treated as a regular key.

    A row deleted along with its manifest entry leaves no key to report; use ``find_manifest_gaps``
    to detect those. A copy is intact if both functions return no rows.
    """
    key_and_leaf = col(key).alias("key"), "leaf"
    entries_df = (
        _verified_entries(manifest, trusted_root)
        .select(*key_and_leaf, _count_siblings("before"))
        .distinct()
    )
    delta_dfs = (
        df.select("key", "leaf", lit(sign).alias("surplus"))
        for df, sign in ((leaves.select(*key_and_leaf), 1), (entries_df, -1))
    )
    net_counts_df = (
        union_by_name(delta_dfs)
        .groupBy("key", "leaf")
        .agg(F.sum("surplus").alias("surplus"))
    )
    status = when(F.min("surplus") > 0, "added").when(F.max("surplus") < 0, "missing")
    mismatches_df = (
        net_counts_df.filter("surplus != 0")
        .groupBy("key")
        .agg(status.otherwise("changed"))
    )
    return mismatches_df.toDF(key, "status")


def find_manifest_gaps(manifest: DataFrame, trusted_root: str) -> DataFrame:
    """Return the tree paths at which a manifest is missing entries.

    The result is empty if and only if every leaf under the trusted root has an entry. Each ``path``
    lists zero-based child indices from the root to a subtree whose first leaf has no verified
    entry. Other leaves of that subtree may also be missing. An empty manifest yields the empty
    path, which stands for the root's first leaf.

    The proof of a node's first leaf shows which later children the node has, and the first leaf of
    each of those must be present. This gives one expected and one observed path per leaf, which are
    reconciled in a single aggregation.
    """
    child_indices = col("slots")
    subtree_depth = col("own_depth")
    branch_depths = transform(
        child_indices, lambda child_idx, depth: when(child_idx > 0, depth + 1)
    )
    entries_df = (
        _verified_entries(manifest, trusted_root)
        .select(
            _count_siblings("before").alias("slots"),
            _count_siblings("after").alias("later"),
        )
        .withColumn("own_depth", coalesce(array_max(branch_depths), lit(0)))
    )
    expected_df = (
        entries_df.select("*", posexplode("later").alias("depth", "n_later"))
        .filter("depth >= own_depth AND n_later > 0")
        .selectExpr(
            "slice(slots, 1, depth) AS parent", "explode(sequence(1, n_later)) AS child"
        )
        .selectExpr("array_append(parent, child) AS path")
    )
    root_path_df = manifest.sparkSession.range(1).selectExpr(
        "CAST(array() AS array<int>) AS path"
    )
    observed_df = entries_df.select(
        F.slice(child_indices, 1, subtree_depth).alias("path"), lit(1).alias("answer")
    )
    reconciled_df = (
        union_by_name([expected_df, root_path_df, observed_df])
        .groupBy("path")
        .agg(F.max("answer").alias("answer"))
    )
    return reconciled_df.filter("answer IS NULL").select("path")


def _verified_entries(manifest: DataFrame, trusted_root: str) -> DataFrame:
    return manifest.filter(root_from_proof("leaf") == trusted_root)


def _count_siblings(side: str) -> Column:
    """Count a proof's siblings on one side of the node, per level from the root down."""
    counts = transform("proof", lambda step: length(step[side]) / _DIGEST_CHARS)
    return reverse(counts.cast("array<int>"))


def _with_positions(nodes_df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return each ``node`` and ``row`` with its zero-based ``position`` and group ``size``."""
    ranked_df = with_rank_and_size(nodes_df, order, "rank", "size", ["group"])
    return ranked_df.selectExpr("group", "rank - 1 AS position", "size", "node", "row")


def _build_proofs(
    nodes_df: DataFrame,
    fan_out: int,
    build_upper_proofs: Callable[[DataFrame], DataFrame],
    max_group_size: int = 0,
) -> DataFrame:
    """Recursively add the ``proof`` and root columns to each node.

    ``build_upper_proofs`` supplies these columns for the top node of each group.
    """
    max_group_size = max_group_size or nodes_df.agg(F.max("size")).first()[0] or 1
    levels = 1
    while fan_out**levels < max_group_size and fan_out ** (levels + 1) <= MAX_TILE_ROWS:
        levels += 1
    tile_size = fan_out**levels
    tiled_df = _hash_tiles(nodes_df, fan_out, levels)
    tile_roots_df = tiled_df.filter(f"position % {tile_size} = 0").selectExpr(
        "group",
        "tile AS position",
        f"(size - 1) DIV {tile_size} + 1 AS size",
        "top AS node",
    )
    tile_roots_df = materialize_as_table(tile_roots_df)
    upper_df = (
        build_upper_proofs(tile_roots_df)
        if max_group_size <= tile_size
        else _build_proofs(
            tile_roots_df, fan_out, build_upper_proofs, -(-max_group_size // tile_size)
        )
    )
    upper_df = upper_df.drop("size", "node").withColumnsRenamed(
        {"position": "tile", "proof": "rest"}
    )
    joined_df = null_safe_join(tiled_df, materialize_as_table(upper_df), _TILE_KEY)
    return joined_df.withColumn("proof", concat("proof", "rest")).drop(
        "tile", "top", "rest"
    )


def _hash_tiles(nodes_df: DataFrame, fan_out: int, levels: int) -> DataFrame:
    """Add each node's ``tile`` and its ``proof`` within that tile.

    In the first row of each tile, ``top`` holds the tile's root hash.
    """
    window = "(PARTITION BY group, tile ORDER BY position)"
    df = nodes_df.selectExpr(
        "*", f"position DIV {fan_out**levels} AS tile", "node AS top"
    )
    for level in range(levels):
        stride = fan_out**level
        child_idx = f"(position DIV {stride} % {fan_out})"
        parent_start = f"(position - position % {stride * fan_out})"
        n_children = f"least((size - 1 - {parent_start}) DIV {stride} + 1, {fan_out})"
        offsets = range(1, fan_out)
        lags = [
            f"IF({child_idx} >= {offset}, lag(top, {offset * stride}) OVER {window}, '')"
            for offset in offsets
        ]
        leads = [
            f"IF({child_idx} + {offset} < {n_children}, lead(top, {offset * stride}) OVER {window}, '')"
            for offset in offsets
        ]
        siblings = (
            f"{' || '.join(reversed(lags))} AS before, {' || '.join(leads)} AS after"
        )
        step_col = f"step_{level}"
        is_node = f"position % {stride} = 0 AND size > {stride}"
        parent_hash = f"IF({is_node} AND {child_idx} = 0, sha2(top || {step_col}.after, 256), top)"
        df = df.withColumn(step_col, expr(f"IF({is_node}, struct({siblings}), NULL)"))
        df = df.withColumn("top", expr(parent_hash))
    # Forward-fill each level's proof step from the row that holds the ancestor on that level.
    running_window = f"{window[:-1]} ROWS UNBOUNDED PRECEDING)"
    steps = ", ".join(
        f"last(step_{level}, true) OVER {running_window}" for level in range(levels)
    )
    return df.selectExpr(
        *nodes_df.columns, "tile", "top", f"array_compact(array({steps})) AS proof"
    )
