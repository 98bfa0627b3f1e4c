"""Approximate nearest neighbour search over sparse weight vectors that sum to 1.

The overlap of two vectors is the sum of the minimum weights of their shared members. With overlap
s, their weighted MinHash samples collide with probability s / (2 - s) (Ioffe, "Improved Consistent
Sampling, Weighted Minhash and L1 Sketching", 2010). Sorting by a sequence of these samples
therefore tends to make similar vectors adjacent, and every member can contribute to the sort key.

Weights are included in the sorted rows, so each vector is compared with its neighbours locally,
and exact overlap is computed only for the best candidate across all sort orders. The neighbour
count is fixed regardless of how many vectors share a sample, so a member common to all vectors
causes no skew and requires no filtering. Each pass uses new sort orders and a wider window, until
the matches stop improving. Convergence is checked per bucket of comparable vectors, so a majority
that converges early cannot end the search for the rest. Two converged vectors are not compared
again.

Exact mode then compares every pair that could still improve on the best match found.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    expr,
    least,
    lit,
    posexplode,
    shiftright,
    struct,
    when,
    xxhash64,
)

from spendpanel.functions.arithmetic import null_as_zero
from spendpanel.operators.joins import tiled_join, null_safe_join, with_group_aggregates
from spendpanel.operators.ranking import with_running_sum
from spendpanel.operators.sparse_vectors import KEY_BITS, closest_within, with_sort_keys
from spendpanel.runtime import RollingCheckpoint, materialize_as_table

# A bucket has converged when the fraction of its entities whose overlap improved by more than GAIN
# in a pass is at most UNSETTLED.
GAIN, UNSETTLED = 0.04, 0.04

_FIRST_ORDERS = 8
_NEIGHBOURS_PER_SIDE = (8, 64, 512, 4096)
_OVERLAP_BANDS = 4
_HASH_BITS = 57
_HOLDERS_PER_TILE = 1000
_VECTOR_KEY = ["scope", "id"]


def find_nearest_by_overlap(
    weights: DataFrame,
    entity: str,
    scope: str,
    member: str,
    weight: str,
    exact: bool = False,
) -> DataFrame:
    """Find each entity's approximate nearest ``peer`` by ``overlap`` within the same ``scope``.

    Weights must be positive. The overlap is exact for the chosen peer, and at least as large as the
    best single-member overlap with any other entity. The peer is null only if no member is shared.

    With ``exact``, the peer is guaranteed to have the largest overlap. The cost is then quadratic
    in the number of entities whose weight is spread over frequent members.
    """
    projected = weights.select(entity, scope, xxhash64(member), weight)
    vectors = materialize_as_table(
        _with_vector_ids(projected.toDF("entity", "scope", "member", "weight"))
    )
    packed = materialize_as_table(_pack_vectors(vectors))
    passes = _iter_search_passes()
    checkpoint = RollingCheckpoint()
    pairs = _find_neighbour_candidates(
        packed.withColumn("bar", lit(0.0)), *next(passes), checkpoint
    )
    best_matches = materialize_as_table(
        _select_best_candidates(
            _measure(_pair_with_max_weight_vectors(vectors).union(pairs), vectors)
        )
    )
    unconverged = best_matches.select(*_VECTOR_KEY)
    while not unconverged.isEmpty():
        # A peer can be in any bucket, so sort the entire scope until all of it has converged.
        search_space = null_safe_join(
            packed, unconverged.select("scope").distinct(), ["scope"], "left_semi"
        )
        thresholds = null_safe_join(
            best_matches, unconverged, _VECTOR_KEY, "left_semi"
        ).selectExpr(*_VECTOR_KEY, "overlap AS bar")
        pairs = _find_neighbour_candidates(
            null_safe_join(search_space, thresholds, _VECTOR_KEY, "left"),
            *next(passes),
            checkpoint,
        )
        candidates = _measure(_filter_pairs_involving(pairs, unconverged), vectors)
        previous_best = best_matches.drop("held").withColumn("is_new", lit(False))
        best_matches = materialize_as_table(
            _select_best_candidates(candidates.unionByName(previous_best))
        )
        unconverged = materialize_as_table(
            _gaining(
                null_safe_join(best_matches, unconverged, _VECTOR_KEY, "left_semi")
            )
        )
    if exact:
        candidates = _measure(
            _generate_prefix_filter_candidates(vectors, best_matches), vectors
        )
        best_matches = _select_best_candidates(
            candidates.unionByName(
                best_matches.drop("held").withColumn("is_new", lit(False))
            )
        )

    entities = vectors.select("entity", *_VECTOR_KEY).distinct()
    entity_matches = null_safe_join(entities, best_matches, _VECTOR_KEY, "left")
    peers = entities.toDF("peer", "scope", "peer_id")
    return (
        null_safe_join(entity_matches, peers, ["scope", "peer_id"], "left")
        .select("entity", "scope", "peer", null_as_zero("overlap"))
        .toDF(entity, scope, "peer", "overlap")
    )


def _with_vector_ids(vectors: DataFrame) -> DataFrame:
    """Add an ``id`` whose high bits hold the log2 of the vector's member count, rounded up."""
    with_size = with_group_aggregates(vectors, ["entity", "scope"], size=count("*"))
    hash_expr = f"shiftrightunsigned(xxhash64(entity), {64 - _HASH_BITS})"
    id_expr = f"shiftleft(ceil(log2(size)), {_HASH_BITS}) | {hash_expr}"
    return with_size.withColumn("id", expr(id_expr)).drop("size")


def _pair_with_max_weight_vectors(vectors: DataFrame) -> DataFrame:
    """Pair each vector with the max-weight vector per member, which covers rare members exactly."""
    max_weight_id = F.max(struct("weight", "id"))["id"]
    return with_group_aggregates(
        vectors, ["scope", "member"], other=max_weight_id
    ).select(*_VECTOR_KEY, "other")


def _pack_vectors(vectors: DataFrame) -> DataFrame:
    """Pack each vector into one row. Members and weights are 32-bit, enough for estimates."""
    entry_expr = "struct(hash(member) AS member, float(weight) AS weight)"
    collected = vectors.groupBy(*_VECTOR_KEY).agg(
        expr(f"sort_array(collect_list({entry_expr})) AS entries")
    )
    return collected.selectExpr(
        *_VECTOR_KEY, "entries.member AS members", "entries.weight AS weights"
    )


def _iter_search_passes() -> Iterator[tuple[range, int]]:
    """Yield the sort orders and the number of neighbours per side for each pass.

    Sorting dominates the cost, so the window is widened before the number of orders is increased.
    """
    orders = range(_FIRST_ORDERS)
    for reach in _NEIGHBOURS_PER_SIDE[:-1]:
        yield orders, reach
        orders = range(orders.stop, orders.stop + len(orders))
    while True:
        yield orders, _NEIGHBOURS_PER_SIDE[-1]
        orders = range(orders.stop, orders.stop + 2 * len(orders))


def _find_neighbour_candidates(
    packed: DataFrame, orders: range, reach: int, checkpoint: RollingCheckpoint
) -> DataFrame:
    """Pair each vector that has a threshold (``bar``) with the closest neighbour that meets it."""
    schema = packed.withColumn("keys", lit(None).cast("array<bigint>")).schema
    keyed = checkpoint.store(
        packed.mapInArrow(partial(with_sort_keys, orders=orders), schema)
    )
    # The high bits separate sort orders and scopes, so one integer resolves most comparisons.
    sort_key = expr(f"shiftleft(bigint(hash(scope)) + pos, {KEY_BITS}) | col AS place")
    exploded = keyed.select(*packed.columns, posexplode("keys")).select(
        *packed.columns, sort_key
    )
    sorted_df = exploded.orderBy("place", F.hash("id", "place")).drop("place")
    neighbours = sorted_df.mapInArrow(
        partial(closest_within, reach=reach),
        keyed.selectExpr(*_VECTOR_KEY, "id AS other", "0D AS estimate").schema,
    )
    closest_id = F.max(struct("estimate", "other"))["other"]
    return neighbours.groupBy(*_VECTOR_KEY).agg(closest_id.alias("other"))


def _filter_pairs_involving(pairs: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the pairs that include a vector in ``targets``, with that vector as ``id``."""
    symmetric_pairs = pairs.selectExpr(
        "scope", "stack(2, id, other, other, id) AS (id, other)"
    )
    return null_safe_join(
        symmetric_pairs.filter("id != other"), targets, _VECTOR_KEY, "left_semi"
    )


def _generate_prefix_filter_candidates(
    vectors: DataFrame, best_matches: DataFrame
) -> DataFrame:
    """Pair each vector with every vector that could exceed its best overlap so far.

    Its most frequent members are skipped while their cumulative weight is at most that overlap,
    because a better peer must also share one of the remaining members.
    """
    with_counts = with_group_aggregates(
        vectors.drop("entity"), ["scope", "member"], n_holders=count("*")
    )
    n_tiles = ceil(col("n_holders") / _HOLDERS_PER_TILE)
    shared_entries = materialize_as_table(
        with_counts.filter("n_holders > 1").withColumn("n_tiles", n_tiles)
    )
    with_rarity = shared_entries.withColumn("rarity", -col("n_holders"))
    cumulative_weights = with_running_sum(
        with_rarity, "weight", ["rarity", "member"], "reach", _VECTOR_KEY
    )
    probes = null_safe_join(cumulative_weights, best_matches, _VECTOR_KEY).filter(
        "reach > overlap + 1e-12"
    )
    return tiled_join(
        probes.select(*_VECTOR_KEY, "member", "n_tiles"),
        shared_entries.selectExpr("scope", "id AS other", "member", "n_tiles"),
        ["scope", "member"],
        "id",
        "other",
    )


def _measure(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute the exact overlap of each pair and return the overlapping pairs in both directions.

    The members of the shorter vector, which has the smaller id, are looked up in the longer one.
    """
    ordered_pairs = pairs.filter("id != other").selectExpr(
        "scope", "least(id, other) AS id", "greatest(id, other) AS other"
    )
    left_entries = vectors.select(*_VECTOR_KEY, "member", "weight")
    right_entries = left_entries.toDF("scope", "other", "member", "other_weight")
    return (
        null_safe_join(
            null_safe_join(ordered_pairs.distinct(), left_entries, _VECTOR_KEY),
            right_entries,
            ["scope", "other", "member"],
        )
        .groupBy(*_VECTOR_KEY, "other")
        .agg(F.sum(least("weight", "other_weight")).alias("overlap"))
        .selectExpr(
            "scope", "stack(2, id, other, other, id) AS (id, peer_id)", "overlap"
        )
        .withColumn("is_new", lit(True))
    )


def _select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Select each vector's best candidate, with its previous best overlap as ``held``."""
    # Round so that floating-point noise, which varies between runs, does not affect the choice.
    best = F.max(struct(F.round("overlap", 12), "peer_id", "overlap"))
    previous_overlap = F.max(when(col("is_new"), 0).otherwise(col("overlap")))
    return candidates.groupBy(*_VECTOR_KEY).agg(
        best["peer_id"].alias("peer_id"),
        best["overlap"].alias("overlap"),
        previous_overlap.alias("held"),
    )


def _gaining(best_matches: DataFrame) -> DataFrame:
    """Return the keys of vectors whose bucket did not converge in the last pass.

    Vectors are bucketed by scope, log2 member count and band of previous overlap. The band
    separates vectors with a near-duplicate from similarly sized ones with only distant peers.
    """
    band = ceil(F.round("held", 12) * _OVERLAP_BANDS)
    bucketed = best_matches.withColumns(
        {"length": shiftright("id", _HASH_BITS), "band": band}
    )
    improved_fraction = avg((col("overlap") - col("held") > GAIN).cast("int"))
    with_bucket_stats = with_group_aggregates(
        bucketed, ["scope", "length", "band"], gained=improved_fraction
    )
    return with_bucket_stats.filter(col("gained") > UNSETTLED).select(*_VECTOR_KEY)
