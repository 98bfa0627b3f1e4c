"""Sum the weights of all token n-grams in each text.

Frequent n-grams are available to every task, and every suffix of a frequent n-gram is also frequent.
The n-grams ending at a given position are therefore frequent up to some length. The next longer one
is that position's "stem": its shortest rare suffix, shared by all remaining n-grams that end there.
Rare weights and positions are partitioned by stem, so each position is shuffled at most once
regardless of the number of weights, and no partition key was frequent in training. A membership
filter (``Sieve``) on the weights' stems lets most positions skip the shuffle entirely.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    posexplode,
)

from spendpanel.llm import word_runs
from spendpanel.llm.blocks import share
from spendpanel.llm.bundles import pack_by_bucket, unpack_ints
from spendpanel.llm.corpus import broadcast_if_small
from spendpanel.llm.key_table import KeyTable, hash_keys
from spendpanel.llm.word_ids import (
    IdRange,
    TokenBlock,
    WordCounts,
    to_single_row_list,
    iter_blocks,
)
from spendpanel.llm.word_runs import (
    ID_BYTES,
    Sieve,
    choose_bucket_count,
    distinct_ngrams,
    keys_to_ids,
)
from spendpanel.runtime import materialize_as_table

WEIGHT_COLUMNS = ("gain", "context_words")

# Bucket sizes are estimated by sampling one in this many positions.
_POSITIONS_PER_PROBE = 251


@dataclass(frozen=True)
class _NgramWeightTables:
    """Lookup tables and weight matrices per n-gram length, from 1.

    Each matrix has one row per entry in ``WEIGHT_COLUMNS``.
    """

    tables: list[KeyTable | IdRange]
    weights: list[np.ndarray]

    def walk(self, tokens: TokenBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text sums of frequent n-gram weights, positions with a stem, and stem hashes."""
        sums = np.zeros((len(WEIGHT_COLUMNS), len(tokens.sizes)))
        missed_positions = []
        stems = []
        positions = np.flatnonzero(tokens.n_before)
        for length, (table, weights) in enumerate(
            zip(self.tables, self.weights, strict=True), 1
        ):
            positions = positions[tokens.n_before[positions] >= length - 1]
            ngrams = tokens.runs(length, positions)
            indices = table.find(ngrams)
            misses = np.flatnonzero(indices < 0)
            hits = np.flatnonzero(indices >= 0)
            missed_positions.append(positions[misses])
            stems.append(hash_keys(ngrams.take(misses, axis=0)))
            positions = positions[hits]
            sums += _sum_by_group(
                tokens.owners[positions],
                weights.take(indices[hits], axis=1),
                sums.shape[1],
            )
        return (
            sums,
            np.concatenate(missed_positions),
            np.concatenate(stems).view(np.int64),
        )


@dataclass(frozen=True)
class RunWeights:
    """Frequent n-gram weights in memory, and a materialized table and stem filter for rare ones."""

    common: _NgramWeightTables
    rare: DataFrame
    n_rare: int
    sieve: Sieve

    @staticmethod
    def of(
        frequent_df: DataFrame, rare_df: DataFrame, tables: list[KeyTable | IdRange]
    ) -> "RunWeights":
        """Build from rows of an n-gram (``run``) and its weights. Duplicate n-grams are summed.

        ``tables`` must contain all frequent n-grams of each length, including those without weights.
        """
        collected, matrices = frequent_df.toArrow(), []
        for length, table in enumerate(tables, 1):
            ngrams, weights = _select_by_length(collected, length)
            matrices.append(_sum_by_group(table.find(ngrams), weights, len(table.keys)))
        shared_tables = share(tables)

        def hash_stems(keys: pa.Array) -> pa.Array:
            hashes = np.zeros(len(keys), np.uint64)
            sizes = pc.binary_length(keys).to_numpy()
            for size in np.unique(sizes).tolist():
                row_indices = np.flatnonzero(sizes == size)
                ngrams = keys_to_ids(keys.take(row_indices), size // ID_BYTES)
                for length in range(size // ID_BYTES, 0, -1):
                    is_rare = (
                        shared_tables.value[length - 1].find(ngrams[:, -length:]) < 0
                    )
                    hashes[row_indices[is_rare]] = hash_keys(ngrams[is_rare, -length:])
            return pa.array(hashes.view(np.int64))

        keyed_df = materialize_as_table(
            rare_df.withColumn("stem", arrow_udf(hash_stems, "long")("run"))
        )
        n_rare = keyed_df.count()
        return RunWeights(
            _NgramWeightTables(tables, matrices),
            keyed_df,
            n_rare,
            Sieve.of(keyed_df, "stem", n_rare),
        )


def sum_weights(
    encoded_df: DataFrame, weights: RunWeights, counts: WordCounts
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``log_counts`` and ``WEIGHT_COLUMNS`` per text.

    ``log_counts`` is the sum of ``log10(count + 1)`` over the text's tokens.
    """
    shared_model = share((weights.common, weights.sieve, counts))
    max_order = len(weights.common.tables)

    def sum_local_weights(block: pa.RecordBatch) -> pa.RecordBatch:
        (frequent, stem_filter, word_counts), tokens = shared_model.value, TokenBlock(
            block
        )
        sums, _, stems = frequent.walk(tokens)
        token_counts = word_counts.count(tokens.ids) * (tokens.n_before > 0)
        word_stats = _sum_by_group(
            tokens.owners,
            [token_counts > 0, np.log10(token_counts + 1)],
            len(tokens.sizes),
        )
        rows = pa.StructArray.from_arrays(
            [block["doc_ids"][0].values, tokens.sizes, *word_stats, *sums],
            ["doc_id", "n_tokens", "n_known", "log_counts", *WEIGHT_COLUMNS],
        )
        probes = stems[::_POSITIONS_PER_PROBE]
        columns = [
            block["block"],
            to_single_row_list(rows),
            to_single_row_list(probes[stem_filter.passes(probes)]),
        ]
        return pa.record_batch(columns, ["block", "rows", "probes"])

    def build_lookups(block: pa.RecordBatch) -> pa.RecordBatch:
        (frequent, stem_filter, _), tokens = shared_model.value, TokenBlock(block)
        _, positions, stems = frequent.walk(tokens)
        candidates = np.flatnonzero(stem_filter.passes(stems))
        positions = positions[candidates]
        in_bounds = np.arange(max_order)[::-1] <= tokens.n_before[positions, None]
        records = np.column_stack(
            [tokens.runs(max_order, positions) * in_bounds, tokens.owners[positions]]
        )
        bucketed = pack_by_bucket(records, stems[candidates] % n_buckets)
        return bucketed.append_column(
            "block", pa.repeat(block["block"][0], len(bucketed))
        )

    id_type = encoded_df.schema["doc_ids"].dataType.elementType.simpleString()
    metric_fields = ", ".join(
        f"{name}: double" for name in ("n_known", "log_counts", *WEIGHT_COLUMNS)
    )
    rows_field = (
        f"rows array<struct<doc_id: {id_type}, n_tokens: long, {metric_fields}>>"
    )
    local_sums_df = materialize_as_table(
        encoded_df.mapInArrow(
            lambda batches: map(sum_local_weights, iter_blocks(batches)),
            f"block long, {rows_field}, probes array<long>",
        )
    )
    probes_df = local_sums_df.select(explode("probes").alias("stem"))
    n_buckets = choose_bucket_count(
        encoded_df, weights.n_rare + probes_df.count() * _POSITIONS_PER_PROBE
    )
    lookups_df = encoded_df.drop("doc_ids").mapInArrow(
        lambda batches: map(build_lookups, iter_blocks(batches)),
        "bucket long, bundle binary, block long",
    )
    rare_sums_df = _sum_rare_weights(
        lookups_df, weights.rare, probes_df, n_buckets, max_order
    )
    totals = {
        name: expr(f"{name} + coalesce(rare_{name}, 0)") for name in WEIGHT_COLUMNS
    }
    return (
        local_sums_df.select("block", posexplode("rows").alias("row", "sums"))
        .selectExpr("block", "bigint(row) AS row", "sums.*")
        .join(rare_sums_df, ["block", "row"], "left")
        .withColumns(totals)
        .select("doc_id", "n_tokens", "n_known", "log_counts", *WEIGHT_COLUMNS)
    )


def _sum_rare_weights(
    lookups_df: DataFrame,
    rare_df: DataFrame,
    probes_df: DataFrame,
    n_buckets: int,
    max_order: int,
) -> DataFrame:
    """Sum the rare n-gram weights per ``block`` and ``row``.

    A stem that was rare in training may be frequent in these texts. Skewed buckets are therefore
    salted by block, and their weights are replicated to every salt value.
    """
    bucket = pmod("stem", lit(n_buckets))
    n_salts = floor(count("*") * _POSITIONS_PER_PROBE / word_runs.RUNS_PER_BUCKET)
    salt_counts_df = probes_df.groupBy(bucket.alias("bucket")).agg(
        n_salts.alias("n_parts")
    )
    skewed_df = broadcast_if_small(salt_counts_df.filter("n_parts > 1"))
    n_salts_expr = "coalesce(n_parts, 1L)"
    lookups_df = lookups_df.join(skewed_df, "bucket", "left").selectExpr(
        "bucket", f"pmod(xxhash64(block), {n_salts_expr}) AS part", "block", "bundle"
    )
    weights_df = rare_df.withColumn("bucket", bucket).join(skewed_df, "bucket", "left")
    explode_salts = f"explode(sequence(0L, {n_salts_expr} - 1)) AS part"
    weights_df = weights_df.selectExpr("bucket", explode_salts, "run", *WEIGHT_COLUMNS)

    def resolve_lookups(lookups: pa.Table, weight_table: pa.Table) -> pa.Table:
        values, sizes = unpack_ints(lookups["bundle"])
        records = values.reshape(-1, max_order + 1)
        sums = np.zeros((len(WEIGHT_COLUMNS), len(records)))
        for length in range(1, max_order + 1):
            ngrams, weights = _select_by_length(weight_table, length)
            ngrams, group_ids = distinct_ngrams(ngrams)
            indices = KeyTable(ngrams).find(records[:, -1 - length : -1])
            sums += _sum_by_group(group_ids, weights, len(ngrams) + 1).take(
                indices, axis=1
            )
        block_ids = np.repeat(lookups["block"].to_numpy(), sizes // (max_order + 1))
        result = pa.table(
            [block_ids, records[:, -1], *sums], ["block", "row", *WEIGHT_COLUMNS]
        )
        return result.filter(sums.any(axis=0))

    schema = ", ".join(
        ["block long", "row long", *(f"{name} double" for name in WEIGHT_COLUMNS)]
    )
    cogrouped = lookups_df.groupBy("bucket", "part").cogroup(
        weights_df.groupBy("bucket", "part")
    )
    aggregations = (F.sum(name).alias(f"rare_{name}") for name in WEIGHT_COLUMNS)
    return (
        cogrouped.applyInArrow(resolve_lookups, schema)
        .groupBy("block", "row")
        .agg(*aggregations)
    )


def _select_by_length(
    table: pa.Table, length: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    selected = table.filter(pc.equal(pc.binary_length(table["run"]), ID_BYTES * length))
    return keys_to_ids(selected["run"], length), [
        selected[name].to_numpy() for name in WEIGHT_COLUMNS
    ]


def _sum_by_group(
    group_ids: np.ndarray, columns: Sequence[np.ndarray], n_groups: int
) -> np.ndarray:
    return np.array(
        [np.bincount(group_ids, column, n_groups) for column in columns], float
    )
