"""Select the documents most similar to a target corpus by importance resampling.

Follows Xie, Santurkar, Ma and Liang, "Data Selection for Language Models via Importance Resampling"
(2023). Unigrams and bigrams are hashed into buckets, and a document is weighted by how much more
frequent its buckets are in the target than in the source corpus. Adding Gumbel noise and taking the
top k scores samples without replacement. Weights and scores are integers in thousandths of a nat,
so sums do not depend on evaluation order.

The per-bucket log ratios fit in one small array, so texts are scored without a shuffle. A quantile
sketch then bounds the cutoff score, and only the rows within those bounds are sorted to find it.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    count_if,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    percentile_approx,
    sha2,
    substring,
    when,
)

from spendpanel.llm.blocks import (
    BATCH_BYTES,
    limit_arrow_batch_size,
    map_text_blocks,
    share,
    sizes_to_offsets,
    iter_text_blocks,
)
from spendpanel.llm.corpus import with_row_key, filter_by_row_key, texts
from spendpanel.llm.hashed_features import FeatureHasher
from spendpanel.operators.joins import union_by_name
from spendpanel.operators.ranking import with_rank
from spendpanel.runtime import materialize_as_table

SCALE = 1000
# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY; the initial margin is twice that.
SKETCH_ACCURACY = 10_000

_INITIAL_MARGIN = 2 / SKETCH_ACCURACY


def count_features_by_bucket(rows: DataFrame, n_buckets: int) -> np.ndarray:
    """Count features per hash bucket over every row's full ``text``, pre-aggregating per task."""
    limit_arrow_batch_size(rows.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = FeatureHasher(n_buckets)
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for _, block in iter_text_blocks(batch["text"], BATCH_BYTES):
                for buckets, _ in hasher.buckets(block):
                    counts += np.bincount(buckets, minlength=n_buckets)
        nonempty = np.flatnonzero(counts)
        yield pa.record_batch([nonempty, counts[nonempty]], ["bucket", "count"])

    corpus_df = texts(rows.select(lit(0).alias("doc_id"), "text"))
    partial_counts_df = corpus_df.mapInArrow(count_partition, "bucket long, count long")
    totals = partial_counts_df.groupBy("bucket").sum("count").toArrow()
    counts = np.zeros(n_buckets, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def fit_log_ratios(
    documents: DataFrame, target: DataFrame, n_buckets: int = 10_000
) -> np.ndarray:
    """Return each bucket's scaled, floored target-to-source log ratio, with add-one smoothing."""
    source_counts, target_counts = (
        count_features_by_bucket(df, n_buckets) + 1.0 for df in (documents, target)
    )
    ratios = target_counts * source_counts.sum() / (source_counts * target_counts.sum())
    return np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios], np.int32)


def importance_weights(documents: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features`` and ``weight`` for each row.

    ``weight`` is the floored mean log ratio of the text's features, or 0 if the text is null or has
    no words.
    """
    shared_model = share((FeatureHasher(len(log_ratios)), log_ratios))

    def compute_weights(block: pa.Array) -> pa.Array:
        hasher, lookup = shared_model.value
        (_, n_words), (_, n_bigrams) = features = hasher.buckets(block)
        total = sum(
            np.diff(sizes_to_offsets(lookup.take(buckets))[sizes_to_offsets(n)])
            for buckets, n in features
        )
        n_features = n_words + n_bigrams
        columns = [n_words, n_features, total // np.maximum(n_features, 1)]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_features", "weight"])

    return_type = "struct<n_words: long, n_features: long, weight: long>"
    weights_col = map_text_blocks(
        compute_weights, col("text"), return_type, BATCH_BYTES
    ).alias("weighed")
    return texts(documents).select("doc_id", weights_col).select("doc_id", "weighed.*")


def gumbel_noise(seed: int) -> Column:
    """Derive floored Gumbel noise from the SHA-256 of ``<seed>:<doc_id>``; null ids hash as empty."""
    key = concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string"))
    uniform = (
        conv(substring(sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5
    ) / 2**32
    return floor(-SCALE * ln(-ln(uniform)))


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
    n_buckets: int = 10_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank`` and ``n_words`` per row.

    Among rows with at least ``min_words`` words, the top ``percent`` by score (rounded down) are
    sampled and ranked from 1; all other rows have a null rank. Ties are broken by ascending id,
    nulls last. Texts are never truncated, and null texts are treated as empty. Duplicate rows are
    counted and sampled individually. An empty target gives a uniform bucket distribution, and empty
    ``documents`` gives an empty result. Other columns in either input are ignored.
    """
    _validate_percent(percent)
    weights = importance_weights(
        documents, fit_log_ratios(documents, target, n_buckets)
    )
    scored_df, is_sampled = _gumbel_top_k(weights, percent, min_words, seed)
    ranked_df = with_rank(scored_df.filter(is_sampled), _rank_order(), "rank")
    return union_by_name([ranked_df, scored_df.filter(~is_sampled)]).select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words"
    )


def filter_resampled(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
    n_buckets: int = 10_000,
) -> DataFrame:
    """Return the rows sampled by ``resample``, preserving all columns regardless of their names.

    No ranks are needed, so only the rows near the cutoff score are sorted. Rows with the same id
    and text are all kept if any one is sampled; a different text with that id is sampled separately.
    """
    _validate_percent(percent)
    weights = importance_weights(
        with_row_key(documents), fit_log_ratios(documents, target, n_buckets)
    )
    keyed_df = weights.withColumns(
        {"identity": col("doc_id"), "doc_id": col("doc_id.doc_id")}
    )
    scored_df, is_sampled = _gumbel_top_k(keyed_df, percent, min_words, seed)
    sampled_keys_df = scored_df.filter(is_sampled).selectExpr("identity AS doc_id")
    return filter_by_row_key(documents, sampled_keys_df.distinct(), keep=True)


def kl_reduction(
    documents: DataFrame, sample: DataFrame, target: DataFrame, n_buckets: int = 10_000
) -> float:
    """Return how much closer ``sample`` is to the target than ``documents`` is, in nats.

    This is the paper's KL reduction, used to compare samples before any training:
    ``KL(target || documents) - KL(target || sample)`` over add-one smoothed bucket distributions.
    It is negative if the sample is further from the target. An empty input is treated as uniform.
    """
    smoothed_counts = (
        count_features_by_bucket(df, n_buckets) + 1.0
        for df in (documents, sample, target)
    )
    source_probs, sample_probs, target_probs = (
        counts / counts.sum() for counts in smoothed_counts
    )
    return float(target_probs @ np.log(sample_probs / source_probs))


def top_n_condition(scored_df: DataFrame, n_top: int, n_rows: int) -> Column:
    """Build a predicate that matches exactly the top ``n_top`` of ``n_rows`` materialized rows."""
    if not n_top:
        return lit(False)
    low, high, n_above = find_score_bounds(scored_df, n_top, n_rows)
    candidates_df = with_rank(
        scored_df.filter(col("score").between(low, high)), _rank_order(), "rank"
    )
    cutoff_row = (
        candidates_df.filter(col("rank") == n_top - n_above)
        .select(*_rank_order())
        .first()
    )
    is_within_cutoff = lit(True)
    for key, value in reversed(list(zip(_rank_order(), cutoff_row, strict=True))):
        is_within_cutoff = when(key.eqNullSafe(value), is_within_cutoff).otherwise(
            key < value
        )
    return is_within_cutoff


def find_score_bounds(
    scored_df: DataFrame, n_top: int, n_rows: int
) -> tuple[int, int, int]:
    """Return bounds on the ``n_top``-th highest score, and the row count above the upper bound.

    Bounds come from approximate percentiles and are verified with exact counts. If the check fails,
    the range is widened, eventually covering all rows.
    """
    score = col("score")
    quantile = 1 - n_top / n_rows
    margin = _INITIAL_MARGIN
    while True:
        quantile_range = [max(quantile - margin, 0.0), min(quantile + margin, 1.0)]
        low, high = scored_df.agg(
            percentile_approx(score, quantile_range, SKETCH_ACCURACY)
        ).first()[0]
        n_above, n_below = scored_df.agg(
            count_if(score > high), count_if(score < low)
        ).first()
        if n_above < n_top <= n_rows - n_below:
            return low, high, n_above
        margin = 4 * max(margin, 1 / n_rows)


def _validate_percent(percent: int) -> None:
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")


def _gumbel_top_k(
    weights: DataFrame, percent: int, min_words: int, seed: int
) -> tuple[DataFrame, Column]:
    """Return the materialized rows with their ``score``, and a predicate for the sampled rows."""
    score_cols = {
        "score": col("weight") + gumbel_noise(seed),
        "row": monotonically_increasing_id(),
    }
    scored_df = materialize_as_table(weights.withColumns(score_cols))
    is_eligible = col("n_words") >= min_words
    eligible_df = scored_df.filter(is_eligible)
    n_eligible = eligible_df.count()
    return scored_df, is_eligible & top_n_condition(
        eligible_df, n_eligible * percent // 100, n_eligible
    )


def _rank_order() -> list[Column]:
    """Return sort keys, highest score first. The materialized ``row`` breaks ties among duplicates."""
    doc_id = col("doc_id")
    return [-col("score"), doc_id.isNull(), doc_id, col("n_features"), col("row")]
