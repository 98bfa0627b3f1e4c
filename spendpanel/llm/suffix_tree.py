"""A word-level language model in the form of a probabilistic suffix tree.

As in Ron, Singer and Tishby, "The Power of Amnesia" (1996), contexts grow one word at a time. A
frequent context becomes a state only if its next-token distribution diverges from that of its
shorter suffix, and a token is scored by the longest state that is a suffix of its history.

The root is an add-one smoothed distribution over the vocabulary plus one unknown word. A deeper
state lists the tokens that passed the divergence test, with counts smoothed towards its suffix,
and backs off to its suffix for the remaining probability mass.

Each state thus multiplies its suffix's probability by a factor, so a text's log probability is a
sum of weights over its n-grams. The weights grow with the corpus, so they are kept in a table.
"""

import math
import sys
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    explode,
    expr,
    greatest,
    lit,
    ln,
    pmod,
    sequence,
    substr,
    substring,
    when,
    xxhash64,
)

from spendpanel.llm import word_ids, word_runs
from spendpanel.llm.corpus import shuffles_freed
from spendpanel.llm.run_weights import RunWeights, sum_weights
from spendpanel.llm.word_ids import Vocabulary, encode, build_vocabulary
from spendpanel.llm.word_runs import ID_BYTES, CommonRuns, Sieve, count_ngrams
from spendpanel.operators.joins import union_by_name
from spendpanel.runtime import RollingCheckpoint, materialize_as_table, create_report_df

END = word_ids.END

_WEIGHT_SCHEMA = "run binary, count long, gain double, context_words double"


@dataclass(frozen=True)
class SuffixTree:
    """A fitted model and its ``training`` texts, encoded as token ids.

    ``states_by_depth`` holds the number of states for each context length, starting at one word.
    """

    vocabulary: Vocabulary
    states_by_depth: list[int]
    weights: RunWeights
    training: DataFrame


def fit_suffix_tree(
    documents: DataFrame,
    max_context: int = 3,
    min_share: float = 1e-6,
    min_count: int = 3,
    min_divergence: float = 15.0,
    smoothing: float = 2.0,
) -> SuffixTree:
    """Fit the model on each row's full ``text``, with one exact n-gram counting pass per depth.

    Text is split on ASCII whitespace, with A-Z lowercased, and ``END`` is appended; null text is
    treated as empty. Every n-gram that occurs at least ``min_count`` times is tested.
    A context is retained if, for some token, its count times the Kullback-Leibler divergence from
    its suffix reaches ``min_divergence`` nats. ``smoothing`` is the weight of the suffix's
    distribution, as a pseudocount. Duplicate rows count every time, and empty input gives a model
    in which every word is out of vocabulary.

    ``min_share`` does not affect scores. N-grams with at least this relative frequency (at most
    ``1 / min_share`` per order) are broadcast, as are that many words. The rest are joined.
    """
    spark = documents.sparkSession
    with shuffles_freed(spark):
        vocabulary = build_vocabulary(documents, min_count, math.ceil(1 / min_share))
        encoded = encode(documents, vocabulary)
        min_broadcast_count = max(min_count, math.ceil(min_share * vocabulary.n_tokens))
        is_common = col("count") >= min_broadcast_count
        lookup_tables, common_ngrams = [
            vocabulary.counts.ids_reaching(min_broadcast_count)
        ], vocabulary.counts
        weight_dfs = [create_report_df(spark, [], _WEIGHT_SCHEMA)]
        lower_order, ngram_filter, states_by_depth, checkpoint = (
            None,
            None,
            [],
            RollingCheckpoint(),
        )
        for depth in range(1, max_context + 1):
            ngrams = checkpoint.store(
                count_ngrams(
                    encoded, depth + 1, vocabulary, common_ngrams, ngram_filter
                )
            )
            if not (n_ngrams := ngrams.count()):
                break
            common_ngrams = CommonRuns.of(ngrams.filter(is_common), depth + 1)
            lookup_tables.append(common_ngrams.table)
            ngram_filter = (
                Sieve.of(ngrams, "hash", n_ngrams) if depth < max_context else None
            )

            with_expected = _with_expected_probability(
                ngrams, lower_order, vocabulary, is_common
            )
            tested = _test_ngram_divergence(with_expected, min_divergence, smoothing)
            tested = checkpoint.store(
                tested if depth < max_context else tested.filter("listed")
            )
            tested = tested.withColumn("context", substring("run", 1, ID_BYTES * depth))
            states = materialize_as_table(_build_states(tested, depth))
            lower_order = materialize_as_table(
                _with_probabilities(tested, states, depth)
            )
            weight_dfs += [_listed_weights(lower_order), _state_weights(states)]
            states_by_depth.append(states.count())
        common, rare = (
            union_by_name(weight_dfs).filter(condition).drop("count")
            for condition in (is_common, ~is_common)
        )
        return SuffixTree(
            vocabulary,
            states_by_depth,
            RunWeights.of(common, rare, lookup_tables),
            encoded,
        )


def score_texts(
    documents: DataFrame, tree: SuffixTree, with_training: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and the log10 probability of its full ``text`` as ``score``.

    ``base_score`` is the score under the root (unigram) model. ``n_tokens`` includes ``END``,
    ``n_known`` counts the tokens seen in training, and ``mean_context`` is the average context
    length of the states used. A null or empty text is just ``END``. Rows are scored independently,
    regardless of length or of null or duplicate ids. Other columns are ignored, and empty input
    gives an empty result. ``with_training`` also scores the tree's training rows, without reading
    them again.
    """
    with shuffles_freed(documents.sparkSession):
        encoded = encode(documents, tree.vocabulary)
        if with_training:
            encoded = encoded.union(
                tree.training.withColumn("block", bitwise_not("block"))
            )
        weight_sums = sum_weights(encoded, tree.weights, tree.vocabulary.counts)
    base_score_sql = (
        f"log_counts - n_tokens * {math.log10(_root_total(tree.vocabulary))}D"
    )
    return weight_sums.selectExpr(
        "doc_id",
        "n_tokens",
        "bigint(n_known) AS n_known",
        f"{base_score_sql} AS base_score",
        f"{base_score_sql} + gain AS score",
        "context_words / n_tokens AS mean_context",
    )


def _root_total(vocabulary: Vocabulary) -> int:
    return vocabulary.n_tokens + vocabulary.n_distinct + 1


def _with_expected_probability(
    ngrams: DataFrame,
    lower_order: DataFrame | None,
    vocabulary: Vocabulary,
    is_common: Column,
) -> DataFrame:
    """Add each n-gram's lower-order probability (``expected``) and state length (``covered``)."""
    if lower_order is None:
        expected = (col("suffix_count") + 1) / _root_total(vocabulary)
        return ngrams.withColumns({"expected": expected, "covered": lit(0)})
    suffixes = lower_order.select(
        col("run").alias("suffix"),
        when(is_common, col("count")).otherwise(0).alias("suffix_count"),
        col("probability").alias("expected"),
        "covered",
    )
    ngrams = ngrams.withColumn("suffix", substr("run", lit(ID_BYTES + 1)))
    return _join_salted_by_count(ngrams, suffixes, "suffix", "suffix_count")


def _test_ngram_divergence(
    ngrams: DataFrame, min_divergence: float, smoothing: float
) -> DataFrame:
    """Flag an n-gram as ``listed`` if its last token diverges from the suffix's prediction."""
    count = col("count")
    context_count = col("seen")
    expected = col("expected")
    is_divergent = (
        context_count * _binary_kl_divergence(count / context_count, expected)
        >= min_divergence
    )
    smoothed = when(
        is_divergent, (count + smoothing * expected) / (context_count + smoothing)
    ).alias("smoothed")
    return ngrams.select(
        "run",
        count,
        context_count,
        expected,
        "covered",
        is_divergent.alias("listed"),
        smoothed,
    )


def _build_states(tested: DataFrame, depth: int) -> DataFrame:
    """Return each ``context`` that has a listed token, with its backoff weight as ``escape``.

    ``added_words`` is how many words longer it is than the longest state that is its proper suffix.
    """
    backoff_weight = _complement_probability(
        F.sum("smoothed")
    ) / _complement_probability(F.sum("expected"))
    added_words = depth - F.max("covered")
    contexts = tested.filter("listed").groupBy("context", "seen")
    return contexts.agg(
        backoff_weight.alias("escape"), added_words.alias("added_words")
    )


def _with_probabilities(tested: DataFrame, states: DataFrame, depth: int) -> DataFrame:
    """Compute each n-gram's ``probability`` and, if listed, its log10 ``gain`` over backing off."""
    backoff_sql = "coalesce(`escape`, 1) * expected"
    return _join_salted_by_count(tested, states, "context", "seen", "left").selectExpr(
        "run",
        "count",
        f"IF(`escape` IS NULL, covered, {depth}) AS covered",
        f"IF(listed, smoothed, {backoff_sql}) AS probability",
        f"log10(smoothed / ({backoff_sql})) AS gain",
    )


def _listed_weights(ngrams: DataFrame) -> DataFrame:
    return ngrams.filter("gain IS NOT NULL").selectExpr(
        "run", "count", "gain", "0D AS context_words"
    )


def _state_weights(states: DataFrame) -> DataFrame:
    weights = states.selectExpr(
        "context", "seen", "log10(`escape`)", "double(added_words)"
    )
    return weights.toDF("run", "count", "gain", "context_words")


def _join_salted_by_count(
    ngrams: DataFrame,
    lookup: DataFrame,
    join_key: str,
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Salted join on a shorter n-gram. Both sides derive the number of salts from ``count_col``."""
    n_salts = expr(f"{count_col} DIV {word_runs.RUNS_PER_BUCKET} + 1")
    salted = ngrams.withColumn("part", pmod(xxhash64("run"), n_salts))
    replicated = lookup.withColumn("part", explode(sequence(lit(0), n_salts - 1))).drop(
        count_col
    )
    return salted.join(replicated, [join_key, "part"], how).drop("part")


def _complement_probability(probability: Column) -> Column:
    return greatest(1 - probability, lit(sys.float_info.min))


def _binary_kl_divergence(observed: Column, expected: Column) -> Column:
    """Return the KL divergence between two Bernoulli distributions, in nats per observation."""
    complement = _complement_probability(observed)
    return observed * ln(observed / expected) + complement * ln(
        complement / _complement_probability(expected)
    )
