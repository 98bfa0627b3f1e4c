"""Tests that suffix tree scores match a dict-based reference whose distributions sum to one."""

import math
import random
from collections import Counter
from functools import cache

import numpy as np
import pytest

from spendpanel.llm import word_runs
from spendpanel.llm.bundles import pack_ints, unpack_ints
from spendpanel.llm.suffix_tree import END, fit_suffix_tree, score_texts
from tests.helpers import assert_same_rows, collect_dicts, get_shuffle_sizes
from tests.llm.samples import EDGE_CASE_DOCUMENTS, generate_text, words


class ReferenceSuffixTree:
    """Direct implementation of the model definition, using the default hyperparameters."""

    def __init__(self, texts):
        self.counts = Counter()
        for text in texts:
            tokens = (END, *words(text), END)
            for i in range(1, len(tokens)):
                self.counts.update(tokens[i - k : i + 1] for k in range(min(i, 3) + 1))
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.total = sum(self.counts[token,] + 1 for token in self.vocabulary) + 1
        self.frequent = [ngram for ngram, count in self.counts.items() if count >= 3]
        self.listed = cache(self._listed)

    def _listed(self, context):
        explicit_probs = {}
        context_count = self.counts[context]
        for ngram in self.frequent if context_count >= 3 else ():
            if ngram[:-1] == context:
                p = self.counts[ngram] / context_count
                q = self.probability(context[1:], ngram[-1])
                complement_term = (1 - p) * math.log((1 - p) / (1 - q)) if p < 1 else 0
                if context_count * (p * math.log(p / q) + complement_term) >= 15:
                    explicit_probs[ngram[-1]] = (self.counts[ngram] + 2 * q) / (
                        context_count + 2
                    )
        return explicit_probs

    def probability(self, context, token):
        if not context:
            return (self.counts[token,] + 1) / self.total
        explicit_probs = self.listed(context)
        if token in explicit_probs:
            return explicit_probs[token]
        lower_order_mass = sum(
            self.probability(context[1:], other) for other in explicit_probs
        )
        return (
            (1 - sum(explicit_probs.values()))
            / (1 - lower_order_mass)
            * self.probability(context[1:], token)
        )

    def score(self, text):
        tokens = (END, *words(text), END)
        positions = range(1, len(tokens))
        base_score, full_score = (
            sum(
                math.log10(self.probability(tokens[max(k - n, 0) : k], tokens[k]))
                for k in positions
            )
            for n in (0, 3)
        )
        return (
            len(positions),
            sum(self.counts[tokens[k],] > 0 for k in positions),
            base_score,
            full_score,
        )

    def mean_context(self, text):
        tokens = (END, *words(text))
        context_lengths = (
            max(
                n
                for n in range(min(k, 3) + 1)
                if not n or self.listed(tokens[k - n : k])
            )
            for k in range(1, len(tokens) + 1)
        )
        return sum(context_lengths) / len(tokens)


def sentences(seed, n_phrases):
    """Generate synthetic text where a phrase's last word depends on the word three positions back."""
    rng = random.Random(seed)
    phrases = ["Red and then green", "blue and then gold", "up and down", "so"]
    return " ".join(
        f"{rng.choice(phrases)} w{rng.randrange(400)}" for _ in range(n_phrases)
    )


@pytest.fixture(scope="module")
def training():
    return [(n, sentences(n, 1 + n % 20)) for n in range(80)] + EDGE_CASE_DOCUMENTS


@pytest.fixture(scope="module")
def tree(documents, training):
    return fit_suffix_tree(documents(training))


def test_scores_match_reference(documents, training, tree):
    reference = ReferenceSuffixTree(text for _, text in training)
    rows = training + [
        (100, sentences(100, 50)),
        (101, "red and then gold unseen and then"),
    ]
    scores_df = score_texts(documents(rows), tree).drop("mean_context")
    assert_same_rows(
        scores_df, [(doc_id, *reference.score(text)) for doc_id, text in rows]
    )
    assert all(tree.states_by_depth) and len(tree.states_by_depth) == 3
    for context in [
        (END,),
        ("and",),
        ("red", "and", "then"),
        ("unseen", "and", "then"),
    ]:
        outcomes = [*reference.vocabulary, "unseen"]
        assert sum(
            reference.probability(context, token) for token in outcomes
        ) == pytest.approx(1)


@pytest.mark.parametrize("min_share", [0.01, 1.0])
def test_learns_ngrams_with_low_relative_frequency(documents, training, min_share):
    training = training + [
        (200 + n, "a passage that only five texts share") for n in range(5)
    ]
    reference = ReferenceSuffixTree(text for _, text in training)
    assert "that" in reference.listed(("passage",))
    tree = fit_suffix_tree(documents(training), min_share=min_share)
    rows = training + [
        (300, "so a passage that only six texts share"),
        (301, sentences(100, 50)),
    ]
    expected = [
        (doc_id, *reference.score(text), reference.mean_context(text))
        for doc_id, text in rows
    ]
    assert_same_rows(score_texts(documents(rows), tree), expected)


def test_saturated_ngram_prefilter_does_not_change_scores(
    documents, training, tree, monkeypatch
):
    monkeypatch.setattr("spendpanel.llm.word_runs.MAX_SIEVE_CELLS", 1)
    training_df = documents(training)
    assert_same_rows(
        score_texts(training_df, fit_suffix_tree(training_df)),
        score_texts(training_df, tree),
    )


def test_scoring_uses_long_contexts_and_does_not_truncate_long_texts(documents, tree):
    rows = [
        (0, "red and then green so blue and then gold"),
        (1, "red and then gold so blue and then green"),
        (2, "so " * 500_000),
    ]
    scores = collect_dicts(score_texts(documents(rows), tree).orderBy("doc_id"))
    correct_row, swapped_row, long_row = scores
    assert correct_row["base_score"] == pytest.approx(swapped_row["base_score"])
    assert correct_row["score"] > swapped_row["score"] + 3
    assert long_row["n_tokens"] == long_row["n_known"] == 500_001


def test_scores_texts_dominated_by_rare_training_word(documents, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    training = ["a a a seldom", "a a a once"]
    tree = fit_suffix_tree(documents(list(enumerate(training))))
    reference = ReferenceSuffixTree(training)
    rows = [(n, f"seldom unseen a seldom w{n}") for n in range(100)] + [(None, "once")]
    scores_df = score_texts(documents(rows), tree).drop("mean_context")
    assert_same_rows(
        scores_df, [(doc_id, *reference.score(text)) for doc_id, text in rows]
    )


def test_hot_contexts_and_skewed_stem_are_split_across_partitions(
    documents, training, monkeypatch, settings
):
    monkeypatch.setattr("spendpanel.llm.word_runs.RUNS_PER_BUCKET", 150)
    monkeypatch.setattr("spendpanel.llm.word_ids.BATCH_BYTES", 4096)
    monkeypatch.setattr("spendpanel.llm.word_ids._TABLED_IDS", 10)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    reference = ReferenceSuffixTree(text for _, text in training)
    skewed_rows = [(1000 + n, "so " * 300) for n in range(80)]
    tree = fit_suffix_tree(documents(training), min_share=0.1)
    scores_df = score_texts(documents(skewed_rows), tree, with_training=True).drop(
        "mean_context"
    )
    assert_same_rows(
        scores_df.collect(),
        [(doc_id, *reference.score(text)) for doc_id, text in training + skewed_rows],
    )
    assert all(max(sizes) < 0.5 * sum(sizes) for sizes in get_shuffle_sizes(scores_df))


def test_distinct_ngrams_is_exact_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(
        word_runs, "hash_keys", lambda keys: np.zeros(len(keys), np.uint64)
    )
    ngrams = np.array([[1, 2], [2, 1], [1, 2], [1, 1], [2, 1]])
    distinct, inverse_indices = word_runs.distinct_ngrams(ngrams)
    assert len(distinct) == 3 and (distinct[inverse_indices] == ngrams).all()


def test_packed_ints_round_trip_at_every_bit_width():
    values = np.array([(1 << bits) + delta for bits in range(62) for delta in (-1, 0)])
    unpacked, sizes = unpack_ints(pack_ints(values, np.array([0, 0, 15, len(values)])))
    assert unpacked.tolist() == values.tolist() and sizes.tolist() == [
        0,
        15,
        len(values) - 15,
    ]


def test_learns_no_contexts_from_independent_words(documents):
    rng = random.Random(0)
    rows = [(n, " ".join(rng.choices("abcdefgh", k=300))) for n in range(30)]
    assert fit_suffix_tree(documents(rows)).states_by_depth == [0, 0, 0]


def test_empty_model_treats_all_words_as_out_of_vocabulary(documents):
    scores_df = score_texts(
        documents([(1, generate_text(0, 4))]), fit_suffix_tree(documents([]))
    )
    assert_same_rows(scores_df, [(1, 5, 0, 0.0, 0.0, 0.0)])
