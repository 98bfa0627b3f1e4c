"""Tests for text quality metrics, label model fitting and low-quality document filtering."""

import random
import re
import string
from collections import Counter
from itertools import pairwise

import duckdb
import numpy as np
import pytest

from spendpanel.llm import quality
from tests.helpers import assert_same_rows, get_final_plan, collect_dicts
from tests.llm.samples import EDGE_CASE_DOCUMENTS, generate_text, words

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_metrics(text):
    tokens = words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(documents):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a ", "A\n", "#\r\n", " \n", "😀 "]
    rows = [
        (n, "".join(rng.choices(fragments[: 2 + n % 6], k=3 * n))) for n in range(80)
    ]
    rows += [
        (100, "x " * 8),
        (101, "x " * 9),
        (102, generate_text(1, 60_000) + "\n" + generate_text(1, 50)),
    ]
    rows += EDGE_CASE_DOCUMENTS
    metrics_df = quality.compute_text_metrics(documents(rows)).select(
        "doc_id", *BASE_METRIC_COLUMNS
    )
    assert_same_rows(
        metrics_df, [(doc_id, *reference_metrics(text)) for doc_id, text in rows]
    )
    assert "Python" not in get_final_plan(metrics_df)


def plain_signals(text):
    tokens = words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if words(line)]
    prefix_lengths = (re.match(r"(?:[^\W\d_]|[.,'’-])*", word).end() for word in tokens)
    symbol_suffixes = [
        word[i:] for word, i in zip(tokens, prefix_lengths, strict=True) if word[i:]
    ]
    alphabetic_words = re.findall(r" ([^\W\d_]{4,})", text or "")
    return {
        "n_stutters": sum(word == next_word for word, next_word in pairwise(tokens)),
        "n_lines": len(lines),
        "n_finished_lines": sum(
            bool(re.search(r'(?<![.!])[.!]"? *$', line)) for line in lines
        ),
        "n_function_words": sum(word in quality.FUNCTION_WORDS for word in tokens),
        "n_capital_words": sum(bool(re.search("[A-ZÄ]{2}", word)) for word in tokens),
        "n_sign_words": len(symbol_suffixes),
        "n_distinct_words": len(set(tokens)),
        "n_vowelless_words": sum(
            set(word) <= set("bcdfghjklmnpqrstvwxz") for word in alphabetic_words
        ),
        "n_punctuation_runs": sum(
            any({a, b} <= set(string.punctuation) for a, b in pairwise(suffix))
            for suffix in symbol_suffixes
        ),
    }


def reference_posterior(votes):
    """Compute posteriors by running expectation-maximisation on per-document votes."""
    prior, accuracies = 0.7, np.full(votes.shape[1], 0.7)
    for _ in range(500):
        good_likelihood, bad_likelihood = (
            np.select(
                [votes == label, votes == -label], [accuracies, 1 - accuracies], 1
            ).prod(axis=1)
            for label in (1, -1)
        )
        posterior = (
            prior
            * good_likelihood
            / (prior * good_likelihood + (1 - prior) * bad_likelihood)
        )
        expected_correct = posterior @ (votes == 1) + (1 - posterior) @ (votes == -1)
        accuracies = np.maximum(
            (expected_correct + 7) / ((votes != 0).sum(axis=0) + 10), 0.5
        )
        prior = (posterior.sum() + 7) / (len(votes) + 10)
    return posterior


def test_signals_votes_and_posterior_match_reference(documents):
    rng = random.Random(0)
    fragments = [*'    \n.,!"#7-', "the ", "ab", "ÄB", "Z", "xkcd", "é", "so so "]
    texts = ["".join(rng.choices(fragments, k=2 * n)) for n in range(60)]
    texts += [generate_text(n, 25 + n) for n in range(120)]
    scores = (
        quality.score_quality(documents(enumerate(texts))).orderBy("doc_id").toArrow()
    )
    assert scores.select(list(plain_signals(""))).to_pylist() == list(
        map(plain_signals, texts)
    )
    vote_exprs = (
        f"IF({rule.bad}, -1, IF({rule.good}, 1, 0))" for rule in quality.RULES
    )
    votes = np.array(duckdb.from_arrow(scores).select(", ".join(vote_exprs)).fetchall())
    assert scores["votes"].to_pylist() == votes.tolist()
    assert scores["good_probability"].to_pylist() == pytest.approx(
        reference_posterior(votes), abs=1e-6
    )


def test_drops_well_formatted_gibberish_and_spam_but_keeps_prose_in_unlisted_language(
    documents,
):
    rng = random.Random(0)

    def format_as_sentences(tokens):
        sentences = (" ".join(tokens[i : i + 10]) for i in range(0, len(tokens), 10))
        return " ".join(f"{sentence.capitalize()}." for sentence in sentences)

    # All three samples are synthetic: random letters, keyword spam and a Russian paragraph.
    alphabets = ("bcdfghjklmnpqrstvwxz", string.ascii_lowercase)
    low_quality = [
        format_as_sentences(["".join(rng.choices(alphabet, k=6)) for _ in range(120)])
        for alphabet in alphabets
    ]
    keywords = "buy cheap pills best casino bonus free online".split()
    low_quality.append(format_as_sentences(rng.choices(keywords, k=120)))
    russian = (
        "Утром мы вышли из дома и пошли к реке. На берегу было тихо, и только ветер шумел в траве."
        " Старый рыбак сидел в лодке и смотрел на воду. Он сказал, что рыба сегодня не клюёт, но"
        " уходить он не хочет. Мы сели рядом и стали ждать. К вечеру небо потемнело, и мы вернулись"
        " в деревню по той же дороге."
    )
    clean = [*(generate_text(n, 40 + n) for n in range(150)), russian]
    filtered_df = quality.drop_low_quality(documents(enumerate(clean + low_quality)))
    assert_same_rows(filtered_df, documents(enumerate(clean)))


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.8, 0.7, 0.6, 0.9])
    coverage = [0.9, 0.5, 0.8, 0.7, 0.2]
    true_labels = np.where(rng.random((50_000, 1)) < 0.8, 1, -1)
    is_correct, has_vote = rng.random((2, len(true_labels), 5)) < [
        [accuracies],
        [coverage],
    ]
    pattern_counts = Counter(
        map(
            tuple, (np.where(is_correct, true_labels, -true_labels) * has_vote).tolist()
        )
    )
    model = quality.fit_label_model(list(pattern_counts.items()), 5)
    assert model.good_share == pytest.approx(0.8, abs=0.01)
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)


def test_rejects_corrupted_text_but_tolerates_one_negative_vote(documents):
    clean = [generate_text(n, 120) for n in range(60)] + [
        f"{'#' * 20} {generate_text(0, 120)}"
    ]
    # Deliberately corrupted copies of clean text.
    corrupted = [
        corrupt(generate_text(n, 80).split())
        for n in range(100, 104)
        for corrupt in (
            lambda tokens: "### ".join(tokens) + "###",
            lambda tokens: " | ".join(word for word in tokens if len(word) > 4) + " |",
            lambda tokens: "!! ".join(tokens).upper() + "!!",
        )
    ]
    base_failures = [
        generate_text(7, 19),
        generate_text(8, 30) + " " + generate_text(8, 30),
    ]
    rows = list(enumerate(clean + corrupted + base_failures)) + EDGE_CASE_DOCUMENTS
    scores_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(quality.score_quality(documents(rows)))
    }
    assert {doc_id for doc_id, row in scores_by_id.items() if row["kept"]} == set(
        range(len(clean))
    )
    assert -1 in scores_by_id[60]["votes"]
    assert [scores_by_id[n]["base_failed"] for n in range(61, 75)] == [False] * 12 + [
        True
    ] * 2


def test_keeps_clean_documents_and_filters_rows_independently(documents):
    clean = [(n, generate_text(n, 20 + 5 * n)) for n in range(30)] + [
        (None, generate_text(1, 40))
    ] * 2
    filtered_df = quality.drop_low_quality(
        documents([*clean, (3, "too short"), (None, None)])
    )
    assert_same_rows(filtered_df, documents(clean))
