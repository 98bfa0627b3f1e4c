"""Test language identification on held-out texts in similar languages and on edge-case rows."""

import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from spendpanel.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.helpers import assert_same_rows, collect_dicts
from tests.llm.samples import EDGE_CASE_DOCUMENTS, generate_text

# Synthetic languages with real codes. Languages in the same family share all but two syllables.
SYLLABLES = {
    "da": "er en de et ig ør sk hv øj æl",
    "nb": "er en de et ig ør sk hv øy kj",
    "es": "os as ar do ra ci que ta ón ll",
    "pt": "os as ar do ra ci que ta ão lh",
    "el": "και το να ου ει ση",
}


def make_labelled_rows(seeds):
    return [
        (generate_text(seed, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(table):
    invalid_rows = [(None, "xx"), ("1234", "xx"), (generate_text(0, 50), None)]
    return fit_language_model(
        table("text string, lang string", make_labelled_rows(range(60)) + invalid_rows),
        40,
    )


def test_fits_pairwise_classifiers_between_and_within_families(model):
    assert model.families == {
        "germanic": ("da", "nb"),
        "el": ("el",),
        "romance": ("es", "pt"),
    }
    assert len(model.machines) == 3 + 2


def test_identifies_held_out_texts(model, documents):
    held_out = make_labelled_rows(range(100, 140))
    docs_df = documents([(n, text) for n, (text, _) in enumerate(held_out)])
    predictions = collect_dicts(identify_languages(docs_df, model))
    assert all(row["lang_pred"] == held_out[row["doc_id"]][1] for row in predictions)
    assert all(0.5 < row["score"] <= 1 for row in predictions)


def reference_features(text):
    """Return the square roots of the relative frequencies of hashed character 1- to 3-grams."""
    code_points = [
        0,
        *(ord(char.casefold()[0]) if char.isalpha() else 0 for char in text),
        0,
    ]
    counts = np.zeros(1 << 13)
    for start in range(len(code_points)):
        ngram_hash = 0
        for code_point in code_points[start : start + 3]:
            ngram_hash = (ngram_hash + code_point) * 0x9E3779B1 % 2**32
            counts[ngram_hash >> 19 or 1] += ngram_hash > 0
    return np.sqrt(counts / counts.sum())


def reference_vote(features, classes, classifiers):
    """Return the one-vs-one winner and its minimum pairwise confidence, which also breaks ties."""
    confidences_by_class = {label: [] for label in classes}
    for first, second in combinations(classes, 2):
        confidence = 1 / (1 + np.exp(-4 * features @ classifiers[first, second]))
        confidences_by_class[first].append(confidence)
        confidences_by_class[second].append(1 - confidence)
    scores = {
        label: (
            sum(confidence > 0.5 for confidence in confidences),
            min(confidences, default=1),
        )
        for label, confidences in confidences_by_class.items()
    }
    winner = max(classes, key=scores.get)
    return winner, scores[winner][1]


def test_predictions_match_reference(model, documents):
    rng, expected = random.Random(0), []
    fragments = " ".join(SYLLABLES.values()).upper().split() + [" ", " ", "7"]
    rows = [(n, "a" + "".join(rng.choices(fragments, k=n % 30))) for n in range(200)]
    for doc_id, text in rows:
        features = reference_features(text)
        family, family_score = reference_vote(
            features, list(model.families.values()), model.machines
        )
        (language,), language_score = reference_vote(
            features, list(zip(family)), model.machines
        )
        expected.append((doc_id, language, float(family_score * language_score)))
    assert {language for _, language, _ in expected} == set(SYLLABLES)
    assert_same_rows(
        identify_languages(documents(rows), model).drop("family"), expected, 1e-5
    )


def test_breaks_exact_ties_by_language_sort_order(model, documents):
    zero_weight_model = replace(
        model, machines={pair: 0 * weights for pair, weights in model.machines.items()}
    )
    predictions_df = identify_languages(documents([(1, "lhão")]), zero_weight_model)
    assert_same_rows(predictions_df, [(1, "da", 0.25, "germanic")])


def test_identifies_100_unlisted_languages_using_learned_families(table, documents):
    rng, syllables_by_lang = random.Random(0), {}
    syllable_pool = [
        consonant + vowel
        for consonant in "bdfgjklmnprsvwxz"
        for vowel in "aeiouyáéíóúäöü"
    ]
    for family in range(20):
        shared_syllables = rng.sample(syllable_pool, 8)
        for member in range(5):
            syllables_by_lang[f"x{family:02d}{member}"] = " ".join(
                shared_syllables + rng.sample(syllable_pool, 3)
            )
    rows = [
        (generate_text(n, 80, syllables), lang)
        for lang, syllables in syllables_by_lang.items()
        for n in range(6)
    ]
    model = fit_language_model(table("text string, lang string", rows))
    assert len(model.machines) < 500
    assert (
        sum(len({lang[:3] for lang in members}) for members in model.families.values())
        == 20
    )
    held_out_df = documents(
        enumerate(
            generate_text(99, 150, syllables)
            for syllables in syllables_by_lang.values()
        )
    )
    predictions_df = identify_languages(held_out_df, model).select(
        "doc_id", "lang_pred"
    )
    assert_same_rows(predictions_df, list(enumerate(syllables_by_lang)))


def test_prediction_uses_full_text_and_ignores_adjacent_rows(model, documents):
    long_text = (
        generate_text(1, 2_000, SYLLABLES["da"])
        + " "
        + generate_text(2, 200_000, SYLLABLES["pt"])
    )
    rows = [
        (1, "lhão"),
        (2, long_text),
        (3, "12 + 3 = 15 ½"),
        (1, "lhão"),
        *EDGE_CASE_DOCUMENTS,
    ]
    predictions = collect_dicts(identify_languages(documents(rows).coalesce(1), model))
    assert [row["doc_id"] for row in predictions] == [doc_id for doc_id, _ in rows]
    assert predictions[1]["lang_pred"] == "pt"
    assert predictions[0]["score"] == pytest.approx(predictions[3]["score"], abs=1e-6)
    undetermined = [
        (row["doc_id"], row["score"])
        for row in predictions
        if row["lang_pred"] == "und"
    ]
    assert undetermined == [(3, 0), (-1, 0), (-2, 0), (-3, 0)]


def test_duplicates_and_row_order_do_not_change_model(model, table):
    rows = make_labelled_rows(range(60))[::-1] + make_labelled_rows([0]) * 50
    refit_model = fit_language_model(
        table("text string, lang string", rows).repartition(3), 40
    )
    assert all(
        (refit_model.machines[pair] == weights).all()
        for pair, weights in model.machines.items()
    )


def test_filter_keeps_only_requested_languages(model, documents):
    rows = [
        (n, generate_text(n, 50, syllables))
        for n, syllables in enumerate(SYLLABLES.values())
    ]
    mixed_df = documents([*rows, (8, None), (9, "...")])
    assert_same_rows(filter_by_language(mixed_df, model), documents(rows))
    assert_same_rows(filter_by_language(mixed_df, model, ["nb"]), documents(rows[1:2]))


@pytest.mark.parametrize(
    "known", [["da"], ["da", "nb"], ["da", "el"], ["da", "nb", "el"]]
)
def test_filter_drops_unseen_languages_even_with_few_training_languages(
    table, documents, known
):
    training_rows = [row for row in make_labelled_rows(range(40)) if row[1] in known]
    model = fit_language_model(table("text string, lang string", training_rows))
    held_out = list(enumerate(make_labelled_rows(range(100, 120))))
    known_rows = [(n, text) for n, (text, lang) in held_out if lang in known]
    unseen_rows = [(n, text) for n, (text, lang) in held_out if lang in ("es", "pt")]
    assert_same_rows(
        filter_by_language(documents(known_rows + unseen_rows), model),
        documents(known_rows),
    )


def test_filter_keeps_documents_mixing_known_languages(model, documents):
    docs_df = documents(
        [
            (
                1,
                generate_text(1, 400, SYLLABLES["da"])
                + " "
                + generate_text(2, 250, SYLLABLES["el"]),
            )
        ]
    )
    assert_same_rows(filter_by_language(docs_df, model, min_score=0), docs_df)


@pytest.mark.parametrize(
    ("known", "result"), [([], ("und", 0.0)), (["xx"], ("xx", 1.0))]
)
def test_handles_zero_or_one_training_language(table, documents, known, result):
    model = fit_language_model(
        table("text string, lang string", [("abc", lang) for lang in known])
    )
    predictions_df = identify_languages(documents([(1, "word")]), model)
    assert_same_rows(predictions_df.select("lang_pred", "score"), [result])
