"""Test name match suggestions against a brute-force pairwise comparison."""

import random

import pytest

from spendpanel.operators.edit_distance import (
    MAX_DELETION_TEXT_LENGTH,
    generate_candidate_pairs,
    find_fuzzy_matches,
)
from spendpanel.plans.names.matching import name_match_suggestions
from tests.brute_force import edit_distance
from tests.helpers import assert_same_rows, collect_dicts, collect_tuples


def find_close_matches(query, candidates):
    similar = (text for text in candidates if len(set(text) ^ set(query)) <= 4)
    similar = (text for text in similar if abs(len(text) - len(query)) <= 2)
    scored = ((edit_distance(query, text), text) for text in similar)
    return sorted(pair for pair in scored if pair[0] <= 2)


@pytest.mark.parametrize("crowded", [16, 0])
def test_fuzzy_matching_finds_all_close_pairs_at_any_length(
    table, monkeypatch, crowded
):
    monkeypatch.setattr("spendpanel.operators.edit_distance.CROWDED", crowded)
    rng, alphabet = random.Random(0), "abø\U0001f600"

    def apply_random_edits(text):
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(text))
            insertion = rng.choice(["", *alphabet])
            num_deleted = rng.randint(0, 1)
            text = text[:position] + insertion + text[position + num_deleted :]
        return text

    lengths = [
        *range(7),
        *range(MAX_DELETION_TEXT_LENGTH - 3, MAX_DELETION_TEXT_LENGTH + 5),
        120,
    ]
    candidates = {
        "".join(rng.choices(alphabet, k=n)) for n in lengths for _ in range(3)
    }
    queries = {
        apply_random_edits(text) for text in sorted(candidates) for _ in range(4)
    }
    expected = [
        (q, text, distance)
        for q in queries
        for distance, text in find_close_matches(q, candidates)
    ]
    matches_df = find_fuzzy_matches(
        *(table("name string", zip(texts)) for texts in (queries, candidates))
    )
    assert_same_rows(matches_df, expected)


def test_long_names_with_common_prefix_generate_few_candidate_pairs(table):
    rng = random.Random(0)
    names = ["x" * 40 + "".join(rng.choices("abcdefgh", k=30)) for _ in range(1200)]
    misspelt = [name[:50] + name[51:] + "y" for name in names]
    input_dfs = (table("name string", zip(texts)) for texts in (misspelt, names))
    pairs = collect_tuples(generate_candidate_pairs(*input_dfs))
    assert set(zip(misspelt, names, strict=True)) <= set(pairs)
    assert len(pairs) < 3 * len(names)


def test_suggestions_are_nearest_unmatched_names(spark, data_dir, defined):
    coverage = collect_dicts(defined("name_coverage"))
    candidates = [
        row["mun_key"]
        for row in coverage
        if row["in_costs"] and not row["in_population"]
    ]
    expected = []
    for key in (
        row["mun_key"]
        for row in coverage
        if row["in_population"] and not row["in_costs"]
    ):
        query = key[: key.find("(")] + key[key.rfind(")") + 1 :] if "(" in key else key
        matches = find_close_matches(query.strip(), candidates)
        distance, suggestion = matches[0] if matches else (None, None)
        expected.append(
            (key, suggestion, distance, sum(d == distance for d, _ in matches))
        )
    assert_same_rows(name_match_suggestions(spark, data_dir), expected)
