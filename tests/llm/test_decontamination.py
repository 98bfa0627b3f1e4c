"""Test spaced-seed decontamination against a brute-force sliding-window search."""

import random
import re
from itertools import combinations

import pytest

from spendpanel.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.samples import EDGE_CASE_DOCUMENTS, generate_text

ITEM_SCHEMA = "item_id long, text string"


def reference_alignments(rows, items):
    """Return each (doc_id, item_id, offset) where 11 of 13 words match (fewer for short items)."""
    alignments = set()
    for doc_id, text in rows:
        for item_id, item_text in items:
            doc_words, item_words = (
                re.findall(r"[^\W_]+", (value or "").lower())
                for value in (text, item_text)
            )
            for offset in range(-len(item_words), len(doc_words)):
                matches = [
                    doc_words[k + offset : k + offset + 1] == [word]
                    for k, word in enumerate(item_words)
                ]
                matches = matches[max(-offset, 0) :]
                min_matches = min(len(item_words) - (len(item_words) >= 7), 11)
                if any(
                    sum(matches[i : i + 13]) >= min_matches for i in range(len(matches))
                ):
                    alignments.add((doc_id, item_id, offset))
    return alignments


def test_tolerates_any_two_substitutions_but_not_three(documents, table):
    item_words = [f"w{n}" for n in range(13)]
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (
            n,
            " ".join(
                "other" if k in positions else word for k, word in enumerate(item_words)
            ),
        )
        for n, positions in enumerate(substitutions)
    ]
    flags_df = flag_contaminated(
        documents(rows), table(ITEM_SCHEMA, [(1, " ".join(item_words))])
    )
    expected = [(n, len(positions) == 2) for n, positions in enumerate(substitutions)]
    assert_same_rows(flags_df.select("doc_id", "contaminated"), expected)


def test_alignments_match_reference(documents, table):
    rng = random.Random(0)
    items = [(n, generate_text(n, 11 + 4 * n)) for n in range(8)]
    items += [(8, None), (9, ""), (None, generate_text(9, 15))]
    rows = []
    for n in range(70):
        copied_words = generate_text(n % 10, 11 + 4 * (n % 10)).split()[n % 3 :]
        copied_words = ["zz" if rng.random() < 0.22 else word for word in copied_words]
        rows.append(
            (
                n,
                " ".join(
                    [
                        generate_text(100 + n, n % 4 * 9),
                        *copied_words,
                        generate_text(200 + n, n % 3),
                    ]
                ),
            )
        )
    overlaps = collect_tuples(
        find_benchmark_overlaps(
            documents(rows + EDGE_CASE_DOCUMENTS), table(ITEM_SCHEMA, items * 2)
        )
    )
    expected = reference_alignments(rows, items)
    assert 20 < len(expected) < 65
    assert {
        (doc_id, item_id, start - item_start)
        for doc_id, item_id, start, _, item_start in overlaps
    } == expected


def test_allowed_substitutions_depend_on_item_length(documents, table):
    items, texts = [], []
    for n_words in range(1, 13):
        item_words = [f"s{n_words}w{k}" for k in range(n_words)]
        items.append((n_words, " ".join(item_words)))
        for positions in (
            combo for n in range(3) for combo in combinations(range(n_words), n)
        ):
            copied_text = " ".join(
                "other" if k in positions else word for k, word in enumerate(item_words)
            )
            texts.append(
                f"before {copied_text} after" if len(texts) % 2 else copied_text
            )
    rows = list(enumerate(texts))
    overlaps = collect_tuples(
        find_benchmark_overlaps(documents(rows), table(ITEM_SCHEMA, items))
    )
    expected = reference_alignments(rows, items)
    assert len(expected) == 12 + sum(range(7, 13))
    assert {
        (doc_id, item_id, start - item_start)
        for doc_id, item_id, start, _, item_start in overlaps
    } == expected


def test_flags_short_and_chinese_questions_but_only_reports_common_phrases(
    documents, table
):
    # Synthetic benchmark questions.
    chinese = "在下列四个选项之中哪一个最能说明光合作用对于地球生态系统的重要意义"
    benchmark_df = table(
        ITEM_SCHEMA,
        enumerate(["Who painted the Sistine Chapel ceiling?", chinese, "yes"]),
    )
    texts = [
        "So who painted the Sistine Chapel ceiling",
        f"问题{chinese.replace('四', '五')}答案",
    ]
    docs_df = documents(
        enumerate([*texts, "Well, yes.", "光合作用很重要", generate_text(0, 200)])
    )
    expected = [(0, True, 1, 6), (1, True, 1, len(chinese)), (2, False, 1, 1)]
    assert_same_rows(
        flag_contaminated(docs_df, benchmark_df).filter("n_items > 0"), expected
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df), docs_df.filter("doc_id > 1")
    )


def test_spans_are_merged_and_found_at_end_of_long_text(documents, table):
    item_words = [f"Wörd{n}" for n in range(40)]
    words_with_gap = item_words[:15] + ["x"] * 10 + item_words[25:]
    rows = [
        (1, generate_text(1, 200_000) + "\n" + ",  ".join(item_words).upper()),
        *[(2, " ".join(words_with_gap))] * 2,
    ]
    overlaps_df = find_benchmark_overlaps(
        documents(rows), table(ITEM_SCHEMA, [(7, " ".join(item_words))])
    )
    assert_same_rows(
        overlaps_df, [(1, 7, 200_000, 200_040, 0), (2, 7, 0, 15, 0), (2, 7, 25, 40, 25)]
    )


def test_short_items_require_full_length_match_within_one_row(documents, table):
    benchmark_df = table(ITEM_SCHEMA, [(1, "a b c d e f g h"), (2, "yes or no")])
    clean_rows = [
        (1, "a b c d"),
        (2, "e f g h"),
        (3, "a b c x e f g x"),
        (4, "yes or no"),
        (None, None),
    ]
    contaminated_rows = [(4, "so a b c d e f g h"), (None, "A b c d e f g h!")]
    decontaminated_df = drop_contaminated(
        documents(clean_rows + contaminated_rows).coalesce(1), benchmark_df
    )
    assert_same_rows(decontaminated_df, documents(clean_rows))


def test_finds_all_overlaps_when_benchmark_exceeds_broadcast_limit(
    documents, table, monkeypatch
):
    monkeypatch.setattr("spendpanel.llm.corpus.MAX_BROADCAST_ROWS", -1)
    benchmark_df = table(
        ITEM_SCHEMA,
        [
            (7, generate_text(7, 30)),
            (8, generate_text(7, 30)),
            (9, generate_text(9, 30)),
        ],
    )
    clean_rows = [(n, generate_text(n, 40)) for n in range(300, 320)]
    contaminated_rows = [
        (n, f"two words {generate_text(7, 30)}") for n in (*range(200), None)
    ]
    overlaps_df = find_benchmark_overlaps(
        documents(clean_rows + contaminated_rows), benchmark_df
    )
    assert_same_rows(
        overlaps_df,
        [(n, item_id, 2, 32, 0) for n, _ in contaminated_rows for item_id in (7, 8)],
    )
    assert_same_rows(
        drop_contaminated(documents(clean_rows + contaminated_rows), benchmark_df),
        documents(clean_rows),
    )


def test_empty_benchmark_flags_nothing(documents, table):
    flags_df = flag_contaminated(documents(EDGE_CASE_DOCUMENTS), table(ITEM_SCHEMA, []))
    assert_same_rows(
        flags_df, [(doc_id, False, 0, 0) for doc_id, _ in EDGE_CASE_DOCUMENTS]
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask survives"):
        SpacedSeeds(masks=("#######",))
