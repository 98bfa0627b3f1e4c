"""Tests that pieces match the tokenizer's IDs and pack into contiguous, nearly full sequences."""

import os
import random
import struct
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from spendpanel.llm import packing_plan
from spendpanel.llm.packing import assemble_sequences, pack_pieces
from spendpanel.llm.tokens import tokenize_pieces
from tests.helpers import assert_same_rows, collect_dicts, collect_tuples
from tests.llm.samples import EDGE_CASE_DOCUMENTS, generate_text


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_pieces(rows, path, max_length):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), max_length)):
            chunk = ids[start : start + max_length]
            yield doc_id, piece_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def check_and_get_sequence_lengths(packed_df):
    """Assert that pieces are contiguous from offset 0 and return each sequence's token count."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(
        collect_tuples(packed_df["sequence_id", "offset", "length"])
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_tokenizer_ids(documents, name, by_word):
    edge_case_text = (
        "It's é ́x ΟΔΟΣ a<|endoftext|>b <|EndOfText|> 12,5 y \x85z " + "ab" * 99
    )
    rows = [
        (1, edge_case_text),
        (2, generate_text(1, 30_000)),
        (3, "a " * 15),
        (4, "a " * 16),
        *EDGE_CASE_DOCUMENTS,
    ]
    pieces_df = tokenize_pieces(documents(rows), tokenizer_path(name), 0, 16, by_word)
    assert_same_rows(pieces_df, list(reference_pieces(rows, tokenizer_path(name), 16)))


def test_word_cache_preserves_token_ids_on_random_unicode(documents):
    rng = random.Random(0)
    fragments = [
        *"  ..,,'aAWsÅßİΣ1~\n",
        "\u030a",
        "\u0344",
        "\u0323",
        "\xa0",
        "\u1100",
        "\u1161",
        "😀",
    ]
    fragments += ["<|endoftext|>", "\u0f73", "\u2000", "\x1c"]
    rows = [(n, "".join(rng.choices(fragments, k=n % 60))) for n in range(3000)]
    pieces_df = tokenize_pieces(documents(rows), tokenizer_path(), 0, by_word=True)
    assert_same_rows(pieces_df, list(reference_pieces(rows, tokenizer_path(), 2048)))


def test_repeat_counts_satisfy_least_squares_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(0).integers(0, 500, 40))
    patterns = packing_plan.enumerate_patterns(histogram)
    assert (patterns.sum(axis=0) == 40).all()
    repeats = packing_plan.fit_repeat_counts(patterns, histogram)
    length_counts = np.array(
        [np.bincount(pattern, minlength=41) for pattern in patterns.T]
    )
    negative_gradient = length_counts @ (
        np.arange(41) / 40 * (histogram - repeats @ length_counts)
    )
    assert repeats.min() >= 0 and negative_gradient.max() < 0.01
    assert np.abs(negative_gradient[repeats > 0]).max() < 0.01


def test_pattern_packing_beats_suboptimal_best_fit_decreasing():
    histogram = np.bincount([51, 27, 26, 23, 23] * 600, minlength=101)
    pattern_layouts, residual_layouts = packing_plan.plan_layouts(histogram)
    assert (
        sum(layout.sequences for layout in packing_plan.best_fit_decreasing(histogram))
        == 1100
    )
    assert pattern_layouts == [packing_plan.Layout(((51, 1), (26, 1), (23, 1)), 600)]
    assert sum(layout.sequences for layout in residual_layouts) == 600 / 3 + 600 / 4


@pytest.mark.parametrize("scale", [1, 10**8])
def test_layouts_place_each_piece_once_with_near_optimal_sequence_count(scale):
    lengths = np.random.default_rng(1).lognormal(5, 1, 20_000).astype(int) % 512 + 1
    histogram = np.bincount(lengths, minlength=513) * scale
    pattern_layouts, residual_layouts = packing_plan.plan_layouts(histogram)
    placed_counts = np.zeros_like(histogram)
    for runs, n_sequences in pattern_layouts + residual_layouts:
        assert sum(length * count for length, count in runs) <= 512
        for length, count in runs:
            placed_counts[length] += count * n_sequences
    assert (placed_counts == histogram).all()
    n_pattern, n_residual = (
        sum(layout.sequences for layout in layouts)
        for layouts in (pattern_layouts, residual_layouts)
    )
    assert n_pattern > 2 * n_residual
    assert n_pattern + n_residual <= 1.002 * lengths.sum() * scale / 512


def test_assembled_sequences_preserve_every_piece(documents):
    rows = (
        [(n, generate_text(n, n % 37)) for n in range(150)]
        + [(7, "same")] * 90
        + EDGE_CASE_DOCUMENTS
    )
    packed_df = pack_pieces(
        tokenize_pieces(documents(rows), tokenizer_path(), 0, 32, True), 32
    )
    expected = list(reference_pieces(rows, tokenizer_path(), 32))
    assert_same_rows(packed_df.drop("sequence_id", "offset", "from_pattern"), expected)
    sequence_lengths = check_and_get_sequence_lengths(packed_df)
    assert (
        max(sequence_lengths) <= 32
        and len(sequence_lengths) <= sum(sequence_lengths) / 32 + 2
    )
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(assemble_sequences(packed_df))
    }
    for piece in collect_dicts(packed_df):
        assert sequences[piece["sequence_id"]].startswith(
            piece["ids"], 4 * piece["offset"]
        )


def test_preserves_extra_columns_and_rejects_invalid_lengths(table):
    schema = "length int, row string, rank string, _each string, offset string"
    packed_df = pack_pieces(table(schema, [(8, "r", None, "e", "stale")]), 8)
    assert_same_rows(packed_df, [(8, "r", None, "e", 0, 0, True)])
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(table("length int", zip([None, 0, 9, 4])), 8)
