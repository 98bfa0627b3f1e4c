"""Tests that token counts match full-text encoding, regardless of lookup table and cache state."""

import json
import random
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spendpanel.llm import key_table, token_counts
from spendpanel.llm.key_table import KeyTable
from spendpanel.llm.pre_tokens import TokenCounter, load_counter
from spendpanel.llm.token_counts import TwoTierCache, count_tokens
from tests.helpers import assert_same_rows, get_final_plan
from tests.llm.samples import EDGE_CASE_DOCUMENTS, generate_text
from tests.llm.test_packing import tokenizer_path

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
EMPTY_VOCABULARY = pa.schema({"piece": pa.string(), "length": pa.int32()}).empty_table()


def reference_token_counts(texts, name=BYTE_LEVEL):
    texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return list(
            map(
                len,
                SentencePieceProcessor(model_file=tokenizer_path(name)).encode(texts),
            )
        )
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return list(map(len, tokenizer.encode_batch(texts, add_special_tokens=False)))


def generate_fuzz_texts(n_texts):
    """Generate synthetic texts that exercise adjacent token boundaries of every kind."""
    fragments = [
        *"  ''\n\r\t.!<|>aZs1é中٣²😀\0",
        "'ll",
        "'re",
        "the",
        "<|endoftext|>",
        "<|endof",
    ]
    fragments += ["▁", "Σ", "İ", "\v", "\f", "<s>", "<|startoftext|>"]
    fragments += map(
        chr, [0x1C, 0x85, 0xA0, 0x301, 0x180E, 0x2003, 0x200B, 0x2028, 0x3000, 0xFEFF]
    )
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(n_texts)
    ]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL, SENTENCEPIECE_MODEL])
def test_counts_match_reference_across_token_boundaries_and_cache_evictions(
    monkeypatch, name
):
    monkeypatch.setattr(token_counts, "_CACHE_GENERATION", 3000)
    cache, texts = TwoTierCache(
        load_counter(tokenizer_path(name)), EMPTY_VOCABULARY
    ), generate_fuzz_texts(40_000)
    texts += [""] * 1000
    batches = (pa.array(texts)[i : i + 1000] for i in range(0, len(texts), 1000))
    counts = [n for batch in batches for n in cache.count(batch).to_pylist()]
    assert counts == reference_token_counts(texts, name)
    assert cache._old and len(cache._young) < 3000


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (WORD_LEVEL, ["a", "b.", "c", "d"]),
        (SENTENCEPIECE_MODEL, [" a", " b.\nc", "d "]),
    ],
)
def test_word_level_and_sentencepiece_counters_split_by_word(name, expected):
    pre_tokens, offsets = load_counter(tokenizer_path(name)).cut(
        pa.array(["", " a  b.\nc d "])
    )
    assert (pre_tokens.to_pylist(), offsets.tolist()) == (
        expected,
        [0, 0, len(expected)],
    )


@pytest.mark.parametrize(
    "change",
    [
        {"pre_tokenizer": None},
        {
            "pre_tokenizer": {
                "type": "ByteLevel",
                "add_prefix_space": True,
                "trim_offsets": True,
            }
        },
        {
            "normalizer": {
                "type": "Replace",
                "pattern": {"String": "a b"},
                "content": "c",
            }
        },
    ],
)
def test_falls_back_to_full_text_encoding_when_tokenizer_may_merge_words(
    tmp_path, change
):
    config = json.loads(Path(tokenizer_path(WORD_LEVEL)).read_bytes()) | change
    (tmp_path / "changed.json").write_text(json.dumps(config))
    assert type(load_counter(str(tmp_path / "changed.json"))) is TokenCounter


def test_pre_tokens_match_tokenizer_across_unicode_range():
    code_points = [
        cp for cp in range(0, sys.maxunicode, 53) if not 0xD800 <= cp < 0xE000
    ]
    text = "".join(f"a{chr(cp)}1{chr(cp)}!  {chr(cp)}\n" for cp in code_points)
    expected = Tokenizer.from_file(
        tokenizer_path(BYTE_LEVEL)
    ).pre_tokenizer.pre_tokenize_str(text)
    pre_tokens, _ = load_counter(tokenizer_path(BYTE_LEVEL)).cut(pa.array([text]))
    assert pre_tokens.to_pylist() == [text[start:end] for _, (start, end) in expected]


def test_encodes_only_when_both_cache_tiers_miss(monkeypatch):
    counter = load_counter(tokenizer_path(BYTE_LEVEL))
    encoded = []
    original_count = counter.count
    monkeypatch.setattr(
        counter,
        "count",
        lambda pre_tokens: encoded.extend(pre_tokens) or original_count(pre_tokens),
    )
    cache = TwoTierCache(counter, pa.table({"piece": [" the"], "length": [1]}))
    for text in (" the rare the rare", " rare the new"):
        assert cache.count(pa.array([text])).to_pylist() == reference_token_counts(
            [text]
        )
    assert encoded == [" rare", " new"]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL, SENTENCEPIECE_MODEL])
def test_counts_edge_case_and_long_texts_without_shuffle(documents, name):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(
            [
                *generate_fuzz_texts(200),
                generate_text(0, 60_000),
                "x" * 20_000,
                " " * 5000,
            ]
        ),
    ]
    counts_df = count_tokens(
        documents(rows), tokenizer_path(name), table_size=500, preview_bytes=1
    )
    expected = zip(
        rows, reference_token_counts([text for _, text in rows], name), strict=True
    )
    assert_same_rows(
        counts_df,
        [(doc_id, len((text or "").encode()), n) for (doc_id, text), n in expected],
    )
    assert "Exchange" not in get_final_plan(counts_df)


def test_key_table_is_exact_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(
        key_table, "hash_keys", lambda keys: ~np.zeros(len(keys), np.uint64)
    )
    word_table = KeyTable(pa.array(["a", "", "a\0", "b"]))
    assert word_table.find(pa.array(["b", "c", "a\0", "", "b"])).tolist() == [
        3,
        -1,
        2,
        1,
        3,
    ]
    ngram_table = KeyTable(np.array([[1, 2], [2, 1]]))
    assert ngram_table.find(np.array([[2, 1], [1, 1], [1, 2]])).tolist() == [1, -1, 0]
