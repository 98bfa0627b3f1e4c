"""Tests that token counts from ``.tiktoken`` rank files match encoding each full text."""

import base64
import os
import random
from pathlib import Path

import pytest
from tiktoken import Encoding

from spendpanel.functions.text import WHITESPACE
from spendpanel.llm.pre_tokens import RANK_FILE_PATTERN
from spendpanel.llm.token_counts import count_tokens
from tests.helpers import assert_same_rows
from tests.llm.samples import EDGE_CASE_DOCUMENTS, generate_text


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_counts_match_tiktoken(documents, name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(0)
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = Encoding(
        name, pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    # Deliberately scrambled texts for fuzzing.
    fragments = [
        *WHITESPACE,
        *" " * 15,
        *"a'sÉ7!«–я中。😀\0\x1c",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=n % 40))) for n in range(5000)]
    rows += [(-1, generate_text(0, 100_000)), *EDGE_CASE_DOCUMENTS]
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, len(text.encode()), len(encoding.encode_ordinary(text)))
        for doc_id, text in texts
    ]
    assert_same_rows(count_tokens(documents(rows), str(path), table_size=64), expected)
    assert count_tokens(documents([]), str(path)).isEmpty()
