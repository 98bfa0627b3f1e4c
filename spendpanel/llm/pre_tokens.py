"""Split texts into pre-tokens, the substrings that a tokenizer encodes independently."""

import base64
import json
import os
import re
import sys
from functools import cached_property
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from spendpanel.llm.blocks import split_words, sizes_to_offsets

_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
# A character takes the class of the sample it forms a single pre-token with; if none, whitespace.
_CHAR_CLASS_SAMPLES = ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!"))
_PIECES_PER_CALL = 256

# Split regex for the public 50k byte-level vocabularies; their rank files do not include it.
RANK_FILE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3")
# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"
# Tokenizer pipeline steps whose output for a word does not depend on the surrounding words.
_WORD_LEVEL_NORMALIZERS = {"NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents"}
_WORD_LEVEL_PRE_TOKENIZERS = {
    "Whitespace",
    "WhitespaceSplit",
    "BertPreTokenizer",
    "Split",
    "ByteLevel",
}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


class TokenCounter:
    """Token counter backed by the contents of a ``.json`` or ``.model`` tokenizer file.

    No split point is known to be safe for an arbitrary tokenizer, so this base class treats each
    text as a single pre-token.
    """

    def __init__(self, definition: bytes, is_json: bool):
        self._definition = definition
        self._is_json = is_json

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens in order, and each text's start offset plus a final end offset."""
        return texts.cast(pa.large_string()), np.arange(len(texts) + 1)

    def count(self, pre_tokens: list[str]) -> list[int]:
        """Count the tokens in each pre-token, without adding special tokens, truncating or padding."""
        counts = []
        for start in range(0, len(pre_tokens), _PIECES_PER_CALL):
            counts += self._count_together(pre_tokens[start : start + _PIECES_PER_CALL])
        return counts

    def _count_together(self, pre_tokens: list[str]) -> list[int]:
        if self._is_json:
            return list(
                map(
                    len,
                    self._library.encode_batch_fast(
                        pre_tokens, add_special_tokens=False
                    ),
                )
            )
        return list(map(len, self._library.encode(pre_tokens, num_threads=1)))

    @cached_property
    def _library(self) -> Tokenizer | SentencePieceProcessor:
        if not self._is_json:
            return SentencePieceProcessor(model_proto=self._definition)
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class ByteLevelCounter(TokenCounter):
    """Token counter for byte-level tokenizers, with vectorized splitting of a block of texts.

    Pre-tokens are runs of letters, numbers or other symbols, each with an optional leading space,
    plus any remaining whitespace. Character classes are determined by probing the tokenizer.
    Apostrophes stay attached to the following letters, and special tokens stay intact and attached
    to their neighbours, so that the tokenizer itself handles both cases.
    """

    def __init__(self, definition: bytes, special_strings: list[str]):
        super().__init__(definition, is_json=True)
        self._special_strings = special_strings

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens in order, and each text's start offset plus a final end offset."""
        content = b"".join(texts.cast(pa.large_binary()).to_pylist())
        data = np.frombuffer(content, np.uint8)
        text_offsets = sizes_to_offsets(pc.binary_length(texts))
        classes = self._byte_classes(data)
        is_space = classes == _SPACE
        is_char_start = data & 0xC0 != 0x80
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))
        is_boundary[1:-1] &= (data[:-1] != ord("'")) | (classes[1:] != _LETTER)
        # Split before the last character of a whitespace run, unless the run ends the text.
        is_last_space = np.append(is_space[:-1] & ~is_space[1:], False)
        is_last_space[text_offsets - 1] = False
        last_spaces = np.flatnonzero(is_last_space)
        while not (is_aligned := is_char_start[last_spaces]).all():
            last_spaces -= ~is_aligned
        is_boundary[last_spaces] = True
        for special_token in self._special_strings:
            _protect_special_tokens(
                is_boundary, is_space, content, special_token.encode()
            )
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
        pre_tokens = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
        return pre_tokens, np.searchsorted(offsets, text_offsets)

    def _count_together(self, pre_tokens: list[str]) -> list[int]:
        encoding = self._library.encode(
            pre_tokens, is_pretokenized=True, add_special_tokens=False
        )
        return np.bincount(
            np.array(encoding.word_ids, int), minlength=len(pre_tokens)
        ).tolist()

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        """Map each UTF-8 byte to the class of the character it belongs to."""
        classes = self._classes_of(np.arange(256)).take(data)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        widths = 2 + (code_points > 0x7FF) + (code_points > 0xFFFF)
        classes[non_ascii] = np.repeat(self._classes_of(code_points), widths)
        return classes

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        split = self._library.pre_tokenizer.pre_tokenize_str
        for code_point in np.unique(
            code_points[self._known[code_points] == _UNSEEN]
        ).tolist():
            matches = (
                char_class
                for char_class, sample in _CHAR_CLASS_SAMPLES
                if len(split(sample + chr(code_point))) < 2
            )
            self._known[code_point] = next(matches, _SPACE)
        return self._known[code_points]

    @cached_property
    def _known(self) -> np.ndarray:
        return np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)


class WordCounter(TokenCounter):
    """Token counter for tokenizers that discard whitespace. Splits on ASCII whitespace."""

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens in order, and each text's start offset plus a final end offset."""
        words, row_indices = split_words(texts.cast(pa.large_string()))
        return words, np.searchsorted(row_indices, np.arange(len(texts) + 1))


class LeadingSpaceCounter(TokenCounter):
    """Token counter for SentencePiece models whose tokens contain only leading spaces.

    Splits at the first space after each word and drops that space, since the model prepends one to
    every pre-token. A space that ends a text is kept, because an empty pre-token gets no prefix.
    """

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens in order, and each text's start offset plus a final end offset."""
        normalized = pc.replace_substring(texts, _SPACE_MARKER, " ").cast(
            pa.large_binary()
        )
        data = np.frombuffer(b"".join(normalized.to_pylist()), np.uint8)
        text_offsets = sizes_to_offsets(pc.binary_length(normalized))
        is_space = data == ord(" ")
        is_delimiter = np.zeros(len(data) + 1, bool)
        is_delimiter[1:-1] = is_space[1:] & ~is_space[:-1]
        is_delimiter[text_offsets] = is_delimiter[text_offsets - 1] = False
        delimiters = np.flatnonzero(is_delimiter)
        starts = np.union1d(text_offsets, delimiters + 1)
        offsets = starts - np.searchsorted(delimiters, starts)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[~is_delimiter[:-1]])]
        pre_tokens = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, buffers)
        return pre_tokens, np.searchsorted(starts, text_offsets)


class RankFileCounter(TokenCounter):
    """Token counter for ``.tiktoken`` files, using ``RANK_FILE_PATTERN`` and no special tokens.

    Under that pattern, a space followed by non-whitespace always starts a pre-token.
    """

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens in order, and each text's start offset plus a final end offset."""
        content = b"".join(texts.cast(pa.large_binary()).to_pylist())
        data = np.frombuffer(content, np.uint8)
        text_offsets = sizes_to_offsets(pc.binary_length(texts))
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        offsets = np.union1d(
            text_offsets, spaces[~np.isin(data[spaces + 1], _WHITESPACE_LEAD_BYTES)]
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
        pre_tokens = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
        return pre_tokens, np.searchsorted(offsets, text_offsets)

    def _count_together(self, pre_tokens: list[str]) -> list[int]:
        return [
            len(self._library.encode_ordinary(pre_token)) for pre_token in pre_tokens
        ]

    @cached_property
    def _library(self) -> Encoding:
        lines = (line.split() for line in self._definition.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return Encoding(
            "own", pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )


def load_counter(tokenizer_path: str) -> TokenCounter:
    """Load a tokenizer file and return the counter with the finest split its config allows."""
    definition = Path(tokenizer_path).read_bytes()
    if tokenizer_path.endswith(".tiktoken"):
        return RankFileCounter(definition, is_json=False)
    if not tokenizer_path.endswith(".json"):
        counter_cls = (
            LeadingSpaceCounter
            if _has_only_leading_spaces(definition)
            else TokenCounter
        )
        return counter_cls(definition, is_json=False)
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )
    if is_plain_byte_level:
        return ByteLevelCounter(
            definition, [token["content"] for token in added_tokens]
        )
    counter_cls = WordCounter if _drops_whitespace(definition, config) else TokenCounter
    return counter_cls(definition, is_json=True)


def _has_only_leading_spaces(definition: bytes) -> bool:
    """Check that a model preserves characters, prepends one space and never merges across words."""
    model = SentencePieceProcessor(model_proto=definition)
    vocabulary = model.id_to_piece(list(range(model.vocab_size())))
    spans_words = re.compile(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}").search
    code_points = (
        code_point
        for code_point in range(1, 0x10000)
        if not 0xD800 <= code_point < 0xE000
    )
    probe = f"  {''.join(map(chr, code_points))}  "
    is_unaltered = model.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARKER)
    return (
        is_unaltered
        and _SPACE_MARKER in vocabulary
        and not any(map(spans_words, vocabulary))
    )


def _drops_whitespace(definition: bytes, config: dict) -> bool:
    """Check that all steps are word-level and whitespace separates any two character classes."""
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"]
    if not pre_tokenizer or any(
        re.search(r"\s", token["content"]) for token in config["added_tokens"]
    ):
        return False
    for step in normalizer.get("normalizers", [normalizer]) if normalizer else []:
        if step["type"] not in _WORD_LEVEL_NORMALIZERS and step != _COLLAPSE_WHITESPACE:
            return False
    if {
        step["type"] for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    } - _WORD_LEVEL_PRE_TOKENIZERS:
        return False
    split = Tokenizer.from_buffer(definition).pre_tokenizer.pre_tokenize_str
    return all(
        [pre_token for pre_token, _ in split(left + separator + right)]
        == [pre_token for pre_token, _ in split(left) + split(right)]
        for left, separator, right in product(
            "aZ1!'é", [*" \t\n\v\f\r", "  ", "\n\n"], "sZ1!'é"
        )
    )


def _protect_special_tokens(
    is_boundary: np.ndarray, is_space: np.ndarray, content: bytes, token: bytes
) -> None:
    """Clear, in place, the boundaries within a special token and its preceding whitespace."""
    match_start = content.find(token)
    while match_start >= 0:
        span_start = match_start
        while span_start and is_space[span_start - 1]:
            span_start -= 1
        is_boundary[span_start + 1 : match_start + len(token)] = False
        match_start = content.find(token, match_start + 1)
