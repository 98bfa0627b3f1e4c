"""Synthetic texts and a plain Python reference word tokenizer for validating results."""

import random
import re
import string

DOCUMENT_SCHEMA = "doc_id long, text string"

# Covers null, empty, blank, duplicate and non-ASCII texts, plus null and duplicate IDs.
EDGE_CASE_DOCUMENTS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\x0b\x0c\r"),
    (-4, "One"),
    (-5, "ÄÖ İß no break  em 😀 \0 x\x1cy"),
    (-6, "the same row twice"),
    (-6, "the same row twice"),
    (-6, "the same id with another text"),
    (None, "a row without an id"),
]

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None, lower: bool = True) -> list[str]:
    """Split text on ASCII whitespace, lowercasing A-Z by default."""
    return re.findall(
        r"[^\x20\x09-\x0d]+",
        (text or "").translate(_ASCII_LOWERCASE_MAP if lower else {}),
    )


def generate_text(
    seed: int, n_words: int, syllables: str = "th er on an re he in ed nd ha at en"
) -> str:
    """Generate sentences of synthetic words mixed with English stop words."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    sampled_words = [
        (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.3
            else "".join(rng.choices(syllable_pool, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    sentences = (
        " ".join(sampled_words[i : i + 9]).capitalize() + "."
        for i in range(0, n_words, 9)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()
